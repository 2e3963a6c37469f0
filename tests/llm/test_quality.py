"""Quality measures against a plain Python count, and verdicts on made-up lines."""

from __future__ import annotations

import re
from collections import Counter

from nftlens.llm.quality import judge_quality


def measures(text: str) -> tuple:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(grams)
    hit = {j for i, g in enumerate(grams) if often[g] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit), len(words) < 20 or 100 * len(hit) > 30 * len(words))


def test_measures_equal_a_plain_count(documents, odd_texts):
    for docs in (documents, odd_texts):
        want = sorted(((r.doc_id, *measures(r.text or "")) for r in docs.collect()), key=str)
        rows = judge_quality(docs).collect()
        got = sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                       r.base_failed) for r in rows), key=str)
        assert got == want
        assert not any(r.kept and r.base_failed for r in rows)


def test_failing_lines_go_and_documents_that_lose_too_much(spark):
    # Made up for the test.
    prose = "The river rose in spring, and the old mill by the bridge stood in water for nine days."
    more = "Nobody in the village could remember such a flood, so they marked its height on a wall."
    docs = spark.createDataFrame([
        (1, f"{prose}\nHome | News | Sport | Weather\n{more}"),
        (2, "\n".join(["Home | News | Sport | Weather | More | Login"] * 3 + [prose + " " + prose[::-1]])),
        (3, "BUY NOW!! THE BEST!! " + " ".join(f"OFFER{i}!!" for i in range(40))),
        (4, "© All rights reserved by the people who made this page.\n" + prose + "\n" + more),
    ], "doc_id long, text string")
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert rows[1].kept and rows[1].clean_text == f"{prose}\n{more}"
    assert not rows[2].kept and not rows[3].kept
    assert rows[4].kept and "rights" not in rows[4].clean_text


def test_long_lines_outlive_a_small_match(spark):
    # Made up for the test.
    prose = "The river rose in spring, and the old mill by the bridge stood in water for nine days. " * 2
    prose += "Nobody in the village could remember such a flood, so they marked its height on a wall."
    texts = [f"{prose} See Home | News | Sport for more.", f"Privacy policy is a field of law. {prose}",
             f"Read more books, said the miller. {prose}", f"We use cookies. {prose}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.clean_text for r in judge_quality(docs).collect()} == dict(enumerate(texts))
    lines = ["© 2020 Mill Inc. All rights reserved.", "Login", "Privacy policy | Terms of use", "Read more",
             "Home › Old News › Mills", "We use cookies to make this page better for you."]
    docs = spark.createDataFrame([(1, "\n".join([*lines, prose]))], "doc_id long, text string")
    assert judge_quality(docs).first().clean_text == prose


def test_verdicts_follow_labels(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = judge_quality(docs).where("n_words >= 20").join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.2 * len(bad)
