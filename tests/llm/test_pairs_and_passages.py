"""Near-duplicates, benchmark passages and licenses against brute force."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from nftlens.llm import near_duplicates
from nftlens.llm.decontamination import drop_contaminated, find_contamination
from nftlens.llm.licenses import TEMPLATES, find_licenses, license_texts
from nftlens.llm.near_duplicates import keep_one_of_each, near_duplicate_classes

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_classes_equal_all_pairs(spark, documents, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    # Made-up texts: a chain of near copies whose ends differ too much for a direct link.
    base = [f"w{i}" for i in range(200)]
    chain = [(10_000 + k, " ".join(f"x{k}{i}" if i < 6 * k else w for i, w in enumerate(base))) for k in range(12)]
    extra = [*chain, (20_000, None), (20_001, ""), (20_002, "too short"), (20_003, "Too, short!")]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    sets = {r.doc_id: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(r.text)) else set()
            for r in docs.collect()}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {i: find(i) for i in sets}
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == sorted(set(got.values()))


def test_no_documents_give_no_classes(documents):
    assert near_duplicate_classes(documents.limit(0)).count() == 0


def contaminated(texts, items):
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(str(item))
    for doc, text in texts:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        yield doc, len(w), len(hit), sorted(found)


def test_passages_equal_brute_force(spark, documents, odd_texts, sf_small):
    bench = spark.read.parquet(f"{sf_small}/benchmark.parquet")
    # Made-up items: short ones, one without words, a null and a repeated one.
    more = spark.createDataFrame([(900, "the same"), (901, "!?"), (902, None), (903, "text twice the"),
                                  (904, "word1 and more word2 and more word3 and more word4 and more")],
                                 "item_id long, text string")
    items = bench.select("item_id", "text").union(more).union(more)
    for docs in (documents, odd_texts):
        want = sorted(contaminated([(r.doc_id, r.text) for r in docs.collect()],
                                   [tuple(r) for r in items.collect()]), key=str)
        rows = find_contamination(docs, items).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows), key=str) == want
    clean = [w[0] for w in want if not w[2]]
    assert sorted(map(str, clean)) == sorted(str(r.doc_id) for r in drop_contaminated(odd_texts, items).collect())
    assert find_contamination(documents, items.limit(0)).where("n_hit > 0").count() == 0


def test_licenses_are_found_where_they_stand(spark, odd_texts):
    # Made-up surroundings; one notice has a changed word.
    names = list(TEMPLATES)
    texts = [(i, f"{'some words before it ' * (i * 7)}{TEMPLATES[n]}\nand after") for i, n in enumerate(names)]
    changed = TEMPLATES["MIT (permission notice)"].replace("merge", "join")
    docs = spark.createDataFrame([*texts, (99, changed), (98, "The MIT student released a film.")],
                                 "doc_id long, text string")
    rows = {r.doc_id: [x.template for x in r.licenses] for r in find_licenses(docs).collect()}
    for i, name in enumerate(names):
        assert name in rows[i]
    assert rows[99] == ["MIT (permission notice)"] and rows[98] == []
    assert all(not r.licenses for r in find_licenses(odd_texts).collect())


def test_licenses_by_full_text_short_wording_and_every_place(spark):
    # Made-up surroundings.
    full = license_texts()
    short = {"Licensed under the MIT License": "MIT", "released under the BSD 3-Clause License": "BSD-3-Clause",
             "SPDX-License-Identifier: ISC": "ISC", "under the GNU Lesser General Public License v2.1": "LGPL-2.1",
             "distributed under AGPLv3": "AGPL-3.0", "available under the Eclipse Public License 2.0": "EPL-2.0",
             "under CC0 1.0": "CC0-1.0", "licensed under GPL-2.0": "GPL-2.0"}
    header = TEMPLATES["Apache-2.0 (file header)"]
    texts = [*(f"one two {t} three" for t in [*full.values(), *short]), f"{header} between {header} {header}",
             "Licensed under the MIT License. " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [r.licenses for r in find_licenses(docs).orderBy("doc_id").collect()]
    for name, found in zip([*full, *short.values()], rows):
        assert name in [x.template for x in found], (name, found)
        assert len({x.template.split(" ")[0] for x in found}) == 1, (name, found)
    assert [x.template for x in rows[-2]] == ["Apache-2.0 (file header)"] * 3
    assert [(x.template, x.first_word, x.last_word) for x in rows[-1]] == [("MIT", i, i + 4) for i in (0, 5, 10)]
    only = find_licenses(docs, {"short": "MIT License"}).where("size(licenses) = 3").count()
    assert only == 1


def test_a_very_long_item(spark):
    # Made-up words; one passage of the item stands in a document.
    item = [f"w{i}" for i in range(100_000)]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(["other", *item[70_000:70_025], "words"])), (2, "nothing of it")],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, bench).collect()}
    assert got == {1: (27, 25, ["1"]), 2: (3, 0, [])}
    assert find_contamination(docs.limit(0), bench).collect() == []


def test_shingles_repeated_very_often(spark):
    # Made-up texts: one word over and over, beside as many different ones; only two are alike.
    counts = np.array([1, 32_767, 32_768, 100_000, 10 ** 9])
    assert np.allclose(near_duplicates.counts_of(near_duplicates.packed_counts(counts)), counts, rtol=1e-3)
    rest = " ".join(f"x{i}" for i in range(60_000))
    texts = ["again " * n + rest for n in (100_000, 101_000, 400_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 2}
