"""Fill-in-the-middle texts against slices of the whole text, and back again."""

from __future__ import annotations

import hashlib
import random

import zstandard

from nftlens.llm import fill_in_middle as M


def sliced(name: str, text: str) -> tuple:
    drawn = hashlib.sha256(f"1:{name}".encode()).hexdigest()
    one, two, plain, order = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or plain % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return "plain", None, None, text
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if order % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_documents(documents):
    framed = M.frame_texts(documents)
    filled = M.fill_in_middle(framed)
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    rows = M.unframe_texts(filled).collect()
    assert len(rows) == len(texts) and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        form, prefix, middle, out = sliced(str(r["doc_id"]), texts[r["doc_id"]])
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) \
            == (len(texts[r["doc_id"]]), form, prefix, middle, out)
        assert r["output_sha256"] == hashlib.sha256(out.encode()).hexdigest()
    back = M.unframe_texts(M.restore_texts(filled))
    assert {r["doc_id"]: r["text"] for r in back.collect()} == texts


def test_long_texts_keep_their_frames(monkeypatch):
    monkeypatch.setattr(M, "FRAME_UNITS", 50)
    draw = random.Random(5)
    for i in range(300):
        # Made-up texts full of broken markers.
        text = "".join(draw.choice(["<", "<P", "<S", "<M", "P>", ">", "é", "漢", "word "])
                       for _ in range(draw.randrange(200)))
        framed = M.FramedText.joined([text])
        form, prefix, middle, out = M.rearrange(framed, str(i), 1, 10, 20)
        assert (form, prefix, middle, "".join(out.texts())) == sliced(str(i), text)
        assert "".join(M.restore(out, form).texts()) == text
        assert out.sha256() == hashlib.sha256("".join(out.texts()).encode()).hexdigest()
    whole = {f["data"] for f in M.FramedText.joined(["ab" * 5000]).frames}
    moved = M.rearrange(M.FramedText.joined(["ab" * 5000]), "7", 1, 0, 20)[3].frames
    assert sum(f["data"] in whole for f in moved) > 190


def test_odd_rows(odd_texts):
    framed = M.frame_texts(odd_texts)
    assert framed.columns == ["doc_id", "kept", "n_words", "frames"]
    rows = M.unframe_texts(M.restore_texts(M.fill_in_middle(framed))).collect()
    assert sorted(r["text"] for r in rows) == sorted(r["text"] or "" for r in odd_texts.collect())
    assert {r["form"] for r in rows if not r["text"]} == {"plain"}
    assert M.restore_texts(M.fill_in_middle(framed.limit(0))).collect() == []
    frames = framed.where("doc_id = 3").first()["frames"]
    stream = zstandard.ZstdDecompressor().stream_reader(b"".join(f["data"] for f in frames), read_across_frames=True)
    assert len(frames) > 5 and stream.read().decode() == odd_texts.where("doc_id = 3").first()["text"]
