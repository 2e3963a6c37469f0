"""Token counts and packing, held against the tokenizers' own results."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from nftlens.llm.packing import match_runs, pack
from nftlens.llm.token_counts import count_tokens


def test_counts_equal_the_tokenizer(documents, odd_texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for docs in (documents, odd_texts):
        texts = [(r.doc_id, r.text or "") for r in docs.collect()]
        want = [(i, len(t.encode()), n := len(tokenizer.encode(t, add_special_tokens=False).ids), n > 512)
                for i, t in texts]
        got = [tuple(r) for r in count_tokens(docs, path, sample_rows=50).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_counts_of_an_empty_table(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert count_tokens(documents.limit(0), path).count() == 0


def check_packed(docs, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    want = []
    for r in docs.collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(r.doc_id, k, at, len(p := ids[at:at + capacity]), zlib.crc32(p.tobytes()))
                 for k, at in enumerate(range(0, len(ids), capacity))]
    rows = pack(docs, path, capacity=capacity).collect()
    assert sorted((tuple(r)[:5] for r in rows), key=str) == sorted(want, key=str)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), sum(w[3] for w in want)


def test_packing_is_gapless_and_tight(documents, tokenizer_dir):
    sequences, tokens = check_packed(documents, os.path.join(tokenizer_dir, "word_bpe_49k.json"), 4096)
    assert sequences == -(-tokens // 4096)


def test_packing_of_odd_texts(odd_texts, tokenizer_dir):
    check_packed(odd_texts, os.path.join(tokenizer_dir, "word_bpe_49k.json"), 64)
    assert pack(odd_texts.limit(0), os.path.join(tokenizer_dir, "word_bpe_49k.json")).count() == 0


def test_runs_are_packed_like_single_documents():
    """Best fit by runs gives as many sequences as best fit one by one."""
    rng = np.random.default_rng(5)
    for capacity in (10, 97):
        lengths = np.clip((rng.pareto(1.0, 3000) * capacity / 8).astype(int) + 1, 1, capacity)
        gaps: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [g for g in gaps if g >= length]
            gap = min(fits) if fits else capacity
            if fits:
                gaps.remove(gap)
            gaps.append(gap - length)
        values, counts = np.unique(lengths, return_counts=True)
        places = match_runs(dict(zip(values.tolist(), counts.tolist())), capacity)
        last = places.groupby("length")["rank"].shift(-1)
        n = last.fillna(places["length"].map(dict(zip(values, counts)))) - places["rank"]
        assert int((places["sequence"] + n).max()) == len(gaps)
