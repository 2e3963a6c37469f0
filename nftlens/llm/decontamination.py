"""Benchmark decontamination by winnowed fingerprints.

Of every few consecutive n-grams of words, the one with the smallest hash is
a fingerprint.  Two texts that share a long enough passage share the
fingerprints inside it, so joining the fingerprints of the documents with
those of the benchmark misses no shared passage.  Each match is then extended
over the words around it to find which windows of the item really occur.

Tasks drop document fingerprints that a bit table of benchmark fingerprints
rules out; the table has a fixed size, so only matches and a few chance hits
are shuffled, however large either side is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nftlens.llm.arrow_text import ngrams, slices, words
from nftlens.session import shared_dir, ship_package

WINDOW = 10
GRAM = 5

#: Bits of the table that rules fingerprints out: 8 MB.
TABLE_BITS = 26

HITS = T.ArrayType(T.StructType([
    T.StructField("fingerprint", T.LongType()),
    T.StructField("at", T.LongType()),
    T.StructField("first", T.LongType()),
    T.StructField("words", T.ArrayType(T.LongType())),
]))


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions of the n-grams that are smallest in some run of ``width``."""
    if len(grams) < width:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(grams, width).min(axis=1) if width > 1 else grams
    padded = np.zeros(len(least) + 2 * (width - 1), grams.dtype)
    padded[width - 1:width - 1 + len(least)] = least
    most = padded[:len(grams)].copy()
    for i in range(1, width):
        np.maximum(most, padded[i:i + len(grams)], out=most)
    return np.flatnonzero(grams == most)


def fingerprints(hashes: np.ndarray, bounds: np.ndarray, gram: int,
                 width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of texts and their positions among all words.

    ``bounds`` are the word bounds of the texts.  N-grams across a bound
    never count.  Any ``gram + width - 1`` words in a row hold a fingerprint.
    """
    grams = ngrams(hashes, gram)
    across = np.zeros(len(grams) + 1, bool)
    for back in range(1, gram):
        at = bounds[1:-1] - back
        across[at[(at >= 0) & (at < len(grams))]] = True
    grams[across[:-1]] = np.iinfo(np.uint64).max
    at = winnow(grams, width)
    at = at[~across[at]]
    # The gram size is part of the value: 3 words never match 5.
    return grams[at] ^ np.uint64(gram), at


def _item_rows(batches: Iterator[pa.RecordBatch], window: int, gram: int) -> Iterator[pa.RecordBatch]:
    """A row for each fingerprint of the items, with the words of all windows
    around it and its place among them."""
    for batch in batches:
        out = []
        for first, data, bounds in slices(batch.column(1)):
            hashes, _, at_word = words(data, bounds)
            for i in range(len(bounds) - 1):
                own = hashes[at_word[i]:at_word[i + 1]]
                if not len(own):
                    continue
                size = min(window, len(own))
                n = gram if size == window else size
                marks, at = fingerprints(own, np.array([0, len(own)]), n, size - n + 1)
                item = batch.column(0)[first + i].as_py()
                for m, a in zip(marks.view(np.int64).tolist(), at.tolist()):
                    begin = max(0, a + n - size)
                    out.append({"fingerprint": m, "item": item, "size": size, "item_at": a - begin,
                                "item_words": own[begin:a + size].view(np.int64)})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("fingerprint", pa.int64()), ("item", batch.schema[0].type), ("size", pa.int32()),
            ("item_at", pa.int64()), ("item_words", pa.list_(pa.int64()))]))


def _document_rows(batches: Iterator[pa.RecordBatch], table: np.ndarray, sizes: list[int],
                   window: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Number of words of each text and the fingerprints that may match, each
    with the words around it."""
    for batch in batches:
        counts, hits = [], []
        for _, data, bounds in slices(batch.column(1)):
            hashes, _, at_word = words(data, bounds)
            counts.append(np.diff(at_word))
            found: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
            for size in sizes:
                n = gram if size == window else size
                marks, at = fingerprints(hashes, at_word, n, size - n + 1)
                slot = marks >> np.uint64(64 - TABLE_BITS)
                maybe = np.flatnonzero(table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                for k in maybe:
                    text = int(np.searchsorted(at_word, at[k], side="right")) - 1
                    begin, end = int(at_word[text]), int(at_word[text + 1])
                    first = max(begin, int(at[k]) + n - size)
                    found[text].append({
                        "fingerprint": int(marks[k:k + 1].view(np.int64)[0]), "at": int(at[k]) - begin,
                        "first": first - begin,
                        "words": hashes[first:min(end, int(at[k]) + size)].view(np.int64)})
            hits += found
        n_words = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        kind = pa.list_(pa.struct([("fingerprint", pa.int64()), ("at", pa.int64()),
                                   ("first", pa.int64()), ("words", pa.list_(pa.int64()))]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(hits, kind)],
            names=[batch.schema.names[0], "n_words", "hits"])


def _extended(size, at, first, found, item_at, item_words) -> list[int]:
    """Document words inside windows of the item that contain the match."""
    shift = at - item_at  # where the item's words begin in the document
    low, high = at, at + 1
    while low > first and low - shift > 0 and found[low - 1 - first] == item_words[low - 1 - shift]:
        low -= 1
    last = first + len(found)
    while high < last and high - shift < len(item_words) and found[high - first] == item_words[high - shift]:
        high += 1
    return [low, high] if found[at - first] == item_words[item_at] and high - low >= size else []


def _extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in
                   ("size", "at", "first", "words", "item_at", "item_words")]
        spans = [_extended(*row) for row in zip(*columns)]
        keep = pa.array([bool(s) for s in spans], pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [batch.column("_row"), batch.column("item"),
             pa.array([s[0] if s else None for s in spans], pa.int64()),
             pa.array([s[1] if s else None for s in spans], pa.int64())],
            names=["_row", "item", "low", "high"]).filter(keep)


def bit_table(items: DataFrame) -> np.ndarray:
    """The bits of all fingerprints, as bytes.  Spark folds them into at most
    2^20 words before they reach the driver."""
    slot = F.shiftrightunsigned("fingerprint", 64 - TABLE_BITS)
    rows = (items.select(slot.alias("slot"))
            .groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")))
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for word, bits in rows.toLocalIterator():
        table[word] = bits
    return table.view(np.uint8)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Words of each document that lie in passages of benchmark items.

    A passage is ``window`` words in a row of an item, or the whole item if it
    has fewer.  Words are runs of ASCII letters, digits and other characters
    beyond ASCII; the case of ASCII letters does not matter.  Returns
    ``id_col``, ``n_words``, ``n_hit`` and ``items`` (the distinct ids of the
    items that occur, sorted as strings) for every row of ``docs``, in no
    order.  Null and empty texts have no words, on either side; repeated rows
    and repeated or null ids are judged row by row; without items nothing is
    hit; other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    bench = benchmark.select(F.col(item_id_col).cast("string").alias("item"), item_text_col)
    items = bench.mapInArrow(
        lambda b: _item_rows(b, window, gram),
        "fingerprint long, item string, size int, item_at long, item_words array<long>").checkpoint()
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    table = spark.sparkContext.broadcast(bit_table(items))
    narrow = docs.select(F.col(id_col).alias("_id"), text_col)
    scanned = (narrow.mapInArrow(lambda b: _document_rows(b, table.value, sizes, window, gram),
                                 T.StructType([narrow.schema[0], T.StructField("n_words", T.LongType()),
                                               T.StructField("hits", HITS)]))
               .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    matches = (scanned.select("_row", F.inline("hits")).join(items, "fingerprint")
               .mapInArrow(_extend_batches, "_row long, item string, low long, high long"))
    # Overlapping spans: count each word once, and name each item once.
    hit = (matches.groupBy("_row").agg(F.collect_set(F.struct("low", "high")).alias("spans"),
                                       F.collect_set("item").alias("items"))
           .select("_row", "items", F.aggregate(
               F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
               lambda acc, s: F.struct(
                   F.greatest(acc["end"], s["high"]).alias("end"),
                   (acc["n"] + F.greatest(F.lit(0), s["high"] - F.greatest(s["low"], acc["end"]))).alias("n")),
               lambda acc: acc["n"]).alias("n_hit")))
    return (scanned.select("_row", "_id", "n_words").join(hit, "_row", "left")
            .select(F.col("_id").alias(id_col), "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.array_sort("items"), F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all columns."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    found = find_contamination(docs.select(key.alias("_key"), text_col), benchmark, "_key", text_col)
    hit = found.where("n_hit > 0").select(F.col("_key").alias("_hit")).distinct()
    return docs.join(hit, key == F.col("_hit"), "left_anti")
