"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are tokenized where they lie and leave only narrow rows, one for
each piece of at most ``capacity`` tokens.  These are sorted by length over
the cluster.  Rounds then match them with gaps in open sequences, longest
documents first: a round takes all unplaced documents of one length, sweeps
the gaps upwards for the smallest that holds them (their successor), gives
the gaps to documents by rank, and updates the gaps.  Documents of equal
length, and gaps of equal size, are interchangeable, so rounds work on runs
of them: (length, number of documents) and (gap, first sequence, number of
sequences).  There are at most ``capacity`` runs of documents, whatever the
size of the corpus; tasks then place each document by its rank in its run.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nftlens.llm import tokenizer_cache
from nftlens.llm.arrow_text import utf8_buffer
from nftlens.session import shared_dir, ship_package

CACHE_ENTRIES = 1_200_000
LONGEST_KEPT = 48

#: Small letters that are one pre-token and that normalization leaves alone.
LETTERS = re.compile("[a-zß-öø-ÿ]+")

PIECE = T.StructType([
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
])


class ChunkIds(dict):
    """Token ids (little-endian, 32 bits each) of chunks between ASCII white
    space.  The tokenizer never joins text across white space, so the ids of
    a text are those of its chunks in order."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = tokenizer_cache.load(definition)
        self.model = self.tokenizer.model

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8", "replace")
        low = text.lower()
        if LETTERS.fullmatch(low):
            ids = self.packed(t.id for t in self.model.tokenize(tokenizer_cache.byte_level(low.encode())))
        elif text[-1] in ".," and LETTERS.fullmatch(low[:-1]):
            ids = self[chunk[:-1]] + self[chunk[-1:]]
        else:
            ids = self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(chunk) <= LONGEST_KEPT:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[chunk] = ids
        return ids

    @staticmethod
    def packed(ids) -> bytes:
        return np.fromiter(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _chunk_ids(definition: str) -> ChunkIds:
    return ChunkIds(definition)


def cut_batches(batches: Iterator[pa.RecordBatch], definition: str, capacity: int,
                end_id: int) -> Iterator[pa.RecordBatch]:
    """A row for each piece of the texts in the last column; the other columns
    are repeated."""
    ids_of = _chunk_ids(definition).__getitem__
    end, width = ChunkIds.packed([end_id]), 4 * capacity
    for batch in batches:
        data, bounds = utf8_buffer(batch.column(batch.num_columns - 1))
        text = data.tobytes()
        rows, pieces, lengths, sums = [], [], [], []
        for i in range(len(bounds) - 1):
            ids = b"".join(map(ids_of, text[bounds[i]:bounds[i + 1]].split())) + end
            for piece, at in enumerate(range(0, len(ids), width)):
                part = ids[at:at + width]
                rows.append(i)
                pieces.append(piece)
                lengths.append(len(part) // 4)
                sums.append(zlib.crc32(part))
        kept = [c.take(pa.array(rows, pa.int64())) for c in batch.columns[:-1]]
        piece = np.array(pieces, np.int32)
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(piece), pa.array(piece.astype(np.int64) * capacity),
             pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
            names=[*batch.schema.names[:-1], *PIECE.names])


def match_runs(lengths: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for all documents, from the number of documents of each length.

    Columns: ``length``, ``rank`` (of the first document in its run),
    ``sequence`` (of that document) and ``offset``.  The next documents of the
    run go to the next sequences, up to the next row of the same length.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    free = np.zeros(capacity + 1, bool)
    sequences, places = 0, []
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            gap = length + int(free[length:].argmax())
            if free[gap]:
                first, n = gaps[gap].pop()
                if n > left:
                    gaps[gap].append((first + left, n - left))
                free[gap] = bool(gaps[gap])
            else:  # no gap is left for this length: open as many sequences as it fills
                each = capacity // length
                gap, first, n = capacity, sequences, -(-left // each)
                sequences += n
            n = min(n, left)
            places.append((length, rank, first, capacity - gap))
            if gap > length:
                gaps[gap - length].append((first, n))
                free[gap - length] = True
            rank, left = rank + n, left - n
    return pd.DataFrame(places, columns=["length", "rank", "sequence", "offset"], dtype="int64")


def place_batches(frames: Iterator[pd.DataFrame], places: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Sequence and offset of each row from its length and rank."""
    shift = 1 << 46
    runs = places.sort_values(["length", "rank"])
    keys = (runs["length"] * shift + runs["rank"]).to_numpy()
    for frame in frames:
        at = np.searchsorted(keys, frame["length"] * shift + frame["_rank"], side="right") - 1
        run = runs.iloc[at].reset_index(drop=True)
        yield frame.drop(columns="_rank").assign(
            sequence_id=run["sequence"].to_numpy() + frame["_rank"].to_numpy() - run["rank"].to_numpy(),
            offset=run["offset"].to_numpy())


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """Adds ``_rank``, from 0, among the pieces of the same length.

    The sort spreads a frequent length over many tasks.  A task numbers its
    own rows, and starts after those of the same length in earlier tasks.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = (pieces.repartitionByRange(parts, "length", "_id", "start")
             .withColumn("_part", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("_part", "length").agg(F.count("*").alias("_n"))
               .select("_part", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    # A length has a row here for each task it spans: as many rows as tasks and lengths together.
    starts = {(r[0], r[1]): r[2] for r in offsets.where("_before > 0").toLocalIterator()}
    schema = T.StructType([*[f for f in dealt.schema if f.name != "_part"],
                           T.StructField("_rank", T.LongType())])

    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, int] = {}
        for frame in frames:
            if frame.empty:
                continue
            part = int(frame["_part"].iloc[0])
            first = [seen.get(x, starts.get((part, x), 0)) for x in frame["length"]]
            rank = frame.groupby("length").cumcount().to_numpy() + np.array(first, np.int64)
            seen |= dict(zip(frame["length"], (rank + 1).tolist()))
            yield frame.drop(columns="_part").assign(_rank=rank)

    return dealt.mapInPandas(number, schema)


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pieces of all rows of ``docs`` with their places in sequences.

    A document is the token ids of its text followed by ``end_id``.  Only
    longer ones are cut, into pieces of ``capacity`` tokens and a rest.
    Returns ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  A null or empty text is a document of
    one token, ``end_id``; repeated rows are documents of their own; null ids
    stay null; an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    narrow = docs.select(F.col(id_col).alias("_id"), text_col)
    pieces = narrow.mapInArrow(
        lambda b: cut_batches(b, definition.value, capacity, end_id),
        T.StructType([narrow.schema[0], *PIECE.fields])).checkpoint()
    ranked = ranked_by_length(pieces)
    lengths = {r[0]: r[1] for r in ranked.groupBy("length").count().collect()}
    places = spark.sparkContext.broadcast(match_runs(lengths, capacity))
    schema = T.StructType([*[f for f in ranked.schema if f.name != "_rank"],
                           T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    placed = ranked.mapInPandas(lambda f: place_batches(f, places.value), schema)
    return placed.withColumnRenamed("_id", id_col)
