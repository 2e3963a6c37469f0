"""Near-duplicate documents by ProbMinHash signatures.

A document is a set of shingles (five words in a row), weighted by how often
they occur.  Its signature comes from one Poisson process for each shingle,
whose rate is the weight: every arrival goes to a random register, the
earliest arrival in a register is kept, and a process ends once it can't be
early enough for any register.  Two signatures agree in a register with a
probability that is the probability Jaccard similarity of the documents.

Texts with equal shingles share a fingerprint and are one node from the
start, so thousands of copies cost no more than one.  Nodes whose signatures
agree in a band meet in a bucket.  Buckets are cut into blocks of bounded
size, and tasks compare exact shingles within them; they return links that
connect what is similar, not pairs.  First, blocks of a few bands are compared
alone, which connects most of each class.  Then the nodes of every bucket that
are still apart from its largest part are compared with all others, so no link
is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nftlens.llm.arrow_text import mix, ngrams, slices, words
from nftlens.session import shared_dir, ship_package

SHINGLE = 5
SIMILARITY = 0.8

#: 24 bands of 5 registers miss a pair of similarity 0.8 once in 14,000 times.
BANDS, BAND_SIZE = 24, 5
REGISTERS = BANDS * BAND_SIZE

#: The bands whose blocks are compared alone at first.
FIRST_BANDS = 3

#: Nodes in a block.
BLOCK = 512

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int = SHINGLE
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owning text, 48-bit hash and count of the distinct shingles of each
    text, in order.  A text of fewer words is one shingle."""
    n_words = np.diff(bounds)
    each = np.maximum(n_words - size + 1, 0)
    owner = np.repeat(np.arange(len(each)), each)
    at = np.arange(len(owner)) + np.repeat(bounds[:-1] - np.cumsum(each) + each, each)
    value = ngrams(hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        whole = [ngrams(hashes[bounds[i]:bounds[i + 1]], int(n_words[i]))[0] for i in short]
        owner, value = np.r_[owner, short], np.r_[value, np.array(whole, np.uint64)]
    # With the owner in the upper bits, one sort orders by both.
    keys = np.sort(value >> np.uint64(16) | owner.astype(np.uint64) << np.uint64(48))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    counts = np.diff(np.r_[first, len(keys)])
    keys = keys[first]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(0xFFFFFFFFFFFF), counts


def signatures(owner: np.ndarray, value: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The shingle in each of the registers of each text."""
    earliest = np.full(texts * REGISTERS, np.inf)
    winner = np.zeros(texts * REGISTERS, np.uint64)
    time, state = np.zeros(len(value)), mix(value + _STEP)
    while len(value):
        state = state + _STEP
        random = mix(state)
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / weight
        slot = owner * REGISTERS + (mix(random) >> np.uint64(32)).astype(np.int64) % REGISTERS
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        winner[slot[won]] = value[won]
        latest = earliest.reshape(texts, REGISTERS).max(axis=1)
        on = time < latest[owner]
        owner, value, weight, time, state = owner[on], value[on], weight[on], time[on], state[on]
    return winner.reshape(texts, REGISTERS)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint and band keys of the texts in the last column."""
    for batch in batches:
        prints, bands = [], []
        for _, data, bounds in slices(batch.column(batch.num_columns - 1)):
            hashes, _, at = words(data, bounds)
            owner, value, count = shingles(hashes, at)
            texts = len(bounds) - 1
            cut = np.searchsorted(owner, np.arange(texts + 1))
            both = np.empty((texts, 2), np.uint64)
            for i in (0, 1):
                total = np.zeros(len(value) + 1, np.uint64)
                np.cumsum(mix(value * np.uint64(2) + np.uint64(i)) * count.astype(np.uint64), out=total[1:])
                both[:, i] = total[cut[1:]] - total[cut[:-1]]
            signature = signatures(owner, value, count.astype(np.float64), texts)
            keys = np.zeros((texts, BANDS), np.uint64)
            for i in range(BAND_SIZE):
                keys = mix(keys + signature.reshape(texts, BANDS, BAND_SIZE)[:, :, i] + _STEP)
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
            empty = np.diff(at) == 0
            for i in range(texts):
                prints.append(None if empty[i] else both[i].tobytes())
                bands.append(None if empty[i] else keys[i].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=[*batch.schema.names[:-1], "node", "bands"])


def packed_counts(count: np.ndarray) -> np.ndarray:
    """Counts in 16 bits: exact up to 32,767, and beyond that as a power of two
    with ten more binary digits, which is right to a thousandth."""
    count = count.astype(np.uint64)
    power = np.floor(np.log2(np.maximum(count, 1 << 15).astype(np.float64))).astype(np.uint64)
    digits = (count >> (power - np.uint64(10))) & np.uint64(0x3FF)
    return np.where(count < 1 << 15, count, np.uint64(1 << 15) | (power - np.uint64(15)) << np.uint64(10) | digits)


def counts_of(packed: np.ndarray) -> np.ndarray:
    """The counts in the last 16 bits of packed shingles."""
    low = packed & np.uint64(0xFFFF)
    large = ((low & np.uint64(0x3FF)) + np.uint64(0x400)) << ((low >> np.uint64(10) & np.uint64(0x1F)) + np.uint64(5))
    return np.where(low < 1 << 15, low, large).astype(np.float64)


def _node_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles and counts of the texts in the last column, as bytes."""
    for batch in batches:
        out: list[bytes] = []
        for _, data, bounds in slices(batch.column(batch.num_columns - 1)):
            hashes, _, at = words(data, bounds)
            owner, value, count = shingles(hashes, at)
            # 48 bits of hash and 16 of count in one number
            packed = value << np.uint64(16) | packed_counts(count)
            cut = np.searchsorted(owner, np.arange(len(bounds)))
            out += [packed[cut[i]:cut[i + 1]].tobytes() for i in range(len(bounds) - 1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["node", "shingles"])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of two packed, sorted shingle sets.

    For equal counts this is the share of common shingles among all.
    """
    x, y = a >> np.uint64(16), b >> np.uint64(16)
    at = np.searchsorted(y, x)
    at[at == len(y)] = 0
    common = y[at] == x
    if not common.any():
        return 0.0
    p, q = counts_of(a), counts_of(b)
    p_own, q_own = p[common], q[at[common]]
    order = np.argsort(q_own / p_own, kind="stable")
    p_own, q_own = p_own[order], q_own[order]
    # A shingle with ratio r = q/p: others count p where their ratio is lower, else q.
    lower = p.sum() - p_own.sum() + np.cumsum(p_own)
    higher = q.sum() - np.cumsum(q_own)
    return float((1.0 / (lower / p_own + higher / q_own)).sum())


def _block_links(frame: pd.DataFrame, similar: float) -> pd.DataFrame:
    """Links that connect the similar nodes of one block.

    Nodes connected already, here or before, are not compared again, so at
    least one of any two that are lies outside the largest connected part.
    """
    frame = frame.drop_duplicates("node")
    names, first = np.unique(np.array(frame["label"].tolist(), object), return_inverse=True)
    part = first.copy()
    sets = [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    packed = np.concatenate(sets)
    terms, term = np.unique(packed >> np.uint64(16), return_inverse=True)
    counts = counts_of(packed)
    totals, single = np.add.reduceat(counts, starts), np.maximum.reduceat(counts, starts) == 1
    here = np.zeros(len(terms))
    for i in np.flatnonzero(part != np.bincount(part).argmax()):
        if (part == part[i]).all():
            continue
        own = slice(starts[i], starts[i] + sizes[i])
        here[term[own]] = counts[own]
        met = here[term]
        here[term[own]] = 0
        common = np.add.reduceat(met > 0, starts, dtype=np.int64)
        # The similarity is 1 / (x + y - 1) at most, where 1 / x and 1 / y are the weights of the
        # common shingles in either text; without repeated shingles it is just that.
        with np.errstate(divide="ignore"):
            most = 1 / (totals[i] / np.add.reduceat(met, starts)
                        + totals / np.add.reduceat((met > 0) * counts, starts) - 1 - 1e-9)
        most = np.where(single & single[i], common / (sizes + sizes[i] - common), most)
        for j in np.flatnonzero((part != part[i]) & (most >= similar)):
            if part[i] != part[j] and (single[i] and single[j] or similarity(sets[i], sets[j]) >= similar):
                low, high = sorted((part[i], part[j]))
                part[part == high] = low
    # Parts are numbered in the order of labels: each label is linked with the least of its part.
    moved, at = np.unique(first[part != first], return_index=True)
    return pd.DataFrame({"a": names[moved], "b": names[part[part != first][at]]})


def _stored(frame: DataFrame) -> DataFrame:
    """The frame written to the shared folder and read back.  Unlike a
    checkpoint, it brings no constraints along, which would double each round."""
    spark = frame.sparkSession
    path = f"{shared_dir(spark)}/labels/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """(``node``, ``label``) of all ends of links: the smallest node that each
    is connected with.

    Every round gives each node the smallest label among its neighbours and
    then the label of that label, so long chains close in a few rounds.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    new = _stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                  .select("node", F.least("node", "b").alias("label"), F.lit(True).alias("moved")))
    while not new.where("moved").isEmpty():
        labels = new.select("node", "label")
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        step = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        new = _stored(step.join(jump, "next").select(
            "node", F.least("next", "far").alias("least"), "label")
            .select("node", F.col("least").alias("label"), (F.col("least") != F.col("label")).alias("moved")))
    return new.select("node", "label")


def _labelled(nodes: DataFrame, labels: DataFrame, node: str = "node") -> DataFrame:
    """``nodes`` with the label of each ``node``, which is its own where it has none."""
    known = labels.select(F.col("node").alias("_node"), F.col("label").alias("_label"))
    return (nodes.join(known, F.col(node) == F.col("_node"), "left")
            .withColumn("label", F.coalesce("_label", node)).drop("_node", "_label"))


def _blocks(n: str) -> Column:
    return F.ceil(F.col(n) / BLOCK).cast("int")


def _dealt(n: str) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), F.col(n)).cast("int")


def _links(cells: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """Links between the similar nodes that meet in (``bucket``, ``one``, ``two``)."""
    return (cells.select("bucket", "one", "two", "node", "label").join(sets, "node")
            .groupBy("bucket", "one", "two")
            .applyInPandas(lambda f: _block_links(f, similar), "a binary, b binary").checkpoint())


def _first_links(members: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """Links within the blocks of each bucket.  The bucket's least node is in
    all of its blocks, so most of what is similar is connected through it."""
    buckets = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("lead"),
                                             F.bit_xor(F.xxhash64("node")).alias("nodes"))
               .groupBy("n", "lead", "nodes").agg(F.min("bucket").alias("bucket"))
               .select("bucket", "lead", _blocks("n").alias("blocks")))
    dealt = members.join(buckets, "bucket").withColumn("one", F.explode(
        F.when(F.col("node") == F.col("lead"), F.sequence(F.lit(0), F.col("blocks") - 1))
        .otherwise(F.array(_dealt("blocks")))))
    return _links(dealt.withColumn("two", F.col("one")).withColumn("label", F.col("node")), sets, similar)


def _other_links(members: DataFrame, labels: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """Links between all similar nodes that share a bucket and aren't connected yet.

    Two such nodes aren't both in the largest part of the bucket.  So the
    blocks of all other nodes meet each other and the blocks of that part,
    whose own blocks needn't meet.  Buckets with the same nodes count once.
    """
    now = _labelled(members, labels).checkpoint()
    parts = now.groupBy("bucket", "label").agg(
        F.count("*").alias("n"), F.min("node").alias("lead"), F.bit_xor(F.xxhash64("node")).alias("nodes"))
    open_buckets = (
        parts.groupBy("bucket").agg(
            F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("main"),
            F.min("lead").alias("lead"), F.bit_xor("nodes").alias("nodes"))
        .where("n > main.n").groupBy("n", "lead", "nodes").agg(F.min(F.struct("bucket", "main")).alias("one"))
        .select("one.bucket", F.col("one.main.label").alias("main"), F.col("one.main.n").alias("inside"),
                (F.col("n") - F.col("one.main.n")).alias("outside"))
        .select("bucket", "main", _blocks("inside").alias("inside"), _blocks("outside").alias("outside")))
    # Blocks of other nodes come first, those of the largest part after them.
    dealt = now.join(open_buckets, "bucket").withColumn("within", F.col("label") == F.col("main"))
    dealt = dealt.withColumn("block", F.when(F.col("within"), F.col("outside") + _dealt("inside")).otherwise(_dealt("outside")))
    last = F.when(F.col("within"), F.col("outside")).otherwise(F.col("outside") + F.col("inside")) - 1
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), last))).where("other != block")
    return _links(met.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")),
                  sets, similar)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similar: float = SIMILARITY) -> DataFrame:
    """``id_col``, ``class_id`` and ``class_size`` for every row of ``docs``.

    Rows whose texts are connected by similarities of at least ``similar``
    form a class, named by its smallest id.  Words are compared as in
    ``arrow_text.words``; a text of fewer than five words is one shingle.
    A text without words (null and empty ones too) is a class of its own.
    Repeated rows are copies of each other; a class without any id has a null
    class id; an empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    # Texts are found again by id and hash, as only those in buckets are compared.
    keyed = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"),
                        F.col(text_col).alias("_text"))
    sketches = keyed.mapInArrow(_sketches, T.StructType([
        *keyed.schema[:2], T.StructField("node", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType()))])).checkpoint()
    worded = sketches.where("node is not null")
    nodes = worded.groupBy("node").agg(F.min(F.struct("_hash", "_id", "bands")).alias("one"))
    members = nodes.select("node", F.posexplode("one.bands").alias("band", "bucket"),
                           F.col("one._hash").alias("_own_hash"), F.col("one._id").alias("_own_id"))
    shared = (members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low != high").select("bucket").checkpoint())
    members = members.join(shared, "bucket").checkpoint()
    wanted = members.select("node", "_own_hash", "_own_id").distinct()
    sets = (keyed.join(wanted.hint("shuffle_hash"), (F.col("_hash") == F.col("_own_hash"))
                       & F.col("_id").eqNullSafe(F.col("_own_id")))
            .select("node", "_text").mapInArrow(_node_shingles, "node binary, shingles binary")
            .checkpoint())
    members = members.select("bucket", "node", "band")
    labels = connected(_first_links(members.where(F.col("band") < FIRST_BANDS), sets, similar))
    merged = connected(_other_links(members, labels, sets, similar))
    least = worded.groupBy("node").agg(F.min("_id").alias("least"), F.count("*").alias("n"))
    classes = _labelled(_labelled(least, labels).withColumnRenamed("label", "part"), merged, "part").checkpoint()
    named = classes.groupBy("label").agg(F.min("least").alias("class_id"),
                                         F.sum("n").alias("class_size")).checkpoint()
    names = classes.join(named, "label").select("node", "class_id", "class_size").checkpoint()
    alone = sketches.where("node is null").select(
        "_id", F.col("_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return (worded.join(names, "node").select("_id", "class_id", "class_size")
            .unionByName(alone).withColumnRenamed("_id", id_col))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     similar: float = SIMILARITY) -> DataFrame:
    """The row with the smallest id of each near-duplicate class of ``docs``,
    with all its columns.  Rows with the same id and text are one."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    classes = near_duplicate_classes(docs.select(key.alias("_key"), text_col), "_key", text_col, similar)
    first = classes.where("_key = class_id").select(F.col("_key").alias("_first")).distinct()
    kept = docs.withColumn("_key", key)
    return (kept.join(first, F.col("_key") == F.col("_first"), "left_semi")
            .dropDuplicates(["_key"]).select(*docs.columns))
