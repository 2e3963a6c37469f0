"""A training mix whose share of each source changes as training goes on.

Every source has a schedule: its weight at equally spaced points of the
training, with straight lines between them.  The integral of the schedule is
the source's weight in the whole mix and sets how many of its words are taken.
Up to any point the mix has asked for a known number of them; turned around,
that curve gives the point at which each document of the source is due.
Sorting by it interleaves the sources as scheduled.

All steps are DataFrame operations.  The documents of a source are dealt into
buckets by hash, so the running sum over a large source is many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nftlens.llm.quality import let, words_of
from nftlens.session import shared_dir

RESULTS = ("size", "source_size", "target", "taken", "uses")

#: Hashes have 64 bits; the first 12 name the bucket.
BUCKET_SHIFT = 52


def _segments(schedule: Sequence[float]) -> tuple[float, list[tuple[float, float, float]]]:
    """The integral of a schedule, and its straight lines as (integral before,
    first weight, last weight).  The lines are scaled to an integral of 1."""
    points = [float(x) for x in schedule] * (2 if len(schedule) == 1 else 1)
    if len(points) < 2 or min(points) < 0 or max(points) <= 0:
        raise ValueError(f"a schedule needs weights of at least 0, and one above: {schedule!r}")
    pairs = list(zip(points, points[1:]))
    whole = sum(a + b for a, b in pairs) / 2 / len(pairs)
    lines, before = [], 0.0
    for a, b in pairs:
        lines.append((before, a / whole, b / whole))
        before += (a + b) / 2 / whole / len(pairs)
    return whole, lines


def _schedule_columns(schedules: Sequence[Sequence[float]], turn: Column) -> tuple[Column, Column]:
    """Weight and lines of the schedule whose turn it is."""
    known = [_segments(s) for s in schedules]
    lines = [F.array(*[F.struct(F.lit(x).alias("before"), F.lit(a).alias("first"), F.lit(b).alias("last"),
                                F.lit(i / len(part)).alias("at"), F.lit(1 / len(part)).alias("width"))
                       for i, (x, a, b) in enumerate(part)]) for _, part in known]
    at = (turn % len(known) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(w) for w, _ in known]), at), F.element_at(F.array(*lines), at)


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]], volume: float,
                   most_uses: int) -> DataFrame:
    """Adds ``target`` and ``lines`` to a table of one row per source
    (``unnamed``, ``source``, ``source_size``).

    All targets together are ``volume`` times all words, shared by weight.  A
    target stops at ``most_uses`` times its source; the others share what it
    leaves.  Sources run full in the order of that limit over their weight, so
    one pass over them in this order finds the level at which the rest stand.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(everything.orderBy("unnamed", "source")) - 1
    weight, lines = _schedule_columns(schedules, turn)
    limit = F.col("source_size") * F.lit(float(most_uses))
    filling = everything.orderBy(limit / F.col("weight"), "unnamed", "source")
    earlier = F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1))
    thirsty = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * volume - F.coalesce(earlier, F.lit(0.0))) / thirsty
    share = F.max(F.when(F.col("level") * F.col("weight") < limit, F.col("level"))).over(everything)
    return (sizes.withColumn("turn", turn).withColumn("weight", weight).withColumn("lines", lines)
            .withColumn("level", level)
            # Without a level every source is full; least() passes over the null.
            .withColumn("target", F.least(limit, share * F.col("weight")))
            .select("unnamed", "source", "source_size", "target", "lines"))


def due(lines: Column, part: Column) -> Column:
    """The point of training, from 0 to 1, at which a source has given ``part``
    of its words: the inverse of its schedule's integral."""

    def within(line: Column) -> Column:
        rest = part - line["before"]
        slope = (line["last"] - line["first"]) / line["width"]
        speed = line["first"] + F.sqrt(F.greatest(F.lit(0.0), line["first"] * line["first"] + 2 * slope * rest))
        return line["at"] + F.least(line["width"], F.coalesce(F.try_divide(2 * rest, speed), F.lit(0.0)))

    return let(F.element_at(F.filter(lines, lambda x: x["before"] <= part), -1), within)


def mix_sources(docs: DataFrame, schedules: Sequence[Sequence[float]], volume: float = 1.5,
                most_uses: int = 2, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", keep: Sequence[str] = (), seed: int = 0) -> DataFrame:
    """How a training mix uses every row of ``docs``, in order of first use.

    ``schedules`` go to the sources in turn, ordered by code point with null
    last; a constant weight is a schedule of one number.  The mix holds
    ``volume`` times all words, at most ``most_uses`` times those of a source.

    Returns ``id_col``, the columns in ``keep``, ``size`` (words),
    ``source_size``, ``target`` (words to take from the source), ``taken`` (words
    taken from the row) and ``uses``: an array of ``position`` (from 0 to 1) and
    ``words``.  A source is read in an order drawn from ``seed``, again from the
    start when it is through, and its last document is cut where the target is
    reached.  Rows that are never used come last.  Null and empty texts have no
    words and no uses; null sources are one source; repeated rows are rows of
    their own; an empty table gives an empty result.  Columns in ``keep`` that have
    the name of a result give way to it.
    """
    shared_dir(docs.sparkSession)
    kept = [id_col, *(c for c in dict.fromkeys(keep) if c != id_col and c not in RESULTS)]
    row = docs.select(F.struct(*kept).alias("kept"), F.col(source_col).cast("string").alias("source"),
                      F.coalesce(text_col, F.lit("")).alias("text"), F.col(id_col).alias("id"))
    rows = row.select(
        "kept", F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("source"),
        F.size(words_of(F.col("text"))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "id", "text").alias("draw"))
    rows = rows.withColumn("bucket", F.shiftright("draw", BUCKET_SHIFT)).checkpoint()

    source, bucket = ["unnamed", "source"], ["unnamed", "source", "bucket"]
    stocks = rows.groupBy(*bucket).agg(F.sum("size").alias("stock"))
    targets = source_targets(stocks.groupBy(*source).agg(F.sum("stock").alias("source_size")),
                             schedules, volume, most_uses)
    earlier = F.sum("stock").over(
        Window.partitionBy(*source).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    buckets = stocks.select(*bucket, F.coalesce(earlier, F.lit(0)).alias("earlier")).join(targets, source)
    inside = F.sum("size").over(
        Window.partitionBy(*bucket).orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("inside", F.coalesce(inside, F.lit(0))).join(buckets, bucket)
              .withColumn("start", F.col("earlier") + F.col("inside"))
              .withColumn("goal", F.round("target").cast("long")))

    def use(nth: Column) -> Column:
        start = nth * F.col("source_size") + F.col("start")
        return F.struct(due(F.col("lines"), start / F.col("goal")).alias("position"),
                        F.least(F.col("size"), F.col("goal") - start).alias("words"))

    nths = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(most_uses - 1).cast("long")),
                    lambda n: n * F.col("source_size") + F.col("start") < F.col("goal"))
    uses = F.when(F.col("size") > 0, F.transform(nths, use)).otherwise(F.transform(F.slice(nths, 1, 0), use))
    planned = placed.select(
        "kept", "size", "source_size", "target", uses.alias("uses"), "draw",
    ).withColumn("taken", F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + u["words"]))
    return (planned.orderBy(F.get("uses", F.lit(0))["position"].asc_nulls_last(), "draw")
            .select("kept.*", *RESULTS))


def training_order(mix: DataFrame) -> DataFrame:
    """The rows of a mix once for every use, with ``position`` and ``words`` in
    place of ``uses``, in the order of training."""
    others = [c for c in mix.columns if c != "uses"]
    return (mix.select(*others, F.explode("uses").alias("use"))
            .select(*others, "use.position", "use.words").orderBy("position"))
