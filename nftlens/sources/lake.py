"""The layered lake: dated snapshots of every table.

Layout: ``<root>/<layer>/<table>/run_date=YYYY-MM-DD/[NFT=<collection>/]``.
A run writes its own date directory, so re-running a date replaces that
date only and every other date survives.  Collection partitions use Spark's
own partition-value escaping, so names with spaces or Unicode round-trip.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _day(run_date) -> str:
    if isinstance(run_date, (dt.date, dt.datetime)):
        return run_date.strftime("%Y-%m-%d")
    return str(dt.date.fromisoformat(str(run_date)))


#: Compression of stored tables.  Wallet addresses and ids take a quarter less than with Spark's default.
CODEC = "zstd"

_INFER = "spark.sql.sources.partitionColumnTypeInference.enabled"

# Jobs of one program read the lake from several driver threads at once; the
# setting below is session-wide, so its blocks take turns (they only resolve
# a read's file listing, not run jobs).
_INFER_LOCK = threading.RLock()


@contextmanager
def string_partitions(spark: SparkSession) -> Iterator[None]:
    """Read partition values as strings while the block runs (a collection
    named '1234' must stay text), then restore the session setting."""
    with _INFER_LOCK:
        old = spark.conf.get(_INFER, None)
        spark.conf.set(_INFER, "false")
        try:
            yield
        finally:
            if old is None:
                spark.conf.unset(_INFER)
            else:
                spark.conf.set(_INFER, old)


def table_root(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def snapshot_path(root: str, layer: str, table: str, run_date) -> str:
    return f"{table_root(root, layer, table)}/run_date={_day(run_date)}"


def write_snapshot(df: DataFrame, root: str, layer: str, table: str, run_date,
                   partition_by: Sequence[str] = (), gathered: bool = False) -> str:
    """Replace one date of a table (static overwrite of the date directory).

    Rows that are read from files by collection are ``gathered`` already and
    are written without a shuffle."""
    path = snapshot_path(root, layer, table, run_date)
    if partition_by and not gathered:
        # One shuffle groups each collection's rows into few files; adaptive
        # execution splits a collection that is too large for one file.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_collection_partition(df: DataFrame, root: str, layer: str, table: str, run_date,
                               collection: str) -> str:
    """Replace one collection's partition of one date and nothing else.

    ``df`` holds the new rows of that collection (without the NFT column).
    Without rows there is no partition to write, so the files of the old one
    are replaced by an empty one.
    """
    spark, path = df.sparkSession, snapshot_path(root, layer, table, run_date)
    if not df.isEmpty():
        (df.withColumn("NFT", F.lit(collection)).write.mode("overwrite").option("compression", CODEC)
         .option("partitionOverwriteMode", "dynamic").partitionBy("NFT").parquet(path))
        return path
    old = (read_snapshot(spark, root, layer, table, run_date).where(F.col("NFT").eqNullSafe(collection))
           .select("_metadata.file_path").first())
    if old is not None:
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(old[0])).getParent().toString()
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(folder)
    return path


def read_snapshot(spark: SparkSession, root: str, layer: str, table: str, run_date,
                  schema=None) -> DataFrame:
    """One date of a table; collection partitions (if any) come back as a
    string ``NFT`` column.  Passing the known ``schema`` skips reading file
    footers to infer it."""
    path = snapshot_path(root, layer, table, run_date)
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    with string_partitions(spark):
        return reader.parquet(path)


def read_table_all_dates(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """Every date of a table, with ``run_date`` (and ``NFT``) as string
    partition columns; filter on them to prune directories."""
    with string_partitions(spark):
        return spark.read.parquet(table_root(root, layer, table))


def read_collection(spark: SparkSession, root: str, layer: str, table: str, run_date,
                    collection: str) -> DataFrame:
    """One collection of one date, without the NFT column (partition pruned)."""
    return (read_snapshot(spark, root, layer, table, run_date)
            .where(F.col("NFT") == collection).drop("NFT"))


def collections_union(spark: SparkSession, root: str, layer: str, table: str,
                      run_date) -> DataFrame:
    """Every collection of one date as one table without the NFT column
    (duplicates kept)."""
    return read_snapshot(spark, root, layer, table, run_date).drop("NFT")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, and the path, as Spark's storage layer has them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none where it doesn't exist."""
    fs, parent = hadoop_path(spark, path)
    found = fs.listStatus(parent) if fs.exists(parent) else []
    return sorted(f.getPath().getName() for f in found if f.isDirectory())


def stored_tables(spark: SparkSession, root: str, layers: Sequence[str]) -> dict[str, list[tuple[str, str]]]:
    """Run dates of a lake, each with its ``(layer, table)`` pairs."""
    dates: dict[str, list[tuple[str, str]]] = {}
    for layer in layers:
        for table in folders(spark, f"{root.rstrip('/')}/{layer}"):
            for name in folders(spark, table_root(root, layer, table)):
                if name.startswith("run_date="):
                    dates.setdefault(name.removeprefix("run_date="), []).append((layer, table))
    return dict(sorted(dates.items()))


def by_collection(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is split into folders by collection."""
    return any(name.startswith("NFT=") for name in folders(spark, path))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself."""
    fs, own = hadoop_path(spark, path)
    fs.delete(own, True)


def publish_snapshot(spark: SparkSession, staging: str, root: str, layer: str, table: str, run_date,
                     partition_by: Sequence[str] = ()) -> None:
    """Move one date of a table from a staging lake to ``root``, where it shows
    up complete.  A date that is there already is replaced."""
    source, target = (snapshot_path(r, layer, table, run_date) for r in (staging, root))
    fs, new = hadoop_path(spark, target)
    if fs.exists(new):
        write_snapshot(read_snapshot(spark, staging, layer, table, run_date), root, layer, table, run_date,
                       partition_by)
        return
    fs.mkdirs(new.getParent())
    if not fs.rename(hadoop_path(spark, source)[1], new):
        raise OSError(f"could not move {source} to {target}")


class BucketedTable:
    """A keyed table in buckets, of which a merge rewrites only those it touches.

    Every bucket has two places.  A merge writes the new content of a bucket to
    the place that isn't read, and a small list then names the places that make
    up the table.  A merge that fails leaves the table as it was, and what it
    replaced is overwritten by the next merge of that bucket.  So readers may
    be one merge behind, and one merge runs at a time.  Choose ``buckets`` for a
    new table such that one fits a task; an existing table keeps its number.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "id", buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.buckets = buckets

    def _places(self) -> tuple[int, dict[int, int]]:
        """Number of the last merge, and the place of every bucket that has rows."""
        lists = [self.spark.read.parquet(p).collect() for p in (f"{self.path}/places/{i}" for i in (0, 1))
                 if path_exists(self.spark, p)]
        newest = max(lists, key=lambda rows: rows[0]["merge"], default=[])
        if newest:
            self.buckets = newest[0]["buckets"]
        return (newest[0]["merge"] if newest else 0), {r["bucket"]: r["place"] for r in newest}

    def _read(self, places: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.path}/data/part={bucket}-{place}" for bucket, place in sorted(places.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """The table, or None before its first merge."""
        return self._read(self._places()[1])

    def merge(self, incoming: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
        """Replace the buckets that ``incoming`` has keys of by ``combine(stored,
        incoming)``, which works key by key, and return the whole table."""
        number, places = self._places()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = {r[0] for r in incoming.select(bucket.alias("bucket")).distinct().collect()}
        if touched:
            old = {b: places[b] for b in touched if b in places}
            free = F.element_at(F.array(*[F.lit(1 - old.get(b, 1)) for b in range(self.buckets)]), bucket + 1)
            (combine(self._read(old), incoming)
             .withColumn("part", F.concat_ws("-", bucket, free)).hint("rebalance", "part")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("part").parquet(f"{self.path}/data"))
            places |= {b: 1 - old.get(b, 1) for b in touched}
            rows = [(number + 1, self.buckets, b, place) for b, place in places.items()]
            (self.spark.createDataFrame(rows, "merge long, buckets int, bucket int, place int").coalesce(1)
             .write.mode("overwrite").parquet(f"{self.path}/places/{(number + 1) % 2}"))
        stored = self._read(places)
        return combine(None, incoming) if stored is None else stored
