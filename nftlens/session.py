"""Session settings every job relies on.

All sale times, fetch times and calendar days in this package are UTC, so
jobs pin the session time zone.  Jobs that write tables or cut lineage use
the shared folder named by ``spark.checkpoint.dir``; on a cluster that
setting must name storage every executor can reach.  Only a local session
without the setting gets a fresh local folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """While the block runs, the shuffle files of a query go when it ends.  Otherwise
    they stay until the driver collects its garbage, and fill the disks in a job
    of many queries."""
    old = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, old)


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session is
    local (tests, a laptop), a new local folder is made and recorded in the
    session; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (e.g. on HDFS or "
                "object storage) before running nftlens jobs on a cluster"
            )
        value = tempfile.mkdtemp(prefix="nftlens-")
        spark.conf.set(CHECKPOINT_CONF, value)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value.rstrip("/") + "/rdd-checkpoints")
    return value.rstrip("/")


def lake_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Default root of the layered lake, for sessions that pass no ``root``.

    ``<shared folder>/lake/<application id>``, and with a source folder one
    lake per source below it (``<folder name>-<hash of its path>``), so
    stored state, stream checkpoints and completion records built from one
    source are never merged with another's.  Keyed by the Spark application,
    a default lake is reused by re-runs within one session (re-runs replace,
    streams resume) but never picks up state left by an earlier program;
    production jobs pass an explicit, long-lived ``root``.
    """
    base = f"{shared_dir(spark)}/lake/{spark.sparkContext.applicationId}"
    if data_dir is None:
        return base
    clean = data_dir.rstrip("/")
    tag = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:8]
    return f"{base}/{clean.rsplit('/', 1)[-1] or 'root'}-{tag}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's Python code to the executors, once per application,
    so tasks can import it on workers where it is not installed and from any
    working directory."""
    context = spark.sparkContext
    package = Path(__file__).resolve().parent
    if context.applicationId in _shipped or not package.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="nftlens-code-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)
