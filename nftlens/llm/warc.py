"""WARC archives: written by tasks side by side, read back in byte ranges.

An archive is a file of gzip members, one for each record.  A reading task
gets a range of bytes, looks for the gzip magic number, and takes a place for
a record only if it decodes to a WARC header; the same bytes inside compressed
data do not.  A task owns the records that start in its range and reads the
last one beyond it, so archives of any size are read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nftlens.session import shared_dir, ship_package

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
RANGE_BYTES = 32 << 20
CHUNK = 1 << 18
UNCHANGED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = pa.schema([
    ("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary())])
RECORD_COLUMNS = ("record_id string, target_uri string, record_type string, refers_to string, "
                  "payload_bytes long, payload_digest string, payload binary")


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def record(record_id: str, url: str, payload: bytes, sha1: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit without payload if it refers to another."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            "WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
            f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {UNCHANGED}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + pack.flush()


def plan_records(pages: DataFrame, id_col: str, url_col: str, payload_col: str,
                 least_bytes: int) -> DataFrame:
    """What to write for every page: ``name``, ``url``, ``payload``, ``sha1``, ``nth``
    (among rows with its id and payload) and ``first``, the page that it revisits."""
    given = F.col(id_col)
    rows = pages.select(given.alias("id"), F.coalesce(given.cast("string"), F.lit("")).alias("name"),
                        given.isNull().alias("unnamed"), F.coalesce(url_col, F.lit("")).alias("url"),
                        F.coalesce(payload_col, F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    # Copies are found from ids and hashes alone.  The join and the numbering share
    # their keys, none of them null, so payloads are dealt once for both.
    same = ["sha1", "name", "unnamed"]
    marks = rows.select("id", *same, F.length("payload").alias("size"))
    firsts = (marks.where(F.col("size") >= least_bytes).groupBy("sha1")
              .agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
              .select("sha1", "first").checkpoint())
    copies = marks.join(firsts, "sha1").select(*same, "first", F.lit(True).alias("copy")).distinct()
    return (rows.join(copies, same, "left")
            .withColumn("nth", F.row_number().over(Window.partitionBy(*same).orderBy("url")))
            .withColumn("revisit", F.coalesce("copy", F.lit(False))
                        & ((F.col("nth") > 1) | ~F.col("id").eqNullSafe(F.col("first"))))
            .select("name", "url", "payload", "sha1", "nth",
                    F.when(F.col("revisit"), F.coalesce(F.col("first").cast("string"), F.lit(""))).alias("first")))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0,
                   date: str = "2022-06-30T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages``; return the files (``path``,
    ``records``).

    Of the rows with equal payloads of at least ``least_bytes`` bytes, one with
    the smallest id is a response and the others are revisits of it.  Record
    ids are ``urn:page:<id>``, with a number added for repeated rows.  Null
    payloads, urls and ids are empty text; rows without an id come last among
    equal payloads; no rows give no files; other columns are ignored.  A task
    that runs again writes a new file, and only files of finished tasks are
    returned.
    """
    spark = pages.sparkSession
    shared_dir(spark)
    ship_package(spark)
    planned = plan_records(pages, id_col, url_col, payload_col, least_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        path, n, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if batch.num_rows and out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(path, compression=None)
            for x in zip(*(c.to_pylist() for c in batch.columns)):
                page, url, payload, sha1, nth, first = x
                name = f"urn:page:{quote(page)}" + (f":{nth}" if nth > 1 else "")
                out.write(record(name, url, payload, sha1,
                                 None if first is None else f"urn:page:{quote(first)}", date))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{path.rsplit('/', 1)[1]}"],
                                              "records": [n]})

    return planned.mapInArrow(write, "path string, records long").checkpoint()


def _member(source: pa.NativeFile, data: bytes, at: int, start: int) -> tuple[bytes, int] | None:
    """The record at ``data[at:]`` and its compressed size, or None if none
    starts there.  ``start`` is the place of ``data`` in the file."""
    unpack, parts, fed, known = zlib.decompressobj(31), [], at, False
    try:
        while not unpack.eof:
            chunk = data[fed:fed + CHUNK] or source.read_at(CHUNK, start + fed)
            if not chunk:
                return None
            parts.append(unpack.decompress(chunk))
            fed += len(chunk)
            if not known and (sum(map(len, parts)) >= len(VERSION) or unpack.eof):
                known = b"".join(parts).startswith(VERSION)
                if not known:
                    return None
    except zlib.error:
        return None
    return b"".join(parts), fed - len(unpack.unused_data) - at


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def parsed(data: bytes, payloads: bool) -> dict:
    """The columns of an unpacked record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload = rest[:int(fields.get("content-length", 0))]
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            size = int(_fields(http).get("content-length", 0))
    if kind != "revisit":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"record_id": fields.get("warc-record-id", "").strip("<>"),
            "target_uri": fields.get("warc-target-uri"), "record_type": kind,
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_bytes": size, "payload_digest": digest.rpartition(":")[2],
            "payload": payload if payloads and kind != "revisit" else None}


def records_in(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Unpacked records that start in a range of bytes."""
    data, at = source.read_at(end - start + len(MAGIC) - 1, start), 0
    while (at := data.find(MAGIC, at)) >= 0 and start + at < end:
        found = _member(source, data, at, start)
        if found:
            yield found[0]
        at += found[1] if found else 1


def read_archives(spark: SparkSession, files: DataFrame, payloads: bool = True,
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of the archives named in column ``path``.

    Columns: ``record_id``, ``target_uri``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (bare base32 SHA-1, computed from the
    payload where the record has it) and ``payload`` (null if not asked for or
    not in the record).  Damaged members are skipped; no files give no rows.
    """
    ship_package(spark)

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column(0).to_pylist()
            sizes = [store.get_file_info(path).size for store, path in map(_open, paths)]
            yield pa.RecordBatch.from_pydict({"path": paths, "size": pa.array(sizes, pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = _open(path)
                with store.open_input_file(path) as source:
                    rows, size = [], 0
                    for data in records_in(source, start, end):
                        rows.append(parsed(data, payloads))
                        size += len(data) if payloads else 1
                        if size > 8 << 20 or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    ranges = (files.select("path").mapInArrow(sized, "path string, size long")
              .select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1,
                                                   F.lit(range_bytes).cast("long"))).alias("start"), "size")
              .select("path", "start", F.least(F.col("start") + range_bytes, "size").alias("end")))
    # As many tasks as the session shuffles to; a range is a row.
    return (ranges.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
            .mapInArrow(read, RECORD_COLUMNS))
