"""The operators applied to the tables of a folder, with production settings.

Each job takes a session and the folder that holds ``documents``, ``pages``
and ``benchmark`` as Parquet, and covers all rows and whole texts.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.llm.decontamination import find_contamination
from nftlens.llm.fill_in_middle import fill_in_middle, frame_texts, restore_texts
from nftlens.llm.html_text import extract_text
from nftlens.llm.licenses import find_licenses
from nftlens.llm.mixing import mix_sources
from nftlens.llm.near_duplicates import near_duplicate_classes
from nftlens.llm.packing import pack
from nftlens.llm.periodic_runs import find_periodic_runs
from nftlens.llm.pseudonyms import pseudonymize
from nftlens.llm.quality import judge_quality
from nftlens.llm.secrets import KINDS, find_secrets
from nftlens.llm.token_counts import count_tokens
from nftlens.llm.warc import read_archives, write_archives
from nftlens.session import shared_dir

#: The setting with the key of the pseudonyms.  Without it every run draws its own,
#: and its pseudonyms can't be linked with those of other runs, or undone.
PSEUDONYM_KEY = "spark.nftlens.pseudonym.key"

#: Weights over the training, for the sources in turn: 5 on average and falling,
#: 2 and rising, and always 1.
SCHEDULES = ((7.5, 2.5), (1.0, 3.0), (1.0,))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonyms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    key = spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)
    return pseudonymize(read(spark, data_dir, "documents"), key)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    return count_tokens(read(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and a digest of those written
    out in the text, and the places of all."""
    found = find_secrets(read(spark, data_dir, "documents"))
    plain = found.withColumn("plain", F.filter("secrets", lambda s: s["layer"] == 0))
    return plain.select(
        "doc_id",
        *[_number_of(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_joined(F.col("plain")), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items, and a digest of
    their ids."""
    found = find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack(read(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, data_dir, "documents"))


def warc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, with its payload's
    size and digest and, for repeated payloads, the page that holds it."""
    folder = f"{shared_dir(spark)}/warc/{uuid.uuid4().hex}"
    files = write_archives(read(spark, data_dir, "pages"), folder)
    number = r"^urn:page:(-?\d+)"
    return read_archives(spark, files, payloads=False).select(
        F.expr(f"try_cast(regexp_extract(record_id, r'{number}', 1) as long)").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.expr(f"try_cast(regexp_extract(refers_to, r'{number}', 1) as long)").alias("refers_to"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, data_dir, "pages"))


def licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return find_licenses(read(spark, data_dir, "documents"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's part in a training mix of one and a half times all words."""
    return mix_sources(read(spark, data_dir, "documents"), SCHEDULES)


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle: form, lengths, and
    digests of the result and of the text rebuilt from it."""
    framed = frame_texts(read(spark, data_dir, "documents").select("doc_id", "text"))
    return restore_texts(fill_in_middle(framed)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every row of ``docs`` (``doc_id``, ``text``): how many, the
    one with most periods (the first of equals), and digests of all runs and of
    the text without the repeats."""
    found = find_periodic_runs(docs.select("doc_id", "text"))
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
