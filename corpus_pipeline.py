"""From raw documents to packed training sequences.

``STAGES`` are applied in order.  Each is written as Parquet in the session's
shared folder and read back, so a stage never runs twice and a lost executor
costs only its own tasks.  All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nftlens.llm import jobs
from nftlens.llm.decontamination import drop_contaminated
from nftlens.llm.near_duplicates import keep_one_of_each
from nftlens.llm.packing import pack
from nftlens.llm.quality import keep_good
from nftlens.llm.secrets import mask_secrets
from nftlens.session import shared_dir


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that are no prose, and documents that are rejected."""
    return _counted(keep_good(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets in the texts."""
    return _counted(mask_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of at most 4096 tokens."""
    return pack(docs, jobs.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
