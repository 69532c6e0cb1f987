"""Training sequences from raw documents: filter, deduplicate, decontaminate, redact, pack.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes what a stage returns
as Parquet in the shared folder and hands the written copy to the next, so no stage runs twice and
a lost executor repeats its own stage's work alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lienflow.llm.decontamination import uncontaminated
from lienflow.llm.near_duplicates import first_copies
from lienflow.llm.packing import pack_documents
from lienflow.llm.quality import passing
from lienflow.llm.secrets import redact_secrets
from lienflow.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return passing(docs, "v1")


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest id."""
    return first_copies(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return uncontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each part of each document lies in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_first_copies),
    ("benchmark decontamination", drop_leaked),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "pipeline")
    return docs
