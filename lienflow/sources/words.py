"""Loading raw recogniser output into a clean words table, with a quarantine for invalid rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow import schemas
from lienflow.operators.words import clean_words, word_problem, word_rows


@dataclass
class LoadedWords:
    words_path: str
    quarantine_path: str


def load_words(spark: SparkSession, source: str, target: str) -> LoadedWords:
    """Read raw output at ``source`` with its declared schema and write ``words`` and ``quarantine`` under ``target``.

    Line rows (level 4) are dropped. A word row with confidence outside 0..100, a box that is not
    positive, or a corner outside the page goes to the quarantine with its reason. Of the valid
    rows, only each page's latest recognition is kept, exact repeats once.
    """
    raw = spark.read.schema(schemas.OCR_WORDS).parquet(source)
    words = word_rows(raw).withColumn("reason", word_problem("conf"))
    words_path, quarantine_path = f"{target.rstrip('/')}/words", f"{target.rstrip('/')}/quarantine"
    words.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_path)
    valid = words.where(F.col("reason").isNull()).drop("reason")
    clean_words(valid).write.mode("errorifexists").parquet(words_path)
    return LoadedWords(words_path, quarantine_path)


# Columns of a recogniser's tab-separated word output, in file order.
RECOGNIZER_TSV_COLUMNS = [
    "level", "page_num", "block_num", "par_num", "line_num", "word_num", "left", "top", "width", "height", "conf",
    "text",
]
# File names of saved output: id-<document_id>-pagenum-<page>.tsv
TSV_NAME_PATTERN = r"id-([0-9]+)-pagenum-([0-9]+)\.tsv$"


def read_recognizer_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Load saved tab-separated recogniser output, one file per page, as raw ``ocr_words`` rows.

    Each file is read whole, so its rows keep their order: ``word_idx`` is the row's position
    in the file. Text is taken as is (no quoting), and the file's modification time stands in
    for the recognition time.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tsv").option(
        "recursiveFileLookup", "true"
    ).load(folder)
    text = F.decode(F.col("content"), "UTF-8")
    lines = files.select(
        F.regexp_extract("path", TSV_NAME_PATTERN, 1).cast("long").alias("document_id"),
        F.regexp_extract("path", TSV_NAME_PATTERN, 2).cast("int").alias("page"),
        F.col("modificationTime").alias("recognized_at"),
        F.posexplode(F.split(F.regexp_replace(text, r"\r?\n$", ""), r"\r?\n")).alias("pos", "line"),
    ).where(F.col("pos") > 0)
    parts = F.split("line", "\t", len(RECOGNIZER_TSV_COLUMNS))
    col = {name: parts[i] for i, name in enumerate(RECOGNIZER_TSV_COLUMNS)}
    return lines.select(
        "document_id", "page", (F.col("pos") - 1).cast("int").alias("word_idx"),
        col["level"].cast("int").alias("level"), col["block_num"].cast("int").alias("block_num"),
        col["line_num"].cast("int").alias("line_num"), col["word_num"].cast("int").alias("word_num"),
        col["left"].cast("int").alias("left"), col["top"].cast("int").alias("top"),
        col["width"].cast("int").alias("width"), col["height"].cast("int").alias("height"),
        col["conf"].cast("double").alias("conf"), F.coalesce(col["text"], F.lit("")).alias("text"),
        "recognized_at",
    )
