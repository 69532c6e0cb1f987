"""Recognised words: the latest recognition of each page, page texts, lines and canvas boxes.

A page may have been recognised more than once; only the rows of its latest
``recognized_at`` count, and an exactly repeated row counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lienflow.functions.text import PY_WHITESPACE, is_confident

PAGE = ["document_id", "page"]
CANVAS_W, CANVAS_H = 2400, 3000


def latest_recognition(raw: DataFrame) -> DataFrame:
    """Rows of each page's latest recognition, exact repeats once.

    Rows are dealt out by page once; what else is done page by page needs no further shuffle.
    """
    latest = F.max("recognized_at").over(Window.partitionBy(*PAGE))
    known = raw.where(F.col("document_id").isNotNull() & F.col("page").isNotNull())
    return known.withColumn("_latest", latest).where(F.col("recognized_at") == F.col("_latest")).drop("_latest").dropDuplicates()


def word_rows(raw: DataFrame) -> DataFrame:
    """Level-5 (word) rows only; level-4 rows describe whole lines."""
    return raw.where(F.col("level") == 5)


def non_blank(text: str = "text") -> F.Column:
    return F.btrim(F.col(text), F.lit(PY_WHITESPACE)) != ""


def confident_words(raw: DataFrame) -> DataFrame:
    """Rows whose confidence truncated to an integer exceeds 60; text untouched, repeats kept."""
    return raw.where(is_confident("conf")).select("document_id", "page", "word_idx", "text", "conf")


def joined_in_order(text: str = "text", order: str = "word_idx", sep: str = " ") -> F.Column:
    """Aggregate: texts joined by ``sep`` in ``order``."""
    return F.expr(f"listagg({text}, '{sep}') WITHIN GROUP (ORDER BY {order}, {text})")


def recognitions(raw: DataFrame) -> DataFrame:
    """(document_id, page, recognized_at, words): the confident words of each recognition of each page, in order.

    Exactly repeated rows count once. Rows are dealt out by page once, which serves every step here
    and the choice of a page's latest recognition, so the word table is read and shuffled once.
    """
    word = F.when(is_confident("conf"), F.struct("word_idx", "text"))
    found = raw.repartition(*PAGE).dropDuplicates().groupBy(*PAGE, "recognized_at").agg(F.array_sort(F.collect_list(word)).alias("words"))
    return found.withColumn("words", F.col("words.text"))


def latest_words(raw: DataFrame) -> DataFrame:
    """(document_id, page, words) of each page's latest recognition; no words where none is confident."""
    return recognitions(raw).groupBy(*PAGE).agg(F.max_by("words", "recognized_at").alias("words"))


def page_text(raw: DataFrame) -> DataFrame:
    """(document_id, page, text) of every recognised page: its confident words joined by one space, null when it has none."""
    return latest_words(raw).select(*PAGE, joined_words().alias("text"))


def joined_words(words: str = "words") -> F.Column:
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def decoded_pages(page_sizes: DataFrame) -> DataFrame:
    """Distinct (document_id, page, width, height) of pages that decoded (width > 0)."""
    return page_sizes.where(F.col("width") > 0).select(*PAGE, "width", "height").dropDuplicates(PAGE)


def assemble_text(raw: DataFrame, page_sizes: DataFrame) -> DataFrame:
    """One text per decoded page: its confident words in order; '' when it has none."""
    texts = page_text(raw)
    pages = decoded_pages(page_sizes).select(*PAGE)
    return pages.join(texts, PAGE, "left").select(*PAGE, F.coalesce("text", F.lit("")).alias("text"))


def assemble_lines(raw: DataFrame) -> DataFrame:
    """Each recognised line rebuilt from its non-blank words, in recognition order."""
    words = latest_recognition(word_rows(raw).where(non_blank()))
    return words.groupBy(*PAGE, "line_num", "recognized_at").agg(joined_in_order().alias("text")).drop(
        "recognized_at"
    )


def clean_words(raw: DataFrame) -> DataFrame:
    """Valid latest word rows as (document_id, page, word_idx, text, conf, x, y, w, h)."""
    return latest_recognition(word_rows(raw)).select(
        *PAGE, "word_idx", "text", "conf",
        F.col("left").alias("x"), F.col("top").alias("y"), F.col("width").alias("w"), F.col("height").alias("h"),
    )


def word_problem(raw_conf: str = "conf") -> F.Column:
    """Why a word row is invalid, or null when it is valid."""
    return (
        F.when(F.isnan(raw_conf) | (F.col(raw_conf) < 0) | (F.col(raw_conf) > 100), F.lit("conf out of range"))
        .when((F.col("width") <= 0) | (F.col("height") <= 0), F.lit("box not positive"))
        .when((F.col("left") < 0) | (F.col("top") < 0), F.lit("box outside page"))
    )


def to_canvas(words: DataFrame, page_sizes: DataFrame) -> DataFrame:
    """Scale word boxes (left, top, width, height) from page pixels to the 2400 x 3000 canvas.

    The far corner rounds up so a box never shrinks. Words of pages that did not decode are dropped.
    """
    pages = decoded_pages(page_sizes)
    w, h = F.col("width_p"), F.col("height_p")
    joined = words.join(
        pages.withColumnRenamed("width", "width_p").withColumnRenamed("height", "height_p"), PAGE, "inner"
    )
    left, top = F.col("left").cast("long"), F.col("top").cast("long")
    right, bottom = left + F.col("width"), top + F.col("height")
    return joined.select(
        *[c for c in words.columns],
        F.floor(left * CANVAS_W / w).cast("int").alias("x0"),
        F.floor(top * CANVAS_H / h).cast("int").alias("y0"),
        F.ceil(right * CANVAS_W / w).cast("int").alias("x1"),
        F.ceil(bottom * CANVAS_H / h).cast("int").alias("y1"),
    )


def normalize_canvas(raw: DataFrame, page_sizes: DataFrame) -> DataFrame:
    """Canvas boxes of the latest level-5 words."""
    words = latest_recognition(word_rows(raw))
    return to_canvas(words, page_sizes).select(*PAGE, "word_idx", "x0", "y0", "x1", "y1")
