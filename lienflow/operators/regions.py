"""Texts read per layout region: cleaning, tokens, per-document lists and the two-pass merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienflow.functions.text import clean_text, encode_text, tokenize

REGION_KEY = ["document_id", "page", "preset", "pass_num", "region_idx"]


def cleaned_texts(reads: DataFrame) -> DataFrame:
    """Every region read with its text cleaned."""
    return reads.select(*REGION_KEY, clean_text("text").alias("text"))


def encoded_texts(reads: DataFrame) -> DataFrame:
    return reads.select(*REGION_KEY, encode_text(clean_text("text")).alias("bytes"))


def tokenized_texts(reads: DataFrame) -> DataFrame:
    return reads.select(*REGION_KEY, tokenize(clean_text("text")).alias("tokens"))


def count_words(reads: DataFrame) -> DataFrame:
    """Number of space-separated tokens over all region texts of each document."""
    return reads.groupBy("document_id").agg(
        F.sum(F.size(tokenize(clean_text("text")))).cast("long").alias("n_words")
    )


def ordered_texts(text: str = "text", order: str = "region_idx") -> F.Column:
    """Aggregate: texts in ``order``, empty strings kept."""
    return F.transform(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(text).alias("t")))),
        lambda s: s["t"],
    )


def pass_reads(reads: DataFrame, preset: str, pass_num: int | None, page: int = 1) -> DataFrame:
    """Reads of one page, preset and pass (any pass when ``pass_num`` is None)."""
    cond = (F.col("page") == page) & (F.col("preset") == preset)
    if pass_num is not None:
        cond = cond & (F.col("pass_num") == pass_num)
    return reads.where(cond)


def region_text_lists(reads: DataFrame, preset: str, pass_num: int | None, alias: str, page: int = 1) -> DataFrame:
    """(document_id, <alias>): cleaned page texts of one preset and pass, in region order."""
    rows = pass_reads(reads, preset, pass_num, page).select(
        "document_id", "region_idx", clean_text("text").alias("text")
    )
    return rows.groupBy("document_id").agg(ordered_texts().alias(alias))


def merge_passes(reads: DataFrame) -> DataFrame:
    """All pass-1 ('fine') texts, then the distinct pass-2 ('coarse') texts pass 1 lacks, in first-seen order."""
    p1 = region_text_lists(reads, "fine", 1, "pass1")
    p2 = region_text_lists(reads, "coarse", 2, "pass2")
    empty = F.array().cast("array<string>")
    both = p1.join(p2, "document_id", "full")
    a, b = F.coalesce("pass1", empty), F.coalesce("pass2", empty)
    return both.select("document_id", F.concat(a, F.array_except(b, a)).alias("merged"))


def pass_agreement(reads: DataFrame) -> DataFrame:
    """Per document: pass-1 rows, pass-2 rows, and distinct pass-2 texts absent from pass 1."""
    p1 = pass_reads(reads, "fine", 1).select("document_id", clean_text("text").alias("text"))
    p2 = pass_reads(reads, "coarse", 2).select("document_id", clean_text("text").alias("text"))
    n1 = p1.groupBy("document_id").agg(F.count(F.lit(1)).alias("n_pass1"))
    n2 = p2.groupBy("document_id").agg(F.count(F.lit(1)).alias("n_pass2"))
    new = (
        p2.distinct()
        .join(p1.distinct(), ["document_id", "text"], "left_anti")
        .groupBy("document_id")
        .agg(F.count(F.lit(1)).alias("n_new"))
    )
    return (
        n1.join(n2, "document_id", "full")
        .join(new, "document_id", "left")
        .select(
            "document_id",
            F.coalesce("n_pass1", F.lit(0)).alias("n_pass1"),
            F.coalesce("n_pass2", F.lit(0)).alias("n_pass2"),
            F.coalesce("n_new", F.lit(0)).alias("n_new"),
        )
    )


def collect_region_texts(
    scope: DataFrame, reads: DataFrame, preset: str = "amount", pass_num: int | None = None
) -> DataFrame:
    """For each ``scope`` document, its cleaned page-1 texts of ``preset`` in region order; [] when none."""
    lists = region_text_lists(reads, preset, pass_num, "region_texts")
    empty = F.array().cast("array<string>")
    return scope.select("document_id").join(lists, "document_id", "left").select(
        "document_id", F.coalesce("region_texts", empty).alias("region_texts")
    )
