"""Reports over recognition output, extracted amounts and the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lienflow.functions.text import PY_WHITESPACE, file_suffix, is_confident
from lienflow.operators.words import latest_recognition, word_rows

PAGE = ["document_id", "page"]
# Groups of one county are split this many ways before a per-county top-k, so a
# county holding most filings is still ranked by many tasks.
TOPK_SALT = 64


def duplicate_recognitions(raw: DataFrame) -> DataFrame:
    """Pages recognised more than once: number of runs, first and last time."""
    return (
        raw.groupBy(*PAGE)
        .agg(
            F.countDistinct("recognized_at").alias("runs"),
            F.min("recognized_at").alias("first_at"),
            F.max("recognized_at").alias("last_at"),
        )
        .where(F.col("runs") >= 2)
    )


def scored_words(raw: DataFrame) -> DataFrame:
    """Latest level-5 rows with a real confidence (conf >= 0)."""
    return latest_recognition(word_rows(raw).where(F.col("conf") >= 0))


def confidence_profile(raw: DataFrame) -> DataFrame:
    """Per page: words, mean confidence and share of confident words."""
    return scored_words(raw).groupBy(*PAGE, "recognized_at").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.avg("conf").alias("mean_conf"),
        F.avg(is_confident("conf").cast("double")).alias("confident_share"),
    ).drop("recognized_at")


def low_confidence_pages(raw: DataFrame, k: int = 100, min_words: int = 20) -> DataFrame:
    """The ``k`` pages with the lowest confident share among pages with at least ``min_words`` words."""
    profile = confidence_profile(raw).where(F.col("n_words") >= min_words)
    top = profile.orderBy("confident_share", "document_id", "page").limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy("confident_share", "document_id", "page"))
    )
    return ranked.select("rank", "document_id", "page", "confident_share")


def frequent_tokens(raw: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent confident words, trimmed and lower-cased, with their counts.

    Counts are exact: a map-side combine per token keeps a hot token cheap.
    """
    words = latest_recognition(word_rows(raw)).where(is_confident("conf"))
    tokens = words.select(F.lower(F.btrim("text", F.lit(PY_WHITESPACE))).alias("token")).where(F.col("token") != "")
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), "token").limit(k)


def object_inventory_by_suffix(objects: DataFrame) -> DataFrame:
    """Objects, bytes and empty objects per file suffix."""
    return objects.groupBy(file_suffix("key").alias("suffix")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size").alias("total_bytes"),
        F.count(F.when(F.col("size") == 0, 1)).alias("empty_objects"),
    )


def filing_attributes(index: DataFrame) -> DataFrame:
    """Per filing: the smallest county code and the first day of its earliest recording month."""
    return index.groupBy("document_id").agg(
        F.min("county_code").alias("county_code"),
        F.trunc(F.min("recorded_date"), "month").alias("month"),
    )


def monthly_totals(amounts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Filings and summed amounts per recording month; ``amounts`` is (document_id long, amount)."""
    return (
        amounts.where(F.col("amount").isNotNull())
        .join(attributes, "document_id")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("filings"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
    )


def top_amounts_by_county(amounts: DataFrame, attributes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest amounts per county, ties by document id; rank from 1.

    A first ranking within (county, salt) keeps at most ``k`` rows per salt, then a second
    ranking per county orders those few candidates.
    """
    rows = amounts.where(F.col("amount").isNotNull()).join(attributes.select("document_id", "county_code"), "document_id")
    order = [F.desc("amount"), F.asc("document_id")]
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("document_id"), F.lit(TOPK_SALT)))
    local = salted.withColumn(
        "r", F.row_number().over(Window.partitionBy("county_code", "salt").orderBy(*order))
    ).where(F.col("r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("county_code").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "county_code", "rank", F.col("document_id").cast("string").alias("document_id"), "amount"
    )


def amount_percentiles(amounts: DataFrame, attributes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per county (rank error 1/accuracy)."""
    rows = amounts.where(F.col("amount").isNotNull()).join(attributes.select("document_id", "county_code"), "document_id")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("county_code").agg(q.alias("q")).select(
        "county_code",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )


def distinct_filings(index: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct filings per (county, recording year)."""
    return index.groupBy("county_code", F.year("recorded_date").alias("year")).agg(
        F.approx_count_distinct("document_id", rsd).alias("filings")
    )
