"""Jobs over raw recogniser output: clean words, page texts, amounts and confidence reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow import schemas
from lienflow.functions.text import currency_chars as currency_chars_col
from lienflow.operators import stats, words as W
from lienflow.plans.extraction import amount_columns
from lienflow.plans.regions import NON_BLANK_SQL
from lienflow.sources.tables import Tables

PAGE = ["document_id", "page"]

# Shared SQL fragments: latest recognition per page with exact repeats once, the confidence
# test, the money characters, the last-'$' rule and the two-decimal amount.
LATEST_WORDS_SQL = """
SELECT DISTINCT w.* FROM ocr_words w
JOIN (SELECT document_id, page, MAX(recognized_at) AS recognized_at FROM ocr_words GROUP BY 1, 2) m
  USING (document_id, page, recognized_at)
"""
CONFIDENT_SQL = "(trunc(conf) > 60 AND NOT isnan(conf))"
PAGE_TEXT_SQL = f"""
SELECT document_id, page, string_agg(text, ' ' ORDER BY word_idx, text) AS text
FROM ({LATEST_WORDS_SQL}) WHERE {CONFIDENT_SQL} GROUP BY document_id, page
"""
CHARS_SQL = "regexp_replace({t}, '[^0-9$.,]', '', 'g')"
AMOUNT_TEXT_SQL = "regexp_extract(regexp_extract({c}, '\\$([^$]*)$', 1), '^([^.]*\\..{{0,2}}|.?)', 1)"
AMOUNT_SQL = (
    "CASE WHEN regexp_full_match({a}, '[0-9,]*\\.[0-9]{{2}}') "
    "THEN TRY_CAST(replace({a}, ',', '') AS DECIMAL(18,2)) END"
)


def amount_sql(text: str) -> tuple[str, str]:
    amount_text = AMOUNT_TEXT_SQL.format(c=CHARS_SQL.format(t=text))
    return amount_text, AMOUNT_SQL.format(a=amount_text)


def confident_words(spark: SparkSession, root: str) -> DataFrame:
    """Recognised rows whose truncated confidence exceeds 60, repeats kept."""
    return W.confident_words(Tables(spark, root).ocr_words)


CONFIDENT_WORDS_SQL = f"SELECT document_id, page, word_idx, text, conf FROM ocr_words WHERE {CONFIDENT_SQL}"


def assemble_text(spark: SparkSession, root: str) -> DataFrame:
    """One confident text per decoded page, '' when it has no confident word."""
    t = Tables(spark, root)
    return W.assemble_text(t.ocr_words, t.page_sizes)


_DECODED_PAGES_SQL = "SELECT DISTINCT document_id, page FROM page_sizes WHERE width > 0"
ASSEMBLE_TEXT_SQL = f"""
SELECT p.document_id, p.page, COALESCE(t.text, '') AS text
FROM ({_DECODED_PAGES_SQL}) p LEFT JOIN ({PAGE_TEXT_SQL}) t USING (document_id, page)
"""


def assemble_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each recognised line rebuilt from its non-blank words."""
    return W.assemble_lines(Tables(spark, root).ocr_words)


def currency_chars(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded page's confident text reduced to the characters of money amounts."""
    texts = assemble_text(spark, root)
    return texts.select(*PAGE, currency_chars_col("text").alias("chars"))


CURRENCY_CHARS_SQL = f"SELECT document_id, page, {CHARS_SQL.format(t='text')} AS chars FROM ({ASSEMBLE_TEXT_SQL})"


def total_amount(spark: SparkSession, root: str) -> DataFrame:
    """The total amount of each decoded page's confident text."""
    amount_text, amount = amount_columns("text")
    return assemble_text(spark, root).select(*PAGE, amount_text.alias("amount_text"), amount.alias("amount"))


_AT, _AM = amount_sql("text")
TOTAL_AMOUNT_SQL = f"SELECT document_id, page, {_AT} AS amount_text, {_AM} AS amount FROM ({ASSEMBLE_TEXT_SQL})"


def normalize_canvas(spark: SparkSession, root: str) -> DataFrame:
    """Latest word boxes scaled to the 2400 x 3000 canvas."""
    t = Tables(spark, root)
    return W.normalize_canvas(t.ocr_words, t.page_sizes)


CANVAS_WORDS_SQL = f"""
SELECT w.*, CAST(floor(w."left" * 2400 / p.width) AS INTEGER) AS x0,
       CAST(floor(w.top * 3000 / p.height) AS INTEGER) AS y0,
       CAST(ceil((w."left" + w.width) * 2400 / p.width) AS INTEGER) AS x1,
       CAST(ceil((w.top + w.height) * 3000 / p.height) AS INTEGER) AS y1
FROM (SELECT DISTINCT w.* FROM ocr_words w
      JOIN (SELECT document_id, page, MAX(recognized_at) AS recognized_at FROM ocr_words WHERE level = 5
            GROUP BY 1, 2) m USING (document_id, page, recognized_at)
      WHERE w.level = 5) w
JOIN (SELECT DISTINCT document_id, page, width, height FROM page_sizes WHERE width > 0) p USING (document_id, page)
"""
NORMALIZE_CANVAS_SQL = f"SELECT document_id, page, word_idx, x0, y0, x1, y1 FROM ({CANVAS_WORDS_SQL})"


def duplicate_recognitions(spark: SparkSession, root: str) -> DataFrame:
    """Pages recognised more than once, and when."""
    return stats.duplicate_recognitions(Tables(spark, root).ocr_words)


DUPLICATE_RECOGNITIONS_SQL = """
SELECT document_id, page, COUNT(DISTINCT recognized_at) AS runs, MIN(recognized_at) AS first_at,
       MAX(recognized_at) AS last_at
FROM ocr_words GROUP BY document_id, page HAVING COUNT(DISTINCT recognized_at) >= 2
"""


def ocr_confidence_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per page: words, mean confidence and share of confident words."""
    return stats.confidence_profile(Tables(spark, root).ocr_words)


_SCORED_SQL = f"""
SELECT DISTINCT w.* FROM ocr_words w
JOIN (SELECT document_id, page, MAX(recognized_at) AS recognized_at FROM ocr_words
      WHERE level = 5 AND conf >= 0 GROUP BY 1, 2) m USING (document_id, page, recognized_at)
WHERE w.level = 5 AND w.conf >= 0
"""
OCR_CONFIDENCE_PROFILE_SQL = f"""
SELECT document_id, page, COUNT(*) AS n_words, AVG(conf) AS mean_conf,
       AVG(CASE WHEN {CONFIDENT_SQL} THEN 1.0 ELSE 0.0 END) AS confident_share
FROM ({_SCORED_SQL}) GROUP BY document_id, page
"""


def low_confidence_pages_topk(spark: SparkSession, root: str) -> DataFrame:
    """The 100 pages with the lowest share of confident words among pages with 20 or more words."""
    return stats.low_confidence_pages(Tables(spark, root).ocr_words)


LOW_CONFIDENCE_PAGES_TOPK_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY confident_share, document_id, page) AS INTEGER) AS rank,
       document_id, page, confident_share
FROM ({OCR_CONFIDENCE_PROFILE_SQL}) WHERE n_words >= 20
ORDER BY confident_share, document_id, page LIMIT 100
"""


def frequent_tokens_topk(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most frequent confident words, case-folded, with their counts."""
    return stats.frequent_tokens(Tables(spark, root).ocr_words)


def load_ocr_words(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean words table from raw recogniser output, invalid word rows quarantined; see :mod:`lienflow.sources.words`."""
    from lienflow.session import fresh_folder
    from lienflow.sources.words import load_words

    target = out or fresh_folder(spark, "words")
    written = load_words(spark, f"{root.rstrip('/')}/ocr_words.parquet", target)
    return spark.read.schema(schemas.WORDS).parquet(written.words_path)


LOAD_OCR_WORDS_SQL = f"""
SELECT DISTINCT w.document_id, w.page, w.word_idx, w.text, w.conf, w."left" AS x, w.top AS y, w.width AS w,
       w.height AS h
FROM ocr_words w
JOIN (SELECT document_id, page, MAX(recognized_at) AS recognized_at FROM ocr_words
      WHERE level = 5 AND conf BETWEEN 0 AND 100 AND width > 0 AND height > 0 AND "left" >= 0 AND top >= 0
      GROUP BY 1, 2) m USING (document_id, page, recognized_at)
WHERE w.level = 5 AND w.conf BETWEEN 0 AND 100 AND w.width > 0 AND w.height > 0 AND w."left" >= 0 AND w.top >= 0
"""


ASSEMBLE_LINES_SQL = f"""
WITH ws AS (
  SELECT * FROM ocr_words
  WHERE level = 5 AND {NON_BLANK_SQL.format(t='text')}),
latest AS (
  SELECT DISTINCT ws.* FROM ws
  JOIN (SELECT document_id, page, MAX(recognized_at) AS recognized_at FROM ws GROUP BY 1, 2) m
    USING (document_id, page, recognized_at))
SELECT document_id, page, line_num, string_agg(text, ' ' ORDER BY word_idx, text) AS text
FROM latest GROUP BY document_id, page, line_num
"""


def unrecognized_pages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded pages with no recognised word at all, to queue for recognition.

    Pages after the first are often never recognised; a page 1 on this list blocks its filing's
    extraction.
    """
    t = Tables(spark, root)
    pages = W.decoded_pages(t.page_sizes).select(*PAGE)
    seen = t.ocr_words.where(F.col("level") == 5).select(*PAGE)
    missing = pages.join(seen, PAGE, "left_anti")
    return missing.select(*PAGE, (F.col("page") == 1).alias("blocks_extraction"))


UNRECOGNIZED_PAGES_SQL = """
SELECT document_id, page, page = 1 AS blocks_extraction
FROM (SELECT DISTINCT document_id, page FROM page_sizes WHERE width > 0) p
WHERE NOT EXISTS (SELECT 1 FROM ocr_words w WHERE w.level = 5 AND w.document_id = p.document_id AND w.page = p.page)
"""
