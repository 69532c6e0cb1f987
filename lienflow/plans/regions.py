"""Jobs over the texts read per layout region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.functions.text import FEDERAL_LIEN, PY_WHITESPACE
from lienflow.operators import columns, layout, regions as RG
from lienflow.plans.extraction import decoded_page1
from lienflow.sources.tables import Tables

KEY = RG.REGION_KEY


def _sql_string(s: str) -> str:
    """A SQL string literal for ``s`` built from code points, so control and Unicode blanks survive."""
    return " || ".join(f"chr({ord(c)})" for c in s)


# Cleaning in SQL: newline to space, form feed deleted, Python whitespace trimmed from both ends.
CLEAN_SQL = "trim(replace(replace({t}, chr(10), ' '), chr(12), ''), " + _sql_string(PY_WHITESPACE) + ")"
_KEY_SQL = ", ".join(KEY)


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Every region read with its text cleaned."""
    return RG.cleaned_texts(Tables(spark, root).region_reads)


CLEAN_TEXT_SQL = f"SELECT {_KEY_SQL}, {CLEAN_SQL.format(t='text')} AS text FROM region_reads"


def encode_text(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned region text as UTF-8 bytes."""
    return RG.encoded_texts(Tables(spark, root).region_reads)


ENCODE_TEXT_SQL = f"SELECT {_KEY_SQL}, encode({CLEAN_SQL.format(t='text')}) AS bytes FROM region_reads"


def tokenize_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned region text split into tokens on the space character."""
    return RG.tokenized_texts(Tables(spark, root).region_reads)


TOKENIZE_TEXTS_SQL = (
    f"SELECT {_KEY_SQL}, list_filter(string_split({CLEAN_SQL.format(t='text')}, ' '), lambda x: x <> '') AS tokens "
    "FROM region_reads"
)


def count_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens over all region texts of each document."""
    return RG.count_words(Tables(spark, root).region_reads)


COUNT_WORDS_SQL = f"""
SELECT document_id, CAST(SUM(len(tokens)) AS BIGINT) AS n_words FROM ({TOKENIZE_TEXTS_SQL}) GROUP BY document_id
"""


def merge_passes(spark: SparkSession, root: str) -> DataFrame:
    """Page-1 fine-pass texts followed by the coarse-pass texts they lack."""
    return RG.merge_passes(Tables(spark, root).region_reads)


def pass_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How much the coarse pass adds to the fine pass on page 1 of each document."""
    return RG.pass_agreement(Tables(spark, root).region_reads)


_PASS_SQL = f"""
SELECT document_id, {CLEAN_SQL.format(t='text')} AS text FROM region_reads
WHERE page = 1 AND preset = '{{preset}}' AND pass_num = {{pass_num}}
"""
PASS_AGREEMENT_SQL = f"""
WITH p1 AS ({_PASS_SQL.format(preset='fine', pass_num=1)}),
     p2 AS ({_PASS_SQL.format(preset='coarse', pass_num=2)}),
     docs AS (SELECT document_id FROM p1 UNION SELECT document_id FROM p2)
SELECT d.document_id,
       (SELECT COUNT(*) FROM p1 WHERE p1.document_id = d.document_id) AS n_pass1,
       (SELECT COUNT(*) FROM p2 WHERE p2.document_id = d.document_id) AS n_pass2,
       (SELECT COUNT(DISTINCT text) FROM p2 WHERE p2.document_id = d.document_id
          AND text NOT IN (SELECT text FROM p1 WHERE p1.document_id = d.document_id)) AS n_new
FROM docs d
"""


def collect_region_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each federal filing's cleaned page-1 zone texts, in region order."""
    t = Tables(spark, root)
    scope = t.filing_index.where(F.col("filing_type_id") == FEDERAL_LIEN).select("document_id").distinct()
    scope = scope.join(decoded_page1(t.page_sizes), "document_id", "left_semi")
    return RG.collect_region_texts(scope, t.region_reads, preset="amount")


COLLECT_REGION_TEXTS_SQL = f"""
SELECT s.document_id,
       COALESCE((SELECT list({CLEAN_SQL.format(t='r.text')} ORDER BY r.region_idx) FROM region_reads r
                 WHERE r.document_id = s.document_id AND r.page = 1 AND r.preset = 'amount'), []) AS region_texts
FROM (SELECT DISTINCT document_id FROM filing_index WHERE filing_type_id = 'Notice of Federal Tax Lien'
      AND document_id IN (SELECT document_id FROM page_sizes WHERE page = 1 AND width > 0)) s
"""


def reading_order(spark: SparkSession, root: str) -> DataFrame:
    """Regions numbered top to bottom, then left to right, within each page, preset and pass."""
    reads = Tables(spark, root).region_reads
    return layout.reading_order(reads, ["document_id", "page", "preset", "pass_num"]).select(*KEY, "reading_pos")


READING_ORDER_SQL = f"""
SELECT {_KEY_SQL}, CAST(ROW_NUMBER() OVER (PARTITION BY document_id, page, preset, pass_num
                                           ORDER BY y0, x0, region_idx) AS INTEGER) AS reading_pos
FROM region_reads
"""


def outermost_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Region boxes not inside another box of their page, preset and pass."""
    reads = Tables(spark, root).region_reads
    return layout.outermost(reads.select(*KEY, "x0", "y0", "x1", "y1"), KEY[:-1], "region_idx").select(*KEY)


OUTERMOST_BLOCKS_SQL = f"""
SELECT {_KEY_SQL} FROM region_reads a
WHERE NOT EXISTS (
  SELECT 1 FROM region_reads b
  WHERE b.document_id = a.document_id AND b.page = a.page AND b.preset = a.preset AND b.pass_num = a.pass_num
    AND b.region_idx <> a.region_idx
    AND b.x0 <= a.x0 AND b.y0 <= a.y0 AND b.x1 >= a.x1 AND b.y1 >= a.y1
    AND NOT (b.x0 = a.x0 AND b.y0 = a.y0 AND b.x1 = a.x1 AND b.y1 = a.y1 AND b.region_idx > a.region_idx))
"""


def words_in_regions(spark: SparkSession, root: str) -> DataFrame:
    """The latest level-5 words whose box centre lies inside each region of the same page."""
    from lienflow.operators.words import latest_recognition, word_rows

    t = Tables(spark, root)
    words = latest_recognition(word_rows(t.ocr_words)).select(
        "document_id", "page", "word_idx", "text", "left", "top", "width", "height"
    )
    return layout.words_in_regions(t.region_reads.select(*KEY, "x0", "y0", "x1", "y1"), KEY, words)


WORDS_IN_REGIONS_SQL = f"""
WITH w AS (
  SELECT DISTINCT w.* FROM ocr_words w
  JOIN (SELECT document_id, page, MAX(recognized_at) AS recognized_at FROM ocr_words WHERE level = 5
        GROUP BY 1, 2) m USING (document_id, page, recognized_at)
  WHERE w.level = 5)
SELECT r.document_id, r.page, r.preset, r.pass_num, r.region_idx, w.word_idx, w.text
FROM region_reads r LEFT JOIN w
  ON w.document_id = r.document_id AND w.page = r.page
 AND 2 * w."left" + w.width >= 2 * r.x0 AND 2 * w."left" + w.width < 2 * r.x1
 AND 2 * w.top + w.height >= 2 * r.y0 AND 2 * w.top + w.height < 2 * r.y1
"""


# A text that is not only Python whitespace.
NON_BLANK_SQL = "trim({t}, " + _sql_string(PY_WHITESPACE) + ") <> ''"

_PASS_ROWS_SQL = f"""
SELECT document_id, region_idx, {CLEAN_SQL.format(t='text')} AS text FROM region_reads
WHERE page = 1 AND preset = '{{preset}}' AND pass_num = {{pass_num}}
"""
MERGE_PASSES_SQL = f"""
WITH p1 AS ({_PASS_ROWS_SQL.format(preset='fine', pass_num=1)}),
     p2 AS ({_PASS_ROWS_SQL.format(preset='coarse', pass_num=2)}),
     extra AS (SELECT document_id, text, MIN(region_idx) AS first FROM p2
               WHERE NOT EXISTS (SELECT 1 FROM p1 WHERE p1.document_id = p2.document_id AND p1.text = p2.text)
               GROUP BY document_id, text),
     docs AS (SELECT document_id FROM p1 UNION SELECT document_id FROM p2)
SELECT d.document_id,
       list_concat(COALESCE((SELECT list(text ORDER BY region_idx, text) FROM p1 WHERE p1.document_id = d.document_id), []),
                   COALESCE((SELECT list(text ORDER BY first) FROM extra e WHERE e.document_id = d.document_id), []))
         AS merged
FROM docs d
"""


def column_reading_order(spark: SparkSession, root: str) -> DataFrame:
    """Every region's place in reading order, column by column where the page has columns."""
    return columns.column_reading_order(Tables(spark, root).region_reads.select(*KEY, "x0", "y0", "x1", "y1"), KEY[:-1])
