"""Filings to take again or to look at: contradictory flags, replaced scans, doubtful amounts and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienflow.functions.text import FEDERAL_LIEN, FINANCING_STATEMENT, page_scan_key
from lienflow.operators import filing_rules, words as W, worklist
from lienflow.operators.events import CONVERSION, EXTRACTION, SUCCEEDED
from lienflow.operators.pages import page_key_columns
from lienflow.plans import extraction as X
from lienflow.plans.recognition import CONFIDENT_SQL, LATEST_WORDS_SQL, amount_sql
from lienflow.plans.runs import EXTRACT_TEXT_AMOUNT_SQL
from lienflow.session import fresh_folder, materialize
from lienflow.sources.store import RunStore
from lienflow.sources.tables import Tables


def tracker_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Financing statements whose tracker flags and stage events disagree, so that runs skip or repeat them.

    'skipped': converted and not extracted, but not pending. 'repeated': pending though extracted.
    'unconverted': pending though never converted. Each table gives one fact per row, and one
    aggregate by filing brings them together.
    """
    t = Tables(spark, root)
    facts = {name: F.lit(False).alias(name) for name in ("indexed", "pending", "converted", "extracted")}

    def rows(table: DataFrame, **known: F.Column) -> DataFrame:
        return table.select("document_id", *(facts | {name: fact.alias(name) for name, fact in known.items()}).values())

    succeeded = t.stage_events.where(F.col("status") == SUCCEEDED)
    both = rows(t.filing_index.where(F.col("action_type") == FINANCING_STATEMENT), indexed=F.lit(True)).union(
        rows(worklist.ready_documents(t.stage_tracker), pending=F.lit(True))
    ).union(rows(succeeded, converted=F.col("stage") == CONVERSION, extracted=F.col("stage") == EXTRACTION))
    found = both.groupBy("document_id").agg(*(F.max(name).alias(name) for name in facts)).where("indexed")
    problem = (
        F.when(F.col("pending"), F.when(F.col("extracted"), "repeated").when(~F.col("converted"), "unconverted"))
        .when(F.col("converted") & ~F.col("extracted"), "skipped")
    )
    return found.select("document_id", problem.alias("problem")).where("problem IS NOT NULL")


TRACKER_MISMATCHES_SQL = """
SELECT document_id, CASE WHEN pending AND extracted THEN 'repeated' WHEN pending THEN 'unconverted' ELSE 'skipped' END AS problem
FROM (
  SELECT document_id,
         document_id IN (SELECT document_id FROM stage_tracker WHERE pdfs_converted_into_tiffs AND NOT extracted_strings_from_images) AS pending,
         document_id IN (SELECT document_id FROM stage_events WHERE stage = 'pdf_to_tiff' AND status = 'succeeded') AS converted,
         document_id IN (SELECT document_id FROM stage_events WHERE stage = 'string_extraction' AND status = 'succeeded') AS extracted
  FROM (SELECT DISTINCT document_id FROM filing_index WHERE action_type = 'Lien Financing Stmt'))
WHERE (pending AND (extracted OR NOT converted)) OR (NOT pending AND converted AND NOT extracted)
"""


def find_rescanned(events: DataFrame, objects: DataFrame) -> DataFrame:
    """(document_id, extracted_at, rescanned_at) of filings whose page-1 scan is newer than their last extraction."""
    extracted = events.where((F.col("stage") == EXTRACTION) & (F.col("status") == SUCCEEDED)).groupBy("document_id").agg(
        F.max("event_time").alias("extracted_at")
    )
    scans = objects.where("size > 0").select("key", page_key_columns(F.col("key"))[0], F.col("last_modified").alias("rescanned_at"))
    scans = scans.where(F.col("key") == page_scan_key("document_id")).drop("key")
    return extracted.join(scans, "document_id").where("rescanned_at > extracted_at")


def rescanned_filings(spark: SparkSession, root: str, store: str | None = None, run_id: str = "rescanned") -> DataFrame:
    """Filings whose page-1 scan was replaced after their last extraction, reopened for the next run.

    Their ids are marked as reopened in the store, which also gets the tracker with those marks. A
    later run over the store takes them again; its completion then counts instead of the mark.
    """
    t, runs = Tables(spark, root), RunStore(spark, store or fresh_folder(spark, "store"))
    attempt = runs.new_attempt()
    runs.write(find_rescanned(t.stage_events, t.scan_objects), "rescanned", run_id, attempt)
    found = spark.read.parquet(runs.path("rescanned", run_id, attempt))
    runs.mark(found, "reopened", run_id, attempt)
    runs.write(X.current_tracker(t.stage_tracker, runs), "tracker", run_id, attempt)
    return found.select("document_id", "extracted_at", "rescanned_at")


RESCANNED_FILINGS_SQL = """
SELECT e.document_id, e.extracted_at, o.last_modified AS rescanned_at
FROM (SELECT document_id, MAX(event_time) AS extracted_at FROM stage_events
      WHERE stage = 'string_extraction' AND status = 'succeeded' GROUP BY document_id) e
JOIN scan_objects o ON o.key = 'id-' || e.document_id || '-pagenum-1.tiff' AND o.size > 0 AND o.last_modified > e.extracted_at
"""


def suspect_amounts(spark: SparkSession, root: str) -> DataFrame:
    """State tax liens whose amount stands in no single word of the page: it was joined from separate numbers."""
    t = Tables(spark, root)
    texts = X.page1_texts(t.ocr_words)
    amounts = X.page_amounts(X.worklist_state_ids(t.filing_index).join(texts, "document_id")).where("amount IS NOT NULL")
    # An amount holds no blank, so where the text has it, one of the words between blanks does.
    printed = F.contains("text", F.col("amount_text"))
    return amounts.where(~printed).select(F.col("document_id").cast("string").alias("document_id"), "amount_text", "amount")


SUSPECT_AMOUNTS_SQL = f"""
SELECT a.document_id, a.amount_text, a.amount FROM ({EXTRACT_TEXT_AMOUNT_SQL}) a
WHERE a.amount IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ({LATEST_WORDS_SQL}) w
  WHERE w.page = 1 AND {CONFIDENT_SQL} AND CAST(w.document_id AS VARCHAR) = a.document_id AND contains(w.text, a.amount_text))
"""


def rerecognized_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Amount texts of state tax liens before and after their page 1 was last recognised again."""
    t = Tables(spark, root)
    amount_text, _ = X.amount_columns(F.coalesce(W.joined_words(), F.lit("")))
    readings = W.recognitions(t.ocr_words.where("page = 1")).select("document_id", "recognized_at", amount_text.alias("text"))
    order = Window.partitionBy("document_id").orderBy("recognized_at")
    last = readings.withColumn("earlier_text", F.lag("text").over(order)).groupBy("document_id").agg(
        F.max(F.struct("recognized_at", "earlier_text", "text")).alias("last")
    ).where("last.earlier_text IS NOT NULL")
    return X.worklist_state_ids(t.filing_index).join(last, "document_id").select(
        F.col("document_id").cast("string").alias("document_id"), "last.earlier_text", F.col("last.text").alias("latest_text"), "last.recognized_at",
        (F.col("last.earlier_text") != F.col("last.text")).alias("changed"),
    )


_TEXT_OF_READING, _ = amount_sql("COALESCE(string_agg(text, ' ' ORDER BY word_idx, text) FILTER (WHERE " + CONFIDENT_SQL + "), '')")
RERECOGNIZED_AMOUNTS_SQL = f"""
WITH readings AS (
  SELECT document_id, recognized_at, {_TEXT_OF_READING} AS text, row_number() OVER (PARTITION BY document_id ORDER BY recognized_at DESC) AS age
  FROM (SELECT DISTINCT * FROM ocr_words WHERE page = 1) GROUP BY document_id, recognized_at)
SELECT CAST(a.document_id AS VARCHAR) AS document_id, b.text AS earlier_text, a.text AS latest_text, a.recognized_at, a.text <> b.text AS changed
FROM readings a JOIN readings b ON a.document_id = b.document_id AND a.age = 1 AND b.age = 2
WHERE a.document_id IN (SELECT document_id FROM filing_index WHERE filing_type_id = 'Notice of State Tax Lien')
"""


def federal_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Federal tax liens with the amounts in their total-amount zone, checked against the total of the whole page."""
    t = Tables(spark, root)
    federal = t.filing_index.where(F.col("filing_type_id") == FEDERAL_LIEN)
    texts = X.extract_zone_texts(t.filing_index, t.ocr_words, t.page_sizes)
    return X.zone_amounts(texts, X.scoped_words(t.ocr_words, federal))


def check_filing_types(spark: SparkSession, root: str) -> DataFrame:
    """The extraction rule of each filing by its type in the index, and by the words on its page 1.

    Where they differ, the type's name probably sends the filing to the wrong rule or to none.
    """
    t = Tables(spark, root)
    types = t.filing_index.select("document_id", "filing_type_id").distinct().withColumn(
        "indexed_rule", F.coalesce(worklist.extraction_rule(), F.lit("none"))
    )
    pages = materialize(filing_rules.page_words(t.ocr_words), "page-words")
    predicted = filing_rules.predicted_rules(pages, types.select("document_id", F.col("indexed_rule").alias("rule")).distinct())
    return types.join(predicted, "document_id").select("document_id", "filing_type_id", "indexed_rule", "predicted_rule")
