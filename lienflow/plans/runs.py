"""Extraction runs over the tables: select pending work, extract, store, mark done, report.

Each function runs against a store folder (by default a fresh one under the
session's shared folder) and returns what the run made visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.functions.text import FEDERAL_LIEN, STATE_LIEN
from lienflow.operators import stats
from lienflow.plans import extraction as X
from lienflow.plans.recognition import CONFIDENT_SQL, LATEST_WORDS_SQL, amount_sql
from lienflow.plans.regions import CLEAN_SQL
from lienflow.session import fresh_folder
from lienflow.sources.store import RunStore
from lienflow.sources.tables import Tables

STATE_COLUMNS = ["document_id", "status", "amount_text", "amount"]


def _job(spark: SparkSession, root: str, store: str | None, types, federal_source: str = "layout") -> X.ExtractionJob:
    return X.ExtractionJob(
        spark, Tables(spark, root), RunStore(spark, store or fresh_folder(spark, "store")), types,
        federal_source=federal_source,
    )


def run_state_extraction(spark: SparkSession, root: str, store: str | None = None, run_id: str = "state") -> DataFrame:
    """Every pending state tax lien financing statement: its outcome, stored and marked by run."""
    job = _job(spark, root, store, (STATE_LIEN,))
    job.run(run_id)
    return job.outcomes_of(run_id).select(*STATE_COLUMNS)


def run_state_extraction_report(spark: SparkSession, root: str, store: str | None = None, run_id: str = "state"):
    """The run report (counts by type and status, elapsed seconds, rows per partition) of a state run."""
    return _job(spark, root, store, (STATE_LIEN,)).run(run_id)


_PAGE1_TEXT_SQL = f"""
SELECT document_id, string_agg(text, ' ' ORDER BY word_idx, text) AS text
FROM ({LATEST_WORDS_SQL}) WHERE page = 1 AND {CONFIDENT_SQL} GROUP BY document_id
"""
_PENDING_STATE_IDS_SQL = """
SELECT DISTINCT document_id FROM filing_index
WHERE filing_type_id = 'Notice of State Tax Lien' AND action_type = 'Lien Financing Stmt'
  AND document_id IN (SELECT document_id FROM stage_tracker
                      WHERE pdfs_converted_into_tiffs AND NOT extracted_strings_from_images)
"""
_AT, _AM = amount_sql("t.text")


def state_outcomes_sql(ids_sql: str) -> str:
    """SQL for the state-rule outcome (status, amount_text, amount) of each id that ``ids_sql`` selects."""
    return f"""
SELECT CAST(w.document_id AS VARCHAR) AS document_id,
       CASE WHEN p.document_id IS NULL THEN 'failed' WHEN t.text IS NULL THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN p.document_id IS NULL THEN NULL WHEN t.text IS NULL THEN '' ELSE {_AT} END AS amount_text,
       CASE WHEN p.document_id IS NULL OR t.text IS NULL THEN NULL ELSE {_AM} END AS amount
FROM ({ids_sql}) w
LEFT JOIN (SELECT DISTINCT document_id FROM page_sizes WHERE page = 1 AND width > 0) p USING (document_id)
LEFT JOIN ({_PAGE1_TEXT_SQL}) t USING (document_id)
"""


RUN_STATE_EXTRACTION_SQL = state_outcomes_sql(_PENDING_STATE_IDS_SQL)


def write_results(spark: SparkSession, root: str, store: str | None = None, run_id: str = "state") -> DataFrame:
    """Store a state run's ok and empty results; storing the same run twice keeps one record per filing."""
    job = _job(spark, root, store, (STATE_LIEN,))
    job.run(run_id)
    job.run(run_id)
    return job.store.visible_results().where(F.col("run_id") == run_id).select(*STATE_COLUMNS)


WRITE_RESULTS_SQL = f"SELECT * FROM ({RUN_STATE_EXTRACTION_SQL}) WHERE status <> 'failed'"


def resume_extraction_run(spark: SparkSession, root: str, store: str | None = None, run_id: str = "state") -> DataFrame:
    """A state run stopped after storing results and before marking filings, then run again."""
    job = _job(spark, root, store, (STATE_LIEN,))
    try:
        job.run(run_id, stop_after="results")
    except X.RunInterrupted:
        pass
    job.run(run_id)
    return job.outcomes_of(run_id).select(*STATE_COLUMNS)


def mark_extracted(spark: SparkSession, root: str, store: str | None = None, run_id: str = "state") -> DataFrame:
    """The tracker version written after a state run: stored filings marked extracted."""
    job = _job(spark, root, store, (STATE_LIEN,))
    job.run(run_id)
    return job.tracker_of(run_id)


MARK_EXTRACTED_SQL = f"""
SELECT t.document_id, t.pdfs_converted_into_tiffs,
       CASE WHEN t.document_id IN (SELECT CAST(document_id AS BIGINT) FROM ({WRITE_RESULTS_SQL})) THEN true
            ELSE t.extracted_strings_from_images END AS extracted_strings_from_images,
       t.updated_at
FROM stage_tracker t
"""


def run_summary(spark: SparkSession, root: str, store: str | None = None, run_id: str = "state") -> DataFrame:
    """Filings per type and status of a state run."""
    job = _job(spark, root, store, (STATE_LIEN,))
    job.run(run_id)
    return X.run_summary(job.outcomes_of(run_id))


RUN_SUMMARY_SQL = f"""
SELECT 'Notice of State Tax Lien' AS filing_type_id, status, COUNT(DISTINCT document_id) AS documents
FROM ({RUN_STATE_EXTRACTION_SQL}) GROUP BY status
"""


def result_document(spark: SparkSession, root: str, store: str | None = None, run_id: str = "state") -> DataFrame:
    """Each stored state result as a JSON record of its id and amount text."""
    job = _job(spark, root, store, (STATE_LIEN,))
    job.run(run_id)
    rows = job.store.visible_results().where(F.col("run_id") == run_id)
    return rows.select("document_id", result_json(F.col("amount_text").cast("variant")).alias("json"))


def result_json(data: F.Column) -> F.Column:
    """Compact JSON {"document_id": ..., "data": ...}, keys in that order, a null payload written out."""
    doc = F.to_json(F.col("document_id").cast("variant"))
    payload = F.coalesce(F.to_json(data), F.lit("null"))
    return F.concat(F.lit('{"document_id":'), doc, F.lit(',"data":'), payload, F.lit("}"))


RESULT_DOCUMENT_SQL = f"""
SELECT document_id, '{{"document_id":' || to_json(document_id) || ',"data":' || to_json(amount_text) || '}}' AS json
FROM ({WRITE_RESULTS_SQL})
"""


def run_extraction(spark: SparkSession, root: str, store: str | None = None, run_id: str = "all") -> DataFrame:
    """Every pending financing statement routed by filing type, stored with one outcome each and marked done."""
    job = _job(spark, root, store, None)
    job.run(run_id)
    return job.outcomes_of(run_id).select(
        "document_id", "filing_type_id", "status", "amount_text", "amount", "region_texts"
    )


def run_federal_extraction(spark: SparkSession, root: str, store: str | None = None, run_id: str = "federal") -> DataFrame:
    """Every pending federal tax lien financing statement: zone texts found on page 1, stored and marked."""
    job = _job(spark, root, store, (FEDERAL_LIEN,))
    job.run(run_id)
    return job.outcomes_of(run_id).select("document_id", "status", "region_texts")


def export_result_documents(spark: SparkSession, root: str, out: str | None = None, run_id: str = "export") -> DataFrame:
    """One JSON document per extracted filing for a document store, written as JSON lines and read back.

    State filings carry their amount text, federal filings their stored zone texts, other types
    null. Each line of ``<out>/run_id=<run>/filing_type=type <type>/`` is one document (the prefix keeps an
    empty type from becoming null); a retry of the run rewrites that run's folder, so the store never
    loads a run twice.
    """
    job = _job(spark, root, None, None, federal_source="reads")
    job.run(run_id)
    # Only filings whose page 1 decoded are exported, whatever their type.
    decoded = X.decoded_page1(job.tables.page_sizes).select(F.col("document_id").cast("string").alias("document_id"))
    rows = job.outcomes_of(run_id).where(F.col("status") != "failed").join(decoded, "document_id", "left_semi")
    data = (
        F.when(F.col("filing_type_id") == STATE_LIEN, F.col("amount_text").cast("variant"))
        .when(F.col("filing_type_id") == FEDERAL_LIEN, F.to_variant_object(F.col("region_texts")))
    )
    docs = rows.select(result_json(data).alias("value"), F.concat(F.lit("type "), "filing_type_id").alias("filing_type"))
    path = f"{(out or fresh_folder(spark, 'documents')).rstrip('/')}/run_id={run_id}"
    docs.write.mode("overwrite").partitionBy("filing_type").text(path)
    back = (
        spark.read.schema("value string, filing_type string")
        .option("basePath", path).text(path)
    )
    return back.select(
        F.get_json_object("value", "$.document_id").alias("document_id"), F.substr("filing_type", F.lit(6)).alias("filing_type_id"), F.col("value").alias("json")
    )


EXPORT_RESULT_DOCUMENTS_SQL = f"""
WITH pending AS (
  SELECT DISTINCT document_id, filing_type_id FROM filing_index
  WHERE action_type = 'Lien Financing Stmt'
    AND document_id IN (SELECT document_id FROM stage_tracker
                        WHERE pdfs_converted_into_tiffs AND NOT extracted_strings_from_images)
    AND document_id IN (SELECT document_id FROM page_sizes WHERE page = 1 AND width > 0)),
texts AS ({_PAGE1_TEXT_SQL}),
regions AS (
  SELECT document_id, list({CLEAN_SQL.format(t='text')} ORDER BY region_idx) AS texts
  FROM region_reads WHERE page = 1 AND preset = 'amount' GROUP BY document_id)
SELECT CAST(p.document_id AS VARCHAR) AS document_id, p.filing_type_id,
       '{{"document_id":' || to_json(CAST(p.document_id AS VARCHAR)) || ',"data":' ||
       CASE WHEN p.filing_type_id = 'Notice of State Tax Lien'
              THEN to_json(CASE WHEN t.text IS NULL THEN '' ELSE {_AT} END)
            WHEN p.filing_type_id = 'Notice of Federal Tax Lien' THEN to_json(COALESCE(r.texts, []))::VARCHAR
            ELSE 'null' END || '}}' AS json
FROM pending p LEFT JOIN texts t USING (document_id) LEFT JOIN regions r USING (document_id)
"""


# -- reports over extracted state amounts -------------------------------------------------------

def _amounts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    return X.state_amounts(t.filing_index, t.ocr_words), stats.filing_attributes(t.filing_index)


def extract_text_amount(spark: SparkSession, root: str) -> DataFrame:
    """The state rule for every state tax lien filing with page-1 words."""
    t = Tables(spark, root)
    return X.extract_text_amount(t.filing_index, t.ocr_words)


_AT2, _AM2 = amount_sql("COALESCE(t.text, '')")
EXTRACT_TEXT_AMOUNT_SQL = f"""
SELECT CAST(s.document_id AS VARCHAR) AS document_id, {_AT2} AS amount_text, {_AM2} AS amount
FROM (SELECT DISTINCT document_id FROM filing_index WHERE filing_type_id = 'Notice of State Tax Lien'
      AND document_id IN (SELECT document_id FROM ocr_words WHERE page = 1)) s
LEFT JOIN ({_PAGE1_TEXT_SQL}) t USING (document_id)
"""
_STATE_AMOUNTS_SQL = f"""
SELECT CAST(document_id AS BIGINT) AS document_id, amount FROM ({EXTRACT_TEXT_AMOUNT_SQL}) WHERE amount IS NOT NULL
"""


def monthly_extracted_totals(spark: SparkSession, root: str) -> DataFrame:
    """Filings and summed state amounts per recording month."""
    amounts, attrs = _amounts(spark, root)
    return stats.monthly_totals(amounts, attrs)


MONTHLY_EXTRACTED_TOTALS_SQL = f"""
SELECT m.month, COUNT(*) AS filings, CAST(SUM(a.amount) AS DECIMAL(28,2)) AS total_amount
FROM ({_STATE_AMOUNTS_SQL}) a
JOIN (SELECT document_id, CAST(date_trunc('month', MIN(recorded_date)) AS DATE) AS month FROM filing_index
      GROUP BY document_id) m USING (document_id)
GROUP BY m.month
"""


def top_amounts_by_county(spark: SparkSession, root: str) -> DataFrame:
    """The five largest state amounts per county."""
    amounts, attrs = _amounts(spark, root)
    return stats.top_amounts_by_county(amounts, attrs)


TOP_AMOUNTS_BY_COUNTY_SQL = f"""
SELECT county_code, rank, CAST(document_id AS VARCHAR) AS document_id, amount FROM (
  SELECT c.county_code, a.document_id, a.amount,
         CAST(ROW_NUMBER() OVER (PARTITION BY c.county_code ORDER BY a.amount DESC, a.document_id) AS INTEGER) AS rank
  FROM ({_STATE_AMOUNTS_SQL}) a
  JOIN (SELECT document_id, MIN(county_code) AS county_code FROM filing_index GROUP BY document_id) c USING (document_id))
WHERE rank <= 5
"""


def amount_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of state amounts per county."""
    amounts, attrs = _amounts(spark, root)
    return stats.amount_percentiles(amounts, attrs)


def distinct_filings_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct filings per county and recording year."""
    return stats.distinct_filings(Tables(spark, root).filing_index)


DISTINCT_FILINGS_EXACT_SQL = """
SELECT county_code, CAST(year(recorded_date) AS INTEGER) AS year, COUNT(DISTINCT document_id) AS filings
FROM filing_index GROUP BY 1, 2
"""


# -- quality reports over the state rule -----------------------------------------------------

def amount_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """State filings whose amount text was found but is not an amount with cents, for review.

    A text like '1' (a '$' followed by no decimal point) or '1,200.,.' is kept as read by the
    rule but gets no decimal amount; these are the filings a person should look at.
    """
    rows = extract_text_amount(spark, root).where((F.col("amount_text") != "") & F.col("amount").isNull())
    reason = (
        F.when(F.instr("amount_text", ".") == 0, "no decimal point")
        .when(F.col("amount_text").rlike(r"^[0-9,]*\.[0-9]?$"), "fewer than two decimals")
        .otherwise("not a number")
    )
    return rows.select("document_id", "amount_text", reason.alias("reason"))


AMOUNT_PARSE_FAILURES_SQL = f"""
SELECT document_id, amount_text,
       CASE WHEN strpos(amount_text, '.') = 0 THEN 'no decimal point'
            WHEN regexp_matches(amount_text, '^[0-9,]*\\.[0-9]?$') THEN 'fewer than two decimals'
            ELSE 'not a number' END AS reason
FROM ({EXTRACT_TEXT_AMOUNT_SQL}) WHERE amount_text <> '' AND amount IS NULL
"""


def extraction_yield_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Per county: state filings with page-1 words, those that gave an amount, and the share."""
    t = Tables(spark, root)
    rows = X.extract_text_amount(t.filing_index, t.ocr_words).select(
        F.col("document_id").cast("long").alias("document_id"), "amount"
    )
    counties = stats.filing_attributes(t.filing_index).select("document_id", "county_code")
    return rows.join(counties, "document_id").groupBy("county_code").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count("amount").alias("with_amount"),
        (F.count("amount") / F.count(F.lit(1))).alias("yield"),
    )


EXTRACTION_YIELD_BY_COUNTY_SQL = f"""
SELECT c.county_code, COUNT(*) AS filings, COUNT(a.amount) AS with_amount,
       COUNT(a.amount) / COUNT(*) AS yield
FROM ({EXTRACT_TEXT_AMOUNT_SQL}) a
JOIN (SELECT document_id, MIN(county_code) AS county_code FROM filing_index GROUP BY document_id) c
  ON CAST(a.document_id AS BIGINT) = c.document_id
GROUP BY c.county_code
"""
