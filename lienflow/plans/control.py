"""Jobs over the control tables: the filing index, the progress tracker and the page sizes.

Every function takes a session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.functions.text import FINANCING_STATEMENT, STATE_LIEN
from lienflow.operators import worklist
from lienflow.sources.tables import Tables, scan_control_table as control_rows


def scan_control_table(spark: SparkSession, root: str) -> DataFrame:
    """The filing index as read with its declared schema, every stored row."""
    return control_rows(Tables(spark, root).filing_index)


SCAN_CONTROL_TABLE_SQL = "SELECT document_id, filing_type_id, action_type FROM filing_index"


def ready_documents(spark: SparkSession, root: str) -> DataFrame:
    """Tracker rows of filings converted to page images and not yet extracted."""
    return worklist.ready_documents(Tables(spark, root).stage_tracker).select("document_id")


READY_DOCUMENTS_SQL = """
SELECT document_id FROM stage_tracker
WHERE pdfs_converted_into_tiffs AND NOT extracted_strings_from_images
"""


def filter_filings(
    spark: SparkSession, root: str, filing_type: str = STATE_LIEN, action: str = FINANCING_STATEMENT
) -> DataFrame:
    """Index rows of one filing type and action type."""
    index = Tables(spark, root).filing_index
    return worklist.filter_filings(index, filing_type, action).select("document_id", "filing_type_id", "action_type")


FILTER_FILINGS_SQL = """
SELECT document_id, filing_type_id, action_type FROM filing_index
WHERE filing_type_id = 'Notice of State Tax Lien' AND action_type = 'Lien Financing Stmt'
"""

_PENDING_SQL = """
    document_id IN (SELECT document_id FROM stage_tracker
                    WHERE pdfs_converted_into_tiffs AND NOT extracted_strings_from_images)
"""


def pending_documents(
    spark: SparkSession, root: str, filing_type: str = STATE_LIEN, action: str = FINANCING_STATEMENT
) -> DataFrame:
    """Index rows of one type and action whose filing is pending; repeated index rows kept."""
    t = Tables(spark, root)
    rows = worklist.filter_filings(t.filing_index, filing_type, action).select(
        "document_id", "filing_type_id", "action_type"
    )
    return worklist.pending_documents(rows, t.stage_tracker)


PENDING_DOCUMENTS_SQL = FILTER_FILINGS_SQL + " AND " + _PENDING_SQL


def work_items(
    spark: SparkSession, root: str, filing_type: str = STATE_LIEN, action: str = FINANCING_STATEMENT
) -> DataFrame:
    """A work item (id as text, page-1 scan key) for each pending index row."""
    return worklist.work_items(pending_documents(spark, root, filing_type, action))


WORK_ITEMS_SQL = f"""
SELECT CAST(document_id AS VARCHAR) AS document_id,
       'id-' || CAST(document_id AS VARCHAR) || '-pagenum-1.tiff' AS tiff_document_name
FROM ({PENDING_DOCUMENTS_SQL})
"""


def select_pending_work(
    spark: SparkSession, root: str, filing_type: str = STATE_LIEN, action: str = FINANCING_STATEMENT
) -> DataFrame:
    """The deduplicated work list of pending filings with their page-1 scan keys."""
    t = Tables(spark, root)
    return worklist.select_pending_work(t.filing_index, t.stage_tracker, filing_type, action)


SELECT_PENDING_WORK_SQL = f"SELECT DISTINCT * FROM ({WORK_ITEMS_SQL})"


def route_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (filing, filing type) with its extraction rule."""
    return worklist.route_by_type(Tables(spark, root).filing_index)


ROUTE_BY_TYPE_SQL = """
SELECT DISTINCT document_id, filing_type_id,
       CASE WHEN filing_type_id = 'Notice of State Tax Lien' THEN 'state'
            WHEN filing_type_id = 'Notice of Federal Tax Lien' THEN 'federal' END AS rule
FROM filing_index
"""


def backlog_by_filing_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pending filings per filing type and action type."""
    t = Tables(spark, root)
    return worklist.backlog_by_filing_type(t.filing_index, t.stage_tracker)


BACKLOG_BY_FILING_TYPE_SQL = f"""
SELECT filing_type_id, action_type, COUNT(DISTINCT document_id) AS pending_documents
FROM filing_index WHERE {_PENDING_SQL}
GROUP BY filing_type_id, action_type
"""


def orphan_tracker_rows(spark: SparkSession, root: str) -> DataFrame:
    """Tracker ids with no index row."""
    t = Tables(spark, root)
    return worklist.orphan_tracker_rows(t.stage_tracker, t.filing_index)


ORPHAN_TRACKER_ROWS_SQL = """
SELECT document_id, COUNT(*) AS tracker_rows FROM stage_tracker
WHERE document_id NOT IN (SELECT document_id FROM filing_index)
GROUP BY document_id
"""


def duplicate_index_rows(spark: SparkSession, root: str) -> DataFrame:
    """Filings listed more than once in the index, and how their entries differ."""
    return worklist.duplicate_index_rows(Tables(spark, root).filing_index)


DUPLICATE_INDEX_ROWS_SQL = """
SELECT document_id, COUNT(*) AS index_rows,
       COUNT(DISTINCT (document_id, filing_type_id, action_type, county_code, recorded_date, indexed_at,
                       source_file)) AS distinct_rows,
       COUNT(DISTINCT action_type) AS distinct_actions
FROM filing_index GROUP BY document_id HAVING COUNT(*) >= 2
"""


def undecodable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded-page records whose size shows the scan could not be read."""
    t = Tables(spark, root)
    return worklist.undecodable_pages(t.page_sizes, t.filing_index)


UNDECODABLE_PAGES_SQL = """
SELECT p.document_id, p.page, (SELECT MIN(filing_type_id) FROM filing_index i
                               WHERE i.document_id = p.document_id) AS filing_type_id
FROM page_sizes p WHERE p.width <= 0 OR p.height <= 0
"""


def mark_extracted_from(tracker: DataFrame, done: DataFrame) -> DataFrame:
    """Tracker rows with the extraction flag set for ``done`` ids (document_id as text or number)."""
    return worklist.mark_extracted(tracker, done.select(F.col("document_id").cast("long").alias("document_id")))


def county_backlog_age(spark: SparkSession, root: str) -> DataFrame:
    """Pending financing statements per county, with the oldest recording date, to order the next runs.

    Runs take no other action type. A filing counts once, in the smallest county code among its index rows; its recording date
    is the earliest among them.
    """
    t = Tables(spark, root)
    ready = worklist.ready_documents(t.stage_tracker).select("document_id")
    per_filing = t.filing_index.where("action_type = 'Lien Financing Stmt'").join(ready, "document_id", "left_semi").groupBy("document_id").agg(
        F.min("county_code").alias("county_code"), F.min("recorded_date").alias("recorded_date")
    )
    return per_filing.groupBy("county_code").agg(
        F.count(F.lit(1)).alias("pending_filings"), F.min("recorded_date").alias("oldest_recorded")
    )


COUNTY_BACKLOG_AGE_SQL = f"""
SELECT county_code, COUNT(*) AS pending_filings, MIN(recorded_date) AS oldest_recorded
FROM (SELECT document_id, MIN(county_code) AS county_code, MIN(recorded_date) AS recorded_date
      FROM filing_index WHERE action_type = 'Lien Financing Stmt' AND {_PENDING_SQL} GROUP BY document_id)
GROUP BY county_code
"""
