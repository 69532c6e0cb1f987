"""Selecting pending work from the filing index and the progress tracker.

A filing is pending when some tracker row says its PDF was converted to page
images and its strings were not yet extracted. Selection is a semi-join, so a
repeated tracker row never multiplies an index row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienflow.functions.text import FEDERAL_LIEN, FINANCING_STATEMENT, STATE_LIEN, page_scan_key


def ready_documents(tracker: DataFrame) -> DataFrame:
    """Tracker rows converted to page images and not yet extracted; a null flag excludes the row."""
    return tracker.where(F.col("pdfs_converted_into_tiffs") & ~F.col("extracted_strings_from_images"))


def filter_filings(index: DataFrame, filing_type: str = STATE_LIEN, action: str = FINANCING_STATEMENT) -> DataFrame:
    """Index rows of one filing type and action type, compared exactly; null never matches."""
    return index.where((F.col("filing_type_id") == filing_type) & (F.col("action_type") == action))


def pending_documents(index: DataFrame, tracker: DataFrame) -> DataFrame:
    """Index rows whose filing is pending, repeated index rows kept."""
    ready = ready_documents(tracker).select("document_id")
    return index.join(ready, "document_id", "left_semi")


def work_items(pending_rows: DataFrame) -> DataFrame:
    """One work item per pending index row: the id as text and its page-1 scan key."""
    doc = F.col("document_id").cast("string")
    return pending_rows.select(doc.alias("document_id"), page_scan_key("document_id").alias("tiff_document_name"))


def select_pending_work(
    index: DataFrame, tracker: DataFrame, filing_type: str = STATE_LIEN, action: str = FINANCING_STATEMENT
) -> DataFrame:
    """The deduplicated work list of pending filings of one type and action."""
    rows = pending_documents(filter_filings(index, filing_type, action).select("document_id"), tracker)
    return work_items(rows.distinct())


def extraction_rule(filing_type: str | F.Column = "filing_type_id") -> F.Column:
    """'state' or 'federal' for the two supported filing types (exact match), else null."""
    t = F.col(filing_type) if isinstance(filing_type, str) else filing_type
    return F.when(t == STATE_LIEN, "state").when(t == FEDERAL_LIEN, "federal")


def route_by_type(index: DataFrame) -> DataFrame:
    """One row per distinct (document_id, filing_type_id) with its extraction rule."""
    return index.select("document_id", "filing_type_id").distinct().withColumn("rule", extraction_rule())


def mark_extracted(tracker: DataFrame, done_ids: DataFrame) -> DataFrame:
    """Set the extraction flag on every tracker row of a done filing; other rows are unchanged.

    ``done_ids`` has a ``document_id`` column of the tracker's type; unknown ids change nothing.
    """
    return apply_marks(tracker, done_ids.select("document_id", F.lit(True).alias("done")).distinct())


def apply_marks(tracker: DataFrame, marks: DataFrame) -> DataFrame:
    """Set the extraction flag of each filing in ``marks`` (document_id, done; one row a filing) to ``done``."""
    flag = "extracted_strings_from_images"
    marked = tracker.join(marks.withColumnRenamed("done", "_done"), "document_id", "left")
    return marked.select(*[F.coalesce("_done", flag).alias(c) if c == flag else F.col(c) for c in tracker.columns])


def backlog_by_filing_type(index: DataFrame, tracker: DataFrame) -> DataFrame:
    """Distinct pending filings per (filing_type_id, action_type) as stored."""
    rows = pending_documents(index.select("document_id", "filing_type_id", "action_type"), tracker)
    return rows.groupBy("filing_type_id", "action_type").agg(
        F.countDistinct("document_id").alias("pending_documents")
    )


def orphan_tracker_rows(tracker: DataFrame, index: DataFrame) -> DataFrame:
    """Tracker ids with no index row, with their number of tracker rows."""
    orphans = tracker.select("document_id").join(index.select("document_id"), "document_id", "left_anti")
    return orphans.groupBy("document_id").agg(F.count(F.lit(1)).alias("tracker_rows"))


def duplicate_index_rows(index: DataFrame) -> DataFrame:
    """Filings listed more than once: rows, distinct full rows and distinct non-null action types."""
    whole_row = F.struct(*[F.col(c) for c in index.columns])
    return (
        index.groupBy("document_id")
        .agg(
            F.count(F.lit(1)).alias("index_rows"),
            F.countDistinct(whole_row).alias("distinct_rows"),
            F.countDistinct("action_type").alias("distinct_actions"),
        )
        .where(F.col("index_rows") >= 2)
    )


def undecodable_pages(page_sizes: DataFrame, index: DataFrame) -> DataFrame:
    """Decoded-page records whose size shows the scan could not be read, with the filing's type."""
    bad = page_sizes.where((F.col("width") <= 0) | (F.col("height") <= 0)).select("document_id", "page")
    types = index.groupBy("document_id").agg(F.min("filing_type_id").alias("filing_type_id"))
    return bad.join(types, "document_id", "left").select("document_id", "page", "filing_type_id")
