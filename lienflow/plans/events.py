"""Batch jobs over the stage-event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.operators import events as E
from lienflow.sources.tables import Tables


def stage_status_current(spark: SparkSession, root: str) -> DataFrame:
    """Each filing's current status per stage."""
    return E.stage_status_current(Tables(spark, root).stage_events)


STAGE_STATUS_CURRENT_SQL = """
SELECT document_id, stage, arg_max(status, (event_time, event_id, -epoch_us(received_at))) AS status,
       MAX(event_time) AS event_time
FROM stage_events GROUP BY document_id, stage
"""


def stage_latency(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from page-image conversion to text extraction per filing."""
    return E.stage_latency(Tables(spark, root).stage_events)


STAGE_LATENCY_SQL = """
SELECT document_id,
       (epoch_us(MIN(event_time) FILTER (WHERE stage = 'string_extraction'))
        - epoch_us(MIN(event_time) FILTER (WHERE stage = 'pdf_to_tiff'))) / 1000000.0 AS latency_seconds
FROM stage_events WHERE status = 'succeeded' GROUP BY document_id
HAVING COUNT(*) FILTER (WHERE stage = 'string_extraction') > 0 AND COUNT(*) FILTER (WHERE stage = 'pdf_to_tiff') > 0
"""


def late_events(spark: SparkSession, root: str, limit_seconds: int = 3600) -> DataFrame:
    """Stage events whose first arrival came more than an hour after they happened."""
    return E.late_events(Tables(spark, root).stage_events, limit_seconds)


LATE_EVENTS_SQL = """
SELECT event_id, document_id, stage, delay_seconds FROM (
  SELECT event_id, arg_min(document_id, received_at) AS document_id, arg_min(stage, received_at) AS stage,
         (epoch_us(MIN(received_at)) - epoch_us(arg_min(event_time, received_at))) / 1000000.0 AS delay_seconds
  FROM stage_events GROUP BY event_id)
WHERE delay_seconds > 3600
"""


def stage_flags(spark: SparkSession, root: str) -> DataFrame:
    """Tracker flags per filing derived from the whole event feed in one batch."""
    return E.flags_from_events(Tables(spark, root).stage_events)


STAGE_FLAGS_SQL = """
SELECT document_id,
       COALESCE(arg_max(status, (event_time, event_id, -epoch_us(received_at))) FILTER (WHERE stage = 'pdf_to_tiff')
                = 'succeeded', false) AS pdfs_converted_into_tiffs,
       COALESCE(arg_max(status, (event_time, event_id, -epoch_us(received_at)))
                FILTER (WHERE stage = 'string_extraction') = 'succeeded', false) AS extracted_strings_from_images,
       MAX(event_time) AS last_event_time
FROM stage_events GROUP BY document_id
"""

EVENTS_PER_HOUR_SQL = """
SELECT date_trunc('hour', event_time) AS window_start, stage, status, COUNT(*) AS events
FROM (SELECT DISTINCT ON (event_id) * FROM stage_events ORDER BY event_id, received_at)
GROUP BY 1, 2, 3
"""


def stage_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Filings whose current status of a stage is 'failed', per stage and error message.

    Messages are grouped whole, with blanks trimmed; a missing message is its own group. Each
    filing counts once per stage, by its deciding event.
    """
    current = E.current_events(Tables(spark, root).stage_events)
    failed = current.where(F.col("status") == "failed")
    message = F.trim("detail")
    return failed.groupBy("stage", message.alias("message")).agg(
        F.count(F.lit(1)).alias("filings"), F.max("event_time").alias("last_seen")
    )


STAGE_FAILURE_SUMMARY_SQL = """
SELECT stage, trim(detail) AS message, COUNT(*) AS filings, MAX(event_time) AS last_seen
FROM (SELECT document_id, stage,
             arg_max(status, (event_time, event_id, -epoch_us(received_at))) AS status,
             arg_max_null(detail, (event_time, event_id, -epoch_us(received_at))) AS detail,
             MAX(event_time) AS event_time
      FROM stage_events GROUP BY document_id, stage)
WHERE status = 'failed'
GROUP BY 1, 2
"""
