"""The stage-event change feed: current status, latency and late arrivals.

Every choice among events is an aggregate (``max_by`` / ``min_by`` over a
struct), which Spark combines map-side, so a filing or an event id with very
many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONVERSION, EXTRACTION, SUCCEEDED = "pdf_to_tiff", "string_extraction", "succeeded"


def deciding_order() -> F.Column:
    """Latest event_time wins, ties to the larger event_id; among copies of one event the first arrival."""
    return F.struct(F.col("event_time"), F.col("event_id"), (-F.unix_micros("received_at")).alias("first"))


def current_events(events: DataFrame) -> DataFrame:
    """One row per (document_id, stage): its deciding event's status, time and detail."""
    best = F.max_by(F.struct("status", "event_time", "detail"), deciding_order())
    return events.groupBy("document_id", "stage").agg(best.alias("e")).select(
        "document_id", "stage", F.col("e.status").alias("status"), F.col("e.event_time").alias("event_time"),
        F.col("e.detail").alias("detail"),
    )


def stage_status_current(events: DataFrame) -> DataFrame:
    """One row per (document_id, stage): the status and time of its deciding event."""
    return current_events(events).select("document_id", "stage", "status", "event_time")


def flags_from_events(events: DataFrame) -> DataFrame:
    """Tracker flags per document from its deciding conversion and extraction events."""
    order = deciding_order()
    per_doc = events.groupBy("document_id").agg(
        F.max_by("status", F.when(F.col("stage") == CONVERSION, order)).alias("conv"),
        F.max_by("status", F.when(F.col("stage") == EXTRACTION, order)).alias("extr"),
        F.max("event_time").alias("last_event_time"),
    )
    return per_doc.select(
        "document_id",
        F.coalesce(F.col("conv") == SUCCEEDED, F.lit(False)).alias("pdfs_converted_into_tiffs"),
        F.coalesce(F.col("extr") == SUCCEEDED, F.lit(False)).alias("extracted_strings_from_images"),
        "last_event_time",
    )


def stage_latency(events: DataFrame) -> DataFrame:
    """Seconds from the earliest successful conversion to the earliest successful extraction."""
    ok = F.col("status") == SUCCEEDED
    per_doc = events.where(ok).groupBy("document_id").agg(
        F.min(F.when(F.col("stage") == CONVERSION, F.col("event_time"))).alias("conv"),
        F.min(F.when(F.col("stage") == EXTRACTION, F.col("event_time"))).alias("extr"),
    )
    return per_doc.where(F.col("conv").isNotNull() & F.col("extr").isNotNull()).select(
        "document_id",
        ((F.unix_micros("extr") - F.unix_micros("conv")) / F.lit(1_000_000.0)).alias("latency_seconds"),
    )


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy that arrived first."""
    cols = [c for c in events.columns if c != "event_id"]
    first = F.min_by(F.struct(*cols), F.struct("received_at", F.col("worker")))
    return events.groupBy("event_id").agg(first.alias("e")).select("event_id", "e.*")


def late_events(events: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Events whose first arrival came more than ``limit_seconds`` after they happened."""
    firsts = first_arrivals(events.select("event_id", "document_id", "stage", "event_time", "received_at", "worker"))
    delay = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return firsts.where(delay > limit_seconds).select("event_id", "document_id", "stage", delay.alias("delay_seconds"))


def hourly_counts(events: DataFrame) -> DataFrame:
    """Distinct events per (hour of event time, stage, status)."""
    return events.groupBy(
        F.date_trunc("hour", "event_time").alias("window_start"), "stage", "status"
    ).agg(F.count(F.lit(1)).alias("events"))
