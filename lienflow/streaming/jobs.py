"""Structured Streaming jobs over the stage-event feed.

Each job reads ``stage_events`` as a stream, runs until it has caught up
(``trigger(availableNow=True)``) and keeps its progress in a checkpoint, so a
second run over the same folder resumes where the first stopped and only
processes what arrived since. What must be remembered of earlier events lives
in Spark's streaming state. Each micro-batch writes only what it changed, into a
folder of its own that a retry overwrites; readers combine the batches.

Arrival order never matters and no watermark drops an event, so late and
redelivered events give the same final tables as one pass over the whole feed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lienflow import schemas
from lienflow.functions.text import FINANCING_STATEMENT, STATE_LIEN
from lienflow.operators.events import CONVERSION, EXTRACTION, SUCCEEDED, hourly_counts as count_by_hour
from lienflow.plans import extraction as X
from lienflow.plans.runs import STATE_COLUMNS, state_outcomes_sql
from lienflow.session import fresh_folder
from lienflow.sources.store import RunStore
from lienflow.sources.tables import Tables, stream_table


def _run(changes: DataFrame, batch, checkpoint: str) -> None:
    q = (
        changes.writeStream.outputMode("update")
        .foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


# -- events per hour ---------------------------------------------------------------------------

_COPY = "struct<received_at: timestamp, event_time: timestamp, stage: string, status: string>"


def update_hourly_counts(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None) -> None:
    """Bring the events under ``folder``, which the hourly counts are taken from, up to date with the event feed.

    Copies of one event id count once, as their first arrival. It is a minimum, which the order of reading
    doesn't change. A micro-batch writes the first arrivals of the events it touches.
    """
    events = stream_table(spark, root, "stage_events", max_files_per_trigger)
    copy = F.struct("received_at", "event_time", "stage", "status")
    firsts = events.groupBy("event_id").agg(F.min(copy).alias("first"))
    _run(firsts, lambda df, batch_id: _write_batch(df, f"{folder}/first_arrivals", batch_id), f"{folder}/checkpoint")


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per hour, stage and status, each event as the first arrival that any micro-batch found."""
    rows = spark.read.schema(f"event_id long, first {_COPY}").parquet(f"{folder}/first_arrivals")
    return count_by_hour(rows.groupBy("event_id").agg(F.min("first").alias("first")).select("first.*"))


def events_per_hour_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stage outcomes per hour of event time, from the event stream, late events included."""
    folder = folder or fresh_folder(spark, "hourly_events")
    update_hourly_counts(spark, root, folder)
    return hourly_counts(spark, folder)


# -- progress tracker from events --------------------------------------------------------------

_DECIDING = "struct<event_time: timestamp, event_id: long, status: string>"


def _deciding(stage: str) -> F.Column:
    """Aggregate: the latest event of ``stage`` by (event_time, event_id), as a struct."""
    return F.max(F.when(F.col("stage") == stage, F.struct("event_time", "event_id", "status")))


def update_tracker(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int | None = None) -> None:
    """Upsert each filing's deciding conversion and extraction events into the tracker under ``folder``.

    The deciding event of a stage is the one with the latest event_time, ties to the larger event_id.
    It is a maximum, which copies and arrival order don't change. A micro-batch writes the rows of the
    filings it touches.
    """
    events = stream_table(spark, root, "stage_events", max_files_per_trigger)
    rows = events.groupBy("document_id").agg(
        _deciding(CONVERSION).alias("conversion"), _deciding(EXTRACTION).alias("extraction"), F.max("event_time").alias("last_event_time"),
    )
    _run(rows, lambda df, batch_id: _write_batch(df, f"{folder}/tracker", batch_id), f"{folder}/checkpoint")


def tracker(spark: SparkSession, folder: str) -> DataFrame:
    """The tracker's flags, each filing's from the last micro-batch that changed it."""
    rows = spark.read.schema(
        f"document_id long, conversion {_DECIDING}, extraction {_DECIDING}, last_event_time timestamp, batch_id long"
    ).parquet(f"{folder}/tracker")
    latest = rows.groupBy("document_id").agg(F.max_by(F.struct("conversion.status", F.col("extraction.status").alias("extracted"), "last_event_time"), "batch_id").alias("now"))
    return latest.select(
        "document_id",
        F.coalesce(F.col("now.status") == SUCCEEDED, F.lit(False)).alias("pdfs_converted_into_tiffs"),
        F.coalesce(F.col("now.extracted") == SUCCEEDED, F.lit(False)).alias("extracted_strings_from_images"),
        "now.last_event_time",
    )


def ingest_stage_events(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The progress tracker maintained from the stream of stage events, one row per filing."""
    folder = folder or fresh_folder(spark, "tracker_from_events")
    update_tracker(spark, root, folder)
    return tracker(spark, folder)


# -- incremental extraction ----------------------------------------------------------------------

def _readiness(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A row when a filing becomes ready, and another when it no longer is."""
    converted, extracted = before = state.get if state.exists else (False, False)
    for rows in events:
        converted |= bool(rows["converted"].any())
        extracted |= bool(rows["extracted"].any())
    if (converted, extracted) != before:
        state.update((converted, extracted))
    ready = converted and not extracted
    if ready != (before[0] and not before[1]):
        yield pd.DataFrame({"document_id": [key[0]], "ready": [ready]})


@dataclass
class IncrementalExtraction:
    """State tax lien extraction driven by the event feed.

    A filing is ready once some event says its conversion succeeded and none says its
    extraction succeeded. The state holds both facts, so a filing becomes ready once at most: the
    micro-batch that sees it extracts it, as run ``stream-<batch>`` of the run store. Failed filings
    are recorded in the run's errors and stay pending for a batch run; stored ones are marked done.
    """

    spark: SparkSession
    root: str
    folder: str
    filing_type: str = STATE_LIEN
    action: str = FINANCING_STATEMENT

    @property
    def store(self) -> RunStore:
        return RunStore(self.spark, f"{self.folder}/store")

    def scope(self) -> DataFrame:
        index = Tables(self.spark, self.root).filing_index
        rows = index.where((F.col("filing_type_id") == self.filing_type) & (F.col("action_type") == self.action))
        return rows.select("document_id", "filing_type_id").distinct()

    def process(self, df: DataFrame, batch_id: int) -> None:
        _write_batch(df, f"{self.folder}/readiness", batch_id)
        # Read back, because the state is only queried once per micro-batch.
        changes = self.spark.read.schema(df.schema).parquet(f"{self.folder}/readiness/batch_id={batch_id}")
        work = self.scope().join(changes.where("ready"), "document_id", "left_semi")
        job = X.ExtractionJob(self.spark, Tables(self.spark, self.root), self.store, (self.filing_type,), self.action)
        # The run's completions mark its filings done; the whole tracker is not rewritten
        # per micro-batch (``current_tracker`` applies all completions when it is needed).
        job.run(f"stream-{batch_id}", work=work, write_tracker=False)

    def update(self, max_files_per_trigger: int | None = None) -> None:
        events = stream_table(self.spark, self.root, "stage_events", max_files_per_trigger)
        done = F.col("status") == SUCCEEDED
        facts = events.select("document_id", ((F.col("stage") == CONVERSION) & done).alias("converted"), ((F.col("stage") == EXTRACTION) & done).alias("extracted"))
        changes = facts.groupBy("document_id").applyInPandasWithState(
            _readiness, "document_id long, ready boolean", "converted boolean, extracted boolean", "update", GroupStateTimeout.NoTimeout
        )
        _run(changes, self.process, f"{self.folder}/checkpoint")

    def tracker(self) -> DataFrame:
        """The progress tracker with every filing this stream has stored marked extracted."""
        return X.current_tracker(Tables(self.spark, self.root).stage_tracker, self.store)

    def outcomes(self) -> DataFrame:
        """One outcome per filing that a finished micro-batch processed."""
        return self.store.read_committed("outcomes", schemas.OUTCOMES, self.store.committed("completions"))

    def results(self) -> DataFrame:
        """The outcomes of filings that are still ready: no event says that another run extracted them since."""
        changes = self.spark.read.schema("document_id long, ready boolean").parquet(f"{self.folder}/readiness")
        taken_back = changes.where("NOT ready").select(F.col("document_id").cast("string").alias("document_id"))
        return self.outcomes().join(taken_back, "document_id", "left_anti").select(*STATE_COLUMNS)


def run_incremental(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """State tax lien financing statements processed as stage events make them ready, each once."""
    job = IncrementalExtraction(spark, root, folder or fresh_folder(spark, "incremental"))
    job.update()
    return job.results()


RUN_INCREMENTAL_SQL = state_outcomes_sql("""
SELECT DISTINCT document_id FROM filing_index
WHERE filing_type_id = 'Notice of State Tax Lien' AND action_type = 'Lien Financing Stmt'
  AND document_id IN (
    SELECT document_id FROM stage_events GROUP BY document_id
    HAVING bool_or(stage = 'pdf_to_tiff' AND status = 'succeeded')
       AND NOT bool_or(stage = 'string_extraction' AND status = 'succeeded'))
""")
