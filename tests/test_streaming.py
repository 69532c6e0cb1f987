"""Stream jobs stopped and resumed: the final tables equal one pass over the whole event feed."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lienflow import schemas
from lienflow.plans import events as E
from lienflow.sources.tables import read_table
from lienflow.streaming import jobs as S
from tests.compare import assert_same
from tests.conftest import TABLES

OTHER_TABLES = [t for t in TABLES if t != "stage_events"]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """A data folder whose event table is a folder of files, the last third not yet arrived."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    root = str(tmp_path_factory.mktemp("feed"))
    for name in OTHER_TABLES:
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    events = read_table(spark, source, "stage_events")
    ordered = events.withColumn("part", F.ntile(3).over(Window.orderBy("received_at", "event_id", "worker")))
    staged = os.path.join(root, "_staged")
    ordered.write.partitionBy("part").parquet(staged)
    return root, staged


def _arrive(spark, root, staged, part):
    spark.read.parquet(f"{staged}/part={part}").coalesce(1).write.mode("append").parquet(
        os.path.join(root, "stage_events.parquet")
    )


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in OTHER_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    con.execute(f"CREATE VIEW stage_events AS SELECT * FROM read_parquet('{root}/stage_events.parquet/*.parquet')")
    return con


def test_resume_after_stop(spark, feed, scratch):
    root, staged = feed
    hourly, tracker, incremental = f"{scratch}/hourly", f"{scratch}/tracker", f"{scratch}/incremental"
    job = S.IncrementalExtraction(spark, root, incremental)
    for part in (1, 2):
        _arrive(spark, root, staged, part)
    S.update_hourly_counts(spark, root, hourly, max_files_per_trigger=1)
    S.update_tracker(spark, root, tracker, max_files_per_trigger=1)
    job.update(max_files_per_trigger=1)
    first_runs = len(job.store.committed("completions"))
    _arrive(spark, root, staged, 3)
    for _ in range(2):  # the second run finds nothing new and changes nothing
        S.update_hourly_counts(spark, root, hourly, max_files_per_trigger=1)
        S.update_tracker(spark, root, tracker, max_files_per_trigger=1)
        job.update(max_files_per_trigger=1)
    con = _duck(root)
    assert_same(S.hourly_counts(spark, hourly), con, E.EVENTS_PER_HOUR_SQL)
    assert_same(S.tracker(spark, tracker), con, E.STAGE_FLAGS_SQL)
    assert_same(job.results(), con, S.RUN_INCREMENTAL_SQL)
    assert len(job.store.committed("completions")) > first_runs
    processed = job.outcomes().select("document_id")
    assert processed.count() == processed.distinct().count(), "a filing was processed twice"
    stored = job.results().where(F.col("status") != "failed").select(F.col("document_id").cast("long").alias("document_id"))
    marked = job.tracker().join(stored, "document_id", "left_semi")
    assert marked.where(~F.col("extracted_strings_from_images")).count() == 0


def test_an_earlier_copy_moves_the_count(spark, scratch):
    """The copy of event 1 that arrived first is read last; the later copy of event 2 changes nothing."""
    hour = dt.datetime(2021, 5, 1, 10)

    def arrive(*rows):
        full = [(i, 7, "pdf_to_tiff", "succeeded", hour + dt.timedelta(hours=h), hour + dt.timedelta(days=d), None, None) for i, h, d in rows]
        spark.createDataFrame(full, schemas.STAGE_EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/stage_events.parquet")
        S.update_hourly_counts(spark, scratch, f"{scratch}/out")

    arrive((1, 0, 5), (2, 0, 1))
    arrive((1, 3, 2), (2, 5, 4))
    counts = {r.window_start: r.events for r in S.hourly_counts(spark, f"{scratch}/out").collect()}
    assert counts == {hour: 1, hour + dt.timedelta(hours=3): 1}


def test_copies_of_odd_events_count_once(spark, scratch):
    """Copies may lack a stage, a status or a time, and events an id; each id still counts once, in its first arrival's hour."""
    hour = dt.datetime(2021, 5, 1, 10)
    first, second = hour + dt.timedelta(days=1), hour + dt.timedelta(days=2)

    def arrive(*rows):
        full = [(i, 7, stage, status, time, received, None, None) for i, stage, status, time, received in rows]
        spark.createDataFrame(full, schemas.STAGE_EVENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/stage_events.parquet")
        S.update_hourly_counts(spark, scratch, f"{scratch}/out")

    arrive((1, None, "failed", hour, first), (1, None, "failed", hour, first), (2, "a", None, None, first), (None, "a", "failed", hour, second))
    arrive((1, "b", "failed", hour, second), (2, "a", None, None, first), (None, "b", "failed", hour, first), (3, None, None, hour, first), (3, "c", None, hour, second))
    counts = {(r.window_start, r.stage, r.status): r.events for r in S.hourly_counts(spark, f"{scratch}/out").collect()}
    assert counts == {(hour, None, "failed"): 1, (None, "a", None): 1, (hour, "b", "failed"): 1, (hour, None, None): 1}


def test_hourly_counts_keep_their_state_without_python(spark, scratch, monkeypatch):
    """The first arrivals are found by an aggregate of the stream."""
    plans = []
    monkeypatch.setattr(S, "_run", lambda changes, batch, checkpoint: plans.append(changes._jdf.queryExecution().analyzed().toString()))
    spark.createDataFrame([], schemas.STAGE_EVENTS).write.parquet(f"{scratch}/stage_events.parquet")
    S.update_hourly_counts(spark, scratch, f"{scratch}/out")
    assert "Aggregate" in plans[0] and "Pandas" not in plans[0]
