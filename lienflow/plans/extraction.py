"""Field extraction: the state text rule, the federal zone rule and the routed run.

State tax liens: the confident words of page 1 (latest recognition) are joined
into one text, reduced to money characters, and the amount after the last '$'
is taken. Federal tax liens: text blocks are detected on page 1, the dense,
wide ones whose corner lies in the total-amount zone are padded into regions,
and the words inside each region are read in reading order.

Each run is one lazy plan from the tables to the outcome write; the outcome
table is written once and everything after it (results, errors, completions,
the new tracker version) reads that written table back.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow import schemas
from lienflow.functions.text import (
    FEDERAL_LIEN, FINANCING_STATEMENT, STATE_LIEN, clean_text, currency_chars, page_scan_key, parse_amount,
    total_amount_text,
)
from lienflow.operators import layout, words as W, worklist
from lienflow.operators.page_blocks import find_blocks
from lienflow.operators.regions import collect_region_texts
from lienflow.session import materialize
from lienflow.sources.store import RunStore
from lienflow.sources.tables import Tables

PAGE = ["document_id", "page"]
LOG = logging.getLogger(__name__)


def amount_columns(text: F.Column | str = "text") -> tuple[F.Column, F.Column]:
    """(amount_text, amount) of a page text by the last-'$' rule."""
    t = F.col(text) if isinstance(text, str) else text
    amount_text = total_amount_text(currency_chars(t))
    return amount_text, parse_amount(amount_text)


def page1_texts(raw_words: DataFrame, page: int = 1) -> DataFrame:
    """(document_id, text) of page 1's confident words for documents with any word there; null when none is confident."""
    return W.page_text(raw_words.where(F.col("page") == page)).select("document_id", "text")


def page_amounts(texts: DataFrame) -> DataFrame:
    amount_text, amount = amount_columns("text")
    return texts.select("*", amount_text.alias("amount_text"), amount.alias("amount"))


def extract_text_amount(index: DataFrame, raw_words: DataFrame) -> DataFrame:
    """The state rule for every state tax lien filing with page-1 words, whatever its progress."""
    texts = page1_texts(raw_words)
    rows = worklist_state_ids(index).join(texts, "document_id").select("document_id", F.coalesce("text", F.lit("")).alias("text"))
    amounts = page_amounts(rows)
    return amounts.select(F.col("document_id").cast("string").alias("document_id"), "amount_text", "amount")


def worklist_state_ids(index: DataFrame) -> DataFrame:
    return index.where(F.col("filing_type_id") == STATE_LIEN).select("document_id").distinct()


def state_amounts(index: DataFrame, raw_words: DataFrame) -> DataFrame:
    """(document_id long, amount) of every state filing with page-1 words."""
    scope = worklist_state_ids(index)
    amounts = page_amounts(scope.join(page1_texts(raw_words), "document_id"))
    return amounts.select("document_id", "amount")


# -- the federal zone rule -------------------------------------------------------------------

def zone_texts(raw_words: DataFrame, page_sizes: DataFrame, preset: str = "amount", page: int = 1) -> DataFrame:
    """(document_id, region_texts): texts of dense, wide blocks in the total-amount zone, in reading order.

    Blocks come from the page's word boxes on the canvas; each kept block is padded into a
    region and read as the words whose centre lies inside it, joined in recognition order.
    """
    p = layout.PRESETS[preset]
    words = W.latest_recognition(W.word_rows(raw_words.where(F.col("page") == page)).where(W.non_blank()))
    # The canvas boxes feed the marks and, later, the words read inside each region.
    canvas = materialize(W.to_canvas(words, page_sizes), "canvas")
    kept = materialize(layout.blocks_in_zone(layout.text_blocks(find_blocks(canvas, [p], nested=False))))
    ordered = layout.reading_order(kept, PAGE, y="y", x="x", tie="block_id")
    regions = ordered.select(*PAGE, "block_id", "reading_pos", *layout.padded_region()).select(
        *PAGE, "block_id", "reading_pos",
        F.col("rx0").alias("x0"), F.col("ry0").alias("y0"), F.col("rx1").alias("x1"), F.col("ry1").alias("y1"),
    )
    boxes = canvas.select(
        *PAGE, "word_idx", "text",
        F.col("x0").alias("left"), F.col("y0").alias("top"),
        (F.col("x1") - F.col("x0")).alias("width"), (F.col("y1") - F.col("y0")).alias("height"),
    )
    hits = layout.words_in_regions(regions, [*PAGE, "block_id", "reading_pos"], boxes)
    per_region = hits.groupBy(*PAGE, "block_id", "reading_pos").agg(
        F.expr("listagg(text, ' ') WITHIN GROUP (ORDER BY word_idx)").alias("text")
    )
    cleaned = per_region.select("document_id", "reading_pos", clean_text(F.coalesce("text", F.lit(""))).alias("text"))
    return cleaned.groupBy("document_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("reading_pos").alias("o"), F.col("text").alias("t")))),
            lambda s: s["t"],
        ).alias("region_texts")
    )


def extract_zone_texts(index: DataFrame, raw_words: DataFrame, page_sizes: DataFrame) -> DataFrame:
    """The federal rule for every federal tax lien filing whose page 1 decoded; [] when nothing is in the zone."""
    scope = index.where(F.col("filing_type_id") == FEDERAL_LIEN).select("document_id").distinct()
    scope = scope.join(decoded_page1(page_sizes), "document_id", "left_semi")
    found = zone_texts(scoped_words(raw_words, scope), page_sizes)
    empty = F.array().cast("array<string>")
    return scope.join(found, "document_id", "left").select(
        F.col("document_id").cast("string").alias("document_id"), F.coalesce("region_texts", empty).alias("region_texts")
    )


def zone_amounts(texts: DataFrame, raw_words: DataFrame) -> DataFrame:
    """The money amounts in each filing's zone texts, and whether the total of its whole page 1 is among them.

    ``texts`` is (document_id string, region_texts). Every text is read by the last-'$' rule on its own;
    texts without an amount are left out, and equal amounts are all kept.
    """
    amounts = F.filter(F.transform("region_texts", lambda text: amount_columns(text)[1]), lambda amount: amount.isNotNull())
    totals = page_amounts(page1_texts(raw_words)).select(F.col("document_id").cast("string").alias("document_id"), F.col("amount").alias("page_amount"))
    return texts.select("document_id", amounts.alias("amounts")).join(totals, "document_id", "left").select(
        "document_id", "amounts", "page_amount", F.coalesce(F.array_contains("amounts", F.col("page_amount")), F.lit(False)).alias("confirmed")
    )


def scoped_words(raw_words: DataFrame, work: DataFrame, page: int = 1) -> DataFrame:
    """Page-1 word rows of the work list's documents only, so no other page is ever assembled."""
    ids = work.select("document_id").distinct()
    return raw_words.where(F.col("page") == page).join(ids, "document_id", "left_semi")


def decoded_page1(page_sizes: DataFrame) -> DataFrame:
    return page_sizes.where((F.col("page") == 1) & (F.col("width") > 0)).select("document_id").distinct()


# -- outcomes ---------------------------------------------------------------------------------

FAILED_MESSAGE = "page 1 is absent from the decoded pages or could not be decoded"


def outcomes(
    work: DataFrame,
    raw_words: DataFrame,
    page_sizes: DataFrame,
    federal_texts: DataFrame | None = None,
    problems: DataFrame | None = None,
) -> DataFrame:
    """One outcome per (document_id, filing_type_id) of ``work`` (document_id long).

    State rows get amount_text and amount; federal rows get region_texts from
    ``federal_texts`` (document_id, region_texts); other types are 'unsupported' with no payload.
    A state or federal row whose page 1 did not decode is 'failed'. With ``problems`` (document_id,
    stage, error), exactly the filings listed there are, whatever their type.
    """
    rule = worklist.extraction_rule("filing_type_id")
    raw_words = scoped_words(raw_words, work.where(F.col("filing_type_id") == STATE_LIEN))
    if problems is None:
        decoded = decoded_page1(page_sizes).withColumn("_decoded", F.lit(True))
        base = work.join(decoded, "document_id", "left").withColumn("rule", rule)
        failed = F.col("rule").isNotNull() & F.col("_decoded").isNull()
        stage, error = F.lit("decode"), F.lit(FAILED_MESSAGE)
    else:
        base = work.join(problems, "document_id", "left").withColumn("rule", rule)
        failed, stage, error = F.col("stage").isNotNull(), F.col("stage"), F.col("error")
    texts = page1_texts(raw_words).withColumnRenamed("text", "_text")
    base = base.join(texts, "document_id", "left")
    empty = F.array().cast("array<string>")
    if federal_texts is not None:
        base = base.join(federal_texts.withColumnRenamed("region_texts", "_regions"), "document_id", "left")
        regions = F.coalesce("_regions", empty)
    else:
        regions = F.lit(None).cast("array<string>")
    amount_text, amount = amount_columns(F.coalesce("_text", F.lit("")))
    is_state, is_federal = F.col("rule") == "state", F.col("rule") == "federal"
    status = (
        F.when(failed, "failed")
        .when(F.col("rule").isNull(), "unsupported")
        .when(is_state, F.when(F.col("_text").isNull(), "empty").otherwise("ok"))
        .otherwise(F.when(F.size(regions) == 0, "empty").otherwise("ok"))
    )
    return base.select(
        F.col("document_id").cast("string").alias("document_id"),
        "filing_type_id",
        status.alias("status"),
        F.when(is_state & ~failed, amount_text).alias("amount_text"),
        F.when(is_state & ~failed, amount).alias("amount"),
        F.when(is_federal & ~failed, regions).alias("region_texts"),
        page_scan_key("document_id").alias("tiff_document_name"),
        F.when(failed, stage).alias("stage"),
        F.when(failed, error).alias("error"),
    )


# -- runs -------------------------------------------------------------------------------------


class RunInterrupted(RuntimeError):
    """Raised when a run is told to stop after storing results and before marking filings."""


@dataclass
class RunReport:
    run_id: str
    attempt: str
    skipped: bool
    elapsed_seconds: float
    counts: dict = field(default_factory=dict)
    partitions: list = field(default_factory=list)


def current_tracker(tracker: DataFrame, store: RunStore) -> DataFrame:
    """The base tracker as the store changes it: completed filings are extracted, reopened ones aren't until completed again."""
    number = F.col("document_id").cast("long").alias("document_id")
    marks = store.completions().select(number, F.lit(True).alias("done"))
    if store.committed("reopened"):
        marks = marks.union(store.reopened().select(number, F.lit(False).alias("done")))
    return worklist.apply_marks(tracker, marks.groupBy("document_id").agg(F.max("done").alias("done")))


@dataclass
class ExtractionJob:
    """Select, extract, store, mark: one run over the pending filings of the chosen types.

    ``filing_types`` None means every type (unsupported ones are stored with no payload).
    """

    spark: SparkSession
    tables: Tables
    store: RunStore
    filing_types: tuple[str, ...] | None = (STATE_LIEN,)
    action: str = FINANCING_STATEMENT
    federal_source: str = "layout"

    def pending(self, tracker: DataFrame) -> DataFrame:
        index = self.tables.filing_index.select("document_id", "filing_type_id", "action_type")
        rows = index.where(F.col("action_type") == self.action)
        if self.filing_types is not None:
            rows = rows.where(F.col("filing_type_id").isin(list(self.filing_types)))
        rows = worklist.pending_documents(rows, tracker)
        return rows.select("document_id", "filing_type_id").distinct()

    def federal_texts(self, work: DataFrame) -> DataFrame | None:
        if self.filing_types is not None and FEDERAL_LIEN not in self.filing_types:
            return None
        federal = work.where(F.col("filing_type_id") == FEDERAL_LIEN).select("document_id").distinct()
        if self.federal_source == "reads":
            return collect_region_texts(federal, self.tables.region_reads, preset="amount")
        return zone_texts(scoped_words(self.tables.ocr_words, federal), self.tables.page_sizes)

    def extract(self, work: DataFrame, run_id: str, attempt: str) -> DataFrame:
        """The outcome of every filing of ``work``."""
        return outcomes(work, self.tables.ocr_words, self.tables.page_sizes, self.federal_texts(work))

    def run(
        self, run_id: str, stop_after: str | None = None, work: DataFrame | None = None, write_tracker: bool = True
    ) -> RunReport:
        """Run (or resume) ``run_id``; ``work`` (document_id, filing_type_id) replaces the pending selection.

        Stored filings are marked done by the run's completions; ``write_tracker`` also writes the
        whole tracker with those marks applied, as a new version under the run.
        """
        started = time.monotonic()
        done = self.store.completed_attempt(run_id)
        if done is not None:
            return RunReport(run_id, done, True, time.monotonic() - started)
        if work is None:
            work = self.pending(current_tracker(self.tables.stage_tracker, self.store))
        attempt = self.store.new_attempt()
        self.store.write(self.extract(work, run_id, attempt), "outcomes", run_id, attempt)
        stored = self.store.read_attempt("outcomes", run_id, attempt, schemas.OUTCOMES)
        kept = stored.where(F.col("status") != "failed")
        self.store.write(kept, "results", run_id, attempt)
        self.store.write(
            stored.where(F.col("status") == "failed").select(*schemas.ERRORS.fieldNames()), "errors", run_id, attempt
        )
        if stop_after == "results":
            raise RunInterrupted(f"run {run_id} stopped before marking filings")
        # A filing that failed under one type stays pending, whatever became of its other types.
        failed = stored.where(F.col("status") == "failed").select("document_id")
        done = kept.select("document_id").distinct().join(failed, "document_id", "left_anti")
        self.store.mark(done, "completions", run_id, attempt)
        if write_tracker:
            new_tracker = current_tracker(self.tables.stage_tracker, self.store)
            self.store.write(new_tracker, "tracker", run_id, attempt)
        counts = {
            (r["filing_type_id"], r["status"]): r["documents"]
            for r in run_summary(stored).collect()
        }
        sizes = stored.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n"))
        parts = sizes.agg(F.min("n"), F.avg("n"), F.max("n")).first()
        report = RunReport(run_id, attempt, False, time.monotonic() - started, counts, list(parts))
        LOG.info(
            "run %s attempt %s: %.1f s; filings by type and status %s; least, mean and most outcome rows in a partition %s",
            run_id, attempt, report.elapsed_seconds, counts, report.partitions,
        )
        return report

    def outcomes_of(self, run_id: str) -> DataFrame:
        attempt = self.store.completed_attempt(run_id)
        if attempt is None:
            raise LookupError(f"run {run_id} has not completed")
        return self.store.read_attempt("outcomes", run_id, attempt, schemas.OUTCOMES)

    def tracker_of(self, run_id: str) -> DataFrame:
        attempt = self.store.completed_attempt(run_id)
        return self.store.read_attempt("tracker", run_id, attempt, schemas.STAGE_TRACKER)


def run_summary(outcome_rows: DataFrame) -> DataFrame:
    """Filings per filing type and outcome status."""
    return outcome_rows.groupBy("filing_type_id", "status").agg(F.countDistinct("document_id").alias("documents"))
