"""Results do not depend on row order or on how the input is partitioned."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lienflow.operators import events, regions, words
from lienflow.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(1, 9), seed=st.integers(0, 1000))
def test_page_texts_ignore_row_order(spark, odd, parts, seed):
    raw = read_table(spark, odd, "ocr_words")
    sizes = read_table(spark, odd, "page_sizes")
    shuffled = raw.orderBy(F.rand(seed)).repartition(parts)
    assert _rows(words.assemble_text(shuffled, sizes)) == _rows(words.assemble_text(raw, sizes))


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(1, 9), seed=st.integers(0, 1000))
def test_region_lists_and_merge_ignore_row_order(spark, odd, parts, seed):
    reads = read_table(spark, odd, "region_reads")
    shuffled = reads.orderBy(F.rand(seed)).repartition(parts)
    assert _rows(regions.merge_passes(shuffled)) == _rows(regions.merge_passes(reads))
    merged = regions.merge_passes(shuffled).collect()
    firsts = {r["document_id"]: r["pass1"] for r in regions.region_text_lists(reads, "fine", 1, "pass1").collect()}
    for r in merged:
        p1 = firsts.get(r["document_id"], [])
        assert r["merged"][: len(p1)] == p1


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(1, 9), seed=st.integers(0, 1000))
def test_current_status_ignores_arrival_order(spark, odd, parts, seed):
    ev = read_table(spark, odd, "stage_events")
    shuffled = ev.orderBy(F.rand(seed)).repartition(parts)
    assert _rows(events.stage_status_current(shuffled)) == _rows(events.stage_status_current(ev))
