"""Plan shapes: no Python in the state rule, no all-pairs joins in the geometry, pruned scans."""

from __future__ import annotations

import re

from lienflow.plans import layout, objects, regions, review, runs, search

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_rule_stays_in_the_jvm(spark, sf001):
    plan = _plan(runs.extract_text_amount(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "EqualTo(page,1)" in plan  # page 1 is chosen in the scan


def test_geometric_joins_are_keyed(spark, sf001):
    for df in (layout.link_marks(spark, sf001), regions.outermost_blocks(spark, sf001),
               regions.words_in_regions(spark, sf001)):
        plan = _plan(df)
        assert not any(node in plan for node in ALL_PAIRS), plan[:2000]


def test_listing_never_reads_bytes(spark, sf001):
    plan = _plan(objects.list_keys(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(r"struct<([^>]*)>", plan)
    assert schemas and all("content" not in s for s in schemas)


def test_object_bytes_are_not_shuffled(spark, sf001):
    plan = _plan(objects.fetch_objects(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    # The only exchange over the object table would carry its bytes; there is none.
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "content" not in line


def _assert_words_move_once(df):
    exchanges = [line for line in _plan(df).splitlines() if "Exchange hashpartitioning" in line]
    # Words by page, page sizes by page, and for results with a row for each page the pages themselves.
    assert 0 < len(exchanges) <= 4
    assert all(re.search(r"hashpartitioning\(document_id#\d+L, page#\d+, \d+\)", line) for line in exchanges), exchanges


def test_two_pass_reading_moves_words_once(spark, sf001):
    _assert_words_move_once(layout.extract_two_pass(spark, sf001))


def test_text_blocks_moves_words_once(spark, sf001):
    _assert_words_move_once(layout.text_blocks(spark, sf001))


def test_block_fill_moves_words_once(spark, sf001):
    _assert_words_move_once(layout.block_fill(spark, sf001))


def test_detect_blocks_moves_words_once(spark, sf001):
    _assert_words_move_once(layout.detect_blocks(spark, sf001))


def test_linking_marks_moves_words_and_marks_once(spark, sf001):
    plan = _plan(layout.link_marks(spark, sf001))
    # Words by page, page sizes by page, and marks by page and band.
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("ocr_words.parquet") == 1


def test_amounts_are_worked_out_once_for_a_page_not_for_each_word(spark, sf001):
    filters = [line for line in _plan(review.suspect_amounts(spark, sf001)).splitlines() if "Filter" in line]
    assert filters and not any("exists(" in line for line in filters)


def test_search_index_is_built_by_more_tasks_for_more_words(spark, sf001, monkeypatch):
    few = len(search.search_index(spark, sf001).inputFiles())
    monkeypatch.setattr(search, "TASK_WORDS", 2000)
    assert len(search.search_index(spark, sf001).inputFiles()) > 2 * few


def test_regions_are_numbered_for_many_pages_at_once(spark, sf001):
    plan = _plan(regions.column_reading_order(spark, sf001))
    assert "ArrowEvalPython" in plan and "FlatMapGroups" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
