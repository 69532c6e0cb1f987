"""Every query that plain SQL can state, compared with that SQL run by DuckDB over the same tables.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from lienflow.plans import control, events, layout, objects, recognition, regions, review, runs, search
from lienflow.streaming import jobs as streaming
from tests.compare import assert_same

CASES = {
    "scan_control_table": (control.scan_control_table, control.SCAN_CONTROL_TABLE_SQL),
    "ready_documents": (control.ready_documents, control.READY_DOCUMENTS_SQL),
    "filter_filings": (control.filter_filings, control.FILTER_FILINGS_SQL),
    "pending_documents": (control.pending_documents, control.PENDING_DOCUMENTS_SQL),
    "work_items": (control.work_items, control.WORK_ITEMS_SQL),
    "select_pending_work": (control.select_pending_work, control.SELECT_PENDING_WORK_SQL),
    "route_by_type": (control.route_by_type, control.ROUTE_BY_TYPE_SQL),
    "backlog_by_filing_type": (control.backlog_by_filing_type, control.BACKLOG_BY_FILING_TYPE_SQL),
    "orphan_tracker_rows": (control.orphan_tracker_rows, control.ORPHAN_TRACKER_ROWS_SQL),
    "duplicate_index_rows": (control.duplicate_index_rows, control.DUPLICATE_INDEX_ROWS_SQL),
    "undecodable_pages": (control.undecodable_pages, control.UNDECODABLE_PAGES_SQL),
    "county_backlog_age": (control.county_backlog_age, control.COUNTY_BACKLOG_AGE_SQL),
    "stage_status_current": (events.stage_status_current, events.STAGE_STATUS_CURRENT_SQL),
    "stage_latency": (events.stage_latency, events.STAGE_LATENCY_SQL),
    "late_events": (events.late_events, events.LATE_EVENTS_SQL),
    "stage_failure_summary": (events.stage_failure_summary, events.STAGE_FAILURE_SUMMARY_SQL),
    "unrecognized_pages": (recognition.unrecognized_pages, recognition.UNRECOGNIZED_PAGES_SQL),
    "events_per_hour_stream": (streaming.events_per_hour_stream, events.EVENTS_PER_HOUR_SQL),
    "ingest_stage_events": (streaming.ingest_stage_events, events.STAGE_FLAGS_SQL),
    "run_incremental": (streaming.run_incremental, streaming.RUN_INCREMENTAL_SQL),
    "confident_words": (recognition.confident_words, recognition.CONFIDENT_WORDS_SQL),
    "assemble_text": (recognition.assemble_text, recognition.ASSEMBLE_TEXT_SQL),
    "assemble_lines": (recognition.assemble_lines, recognition.ASSEMBLE_LINES_SQL),
    "currency_chars": (recognition.currency_chars, recognition.CURRENCY_CHARS_SQL),
    "total_amount": (recognition.total_amount, recognition.TOTAL_AMOUNT_SQL),
    "normalize_canvas": (recognition.normalize_canvas, recognition.NORMALIZE_CANVAS_SQL),
    "duplicate_recognitions": (recognition.duplicate_recognitions, recognition.DUPLICATE_RECOGNITIONS_SQL),
    "ocr_confidence_profile": (recognition.ocr_confidence_profile, recognition.OCR_CONFIDENCE_PROFILE_SQL),
    "low_confidence_pages_topk": (recognition.low_confidence_pages_topk, recognition.LOW_CONFIDENCE_PAGES_TOPK_SQL),
    "load_ocr_words": (recognition.load_ocr_words, recognition.LOAD_OCR_WORDS_SQL),
    "clean_text": (regions.clean_text, regions.CLEAN_TEXT_SQL),
    "encode_text": (regions.encode_text, regions.ENCODE_TEXT_SQL),
    "tokenize_texts": (regions.tokenize_texts, regions.TOKENIZE_TEXTS_SQL),
    "count_words": (regions.count_words, regions.COUNT_WORDS_SQL),
    "merge_passes": (regions.merge_passes, regions.MERGE_PASSES_SQL),
    "pass_agreement": (regions.pass_agreement, regions.PASS_AGREEMENT_SQL),
    "collect_region_texts": (regions.collect_region_texts, regions.COLLECT_REGION_TEXTS_SQL),
    "reading_order": (regions.reading_order, regions.READING_ORDER_SQL),
    "outermost_blocks": (regions.outermost_blocks, regions.OUTERMOST_BLOCKS_SQL),
    "words_in_regions": (regions.words_in_regions, regions.WORDS_IN_REGIONS_SQL),
    "link_marks": (layout.link_marks, layout.LINK_MARKS_SQL),
    "label_blocks": (layout.label_blocks, layout.LABEL_BLOCKS_SQL),
    "block_bounds": (layout.block_bounds, layout.BLOCK_BOUNDS_SQL),
    "blocks_in_zone": (layout.blocks_in_zone, layout.BLOCKS_IN_ZONE_SQL),
    "block_regions": (layout.block_regions, layout.BLOCK_REGIONS_SQL),
    "otsu_thresholds": (layout.otsu_thresholds, layout.OTSU_THRESHOLDS_SQL),
    "list_objects": (objects.list_objects, objects.LIST_OBJECTS_SQL),
    "list_keys": (objects.list_keys, objects.LIST_KEYS_SQL),
    "fetch_objects": (objects.fetch_objects, objects.FETCH_OBJECTS_SQL),
    "missing_page_objects": (objects.missing_page_objects, objects.MISSING_PAGE_OBJECTS_SQL),
    "split_failures": (objects.split_failures, objects.SPLIT_FAILURES_SQL),
    "object_inventory_by_suffix": (objects.object_inventory_by_suffix, objects.OBJECT_INVENTORY_BY_SUFFIX_SQL),
    "file_stem": (objects.file_stem, objects.FILE_STEM_SQL),
    "template_type": (objects.template_type, objects.TEMPLATE_TYPE_SQL),
    "write_objects": (objects.write_objects, objects.WRITE_OBJECTS_SQL),
    "extract_text_amount": (runs.extract_text_amount, runs.EXTRACT_TEXT_AMOUNT_SQL),
    "run_state_extraction": (runs.run_state_extraction, runs.RUN_STATE_EXTRACTION_SQL),
    "write_results": (runs.write_results, runs.WRITE_RESULTS_SQL),
    "resume_extraction_run": (runs.resume_extraction_run, runs.RUN_STATE_EXTRACTION_SQL),
    "mark_extracted": (runs.mark_extracted, runs.MARK_EXTRACTED_SQL),
    "run_summary": (runs.run_summary, runs.RUN_SUMMARY_SQL),
    "result_document": (runs.result_document, runs.RESULT_DOCUMENT_SQL),
    "export_result_documents": (runs.export_result_documents, runs.EXPORT_RESULT_DOCUMENTS_SQL),
    "monthly_extracted_totals": (runs.monthly_extracted_totals, runs.MONTHLY_EXTRACTED_TOTALS_SQL),
    "top_amounts_by_county": (runs.top_amounts_by_county, runs.TOP_AMOUNTS_BY_COUNTY_SQL),
    "amount_parse_failures": (runs.amount_parse_failures, runs.AMOUNT_PARSE_FAILURES_SQL),
    "tracker_mismatches": (review.tracker_mismatches, review.TRACKER_MISMATCHES_SQL),
    "rescanned_filings": (review.rescanned_filings, review.RESCANNED_FILINGS_SQL),
    "suspect_amounts": (review.suspect_amounts, review.SUSPECT_AMOUNTS_SQL),
    "rerecognized_amounts": (review.rerecognized_amounts, review.RERECOGNIZED_AMOUNTS_SQL),
    "search_index": (search.search_index, search.SEARCH_INDEX_SQL),
    "extraction_yield_by_county": (runs.extraction_yield_by_county, runs.EXTRACTION_YIELD_BY_COUNTY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_sf001(spark, sf001, duck001, name):
    query, sql = CASES[name]
    assert_same(query(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    query, sql = CASES[name]
    assert_same(query(spark, odd), duck_odd, sql)
