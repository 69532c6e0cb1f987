"""Declared schemas of the input tables and of the tables the jobs write.

Inputs are always read with these schemas, never inferred, so a changed file
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING, LONG, INT, DOUBLE, BOOL = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DATE, BINARY = T.TimestampType(), T.DateType(), T.BinaryType()
AMOUNT = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


FILING_INDEX = _struct(
    ("document_id", LONG), ("filing_type_id", STRING), ("action_type", STRING), ("county_code", STRING),
    ("recorded_date", DATE), ("indexed_at", TS), ("source_file", STRING),
)
STAGE_TRACKER = _struct(
    ("document_id", LONG), ("pdfs_converted_into_tiffs", BOOL), ("extracted_strings_from_images", BOOL),
    ("updated_at", TS),
)
STAGE_EVENTS = _struct(
    ("event_id", LONG), ("document_id", LONG), ("stage", STRING), ("status", STRING), ("event_time", TS),
    ("received_at", TS), ("worker", STRING), ("detail", STRING),
)
SCAN_OBJECTS = _struct(
    ("key", STRING), ("bucket", STRING), ("size", LONG), ("last_modified", TS), ("etag", STRING),
    ("content", BINARY),
)
PAGE_SIZES = _struct(
    ("document_id", LONG), ("page", INT), ("width", INT), ("height", INT), ("channels", INT), ("decoded_at", TS),
)
OCR_WORDS = _struct(
    ("document_id", LONG), ("page", INT), ("word_idx", INT), ("level", INT), ("block_num", INT), ("line_num", INT),
    ("word_num", INT), ("left", INT), ("top", INT), ("width", INT), ("height", INT), ("conf", DOUBLE),
    ("text", STRING), ("recognized_at", TS),
)
REGION_READS = _struct(
    ("document_id", LONG), ("page", INT), ("preset", STRING), ("pass_num", INT), ("region_idx", INT),
    ("x0", INT), ("y0", INT), ("x1", INT), ("y1", INT), ("text", STRING), ("conf", DOUBLE),
)
GRADIENT_HISTOGRAMS = _struct(("document_id", LONG), ("page", INT), ("level", INT), ("n", LONG))

INPUT_SCHEMAS = {
    "filing_index": FILING_INDEX,
    "stage_tracker": STAGE_TRACKER,
    "stage_events": STAGE_EVENTS,
    "scan_objects": SCAN_OBJECTS,
    "page_sizes": PAGE_SIZES,
    "ocr_words": OCR_WORDS,
    "region_reads": REGION_READS,
    "gradient_histograms": GRADIENT_HISTOGRAMS,
}

# Clean recognised words, one row per (document_id, page, word_idx).
WORDS = _struct(
    ("document_id", LONG), ("page", INT), ("word_idx", INT), ("text", STRING), ("conf", DOUBLE),
    ("x", INT), ("y", INT), ("w", INT), ("h", INT),
)
# One outcome per filing of an extraction run.
OUTCOMES = _struct(
    ("document_id", STRING), ("filing_type_id", STRING), ("status", STRING), ("amount_text", STRING),
    ("amount", AMOUNT), ("region_texts", T.ArrayType(STRING)), ("tiff_document_name", STRING),
    ("stage", STRING), ("error", STRING),
)
ERRORS = _struct(("document_id", STRING), ("tiff_document_name", STRING), ("stage", STRING), ("error", STRING))
MARKS = _struct(
    ("document_id", LONG), ("page", INT), ("mark_id", LONG), ("x0", INT), ("y0", INT), ("x1", INT), ("y1", INT),
)
PAGE_IMAGES = _struct(
    ("document_id", LONG), ("page", INT), ("width", INT), ("height", INT), ("pixels", BINARY),
)
# Recognised pages: the words of each in recognition order, or why there are none.
RECOGNIZED_PAGES = _struct(
    ("document_id", LONG), ("page", INT), ("width", INT), ("height", INT),
    ("words", T.ArrayType(_struct(("text", STRING), ("conf", DOUBLE), ("x", INT), ("y", INT), ("w", INT), ("h", INT)))),
    ("error", STRING),
)
