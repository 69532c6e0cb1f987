"""Jobs over the object store listing: listings, fetches, failures, names and inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow import schemas
from lienflow.functions.text import FINANCING_STATEMENT, STATE_LIEN, file_stem as stem_of, template_type as type_of
from lienflow.operators import pages, stats, worklist
from lienflow.session import fresh_folder
from lienflow.sources import objects as O
from lienflow.sources.tables import Tables

# Listing defaults: page scans, converted PDFs and templates.
DEFAULT_PREFIXES = ("id-", "pdf/", "templates/")
DEFAULT_SUFFIX = ""
# Why a scan could not be fetched.
NO_OBJECT, EMPTY_OBJECT = "no object with this key", "object is empty"


def list_objects(
    spark: SparkSession, root: str, prefixes: Sequence[str] = DEFAULT_PREFIXES, suffix: str = DEFAULT_SUFFIX
) -> DataFrame:
    """Stored objects under any of several key prefixes with a suffix, once per matching prefix."""
    return O.list_objects(Tables(spark, root).scan_objects, prefixes, suffix)


def _prefix_sql(prefixes: Sequence[str], suffix: str) -> str:
    values = ", ".join("('" + p.replace("'", "''") + "')" for p in prefixes)
    return f"""
SELECT o.key, o.size, o.last_modified, p.prefix
FROM scan_objects o JOIN (VALUES {values}) p(prefix) ON starts_with(o.key, p.prefix)
WHERE ends_with(o.key, '{suffix.replace("'", "''")}')
"""


LIST_OBJECTS_SQL = _prefix_sql(DEFAULT_PREFIXES, DEFAULT_SUFFIX)


def list_keys(
    spark: SparkSession, root: str, prefixes: Sequence[str] = DEFAULT_PREFIXES, suffix: str = DEFAULT_SUFFIX
) -> DataFrame:
    """Keys of stored objects under several prefixes with a suffix."""
    return O.list_keys(Tables(spark, root).scan_objects, prefixes, suffix)


LIST_KEYS_SQL = f"SELECT key FROM ({LIST_OBJECTS_SQL})"


def _work(t: Tables, filing_type: str = STATE_LIEN, action: str = FINANCING_STATEMENT) -> DataFrame:
    return worklist.select_pending_work(t.filing_index, t.stage_tracker, filing_type, action)


def fetch_objects(spark: SparkSession, root: str, filing_type: str = STATE_LIEN, action: str = FINANCING_STATEMENT) -> DataFrame:
    """Page-1 scan bytes for every pending work item; null bytes when the object is missing."""
    t = Tables(spark, root)
    return O.fetch_objects(_work(t, filing_type, action), t.scan_objects)


_WORK_SQL = """
SELECT DISTINCT CAST(document_id AS VARCHAR) AS document_id,
       'id-' || CAST(document_id AS VARCHAR) || '-pagenum-1.tiff' AS tiff_document_name
FROM filing_index
WHERE filing_type_id = 'Notice of State Tax Lien' AND action_type = 'Lien Financing Stmt'
  AND document_id IN (SELECT document_id FROM stage_tracker
                      WHERE pdfs_converted_into_tiffs AND NOT extracted_strings_from_images)
"""
FETCH_OBJECTS_SQL = f"""
SELECT w.document_id, w.tiff_document_name, o.content, o.size
FROM ({_WORK_SQL}) w LEFT JOIN scan_objects o ON o.key = w.tiff_document_name
"""


def missing_page_objects(spark: SparkSession, root: str) -> DataFrame:
    """Pending state filings whose page-1 scan is absent or empty."""
    t = Tables(spark, root)
    return O.scan_problems(_work(t), t.scan_objects)


MISSING_PAGE_OBJECTS_SQL = f"""
SELECT w.document_id, w.tiff_document_name, CASE WHEN o.key IS NULL THEN 'missing' ELSE 'empty' END AS reason
FROM ({_WORK_SQL}) w LEFT JOIN scan_objects o ON o.key = w.tiff_document_name
WHERE o.key IS NULL OR o.size = 0
"""


def split_failures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pending state filings whose page-1 scan cannot be fetched or decoded; the rest continue.

    'fetch' when the object is missing or empty, else 'decode' when page 1 has no decoded size.
    The rows are written as an errors table (to ``out``, or a new folder) and read back; the filings
    stay pending.
    """
    t = Tables(spark, root)
    work = _work(t)
    sizes = t.scan_objects.select(F.col("key").alias("tiff_document_name"), "size")
    decoded = (
        t.page_sizes.where((F.col("page") == 1) & (F.col("width") > 0))
        .select(F.col("document_id").cast("string").alias("document_id"))
        .distinct()
        .withColumn("_decoded", F.lit(True))
    )
    joined = sizes.join(work, "tiff_document_name", "right").join(decoded, "document_id", "left")
    fetch_failed = F.col("size").isNull() | (F.col("size") == 0)
    stage = F.when(fetch_failed, "fetch").when(F.col("_decoded").isNull(), "decode")
    error = (
        F.when(F.col("size").isNull(), NO_OBJECT)
        .when(F.col("size") == 0, EMPTY_OBJECT)
        .when(F.col("_decoded").isNull(), "page 1 could not be decoded")
    )
    failures = joined.select("document_id", "tiff_document_name", stage.alias("stage"), error.alias("error")).where(
        F.col("stage").isNotNull()
    )
    target = out or fresh_folder(spark, "errors")
    failures.write.parquet(target)
    return spark.read.schema(failures.schema).parquet(target)


SPLIT_FAILURES_SQL = f"""
SELECT document_id, tiff_document_name, stage, error FROM (
  SELECT w.document_id, w.tiff_document_name,
         CASE WHEN o.key IS NULL OR o.size = 0 THEN 'fetch'
              WHEN w.document_id NOT IN (SELECT CAST(document_id AS VARCHAR) FROM page_sizes
                                         WHERE page = 1 AND width > 0) THEN 'decode' END AS stage,
         CASE WHEN o.key IS NULL THEN 'no object with this key' WHEN o.size = 0 THEN 'object is empty'
              ELSE 'page 1 could not be decoded' END AS error
  FROM ({_WORK_SQL}) w LEFT JOIN scan_objects o ON o.key = w.tiff_document_name)
WHERE stage IS NOT NULL
"""


def object_inventory_by_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Objects, bytes and empty objects per file suffix."""
    return stats.object_inventory_by_suffix(Tables(spark, root).scan_objects)


_BASE_SQL = "regexp_extract(key, '[^/]*$', 0)"
_SUFFIX_SQL = (
    f"CASE WHEN strpos({_BASE_SQL}, '.') = 0 OR length({_BASE_SQL}) - length(regexp_extract({_BASE_SQL}, '[^.]*$', 0)) <= 1"
    f" THEN '' ELSE regexp_extract({_BASE_SQL}, '[^.]*$', 0) END"
)
OBJECT_INVENTORY_BY_SUFFIX_SQL = f"""
SELECT {_SUFFIX_SQL} AS suffix, COUNT(*) AS objects, SUM(size) AS total_bytes,
       COUNT(*) FILTER (WHERE size = 0) AS empty_objects
FROM scan_objects GROUP BY 1
"""


def file_stem(spark: SparkSession, root: str) -> DataFrame:
    """Each stored object's base name without its last extension."""
    return Tables(spark, root).scan_objects.select("key", stem_of("key").alias("stem"))


_STEM_SQL = f"regexp_replace({_BASE_SQL}, '^(\\.*[^.].*)\\.[^.]*$', '\\1', 's')"
FILE_STEM_SQL = f"SELECT key, {_STEM_SQL} AS stem FROM scan_objects"


def template_type(spark: SparkSession, root: str) -> DataFrame:
    """The lien type named by each template file: its stem after the first hyphen."""
    objs = Tables(spark, root).scan_objects.where(F.startswith(F.col("key"), F.lit("templates/")))
    return objs.select("key", type_of(stem_of("key")).alias("lien_type"))


TEMPLATE_TYPE_SQL = f"""
SELECT key, regexp_extract({_STEM_SQL}, '^[^-]*-(.*)$', 1, 's') AS lien_type
FROM scan_objects WHERE starts_with(key, 'templates/')
"""


def write_objects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every non-empty converted PDF under its key and return the objects read back."""
    target = out or fresh_folder(spark, "objects")
    objs = Tables(spark, root).scan_objects.where((F.col("size") > 0) & F.startswith(F.col("key"), F.lit("pdf/")))
    O.write_objects(objs, target)
    return O.read_objects(spark, target)


WRITE_OBJECTS_SQL = "SELECT key, size, content FROM scan_objects WHERE size > 0 AND starts_with(key, 'pdf/')"


def decode_scans(spark: SparkSession, scans: DataFrame, folder: str, grey: bool = True) -> DataFrame:
    """Decode page scans (key, content, size) into grey page rows, one row per scan.

    The scans are stored under ``folder`` by key and read back with Spark's image source,
    which decodes TIFF among other formats; colour pages are reduced to grey. A scan that is
    empty or does not decode keeps its row, with width and height -1 and an error.
    """
    rows = scans.select("key", "content", "size", *pages.page_key_columns(F.col("key")))
    O.write_objects(rows.where(F.col("document_id").isNotNull() & (F.col("size") > 0)), folder)
    return decode_stored(spark, scans.select("key", "size"), folder, grey)


def decode_stored(spark: SparkSession, scans: DataFrame, folder: str, grey: bool = True) -> DataFrame:
    """Decode scans (key, size) already stored under ``folder`` by key; see :func:`decode_scans`.

    Decoded pages keep their pixels in the task that read them: a page's ids come from its key,
    so no join moves pixels. The scan list is only needed for scans that never reached the
    folder (empty or missing), found by comparing it with the folder's listing, which reads no
    file bytes. Without ``grey``, pixels stay as decoded and ``channels`` says how many values each has.
    """
    decoded = pages.read_page_images(spark, folder) if grey else pages.read_images(spark, folder)
    channels = [] if grey else ["channels"]
    found = decoded.select(
        O.relative_key(spark, F.col("origin"), folder).alias("key"), "width", "height", "pixels", "error", *channels
    ).select(*pages.page_key_columns(F.col("key")), "*").where(F.col("document_id").isNotNull())
    listed = O.list_files(spark, folder, [""]).select("key")
    rows = scans.select("key", "size", *pages.page_key_columns(F.col("key"))).where(F.col("document_id").isNotNull())
    absent = rows.join(listed, "key", "left_anti").select(
        "document_id", "page", "key", F.lit(-1).alias("width"), F.lit(-1).alias("height"),
        F.lit(None).cast("binary").alias("pixels"),
        F.when(F.col("size").isNull(), NO_OBJECT).when(F.col("size") == 0, EMPTY_OBJECT).otherwise("not listed as an image").alias("error"),
        *(F.lit(-1).alias(c) for c in channels),
    )
    return found.select("document_id", "page", "key", "width", "height", "pixels", "error", *channels).unionByName(absent)


def read_page_images(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode the stored page scans into grey page rows, recording every scan that does not decode."""
    return decode_scans(spark, Tables(spark, root).scan_objects, out or fresh_folder(spark, "scans"))


def decoded_pages(page_rows: DataFrame) -> DataFrame:
    """The page rows of :func:`decode_scans` that decoded, as (document_id, page, width, height, pixels), with their ``channels`` if known."""
    return page_rows.where(F.col("error").isNull()).select(*schemas.PAGE_IMAGES.fieldNames(), *(c for c in page_rows.columns if c == "channels"))


