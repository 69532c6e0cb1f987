"""Layout jobs: marks, links, blocks, fill, zones, regions and the two-pass reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.operators import layout as L, words as W
from lienflow.operators.page_blocks import find_blocks, read_twice
from lienflow.plans import extraction
from lienflow.plans.recognition import CANVAS_WORDS_SQL
from lienflow.plans.regions import NON_BLANK_SQL
from lienflow.sources.tables import Tables

PAGE = ["document_id", "page"]


def page_marks(raw: DataFrame, page_sizes: DataFrame, preset: str = "fine", page: int | None = 1) -> DataFrame:
    """Grown canvas boxes of the latest non-blank level-5 words (of one page number, or all when None)."""
    rows = W.word_rows(raw if page is None else raw.where(F.col("page") == page)).where(W.non_blank())
    canvas = W.to_canvas(W.latest_recognition(rows), page_sizes)
    return L.grow_marks(canvas, L.PRESETS[preset])


def link_marks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of page-1 marks close enough to belong to one block ('fine' preset)."""
    t = Tables(spark, root)
    marks = page_marks(t.ocr_words, t.page_sizes)
    p = L.PRESETS["fine"]
    links = L.link_marks(marks, p.gap_x, p.gap_y)
    return links.select(*PAGE, F.col("a_mark").cast("int").alias("a_mark"), F.col("b_mark").cast("int").alias("b_mark"))


def label_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Each page-1 mark with its block: the lowest mark id of its connected group."""
    t = Tables(spark, root)
    marks = page_marks(t.ocr_words, t.page_sizes)
    p = L.PRESETS["fine"]
    # The labels have one reader here, so they are not written to the shared folder first.
    labels = L.label_blocks(L.link_marks(marks, p.gap_x, p.gap_y))
    return labels.select(*PAGE, F.col("mark_id").cast("int").alias("mark_id"), F.col("block_id").cast("int").alias("block_id"))


def block_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of each block of linked page-1 marks."""
    t = Tables(spark, root)
    marks = page_marks(t.ocr_words, t.page_sizes)
    p = L.PRESETS["fine"]
    labels = L.label_blocks(L.link_marks(marks, p.gap_x, p.gap_y))
    return L.block_bounds(marks, labels).select(*PAGE, F.col("block_id").cast("int").alias("block_id"), "x", "y", "w", "h")


def _canvas_boxes(t: Tables) -> DataFrame:
    """Canvas boxes of the latest non-blank words of every page, without their texts."""
    rows = W.word_rows(t.ocr_words).where(W.non_blank()).select(*PAGE, "recognized_at", "word_idx", "left", "top", "width", "height")
    return W.to_canvas(W.latest_recognition(rows), t.page_sizes)


def block_fill(spark: SparkSession, root: str, presets: tuple[str, ...] = ("fine", "coarse", "amount")) -> DataFrame:
    """Fill ratio of each block of linked marks on every page, for each layout preset."""
    return find_blocks(_canvas_boxes(Tables(spark, root)), [L.PRESETS[p] for p in presets])


def detect_blocks(spark: SparkSession, root: str, presets: tuple[str, ...] = ("fine", "coarse", "amount")) -> DataFrame:
    """Outermost blocks with their fill on every page, for each layout preset."""
    return find_blocks(_canvas_boxes(Tables(spark, root)), [L.PRESETS[p] for p in presets], nested=False)


def text_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Detected blocks that are dense and wide."""
    return L.text_blocks(detect_blocks(spark, root))


def _page1_canvas(t: Tables) -> DataFrame:
    words = W.latest_recognition(W.word_rows(t.ocr_words.where(F.col("page") == 1)))
    return W.to_canvas(words, t.page_sizes)


def blocks_in_zone(spark: SparkSession, root: str) -> DataFrame:
    """Page-1 word boxes (as stand-in blocks) whose corner lies in the total-amount zone."""
    canvas = _page1_canvas(Tables(spark, root)).select(*PAGE, "word_idx", F.col("x0").alias("x"), F.col("y0").alias("y"))
    return L.blocks_in_zone(canvas)


def block_regions(spark: SparkSession, root: str) -> DataFrame:
    """A tight and a padded region for each page-1 word box (as a stand-in block)."""
    canvas = _page1_canvas(Tables(spark, root)).select(
        *PAGE, "word_idx", F.col("x0").alias("x"), F.col("y0").alias("y"),
        (F.col("x1") - F.col("x0")).alias("w"), (F.col("y1") - F.col("y0")).alias("h"),
    )
    return L.block_regions(canvas, [*PAGE, "word_idx"])


def extract_zone_texts(spark: SparkSession, root: str) -> DataFrame:
    """The federal zone rule over every federal filing whose page 1 decoded."""
    t = Tables(spark, root)
    return extraction.extract_zone_texts(t.filing_index, t.ocr_words, t.page_sizes)


def extract_two_pass(spark: SparkSession, root: str) -> DataFrame:
    """All dense, wide block texts of every page at the fine and the coarse granularity, merged.

    Pass 2 sees the page after pass 1: its marks include the boxes pass 1 kept. Regions are
    tight (the inclusive far corner is the slice end), texts come from the words inside each
    region, and the result is every pass-1 text followed by the pass-2 texts pass 1 lacks. A
    decoded page without such blocks has empty lists.
    """
    t = Tables(spark, root)
    rows = W.word_rows(t.ocr_words).where(W.non_blank())
    found = read_twice(W.to_canvas(W.latest_recognition(rows), t.page_sizes), L.PRESETS["fine"], L.PRESETS["coarse"])
    decoded = t.page_sizes.where("width > 0").select(*PAGE).distinct()
    empty = F.array().cast("array<string>")
    a, b = F.coalesce("pass1", empty), F.coalesce("pass2", empty)
    return decoded.join(found, PAGE, "left").select(*PAGE, a.alias("pass1"), b.alias("pass2"), F.concat(a, F.array_except(b, a)).alias("merged"))


def otsu_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per page, the contrast level that best splits its histogram (Otsu's criterion)."""
    from lienflow.operators.pages import otsu_thresholds as otsu

    return otsu(Tables(spark, root).gradient_histograms)


OTSU_THRESHOLDS_SQL = """
WITH h AS (
  SELECT document_id, page, level,
         SUM(n) OVER w AS n0, SUM(CAST(level AS BIGINT) * n) OVER w AS s0,
         SUM(n) OVER p AS nt, SUM(CAST(level AS BIGINT) * n) OVER p AS st
  FROM gradient_histograms
  WINDOW w AS (PARTITION BY document_id, page ORDER BY level ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         p AS (PARTITION BY document_id, page)),
s AS (
  SELECT document_id, page, level,
         CASE WHEN n0 < nt THEN power(CAST(st * n0 - nt * s0 AS DOUBLE), 2) / (CAST(n0 AS DOUBLE) * (nt - n0)) END
           AS score
  FROM h),
m AS (SELECT *, MAX(score) OVER (PARTITION BY document_id, page) AS best FROM s)
SELECT document_id, page, CAST(COALESCE(MIN(level) FILTER (WHERE score = best), 0) AS INTEGER) AS threshold
FROM m GROUP BY document_id, page
"""


# -- SQL statements of the same results, over views named like the tables ----------------------

_FINE_MARKS_SQL = f"""
SELECT w.document_id, w.page, w.word_idx AS mark_id,
       CAST(floor(w."left" * 2400 / p.width) AS INTEGER) - 4 AS x0,
       CAST(floor(w.top * 3000 / p.height) AS INTEGER) - 4 AS y0,
       CAST(ceil((w."left" + w.width) * 2400 / p.width) AS INTEGER) + 5 AS x1,
       CAST(ceil((w.top + w.height) * 3000 / p.height) AS INTEGER) + 5 AS y1
FROM (SELECT DISTINCT w.* FROM ocr_words w
      JOIN (SELECT document_id, page, MAX(recognized_at) AS recognized_at FROM ocr_words
            WHERE page = 1 AND level = 5 AND {NON_BLANK_SQL.format(t='text')} GROUP BY 1, 2) m
        USING (document_id, page, recognized_at)
      WHERE w.page = 1 AND w.level = 5 AND {NON_BLANK_SQL.format(t='w.text')}) w
JOIN (SELECT DISTINCT document_id, page, width, height FROM page_sizes WHERE width > 0) p USING (document_id, page)
"""
LINK_MARKS_SQL = f"""
WITH marks AS ({_FINE_MARKS_SQL})
SELECT a.document_id, a.page, a.mark_id AS a_mark, b.mark_id AS b_mark
FROM marks a JOIN marks b
  ON a.document_id = b.document_id AND a.page = b.page AND a.mark_id <= b.mark_id
 AND greatest(a.x0, b.x0) - least(a.x1, b.x1) <= 23 AND greatest(a.y0, b.y0) - least(a.y1, b.y1) <= 9
"""
LABEL_BLOCKS_SQL = f"""
WITH RECURSIVE links AS ({LINK_MARKS_SQL}),
edges AS (SELECT document_id, page, a_mark AS src, b_mark AS dst FROM links
          UNION SELECT document_id, page, b_mark, a_mark FROM links),
reach(document_id, page, mark_id, other) AS (
  SELECT document_id, page, src, dst FROM edges
  UNION
  SELECT r.document_id, r.page, r.mark_id, e.dst FROM reach r
  JOIN edges e ON e.document_id = r.document_id AND e.page = r.page AND e.src = r.other)
SELECT document_id, page, mark_id, MIN(other) AS block_id FROM reach GROUP BY 1, 2, 3
"""
BLOCK_BOUNDS_SQL = f"""
WITH marks AS ({_FINE_MARKS_SQL}), labels AS ({LABEL_BLOCKS_SQL})
SELECT document_id, page, block_id, MIN(x0) AS x, MIN(y0) AS y, MAX(x1) - MIN(x0) AS w, MAX(y1) - MIN(y0) AS h
FROM marks JOIN labels USING (document_id, page, mark_id) GROUP BY 1, 2, 3
"""
BLOCKS_IN_ZONE_SQL = f"""
SELECT document_id, page, word_idx, x0 AS x, y0 AS y FROM ({CANVAS_WORDS_SQL})
WHERE page = 1 AND x0 > 1800 AND y0 > 2300 AND y0 < 2500
"""
BLOCK_REGIONS_SQL = f"""
WITH b AS (SELECT document_id, page, word_idx, x0 AS x, y0 AS y, x1 - x0 AS w, y1 - y0 AS h
           FROM ({CANVAS_WORDS_SQL}) WHERE page = 1)
SELECT document_id, page, word_idx, 'tight' AS kind,
       least(greatest(x, 0), 2400) AS rx0, least(greatest(y, 0), 3000) AS ry0,
       least(greatest(x + w - 1, 0), 2400) AS rx1, least(greatest(y + h - 1, 0), 3000) AS ry1 FROM b
UNION ALL
SELECT document_id, page, word_idx, 'padded',
       least(greatest(x - 5, 0), 2400), least(greatest(y - 5, 0), 3000),
       least(greatest(x + w + 5, 0), 2400), least(greatest(y + h + 5, 0), 3000) FROM b
"""
