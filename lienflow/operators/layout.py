"""Layout analysis as joins and aggregates over boxes.

A page's marks (grown word boxes, or runs of high-contrast pixels) are linked
when close enough, linked marks form blocks, and blocks get a bounding box and
a fill ratio. Geometric joins never compare all pairs of a page: each box is
placed in the cells of a coarse grid it can reach, the join is an equi-join on
(page, cell), and every pair is kept only in one canonical cell, so no pair is
produced twice and no deduplication is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PAGE = ["document_id", "page"]
CANVAS_W, CANVAS_H = 2400, 3000
# Cells of the grid the geometric joins meet in. A word box (about 140 x 50 canvas pixels, plus
# its gaps when linking) reaches one or two cells, so few copies of a box are shuffled, while a
# cell still holds only a few boxes to compare.
CELL_W, CELL_H = 512, 128


@dataclass(frozen=True)
class Preset:
    """Kernel-derived layout parameters in canvas pixels.

    ``grow_lt`` / ``grow_rb``: how far a word box grows on its left-top and right-bottom sides
    (half a gradient kernel). ``gap_x`` / ``gap_y``: the widest gap a closing bridges.
    """

    name: str
    grow_lt: int
    grow_rb: int
    gap_x: int
    gap_y: int


# Layout presets: gradient cross (10,10) closing (15,1); cross (15,15) closing (10,10);
# cross (5,5) closing (15,5), restated as box growth and bridged gaps.
PRESETS = {
    "fine": Preset("fine", 4, 5, 23, 9),
    "coarse": Preset("coarse", 7, 7, 23, 23),
    "amount": Preset("amount", 2, 2, 18, 8),
}

# Dense, wide blocks are text; the total-amount zone of a federal filing.
MIN_FILL, MIN_WIDTH = 0.45, 50
ZONE_MIN_X, ZONE_MIN_Y, ZONE_MAX_Y = 1800, 2300, 2500
PAD = 5
BOX = ["x0", "y0", "x1", "y1"]


def grow_marks(canvas_words: DataFrame, preset: Preset) -> DataFrame:
    """Marks from canvas word boxes, grown as the preset's gradient would widen the ink."""
    return canvas_words.select(
        *PAGE,
        F.col("word_idx").cast("long").alias("mark_id"),
        (F.col("x0") - preset.grow_lt).alias("x0"),
        (F.col("y0") - preset.grow_lt).alias("y0"),
        (F.col("x1") + preset.grow_rb).alias("x1"),
        (F.col("y1") + preset.grow_rb).alias("y1"),
    )


def grow_marks_all(canvas_words: DataFrame, presets: list[Preset]) -> DataFrame:
    """Marks of every preset at once: one row per word and preset, keyed by (page, preset).

    Each row carries its preset's widest joined gaps (``gap_x``, ``gap_y``), so one link join
    serves all presets and the canvas boxes are computed once.
    """
    table = F.array(*[
        F.struct(F.lit(p.name).alias("preset"), F.lit(p.grow_lt).alias("lt"), F.lit(p.grow_rb).alias("rb"),
                 F.lit(p.gap_x).alias("gap_x"), F.lit(p.gap_y).alias("gap_y"))
        for p in presets
    ])
    rows = canvas_words.select(*PAGE, "word_idx", "x0", "y0", "x1", "y1", F.explode(table).alias("p"))
    return rows.select(
        *PAGE, F.col("p.preset").alias("preset"),
        F.col("word_idx").cast("long").alias("mark_id"),
        (F.col("x0") - F.col("p.lt")).alias("x0"), (F.col("y0") - F.col("p.lt")).alias("y0"),
        (F.col("x1") + F.col("p.rb")).alias("x1"), (F.col("y1") + F.col("p.rb")).alias("y1"),
        F.col("p.gap_x").alias("gap_x"), F.col("p.gap_y").alias("gap_y"),
    )


def _cells(lo: F.Column, hi: F.Column, size: int) -> F.Column:
    """Array of grid cell numbers covering [lo, hi] (at least the cell of lo)."""
    first = F.floor(lo / size).cast("int")
    return F.sequence(first, F.greatest(first, F.floor(hi / size).cast("int")))


def _gap(value: int | str, of: str = "") -> F.Column:
    return F.col(of + value) if isinstance(value, str) else F.lit(value)


def _near_pairs(marks: DataFrame, gap_x: int | str, gap_y: int | str, keys: list[str]) -> DataFrame:
    """Pairs (a_mark <= b_mark) of one group within the gaps, with their gaps ``dx`` and ``dy``.

    Two marks are near when max(a.x0, b.x0) - min(a.x1, b.x1) <= gap_x and likewise in y; every
    mark is near itself. Gaps are numbers or the names of columns of ``marks``. Both extended
    boxes contain the point (max x0, max y0) of a near pair, so the pair meets in that point's
    cell of a coarse grid, and is kept only there: no pair is compared outside its cells or twice.
    """
    named = dict.fromkeys(gap for gap in (gap_x, gap_y) if isinstance(gap, str))
    bands = marks.dropna(subset=keys).select(
        *keys, F.struct("mark_id", *BOX, *named).alias("a"), F.explode(_cells(F.col("y0"), F.col("y1") + _gap(gap_y), CELL_H)).alias("cy"),
    )
    # Marks move once, to a task for each band of their page: a long page is spread, and no task sorts them beside whole words.
    placed = bands.repartition(*keys, "cy").select("*", F.explode(_cells(F.col("a.x0"), F.col("a.x1") + _gap(gap_x, "a."), CELL_W)).alias("cx"))
    cell = F.collect_list("a").over(Window.partitionBy(*keys, "cy", "cx"))
    pairs = placed.select("*", cell.alias("marks")).select(*keys, "cx", "cy", "a", F.explode("marks").alias("b"))
    dx = F.greatest("a.x0", "b.x0") - F.least("a.x1", "b.x1")
    dy = F.greatest("a.y0", "b.y0") - F.least("a.y1", "b.y1")
    near = (dx <= _gap(gap_x, "a.")) & (dy <= _gap(gap_y, "a."))
    canonical = (F.col("cx") == F.floor(F.greatest("a.x0", "b.x0") / CELL_W)) & (
        F.col("cy") == F.floor(F.greatest("a.y0", "b.y0") / CELL_H)
    )
    ordered = F.col("a.mark_id") <= F.col("b.mark_id")
    return pairs.where(ordered & (near | (F.col("a.mark_id") == F.col("b.mark_id"))) & canonical).select(
        *keys, F.col("a.mark_id").alias("a_mark"), F.col("b.mark_id").alias("b_mark"), dx.alias("dx"), dy.alias("dy"),
    )


def link_marks(marks: DataFrame, gap_x: int | str, gap_y: int | str, keys: list[str] = PAGE) -> DataFrame:
    """Pairs (a_mark <= b_mark) of marks of one group whose gaps are at most ``gap_x`` and ``gap_y``.

    Two marks link when max(a.x0, b.x0) - min(a.x1, b.x1) <= gap_x and likewise in y; every mark
    links to itself. Gaps are numbers or the names of columns of ``marks``.
    """
    return _near_pairs(marks, gap_x, gap_y, keys).select(*keys, "a_mark", "b_mark")


def link_marks_all(canvas_words: DataFrame, presets: list[Preset]) -> DataFrame:
    """(document_id, page, preset, a_mark, b_mark): the links of every preset from one join.

    Growing both boxes of a pair by ``grow_lt`` on the left and top and ``grow_rb`` on the right
    and bottom shrinks the gap between them by exactly ``grow_lt + grow_rb``. So a pair of word
    boxes links under a preset when its ungrown gap is at most the preset's gap plus that
    growth (its reach). One join over the ungrown boxes at the widest reach finds the pairs of
    every preset, and each pair gives one link per preset whose reach it is within: the same
    links as one join per preset over grown marks, shuffling each word box once instead of
    once per preset.
    """
    reach = F.array(*[
        F.struct(F.lit(p.name).alias("preset"), F.lit(p.gap_x + p.grow_lt + p.grow_rb).alias("rx"),
                 F.lit(p.gap_y + p.grow_lt + p.grow_rb).alias("ry"))
        for p in presets
    ])
    widest_x = max(p.gap_x + p.grow_lt + p.grow_rb for p in presets)
    widest_y = max(p.gap_y + p.grow_lt + p.grow_rb for p in presets)
    words = canvas_words.select(*PAGE, F.col("word_idx").cast("long").alias("mark_id"), *BOX)
    pairs = _near_pairs(words, widest_x, widest_y, PAGE)
    same = F.col("a_mark") == F.col("b_mark")
    within = F.filter(reach, lambda r: same | ((F.col("dx") <= r["rx"]) & (F.col("dy") <= r["ry"])))
    links = pairs.select(*PAGE, "a_mark", "b_mark", F.explode(within).alias("r"))
    return links.select(*PAGE, F.col("r.preset").alias("preset"), "a_mark", "b_mark")


def lowest_labels(n: int, ia: np.ndarray, ib: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by edges (ia, ib): the lowest node index of each node's component.

    Vectorised min-label propagation: every edge lowers both ends to the smaller label, then
    labels jump to their label's label until stable; rounds repeat until nothing changes.
    """
    label = np.arange(n)
    while True:
        low = np.minimum(label[ia], label[ib])
        hooked = label.copy()
        np.minimum.at(hooked, ia, low)
        np.minimum.at(hooked, ib, low)
        while True:
            jumped = hooked[hooked]
            if np.array_equal(jumped, hooked):
                break
            hooked = jumped
        if np.array_equal(hooked, label):
            return label
        label = hooked


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Per row, whether it starts a new group; rows of one group must be contiguous."""
    start = np.zeros(table.num_rows, dtype=bool)
    start[0] = True
    for k in keys:
        column = table.column(k).to_numpy(zero_copy_only=False)
        start[1:] |= column[1:] != column[:-1]
    return start


def _label_table(table: pa.Table, keys: list[str], out_schema: pa.Schema) -> pa.Table:
    """Label every group of links in ``table`` in one vectorised pass.

    Groups must be whole and contiguous (the rows arrive sorted by ``keys``), so group ids are a
    running count of key changes, and nodes are the distinct (group, mark id) pairs found by
    one integer sort. When the schema asks for boxes, rows whose ``x0`` is set are node rows
    carrying a mark's box, and each labelled mark gets the box of its node row.
    """
    if table.num_rows == 0:
        return out_schema.empty_table()
    start = _group_starts(table, keys)
    gid = np.cumsum(start) - 1
    first_row = np.flatnonzero(start)
    a = table.column("a_mark").to_numpy(zero_copy_only=False).astype(np.int64)
    b = table.column("b_mark").to_numpy(zero_copy_only=False).astype(np.int64)
    g2, m2 = np.concatenate([gid, gid]), np.concatenate([a, b])
    order = np.lexsort((m2, g2))
    gs, ms = g2[order], m2[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (gs[1:] != gs[:-1]) | (ms[1:] != ms[:-1])
    inverse = np.empty(len(order), dtype=np.int64)
    inverse[order] = np.cumsum(new) - 1
    node_g, node_m = gs[new], ms[new]
    # Nodes sort by (group, mark id), and no link crosses groups, so the lowest node index of
    # a component is its lowest mark id.
    label = lowest_labels(len(node_m), inverse[: len(a)], inverse[len(a):])
    rows = pa.array(first_row[node_g])
    columns = [table.column(k).take(rows) for k in keys]
    columns += [pa.array(node_m, pa.int64()), pa.array(node_m[label], pa.int64())]
    if "x0" in out_schema.names:
        box_rows = np.flatnonzero(table.column("x0").is_valid().to_numpy(zero_copy_only=False))
        source = np.full(len(node_m), -1, dtype=np.int64)
        source[inverse[: len(a)][box_rows]] = box_rows
        take = pa.array(source, mask=source < 0)
        columns += [table.column(c).take(take) for c in BOX]
    return pa.Table.from_arrays(columns, schema=out_schema)


def _label_sorted_partition(keys: list[str], out_schema: pa.Schema):
    """Arrow function over a partition sorted by ``keys``: labels complete groups batch by batch.

    The last group of a batch may continue in the next one, so its rows are held back and
    joined to the next batch; memory stays at one batch plus one group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            if table.num_rows == 0:
                continue
            last = np.ones(table.num_rows, dtype=bool)
            for k in keys:
                column = table.column(k).to_numpy(zero_copy_only=False)
                last &= column == column[-1]
            cut = int(np.argmax(last))  # rows from ``cut`` on belong to the last group
            held = table.slice(cut)
            if cut > 0:
                yield from _label_table(table.slice(0, cut), keys, out_schema).to_batches()
        if held is not None and held.num_rows:
            yield from _label_table(held, keys, out_schema).to_batches()

    return run


def label_blocks(links: DataFrame, keys: list[str] = PAGE) -> DataFrame:
    """(*keys, mark_id, block_id): connected groups of linked marks; block_id is the lowest mark id.

    Links never cross pages, so links are hash-partitioned by page and sorted by it, and each
    partition labels its pages in vectorised passes over whole pages: no page is split, no
    Python call is made per page, and memory stays at one Arrow batch plus one page.
    """
    fields = [f for f in links.schema.fields if f.name in keys]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in fields]
        + [T.StructField("mark_id", T.LongType()), T.StructField("block_id", T.LongType())]
    )
    grouped = links.select(*keys, "a_mark", "b_mark").repartition(*keys).sortWithinPartitions(*keys)
    return grouped.mapInArrow(_label_sorted_partition(list(keys), to_arrow_schema(schema)), schema)


def label_marks(marks: DataFrame, links: DataFrame, keys: list[str] = PAGE) -> DataFrame:
    """(*keys, mark_id, block_id, x0, y0, x1, y1): every mark with its block and its box.

    The marks join the links in the one shuffle the labelling needs anyway, as node rows that
    carry their boxes, so later block shapes read the labelled marks without another join.
    """
    fields = {f.name: f for f in marks.schema.fields}
    key_fields = [fields[k] for k in keys]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [T.StructField("mark_id", T.LongType()), T.StructField("block_id", T.LongType())]
        + [T.StructField(c, fields[c].dataType) for c in BOX]
    )
    mark_id = F.col("mark_id").cast("long")
    nodes = marks.select(*keys, mark_id.alias("a_mark"), mark_id.alias("b_mark"), *BOX)
    edges = links.select(*keys, "a_mark", "b_mark", *[F.lit(None).cast(fields[c].dataType).alias(c) for c in BOX])
    grouped = nodes.unionByName(edges).repartition(*keys).sortWithinPartitions(*keys)
    return grouped.mapInArrow(_label_sorted_partition(list(keys), to_arrow_schema(schema)), schema)


def block_bounds(marks: DataFrame, labels: DataFrame, keys: list[str] = PAGE) -> DataFrame:
    """Bounding box (x, y, w, h) of each block over its marks."""
    joined = marks.join(labels, [*keys, "mark_id"])
    return (
        joined.groupBy(*keys, "block_id")
        .agg(F.min("x0").alias("x"), F.min("y0").alias("y"), F.max("x1").alias("x1"), F.max("y1").alias("y1"))
        .select(*keys, "block_id", "x", "y", (F.col("x1") - F.col("x")).alias("w"), (F.col("y1") - F.col("y")).alias("h"))
    )


def block_shapes(marks: DataFrame, labels: DataFrame, keys: list[str] = PAGE) -> DataFrame:
    """Bounding box (x, y, w, h) and fill ratio of each block, in one pass over its marks.

    The fill is the area of the block's outline filled scanline by scanline (on each pixel row,
    the span from the leftmost to the rightmost mark covering that row), over its box area.
    Rows are not enumerated: the top and bottom edges of a block's marks cut its height into
    segments on which the covering marks do not change, so each segment's span counts once,
    times its height. Marks meet the segments they cover in cells of a coarse y grid, never
    all pairs of a block. The box comes from the same segments, so the labels are used once.
    """
    rows = marks.select(*keys, "mark_id", *BOX).join(labels.select(*keys, "mark_id", "block_id"), [*keys, "mark_id"])
    return labelled_shapes(rows, keys)


def labelled_shapes(rows: DataFrame, keys: list[str] = PAGE) -> DataFrame:
    """Block shapes from labelled marks (*keys, block_id, x0, y0, x1, y1); see :func:`block_shapes`."""
    block = [*keys, "block_id"]
    edges = rows.select(*block, F.explode(F.array("y0", "y1")).alias("y")).distinct()
    down = Window.partitionBy(*block).orderBy("y")
    segments = edges.select(*block, "y", F.lead("y").over(down).alias("y_next")).where(F.col("y_next").isNotNull())
    segments = segments.withColumn("cy", F.floor(F.col("y") / CELL_H).cast("int"))
    covering = rows.select(
        *block, "x0", "x1", "y0", "y1", F.explode(_cells(F.col("y0"), F.col("y1") - 1, CELL_H)).alias("cy")
    )
    pieces = covering.join(segments, [*block, "cy"]).where((F.col("y") >= F.col("y0")) & (F.col("y_next") <= F.col("y1")))
    spans = pieces.groupBy(*block, "y", "y_next").agg(F.min("x0").alias("x0"), F.max("x1").alias("x1"))
    shapes = spans.groupBy(*block).agg(
        F.min("x0").alias("x"), F.min("y").alias("y"), F.max("x1").alias("x1"), F.max("y_next").alias("y1"),
        F.sum(((F.col("x1") - F.col("x0")) * (F.col("y_next") - F.col("y"))).cast("long")).alias("filled"),
    )
    w, h = F.col("x1") - F.col("x"), F.col("y1") - F.col("y")
    return shapes.select(
        *block, "x", "y", w.alias("w"), h.alias("h"),
        F.try_divide(F.col("filled").cast("double"), (w * h).cast("double")).alias("fill"),
    )


def block_fill(marks: DataFrame, labels: DataFrame, keys: list[str] = PAGE) -> DataFrame:
    """Blocks (x, y, w, h) with their fill ratio; see :func:`block_shapes`."""
    return block_shapes(marks, labels, keys)


def outermost(boxes: DataFrame, group: list[str], box_id: str) -> DataFrame:
    """Drop every box (x0, y0, x1, y1) inside another box of its group; of equal boxes keep the lowest id.

    A containing box contains the inner box's top-left corner, so boxes meet in that corner's cell.
    The kept rows keep all their columns, so no join back to ``boxes`` is needed.
    """
    inner = boxes.select(
        "*",
        F.floor(F.col("x0") / CELL_W).cast("int").alias("cx"),
        F.floor(F.col("y0") / CELL_H).cast("int").alias("cy"),
    ).alias("a")
    outer = boxes.select(
        *group, F.col(box_id).alias("o_id"),
        F.col("x0").alias("ox0"), F.col("y0").alias("oy0"), F.col("x1").alias("ox1"), F.col("y1").alias("oy1"),
        F.explode(_cells(F.col("x0"), F.col("x1"), CELL_W)).alias("cx"),
    ).select("*", F.explode(_cells(F.col("oy0"), F.col("oy1"), CELL_H)).alias("cy")).alias("b")
    cond = F.lit(True)
    for c in [*group, "cx", "cy"]:
        cond = cond & (F.col(f"a.{c}") == F.col(f"b.{c}"))

    def a(c: str) -> F.Column:
        return F.col(f"a.{c}")

    def b(c: str) -> F.Column:
        return F.col(f"b.{c}")

    contains = (b("ox0") <= a("x0")) & (b("oy0") <= a("y0")) & (b("ox1") >= a("x1")) & (b("oy1") >= a("y1"))
    equal = (b("ox0") == a("x0")) & (b("oy0") == a("y0")) & (b("ox1") == a("x1")) & (b("oy1") == a("y1"))
    other = b("o_id") != a(box_id)
    drops = cond & contains & other & (~equal | (b("o_id") < a(box_id)))
    return inner.join(outer, drops, "left_anti").drop("cx", "cy")


def outermost_blocks(blocks: DataFrame, keys: list[str] = PAGE) -> DataFrame:
    """Blocks (x, y, w, h) not nested in another block of their page."""
    corners = ["x0", "y0", "x1", "y1"]
    boxes = blocks.select(
        "*", F.col("x").alias("x0"), F.col("y").alias("y0"),
        (F.col("x") + F.col("w")).alias("x1"), (F.col("y") + F.col("h")).alias("y1"),
    )
    return outermost(boxes, keys, "block_id").drop(*corners)


def text_blocks(blocks: DataFrame) -> DataFrame:
    """Dense, wide blocks: fill above 0.45 and width above 50."""
    return blocks.where((F.col("fill") > MIN_FILL) & (F.col("w") > MIN_WIDTH))


def in_zone(x: str = "x", y: str = "y") -> F.Column:
    """Top-left corner strictly inside the total-amount zone."""
    return (F.col(x) > ZONE_MIN_X) & (F.col(y) > ZONE_MIN_Y) & (F.col(y) < ZONE_MAX_Y)


def blocks_in_zone(blocks: DataFrame) -> DataFrame:
    return blocks.where(in_zone())


def tight_region() -> list[F.Column]:
    """(x, y, x+w-1, y+h-1): the inclusive far corner used as a slice end, clipped to the canvas."""
    return _clip(F.col("x"), F.col("y"), F.col("x") + F.col("w") - 1, F.col("y") + F.col("h") - 1)


def padded_region() -> list[F.Column]:
    """(x-5, y-5, x+w+5, y+h+5), clipped to the canvas."""
    return _clip(
        F.col("x") - PAD, F.col("y") - PAD, F.col("x") + F.col("w") + PAD, F.col("y") + F.col("h") + PAD
    )


def _clip(x0: F.Column, y0: F.Column, x1: F.Column, y1: F.Column) -> list[F.Column]:
    def clamp(c: F.Column, top: int) -> F.Column:
        return F.least(F.greatest(c, F.lit(0)), F.lit(top))

    return [
        clamp(x0, CANVAS_W).alias("rx0"), clamp(y0, CANVAS_H).alias("ry0"),
        clamp(x1, CANVAS_W).alias("rx1"), clamp(y1, CANVAS_H).alias("ry1"),
    ]


def block_regions(blocks: DataFrame, key: list[str]) -> DataFrame:
    """Two rows per block: kind 'tight' and kind 'padded'."""
    tight = blocks.select(*key, F.lit("tight").alias("kind"), *tight_region())
    padded = blocks.select(*key, F.lit("padded").alias("kind"), *padded_region())
    return tight.unionByName(padded)


def reading_order(regions: DataFrame, group: list[str], y: str = "y0", x: str = "x0", tie: str = "region_idx") -> DataFrame:
    """Number regions top to bottom, then left to right, within each group, from 1."""
    w = Window.partitionBy(*group).orderBy(y, x, tie)
    return regions.withColumn("reading_pos", F.row_number().over(w))


def words_in_regions(regions: DataFrame, region_key: list[str], words: DataFrame) -> DataFrame:
    """Words whose box centre lies in [x0, x1) x [y0, y1) of a region on the same page.

    ``words`` has (document_id, page, word_idx, text, left, top, width, height). A region with no
    word gives one row with null word_idx and text. Centres are compared in doubled integer
    coordinates, so no rounding is involved.
    """
    pts = words.select(
        *PAGE, "word_idx", "text",
        (2 * F.col("left") + F.col("width")).alias("cx2"),
        (2 * F.col("top") + F.col("height")).alias("cy2"),
    ).select("*", F.floor(F.col("cx2") / (2 * CELL_W)).cast("int").alias("cx"),
             F.floor(F.col("cy2") / (2 * CELL_H)).cast("int").alias("cy"))
    reg = regions.select(
        *region_key, "x0", "y0", "x1", "y1",
        F.explode(_cells(F.col("x0"), F.col("x1"), CELL_W)).alias("cx"),
    ).select("*", F.explode(_cells(F.col("y0"), F.col("y1"), CELL_H)).alias("cy"))
    inside = (
        (F.col("cx2") >= 2 * F.col("x0")) & (F.col("cx2") < 2 * F.col("x1"))
        & (F.col("cy2") >= 2 * F.col("y0")) & (F.col("cy2") < 2 * F.col("y1"))
    )
    hits = reg.join(pts, [*PAGE, "cx", "cy"]).where(inside).select(*region_key, "word_idx", "text")
    return regions.select(*region_key).join(hits, region_key, "left")
