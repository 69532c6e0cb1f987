"""Block detection on rows the tests build: closed-form block boxes and a brute-force component check."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lienflow.operators import layout as L, page_blocks

# Five words of one 2400 x 3000 page: (word_idx, left, top, width, height).
WORDS = [(0, 200, 400, 90, 40), (1, 310, 400, 180, 40), (2, 1500, 2400, 150, 40), (3, 1850, 2400, 300, 40),
         (4, 200, 2800, 150, 40)]
EXPECTED = {
    "fine": {(196, 396, 299, 49), (1496, 2396, 159, 49), (1846, 2396, 309, 49), (196, 2796, 159, 49)},
    "coarse": {(193, 393, 304, 54), (1493, 2393, 164, 54), (1843, 2393, 314, 54), (193, 2793, 164, 54)},
    # Words 0 and 1 are 16 pixels apart once grown by 2, within the preset's widest joined gap of 18.
    "amount": {(198, 398, 294, 44), (1498, 2398, 154, 44), (1848, 2398, 304, 44), (198, 2798, 154, 44)},
}


def _canvas(spark, words):
    return spark.createDataFrame(
        [(1, 1, i, x, y, x + w, y + h) for i, x, y, w, h in words],
        "document_id long, page int, word_idx int, x0 int, y0 int, x1 int, y1 int",
    )


def test_blocks_per_preset(spark):
    canvas = _canvas(spark, WORDS)
    for name, want in EXPECTED.items():
        p = L.PRESETS[name]
        marks = L.grow_marks(canvas, p)
        labels = L.label_blocks(L.link_marks(marks, p.gap_x, p.gap_y))
        got = {(r["x"], r["y"], r["w"], r["h"]) for r in L.block_bounds(marks, labels).collect()}
        assert got == want, name


def test_nested_block_dropped(spark):
    blocks = spark.createDataFrame(
        [(1, 1, 0, 100, 100, 500, 300, 1.0), (1, 1, 1, 150, 150, 50, 20, 1.0), (1, 1, 2, 100, 100, 500, 300, 1.0),
         (1, 1, 3, 700, 100, 10, 10, 1.0)],
        "document_id long, page int, block_id long, x int, y int, w int, h int, fill double",
    )
    assert sorted(r["block_id"] for r in L.outermost_blocks(blocks).collect()) == [0, 3]


def _components(boxes, gx, gy):
    n = len(boxes)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(n):
        for j in range(n):
            a, b = boxes[i], boxes[j]
            if max(a[0], b[0]) - min(a[2], b[2]) <= gx and max(a[1], b[1]) - min(a[3], b[3]) <= gy:
                ri, rj = find(i), find(j)
                if ri != rj:
                    parent[max(ri, rj)] = min(ri, rj)
    return {i: min(k for k in range(n) if find(k) == find(i)) for i in range(n)}


box = st.tuples(st.integers(0, 2300), st.integers(0, 2900), st.integers(1, 300), st.integers(1, 80))


@settings(max_examples=8, deadline=None)
@given(st.lists(box, min_size=1, max_size=40))
def test_labels_match_brute_force(spark, boxes):
    rows = [(i, x, y, x + w, y + h) for i, (x, y, w, h) in enumerate(boxes)]
    marks = spark.createDataFrame(
        [(1, 1, i, x0, y0, x1, y1) for i, x0, y0, x1, y1 in rows],
        "document_id long, page int, mark_id long, x0 int, y0 int, x1 int, y1 int",
    ).repartition(3)
    labels = L.label_blocks(L.link_marks(marks, 23, 9))
    got = {r["mark_id"]: r["block_id"] for r in labels.collect()}
    want = _components([r[1:] for r in rows], 23, 9)
    assert got == want


def test_words_in_regions_centre_rule(spark):
    regions = spark.createDataFrame(
        [(1, 1, 0, 0, 0, 100, 100), (1, 1, 1, 500, 500, 600, 600)],
        "document_id long, page int, region_idx int, x0 int, y0 int, x1 int, y1 int",
    )
    words = spark.createDataFrame(
        [(1, 1, 0, "in", 10, 10, 20, 20), (1, 1, 1, "edge", 90, 90, 21, 10), (1, 1, 2, "out", 200, 200, 5, 5),
         (1, 1, 3, "half", 99, 0, 1, 2)],
        "document_id long, page int, word_idx int, text string, left int, top int, width int, height int",
    )
    got = sorted(
        (r["region_idx"], r["word_idx"]) for r in L.words_in_regions(regions, ["document_id", "page", "region_idx"], words)
        .select("region_idx", F.coalesce("word_idx", F.lit(-1)).alias("word_idx")).collect()
    )
    # centre of 'edge' is (100.5, 95): outside the half-open box; 'half' is at (99.5, 1): inside.
    assert got == [(0, 0), (0, 3), (1, -1)]


def test_reading_order(spark):
    regs = spark.createDataFrame(
        [(1, 1, 0, 50, 10), (1, 1, 1, 10, 10), (1, 1, 2, 0, 5), (1, 1, 3, 10, 10)],
        "document_id long, page int, region_idx int, x0 int, y0 int",
    )
    got = {r["region_idx"]: r["reading_pos"] for r in L.reading_order(regs, ["document_id", "page"]).collect()}
    assert got == {2: 1, 1: 2, 3: 3, 0: 4}


def test_random_pages_partition_independent(spark):
    rnd = random.Random(3)
    rows = []
    for page in range(1, 6):
        for i in range(30):
            x, y = rnd.randint(0, 2300), rnd.randint(0, 2900)
            rows.append((1, page, i, x, y, x + rnd.randint(5, 200), y + rnd.randint(5, 40)))
    schema = "document_id long, page int, mark_id long, x0 int, y0 int, x1 int, y1 int"
    one = L.label_blocks(L.link_marks(spark.createDataFrame(rows, schema).coalesce(1), 23, 9))
    many = L.label_blocks(L.link_marks(spark.createDataFrame(rows, schema).repartition(7), 23, 9))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_links_of_all_presets_equal_one_join_per_preset(spark):
    rnd = random.Random(5)
    rows = []
    for doc, page in [(1, 1), (1, 2), (2, 1)]:
        for i in range(60):
            x, y = rnd.randint(0, 2300), rnd.randint(0, 2900)
            rows.append((doc, page, i, x, y, x + rnd.randint(1, 250), y + rnd.randint(1, 60)))
    # Boxes exactly at each preset's reach from a neighbour, one past it, and overlapping.
    rows += [(3, 1, 0, 100, 100, 200, 140), (3, 1, 1, 232, 100, 300, 140), (3, 1, 2, 338, 100, 400, 140),
             (3, 1, 3, 100, 158, 200, 190), (3, 1, 4, 150, 120, 260, 170)]
    canvas = spark.createDataFrame(rows, "document_id long, page int, word_idx int, x0 int, y0 int, x1 int, y1 int")
    presets = list(L.PRESETS.values())
    got = sorted(map(tuple, L.link_marks_all(canvas, presets).collect()))
    want = []
    for p in presets:
        links = L.link_marks(L.grow_marks(canvas, p), p.gap_x, p.gap_y)
        want += [(r["document_id"], r["page"], p.name, r["a_mark"], r["b_mark"]) for r in links.collect()]
    assert got == sorted(want)


def test_links_of_odd_marks(spark):
    """Repeated marks link once for each copy; marks without a page, an id or an edge link to none."""
    rows = [
        (1, 1, 0, 0, 0, 10, 10, 5, 5), (1, 1, 1, 15, 0, 20, 10, 5, 5), (1, 1, 1, 15, 0, 20, 10, 5, 5), (1, 1, 2, 26, 0, 30, 10, 9, 5),
        (1, 2, 1, 500, 120, 520, 130, 5, 5), (1, 2, 0, 525, 135, 530, 140, 5, 5), (1, 2, 3, 600, 100, 590, 90, 5, 5),
        (1, None, 0, 0, 0, 10, 10, 5, 5), (None, 1, 0, 0, 0, 10, 10, 5, 5), (1, 1, None, 0, 0, 10, 10, 5, 5), (1, 1, 4, None, 0, 10, 10, 5, 5),
    ]
    schema = "document_id long, page int, mark_id long, x0 int, y0 int, x1 int, y1 int, right int, down int"
    marks = spark.createDataFrame(rows, schema)
    ones = [(1, 1, 0, 0), *[(1, 1, 0, 1)] * 2, *[(1, 1, 1, 1)] * 4, (1, 1, 2, 2), (1, 2, 0, 0), (1, 2, 0, 1), (1, 2, 1, 1), (1, 2, 3, 3)]
    assert sorted(map(tuple, L.link_marks(marks, 5, 5).collect())) == ones
    # With gaps of their own, the gap of the mark with the lower id counts.
    assert sorted(map(tuple, L.link_marks(marks, "right", "down").collect())) == ones
    assert L.link_marks(marks.limit(0), 5, 5).count() == 0


def test_label_marks_carry_boxes_and_agree_with_label_blocks(spark):
    rnd = random.Random(11)
    rows = []
    for doc in (1, 2):
        for page in range(1, 4):
            for i in range(40):
                x, y = rnd.randint(0, 2300), rnd.randint(0, 2900)
                rows.append((doc, page, i, x, y, x + rnd.randint(5, 200), y + rnd.randint(5, 40)))
    # An isolated mark far from every other, and a page with a single mark.
    rows += [(1, 1, 99, 2390, 2990, 2399, 2999), (3, 1, 0, 10, 10, 20, 20)]
    schema = "document_id long, page int, mark_id long, x0 int, y0 int, x1 int, y1 int"
    marks = spark.createDataFrame(rows, schema).repartition(3)
    links = L.link_marks(marks, 23, 9)
    # One-row Arrow batches cut every page across batches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        got = {tuple(r) for r in L.label_marks(marks, links).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    blocks = {(r["document_id"], r["page"], r["mark_id"]): r["block_id"] for r in L.label_blocks(links).collect()}
    want = {(d, p, m, blocks[(d, p, m)], x0, y0, x1, y1) for d, p, m, x0, y0, x1, y1 in rows}
    assert got == want


PAGE_KEY = ["document_id", "page"]


def block_fill_by_rows(marks, labels, bounds):
    """The fill ratio computed one pixel row at a time: the plain statement of the rule."""
    rows = marks.join(labels, [*PAGE_KEY, "mark_id"]).select(
        *PAGE_KEY, "block_id", "x0", "x1", F.explode(F.sequence("y0", F.col("y1") - 1)).alias("row")
    )
    spans = rows.groupBy(*PAGE_KEY, "block_id", "row").agg((F.max("x1") - F.min("x0")).alias("span"))
    filled = spans.groupBy(*PAGE_KEY, "block_id").agg(F.sum("span").alias("filled"))
    return bounds.join(filled, [*PAGE_KEY, "block_id"], "left").select(
        *PAGE_KEY, "block_id", "x", "y", "w", "h",
        F.try_divide(F.coalesce("filled", F.lit(0)).cast("double"), (F.col("w") * F.col("h")).cast("double"))
        .alias("fill"),
    )


def test_fill_by_segments_equals_fill_by_rows(spark, sf001):
    from lienflow.plans import layout as plans
    from lienflow.sources.tables import Tables

    t = Tables(spark, sf001)
    marks = plans.page_marks(t.ocr_words, t.page_sizes, "coarse", page=None)
    p = L.PRESETS["coarse"]
    labels = L.label_blocks(L.link_marks(marks, p.gap_x, p.gap_y))
    bounds = L.block_bounds(marks, labels)
    fast = L.block_fill(marks, labels)
    slow = block_fill_by_rows(marks, labels, bounds)
    assert fast.count() > 0
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_all_presets_in_one_plan_equal_one_preset_at_a_time(spark, sf001):
    from lienflow.plans import layout as plans
    from lienflow.sources.tables import Tables

    t = Tables(spark, sf001)
    together = plans.detect_blocks(spark, sf001)
    apart = None
    for name in ("fine", "coarse", "amount"):
        marks = plans.page_marks(t.ocr_words, t.page_sizes, name, page=None)
        p = L.PRESETS[name]
        labels = L.label_blocks(L.link_marks(marks, p.gap_x, p.gap_y))
        bounds = L.block_bounds(marks, labels)
        blocks = L.outermost_blocks(block_fill_by_rows(marks, labels, bounds)).withColumn("preset", F.lit(name))
        apart = blocks if apart is None else apart.unionByName(blocks)
    apart = apart.select(*together.columns)
    assert together.count() > 0
    assert together.exceptAll(apart).count() == 0 and apart.exceptAll(together).count() == 0


def test_labels_with_pages_split_across_batches(spark):
    # Tiny Arrow batches make most pages straddle batch boundaries.
    rnd = random.Random(11)
    rows = []
    for page in range(1, 40):
        for i in range(rnd.randint(1, 25)):
            x, y = rnd.randint(0, 2300), rnd.randint(0, 2900)
            rows.append((7, page, i, x, y, x + rnd.randint(5, 200), y + rnd.randint(5, 40)))
    schema = "document_id long, page int, mark_id long, x0 int, y0 int, x1 int, y1 int"
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = {(r["page"], r["mark_id"]): r["block_id"] for r in
               L.label_blocks(L.link_marks(spark.createDataFrame(rows, schema), 23, 9)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for page in range(1, 40):
        marks = [r for r in rows if r[1] == page]
        want = _components([r[3:] for r in marks], 23, 9)
        assert {i: got[(page, i)] for i in range(len(marks))} == want, page


def test_groups_are_the_same_however_few_pairs_are_compared_at_once(monkeypatch):
    rnd = random.Random(3)
    marks = [(x, y, x + rnd.randint(5, 200), y + rnd.randint(5, 90)) for x, y in ((rnd.randint(0, 2300), rnd.randint(0, 900)) for _ in range(60))]
    boxes = page_blocks.Boxes(np.zeros(60, np.int64), np.arange(60), np.array(marks).T)
    monkeypatch.setattr(page_blocks, "PAIRS", 7)
    want = _components(marks, 23, 9)
    assert dict(enumerate(page_blocks.grouped(boxes, 23, 9).tolist())) == want
