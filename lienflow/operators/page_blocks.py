"""Text blocks of whole pages: marks linked, grouped, measured and nested where their page is.

Everything that makes a block lies on one page, so word boxes are dealt out by page once, a row for
each page, and neither marks nor links are ever shuffled or stored. A task works on some pages at a
time. Boxes are compared only where their heights meet, a bounded number of pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienflow.functions.text import clean_text
from lienflow.operators.layout import BOX, CANVAS_H, CANVAS_W, MIN_FILL, MIN_WIDTH, PAGE, Preset, lowest_labels

# Words of the pages worked on at once (a larger page is worked on alone), and pairs compared at once.
PORTION = 200_000
PAIRS = 1 << 20
_BLOCKS = "document_id long, page int, preset string, block_id long, x int, y int, w int, h int, fill double"


@dataclass
class Boxes:
    """Boxes (x0, y0, x1, y1) with their page's number and their id, in order of both."""

    page: np.ndarray
    id: np.ndarray
    box: np.ndarray

    def __post_init__(self) -> None:
        order = np.lexsort((self.id, self.page))
        self.page, self.id, self.box = self.page[order], self.id[order], self.box[:, order]

    def grown(self, preset: Preset) -> Boxes:
        grow = np.array([-preset.grow_lt, -preset.grow_lt, preset.grow_rb, preset.grow_rb])
        return Boxes(self.page, self.id, self.box + grow[:, None])

    def where(self, keep: np.ndarray) -> Boxes:
        return Boxes(self.page[keep], self.id[keep], self.box[:, keep])


def in_portions(begin: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(i, n) for every n from begin[i] on, sizes[i] of them, about ``PAIRS`` at a time."""
    sizes = np.maximum(sizes, 0)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        n = sizes[a:b]
        yield np.repeat(np.arange(a, b), n), np.arange(n.sum()) + np.repeat(begin[a:b] - np.cumsum(n) + n, n)


def within(page: np.ndarray, at: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) with page[j] == wanted[i] and low[i] <= at[j] <= high[i]."""
    if not len(at) or not len(wanted):
        return
    least, span = at.min(), at.max() - at.min() + 2
    order = np.lexsort((at, page))
    places = (page * span + at - least)[order]
    begin = np.searchsorted(places, wanted * span + np.clip(low - least, 0, span - 1))
    end = np.searchsorted(places, wanted * span + np.clip(high - least, -1, span - 1), "right")
    for i, n in in_portions(begin, end - begin):
        yield i, order[n]


def grouped(marks: Boxes, gap_x: int, gap_y: int) -> np.ndarray:
    """For each mark the first mark of its connected group; marks link when both gaps between them are small enough."""
    x0, y0, x1, y1 = marks.box
    n = np.arange(len(x0))
    label = n.copy()
    label[1:] -= (marks.page[1:] == marks.page[:-1]) & (marks.id[1:] == marks.id[:-1])  # one mark in two boxes
    for a, b in within(marks.page, y0, marks.page, y0, y1 + gap_y):
        near = (np.maximum(x0[a], x0[b]) - np.minimum(x1[a], x1[b]) <= gap_x) & (y0[b] - y1[b] <= gap_y)
        label = lowest_labels(len(n), np.concatenate([n, a[near]]), np.concatenate([label, b[near]]))
    return lowest_labels(len(n), n, label)


def measured(marks: Boxes, label: np.ndarray) -> tuple[Boxes, np.ndarray]:
    """The groups' bounding boxes, and the pixels between the leftmost and rightmost mark of each of their rows.

    The top and bottom edges of a group's marks cut it into strips that the same marks cover throughout.
    """
    x0, y0, x1, y1 = marks.box
    group, edge = np.tile(label, 2), np.concatenate([y0, y1])
    order = np.lexsort((edge, group))
    new = np.append(True, (np.diff(group[order]) != 0) | (np.diff(edge[order]) != 0))[:len(order)]
    strip = np.empty(len(order), np.int64)
    strip[order] = np.cumsum(new) - 1
    group, edge = group[order][new], edge[order][new]
    first, last = np.split(strip, 2)
    left, right = np.full(len(edge), np.iinfo(np.int64).max), np.full(len(edge), np.iinfo(np.int64).min)
    for mark, s in in_portions(first, last - first):
        np.minimum.at(left, s, x0[mark])
        np.maximum.at(right, s, x1[mark])
    s = np.flatnonzero(left < np.iinfo(np.int64).max)
    if not len(s):
        return marks.where(s), s
    begin = np.flatnonzero(np.append(True, np.diff(group[s]) != 0))
    box = np.stack([
        np.minimum.reduceat(left[s], begin), np.minimum.reduceat(edge[s], begin), np.maximum.reduceat(right[s], begin), np.maximum.reduceat(edge[s + 1], begin),
    ])
    of = group[s][begin]
    return Boxes(marks.page[of], marks.id[of], box), np.add.reduceat((right[s] - left[s]) * (edge[s + 1] - edge[s]), begin)


def outermost(blocks: Boxes) -> np.ndarray:
    """Which blocks lie in no other block of their page; of equal ones the first counts."""
    x0, y0, x1, y1 = blocks.box
    kept = np.ones(len(x0), bool)
    for a, b in within(blocks.page, y0, blocks.page, y0, y1):
        inside = (x0[a] <= x0[b]) & (x1[a] >= x1[b]) & (y1[a] >= y1[b])
        equal = (blocks.box[:, a] == blocks.box[:, b]).all(axis=0)
        kept[b[inside & (a != b) & (~equal | (a < b))]] = False
    return kept


def found_blocks(marks: Boxes, preset: Preset, nested: bool) -> tuple[Boxes, np.ndarray]:
    """Blocks of marks and their fill ratio; without ``nested``, only the outermost ones."""
    blocks, filled = measured(marks, grouped(marks, preset.gap_x, preset.gap_y))
    area = (blocks.box[2] - blocks.box[0]) * (blocks.box[3] - blocks.box[1])
    fill = np.where(area != 0, filled / np.where(area != 0, area, 1), np.nan)
    if nested:
        return blocks, fill
    kept = outermost(blocks)
    return blocks.where(kept), fill[kept]


def page_rows(words: DataFrame, *columns: str) -> DataFrame:
    """(document_id, page, words): one row for each page with its word boxes and these columns of them."""
    return words.groupBy(*PAGE).agg(F.collect_list(F.struct(F.col("word_idx").cast("long").alias("id"), *BOX, *columns)).alias("words"))


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Boxes, pa.StructArray]]:
    """Pages (some at a time), their word boxes, and their words as they came."""
    for batch in batches:
        part = np.cumsum(pc.list_value_length(batch.column("words")).to_numpy(zero_copy_only=False)) // PORTION
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            pages = batch.slice(a, b - a)
            words = pages.column("words").flatten()
            page = np.repeat(np.arange(len(pages)), pc.list_value_length(pages.column("words")).to_numpy(zero_copy_only=False))
            yield pages, Boxes(page, words.field("id").to_numpy(), np.stack([words.field(c).to_numpy().astype(np.int64) for c in BOX])), words


def find_blocks(canvas_words: DataFrame, presets: Sequence[Preset], nested: bool = True) -> DataFrame:
    """(document_id, page, preset, block_id, x, y, w, h, fill): the blocks of each page's word boxes for every preset.

    Word boxes are grown to marks, marks within the preset's gaps are linked, and each connected group is a
    block named by its lowest word. ``fill`` is its outline, filled row by row, over its box's area. Without
    ``nested``, blocks inside another one of their page and preset are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages, words, _ in portions(batches):
            for preset in presets:
                blocks, fill = found_blocks(words.grown(preset), preset, nested)
                x0, y0, x1, y1 = (c.astype(np.int32) for c in blocks.box)
                yield pa.RecordBatch.from_arrays(
                    [*(pages.column(c).take(pa.array(blocks.page)) for c in PAGE), pa.array([preset.name] * len(fill), pa.string()),
                     pa.array(blocks.id), *map(pa.array, (x0, y0, x1 - x0, y1 - y0)), pa.array(fill, from_pandas=True)],
                    names=[*PAGE, "preset", "block_id", "x", "y", "w", "h", "fill"],
                )

    return page_rows(canvas_words).mapInArrow(run, _BLOCKS)


def _text_regions(marks: Boxes, preset: Preset) -> Boxes:
    """Outermost dense, wide blocks, numbered in reading order."""
    blocks, fill = found_blocks(marks, preset, nested=False)
    blocks = blocks.where((fill > MIN_FILL) & (blocks.box[2] - blocks.box[0] > MIN_WIDTH))
    order = np.lexsort((blocks.id, blocks.box[0], blocks.box[1], blocks.page))
    return Boxes(blocks.page[order], np.arange(len(order)), blocks.box[:, order])


def _read(regions: Boxes, words: Boxes, texts: pa.Array, pages: int) -> pa.Array:
    """For each page its regions' lists of words in recognition order; a word belongs where its centre lies."""
    # Tight regions end at the block's last pixel, which the slice leaves out.
    x0, y0, x1, y1 = 2 * np.clip(regions.box - np.array([0, 0, 1, 1])[:, None], 0, np.array([CANVAS_W, CANVAS_H] * 2)[:, None])
    x, y = words.box[0] + words.box[2], words.box[1] + words.box[3]
    hits = [np.zeros((2, 0), np.int64)]
    for r, w in within(words.page, y, regions.page, y0, y1 - 1):
        inside = (x[w] >= x0[r]) & (x[w] < x1[r])
        hits.append(np.stack([r[inside], w[inside]]))
    r, w = np.concatenate(hits, axis=1)
    order = np.lexsort((w, r))
    ends = np.searchsorted(r[order], np.arange(len(regions.page) + 1))
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), texts.take(pa.array(w[order])))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(regions.page, np.arange(pages + 1)), pa.int32()), lists)


def read_twice(canvas_words: DataFrame, fine: Preset, coarse: Preset) -> DataFrame:
    """(document_id, page, pass1, pass2): the texts of each page's dense, wide blocks at two granularities, in reading order.

    Pass 2 sees the page after pass 1: its marks include the boxes that pass 1 kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages, words, rows in portions(batches):
            # Boxes are in order of page and word, texts as they came.
            page = np.repeat(np.arange(len(pages)), pc.list_value_length(pages.column("words")).to_numpy(zero_copy_only=False))
            texts = rows.field("text").take(pa.array(np.lexsort((rows.field("id").to_numpy(), page))))
            first = _text_regions(words.grown(fine), fine)
            marks = words.grown(coarse)
            drawn = first.id + (marks.id.max(initial=0) + 1)
            both = Boxes(np.append(marks.page, first.page), np.append(marks.id, drawn), np.append(marks.box, first.box, axis=1))
            second = _text_regions(both, coarse)
            yield pa.RecordBatch.from_arrays(
                [*(pages.column(c) for c in PAGE), *(_read(regions, words, texts, len(pages)) for regions in (first, second))], names=[*PAGE, "pass1", "pass2"]
            )

    found = page_rows(canvas_words, "text").mapInArrow(run, "document_id long, page int, pass1 array<array<string>>, pass2 array<array<string>>")
    texts = [F.transform(c, lambda words: clean_text(F.array_join(words, " "))).alias(c) for c in ("pass1", "pass2")]
    return found.select(*PAGE, *texts)
