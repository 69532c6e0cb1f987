"""Finding all windows of a fixed size, in words or bytes, that occur more than once in the corpus.

One row per window would shuffle many times the corpus, so windows are compared in runs. Each window
has a mark, the smallest hash among the short strings in it, and neighbouring windows with the mark
at the same place form a run. Equal windows have equal marks, so inside a repeated passage runs
repeat as a whole. Where runs share a mark but differ, as they do where a repeat begins or ends, they
are cut into blocks of eight windows, counted from the mark's place. What all windows of a block have
in common is the block's mark, so blocks are compared as runs were, and only where blocks share a mark
but differ are windows compared one by one.

Each slice of documents first sorts out its own repeats, so content that fills a third of the corpus
sends a row or two per slice to the task that compares it. Rows equal in id and text count as one
document. Contents are told apart by 64-bit hashes: among n different ones, about n * n / 2 ** 65
pairs are confused.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienflow.llm.arrow_text import Texts, mix, range_hashes, read_texts, slices

NULL_ID = -(2**63)
SLICE = 1 << 20

# Windows in a block.
BLOCK = 8

# A place is an id, a version (the text's checksum) and a span: first unit, where the next block begins,
# number of windows (under 256) and these flags, packed into one number to keep rows small.
REPEATED, OPEN, MANY = 1, 2, 4
SETTLED = 8  # sent to any task, to be taken as it is
RUNS = "mark bigint, run bigint, id bigint, version int, span bigint"
PLACES = "id bigint, version int, span bigint"


@dataclass(frozen=True)
class Units:
    """How texts are read: ``read`` gives a hash per unit and the first unit of every text (and the total);
    ``grams`` takes both, and gives for each unit the hash of the ``gram`` units from there, or the largest
    number to pass it over."""

    window: int
    gram: int
    read: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
    grams: Callable[[np.ndarray, np.ndarray], np.ndarray]


def packed(at: np.ndarray, n: np.ndarray, ahead: np.ndarray | int = 0) -> np.ndarray:
    """Spans without flags; ``ahead`` windows follow the first one in its block."""
    return at.astype(np.int64) << 15 | np.int64(ahead) << 12 | n.astype(np.int64) << 4


def begins(span: np.ndarray) -> np.ndarray:
    return span >> 15


def counts(span: np.ndarray) -> np.ndarray:
    return span >> 4 & 255


def batch(columns: str, *arrays: np.ndarray) -> pa.RecordBatch:
    types = {"bigint": pa.int64(), "int": pa.int32()}
    fields = [c.split() for c in columns.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64) if a.dtype == np.uint64 else a).cast(types[t]) for a, (_, t) in zip(arrays, fields)], names=[n for n, _ in fields])


def heads(*columns: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def by_content(run: np.ndarray, doc: np.ndarray, version: np.ndarray, span: np.ndarray, *more: np.ndarray) -> list[np.ndarray]:
    """Rows ordered by content and place, without repeated places."""
    order = np.lexsort((span, version, doc, run))
    order = order[heads(run[order], doc[order], version[order], begins(span[order]))]
    return [c[order] for c in (run, doc, version, span, *more)]


def flagged(new: np.ndarray, span: np.ndarray, flag: int) -> np.ndarray:
    """For rows in groups that begin at ``new``: whether some row of the group has the flag."""
    groups = np.flatnonzero(new)
    return np.repeat(np.logical_or.reduceat(span & flag > 0, groups), np.diff(np.append(groups, len(new)))) if len(new) else new


def repeats(new: np.ndarray, span: np.ndarray) -> np.ndarray:
    """For rows in groups that begin at ``new``: whether the group has several places."""
    last = np.append(new[1:], True)[:len(new)]
    return ~(new & last) | flagged(new, span, MANY)


def anywhere(doc: np.ndarray, span: np.ndarray) -> np.ndarray:
    """A key that spreads rows which need no comparison over all tasks."""
    return mix(doc.view(np.uint64) + span.view(np.uint64))


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, in a fixed number of passes."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.full((-(-len(values) // width), width), np.iinfo(values.dtype).max, values.dtype)
    blocks.ravel()[:len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def window_runs(units: Units, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every run's mark and content hash, its text's number, and its span."""
    values, first = units.read(texts)
    grams = units.grams(values, first)
    # The place in the low bits makes the leftmost of equal strings the smallest, as it is in every copy of a window.
    low = np.uint64(len(grams).bit_length())
    place = smallest_in_window(grams >> low << low | np.arange(len(grams), dtype=np.uint64), units.window - units.gram + 1)
    place = (place & np.uint64((1 << int(low)) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))[:len(place)]
    starts = np.flatnonzero(np.arange(len(place)) + units.window <= first[owner + 1])
    owner = owner[starts]
    new = np.flatnonzero(heads(place[starts], owner))
    n = np.diff(np.append(new, len(starts)))
    begin = starts[new]
    return grams[place[begin]], range_hashes(values, begin, begin + n + units.window - 1), owner[new], packed(begin - first[owner[new]], n, (place[begin] - begin) % BLOCK)


def versions(texts: Texts) -> np.ndarray:
    """A checksum of every text, which tells apart documents of one id."""
    return np.array([zlib.crc32(texts.data[a:b]) for a, b in zip(texts.bounds[:-1], texts.bounds[1:])], np.uint32).view(np.int32)


def sort_out(keep_first: bool, mark: np.ndarray, run: np.ndarray, doc: np.ndarray, version: np.ndarray, span: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per content of a slice's runs, and what the slice alone can tell about the others."""
    run, doc, version, span, mark = by_content(run, doc, version, span, mark)
    new = heads(run)
    many = repeats(new, span)
    gone = ~new | (many & (not keep_first))
    yield batch(RUNS, anywhere(doc[gone], span[gone]), run[gone], doc[gone], version[gone], span[gone] | REPEATED)
    mark, run, doc, version, span = (c[new] for c in (mark, run, doc, version, span | np.where(many, MANY, 0)))
    order = np.argsort(mark, kind="stable")
    mark, run, doc, version, span = (c[order] for c in (mark, run, doc, version, span))
    # Where one mark has several contents here, its first tells the others elsewhere, and the rest is open.
    one = heads(mark)
    span = span | np.where(repeats(one, np.zeros(len(one), np.int64)), OPEN, 0)
    yield batch(RUNS, np.where(one, mark, anywhere(doc, span)), run, doc, version, np.where(one, span, span | SETTLED))


def slice_runs(units: Units, keep_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The runs of each slice."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=SLICE):
            texts = read_texts(part.column("text"))
            mark, run, owner, span = window_runs(units, texts)
            yield from sort_out(keep_first, mark, run, part.column("id").to_numpy()[owner], versions(texts)[owner], span)

    return rows


def read_columns(batches: Iterator[pa.RecordBatch], columns: str) -> list[np.ndarray]:
    types = {"bigint": pa.int64(), "int": pa.int32()}
    return [c.to_numpy() for c in pa.Table.from_batches(batches, pa.schema([(n, types[t]) for n, t in (c.split() for c in columns.split(", "))])).columns]


def compare_runs(keep_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated runs, and open ones whose windows must be compared one by one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark, run, doc, version, span = read_columns(batches, RUNS)
        done = span & (REPEATED | SETTLED) > 0
        yield batch(PLACES, doc[done], version[done], span[done])
        run, doc, version, span, mark = by_content(*(c[~done] for c in (run, doc, version, span, mark)))
        new = heads(run)
        gone = repeats(new, span) & ~(new & keep_first)
        yield batch(PLACES, doc[gone], version[gone], span[gone] & ~OPEN | REPEATED)
        # One run of each content stands for all, and is open if any of them was.
        span = span | np.where(flagged(new, span, OPEN), OPEN, 0)
        mark, doc, version, span = (c[new] for c in (mark, doc, version, span))
        order = np.argsort(mark, kind="stable")
        mark, doc, version, span = (c[order] for c in (mark, doc, version, span))
        unlike = repeats(heads(mark), np.where(span & OPEN, MANY, 0))
        yield batch(PLACES, doc[unlike], version[unlike], span[unlike] & ~REPEATED | OPEN)

    return rows


def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Texts, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of documents with their texts, text versions, and each place's text number and span."""
    for part in slices(batches, size=SLICE):
        texts = read_texts(part.column("text"))
        version = versions(texts)
        of, span = part.column("place_version"), part.column("place_span")
        owner = np.repeat(np.arange(len(texts)), span.value_lengths().fill_null(0).to_numpy())
        own = of.flatten().to_numpy() == version[owner]
        yield part, texts, version, owner[own], span.flatten().to_numpy()[own]


def passed(doc: np.ndarray, version: np.ndarray, span: np.ndarray) -> pa.RecordBatch:
    """Repeated places on their way past a comparison."""
    return batch(RUNS, anywhere(doc, span), span, doc, version, span)


def open_blocks(units: Units, keep_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The blocks of open runs; repeated runs pass through."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, version, owner, span in places_of(batches):
            doc = part.column("id").to_numpy()
            gone = span & REPEATED > 0
            yield passed(doc[owner[gone]], version[owner[gone]], span[gone])
            values, first = units.read(texts)
            owner, span = owner[~gone], span[~gone]
            begin, n, ahead = begins(span) + first[owner], counts(span), span >> 12 & 7
            blocks = (n - ahead + BLOCK - 2) // BLOCK + 1
            of = np.repeat(np.arange(len(span)), blocks)
            # The last window of each whole block, then the windows of it that the run has.
            last = (begin + ahead)[of] + BLOCK * (np.arange(len(of)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
            start, end = np.maximum(last - BLOCK + 1, begin[of]), np.minimum(last + 1, (begin + n)[of])
            shared = range_hashes(values, last, last - BLOCK + 1 + units.window)
            owner = owner[of]
            yield from sort_out(keep_first, shared, range_hashes(values, start, end + units.window - 1), doc[owner], version[owner], packed(start - first[owner], end - start))

    return rows


def open_windows(units: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each window of open blocks with its content; repeated runs and blocks pass through."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts, version, owner, span in places_of(batches):
            doc = part.column("id").to_numpy()
            gone = span & REPEATED > 0
            yield passed(doc[owner[gone]], version[owner[gone]], span[gone])
            values, first = units.read(texts)
            owner, span = owner[~gone], span[~gone]
            n = counts(span)
            upto = np.cumsum(n)
            begin = np.repeat(begins(span) + first[owner] - (upto - n), n) + np.arange(upto[-1] if len(upto) else 0)
            owner = np.repeat(owner, n)
            content = range_hashes(values, begin, begin + units.window)
            content, at_doc, of, span = by_content(content, doc[owner], version[owner], packed(begin - first[owner], np.ones(len(begin))))
            new = heads(content)
            span = span | np.where(new, np.where(repeats(new, span), MANY, 0), REPEATED)
            yield batch(RUNS, np.where(new, content, anywhere(at_doc, span)), content, at_doc, of, span)

    return rows


def compare_windows(keep_first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, run, doc, version, span = read_columns(batches, RUNS)
        done = span & REPEATED > 0
        yield batch(PLACES, doc[done], version[done], span[done])
        run, doc, version, span = by_content(*(c[~done] for c in (run, doc, version, span)))
        new = heads(run)
        gone = repeats(new, span) & ~(new & keep_first)
        yield batch(PLACES, doc[gone], version[gone], span[gone])

    return rows


def with_repeats(docs: DataFrame, units: Units, keep_first: bool) -> DataFrame:
    """doc_id and text of every row, with the places of windows that occur elsewhere too.

    With ``keep_first`` the first occurrence isn't among them: the one in the smallest id (null comes
    first), and there the earliest. Read the places with ``repeated_units``.
    """
    # All joins below read these rows, and Spark deals them out once.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("doc_id", F.lit(NULL_ID)).cast("long").alias("id"), "text").repartition("id")

    def joined(places: DataFrame, how: str) -> DataFrame:
        lists = places.groupBy("id").agg(F.collect_list(F.struct("version", "span")).alias("p"))
        return texts.join(lists, "id", how).select("doc_id", "id", "text", F.col("p.version").alias("place_version"), F.col("p.span").alias("place_span"))

    runs = docs.select(F.coalesce("doc_id", F.lit(NULL_ID)).cast("long").alias("id"), "text").mapInArrow(slice_runs(units, keep_first), RUNS)
    places = runs.repartition("mark").mapInArrow(compare_runs(keep_first), PLACES)
    blocks = joined(places, "inner").mapInArrow(open_blocks(units, keep_first), RUNS)
    places = blocks.repartition("mark").mapInArrow(compare_runs(keep_first), PLACES)
    windows = joined(places, "inner").mapInArrow(open_windows(units), RUNS)
    return joined(windows.repartition("mark").mapInArrow(compare_windows(keep_first), PLACES), "left")


def repeated_units(units: Units, first: np.ndarray, owner: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Which units of a slice lie in repeated windows."""
    begin = begins(span) + first[owner]
    depth = np.bincount(begin, minlength=first[-1] + 1) - np.bincount(begin + counts(span) + units.window - 1, minlength=first[-1] + 1)
    return np.cumsum(depth[:-1]) > 0
