"""Near-duplicate documents by order MinHash, verified by alignment.

A sketch is the few smallest of a text's five-word runs under a random order, kept in text order:
texts that differ by small edits agree in some sketch, while texts with the same passages in another
order don't. Texts that share a sketch are aligned word by word, in the band around their common runs.

Sketches with many texts are compared around a hub, the text that shares most with the others. All
texts of a sketch meet in its hub's group, so every pair that shares a sketch is either compared or
already linked. Texts find their likes by their rarest runs: two texts with enough runs in common share
one of those, while a passage that stands in all texts of a group brings none of them together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.llm.arrow_text import mix, read_texts, slices, word_hashes, word_spans
from lienflow.llm.components import connected_components
from lienflow.llm.shingles import labelled_runs, labelled_shingles
from lienflow.session import materialize

SIMILARITY = 0.8
# Share of the runs of the longer text that both must hold to be aligned. Where a tenth
# of the words changed, more than half of the runs are left.
COMMON_RUNS = 0.45
SKETCHES = 20
SKETCH_RUNS = 2
# Words of the texts in one block; larger groups are cut into blocks, and every two blocks meet in a task.
BLOCK_WORDS = 2_000_000
# Words aligned with other texts at once.
WORDS_AT_ONCE = 1_000_000


def order_sketches(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of ``SKETCHES`` keys for every text with a run: its smallest runs under each random order, as they stand in the text."""
    bounds = bounds[np.append(True, np.diff(bounds) > 0)] if len(bounds) > 1 else bounds
    starts, owner = bounds[:-1], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = np.empty((len(starts), SKETCHES), np.uint64)
    largest = np.uint64(2**64 - 1)
    for s in range(SKETCHES if len(starts) else 0):
        ranks = mix(runs ^ mix(np.array([s + 1], np.uint64)))
        picked = np.full((len(starts), SKETCH_RUNS), len(runs), np.int64)
        for k in range(SKETCH_RUNS):
            at = np.flatnonzero(ranks == np.minimum.reduceat(ranks, starts)[owner])
            picked[owner[at], k] = np.where(ranks[at] == largest, len(runs), at)
            ranks[at] = largest
        values = np.append(runs, np.uint64(0))[np.sort(picked, axis=1)]
        key = np.full(len(starts), s, np.uint64)
        for k in range(SKETCH_RUNS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
        keys[:, s] = key
    return keys


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        runs, bounds = labelled_shingles(read_texts(part.column("text")))
        sizes = np.diff(bounds)
        some = np.flatnonzero(sizes)
        keys = order_sketches(runs, bounds).view(np.int64).ravel()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * SKETCHES), pa.array(keys))
        yield pa.RecordBatch.from_arrays([part.column("node").take(pa.array(some)), pa.array(sizes[some]), lists], names=["node", "size", "sketches"])


def in_order(places: np.ndarray) -> np.ndarray:
    """Which of these places to keep so that most are left and they increase."""
    if (np.diff(places) > 0).all():
        return np.arange(len(places))
    tails: list[int] = []
    last: list[int] = []
    before = np.full(len(places), -1)
    for i, place in enumerate(places.tolist()):
        k = bisect_left(tails, place)
        tails[k:k + 1], last[k:k + 1] = [place], [i]
        before[i] = last[k - 1] if k else -1
    kept = [last[-1]]
    while before[kept[-1]] >= 0:
        kept.append(before[kept[-1]])
    return np.array(kept[::-1])


def similarities(one: np.ndarray, others: list[np.ndarray], owner: np.ndarray, at: np.ndarray, other_at: np.ndarray) -> np.ndarray:
    """For each other text the share of the longer one's words that stand in both in the same order.

    ``at`` and ``other_at`` are where common runs begin in ``one`` and in the text ``owner``, sorted by both.
    Each word is compared with the one that stands as far from the last common run before it.
    """
    falls = np.flatnonzero((owner[1:] == owner[:-1]) & (other_at[1:] <= other_at[:-1]))
    kept = np.ones(len(owner), bool)
    for text in np.unique(owner[falls]):
        rows = slice(*np.searchsorted(owner, [text, text + 1]))
        kept[rows] = False
        kept[rows.start + in_order(other_at[rows])] = True
    owner, at, shift = owner[kept], at[kept], (other_at - at)[kept]
    lengths = np.array([len(o) for o in others])
    text, place = np.repeat(np.arange(len(others)), len(one)), np.tile(np.arange(len(one)), len(others))
    first = np.searchsorted(owner, np.arange(len(others)))
    across = place + shift[np.maximum(np.searchsorted(owner * len(one) + at, text * len(one) + place, "right") - 1, first[text])]
    inside = (across >= 0) & (across < lengths[text])
    text, place = text[inside], place[inside]
    target = (np.cumsum(lengths) - lengths)[text] + across[inside]
    words = np.concatenate(others)
    # Two words may lead to one place where the other text is shorter; it counts once.
    matched = np.zeros(len(words), np.int64)
    matched[target[one[place] == words[target]]] = 1
    return np.add.reduceat(matched, np.cumsum(lengths) - lengths) / np.maximum(lengths, len(one))


class RunIndex:
    """Which of some texts hold each run."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, texts: np.ndarray) -> None:
        self.texts = texts
        rows, owner = rows_of(bounds, texts)
        order = np.argsort(ids[rows], kind="stable")
        self.owner = texts[owner[order]]
        self.first = np.searchsorted(ids[rows][order], np.arange(ids.max(initial=-1) + 2))

    def holding(self, runs: np.ndarray) -> np.ndarray:
        """The texts that hold any of these runs."""
        return np.unique(np.concatenate([self.owner[a:b] for a, b in zip(self.first[runs], self.first[runs + 1])]))


def rows_of(bounds: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of these texts stand, and to which of the texts each belongs."""
    sizes = np.diff(bounds)[texts]
    owner = np.repeat(np.arange(len(texts)), sizes)
    return np.arange(sizes.sum()) + (bounds[:-1][texts] - np.cumsum(sizes) + sizes)[owner], owner


def link_similar(words: list[np.ndarray], least: float = SIMILARITY) -> np.ndarray:
    """For each text, given by the hashes of its words, the first text of its connected group of similar ones."""
    lengths = np.array([len(w) for w in words])
    runs, bounds = labelled_runs(np.concatenate(words), np.concatenate([[0], np.cumsum(lengths)]))
    _, ids, counts = np.unique(runs, return_inverse=True, return_counts=True)
    group, sizes, place = np.full(len(words), -1), np.diff(bounds), np.full(len(counts), -1)
    index = RunIndex(ids, bounds, np.arange(len(words)))
    for seed in range(len(words)):
        if group[seed] >= 0:
            continue
        group[seed], queue = seed, [seed]
        while queue:
            left = np.flatnonzero(group < 0)
            if not len(left):
                return group
            if len(left) < 0.9 * len(index.texts):
                index = RunIndex(ids, bounds, left)
            text = queue.pop()
            own = ids[bounds[text]:bounds[text + 1]]
            # A text with enough of these runs lacks fewer than that many, so it holds one of the rarest others.
            rarest = own[np.argsort(counts[own], kind="stable")][:len(own) - int(np.ceil(COMMON_RUNS * len(own))) + 1]
            near = index.holding(rarest)
            near = near[(group[near] < 0) & (np.minimum(lengths[near], lengths[text]) >= least * np.maximum(lengths[near], lengths[text]))]
            place[own] = np.arange(len(own))
            step = max(WORDS_AT_ONCE // lengths[text], 1)
            for part in (near[i:i + step] for i in range(0, len(near), step)):
                rows, owner = rows_of(bounds, part)
                at, other_at = place[ids[rows]], rows - bounds[:-1][part][owner]
                common = np.bincount(owner[at >= 0], minlength=len(part))
                enough = common >= COMMON_RUNS * np.maximum(sizes[part], sizes[text])
                wanted = (at >= 0) & enough[owner]
                if wanted.any():
                    part, owner, at, other_at = part[enough], (np.cumsum(enough) - 1)[owner[wanted]], at[wanted], other_at[wanted]
                    order = np.lexsort((at, owner))
                    alike = similarities(words[text], [words[t] for t in part], owner[order], at[order], other_at[order]) >= least
                    group[part[alike]] = seed
                    queue += part[alike].tolist()
            place[own] = -1
    return group


def content_key(text: Column) -> Column:
    """The same for equal texts; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def similar_texts(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` its doc_id, the key of its text (node), and one key for all texts of its class (root)."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", content_key(F.col("text")))
    # Equal texts have equal sketches, so they collapse before anything is joined.
    keys = texts.select("node", "text").mapInArrow(sketch, "node binary, size long, sketches array<bigint>").distinct().select("node", "size", F.explode("sketches").alias("key"))
    keys = materialize(keys, "sketches")
    shared = keys.join(keys.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "key")
    central = shared.groupBy("node").agg(F.sum("texts").alias("mates"))
    hubs = shared.join(central, "node").groupBy("key").agg(F.max(F.struct("mates", "node"))["node"].alias("hub"))
    members = materialize(shared.join(hubs, "key").select("hub", "node", "size").distinct(), "hubs")
    blocks = members.groupBy("hub").agg(F.ceil(F.sum("size") / BLOCK_WORDS).cast("int").alias("blocks"))
    # Each text goes to the meetings of its block with every block, its own included.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meetings = members.join(blocks, "hub").select("node", "hub", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "node", "hub", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")
    )

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = read_texts(part.column("text"))
            starts, ends, first = word_spans(texts)
            words = word_hashes(texts, starts, ends)
            packed = [words[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(packed, pa.binary())], names=["node", "words"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first = link_similar([np.frombuffer(w, np.uint64) for w in group["words"]])
        linked = first != np.arange(len(first))
        return pd.DataFrame({"a": group["node"].to_numpy()[linked], "b": group["node"].to_numpy()[first[linked]]})

    # Texts are dealt out by content once, for the join, for dropping equal ones and for the meetings.
    wanted = texts.select("node", "text").repartition("node").join(members.select("node").distinct(), "node").dropDuplicates(["node"])
    links = wanted.mapInArrow(words_of, "node binary, words binary").join(meetings, "node").groupBy("hub", "one", "two").applyInPandas(compare, "a binary, b binary")
    roots = connected_components(links)
    return texts.select("doc_id", "node").join(roots, "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("root"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest id among a document's near-duplicates, for every row of ``docs``.

    Documents are in one class if a chain of texts links them in which neighbours have 80 % of the longer
    one's words in common, in order, and 45 % of their five-word runs. Equal texts always are, so null and empty texts form one class and
    repeated rows stay together. A null id takes part; a class of null ids alone has a null class_id.
    """
    placed = similar_texts(docs).select("doc_id", "root")
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return placed.join(smallest, "root").select("doc_id", "class_id")


def first_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates: one with the smallest id, or without an id if none has one."""
    first = similar_texts(docs).groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("first"))
    kept = first.select(F.struct("first.doc_id", "first.node").alias("copy"))
    # Texts are told apart besides ids: different texts may share one. Rows travel whole, so no column can clash.
    copies = docs.select(F.struct("*").alias("row"), F.struct("doc_id", content_key(F.col("text")).alias("node")).alias("copy"))
    return copies.join(kept, "copy", "left_semi").dropDuplicates(["copy"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
