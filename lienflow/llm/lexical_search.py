"""Ranked search without an index: one automaton of all query terms reads every document.

A term is a run of ASCII letters and digits and of characters beyond ASCII; only A-Z count as lower
case. Texts are turned into terms between single guards, and the automaton holds each query term with
its guards, so it finds whole terms only. Its output gives each term's occurrences per document; terms
map to the items that hold them.

The documents are read twice: once for the corpus counts behind the weights, once for the scores. Only
counts of query terms and each task's best documents leave a task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienflow.llm.arrow_text import Texts, read_texts, slices

BEST = 10
# Bytes of item texts searched at once: they and their automaton are held by every task. More items
# are searched block by block, each block reading the documents again.
BLOCK_BYTES = 16 << 20
# Scores held at once in a task.
SCORES = 4_000_000

_TERM = np.ones(256, bool)
_TERM[:128] = [chr(c).isalnum() for c in range(128)]
_GUARDED = np.where(_TERM, np.arange(256), ord(" ")).astype(np.uint8)
_GUARDED[ord("A"):ord("Z") + 1] += 32


def terms_of(text: str | None) -> list[str]:
    """The terms of a text, each as its UTF-8 bytes read as Latin-1, as the automaton holds them."""
    return _GUARDED[np.frombuffer((text or "").encode(), np.uint8)].tobytes().decode("latin-1").split()


@dataclass
class Items:
    """A block of items: their distinct terms, and for each term the items that hold it, once per occurrence."""

    ids: list
    terms: list[str]
    items: np.ndarray
    bounds: np.ndarray

    @classmethod
    def read(cls, rows: list) -> Items:
        texts: dict = {}
        for item, text in rows:
            texts.setdefault(item, set()).add(text or "")
        ids, numbers = list(texts), {}
        pairs = [(numbers.setdefault(term, len(numbers)), i) for i, item in enumerate(ids) for text in sorted(texts[item]) for term in terms_of(text)]
        found = np.array(pairs, np.int64).reshape(-1, 2)
        found = found[np.argsort(found[:, 0], kind="stable")]
        return cls(ids, list(numbers), found[:, 1], np.searchsorted(found[:, 0], np.arange(len(numbers) + 1)))


def occurrences(texts: Texts, terms: list[str], automaton: ahocorasick.Automaton) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The query terms of each text and how often each occurs there."""
    guarded = _GUARDED[texts.data].tobytes().decode("latin-1")
    for start, end in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
        found = Counter(map(itemgetter(1), automaton.iter(f" {guarded[start:end]} "))) if terms else {}
        yield np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))


def term_counts(texts: Texts) -> np.ndarray:
    """The number of terms of each text."""
    inside = _TERM[texts.data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    start[first] = inside[first]
    return np.diff(np.concatenate([[0], np.cumsum(start)])[texts.bounds])


def automaton_of(terms: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    return automaton


def corpus_counts(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and the documents that hold each query term."""
    terms = items.terms

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, held = automaton_of(terms), np.zeros(len(terms) + 2, np.int64)
        for part in slices(batches):
            texts = read_texts(part.column("text"))
            sizes = term_counts(texts)
            held[-2:] += [np.count_nonzero(sizes), sizes.sum()]
            for found, _ in occurrences(texts, terms, automaton):
                held[found] += 1
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "n"])

    held = np.zeros(len(terms) + 2, np.int64)
    # One row for each query term of the block reaches the driver.
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        held[row["term"]] = row["n"]
    return int(held[-2]), int(held[-1]), held[:-2]


def best_rows(item: np.ndarray, score: np.ndarray, doc: np.ndarray, best: int) -> np.ndarray:
    """Places of each item's ``best`` highest scores, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    first = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - first < best]


def search_block(docs: DataFrame, items: Items, best: int) -> DataFrame:
    """Each task's best documents for every item of a block: item (its number), doc_id, score."""
    documents, total, held = corpus_counts(docs, items)
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    terms, owners, bounds, names = items.terms, items.items, items.bounds, len(items.ids)
    last = np.iinfo(np.int64).max  # stands for a missing id

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of(terms)
        kept = [np.zeros(0, np.int64)] * 3  # item, score, document
        for part in slices(batches):
            texts, ids = read_texts(part.column("text")), part.column("doc_id").fill_null(last).to_numpy()
            lengths = 25 + 75 * term_counts(texts) * documents // max(total, 1)
            rows, step = list(zip(ids.tolist(), lengths.tolist(), occurrences(texts, terms, automaton))), max(SCORES // max(names, 1), 1)
            for at in range(0, len(rows), step):
                block = rows[at:at + step]
                scores = np.zeros((len(block), names), np.int64)
                for line, (_, length, (found, tf)) in zip(scores, block):
                    sizes = bounds[found + 1] - bounds[found]
                    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    np.add.at(line, owners[np.repeat(bounds[found], sizes) + within], np.repeat(weights[found] * (1_000_000_000 * tf // (1000 * tf + 8 * length)), sizes))
                doc, item = np.nonzero(scores)
                new = [item, scores[doc, item], np.array([r[0] for r in block], np.int64)[doc]]
                kept = [np.concatenate(pair) for pair in zip(kept, new)]
                place = best_rows(*kept, best)
                kept = [column[place] for column in kept]
        item, points, doc = kept
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc, mask=doc == last), pa.array(points)], names=["item", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every item: item_id, rank, doc_id, score.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Rare terms
    weigh more, repeats of a term in a document count ever less, and long documents score less. Only
    documents that share a term with the item are returned. Null and empty texts have no terms. A
    repeated row of ``docs`` is ranked as a document of its own, a null doc_id after others of equal
    score. Different texts of one item_id, null included, are searched together, and repeated ones once.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    found = []
    for number in range(blocks):
        block = Items.read(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect())
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item long, item_id {kind.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = search_block(docs, block, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        found.append(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
