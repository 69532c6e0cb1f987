"""Phrases of two to four words that stand together more often than their parts suggest.

Word positions point at the suffix that starts there. Suffixes are dealt out by their leading words
and sorted by multikey three-way quicksort to the greatest phrase length: the weight of an equal
partition is the count of the words it shares, and partitions below the least count are abandoned.

Three passes read the texts: one counts words, one pairs of frequent words, and one longer phrases
made of frequent pairs. Each task adds up equal suffixes before they are dealt out, and longer phrases
are dealt out by three words, so a common word or pair doesn't gather in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienflow.llm.arrow_text import mix, range_hashes, read_texts, slices
from lienflow.session import materialize

LONGEST = 4
LEAST_COUNT = 30
# A phrase is dropped for a longer one that has at least this share (in percent) of its occurrences.
COVERED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"

# Suffixes sorted in one task, and those added up in a task before they are dealt out.
TASK_SUFFIXES = 2_000_000
BATCH_ROWS = 100_000
# Most bits of the filters that tell tasks which words and pairs are frequent (32 MB). With more
# frequent ones than that, more rare suffixes are dealt out and abandoned later; counts stay exact.
FILTER_BITS = 2**28

_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Words:
    """The words of a slice of documents: their bytes, languages and 64-bit ids."""

    def __init__(self, part: pa.RecordBatch, seed: int) -> None:
        texts = read_texts(part.column("text"))
        self.data = _LOWER[texts.data]
        kind = _KIND[self.data]
        edge = np.ones(len(kind) + 1, bool)  # a word may begin or end here
        edge[1:-1] = (kind[1:] == _WORD) != (kind[:-1] == _WORD)
        edge[texts.bounds] = True
        cuts = np.flatnonzero(edge)
        starts, ends = cuts[:-1], cuts[1:]
        word = kind[starts] == _WORD if len(starts) else np.zeros(0, bool)
        self.starts, self.ends = starts[word], ends[word]
        owner = np.searchsorted(texts.bounds, self.starts, "right") - 1
        languages = pc.fill_null(part.column("lang").cast(pa.string()), UNKNOWN_LANGUAGE).dictionary_encode()
        self.names, self.language = languages.dictionary, languages.indices.to_numpy()[owner]
        salts = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in self.names.to_pylist()], np.uint64)
        values = np.random.default_rng(seed).integers(0, 2**64, 256, np.uint64)[self.data]
        hashes = range_hashes(values, self.starts, self.ends)
        self.ids = np.maximum(mix(hashes + salts[self.language]), np.uint64(1))  # 0 stands for no word
        breaks = np.concatenate([[0], np.cumsum(kind == _BREAK)])
        self.followed = np.zeros(len(self.ids), bool)  # the next word stands in the same piece of text
        self.followed[:-1] = (owner[1:] == owner[:-1]) & (breaks[self.starts[1:]] == breaks[self.ends[:-1]])

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The words at these positions as strings."""
        sizes = self.ends[at] - self.starts[at]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        inside = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(self.data[np.repeat(self.starts[at], sizes) + inside]))


def added_up(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``keys`` (rows, words) for equal ones and their summed weight."""
    order = np.argsort(mixed(keys), kind="stable")
    keys, weights = keys[order], weights[order]
    # Rows are compared in full, so different ones never merge, whatever their hashes.
    first = np.append(True, (keys[1:] != keys[:-1]).any(axis=1)) if len(keys) else np.zeros(0, bool)
    return keys[first], np.add.reduceat(weights, np.flatnonzero(first)) if len(keys) else weights


def mixed(keys: np.ndarray) -> np.ndarray:
    out = keys[:, 0]
    for column in keys.T[1:]:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out


def frequent_prefixes(keys: np.ndarray, weights: np.ndarray, least: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The word sequences that begin suffixes of at least this summed weight, and that weight.

    Multikey three-way quicksort with all open partitions in step: each is split around the word of its
    middle suffix into smaller, equal and greater ones, and equal ones go on with their next word. A
    partition that weighs too little is abandoned, and so is one whose suffixes have ended (word 0).
    """
    suffixes, longest = keys.shape
    rows, bounds, depth = np.arange(suffixes), np.array([0, suffixes]), np.zeros(1, np.int64)
    found, counts = [np.zeros((0, longest), np.uint64)], [np.zeros(0, np.int64)]
    while len(rows):
        sizes = np.diff(bounds)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        words = keys[rows, depth[owner]]
        pivots = words[bounds[:-1] + sizes // 2]
        side = owner * 3 + (words >= pivots[owner]) + (words > pivots[owner])
        weight = np.bincount(side, weights[rows], 3 * len(sizes)).astype(np.int64)
        equal = np.arange(len(weight)) % 3 == 1
        open_ = (weight >= least) & ~(equal & (np.repeat(pivots, 3) == 0))
        order = np.argsort(side, kind="stable")
        rows, sizes = rows[order], np.bincount(side, minlength=len(weight))
        starts = np.cumsum(sizes) - sizes
        deeper = np.repeat(depth, 3) + equal
        done = open_ & equal & (deeper >= shortest)
        prefix = keys[rows[starts[done]]]
        prefix[np.arange(longest) >= deeper[done][:, None]] = 0
        found.append(prefix)
        counts.append(weight[done])
        open_ &= deeper < longest
        rows, depth = rows[np.repeat(open_, sizes)], deeper[open_]
        bounds = np.concatenate([[0], np.cumsum(sizes[open_])])
    return np.concatenate(found), np.concatenate(counts)


class Filter:
    """A set of 64-bit values in a bit map of bounded size: it never denies a member."""

    def __init__(self, values: DataFrame, column: str) -> None:
        size = min(FILTER_BITS, max(2**15, 1 << (16 * values.count()).bit_length()))
        slot = F.pmod(F.col(column), F.lit(size)) + 1  # bit maps are numbered from 1
        maps = values.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        self.size, self.bits = size, np.zeros(size // 8, np.uint8)
        for row in maps.toLocalIterator():
            at = (row["bucket"] - 1) * 4096
            self.bits[at:at + 4096] = np.frombuffer(row["bits"], np.uint8)

    def holds(self, values: np.ndarray) -> np.ndarray:
        slot = values & np.uint64(self.size - 1)
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _batches(keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows in batches small enough that handing them to Spark takes little memory."""
    names = [*(f"w{i + 1}" for i in range(keys.shape[1])), "f"]
    for at in range(0, len(keys), BATCH_ROWS):
        columns = [pa.array(np.ascontiguousarray(k).view(np.int64)) for k in keys[at:at + BATCH_ROWS].T]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts[at:at + BATCH_ROWS])], names=names)


def _schema(words: int) -> str:
    return ", ".join(f"w{i + 1} long" for i in range(words)) + ", f long"


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """id, lang, word and count of every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for part in slices(batches):
            words = Words(part, seed)
            ids, at, n = np.unique(words.ids, return_index=True, return_counts=True)
            held.append(pa.table({
                "w1": ids.view(np.int64), "lang": words.names.take(pa.array(words.language[at])), "word": words.spelled(at).cast(pa.string()), "f": n,
            }))
            if sum(map(len, held)) > TASK_SUFFIXES:
                yield from total(held)
                held = []
        yield from total(held)

    def total(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        if held:
            summed = pa.concat_tables(held).group_by(["w1", "lang", "word"]).aggregate([("f", "sum")])
            yield from summed.select(["w1", "lang", "word", "f_sum"]).rename_columns(["w1", "lang", "word", "f"]).to_batches(max_chunksize=BATCH_ROWS)

    found = docs.mapInArrow(count, "w1 long, lang string, word string, f long")
    return found.groupBy("w1", "lang", "word").agg(F.sum("f").alias("f"))


def count_suffixes(docs: DataFrame, longest: int, route: int, partitions: int, suffixes_of: Callable[[Words], np.ndarray]) -> DataFrame:
    """Phrases of ``route`` to ``longest`` words that are frequent, as ids w1, w2, ... (0: no word) and count f."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for part in slices(batches):
            keys = suffixes_of(part)
            held.append(added_up(keys, np.ones(len(keys), np.int64)))
            if sum(len(k) for k, _ in held) > TASK_SUFFIXES:
                yield from _batches(*total(held))
                held = []
        if held:
            yield from _batches(*total(held))

    def total(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        return added_up(np.concatenate([k for k, _ in held]), np.concatenate([w for _, w in held]))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([(name, pa.int64()) for name in names]))
        keys = np.stack([table.column(n).to_numpy().view(np.uint64) for n in names[:-1]], axis=1)
        counts = table.column("f").to_numpy()
        del table
        yield from _batches(*frequent_prefixes(keys, counts, LEAST_COUNT, route))

    names = [*(f"w{i + 1}" for i in range(longest)), "f"]
    dealt = docs.mapInArrow(collect, _schema(longest)).repartition(partitions, *names[:route])
    return dealt.mapInArrow(sort, _schema(longest))


def phrase_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every word (w1, lang, word, f), and every frequent phrase as the array ``p`` of its word ids with its count f."""
    docs = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    seed = 0
    while True:
        words = materialize(count_words(docs, seed), "phrases")
        total, distinct = words.agg(F.coalesce(F.sum("f"), F.lit(0)), F.count(F.lit(1)) - F.count_distinct("w1")).first()
        if not distinct:
            break
        seed += 1  # two words share an id: number them anew
    frequent = words.where(F.col("f") >= LEAST_COUNT)
    known = Filter(frequent, "w1")
    partitions = max(total // TASK_SUFFIXES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def pairs(part: pa.RecordBatch) -> np.ndarray:
        words = Words(part, seed)
        common = known.holds(words.ids)
        at = np.flatnonzero(words.followed[:-1] & common[:-1] & common[1:])
        return np.stack([words.ids[at], words.ids[at + 1]], axis=1)

    two = materialize(count_suffixes(docs, 2, 2, partitions, pairs), "phrases")
    linked = Filter(two.select(F.col("w1").bitwiseXOR(F.shiftleft("w2", 1)).alias("pair")), "pair")

    def longer(part: pa.RecordBatch) -> np.ndarray:
        words = Words(part, seed)
        ids = np.concatenate([words.ids, np.zeros(LONGEST, np.uint64)])
        link = np.zeros(len(ids), bool)
        link[:len(words.ids)] = words.followed
        link[:-1] &= linked.holds(ids[:-1] ^ (ids[1:] << np.uint64(1)))
        at = np.flatnonzero(link[:-1] & link[1:])
        fourth = np.where(link[at + 2], ids[np.minimum(at + 3, len(ids) - 1)], np.uint64(0))
        return np.stack([ids[at], ids[at + 1], ids[at + 2], fourth], axis=1)

    more = count_suffixes(docs, LONGEST, 3, partitions, longer)
    numbered = [
        frequent.select(F.array("w1").alias("p"), "f"), two.select(F.array("w1", "w2").alias("p"), "f"),
        more.select(F.filter(F.array("w1", "w2", "w3", "w4"), lambda w: w != 0).alias("p"), "f"),
    ]
    return words, materialize(numbered[0].union(numbered[1]).union(numbered[2]), "phrases")


def collocations(docs: DataFrame, top: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they stand together than their parts.

    Returns lang, rank, phrase, its count a, the counts l and r of its two parts at the weakest cut, the
    language's words n, and score = floor(2000000 * a / (l + r)) of that cut. A phrase that a longer one
    nearly always contains is left out. Texts are cut at punctuation and line ends, and A-Z count as a-z.
    A null text has no words, and a null language counts as ``und``. Repeated rows count each time; other
    columns, ids included, are not read. An empty table gives no rows.
    """
    words, phrases = phrase_counts(docs)
    several = phrases.where(F.size("p") > 1)
    cut = several.select("p", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("p") - 1)).alias("k"))
    cut = cut.select("p", "a", "k", F.slice("p", F.lit(1), F.col("k")).alias("left"), F.slice("p", F.col("k") + 1, F.size("p")).alias("right"))
    cut = cut.join(phrases.select(F.col("p").alias("left"), F.col("f").alias("l")), "left")
    cut = cut.join(phrases.select(F.col("p").alias("right"), F.col("f").alias("r")), "right")
    # Decimals, because the product may pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")
    weakest = cut.groupBy("p", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = [(start, size) for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)]
    inner = F.filter(F.array(*(F.when(F.size("p") >= start + size - 1, F.slice("p", start, size)) for start, size in spans)), lambda q: q.isNotNull() & (F.size(q) < F.size("p")))
    covered = several.where(F.size("p") > 2).select(F.explode(inner).alias("p"), "f").groupBy("p").agg(F.max("f").alias("longer"))
    kept = weakest.join(covered, "p", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * COVERED_PERCENT, F.lit(True)))

    spelled = kept.select("p", F.posexplode("p").alias("place", "w1")).join(words.where(F.col("f") >= LEAST_COUNT).select("w1", "lang", "word"), "w1")
    spelled = spelled.groupBy("p", "lang").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.join(spelled, "p").select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(words.groupBy("lang").agg(F.sum("f").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
