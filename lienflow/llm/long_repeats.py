"""Removing passages of 20 words and more that stand earlier in the corpus too.

Recompression gives equal passages equal inner symbols: in each round, neighbouring symbols are
joined in pairs by a rule that looks only at the two, and a pair's name is a hash of its parts, the
same in every document. The borders between symbols that remain lie at the same words wherever a
passage stands. What surrounds them marks the windows that are compared, and all but the first
occurrence of a window are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.llm.arrow_text import Texts, mix, range_hashes, word_hashes, word_spans
from lienflow.llm.repeated_windows import Units, places_of, repeated_units, with_repeats

WINDOW = 20
ROUNDS = 2
# Words on either side that decide whether a border remains: 1, 3, 7 after one, two, three rounds.
CONTEXT = 2**ROUNDS - 1


def borders(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words at which a symbol begins after all rounds.

    Symbols have at most 2 ** ROUNDS words, so each window of 20 holds a border with its context.
    """
    symbols, starts = words, np.arange(len(words))
    begins_text = np.zeros(len(words) + 1, bool)
    begins_text[first] = True
    for r in range(ROUNDS):
        left = mix(symbols + np.uint64(r + 1)) & np.uint64(1) == 0
        pairs = np.flatnonzero(left[:-1] & ~left[1:] & ~begins_text[starts[1:]])
        named = symbols.copy()
        named[pairs] = mix(symbols[pairs] * np.uint64(0x9E3779B97F4A7C15) + symbols[pairs + 1])
        symbols, starts = np.delete(named, pairs + 1), np.delete(starts, pairs + 1)
    return starts


def read_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes, and each text's first word."""
    starts, ends, first = word_spans(texts)
    return word_hashes(texts, starts, ends), first


def border_marks(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The surroundings of every border, at the word where they begin."""
    marks = np.full(max(len(words) - 2 * CONTEXT + 1, 0), np.iinfo(np.uint64).max)
    at = borders(words, first) - CONTEXT
    at = at[(at >= 0) & (at < len(marks))]
    marks[at] = range_hashes(words, at, at + 2 * CONTEXT)
    return marks


WORDS = Units(WINDOW, 2 * CONTEXT, read_words, border_marks)


def keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts, _, owner, span in places_of(batches):
        starts, ends, first = word_spans(texts)
        gone = repeated_units(WORDS, first, owner, span)
        removed = np.concatenate([[0], np.cumsum(gone)])[first]
        # Kept words go to their new places, one space apart within a document.
        keep = np.flatnonzero(~gone)
        sizes = ends[keep] - starts[keep] + 1
        upto = np.cumsum(sizes)
        source = np.repeat(starts[keep] - (upto - sizes), sizes) + np.arange(upto[-1] if len(upto) else 0)
        out = np.append(texts.data, np.uint8(32))[source]
        out[upto - 1] = 32
        bounds = np.append(0, upto)[first - removed]
        kept = [out[a:max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(first)), pa.array(np.diff(removed)), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and ``text``: the words that no earlier 20-word passage repeats, one space apart.

    Earlier means in a smaller id, or before in the same document; a null id comes first. All windows
    are judged on the texts as given. Null, empty and short texts lose nothing. Each row of ``docs``
    keeps a row; rows equal in id and text are one document and have equal results.
    """
    return with_repeats(docs, WORDS, keep_first=True).mapInArrow(keep_words, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in earlier ones too, and a digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
