"""Removing strings of 200 bytes and more that occur more than once in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.llm.arrow_text import Texts, byte_values, range_hashes
from lienflow.llm.repeated_windows import Units, places_of, repeated_units, with_repeats

WINDOW = 200
GRAM = 64


def read_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A value per byte, and each text's first byte."""
    return byte_values(texts), texts.bounds


def byte_grams(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of every 64 bytes."""
    at = np.arange(max(len(values) - GRAM + 1, 0))
    return range_hashes(values, at, at + GRAM)


BYTES = Units(WINDOW, GRAM, read_bytes, byte_grams)


def keep_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts, _, owner, span in places_of(batches):
        gone = repeated_units(BYTES, texts.bounds, owner, span)
        removed = np.concatenate([[0], np.cumsum(gone)])[texts.bounds]
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
        begins[heads] = gone[heads]
        spans = np.concatenate([[0], np.cumsum(begins)])[texts.bounds]
        rest, bounds = texts.data[~gone], texts.bounds - removed
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(rest)]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(np.diff(x)) for x in (texts.bounds, removed, spans)), kept],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "rest"],
        )


def remove_repeated_strings(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``rest``: a text's bytes outside repeated 200-byte strings.

    All copies go, or all but the first with ``keep_first`` (in the smallest id, and there the
    earliest). Matches lie within documents and may overlap; they are judged on the texts as given.
    ``rest`` is binary, as a cut may fall within a character. Null, empty and short texts lose nothing.
    Each row of ``docs`` keeps a row; rows equal in id and text are one document with equal results.
    """
    return with_repeats(docs, BYTES, keep_first).mapInArrow(keep_bytes, "doc_id long, n_bytes long, n_removed long, n_spans long, rest binary")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document lie in strings that occur elsewhere, and a digest of the rest."""
    kept = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
