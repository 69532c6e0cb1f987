"""Text columns as NumPy arrays: documents' bytes, cut into words without one Python object per word.

A word is a run of characters other than ASCII white space. Everything works on one slice of an
Arrow batch at a time, so memory follows the slice size and the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\x0b\x0c\r"
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True


@dataclass
class Texts:
    """Documents' texts end to end: text i is ``data[bounds[i]:bounds[i + 1]]`` in UTF-8; a null text is empty."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()

    def blank(self) -> np.ndarray:
        return _IS_BLANK[self.data]


def read_texts(column: pa.Array) -> Texts:
    """The bytes of a string column; the buffer is shared with Arrow, not copied."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    first = bounds[0]
    data = np.frombuffer(data, np.uint8)[first:bounds[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data, bounds - first)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of about ``size`` bytes of text, at least one row each."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word number of every text (with the total at the end)."""
    blank = texts.blank()
    edge = np.ones(len(blank) + 1, bool)  # a word may begin or end here: next to a blank, or between texts
    edge[1:-1] = blank[1:] != blank[:-1]
    edge[texts.bounds] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    word = ~blank[starts]
    starts, ends = starts[word], ends[word]
    return starts, ends, np.searchsorted(starts, texts.bounds)


# Odd multipliers and random byte values of the word hash, fixed so that every task agrees.
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a multiply-xorshift generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64; kept between calls of similar size."""
    return _powers(int(base), 1 << max(n, 1).bit_length())[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each range, from one running sum over all values.

    Equal ranges have equal hashes wherever they lie; the cost doesn't depend on their length.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    return range_hashes(_BYTE_VALUES[texts.data], starts, ends)


def byte_values(texts: Texts) -> np.ndarray:
    """A fixed random 64-bit value for every byte, for hashing byte ranges."""
    return _BYTE_VALUES[texts.data]
