"""Runs of five words as numbers, told apart by how often they occurred before in the same text."""

from __future__ import annotations

import numpy as np

from lienflow.llm.arrow_text import Texts, mix, range_hashes, word_hashes, word_spans

SHINGLE_WORDS = 5


def labelled_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every text's shingles in order, and the first of every text (with the total at the end)."""
    starts, ends, first = word_spans(texts)
    return labelled_runs(word_hashes(texts, starts, ends), first)


def labelled_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for texts given by the hashes of their words and the first word of every text.

    The second occurrence of a shingle in a text differs from the first, so a text's shingles are
    distinct. A text of one to four words has one shingle of them all; one without words has none.
    """
    counts = np.diff(first)
    per_text = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    owner = np.repeat(np.arange(len(counts)), per_text)
    at = first[:-1][owner] + np.arange(bounds[-1]) - bounds[:-1][owner]
    shingles = range_hashes(words, at, np.minimum(at + SHINGLE_WORDS, first[1:][owner]))
    order = np.lexsort((np.arange(len(at)), shingles, owner))
    same = np.zeros(len(at), bool)
    same[1:] = (shingles[order][1:] == shingles[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    place = np.arange(len(at))
    occurrence = np.empty(len(at), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return mix(shingles + occurrence * np.uint64(0x9E3779B97F4A7C15)), bounds
