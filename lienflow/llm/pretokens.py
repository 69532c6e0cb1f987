"""Tokenising once per distinct pre-token.

A pre-token here is a word with the white space before it. The tokenizers this serves split texts
at white space before they merge characters, so a text's ids are its pre-tokens' ids end to end.
Each distinct pre-token of a slice of documents is tokenised once, and each worker remembers the
pre-tokens it met first, which are the frequent ones.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lienflow.llm.arrow_text import Texts

# White space beyond ASCII. A run that mixes both kinds can't be cut, so such texts are tokenised whole.
OTHER_BLANKS = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Pre-tokens a worker remembers between slices (about 250 MB); beyond it, new ones are tokenised once per slice.
REMEMBERED = 1_200_000

# Bytes of text whose pre-tokens are told apart at once.
SLICE = 8 << 20

# Pre-tokens given to the tokenizer at once: what it returns takes about a kilobyte each.
AT_ONCE = 10_000


class PretokenIds:
    """Ids of pre-tokens by a tokenizer file, without begin, end or added special tokens."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}

    def ids(self, pretokens: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each pre-token."""
        new = [p for p in pretokens if p not in self.known]
        found = {}
        for some in (new[i:i + AT_ONCE] for i in range(0, len(new), AT_ONCE)):
            found.update(zip(some, (array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False))))
        out = [self.known.get(p) or found.get(p, b"") for p in pretokens]
        if len(self.known) < REMEMBERED:
            self.known.update(found)
        return out


@lru_cache(maxsize=2)
def pretoken_ids(path: str) -> PretokenIds:
    """The tokenizer of this worker process, loaded once."""
    return PretokenIds(path)


def distinct_pretokens(texts: Texts) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Cut texts into pre-tokens: each one's number in the dictionary of distinct ones, that
    dictionary, and the first pre-token of every text (with the total at the end)."""
    blank = texts.blank()
    start = blank.copy()
    start[1:] &= ~blank[:-1]
    whole = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(texts.bounds), pa.py_buffer(texts.data))
    for i in np.flatnonzero(pc.match_substring_regex(whole, OTHER_BLANKS).to_numpy(zero_copy_only=False)):
        start[texts.bounds[i]:texts.bounds[i + 1]] = False
    start[texts.bounds[texts.bounds < len(blank)]] = True
    cuts = np.flatnonzero(start)
    offsets = np.append(cuts, len(blank))
    pieces = pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(offsets), pa.py_buffer(texts.data))
    encoded = pieces.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary, np.searchsorted(cuts, texts.bounds)
