"""Packing documents into training sequences of several lengths, with hardly any padding.

Documents are routed by length to tiers of context sizes. The longest tier's full windows are cut
from long documents; what remains of them, and shorter documents, open a window of the smallest
tier that holds them. Gaps of long windows are filled from shorter tiers, and sequences are dealt
to step groups of nearly equal size and mix of lengths.

Each task packs the documents it reads, block by block: nothing is shuffled, memory is bounded by
a block and the longest document, and a lost task is packed again to the same sequences.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from lienflow.llm.arrow_text import read_texts, slices
from lienflow.llm.pretokens import SLICE, distinct_pretokens, pretoken_ids

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 32 * 2048
BLOCK_TOKENS = 1 << 21  # packed at a time: 8 MB of ids
END_OF_TEXT = 1

SCHEMA = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "tier int, step_group long")


class Piece(NamedTuple):
    """Part of a document: its ids, where they start in it, and its whole length."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:n]), self._replace(start=self.start + n, ids=self.ids[n:])


def pack_block(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full sequences as (tier, pieces), and the pieces left over, shorter in total than the longest tier."""
    longest, full, pools = tiers[-1], [], {t: deque() for t in tiers}

    def route(piece: Piece) -> None:
        if len(piece.ids):
            pools[next(t for t in tiers if len(piece.ids) <= t)].append(piece)

    for piece in pieces:
        while len(piece.ids) > longest:
            window, piece = piece.cut(longest)
            full.append((longest, [window]))
        route(piece)

    for place, tier in reversed(list(enumerate(tiers))):
        while pools[tier]:
            window = [pools[tier].popleft()]
            gap = tier - len(window[0].ids)
            while gap:
                shorter = [t for t in reversed(tiers[:place]) if pools[t]]
                # The longest shorter document that fits whole, else a part of the shortest at hand.
                source = next((t for t in shorter if len(pools[t][0].ids) <= gap), shorter[-1] if shorter else tier)
                if not pools[source]:
                    break
                filler, rest = pools[source].popleft().cut(gap)
                window.append(filler)
                gap -= len(filler.ids)
                route(rest)
            if gap:  # every other document is placed
                return full, window
            full.append((tier, window))
    return full, []


def step_groups(lengths: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group for each sequence, so that groups hold nearly equal tokens: longest first, to the lightest group."""
    groups = [(0, g) for g in range(max(1, round(sum(lengths) / step_tokens)))]
    out = [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        tokens, group = groups[0]
        out[i] = group
        heapq.heapreplace(groups, (tokens + lengths[i], group))
    return out


def pack_documents(docs: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Where every part of every document's token ids lies in the training sequences.

    A document's ids are the tokenizer's, without special tokens, then the end-of-text id 1, so a
    null or empty text still gives one piece. Each row of ``docs`` is packed, repeated ones too, and
    a null id stays null. ``start`` is the number of the document's ids before the piece, ``offset``
    its place in the sequence, ``tier`` the sequence's context size, ``step_group`` the training step
    it belongs to. Only the last sequence of each task can be shorter than its tier.
    """

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        model = pretoken_ids(tokenizer)
        for part in slices(batches, size=SLICE):
            number, distinct, first = distinct_pretokens(read_texts(part.column("text")))
            known = model.ids(distinct.to_pylist())
            lengths = np.array([len(x) // 4 for x in known], np.int64)
            begins = np.cumsum(lengths) - lengths
            flat, sizes = np.frombuffer(b"".join(known), "<u4"), lengths[number]
            ends = np.cumsum(sizes)
            ids = flat[np.repeat(begins[number] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
            bounds = np.append(0, ends)[first]
            for doc, a, b in zip(part.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                yield Piece(doc, 0, np.append(ids[a:b], np.uint32(END_OF_TEXT)), b - a + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        sequences, steps = 0, 0

        def rows(full: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            nonlocal sequences, steps
            groups, out = step_groups([sum(len(p.ids) for p in s) for _, s in full], step_tokens), []
            for (tier, pieces), group in zip(full, groups):
                offset = 0
                for p in pieces:
                    out.append((p.doc, p.start, len(p.ids), zlib.crc32(p.ids), p.doc_tokens, task + sequences, offset, tier, task + steps + group))
                    offset += len(p.ids)
                sequences += 1
            steps += max(groups, default=-1) + 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        waiting, tokens = [], 0
        for piece in tokenised(batches):
            waiting.append(piece)
            tokens += len(piece.ids)
            if tokens >= BLOCK_TOKENS:
                full, waiting = pack_block(waiting, tiers)
                tokens = sum(len(p.ids) for p in waiting)
                yield rows(full)
        full, last = pack_block(waiting, tiers)
        if last:
            size = sum(len(p.ids) for p in last)
            full.append((next(t for t in tiers if size <= t), last))
        if full:
            yield rows(full)

    kind = docs.schema["doc_id"].dataType
    names = ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))]
    types = [to_arrow_type(kind), *[pa.int64()] * 6, pa.int32(), pa.int64()]
    return docs.select("doc_id", "text").mapInArrow(pack, f"doc_id {kind.simpleString()}, {SCHEMA}")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
