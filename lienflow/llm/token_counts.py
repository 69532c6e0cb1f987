"""Token counts per document, for budgets and length limits, without keeping any token ids.

Pieces are counted once per distinct pre-token of a slice of documents, joined to the documents'
pre-tokens and summed per document. All of it happens where the documents are read: no row is
shuffled, so a frequent word or source can't make a hot partition.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lienflow.llm.arrow_text import read_texts, slices
from lienflow.llm.pretokens import SLICE, distinct_pretokens, pretoken_ids

TOKEN_LIMIT = 2048


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every text, one row per row of ``docs``.

    A null or empty text has no bytes and no tokens. Repeated rows stay repeated, a null id stays
    null, and other columns of ``docs`` are left out. ``tokenizer`` is the path of a tokenizer file
    on every executor; special strings inside texts count as that tokenizer treats them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pretoken_ids(tokenizer)
        for part in slices(batches, size=SLICE):
            texts = read_texts(part.column("text"))
            number, distinct, first = distinct_pretokens(texts)
            pieces = np.array([len(x) // 4 for x in model.ids(distinct.to_pylist())], np.int64)
            total = np.zeros(len(number) + 1, np.int64)
            np.cumsum(pieces[number], out=total[1:])
            tokens = total[first[1:]] - total[first[:-1]]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(texts.bounds)), pa.array(tokens), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
