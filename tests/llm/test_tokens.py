"""Token counts and packing against the tokenizer library run on each whole text."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lienflow.llm import pretokens
from lienflow.llm.packing import TIERS, pack_documents, packed_documents
from lienflow.llm.token_counts import count_tokens, document_token_counts

# Texts made up for the test: blank runs of every kind, special strings, accents, long and empty texts.
TEXTS = [
    None, "", " ", "\n\n", "plain words here", "  two  spaces\n\n\nand lines \n end  ", "it's WE'LL don't 12345 $%&",
    "a \n\nb   c", "<|endoftext|> inside <|startoftext|>text<|endoftext|>", "été ÉTÉ ΣΣ",
    "日本語 \U0001f600\U0001f600 mixed", "word " * 9000, "x" * 5000, "plain words here",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i != 4 else None, t, "clash", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, start int")


def tokenizer(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_counts_equal_whole_text_tokenising(odd_docs):
    path, model = tokenizer("word_bpe_49k.json")
    expected = sorted(
        ((i if i != 4 else -1), len((t or "").encode()), n := len(model.encode(t or "", add_special_tokens=False).ids), n > 2048)
        for i, t in enumerate(TEXTS)
    )
    got = sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in count_tokens(odd_docs, path).collect())
    assert got == expected


def test_counts_of_the_table(spark, sf001):
    _, model = tokenizer("word_bpe_49k.json")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: r.n_tokens for r in document_token_counts(spark, sf001).collect()}
    assert got == {i: len(model.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}


def check_packing(pieces, ids_of):
    """Every id lies in exactly one piece, pieces fill sequences without gaps, padding is small."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == ids_of.keys()
    for doc, parts in by_doc.items():
        ids, at = np.array(ids_of[doc], "<u4"), 0
        for p in sorted(parts, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    short = 0
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at <= parts[0].tier and parts[0].tier in TIERS and len({(p.tier, p.step_group) for p in parts}) == 1
        short += at < parts[0].tier
    return short


def test_packing_of_odd_texts(odd_docs):
    path, model = tokenizer("byte_bpe_50k.json")
    ids = {(i if i != 4 else None): [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    docs = odd_docs.repartition(3)
    assert check_packing(pack_documents(docs, path).collect(), ids) <= 3


def test_packing_of_the_table(spark, sf001):
    _, model = tokenizer("byte_bpe_50k.json")
    rows = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    ids = {r.doc_id: [*model.encode(r.text or "", add_special_tokens=False).ids, 1] for r in rows}
    pieces = packed_documents(spark, sf001).collect()
    assert check_packing(pieces, ids) <= spark.read.parquet(f"{sf001}/documents.parquet").rdd.getNumPartitions()
    steps = defaultdict(int)
    for p in pieces:
        steps[p.step_group] += p.length
    assert max(steps.values()) - min(steps.values()) <= 2 * TIERS[-1]


def test_empty_table(spark, odd_docs):
    path, _ = tokenizer("byte_bpe_50k.json")
    none = odd_docs.where("false")
    assert pack_documents(none, path).count() == 0
    assert count_tokens(none, path).count() == 0


def test_new_pretokens_are_tokenised_some_at_a_time(monkeypatch):
    model = pretokens.PretokenIds(tokenizer("byte_bpe_50k.json")[0])
    words = [f" word{i}" for i in range(25)]
    whole, sizes, library = model.ids(words), [], model.tokenizer

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    model.known, model.tokenizer = {}, Watched()
    monkeypatch.setattr(pretokens, "AT_ONCE", 10)
    assert model.ids(words) == whole and sizes == [10, 10, 5]
