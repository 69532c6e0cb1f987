"""Removal of repeated passages against plain Python over every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from lienflow.llm.long_repeats import documents_without_repeats, remove_repeated_passages
from lienflow.llm.repeated_bytes import documents_without_repeated_strings, remove_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(rows):
    """(words, removed, kept text) per id, by the words of every 20-word window in order."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.fixture(scope="module")
def passages():
    """Texts made up for the test: shared passages of 15 to 60 words at random places, runs of one word, odd blanks."""
    rng = random.Random(11)
    words = lambda n: [rng.choice("αβ") + "".join(rng.choices("abcd", k=3)) for _ in range(n)]
    shared = [words(n) for n in (15, 19, 20, 21, 25, 40, 60)]
    texts = [None, "", " \n", "same " * 19, "same " * 20, "same " * 45, "a b " * 30]
    for _ in range(80):
        parts = [words(rng.randrange(0, 30)) for _ in range(4)]
        parts[1:1] = [rng.choice(shared)]
        parts[3:3] = [rng.choice(shared)[rng.randrange(3):]]
        texts.append(rng.choice(" \n\t").join(w for p in parts for w in p))
    return list(enumerate(texts + texts[20:24]))


def test_passages(spark, passages):
    docs = spark.createDataFrame([(i, t, 1) for i, t in passages], "doc_id long, text string, version int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()}
    assert got == without_repeats(passages)


def test_passages_of_the_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = {r.doc_id: tuple(r[1:]) for r in documents_without_repeats(spark, sf001).collect()}
    assert got == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (n, gone, text) in without_repeats(rows).items()}


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (1, "x " + text), (2, None)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect())
    assert got == [(0, 30, 0), (1, 30, 30), (1, 30, 30), (1, 31, 30), (2, 0, 0)]
    assert remove_repeated_passages(docs.where("false")).count() == 0


def without_strings(rows, keep_first=False):
    """(bytes, removed, spans, rest) per id, by every 200-byte string of every text."""
    texts = {doc: (text or "").encode() for doc, text in rows}
    counts = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            string = text[i:i + 200]
            if counts[string] > 1 and not (keep_first and string not in seen):
                gone[i:i + 200] = b"\1" * 200
            seen.add(string)
        out[doc] = (len(text), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize("keep_first", [False, True])
def test_strings(spark, passages, keep_first):
    docs = spark.createDataFrame([(i, t, 1) for i, t in passages], "doc_id long, text string, n int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.rest)) for r in remove_repeated_strings(docs, keep_first).collect()}
    assert got == without_strings(passages, keep_first)


def test_strings_of_the_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = {r.doc_id: tuple(r[1:]) for r in documents_without_repeated_strings(spark, sf001).collect()}
    assert got == {i: (*x[:3], hashlib.sha256(x[3]).hexdigest()) for i, x in without_strings(rows).items()}


def test_strings_of_an_empty_table(spark):
    docs = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert sorted(r.n_bytes for r in remove_repeated_strings(docs).collect()) == [0, 0]
    assert remove_repeated_strings(docs.where("false")).count() == 0
