"""Near-duplicate classes against all pairs compared by plain Python."""

from __future__ import annotations

import random
import time
from difflib import SequenceMatcher

import numpy as np
import pytest

from lienflow.llm import near_duplicates
from lienflow.llm.components import connected_components
from lienflow.llm.near_duplicates import near_duplicate_classes


def expected_classes(rows):
    """Smallest id per class, comparing every two texts."""
    words, root = [(t or "").split() for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            a, b = words[i], words[j]
            common = sum(m.size for m in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks())
            if (rows[i][1] or "") == (rows[j][1] or "") or a and b and common >= 0.8 * max(len(a), len(b)):
                root[find(i)] = find(j)
    smallest: dict = {}
    for i, (doc, _) in enumerate(rows):
        smallest[find(i)] = min(smallest.get(find(i), doc), doc)
    return {doc: smallest[find(i)] for i, (doc, _) in enumerate(rows)}


@pytest.fixture(scope="module")
def copies():
    """Texts made up for the test: families of edited copies, shuffled ones, short, empty and repeated texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = [None, "", " ", "one two", "one two", "one two three", "same " * 60, "same " * 66]
    for family in range(6):
        base = [word() for _ in range(120)]
        texts.append(" ".join(base[60:] + base[:60]))
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_classes_equal_all_pairs(spark, copies):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in copies], "doc_id long, text string, node string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == expected_classes(copies)


def test_blocks_change_nothing(spark, copies, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", 400)
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == expected_classes(copies)


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f"), (None, "x")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in near_duplicate_classes(docs).collect()) == [(0, 0), (0, 3), (0, 3), (3, 3)]
    assert near_duplicate_classes(docs.where("false")).count() == 0


def test_components_of_chains(spark):
    rng = np.random.default_rng(3)
    order = rng.permutation(300)
    edges = [(int(a), int(b)) for a, b in zip(order[:-1], order[1:]) if order.tolist().index(a) % 50 != 49]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    for k in range(0, 300, 50):
        chain = order[k:k + 50].tolist()
        assert {got.get(n, n) for n in chain} == {min(chain)}


def test_edited_copies_are_found(spark):
    """Copies with words replaced, added and left out, among texts of the same vocabulary."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(800)]
    docs, pairs = [], {0.02: [], 0.05: [], 0.1: []}
    for share, found in pairs.items():
        for _ in range(80):
            text = rng.choices(vocabulary, k=200)
            copy = []
            for word in text:
                edit = rng.random() / share
                copy += [word] if edit >= 1 else rng.choice([[rng.choice(vocabulary)]] * 3 + [[], [word, rng.choice(vocabulary)]])
            found.append((len(docs), len(docs) + 1))
            docs += [" ".join(text), " ".join(copy)]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame([*enumerate(docs)], "doc_id long, text string")).collect()}
    recall = {share: np.mean([classes[b] == a for a, b in found]) for share, found in pairs.items()}
    assert recall[0.02] == 1 and min(recall.values()) >= 0.9, recall
    assert all(classes[i] in (i, i - i % 2) for i in classes)


def test_a_large_group_of_unlike_texts_is_quick():
    """Texts that share one passage: few of their runs are common, so none is aligned."""
    rng = np.random.default_rng(4)
    passage = rng.integers(0, 2**63, 12).astype(np.uint64)
    texts = [np.concatenate([passage, rng.integers(0, 2**63, 300).astype(np.uint64)]) for _ in range(4000)]
    start = time.process_time()
    assert (near_duplicates.link_similar(texts) == np.arange(4000)).all()
    assert time.process_time() - start < 20
