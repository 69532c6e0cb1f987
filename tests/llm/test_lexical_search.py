"""Ranked search compared with scores computed document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lienflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked_plainly(docs, items):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    some = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 100 - 75 + 75 * c.total() * some // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * some + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text)
            )
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:10], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 100])
def test_same_as_scores_by_document(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    words = ["Tax", "tax", "lien", "É", "é", "ab", "abc", "b", "x9", "naïve", "state", "county", "notice", "of"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "  ", "_", "\x00"]) for _ in range(n))

    docs = [(i, text(rng.randint(0, 40))) for i in range(150)] + [(150, None), (151, ""), (None, "tax lien"), (152, "lien " * 20000 + "ab")]
    docs += docs[:5]
    items = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(90, None), (91, "--"), (92, "absent")]
    found = lexical_search.search(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(4),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == ranked_plainly(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a tax lien")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "tax")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
