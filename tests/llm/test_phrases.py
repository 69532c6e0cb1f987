"""Phrases compared with a plain count of every word sequence."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from lienflow.llm import phrases


def counted_plainly(rows, top):
    words, counts, out = Counter(), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= 30 and len(p) > 2}
    ranked = defaultdict(list)
    for p, a in frequent.items():
        if any(100 * b >= 80 * a and len(q) > len(p) and q[0] == p[0] and any(q[i:i + len(p) - 1] == p[1:] for i in range(1, len(q))) for q, b in frequent.items()):
            continue
        cuts = [(2000000 * a // (counts[p[:k]] + counts[p[:1] + p[k:]]), k) for k in range(2, len(p))]
        score, k = min(cuts)
        ranked[p[0]].append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k]], counts[p[:1] + p[k:]]))
    for lang, found in ranked.items():
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def test_same_as_a_plain_count(spark):
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "new", "york", "city", "hall", "é", "x\x00y", "año", "sea", "shore"]
    fixed = ["new york city hall", "sea shore", "of the of the", "año é"]
    rows = [(None, None), ("en", ""), ("en", " \t.,"), ("und", "the of")]
    for _ in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(vocabulary) for _ in range(rng.randint(1, 30))]
        rows.append((rng.choice(["en", "en", "es", None]), "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ". "]) for p in parts)))
    rows += [("en", "long " * 5000 + "text")] + rows[:50]
    docs = spark.createDataFrame([(i, lang, text, 1) for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, f int").repartition(5)
    want = counted_plainly(rows, 20)
    assert want and sorted(map(tuple, phrases.collocations(docs, top=20).collect())) == want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_sorting_counts_every_prefix():
    rng = np.random.default_rng(1)
    keys = rng.integers(1, 6, (3000, 4)).astype(np.uint64)
    keys[rng.random(3000) < 0.3, 3] = 0
    weights = rng.integers(1, 4, 3000)
    want = Counter()
    for row, weight in zip(keys.tolist(), weights.tolist()):
        for size in (2, 3, 4):
            if row[size - 1]:
                want[tuple(row[:size] + [0] * (4 - size))] += weight
    prefixes, counts = phrases.frequent_prefixes(keys, weights, 40, 2)
    assert dict(zip(map(tuple, prefixes.tolist()), counts.tolist())) == {p: n for p, n in want.items() if n >= 40}
    assert len(prefixes) == len(set(map(tuple, prefixes.tolist())))
