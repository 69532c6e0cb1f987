"""Benchmark items and licence notices planted in texts made up for the test, and what must stay clean."""

from __future__ import annotations

import random
import textwrap
from itertools import combinations

from lienflow.llm.decontamination import MASKS, MASKS_BY_WORDS, contaminated
from lienflow.llm.licenses import TEMPLATES, licence_notices, ordinary_passages, train
from lienflow.llm.secrets import KINDS, find_secrets


def test_planted_items(spark):
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]
    item, short = words(40), words(14)
    changed = [w if i % 8 != 7 else "other" for i, w in enumerate(item)]
    texts = [None, "", " ".join(words(200)), " ".join(words(33) + item + words(20)), " ".join(words(10) + changed).upper() + ".",
             " ".join(words(7) + short + words(7)), " ".join(item[::-1]), " ".join(item[:9] + words(50))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, " ".join(item), "clash"), (3, texts[2], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, ""), (5, "two words")], "item_id long, text string")
    got = sorted((-1 if r.doc_id is None else r.doc_id, sorted((x.item_id, x.at, x.matched) for x in r.leaks)) for r in contaminated(docs, bench).collect())
    assert got == [(-1, [(1, 0, 40)]), (0, []), (1, []), (2, []), (3, []), (3, [(1, 33, 40)]), (4, [(1, 10, 35)]), (5, [(2, 7, 14)]), (6, []), (7, [])]
    assert contaminated(docs.where("false"), bench).count() == 0


def test_short_items_with_changed_words(spark):
    """Items of 1 to 20 words at every offset, with as many words changed as an overlap allows, wherever they stand."""
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]
    items = {n: words(n) for n in range(1, 21)}
    docs, expected = [], set()
    for n, item in items.items():
        for before in range(4):
            for _ in range(6):
                changed = rng.sample(range(n), n // 5)
                expected.add((len(docs), n, before, n - len(changed)))
                docs.append((len(docs), " ".join(words(before) + ["other" if i in changed else w for i, w in enumerate(item)] + words(5))))
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), bench).selectExpr("doc_id", "inline(leaks)")
    assert {tuple(r) for r in found.collect()} == expected


def test_masks_survive_all_allowed_changes():
    """Wherever a fifth of an item's words are changed, one of its masks fits between them."""
    for words in range(1, 21):
        places = [{at + i for i in mask} for n, mask in enumerate(MASKS) if MASKS_BY_WORDS[words - 1] >> n & 1 for at in range(words - mask[-1])]
        assert all(any(p.isdisjoint(changed) for p in places) for changed in combinations(range(words), words // 5))


def test_same_as_comparing_every_place(spark):
    """Short texts over few words, so that items overlap by chance in all ways."""
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 40))) for _ in range(60)]
    items = [" ".join(rng.choices("abcd", k=rng.randint(5, 26))) for _ in range(25)]
    expected = set()
    for d, text in enumerate(texts):
        doc = text.split()
        for i, item in enumerate(map(str.split, items)):
            run = min(len(item), 20)
            for at in range(-len(item) + 1, len(doc)):
                equal = [0 <= at + k < len(doc) and doc[at + k] == w for k, w in enumerate(item)]
                if any(sum(equal[s:s + run]) >= 0.8 * run for s in range(len(item) - run + 1)):
                    expected.add((d, i, at, sum(equal)))
    docs, bench = (spark.createDataFrame([*enumerate(rows)], f"{name} long, text string") for rows, name in ((texts, "doc_id"), (items, "item_id")))
    assert expected and {tuple(r) for r in contaminated(docs, bench).selectExpr("doc_id", "inline(leaks)").collect()} == expected


def test_an_address_does_not_complete_itself(spark):
    # Addresses and keys are made up for the test.
    page, commit = "https://docs.example.org/d/1A2b3C4d5E6f7G8h9I0jKlMnOpQr/edit", "https://git.example.org/c/" + "0a1b2c3d" * 5
    texts = [page, f"see {page} and {page}", commit, f"{page} AKIA{'A1' * 8}"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [KINDS[s.kind] for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found == {0: [], 1: [], 2: ["hex"], 3: ["endpoint", "access"]}


def test_long_parts_complete_their_neighbours(spark):
    # The address and the key are made up for the test.
    address, key = "https://example.org/" + "a/" * 200, "Abcdefgh1234Abcdefgh1234xyz"
    texts = [f"{address} {key}", f"{key} {address}", f"{address}{' ' * 300}{key}", f"{address}{' ' * 301}{key}", key, None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [(KINDS[s.kind], s.end - s.start) for s in r.secrets] for r in find_secrets(docs).collect()}
    parts = [("endpoint", len(address)), ("word", len(key))]
    assert found == {0: parts, 1: parts[::-1], 2: parts, 3: [], 4: [], 5: []}


def test_every_ordinary_passage_is_learnt(spark):
    # Texts made up for the test: 5,000 different passages, one of them twice, and one with a licence word.
    texts = [" ".join(f"w{i} of the" for i in range(k, k + 16)) for k in range(0, 40_000, 16)] + ["w0 of the", "w0 of the", "the license of a driver", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [t.split() for t in texts if t and "license" not in t]
    expected = {tuple(w[i:i + 32]) for w in words for i in range(0, len(w), 32)}
    assert len(expected) > 5000
    assert sum(r.n for r in ordinary_passages(docs).collect()) == len(expected)


def test_passages_are_cut_by_dataframe_functions(spark):
    passages = ordinary_passages(spark.createDataFrame([(1, "It is free of\tcharge, (free of) all; " * 9), (2, None)], "doc_id long, text string"))
    assert [tuple(r) for r in passages.select("pairs", "n").orderBy("n").collect()] == [(["free of", "of charge"], 2)]
    plan = passages._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan


def test_licence_notices(spark, smallest):
    model, least = train(spark.read.parquet(f"{smallest}/documents.parquet"))
    texts = [None, "", "A plain line.\nReleased under the MIT License.\nMore text", "Licensed under the Apache License, Version 2.0.",
             "the license of a driver was lost in the river", "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, place string")
    got = sorted((r.doc_id, r.place, r.licence) for r in licence_notices(docs, model, least).collect())
    assert got == [(2, 1, "mit"), (3, 0, "apache-2.0"), (5, 0, "cc-by-nc")]
    assert licence_notices(docs.where("false"), model, least).count() == 0

    # Texts made up for the test: notices far inside long lines, several close together, and wrapped in comments.
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    notices = [(f, t) for f in TEMPLATES for t in TEMPLATES[f]]
    long = [(f"{words(n)} {t} {words(n)}", {(0, f)}) for f, t in notices for n in (50, 100, 200)]
    wrapped = [("/*\n" + textwrap.fill(t, 40, initial_indent=" * ", subsequent_indent=" * ") + "\n */", {(1, f)}) for f, t in notices]
    both = ("Released under the MIT License.\nLicensed under CC BY 4.0.\nLicensed under CC BY 4.0.", {(0, "mit"), (1, "cc-by"), (2, "cc-by")})
    usual = [
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", {(0, "mpl-2.0")}),
        ("# SPDX-License-Identifier: GPL-2.0-only\nimport os", {(0, "gpl")}),
        ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n   this software without specific prior written permission.", {(0, "bsd")}),
        ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation", {(0, "lgpl")}),
    ]
    cases = [*long, *wrapped, *usual, both]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {(r.doc_id, r.place, r.licence) for r in licence_notices(docs, model, least).collect()}
    assert sorted(got ^ {(i, *notice) for i, (_, some) in enumerate(cases) for notice in some}) == []
