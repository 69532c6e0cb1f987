"""Licence notices in documents: passages that hold most of a licence text, judged by a trained classifier.

Texts are read in overlapping windows of words, across line breaks, so a notice is found in a long
line as well as wrapped over several. Where a window holds most of a licence's text, those words alone
are judged by a logistic regression, which tells licence families from each other and from ordinary text.

The regression sees the word pairs that licence texts are made of. Most ordinary passages hold few of
them, so those with the same pairs become one weighted row, and the model learns from every passage of
the documents. How sure it must be is set on every passage too, each judged by a model that hasn't seen it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienflow.llm.columns import let, split_words

# A tag of two words in source files: this one, then the licence's short name.
TAG = "SPDX-License-Identifier:"
# Opening sentences, telling clauses and usual one-line notices of common licences, of at most 25 words.
TEMPLATES = {
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability",
        f"{TAG} MIT",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        f"{TAG} Apache-2.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
        "The licenses for most software are designed to take away your freedom to share and change it.",
        f"{TAG} GPL-2.0-only",
        f"{TAG} GPL-2.0-or-later",
        f"{TAG} GPL-3.0-only",
        f"{TAG} GPL-3.0-or-later",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        f"{TAG} LGPL-2.1-or-later",
        f"{TAG} LGPL-3.0-or-later",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        f"{TAG} MPL-2.0",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        f"{TAG} ISC",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from",
        f"{TAG} BSD-2-Clause",
        f"{TAG} BSD-3-Clause",
    ),
}
FAMILIES = [*TEMPLATES]
UNKNOWN = len(FAMILIES)

# Windows begin every STEP words. The longest licence text, with a quarter more words in between, fits in a step.
STEP = 32
WINDOW = 2 * STEP
# Share of ordinary passages that may look like a licence.
FALSE_ALARMS = 0.001
CONFIRMED_SHARE = 0.7
# Rows of training data in a task.
TASK_ROWS = 50_000
# Passages with fewer telling word pairs hold no licence text but a tag.
LEAST_PAIRS = 2
MARKS = ".,;:!?\"'()[]{}<>*#/|%-"
# Passages with a word that holds one of these may be licence notices, and don't count as ordinary.
LEGAL = ("licens", "licenc", "apache", "copyright")


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation or comment marks around them."""
    return F.array_remove(F.transform(split_words(F.lower(text)), lambda w: F.btrim(w, F.lit(MARKS))), "")


def pairs(words: Column) -> Column:
    """Neighbouring words, joined by a blank."""
    return let(words, lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))


def known_pairs(words: Column, known: list[str]) -> Column:
    """The different pairs of neighbours that are ``known``, looked up in a constant set, which is faster than intersecting arrays."""
    return F.array_distinct(F.filter(pairs(words), lambda p: p.isin(known)))


def grams(words: Column) -> Column:
    """Words and pairs of neighbours."""
    return let(words, lambda w: F.concat(w, pairs(w)))


def telling_pairs(words: list[str]) -> list[str]:
    """The longest word pairs of a licence text: so many that a passage with most of the text holds ``LEAST_PAIRS`` of them."""
    paired = {" ".join(p) for p in zip(words, words[1:])}
    missing = int((1 - CONFIRMED_SHARE) * len({*words, *paired}) + 1e-9)
    return sorted(paired, key=lambda p: (-len(p), p))[:missing + LEAST_PAIRS]


def template_words(text: str) -> list[str]:
    """The words of a licence text as :func:`plain_words` gives them."""
    return [w.strip(MARKS) for w in text.lower().split()]


LICENCE_PAIRS = sorted({p for f in FAMILIES for t in TEMPLATES[f] for p in zip(template_words(t), template_words(t)[1:])})


def scored(model: LogisticRegressionModel, passages: DataFrame) -> DataFrame:
    """``passages`` with ``chances``, the probability of each licence family and of ordinary text."""
    return model.transform(featurised(passages)).withColumn("chances", vector_to_array("probability")).drop("features", "rawPrediction", "probability", "prediction")


def featurised(passages: DataFrame) -> DataFrame:
    """``passages`` with the sparse vector of the licence texts' word pairs among their ``pairs``."""
    known = CountVectorizerModel.from_vocabulary([" ".join(p) for p in LICENCE_PAIRS], inputCol="pairs", outputCol="features")
    return known.setBinary(True).transform(passages)


def unbroken(text: Column) -> Column:
    """The text, empty if null, with words broken at their hyphen put together on the line where they begin."""
    text = F.coalesce(text, F.lit(""))
    return F.when(text.contains("-\n"), F.regexp_replace(text, r"(?<=\p{L}-)(\n[ \t*#/]*)(\p{L}\S*)", "$2$1")).otherwise(text)


def windows_of(docs: DataFrame) -> DataFrame:
    """Overlapping windows of every text: row, doc_id, start (in words), words, and the line of each word."""

    def cut(words: Column) -> Column:
        starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - STEP - 1, F.lit(0)), F.lit(STEP))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice(words, s + 1, WINDOW).alias("words")))

    lines = F.split(unbroken(F.col("text")), "\n")
    words = F.flatten(F.transform(lines, lambda line, i: F.transform(plain_words(line), lambda w: F.struct(i.alias("line"), w.alias("word")))))
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.explode(let(words, cut)).alias("w")).select(
        "row", "doc_id", "w.start", F.col("w.words.word").alias("words"), F.col("w.words.line").alias("lines")
    )


def ordinary_passages(docs: DataFrame) -> DataFrame:
    """All different passages of ordinary text, counted by the licence texts' word pairs in them: part (0 or 1), pairs, n.

    Passages are ``STEP`` words long, or what is left at a text's end. Each belongs to one of two parts.
    """
    known = [" ".join(p) for p in LICENCE_PAIRS]

    def cut(words: Column) -> Column:
        starts = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.size(words), F.lit(STEP))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda s: F.slice(words, s, STEP))

    passages = docs.select(F.explode(let(plain_words(unbroken(F.col("text"))), cut)).alias("words"))
    legal = let(F.array_join("words", " "), lambda p: reduce(or_, [p.contains(word) for word in LEGAL]))
    held = F.array_sort(known_pairs(F.col("words"), known))
    different = passages.where(~legal).select(F.xxhash64("words").alias("passage"), held.alias("pairs")).distinct()
    return different.groupBy(F.pmod("passage", F.lit(2)).alias("part"), "pairs").agg(F.count("*").alias("n"))


def train(docs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """A model of licence families and ordinary text, and the probability from which a family counts.

    Ordinary text is every passage of the documents without words of licence notices. Together these
    weigh as much as the licence texts, so that the model doesn't depend on how many there are.
    """
    spark = docs.sparkSession
    # A passage without any licence pair stands in each part, so that documents without passages have ordinary text too.
    blank = spark.range(0, 2, 1, 1).select(F.col("id").alias("part"), F.array().cast("array<string>").alias("pairs"), F.lit(1).cast("long").alias("n"))
    ordinary = featurised(ordinary_passages(docs).union(blank)).cache()
    templates = [(float(i), [" ".join(p) for p in zip(template_words(t), template_words(t)[1:])]) for i, f in enumerate(FAMILIES) for t in TEMPLATES[f]]
    texts = featurised(spark.createDataFrame(templates, "label double, pairs array<string>").coalesce(1)).select("label", "features", F.lit(1.0).alias("weight"))
    counts = ordinary.groupBy("part").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).collect()
    total = {r.part: r.n for r in counts}
    # Every step of the fit is a job of its own, so its few rows go to few tasks.
    tasks = 1 + sum(r.rows for r in counts) // TASK_ROWS

    def fitted(*parts: int) -> LogisticRegressionModel:
        share = F.col("n") * (len(templates) / sum(total[p] for p in parts))
        plain = ordinary.where(F.col("part").isin(*parts)).select(F.lit(float(UNKNOWN)).alias("label"), "features", share.alias("weight"))
        return LogisticRegression(family="multinomial", maxIter=60, regParam=1e-3, weightCol="weight").fit(texts.union(plain).coalesce(tasks))

    held_out = [scored(fitted(1 - p), ordinary.where(F.col("part") == p).drop("features")) for p in (0, 1)]
    likeliest = F.array_max(F.slice("chances", 1, len(FAMILIES)))
    least = held_out[0].union(held_out[1]).agg(F.percentile(likeliest, F.lit(1 - FALSE_ALARMS), F.col("n")).alias("p")).first().p
    model = fitted(0, 1)
    ordinary.unpersist()
    return model, max(0.5, least)


def apart(notices: Column) -> Column:
    """Of candidates in order of position, the best of each group that share words."""

    def add(kept: Column, new: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        better = (new["share"] > last["share"]) | ((new["share"] == last["share"]) & (new["exact"] > last["exact"]))
        return F.when((F.size(kept) == 0) | (new["at"] >= last["at"] + last["size"]), F.concat(kept, F.array(new))).when(
            better, F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(new))
        ).otherwise(kept)

    return F.aggregate(notices, F.slice(notices, 1, 0), add)


def licence_notices(docs: DataFrame, model: LogisticRegressionModel, least: float) -> DataFrame:
    """Licence notices: doc_id, place (the line where it begins, from 0), licence, probability, share of its text.

    A family counts once for each line. Null and empty texts have none. Repeated rows give repeated
    notices; other columns are left out.
    """
    # Licence texts are cut up here, so that their words are constants to Spark and not computed for every window.
    known = [(i, template_words(t)) for i, f in enumerate(FAMILIES) for t in TEMPLATES[f]]
    paired = lambda words: [" ".join(p) for p in zip(words, words[1:])]
    texts = F.array(*[F.struct(F.lit(i).alias("family"), F.lit(len(w)).alias("size"), F.lit(sorted({*w, *paired(w)})).alias("wanted")) for i, w in known])
    held = lambda words: F.size(F.array_intersect(F.col("wanted"), grams(words))) / F.size("wanted")
    telling = sorted({p for _, w in known for p in telling_pairs(w)})
    tagged = F.array_contains("words", TAG.lower().strip(MARKS))
    some = windows_of(docs).where(tagged | (F.size(known_pairs(F.col("words"), telling)) >= LEAST_PAIRS))
    likely = some.select("*", F.explode(texts).alias("t")).select("*", "t.*").where(held(F.col("words")) >= CONFIRMED_SHARE)
    # Other words may stand in between, so a quarter more is compared; the exact length tells where a notice begins.
    begun = likely.select("*", F.posexplode("lines").alias("i", "place")).select(
        "*", F.slice("words", F.col("i") + 1, (F.col("size") * 5 / 4).cast("int")).alias("near"), F.slice("words", F.col("i") + 1, F.col("size")).alias("within")
    ).withColumns({"at": F.col("start") + F.col("i"), "share": held(F.col("near")), "exact": held(F.col("within"))}).where(F.col("share") >= CONFIRMED_SHARE)
    found = begun.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("at", "share", "exact", "size", "place", "family", F.col("within").alias("words")))).alias("found"))
    judged = scored(model, found.select("row", "doc_id", F.inline(apart(F.col("found")))).withColumn("pairs", pairs(F.col("words")))).withColumn("probability", F.get("chances", F.col("family")))
    return judged.where(F.col("probability") >= least).groupBy("row", "doc_id", "place", "family").agg(
        F.max("probability").alias("probability"), F.max("share").alias("share")
    ).select("doc_id", "place", F.get(F.array(*map(F.lit, FAMILIES)), F.col("family")).alias("licence"), "probability", "share")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, by a model trained on all of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return licence_notices(docs, *train(docs))
