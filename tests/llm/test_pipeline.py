"""The corpus pipeline on a small made-up corpus: each stage's decisions take effect, clean documents stay."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def test_stages(spark, scratch):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    clean, item = [words(120) for _ in range(6)], words(30)
    # The credential is made up for the test.
    texts = [*clean, clean[0], clean[1] + " more", "too short", "same " * 60, f"{words(40)} {item} {words(40)}", words(60) + " password=abcdefgh1234", None]
    docs = [(i, t, "en", "src", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert name == "packing" or docs.columns == columns
        if name == "secret scans":
            assert docs.where("doc_id = 11").first().text.endswith(" [secret]")
    good = {0, 1, 2, 3, 4, 5, 11}
    assert kept == [good | {6, 7, 10}, good | {10}, good, good, good]


def test_repeated_rows_and_ids(spark):
    """Rows without an id, repeated rows and different texts under one id: one row a text stays, without its secret."""
    rng = random.Random(3)
    words = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60))
    a, b, c, d = (words() for _ in range(4))
    # The credential is made up for the test.
    secret = " password=abcdefgh1234"
    rows = [(None, a + secret)] * 2 + [(None, b)] * 2 + [(1, c + secret)] * 3 + [(2, c + secret), (2, d + secret + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hidden = [(i, t.replace(secret, " [secret]")) for i, t in rows]
    order = lambda found: sorted(found, key=str)
    assert order(map(tuple, corpus_pipeline.hide_secrets(spark, docs, "").collect())) == order(hidden)
    assert order(map(tuple, corpus_pipeline.keep_first_copies(spark, docs, "").collect())) == order({*rows} - {(2, c + secret)})


def test_no_stage_touches_other_columns(spark, scratch):
    names = ["hits", "hit_doc", "own", "leaks", "copy", "row", "secrets", "secret_doc", "n_words", "of_words", "node"]
    text = " ".join("".join(random.Random(i).choices("abcdefghij", k=5)) for i in range(60))
    docs = spark.createDataFrame([(1, text, *names), (2, f"{text[::-1]} see https://example.org/1A2b3C4d5E6f7G8h9I0jKlMnOp", *names)], ["doc_id", "text", *names])
    spark.createDataFrame([(1, "an item of five words")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(map(tuple, stage(spark, docs, scratch).select(docs.columns).collect())) == sorted(map(tuple, docs.collect()))


def test_run(spark, smallest):
    assert corpus_pipeline.run(spark, smallest).count() > 0


def test_every_stage_of_an_empty_table(spark, smallest):
    docs = spark.read.parquet(os.path.join(smallest, "documents.parquet")).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, smallest).count() == 0
