"""Literal cases of the column functions and small operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lienflow.functions import text as X
from lienflow.operators import layout, regions, worklist
from lienflow.plans.extraction import amount_columns

AMOUNTS = [
    ("Total $1,234.56", "1,234.56", Decimal("1234.56")),
    ("Tax $10.00 Total $25.50", "25.50", Decimal("25.50")),
    ("Total $1,234", "1", None),
    ("Total 1,234.56", "", None),
    ("", "", None),
    ("Total $", "", None),
    ("$5.5", "5.5", None),
    ("$12.345", "12.34", Decimal("12.34")),
    ("$500 due Jan. 15, 2020", "500.15", Decimal("500.15")),
    ("$5.5 page 2", "5.52", Decimal("5.52")),
    ("$.99", ".99", Decimal("0.99")),
    ("$1,200. Thanks, bye.", "1,200.,.", None),
    ("-$40.00", "40.00", Decimal("40.00")),
    ("$99.00 paid in US$", "", None),
    ("Ｔotal $٣.00 and $7.25", "7.25", Decimal("7.25")),
]


def test_amount_rule(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in AMOUNTS], "text string")
    amount_text, amount = amount_columns("text")
    got = {r["text"]: (r["a"], r["m"]) for r in df.select("text", amount_text.alias("a"), amount.alias("m")).collect()}
    for text, want_text, want_amount in AMOUNTS:
        assert got[text] == (want_text, want_amount), text


def test_currency_chars(spark):
    df = spark.createDataFrame([("Tax $10.00 Total $25.50",), ("١٢ $3",)], "t string")
    assert [r[0] for r in df.select(X.currency_chars("t")).collect()] == ["$10.00$25.50", "$3"]


def test_clean_tokens_and_count(spark):
    df = spark.createDataFrame([("\t a\nb\fc \n\f",), ("a  b",), ("",), (" c\td ",), (" x ",)], "t string")
    rows = df.select(X.clean_text("t").alias("c"), X.tokenize(X.clean_text("t")).alias("k")).collect()
    assert [r["c"] for r in rows] == ["a bc", "a  b", "", "c\td", "x"]
    assert [r["k"] for r in rows] == [["a", "bc"], ["a", "b"], [], ["c\td"], ["x"]]


def test_count_words(spark):
    reads = spark.createDataFrame(
        [(1, 1, "fine", 1, i, t) for i, t in enumerate(["a  b", "", " c\td "])],
        "document_id long, page int, preset string, pass_num int, region_idx int, text string",
    )
    assert regions.count_words(reads).collect()[0]["n_words"] == 3


def test_encode_text(spark):
    df = spark.createDataFrame([("é\n",), ("",)], "t string")
    assert [bytes(r[0]) for r in df.select(X.encode_text(X.clean_text("t"))).collect()] == ["é".encode(), b""]


@pytest.mark.parametrize(
    "key, stem",
    [("a.tar.gz", "a.tar"), (".hidden", ".hidden"), ("dir/", ""), ("a.b/c", "c"), ("x/..y.z", "..y"), ("p/q.", "q")],
)
def test_file_stem(spark, key, stem):
    assert spark.createDataFrame([(key,)], "k string").select(X.file_stem("k")).first()[0] == stem


def test_template_type(spark):
    keys = ["t/template-state-tax.png", "x/plain.tiff", "a--b.png"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r[0] for r in df.select(X.template_type(X.file_stem("k"))).collect()] == ["state-tax", "", "-b"]


def test_file_suffix(spark):
    keys = ["a/b.tiff", "a/.hidden", "noext", "a.b/c", "x.TIFF", "a/b."]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r[0] for r in df.select(X.file_suffix("k")).collect()] == ["tiff", "", "", "", "TIFF", ""]


def test_confidence_truncates(spark):
    df = spark.createDataFrame([(c,) for c in [-1.0, 60.0, 60.9, 61.0, 96.5, float("nan")]], "conf double")
    assert [r[0] for r in df.where(X.is_confident("conf")).collect()] == [61.0, 96.5]


def test_merge_passes_keeps_pass_one(spark):
    p1, p2 = ["a", "a", "", "b"], ["c", "b", "c", "d"]
    rows = [(1, 1, "fine", 1, i, t) for i, t in enumerate(p1)] + [(1, 1, "coarse", 2, i, t) for i, t in enumerate(p2)]
    reads = spark.createDataFrame(
        rows, "document_id long, page int, preset string, pass_num int, region_idx int, text string"
    )
    assert regions.merge_passes(reads).first()["merged"] == ["a", "a", "", "b", "c", "d"]
    agree = regions.pass_agreement(reads).first()
    assert (agree["n_pass1"], agree["n_pass2"], agree["n_new"]) == (4, 4, 2)


def test_ready_and_pending(spark):
    tracker = spark.createDataFrame(
        [(1, True, False), (2, True, True), (3, False, False), (4, True, None), (5, None, False), (6, True, False),
         (6, True, False), (7, True, False), (7, False, True)],
        "document_id long, pdfs_converted_into_tiffs boolean, extracted_strings_from_images boolean",
    )
    assert sorted(r[0] for r in worklist.ready_documents(tracker).select("document_id").collect()) == [1, 6, 6, 7]
    index = spark.createDataFrame(
        [(6, "S", "A"), (1, "S", "A"), (1, "S", "A"), (9, "S", "A")], "document_id long, filing_type_id string, action_type string"
    )
    pending = worklist.pending_documents(index, tracker)
    assert sorted(r[0] for r in pending.collect()) == [1, 1, 6]


def test_filter_exact(spark):
    index = spark.createDataFrame(
        [(1, "Notice of State Tax Lien", "Lien Financing Stmt"), (2, "Notice of State Tax Lien ", "Lien Financing Stmt"),
         (3, "notice of state tax lien", "Lien Financing Stmt"), (4, "Notice of State Tax Lien", None)],
        "document_id long, filing_type_id string, action_type string",
    )
    assert [r[0] for r in worklist.filter_filings(index).collect()] == [1]


def test_work_item_key(spark):
    df = spark.createDataFrame([(7,)], "document_id long")
    assert worklist.work_items(df).first()["tiff_document_name"] == "id-7-pagenum-1.tiff"


def test_zone_and_regions(spark):
    boxes = spark.createDataFrame(
        [(1, 1, i, x, y) for i, (x, y) in enumerate([(1800, 2400), (1801, 2300), (1801, 2500), (1801, 2301), (1801, 2499)])],
        "document_id long, page int, word_idx int, x int, y int",
    )
    assert sorted(r["word_idx"] for r in layout.blocks_in_zone(boxes).collect()) == [3, 4]
    block = spark.createDataFrame([(1, 1, 0, 1900, 2400, 100, 40)], "document_id long, page int, word_idx int, x int, y int, w int, h int")
    got = {r["kind"]: (r["rx0"], r["ry0"], r["rx1"], r["ry1"]) for r in layout.block_regions(block, ["word_idx"]).collect()}
    assert got == {"tight": (1900, 2400, 1999, 2439), "padded": (1895, 2395, 2005, 2445)}
    edge = spark.createDataFrame([(1, 1, 0, 2, 2998, 2400, 10)], "document_id long, page int, word_idx int, x int, y int, w int, h int")
    got = {r["kind"]: (r["rx0"], r["ry0"], r["rx1"], r["ry1"]) for r in layout.block_regions(edge, ["word_idx"]).collect()}
    assert got["padded"] == (0, 2993, 2400, 3000)


def test_dense_wide(spark):
    blocks = spark.createDataFrame([(0.45, 51), (0.46, 50), (0.46, 51)], "fill double, w int")
    assert [tuple(r) for r in layout.text_blocks(blocks).collect()] == [(0.46, 51)]
