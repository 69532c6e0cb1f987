"""The federal zone rule and the two-pass reading, end to end on pages the test builds."""

from __future__ import annotations

import datetime as dt

from lienflow import schemas
from lienflow.plans import layout

AT = dt.datetime(2021, 3, 1, 12, 0)
# Five words of a 2400 x 3000 page: (word_idx, text, conf, left, top, width, height).
WORDS = [
    (0, "Tax", 95.0, 200, 400, 90, 40), (1, "$10.00", 90.0, 310, 400, 180, 40), (2, "Total", 96.0, 1500, 2400, 150, 40),
    (3, "$1,234.56", 40.0, 1850, 2400, 300, 40), (4, "$9.99", 30.0, 200, 2800, 150, 40),
]


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.INPUT_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def _tables(spark, folder):
    # Made-up filings, pages and words for the test.
    index = [
        (1, "Notice of Federal Tax Lien", "Lien Financing Stmt", "CO-001", dt.date(2020, 1, 2), AT, "f"),
        (2, "Notice of Federal Tax Lien", "Lien Financing Stmt", "CO-001", dt.date(2020, 1, 2), AT, "f"),
        (3, "Notice of Federal Tax Lien", "Lien Financing Stmt", "CO-002", dt.date(2020, 1, 2), AT, "f"),
        (4, "Notice of Federal Tax Lien", "Lien Financing Stmt", "CO-002", dt.date(2020, 1, 2), AT, "f"),
    ]
    sizes = [(1, 1, 2400, 3000, 1, AT), (2, 1, 1200, 1500, 1, AT), (3, 1, 2400, 3000, 1, AT), (4, 1, -1, -1, 1, AT)]
    words = []
    for doc, scale in ((1, 1), (2, 2)):
        for i, text, conf, x, y, w, h in WORDS:
            words.append((doc, 1, i, 5, 1, 1, i + 1, x // scale, y // scale, w // scale, h // scale, conf, text, AT))
    # Document 3 has no word in the zone; document 4's page did not decode.
    words.append((3, 1, 0, 5, 1, 1, 1, 200, 400, 90, 40, 95.0, "Tax", AT))
    _write(spark, folder, "filing_index", index)
    _write(spark, folder, "page_sizes", sizes)
    _write(spark, folder, "ocr_words", words)


def test_zone_rule(spark, scratch):
    _tables(spark, scratch)
    got = {r["document_id"]: r["region_texts"] for r in layout.extract_zone_texts(spark, scratch).collect()}
    # The amount word is read whatever its confidence; the half-size page gives the same match.
    assert got == {"1": ["$1,234.56"], "2": ["$1,234.56"], "3": []}


def test_later_pages_have_texts_and_fill(spark, scratch):
    # Made-up pages: the second holds one line of the first, the third did not decode.
    words = [(1, p, i, 5, 1, 1, i + 1, x, y, w, h, conf, text, AT) for p, some in ((1, WORDS), (2, WORDS[:2])) for i, text, conf, x, y, w, h in some]
    _write(spark, scratch, "page_sizes", [(1, 1, 2400, 3000, 1, AT), (1, 2, 2400, 3000, 1, AT), (1, 3, -1, -1, 1, AT)])
    _write(spark, scratch, "ocr_words", words)
    got = {(r.document_id, r.page): r.pass1 for r in layout.extract_two_pass(spark, scratch).collect()}
    assert got == {(1, 1): ["Tax $10.00", "Total", "$1,234.56", "$9.99"], (1, 2): ["Tax $10.00"]}
    fills = {(r.page, r.preset) for r in layout.block_fill(spark, scratch).where("fill > 0").collect()}
    assert fills == {(p, preset) for p in (1, 2) for preset in ("fine", "coarse", "amount")}


def test_two_pass_reads_every_text_block(spark, scratch):
    _tables(spark, scratch)
    got = {r["document_id"]: r for r in layout.extract_two_pass(spark, scratch).collect()}
    first = got[1]
    assert first["pass1"] == ["Tax $10.00", "Total", "$1,234.56", "$9.99"]
    assert first["merged"][: len(first["pass1"])] == first["pass1"]
    assert len(first["merged"]) == len(set(first["merged"][len(first["pass1"]):])) + len(first["pass1"])
