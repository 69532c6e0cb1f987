"""Review jobs on literal rows: contradictory flags, replaced scans, joined amounts, columns and search."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lienflow import schemas
from lienflow.functions.text import FEDERAL_LIEN, FINANCING_STATEMENT, STATE_LIEN
from lienflow.operators import columns
from lienflow.plans import extraction as X
from lienflow.plans import review, search

DAY = dt.datetime(2021, 1, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


@pytest.fixture()
def write(spark, tmp_path):
    def put(**tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, schemas.INPUT_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return put


def filing(i, kind=STATE_LIEN, action=FINANCING_STATEMENT):
    return (i, kind, action, "CO-001", DAY.date(), DAY, "f")


def event(n, i, stage, status="succeeded", when=0):
    return (n, i, stage, status, day(when), day(when), None, None)


def word(i, n, text, conf=90.0, when=0):
    return (i, 1, n, 5, 0, 0, 1, 10 * n, 0, 9, 9, conf, text, day(when))


def test_flags_and_events_that_disagree(spark, write):
    converted, extracted = "pdf_to_tiff", "string_extraction"
    root = write(
        filing_index=[*map(filing, range(1, 8)), filing(1), filing(9, action="Termination")],
        stage_tracker=[(i, *flags, DAY) for i, flags in {2: (True, False), 3: (True, False), 4: (True, False), 5: (None, False), 9: (True, False)}.items()] + [(2, True, True, DAY)],
        stage_events=[
            event(1, 1, converted), event(1, 1, converted), event(2, 2, extracted), event(3, 2, converted), event(4, 4, converted), event(5, 5, converted),
            event(6, 6, converted), event(7, 6, extracted), event(8, 7, converted, "failed"),
        ],
    )
    got = {r.document_id: r.problem for r in review.tracker_mismatches(spark, root).collect()}
    assert got == {1: "skipped", 2: "repeated", 3: "unconverted", 5: "skipped"}


def test_amounts_that_no_word_holds(spark, write):
    texts = {1: ["$5", "Jan.", "15,", "2021"], 2: ["$", "1,234.56"], 3: ["$5", "Jan.", "15", "x5.15"], 4: ["$7.25"], 5: ["none"]}
    rows = [word(i, n, text) for i, found in texts.items() for n, text in enumerate(found)]
    root = write(filing_index=[filing(i) for i in texts], ocr_words=[*rows, rows[0], word(4, 0, "$8.25", when=-1), word(4, 1, ".1", conf=60.9)])
    assert [(r.document_id, r.amount_text) for r in review.suspect_amounts(spark, root).collect()] == [("1", "5.15")]
    assert [tuple(r) for r in review.rerecognized_amounts(spark, root).collect()] == [("4", "8.25", "7.25", DAY, True)]


def test_zone_amounts_are_checked_against_the_page(spark):
    zone = {"1": ["Total $1,234.56", "$1,234.56", "none"], "2": ["$5.00 $7", "$9.999"], "3": [], "4": ["12.00", "$99999999999999999.00"], "5": ["$3.00"]}
    page = {1: "$1,234.56", 2: "$5.00", 3: "$5.00", 4: "12.00"}
    texts = spark.createDataFrame([*zone.items()], "document_id string, region_texts array<string>")
    words = spark.createDataFrame([word(i, 0, text) for i, text in page.items()], schemas.OCR_WORDS)
    got = {r.document_id: tuple(r)[1:] for r in X.zone_amounts(texts, words).collect()}
    total, five, nine, three = map(Decimal, ("1234.56", "5.00", "9.99", "3.00"))
    assert got == {"1": ([total, total], total, True), "2": ([nine], five, False), "3": ([], five, False), "4": ([], None, False), "5": ([three], None, False)}


def test_rules_are_learnt_from_the_words_of_other_filings(spark, write):
    """Made-up filings whose pages name their rule; some are indexed under a misspelt, wrong or missing type."""
    heads, kinds = ("Revenue", "Internal", "Judgment"), (STATE_LIEN, FEDERAL_LIEN, "Judgment Lien")
    words = [word(i, n, text) for i in range(150) for n, text in enumerate((heads[i % 3], "Notice", f"no{i}", " "))]
    index = {i: kinds[i % 3] for i in range(150)} | {0: STATE_LIEN.upper(), 1: STATE_LIEN, 2: None}
    root = write(filing_index=[*(filing(i, kind) for i, kind in index.items()), filing(3, FEDERAL_LIEN), filing(3), filing(900)], ocr_words=[*words, words[0], word(900, 0, " ")])
    got = {(r.document_id, r.filing_type_id): (r.indexed_rule, r.predicted_rule) for r in review.check_filing_types(spark, root).collect()}
    rules = ("state", "federal", "none")
    expected = {(i, kind): (rules[kinds.index(kind)] if kind in kinds else "none", rules[i % 3]) for i, kind in index.items()}
    assert got == expected | {(3, FEDERAL_LIEN): ("federal", "state")}


def test_columns_are_read_one_after_the_other():
    heading, left, right = (0, 0, 100, 10, 0), [(0, 15 + 15 * i, 45, 25 + 15 * i, 1 + i) for i in range(3)], [(55, 15 + 15 * i, 100, 25 + 15 * i, 4 + i) for i in range(3)]
    assert columns.reading_order([*right, heading, *left]) == [0, 1, 2, 3, 4, 5, 6]
    assert columns.reading_order([]) == []
    # An equally wide vertical band goes first; boxes that overlap are read from the top.
    assert columns.reading_order([(0, 0, 10, 10, 0), (15, 0, 25, 10, 1), (0, 15, 10, 25, 2), (15, 15, 25, 25, 3)]) == [0, 2, 1, 3]
    assert columns.reading_order([(5, 5, 20, 20, 0), (0, 6, 9, 9, 1), (0, 5, 9, 9, 2)]) == [2, 0, 1]


def test_columns_of_pages_with_missing_and_repeated_regions(spark):
    rows = [
        (1, 1, 0, 5, 5, 20, 20), (1, 1, 1, 0, 6, 9, 9), (1, 1, 2, 0, 5, 9, 9),
        (1, None, None, 0, 0, 1, 1), (1, None, 3, 0, 0, 1, 1), (1, None, 2, 0, 0, 1, 1),
        (None, 1, 1, 0, 9, 1, 10), (None, 1, 2, 0, 0, 1, 1),
        (2, 1, 1, 0, 0, 5, 5), (2, 1, 1, 0, 0, 5, 5), (2, 1, 2, None, 3, 5, 5), (2, 1, None, None, None, None, None),
    ]
    schema = "document_id long, page int, region_idx int, x0 int, y0 int, x1 int, y1 int"
    numbered = columns.column_reading_order(spark.createDataFrame(rows, schema), ["document_id", "page"])
    places = {}
    for r in sorted(numbered.collect(), key=lambda r: r.reading_pos):
        places.setdefault((r.document_id, r.page), []).append(r.region_idx)
    assert places == {(1, 1): [2, 0, 1], (1, None): [2, 3, None], (None, 1): [2, 1], (2, 1): [1, 1, 2, None]}
    assert columns.column_reading_order(spark.createDataFrame([], schema), ["document_id", "page"]).count() == 0


def test_search_finds_terms_and_phrases(spark, scratch):
    texts = ["JOHN", "Q.", "Doe,", "$1,234.56", "—", "Form 668", "É."]
    rows = [word(1, n, text) for n, text in enumerate(texts)] + [word(2, 0, "Doe"), word(2, 1, "John"), word(2, 2, "john")]
    search.build_index(spark.createDataFrame(rows + rows[:2], schemas.OCR_WORDS), scratch)
    index = {(r.term, r.document_id): r.positions for r in search.read_index(spark, scratch).collect()}
    assert index == {("john", 1): [0], ("q", 1): [1], ("doe", 1): [2], ("1,234.56", 1): [3], ("form", 1): [5], ("668", 1): [5], ("é", 1): [6],
                     ("doe", 2): [0], ("john", 2): [1, 2]}
    assert [tuple(r) for r in search.find_phrase(spark, scratch, "Doe John").collect()] == [(2, 1, 0)]
    assert search.find_phrase(spark, scratch, "-").count() == 0
