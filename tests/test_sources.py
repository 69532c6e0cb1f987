"""Object-store and recogniser-output sources, on files the tests write."""

from __future__ import annotations

import os

import pytest

from lienflow.sources.tables import read_control_table_jdbc
from lienflow.sources.words import read_recognizer_tsv
from tests.images import grey_png


def test_recognizer_tsv(spark, scratch):
    header = "level\tpage_num\tblock_num\tpar_num\tline_num\tword_num\tleft\ttop\twidth\theight\tconf\ttext"
    # Made-up recogniser output for one page, with a line row, a blank word and a tab inside a word.
    rows = [
        "4\t1\t1\t1\t1\t0\t10\t10\t300\t40\t-1\t",
        "5\t1\t1\t1\t1\t1\t10\t10\t90\t40\t95.5\tTotal",
        "5\t1\t1\t1\t1\t2\t110\t10\t90\t40\t91\t$1,234.56",
        "5\t1\t1\t1\t1\t3\t210\t10\t90\t40\t-1\t ",
        "5\t1\t1\t1\t1\t4\t310\t10\t90\t40\t70\ta\tb",
    ]
    with open(os.path.join(scratch, "id-42-pagenum-2.tsv"), "w") as out:
        out.write("\n".join([header, *rows]) + "\n")
    got = read_recognizer_tsv(spark, scratch).orderBy("word_idx").collect()
    assert [(r["document_id"], r["page"], r["word_idx"], r["level"], r["text"]) for r in got] == [
        (42, 2, 0, 4, ""), (42, 2, 1, 5, "Total"), (42, 2, 2, 5, "$1,234.56"), (42, 2, 3, 5, " "), (42, 2, 4, 5, "a\tb"),
    ]
    assert got[1]["conf"] == 95.5 and got[2]["left"] == 110


def test_decode_scans_keeps_one_row_per_listed_scan(spark, scratch):
    from lienflow.plans.objects import decode_scans

    page = [[0, 50, 100], [150, 200, 255]]
    scans = spark.createDataFrame(
        [
            ("id-1-pagenum-1.tiff", grey_png(page)),
            ("id-2-pagenum-1.tiff", b"these bytes are no image"),
            ("id-3-pagenum-1.tiff", b""),
            ("notes/readme.txt", b"not a page scan"),
        ],
        "key string, content binary",
    ).selectExpr("key", "content", "CAST(length(content) AS BIGINT) AS size")
    rows = {r["document_id"]: r for r in decode_scans(spark, scans, os.path.join(scratch, "pages")).collect()}
    assert sorted(rows) == [1, 2, 3]
    ok = rows[1]
    assert (ok["page"], ok["width"], ok["height"], ok["error"]) == (1, 3, 2, None)
    assert bytes(ok["pixels"]) == bytes(sum(page, []))
    assert (rows[2]["width"], rows[2]["pixels"], rows[2]["error"]) == (-1, None, "not a decodable image")
    assert (rows[3]["width"], rows[3]["pixels"], rows[3]["error"]) == (-1, None, "object is empty")


def test_partitioned_database_read_needs_bounds(spark):
    with pytest.raises(ValueError, match="lower_bound"):
        read_control_table_jdbc(spark, "jdbc:none", "filing_index", "filing_index", num_partitions=4, lower_bound=0)
