"""Extraction runs: interrupted and repeated runs, failures left pending, and the JSON export."""

from __future__ import annotations

import json
from lienflow.plans import runs
from tests.compare import assert_same


def test_export_documents_are_json(spark, sf001, duck001):
    docs = runs.export_result_documents(spark, sf001)
    assert_same(docs, duck001, runs.EXPORT_RESULT_DOCUMENTS_SQL)
    for row in docs.limit(50).collect():
        parsed = json.loads(row["json"])
        assert list(parsed) == ["document_id", "data"]
        assert parsed["document_id"] == row["document_id"]


def test_export_retry_rewrites_the_run(spark, sf001, scratch):
    first = runs.export_result_documents(spark, sf001, out=scratch, run_id="r").count()
    again = runs.export_result_documents(spark, sf001, out=scratch, run_id="r")
    assert again.count() == first
    lines = spark.read.text(f"{scratch}/run_id=r").count()
    assert lines == first
