"""Approximate reports held to their stated error bounds against exact answers from DuckDB."""

from __future__ import annotations

from lienflow.plans import recognition, runs
from lienflow.plans.recognition import CONFIDENT_SQL, LATEST_WORDS_SQL
from lienflow.plans.regions import _sql_string
from lienflow.functions.text import PY_WHITESPACE

TOKENS_SQL = f"""
SELECT lower(trim(text, {_sql_string(PY_WHITESPACE)})) AS token, COUNT(*) AS n
FROM ({LATEST_WORDS_SQL.replace("FROM ocr_words GROUP BY", "FROM ocr_words WHERE level = 5 GROUP BY")})
WHERE level = 5 AND {CONFIDENT_SQL} AND lower(trim(text, {_sql_string(PY_WHITESPACE)})) <> ''
GROUP BY 1
"""


def test_frequent_tokens(spark, sf001, duck001):
    exact = dict(duck001.sql(TOKENS_SQL).fetchall())
    total = sum(exact.values())
    got = {r["token"]: r["approx_count"] for r in recognition.frequent_tokens_topk(spark, sf001).collect()}
    assert len(got) <= 50
    for token, n in exact.items():
        if n > 0.01 * total:
            assert token in got, token
    for token, n in got.items():
        assert abs(n - exact[token]) <= 0.001 * total, token


def test_amount_percentiles(spark, sf001, duck001):
    amounts = duck001.sql(f"""
        SELECT c.county_code, a.amount FROM ({runs._STATE_AMOUNTS_SQL}) a
        JOIN (SELECT document_id, MIN(county_code) AS county_code FROM filing_index GROUP BY 1) c USING (document_id)
    """).fetchall()
    by_county: dict[str, list] = {}
    for county, amount in amounts:
        by_county.setdefault(county, []).append(amount)
    got = {r["county_code"]: r for r in runs.amount_percentiles_approx(spark, sf001).collect()}
    assert set(got) == set(by_county)
    for county, values in by_county.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[county][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (county, col)
            exact_rank = max(1, -(-q * n // 1))
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (county, col)


def test_distinct_filings(spark, sf001, duck001):
    exact = {
        (c, y): n for c, y, n in duck001.sql(
            "SELECT county_code, CAST(year(recorded_date) AS INTEGER), COUNT(DISTINCT document_id) FROM filing_index GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r["county_code"], r["year"]): r["filings"] for r in runs.distinct_filings_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key
