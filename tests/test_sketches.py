"""Sketch-based jobs stay within their promised error bounds."""

from __future__ import annotations

import math

import pytest

from barwise import jobs
from tests.conftest import data_dir, run_duckdb

CURRENT = """
WITH e AS (
  SELECT symbol, fetched_at, response_id, generate_subscripts(results, 1) AS pos, unnest(results) AS b FROM bar_payloads
), cur AS (
  SELECT symbol, b.t AS t, b.c AS c, b.v AS v,
         DATE '1970-01-01' + CAST((b.t - (((b.t % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, b.t ORDER BY fetched_at DESC, response_id DESC, pos DESC) rn
        FROM e WHERE b.t IS NOT NULL) WHERE rn = 1
), r AS (
  SELECT symbol, date, v, (c - lag(c) OVER w) / NULLIF(lag(c) OVER w, 0) AS ret
  FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY t)
)
"""


def _ranked(values):
    return sorted(values)


def _within(sorted_values, estimate, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = 0.01 * n
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == estimate]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_symbols_within_five_percent(spark, tables):
    folder = data_dir(tables)
    exact = dict(
        run_duckdb(
            """SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST((e.t - (((e.t % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER)) AS DATE) m,
                      count(DISTINCT symbol)
               FROM (SELECT symbol, unnest(results) AS e FROM bar_payloads) WHERE e.t IS NOT NULL GROUP BY 1""",
            folder,
        )
    )
    got = {r.month: r.symbols for r in jobs.approx_distinct_symbols_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_return_quantiles_within_rank_bounds(spark, tables):
    folder = data_dir(tables)
    rows = run_duckdb(CURRENT + "SELECT date, list(ret) FROM r WHERE ret IS NOT NULL GROUP BY date", folder)
    exact = {d: _ranked(v) for d, v in rows}
    got = jobs.approx_return_quantiles(spark, folder).collect()
    assert {r.date for r in got} == set(exact)
    for r in got:
        values = exact[r.date]
        assert r.returns == len(values)
        assert _within(values, r.p50, 0.5) and _within(values, r.p90, 0.9)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_volume_median_within_rank_bounds(spark, tables):
    folder = data_dir(tables)
    rows = run_duckdb(CURRENT + "SELECT symbol, list(v) FROM cur WHERE v IS NOT NULL GROUP BY symbol", folder)
    exact = {s: _ranked(v) for s, v in rows}
    got = jobs.approx_volume_median(spark, folder).collect()
    assert {r.symbol for r in got} == set(exact)
    for r in got:
        assert r.bars == len(exact[r.symbol])
        assert _within(exact[r.symbol], r.median_volume, 0.5)
