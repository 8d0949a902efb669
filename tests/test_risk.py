"""Risk jobs over current bars against their reference SQL."""

from __future__ import annotations

import pytest

from barwise import jobs
from barwise.plans.sql import reference_sql
from tests.conftest import assert_same_rows, data_dir, run_duckdb


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["rolling_volatility", "max_drawdown"])
def test_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    result = getattr(jobs, name)(spark, folder).collect()
    expected = run_duckdb(reference_sql(name), folder)
    # Standard deviations differ between engines' summation schemes in the last bits.
    assert_same_rows(result, expected, rel=1e-7, abs_tol=1e-12)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_current_metrics_with_rate(spark, tables):
    folder = data_dir(tables)
    result = jobs.bar_metrics_current(spark, folder).collect()
    assert_same_rows(result, run_duckdb(reference_sql("bar_metrics_current"), folder))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["fetch_latency", "watchlist_returns", "stale_symbols", "rate_sensitivity"])
def test_monitoring_jobs(spark, name, tables):
    folder = data_dir(tables)
    result = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(result, run_duckdb(reference_sql(name), folder))
