"""Stored metrics and the changes of a day, and factsheet returns."""

from __future__ import annotations

import pytest

from barwise import jobs
from barwise.plans import metric_changes
from barwise.plans.sql import reference_sql
from barwise.sources.payloads import load_bar_payloads
from tests.conftest import assert_same_rows, data_dir, run_duckdb


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["trailing_returns", "publish_metric_changes"])
def test_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    expected = run_duckdb(reference_sql(name), folder)
    assert expected
    assert_same_rows(getattr(jobs, name)(spark, folder).collect(), expected)


def test_stored_metrics_follow_the_responses(spark, tmp_path):
    payloads = load_bar_payloads(spark, data_dir("odd"))
    store = metric_changes.metric_store(str(tmp_path / "store"))
    # Not in order of fetching: a third of the responses first.
    assert metric_changes.update_metrics(spark, store, payloads.where("response_id % 3 = 1"))
    assert metric_changes.update_metrics(spark, store, payloads)
    stored = store.rows(spark).drop("run").collect()
    columns = ["symbol", "timestamp", "date", "close_price", "daily_return", "moving_avg_50", "price_change", "intraday_volatility"]
    expected = jobs.current_bar_metrics(spark, data_dir("odd"))
    assert_same_rows(store.rows(spark).select(*columns).collect(), expected.select(*columns).collect())
    assert not metric_changes.update_metrics(spark, store, payloads)
    assert_same_rows(store.rows(spark).drop("run").collect(), stored, rel=0, abs_tol=0)
