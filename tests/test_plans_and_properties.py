"""Physical plan shapes that matter at scale, and properties of the results."""

from __future__ import annotations

import pytest

from barwise import jobs
from barwise.plans import models
from barwise.sources.landing import scan_landing_lines
from tests.conftest import assert_same_rows, data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["bar_metrics", "daily_summary", "current_bar_metrics", "top_daily_returns", "select_universe",
     "rate_asof_join", "landing_vs_payload_reconcile", "enriched_wide_table"],
)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_current_bars_pre_aggregate_before_shuffle(spark):
    plan = _plan(jobs.latest_bar_per_symbol(spark, data_dir("sf0.01")))
    assert "partial_max(struct(fetched_at" in plan


def test_top_returns_limit_each_date_before_the_shuffle(spark):
    plan = _plan(jobs.top_daily_returns(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_macro_side_is_broadcast_and_bars_never_shuffled_by_date(spark):
    plan = _plan(jobs.daily_summary(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_summary_counts_add_up_to_joined_rows(spark):
    folder = data_dir("sf0.01")
    metrics = jobs.bar_metrics(spark, folder).count()
    daily = jobs.daily_summary(spark, folder).agg({"record_count": "sum"}).first()[0]
    per_symbol = jobs.symbol_summary(spark, folder).agg({"record_count": "sum"}).first()[0]
    assert metrics == daily == per_symbol


def test_join_repeats_each_bar_once_per_macro_row(spark):
    landing = scan_landing_lines(spark, data_dir("sf0.01"))
    bars, macro = models.split_bars(landing), models.split_macro(landing)
    per_date_bars = {r["date"]: r["count"] for r in bars.groupBy("date").count().collect()}
    per_date_macro = {r["date"]: r["count"] for r in macro.groupBy("date").count().collect()}
    daily = {r.date: r.record_count for r in models.daily_summary(bars, macro).collect()}
    for d, b in per_date_bars.items():
        assert daily[d] == b * max(per_date_macro.get(d, 0) if d is not None else 0, 1)


@pytest.mark.parametrize("name", ["bar_metrics", "current_bar_metrics", "monthly_bar_rollup", "select_universe"])
def test_results_do_not_depend_on_partitions_or_time_zone(spark, name):
    folder = data_dir("odd")
    base = getattr(jobs, name)(spark, folder).collect()
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = getattr(jobs, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, base, rel=0, abs_tol=0)
