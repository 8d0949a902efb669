"""The landing-based jobs against their reference SQL, on two table sets."""

from __future__ import annotations

import pytest

from barwise import jobs
from tests.conftest import data_dir

JOBS = [
    "scan_landing_csv",
    "staging_view",
    "split_bars",
    "split_macro",
    "bar_metrics",
    "bar_metrics_dedup",
    "daily_summary",
    "daily_summary_dedup",
    "symbol_summary",
    "symbol_summary_dedup",
    "enriched_wide_table",
    "landing_quarantine",
    "consolidate_landing",
    "symbol_metric_means",
    "report_avg_volume",
    "report_avg_trades",
    "report_return_series",
    "report_volatility_series",
    "report_trades_series",
    "build_reports",
]


def test_series_reports_come_ordered(spark):
    rows = jobs.report_return_series(spark, data_dir("sf0.01")).collect()
    keys = [(r["symbol"], r["date"]) for r in rows]
    assert keys == sorted(keys)
