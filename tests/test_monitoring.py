"""Feed monitoring and rate sensitivity on bars worked out by hand, and declared schemas."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise import jobs, schemas
from barwise.operators import bar_analytics
from barwise.session import read_table
from tests.conftest import data_dir

D = dt.date
DAY = 86_400_000


def millis(day: dt.date) -> int:
    return (day - D(1970, 1, 1)).days * DAY + 5 * 3_600_000


def test_stale_symbols_count_weekdays(spark):
    # The benchmark's latest bar is on Wednesday 2024-01-17.
    last = {"QVX": D(2024, 1, 17), "five": D(2024, 1, 10), "six": D(2024, 1, 9), "qvx": D(2024, 1, 6), "ahead": D(2024, 2, 1)}
    times = spark.createDataFrame([(s, millis(d)) for s, d in last.items()] + [("six", 0)], "symbol string, t long")
    found = {r.symbol: (r.last_date, r.benchmark_date, r.weekdays_behind) for r in bar_analytics.stale_symbols(times, "QVX").collect()}
    assert found == {"six": (last["six"], last["QVX"], 6), "qvx": (last["qvx"], last["QVX"], 8)}
    assert bar_analytics.stale_symbols(times.where("symbol <> 'QVX'"), "QVX").count() == 0


def test_rate_sensitivity_compares_neighbouring_months(spark):
    closes = {
        "up": [100.0, 110.0, 110.0, 121.0],  # returns 0.1, 0, 0.1 against changes 1, 0, 1
        "flat": [5.0, 5.0, 5.0, 5.0],
        "gap": [100.0, None, 110.0, 121.0],
        "one": [7.0],
    }
    rows = [
        (s, D(2024, m, 28), m, c, None, None, None, None, 1) for s, cs in closes.items() for m, c in enumerate(cs, 1)
    ] + [("up", D(2024, 2, 3), 1, 999.0, None, None, None, None, 1)]
    bars = spark.createDataFrame(
        rows,
        "symbol string, date date, timestamp long, close_price double, opening_price double, highest_price double,"
        "lowest_price double, volume double, number_of_trades int",
    )
    rates = spark.createDataFrame(
        [(D(2024, 1, 1), 3.0), (D(2024, 2, 1), 9.0), (D(2024, 2, 8), 4.0), (D(2024, 3, 1), 4.0), (D(2024, 4, 1), 5.0)],
        "date date, value double",
    )
    found = {r.symbol: (r.months, r.correlation) for r in bar_analytics.rate_sensitivity(bars, rates).collect()}
    assert found == {"up": (3, pytest.approx(1.0)), "flat": (3, None), "gap": (1, None), "one": (0, None)}


def test_drawdown_has_a_row_for_symbols_without_prices(spark):
    bars = spark.createDataFrame(
        [("a", D(2024, 1, 1), 1, None), ("b", D(2024, 1, 1), 1, 10.0), ("b", D(2024, 1, 2), 2, 5.0)],
        "symbol string, date date, timestamp long, close_price double",
    )
    found = sorted(tuple(r) for r in bar_analytics.max_drawdown(bars).collect())
    assert found == [("a", None, None, None, None), ("b", -0.5, D(2024, 1, 2), 5.0, 10.0)]


def test_a_renamed_column_or_field_is_an_error(spark, tmp_path):
    table = spark.read.parquet(f"{data_dir('odd')}/bar_payloads.parquet").limit(3)
    table.withColumnRenamed("results", "bars").write.parquet(str(tmp_path / "a" / "bar_payloads.parquet"))
    with pytest.raises(ValueError, match="results is missing"):
        jobs.read_bar_payloads(spark, str(tmp_path / "a"))
    renamed = F.transform("results", lambda bar: bar.dropFields("c").withField("n", F.lit("1")))
    table.withColumn("results", renamed).write.parquet(str(tmp_path / "b" / "bar_payloads.parquet"))
    with pytest.raises(ValueError, match="results.c is missing; results.n is string, not int"):
        read_table(spark, str(tmp_path / "b"), "bar_payloads", schemas.BAR_PAYLOAD)


@pytest.mark.parametrize("name", ["history_gaps", "symbol_coverage", "fetch_latency", "approx_distinct_symbols_by_month", "stale_symbols"])
def test_jobs_on_dates_read_no_prices(spark, name, capsys):
    getattr(jobs, name)(spark, data_dir("odd")).explain()
    schemas_read = [line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line]
    assert schemas_read and all("results:array<struct<t:bigint>>" in line for line in schemas_read)


@pytest.mark.parametrize("name", ["stream_current_bars", "stream_observation_latest", "stream_fetch_counts"])
def test_stream_jobs_continue_where_they_stopped(spark, tmp_path, name):
    run, folder = getattr(jobs, name), data_dir("odd")
    first = sorted(map(str, run(spark, folder, str(tmp_path / "kept")).collect()))
    commits = spark.read.parquet(str(tmp_path / "kept" / "store" / "_commits")).count()
    assert sorted(map(str, run(spark, folder, str(tmp_path / "kept")).collect())) == first
    assert spark.read.parquet(str(tmp_path / "kept" / "store" / "_commits")).count() == commits
