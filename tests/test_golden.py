"""A six-bar case worked out by hand, and edge cases of the metric rules.

All prices, symbols and observations here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from barwise import schemas
from barwise.plans import models
from barwise.plans.ingest import integrate

T1, T2, T3 = 1706677200000, 1706763600000, 1706850000000  # 2024-01-31/02-01/02-02, 05:00 UTC
BARS = {
    "AAA": [(T1, 99, 100, 102, 96, 1000, 99.5, 10), (T2, 101, 110, 125, 100, 2000, 108, 20), (T3, 108, 99, 108, 90, 3000, 101, 30)],
    "BBB": [(T1, 49, 50, 54, 45, 400, 49.5, 4), (T2, 50, 40, 50, 40, 800, 44, 8), (T3, 41, 60, 60, 40, 300, 52, 6)],
}
D = dt.date


def _payloads(spark):
    rows = []
    for rid, (symbol, bars) in enumerate(BARS.items(), start=1):
        results = [(float(v), float(vw), float(o), float(c), float(h), float(l), t, n) for t, o, c, h, l, v, vw, n in bars]
        rows.append((rid, symbol, D(2024, 1, 1), D(2024, 2, 29), dt.datetime(2024, 3, 1), "OK", "x", True, 3, results, None))
    bar_payloads = spark.createDataFrame(rows, schemas.BAR_PAYLOAD)
    obs = [("2024-06-07", "9999-12-31", "2024-01-01", "3.7"), ("2024-06-07", "9999-12-31", "2024-02-01", "3.9")]
    observation_payloads = spark.createDataFrame(
        [(1, "UNEMP_RATE", dt.datetime(2024, 6, 7), "2024-06-07", "9999-12-31", "percent", obs)],
        schemas.OBSERVATION_PAYLOAD,
    )
    return bar_payloads, observation_payloads


@pytest.fixture(scope="module")
def landing(spark):
    bar_payloads, observation_payloads = _payloads(spark)
    return integrate(bar_payloads, observation_payloads).cache()


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_integrated_rows_and_index(landing):
    rows = landing.collect()
    assert len(rows) == 6
    assert sorted((r.symbol, r["index"]) for r in rows) == [("AAA", 0), ("AAA", 1), ("AAA", 2), ("BBB", 0), ("BBB", 1), ("BBB", 2)]
    rated = [r for r in rows if r.unemployment_rate is not None]
    assert {(r.date, r.unemployment_rate) for r in rated} == {(D(2024, 2, 1), 3.9)}
    macro = models.split_macro(landing).collect()
    assert [tuple(r) for r in macro] == [(D(2024, 2, 1), 3.9)] * 2


def test_bar_metrics_keeps_join_repetition(landing):
    got = models.bar_metrics(models.split_bars(landing), models.split_macro(landing)).collect()
    expected = [
        ("AAA", D(2024, 1, 31), None, 100, 1, 6.25),
        ("AAA", D(2024, 2, 1), 0.1, 105, 9, 25),
        ("AAA", D(2024, 2, 1), 0.0, 106.666667, 9, 25),
        ("AAA", D(2024, 2, 2), -0.1, 104.75, -9, 20),
        ("BBB", D(2024, 1, 31), None, 50, 1, 20),
        ("BBB", D(2024, 2, 1), -0.2, 45, -10, 25),
        ("BBB", D(2024, 2, 1), 0.0, 43.333333, -10, 25),
        ("BBB", D(2024, 2, 2), 0.5, 47.5, 19, 50),
    ]
    rows = sorted(
        ((r.symbol, r.date, r.daily_return, r.moving_avg_50, r.price_change, r.intraday_volatility) for r in got),
        key=lambda x: (x[0], x[1], x[3]),
    )
    assert len(rows) == len(expected)
    for a, e in zip(rows, sorted(expected, key=lambda x: (x[0], x[1], x[3]))):
        assert a[:2] == e[:2] and all(_close(x, y) for x, y in zip(a[2:], e[2:])), (a, e)


def test_summaries(landing):
    bars, macro = models.split_bars(landing), models.split_macro(landing)
    daily = {r.date: r for r in models.daily_summary(bars, macro).collect()}
    per_symbol = {r.symbol: r for r in models.symbol_summary(bars, macro).collect()}
    expected = {
        D(2024, 1, 31): (700, 75, 74, 78, 70.5, None, 2),
        D(2024, 2, 1): (1400, 75, 75.5, 87.5, 70, 3.9, 4),
        D(2024, 2, 2): (1650, 79.5, 74.5, 84, 65, None, 2),
        "AAA": (2000, 104.75, 102.25, 115, 96.5, 3.9, 4),
        "BBB": (575, 47.5, 47.5, 53.5, 41.25, 3.9, 4),
    }
    for key, values in expected.items():
        r = daily[key] if isinstance(key, dt.date) else per_symbol[key]
        got = (r.avg_volume, r.avg_close_price, r.avg_opening_price, r.avg_highest_price, r.avg_lowest_price,
               r.avg_unemployment_rate, r.record_count)
        assert all(_close(a, b) for a, b in zip(got[:6], values[:6])) and got[6] == values[6], (key, got)


def test_dedupe_macro(landing):
    bars, macro = models.split_bars(landing), models.split_macro(landing)
    got = models.bar_metrics(bars, macro, dedupe_macro=True).collect()
    averages = {(r.symbol, r.date): r.moving_avg_50 for r in got}
    assert len(got) == 6
    assert [averages[("AAA", D(2024, 1, d))] if d == 31 else averages[("AAA", D(2024, 2, d))] for d in (31, 1, 2)] == [100, 105, 103]
    assert [averages[("BBB", D(2024, 1, 31))], averages[("BBB", D(2024, 2, 1))], averages[("BBB", D(2024, 2, 2))]] == [50, 45, 50]
    daily = models.daily_summary(bars, macro, dedupe_macro=True).collect()
    assert {r.record_count for r in daily} == {2}
    per_symbol = {r.symbol: r for r in models.symbol_summary(bars, macro, dedupe_macro=True).collect()}
    assert per_symbol["AAA"].record_count == 3 and _close(per_symbol["AAA"].avg_close_price, 103)
    assert _close(per_symbol["BBB"].avg_close_price, 50)


def _bars(spark, closes, lows=None, symbol="ZZZ"):
    rows = []
    for i, c in enumerate(closes):
        low = (lows[i] if lows else 1.0)
        rows.append((D(2020, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, c, 2.0, low, i, 1, symbol))
    schema = "date date, volume double, volume_weighted_avg_price double, opening_price double, close_price double, highest_price double, lowest_price double, timestamp bigint, number_of_trades int, symbol string"
    return spark.createDataFrame(rows, schema)


def _empty_macro(spark):
    return spark.createDataFrame([], "date date, unemployment_rate double")


def test_moving_average_counts_rows(spark):
    bars = _bars(spark, [float(i) for i in range(1, 61)])
    got = sorted(models.bar_metrics(bars, _empty_macro(spark)).collect(), key=lambda r: r.date)
    assert [got[i].moving_avg_50 for i in (0, 49, 50, 59)] == [1.0, 25.5, 26.5, 35.5]


def test_null_close_and_zero_divisors(spark):
    bars = _bars(spark, [10.0, None, 12.0, 0.0, 5.0], lows=[1.0, 1.0, 0.0, 1.0, 1.0])
    got = sorted(models.bar_metrics(bars, _empty_macro(spark)).collect(), key=lambda r: r.date)
    assert [r.daily_return for r in got] == [None, None, None, -1.0, None]
    assert [r.moving_avg_50 for r in got] == [10.0, 10.0, 11.0, 22.0 / 3, 27.0 / 4]
    assert got[2].intraday_volatility is None


def test_repetition_beyond_the_frame(spark):
    # A bar repeated 120 times by the macro join: copies past the frame average to the close.
    bars = _bars(spark, [10.0, 20.0])
    macro = spark.createDataFrame([(D(2020, 1, 2), 1.0)] * 120, "date date, unemployment_rate double")
    got = models.bar_metrics(bars, macro).collect()
    second = [r for r in got if r.date == D(2020, 1, 2)]
    assert len(got) == 121 and len(second) == 120
    assert sorted(r.daily_return for r in second) == [0.0] * 119 + [1.0]
    assert sum(1 for r in second if r.moving_avg_50 == 20.0) == 120 - 49


def test_utc_day_of_epoch_ms(spark):
    from pyspark.sql import functions as F

    from barwise.functions.parsing import epoch_ms_to_date

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(-1,), (0,), (86399999,)], "t bigint")
        got = [r.d for r in df.select(epoch_ms_to_date(F.col("t")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [D(1969, 12, 31), D(1970, 1, 1), D(1970, 1, 1)]


def test_no_bars_gives_empty_outputs_with_schemas(spark):
    bars = _bars(spark, []) if False else spark.createDataFrame([], _bars(spark, [1.0]).schema)
    macro = _empty_macro(spark)
    metrics = models.bar_metrics(bars, macro)
    assert metrics.count() == 0 and metrics.columns == schemas.BAR_METRIC_COLUMNS
    assert models.daily_summary(bars, macro).count() == 0
    assert models.symbol_summary(bars, macro).count() == 0


def test_strict_parsers(spark):
    from pyspark.sql import functions as F

    from barwise.functions.parsing import parse_decimal, parse_int, parse_iso_date

    df = spark.createDataFrame([("12",), ("12.0",), ("n/a",), (".",), ("NaN",), ("2016-04-32",), ("2016-02-29",), ("-3.5e2",)], "x string")
    got = df.select(parse_int("x").alias("i"), parse_decimal("x").alias("d"), parse_iso_date("x").alias("t")).collect()
    assert [r.i for r in got] == [12, None, None, None, None, None, None, None]
    assert [r.d for r in got] == [12.0, 12.0, None, None, None, None, None, -350.0]
    assert [r.t for r in got] == [None] * 6 + [D(2016, 2, 29), None]


def test_runs_of_varying_rows_match_brute_force(spark):
    import duckdb

    from barwise.plans.models import enriched_wide_table

    # Made-up landing rows: 120 copies of one day differing only in index, around other days.
    rows = []
    for i in range(30):
        rows.append((D(2020, 1, 1) + dt.timedelta(days=i), i, float(i), 10.0 + i % 7))
    for i in range(120):
        rows.append((D(2020, 3, 1), i, 5.0, 11.0))
    for i in range(60):
        rows.append((D(2020, 3, 2), i % 3, 6.0, None if i % 11 == 0 else 12.0 + i % 2))
    full = [
        (d, idx, vol, None, None, c, None, None, None, None, "ZZZ", None, None, None) for d, idx, vol, c in rows
    ]
    landing = spark.createDataFrame(full, schemas.LANDING)
    got = [tuple(r) for r in enriched_wide_table(landing).collect()]
    con = duckdb.connect()
    con.register("landing", landing.toPandas())
    expected = con.execute(
        """SELECT date, "index", volume, volume_weighted_avg_price, opening_price, close_price, highest_price,
                  lowest_price, "timestamp", number_of_trades, symbol,
                  (close_price - lag(close_price) OVER w) / NULLIF(lag(close_price) OVER w, 0),
                  avg(close_price) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
                  realtime_start, realtime_end, unemployment_rate
           FROM landing
           WINDOW w AS (PARTITION BY symbol ORDER BY date NULLS LAST, close_price NULLS LAST, "index" NULLS LAST,
                        volume NULLS LAST)"""
    ).fetchall()
    from tests.conftest import assert_same_rows

    assert_same_rows(got, [tuple(None if isinstance(v, float) and v != v else v for v in r) for r in expected])


def test_joined_rows_repeat_each_bar_once_per_macro_row(landing):
    bars, macro = models.split_bars(landing), models.split_macro(landing)
    rows = models.joined_rows(bars, macro).collect()
    assert len(rows) == 8
    assert sum(1 for r in rows if r.unemployment_rate == 3.9) == 4
    assert rows[0].__fields__ == [*schemas.BAR_COLUMNS, "unemployment_rate"]
    deduped = models.joined_rows(bars, macro, dedupe_macro=True).collect()
    assert len(deduped) == 6 and sum(1 for r in deduped if r.unemployment_rate == 3.9) == 2


def test_expand_counts_over_several_chunks(spark):
    from barwise.operators.sequence import expand_counts

    rows = spark.createDataFrame([("a", 1), ("b", 50), ("c", 7), ("d", 0)], "k string, _count long")
    got = expand_counts(rows, chunk_rows=7).groupBy("k").count().collect()
    assert sorted((r.k, r["count"]) for r in got) == [("a", 1), ("b", 50), ("c", 7)]
