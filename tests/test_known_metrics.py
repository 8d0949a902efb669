"""Metrics as first known, trend signals, watchlist files and mended landing rows.

All symbols, prices, list names and landed lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barwise import schemas
from barwise.operators.point_in_time import point_in_time_metrics, trend_backtest
from barwise.sources import landing
from tests.conftest import assert_same_rows

D, T = dt.date, dt.datetime
DAY = 86_400_000
ELEMENT = (
    "response_id long, symbol string, fetched_at timestamp, index int, t long, v double, vw double, o double,"
    "c double, h double, l double, n int"
)


def _fetched(spark, fetches):
    """Bar elements from (day of fetch, day of bar, close)."""
    rows = [
        (i, "a", T(2024, 1, 1) + dt.timedelta(days=fetch), 0, day * DAY, None, None, None, close, None, None, None)
        for i, (fetch, day, close) in enumerate(fetches)
    ]
    elements = spark.createDataFrame(rows, ELEMENT)
    return elements, elements.select("symbol", "fetched_at", "t")


def test_corrections_and_late_bars_change_no_earlier_row(spark):
    # Day 2 arrives after day 3, and day 1 is corrected from 10 to 20 in between.
    fetches = [(1, 1, 10.0), (3, 3, 15.0), (4, 1, 20.0), (5, 2, 30.0), (6, 4, 60.0)]
    found = point_in_time_metrics(*_fetched(spark, fetches)).orderBy("timestamp").collect()
    assert [(r.timestamp // DAY, r.close_price, r.daily_return, r.moving_avg_50) for r in found] == [
        (1, 10.0, None, 10.0),
        (2, 30.0, 0.5, 25.0),
        (3, 15.0, 0.5, 12.5),
        (4, 60.0, 3.0, 31.25),
    ]


def test_any_order_of_arrival_matches_a_plain_replay(spark):
    chance = random.Random(5)
    fetches = [(chance.randrange(60), chance.randrange(90), float(chance.randrange(1, 50))) for _ in range(900)]
    found = {r.timestamp // DAY: r for r in point_in_time_metrics(*_fetched(spark, fetches), frame_rows=7).collect()}
    closes, expected = {}, {}
    for fetch in range(60):
        arrived = {day: close for at, day, close in fetches if at == fetch}
        new = arrived.keys() - closes.keys()
        closes |= arrived
        for day in new:
            frame = [closes[d] for d in sorted(closes) if d <= day][-7:]
            expected[day] = (closes[day], sum(frame) / len(frame), frame[-1] / frame[-2] - 1 if len(frame) > 1 else None)
    assert found.keys() == expected.keys()
    for day, (close, average, change) in expected.items():
        row = found[day]
        assert (row.close_price, row.moving_avg_50, row.daily_return) == pytest.approx((close, average, change))


def test_trend_is_held_after_signals_only(spark):
    bars = [("a", 1, 10.0), ("a", 2, 20.0), ("a", 3, 40.0), ("a", 4, 0.0), ("a", 5, 20.0), ("a", 6, 30.0), ("b", 1, 5.0)]
    known = [("a", 1, 10.0, 9.0), ("a", 2, 20.0, 15.0), ("a", 3, 40.0, 40.0), ("a", 5, 20.0, 10.0), ("b", 1, None, None)]
    found = trend_backtest(
        spark.createDataFrame(bars, "symbol string, timestamp long, close_price double"),
        spark.createDataFrame(known, "symbol string, timestamp long, close_price double, moving_avg_50 double"),
    )
    assert sorted(tuple(r) for r in found.collect()) == [("a", 5, 3, 2, 6.0, 3.0), ("b", 1, 0, 0, 1.0, 1.0)]


def test_missing_values_are_mended_and_survive_the_text(spark, tmp_path):
    lines = [
        schemas.LANDING_HEADER,
        '2024-01-02,3.0,n/a,1.5,,7.0,8.0,6.0,1704171600000.00,12345.0,abc ,"2024,x,',
        "2024-01-02,99999999999.0,5,1,1,1,1,1,1,,abc ,,,3.5\r",
        "2024-01-02,1,5,1,1,1,1,1,1,2.5,other,,,",
        "2024-01-02,1,5,cut",
    ]
    table = spark.createDataFrame([(1, i + 1, line) for i, line in enumerate(lines)], schemas.LANDING_LINE)
    bars = spark.createDataFrame(
        [("abc ", D(2024, 1, 2), 1, *[1.0] * 6, 1), ("abc ", D(2024, 1, 2), 2, 100.0, 9.0, 9.5, 9.0, 9.0, 9.0, 77)],
        "symbol string, date date, timestamp long, volume double, volume_weighted_avg_price double, opening_price double,"
        "close_price double, highest_price double, lowest_price double, number_of_trades int",
    )
    whole, broken = landing.split_by_width(table)
    assert [r.line for r in broken.collect()] == [lines[4]]
    rows = landing.repair(whole, bars).orderBy("line_no")
    first, second, third = rows.collect()
    assert (first["index"], first.volume, first.opening_price, first.close_price) == (3, 100.0, 9.5, 7.0)
    assert (first.timestamp, first.number_of_trades, first.realtime_start, first.mended) == (1704171600000, 12345, '"2024', 5)
    assert (second["index"], second.number_of_trades, second.unemployment_rate, second.mended) == (None, 77, 3.5, 1)
    assert (third.number_of_trades, third.mended) == (None, 0)
    landing.write_landing(rows, str(tmp_path / "text"), quote="")
    read = landing.read_landing(spark, str(tmp_path / "text"))
    assert_same_rows(read.collect(), rows.select(*schemas.LANDING_COLUMNS).collect(), rel=0, abs_tol=0)


def test_no_bars_give_no_rows(spark):
    elements = spark.createDataFrame([], ELEMENT)
    known = point_in_time_metrics(elements, elements.select("symbol", "fetched_at", "t"))
    assert known.count() == 0
    assert trend_backtest(known.select("symbol", "timestamp", F.lit(1.0).alias("close_price")), known).count() == 0
