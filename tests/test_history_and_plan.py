"""Bar periods, fetch plans, consolidated runs and return correlations worked out by hand.

All symbols, prices and landed lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from barwise import jobs, schemas
from barwise.operators.fetch_plan import missing_ranges
from barwise.operators.versions import bar_history
from barwise.sources.landing import consolidate
from tests.conftest import data_dir

D, T = dt.date, dt.datetime
ENTRY = "list_name string, symbol string, start_date date, end_date date"


def test_a_value_that_returns_opens_a_new_period(spark):
    fetches = [  # response, fetched on day at hour, position, close
        (1, 1, 9, 0, 5.0), (2, 1, 12, 0, 5.0), (3, 1, 15, 0, 6.0), (4, 2, 9, 0, 6.0), (5, 3, 9, 0, 5.0),
        (5, 3, 9, 1, None), (6, 4, 9, 0, None), (7, 4, 9, 0, 5.0), (5, 3, 9, 1, None),
    ]
    rows = [(r, "a", T(2024, 1, day, hour), i, 0, None, None, None, c, None, None, None) for r, day, hour, i, c in fetches]
    elements = spark.createDataFrame(
        rows + [(9, "a", T(2024, 1, 1), 0, None, *[None] * 7)],
        "response_id long, symbol string, fetched_at timestamp, index int, t long, v double, vw double, o double,"
        "c double, h double, l double, n int",
    )
    found = bar_history(elements).orderBy("valid_from").select("close_price", "valid_from", "valid_to").collect()
    starts = [T(2024, 1, 1, 9), T(2024, 1, 1, 15), T(2024, 1, 3, 9), T(2024, 1, 4, 9), None]
    assert [tuple(r) for r in found] == list(zip([5.0, 6.0, None, 5.0], starts, starts[1:]))


def test_missing_ranges_run_over_weekends(spark):
    # 2024-01-01 is a Monday.
    entries = [
        ("x", " abc", D(2024, 1, 1), D(2024, 1, 19)), ("y", "ABC", D(2024, 1, 10), D(2024, 1, 23)),
        ("x", "late", D(2024, 1, 5), D(2024, 1, 1)), ("x", "sat", D(2024, 1, 6), D(2024, 1, 7)), ("x", "open", None, None),
    ]
    answers = [
        ("ABC", D(2024, 1, 3), D(2024, 1, 4), T(2024, 2, 1), []),
        ("ABC", D(2024, 1, 17), D(2024, 1, 31), T(2024, 1, 18, 23), []),  # covers the 17th only
        ("ABC", D(2024, 1, 1), D(2024, 1, 31), T(2024, 2, 1), None),
        ("abc", D(2024, 1, 1), D(2024, 1, 31), T(2024, 2, 1), []),
    ]
    payloads = spark.createDataFrame(
        answers, "symbol string, range_from date, range_to date, fetched_at timestamp, results array<struct<t long>>"
    )
    found = missing_ranges(payloads, spark.createDataFrame(entries, ENTRY), "2024-01-01", "2024-01-07").collect()
    assert sorted(tuple(r) for r in found) == [
        ("ABC", D(2024, 1, 1), D(2024, 1, 2), 2),
        ("ABC", D(2024, 1, 5), D(2024, 1, 16), 8),
        ("ABC", D(2024, 1, 18), D(2024, 1, 23), 4),
        ("OPEN", D(2024, 1, 1), D(2024, 1, 5), 5),
    ]


def test_the_file_landed_last_wins(spark):
    line = lambda close, symbol="a", more="": f"2024-01-02,0,1.0,1.0,1.0,{close},1.0,1.0,5,3,{symbol},,,{more}"
    lines = [
        (1, 2, line("1.0")), (1, 3, line("2.0") + "\r"), (2, 2, line("")), (3, 2, line("3.0")), (4, 2, line("4.0", more=",")),
        (3, 3, line("7.0", "b")), (9, 2, line("8.0", "b")), (9, 3, line("9.0", "c")), (9, 4, line("9.0", "")),
    ]
    files = [(1, "x", T(2024, 5, 1)), (2, "y", T(2024, 6, 1)), (3, "z", T(2024, 4, 1)), (4, "w", T(2024, 7, 1))]
    found = consolidate(spark.createDataFrame(lines, schemas.LANDING_LINE), spark.createDataFrame(files, schemas.LANDING_FILE))
    assert sorted((r.symbol, r.close_price, r.file_id, r.landed_at) for r in found.collect()) == [
        ("a", None, 2, T(2024, 6, 1)), ("b", 7.0, 3, T(2024, 4, 1)), ("c", 9.0, 9, None),
    ]


def test_a_later_session_finds_every_relation(spark):
    sizes = {r.relation: r.row_count for r in jobs.refresh_warehouse(spark, data_dir("sf0.001")).collect()}
    later = spark.newSession()
    assert {name: later.table(f"market.{name}").count() for name in sizes} == sizes
