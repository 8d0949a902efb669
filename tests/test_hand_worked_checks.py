"""Quarantine flags, market breadth and revised observations worked out by hand.

All responses, prices and observations are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from barwise import schemas
from barwise.operators.bar_analytics import market_breadth
from barwise.operators.observations import observation_revisions
from barwise.operators.validation import bar_payload_flags, observation_flags
from barwise.sources.payloads import observation_elements

D, T = dt.date, dt.datetime


def test_flags_of_bar_responses(spark):
    def response(number, results):
        return (number, "A", D(2024, 1, 1), D(2024, 1, 9), T(2024, 2, 1), "OK", "x", True, 0, results, None)

    good = (1.0, 5.0, 5.0, 5.0, 6.0, 4.0)  # v, vw, o, c, h, l
    lists = {
        1: None,
        2: [],
        3: [(*good, 10, 1), (*good, 20, 1)],
        4: [(*good, 20, 1), (*good, None, 1), (*good, 10, 1), (*good, 20, 1)],
        5: [(1.0, None, 5.0, 5.0, 6.0, 4.0, 10, 1), (1.0, 5.0, 7.0, 5.0, 6.0, 4.0, 20, 1), (1.0, 5.0, 0.0, 5.0, 6.0, 0.0, 30, None)],
    }
    rows = [response(number, results) for number, results in lists.items()]
    found = bar_payload_flags(spark.createDataFrame(rows + rows[3:4], schemas.BAR_PAYLOAD)).collect()
    assert sorted(((r.response_id, r["index"], r.reason) for r in found), key=str) == [
        (1, None, "no_results"),
        (4, 1, "no_timestamp"),
        (4, 3, "duplicate_t"),
        (4, None, "unordered"),
        (5, 0, "missing_value"),
        (5, 1, "bad_range"),
        (5, 2, "bad_range"),
        (5, 2, "missing_value"),
    ]


def _series(spark, responses):
    rows = [
        (number, "S", T(2024, 1, day), "2024-01-01", "9999-12-31", "percent", values and [("", "", *v) for v in values])
        for number, day, values in responses
    ]
    return spark.createDataFrame(rows, schemas.OBSERVATION_PAYLOAD)


def test_flags_of_series_responses(spark):
    values = [("2024-01-01", "3.5"), ("2024-01-32", "."), ("2024-02-30", "x"), (None, None), ("2024-01-01", "-1e2")]
    found = observation_flags(_series(spark, [(1, 1, values), (2, 1, None)])).collect()
    assert sorted(((r.response_id, r["index"], r.reason) for r in found), key=str) == [
        (1, 1, "bad_date"),
        (1, 1, "missing_value"),
        (1, 2, "bad_date"),
        (1, 2, "bad_value"),
        (1, 3, "bad_date"),
        (1, 3, "missing_value"),
        (2, None, "no_observations"),
    ]


def test_revised_observations(spark):
    responses = [
        (3, 2, [("2024-01-01", "4.0"), ("2024-02-01", "7")]),
        (1, 1, [("2024-01-01", "9"), ("2024-01-01", "3.0"), ("2024-02-01", "7.0")]),  # the later position counts
        (2, 2, [("2024-01-01", "5"), ("2024-02-01", ".")]),
        (4, 3, None),
    ]
    found = observation_revisions(observation_elements(_series(spark, responses))).collect()
    assert [tuple(r) for r in found] == [("S", D(2024, 1, 1), 3.0, 4.0, 3, 3)]


def test_breadth_counts_rises_and_falls(spark):
    closes = {"A": [10.0, 11.0, 11.0], "B": [10.0, 9.0, None], "C": [0.0, 5.0, 6.0]}
    bars = [(s, D(2024, 1, i + 1), i, c, 100.0 if s != "C" else None) for s, cs in closes.items() for i, c in enumerate(cs)]
    table = spark.createDataFrame(bars, "symbol string, date date, timestamp long, close_price double, volume double")
    found = market_breadth(table).orderBy("date").collect()
    assert [tuple(r)[1:] for r in found] == [(3, 0, 0, 20 / 3, 200.0), (3, 1, 1, 25 / 3, 200.0), (3, 1, 0, 8.5, 200.0)]
