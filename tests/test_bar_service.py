"""Fetching from the bar service, over small pages made up for the test."""

from __future__ import annotations

import json

import pytest

from barwise.plans.ingest import fetch_and_ingest
from barwise.sources.bar_service import bar_requests, fetch_bars

DAY = 86_400_000
JAN_2 = 19_724 * DAY  # 2024-01-02


def page(path, bars, following=None, **more):
    """Write one page and return its URL."""
    path.write_text(json.dumps({"results": bars, "next_url": following, **more}))
    return path.as_uri()


def test_requests_quote_any_symbol(spark):
    symbols = spark.createDataFrame([("A,B",), ("A,B",), ("Q X/1",), (None,)], "symbol string")
    found = bar_requests(symbols, "https://service.example/{symbol}/{start}/{end}", "2024-01-01", "2024-01-31")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A,B", "https://service.example/A%2CB/2024-01-01/2024-01-31"),
        ("Q X/1", "https://service.example/Q%20X%2F1/2024-01-01/2024-01-31"),
    ]


def test_every_page_is_followed_and_counted_on(spark, tmp_path):
    last = page(tmp_path / "2", [{"t": JAN_2 + DAY, "c": 3, "n": 6}, {"t": JAN_2 + 30 * DAY}, {"c": 4.5}])
    first = page(tmp_path / "1", [{"t": JAN_2 - 2 * DAY}, {"t": JAN_2, "v": 1.0, "vw": 1.5, "o": 1, "c": 2, "h": 3, "l": 1, "n": 5}], last)
    none = page(tmp_path / "3", None, resultsCount=0)
    requests = spark.createDataFrame([("A,B ", first), ("NONE", none)], "symbol string, url string")
    rows = sorted(tuple(r) for r in fetch_bars(requests, "2024-01-01", "2024-01-31").collect())
    assert rows == [
        ("A,B ", 1, 1.0, 1.5, 1.0, 2.0, 3.0, 1.0, JAN_2, 5),
        ("A,B ", 2, None, None, None, 3.0, None, None, JAN_2 + DAY, 6),
        ("A,B ", 4, None, None, None, 4.5, None, None, None, None),
    ]


@pytest.mark.parametrize("broken", ["missing", "refused"])
def test_a_page_that_fails_fails_the_run_and_keeps_the_old_table(spark, tmp_path, broken):
    bad = page(tmp_path / "bad", None, status="NOT_AUTHORIZED") if broken == "refused" else (tmp_path / "gone").as_uri()
    rates = tmp_path / "rates"
    rates.write_text(json.dumps({"observations": [{"date": "2024-01-02", "value": "3.7"}, {"date": "2024-01-02", "value": "."}]}))
    series = spark.createDataFrame([("UNEMP_RATE", rates.as_uri())], "series_id string, url string")
    good = spark.createDataFrame([("A", page(tmp_path / "a", [{"t": JAN_2, "c": 1.0}, {"t": JAN_2 + DAY}]))], "symbol string, url string")
    table = f"fetched_{broken}"
    fetch_and_ingest(spark, good, series, str(tmp_path / "landed"), table=table)
    failing = spark.createDataFrame([("A", page(tmp_path / "b", [{"t": JAN_2}], bad))], "symbol string, url string")
    with pytest.raises(Exception):
        fetch_and_ingest(spark, failing, series, str(tmp_path / "second"), table=table)
    rows = [(r["index"], r.close_price, r.unemployment_rate) for r in spark.table(table).collect()]
    assert sorted(rows, key=repr) == [(0, 1.0, 3.7), (0, 1.0, None), (1, None, None)]
    spark.sql(f"DROP TABLE {table}")
