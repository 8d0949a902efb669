"""Stored metrics are kept by symbol, so that neither they nor the reports are shuffled more than needed."""

from __future__ import annotations

import datetime as dt

import pytest

from barwise import schemas
from barwise.operators.sequence import sequence_metrics
from barwise.plans import reports, warehouse


def exchanges(df) -> int:
    """Shuffles of the plan as it stands before it runs."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def landing_rows(spark):
    """Made-up landing rows: three symbols and none, one row twice, rates on two dates."""
    rows = []
    for i in range(12):
        for symbol in ("A", "B ", "C", None):
            row = dict.fromkeys(schemas.LANDING_COLUMNS)
            price = 10.0 + i * (1 + len(symbol or ""))
            row |= {"symbol": symbol, "date": dt.date(2024, 1, 1 + i), "close_price": price, "opening_price": price - 1}
            row |= {"highest_price": price + 2, "lowest_price": float(i), "volume": 5.0 * i, "number_of_trades": i}
            row |= {"unemployment_rate": 4.0 if i in (3, 7) else None}
            rows += [tuple(row.values())] * (2 if i == 5 and symbol == "A" else 1)
    return spark.createDataFrame(rows, schemas.LANDING)


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("kept-by-symbol")
    warehouse.ensure_database(spark, "kept")
    warehouse.materialize(spark, landing_rows(spark), str(folder / "landing"), "kept.landing")
    return folder


def test_few_copies_change_no_row(spark, models):
    found = []
    for few in (False, True):
        warehouse.build_models(spark, "kept.landing", str(models / f"models-{few}"), "kept", few_copies=few)
        found.append(sorted(map(str, spark.table("kept.bar_metrics").collect())))
    assert found[0] == found[1]
    # Four rows carry the rate of each of two dates, so 8 rows count four times; one row is there twice.
    assert len(found[0]) == 12 * 4 + 1 + 8 * 3


def test_rows_that_hardly_repeat_are_shuffled_once(spark):
    rows = landing_rows(spark).where("symbol is not null").select("symbol", "date", "close_price")
    plans = [exchanges(sequence_metrics(rows, "symbol", ["date", "close_price"], "close_price", few_copies=few)) for few in (False, True)]
    assert plans[0] > plans[1]


def test_reports_group_stored_metrics_where_they_are(spark, models):
    warehouse.build_models(spark, "kept.landing", str(models / "models"), "kept")
    runs = spark.table("kept.bar_metric_runs")
    tables = reports.report_tables(runs, by_symbol=True)
    assert [exchanges(table) for table in tables.values()] == [0] * 5
    sorted_all = reports.report_tables(runs)
    for name, table in tables.items():
        assert sorted(table.collect()) == sorted(sorted_all[name].collect())
