"""JSON payload readers, batch unions, range selection and catalog helpers.

The JSON documents and bars here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from barwise.operators.current import select_range
from barwise.plans import warehouse
from barwise.sources.payloads import (
    bar_elements,
    read_bar_payload_files,
    read_observation_files,
    union_batches,
)


def test_json_payload_files_by_symbol_folder(spark, tmp_path):
    for symbol, closes in {"AAA": [1.0, 2.0], "BBB": [3.0]}.items():
        folder = tmp_path / f"symbol={symbol}"
        folder.mkdir()
        doc = {"results": [{"c": c, "t": i * 86400000, "extra": 1} for i, c in enumerate(closes)], "status": "OK"}
        (folder / "part-0.json").write_text(json.dumps(doc, indent=2))
    docs = read_bar_payload_files(spark, str(tmp_path))
    rows = docs.selectExpr("symbol", "inline(results)").select("symbol", "c", "t").collect()
    assert sorted(tuple(r) for r in rows) == [("AAA", 1.0, 0), ("AAA", 2.0, 86400000), ("BBB", 3.0, 0)]


def test_observation_files(spark, tmp_path):
    doc = {"observations": [{"date": "2024-01-01", "value": "3.7", "realtime_start": "a", "realtime_end": "b"}]}
    (tmp_path / "obs.json").write_text(json.dumps(doc))
    rows = read_observation_files(spark, str(tmp_path), "UNEMP_RATE").selectExpr("series_id", "inline(observations)").collect()
    assert [(r.series_id, r.date, r.value) for r in rows] == [("UNEMP_RATE", "2024-01-01", "3.7")]


def test_union_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2,)], "id int")
    assert sorted(tuple(r) for r in union_batches([a, b, a]).collect()) == [(1, "x"), (1, "x"), (2, None)]


def test_null_or_empty_results_give_no_rows(spark):
    from barwise import schemas

    rows = [
        (1, "AAA", None, None, dt.datetime(2024, 1, 1), "ERROR", "r", True, None, None, "boom"),
        (2, "AAA", None, None, dt.datetime(2024, 1, 1), "OK", "r", True, 0, [], None),
        (3, "AAA", None, None, dt.datetime(2024, 1, 1), "OK", "r", True, 1, [(1.0, None, 1.0, 1.0, 1.0, 1.0, 5, 1)], None),
    ]
    payloads = spark.createDataFrame(rows, schemas.BAR_PAYLOAD)
    got = bar_elements(payloads).collect()
    assert [(r.response_id, r["index"], r.vw, r.t) for r in got] == [(3, 0, None, 5)]


def test_select_range_includes_both_ends(spark):
    bars = spark.createDataFrame(
        [("A", dt.date(2024, 1, d)) for d in (1, 2, 3)] + [("B", dt.date(2024, 1, 2))], "symbol string, date date"
    )
    got = select_range(bars, ["A"], "2024-01-02", "2024-01-03").collect()
    assert sorted(r.date.day for r in got) == [2, 3]


def test_drop_relation_uses_the_drop_of_its_kind(spark, tmp_path):
    warehouse.ensure_database(spark, "helpers_db")
    df = spark.createDataFrame([(1,)], "x int")
    warehouse.materialize(spark, df, str(tmp_path / "t"), "helpers_db.t")
    assert warehouse.relation_kind(spark, "helpers_db.t") in ("EXTERNAL", "MANAGED")
    warehouse.publish_view(spark, df, "helpers_view")
    assert warehouse.relation_kind(spark, "helpers_view") == "TEMPORARY"
    assert warehouse.scan_relation(spark, "helpers_db.t").collect() == warehouse.scan_relation(spark, "helpers_view").collect()
    warehouse.drop_relation(spark, "helpers_db.t")
    warehouse.drop_relation(spark, "helpers_view")
    assert warehouse.relation_kind(spark, "helpers_db.t") is None
    assert warehouse.relation_kind(spark, "helpers_view") is None


def test_refresh_is_repeatable(spark):
    from barwise import jobs
    from tests.conftest import data_dir

    first = sorted(tuple(r) for r in jobs.refresh_warehouse(spark, data_dir("sf0.001")).collect())
    second = sorted(tuple(r) for r in jobs.refresh_warehouse(spark, data_dir("sf0.001")).collect())
    assert first == second
    models_first = sorted(tuple(r) for r in jobs.build_models(spark, data_dir("sf0.001")).collect())
    models_second = sorted(tuple(r) for r in jobs.build_models(spark, data_dir("sf0.001")).collect())
    assert models_first == models_second


def test_unwritable_landing_fails_before_dropping(spark, tmp_path):
    from barwise.plans.refresh import refresh
    from barwise.sources.payloads import load_bar_payloads, load_observation_payloads
    from tests.conftest import data_dir

    warehouse.ensure_database(spark, "guard_db")
    keep = spark.createDataFrame([(1,)], "x int")
    warehouse.materialize(spark, keep, str(tmp_path / "bars"), "guard_db.bars")
    blocker = tmp_path / "blocked"
    blocker.write_text("a file where the landing folder should go")
    folder = data_dir("sf0.001")
    with pytest.raises(Exception):
        refresh(spark, load_bar_payloads(spark, folder), load_observation_payloads(spark, folder), str(blocker), "guard_db")
    assert warehouse.relation_kind(spark, "guard_db.bars") is not None
