"""Stored current-bar table, incremental merges and streaming jobs."""

from __future__ import annotations

import pytest

from barwise import jobs
from barwise.plans.sql import reference_sql
from tests.conftest import assert_same_rows, data_dir, run_duckdb

JOBS = [
    "upsert_current_bars",
    "incremental_refresh",
    "stream_current_bars",
    "stream_observation_latest",
    "stream_fetch_counts",
]


def _split_files(spark, folder, table, parts, target):
    """Write ``table`` as ``parts`` single Parquet files, in the table's row order."""
    import glob
    import os
    import shutil

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{folder}/{table}.parquet").withColumn("_pos", F.monotonically_increasing_id())
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("_pos")))
    os.makedirs(target, exist_ok=True)
    paths = []
    for p in range(1, parts + 1):
        staging = f"{target}/_staging-{p:03d}"
        ranked.where(F.col("_part") == p).orderBy("_pos").drop("_pos", "_part").coalesce(1).write.parquet(staging)
        path = f"{target}/{table}-{p:03d}.parquet"
        shutil.copy(glob.glob(f"{staging}/part-*.parquet")[0], path)
        paths.append(path)
    return paths


def test_late_older_fetch_does_not_overwrite(spark, tmp_path):
    import datetime as dt

    from barwise import schemas
    from barwise.plans import upsert

    def payload(rid, fetched, close):
        return (rid, "AAA", dt.date(2024, 1, 1), dt.date(2024, 1, 31), fetched, "OK", "r", True, 1,
                [(1.0, 1.0, 1.0, close, 1.0, 1.0, 1706677200000, 1)], None)

    newer = spark.createDataFrame([payload(2, dt.datetime(2024, 2, 2), 20.0)], schemas.BAR_PAYLOAD)
    older = spark.createDataFrame([payload(1, dt.datetime(2024, 2, 1), 10.0)], schemas.BAR_PAYLOAD)
    store = upsert.current_bar_store(str(tmp_path / "store"))
    upsert.upsert_current_bars(spark, store, newer)
    upsert.upsert_current_bars(spark, store, older)
    rows = upsert.current_table(spark, store).collect()
    assert [(r.response_id, r.close_price) for r in rows] == [(2, 20.0)]


def test_a_merge_rewrites_only_the_months_it_touches(spark, tmp_path):
    import datetime as dt
    from pathlib import Path

    from barwise import schemas
    from barwise.plans import upsert

    day = 86_400_000

    def payload(rid, *bars):
        results = [(1.0, 1.0, 1.0, close, 1.0, 1.0, t, 1) for t, close in bars]
        return (rid, "AAA", dt.date(2024, 1, 1), dt.date(2024, 3, 31), dt.datetime(2024, 4, rid), "OK", "r", True, 1, results, None)

    january, february = 1_704_171_600_000, 1_704_171_600_000 + 31 * day
    store = upsert.current_bar_store(str(tmp_path / "store"))
    apply = lambda *payloads: upsert.upsert_current_bars(spark, store, spark.createDataFrame([*payloads], schemas.BAR_PAYLOAD))
    files = lambda: {str(f): f.stat().st_mtime_ns for f in Path(tmp_path).rglob("versions/*/rows/*/*.parquet")}
    apply(payload(1))
    assert store.rows(spark).count() == 0
    apply(payload(2, (january, 1.0), (february, 2.0)))
    before, first = files(), store.head(spark)
    apply(payload(3, (february, 3.0), (february + day, 4.0)))
    after, second = files(), store.head(spark)
    assert before.items() <= after.items()
    assert second.parts["2024-01"] == first.parts["2024-01"]
    assert {f.split("_part=")[1][:7] for f in after.keys() - before.keys()} == {"2024-02"}
    assert sorted(r.close_price for r in store.rows(spark).collect()) == [1.0, 3.0, 4.0]
    assert store.retired(spark) == [first.parts["2024-02"]]
    assert apply(payload(3, (february, 3.0))) is False and files() == after


def test_incremental_job_with_a_kept_store(spark, tmp_path):
    folder = data_dir("odd")
    first = jobs.incremental_refresh(spark, folder, str(tmp_path / "store")).collect()
    again = jobs.incremental_refresh(spark, folder, str(tmp_path / "store")).collect()
    assert_same_rows(again, first, rel=0, abs_tol=0)
    assert_same_rows(first, run_duckdb(reference_sql("incremental_refresh"), folder))
