"""As-of join and watchlist range merging on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from barwise.operators.asof import asof_join

D = dt.date


def test_asof_join_edges(spark):
    obs = spark.createDataFrame(
        [(D(2020, 1, 1), 1.0), (D(2020, 1, 15), 2.0), (D(2020, 6, 1), 3.0)], "obs_date date, value double"
    )
    rows = spark.createDataFrame(
        [(D(2019, 12, 31),), (D(2020, 1, 1),), (D(2020, 1, 14),), (D(2020, 1, 15),), (D(2020, 4, 30),),
         (D(2020, 6, 1),), (D(2023, 3, 3),), (None,)],
        "date date",
    )
    got = {r.date: (r.obs_date, r.value) for r in asof_join(rows, obs).collect()}
    assert got == {
        D(2019, 12, 31): (None, None),
        D(2020, 1, 1): (D(2020, 1, 1), 1.0),
        D(2020, 1, 14): (D(2020, 1, 1), 1.0),
        D(2020, 1, 15): (D(2020, 1, 15), 2.0),
        D(2020, 4, 30): (D(2020, 1, 15), 2.0),
        D(2020, 6, 1): (D(2020, 6, 1), 3.0),
        D(2023, 3, 3): (D(2020, 6, 1), 3.0),
        None: (None, None),
    }
