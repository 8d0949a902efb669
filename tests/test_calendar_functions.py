"""Calendar arithmetic against Python's own calendar, on random values."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from barwise.functions.parsing import epoch_ms_to_date
from barwise.operators.bar_analytics import weekdays_between

EPOCH = dt.datetime(1970, 1, 1)


def test_epoch_ms_to_date_matches_python(spark):
    rng = random.Random(7)
    values = [rng.randint(-5_000_000_000_000, 5_000_000_000_000) for _ in range(300)] + [-1, 0, 86_399_999, 86_400_000]
    df = spark.createDataFrame([(v,) for v in values], "t long")
    got = [r.d for r in df.select(epoch_ms_to_date(F.col("t")).alias("d")).collect()]
    expected = [(EPOCH + dt.timedelta(milliseconds=v)).date() for v in values]
    assert got == expected


def test_weekdays_between_matches_brute_force(spark):
    rng = random.Random(11)
    pairs = []
    for _ in range(200):
        a = dt.date(1965, 1, 1) + dt.timedelta(days=rng.randint(0, 30_000))
        pairs.append((a, a + dt.timedelta(days=rng.randint(0, 40))))
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r.n for r in df.select(weekdays_between(F.col("a"), F.col("b")).alias("n")).collect()]
    expected = [sum(1 for k in range((b - a).days + 1) if (a + dt.timedelta(days=k)).weekday() < 5) for a, b in pairs]
    assert got == expected
