"""Run-length compressed sequence windows against a brute-force computation.

Sequences, weights and closes are random and made up for the test.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barwise.operators import sequence
from barwise.operators.sequence import cut_counts, expand_counts, run_sequence_metrics, sequence_metrics


def _brute_force(rows, frame=50):
    """rows: (symbol, day, close, weight); expand, order, then lag and trailing mean."""
    out = []
    by_symbol = {}
    for symbol, day, close, weight in rows:
        by_symbol.setdefault(symbol, []).extend([(day, close)] * weight)
    for symbol, seq in by_symbol.items():
        seq.sort(key=lambda x: (x[0], math.inf if x[1] is None else x[1]))
        for i, (day, close) in enumerate(seq):
            prev = seq[i - 1][1] if i > 0 else None
            ret = None if close is None or prev is None or prev == 0 else (close - prev) / prev
            window = [c for _, c in seq[max(0, i - frame + 1) : i + 1] if c is not None]
            avg = sum(window) / len(window) if window else None
            out.append((symbol, day, close, ret, avg))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for symbol in ["A", "B"]:
        for day in range(rng.randint(20, 60)):
            for _ in range(rng.choice([1, 1, 1, 2])):
                close = rng.choice([None, 0.0] + [float(rng.randint(1, 30)) for _ in range(8)])
                rows.append((symbol, day, close, rng.choice([1, 1, 2, 3, 7, 60, 130])))
    df = spark.createDataFrame(rows, "symbol string, day int, close double, w long")
    got = expand_counts(
        sequence_metrics(df, "symbol", ["day", "close"], "close", weight_col="w", return_name="r", average_name="a")
    ).collect()
    # Rows with the same symbol, day and close are identical, so compare as multisets.
    key = lambda t: tuple((0, 0) if v is None else (1, round(v, 9) if isinstance(v, float) else v) for v in t)
    actual = sorted(((r.symbol, r.day, r.close, r.r, r.a) for r in got), key=key)
    expected = sorted(_brute_force(rows), key=key)
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert a[:3] == e[:3]
        for x, y in zip(a[3:], e[3:]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12), (a, e)


@pytest.mark.parametrize("days", [[None, *range(0, 120, 3)], [7]], ids=["many dates", "one date"])
def test_rows_without_symbol_match_a_plain_window(spark, monkeypatch, days):
    """Thousands of rows without a symbol, in blocks that are far smaller than a date's rows or hold several."""
    monkeypatch.setattr(sequence, "BLOCK_ROWS", 60)
    rng = random.Random(9)
    closes = [None, 0.0, *(float(c) for c in range(1, 400))]
    rows = [(None, rng.choice(days), rng.choice(closes), 1) for _ in range(3000)] + [(None, 500, 5.0, 1)]
    rows += [("A", day, 2.0, 1) for day in range(5)]
    df = spark.createDataFrame(rows, "symbol string, day int, close double, w long")
    metrics = sequence_metrics(df, "symbol", ["day", "close"], "close", return_name="r", average_name="a")
    df.createOrReplaceTempView("plain_rows")
    plain = spark.sql(
        """
        SELECT symbol, day, close, (close - nullif(lag(close) OVER w, 0)) / nullif(lag(close) OVER w, 0) AS r,
               avg(close) OVER frame AS a
        FROM plain_rows
        WINDOW w AS (PARTITION BY symbol ORDER BY day NULLS LAST, close NULLS LAST),
               frame AS (PARTITION BY symbol ORDER BY day NULLS LAST, close NULLS LAST
                         ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
        """
    )
    rounded = lambda frame: sorted(
        repr(tuple(round(v, 9) if isinstance(v, float) else v for v in row))
        for row in frame.select("symbol", "day", "close", "r", "a").collect()
    )
    assert rounded(expand_counts(metrics)) == rounded(plain)


def test_long_runs_of_varying_rows_match_a_plain_window(spark):
    """Runs shorter and far longer than the frame, with repeated rows, nulls and variants in the last columns."""
    rng = random.Random(4)
    rows = [
        (symbol, day, rng.choice([None, 0.0, 4.0, 7.0]), rng.choice([None, *range(40)]), rng.choice([None, "x", "y"]))
        for symbol, many in (("A", 900), ("B", 60), (None, 300))
        for day in (None, 1, 2)
        for _ in range(many)
    ]
    rows += [("C", 1, 3.0, 5, "x")] * 120 + [("C", 1, 3.0, None, "x"), ("C", 2, 6.0, 1, None)]
    columns = ["day", "close", "file", "note"]
    df = spark.createDataFrame(rows, "symbol string, day int, close double, file int, note string")
    metrics = run_sequence_metrics(df, "symbol", columns, "close", return_name="r", average_name="a")
    order = Window.partitionBy("symbol").orderBy(*[F.col(c).asc_nulls_last() for c in columns])
    before = F.lag("close").over(order)
    plain = df.withColumn("r", F.when(before != 0, (F.col("close") - before) / before)).withColumn(
        "a", F.avg("close").over(order.rowsBetween(-49, 0))
    )
    rounded = lambda frame: sorted(
        repr(tuple(round(v, 9) if isinstance(v, float) else v for v in row))
        for row in frame.select("symbol", *columns, "r", "a").collect()
    )
    assert rounded(expand_counts(metrics)) == rounded(plain)


def test_rows_are_joined_once_only(spark):
    df = spark.createDataFrame([("A", 1, 2.0, 3)], "symbol string, day int, close double, file int")
    plan = run_sequence_metrics(df, "symbol", ["day", "close", "file"], "close")._jdf.queryExecution().optimizedPlan()
    # Joins on _range only add the number of rows before a range.
    joins = [line for line in plan.toString().splitlines() if "Join " in line and "_range" not in line]
    assert len(joins) == 1


def test_counts_to_be_stored_are_cut_without_a_shuffle(spark):
    rows = spark.createDataFrame([("a", 7), ("b", 1), ("c", 0)], "name string, _count long")
    cut = cut_counts(rows, chunk_rows=3)
    assert sorted(map(tuple, cut.collect())) == [("a", 1), ("a", 3), ("a", 3), ("b", 1)]
    assert "Exchange" not in cut._jdf.queryExecution().executedPlan().toString()


def test_runs_are_shuffled_before_their_copies_are_made(spark):
    rows = spark.range(40).selectExpr("'A' AS symbol", "id AS day", "double(id) AS close", "60L AS weight")
    metrics = sequence_metrics(rows, "symbol", ["day", "close"], "close", weight_col="weight")
    assert metrics.count() == 40 * 51
    plan = metrics.where("symbol = 'A'")._jdf.queryExecution().optimizedPlan().toString().splitlines()
    at = {word: min(i for i, line in enumerate(plan) if word in line) for word in ("Window", "Generate explode(sequence", "RepartitionByExpression")}
    assert at["Window"] < at["Generate explode(sequence"] < at["RepartitionByExpression"]
