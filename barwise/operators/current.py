"""Current bars: the latest delivered version of every (symbol, t).

The same bar arrives in many overlapping responses, and later fetches
restate values. The winner per (symbol, t) is the element from the latest
``fetched_at``, then the larger ``response_id``, then the later list
position. Symbols are used exactly as stored.

The dedup is a ``groupBy`` with ``max`` over a struct whose leading fields
are the ordering keys: Spark pre-aggregates on the map side, so a hot symbol
or a bar repeated in thousands of responses is collapsed before the shuffle
and no key ever funnels its raw copies into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.parsing import epoch_ms_to_date
from barwise.schemas import BAR_FIELD_NAMES

_VALUE_FIELDS = ["v", "vw", "o", "c", "h", "l", "n"]


def current_bars(elements: DataFrame) -> DataFrame:
    """Deduplicate bar elements to one current bar per (symbol, t).

    ``elements`` is the output of :func:`barwise.sources.payloads.bar_elements`.
    Elements without ``t`` are dropped. Returns symbol, date (UTC day of t),
    timestamp, the seven renamed bar values, response_id, fetched_at and
    index (the winner's list position).
    """
    winner = F.max(
        F.struct(
            "fetched_at",
            "response_id",
            "index",
            *_VALUE_FIELDS,
        )
    ).alias("w")
    best = elements.where(F.col("t").isNotNull()).groupBy("symbol", "t").agg(winner)
    return best.select(
        "symbol",
        epoch_ms_to_date("t").alias("date"),
        F.col("t").alias("timestamp"),
        *[F.col(f"w.{f}").alias(BAR_FIELD_NAMES[f]) for f in _VALUE_FIELDS if f != "n"],
        F.col("w.n").alias("number_of_trades"),
        F.col("w.response_id").alias("response_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.index").alias("index"),
    )


def current_dates(times: DataFrame) -> DataFrame:
    """symbol, date and timestamp of every current bar, from its delivery times alone.

    ``times`` is the output of :func:`barwise.sources.payloads.bar_times`.
    """
    return times.select("symbol", epoch_ms_to_date("t").alias("date"), F.col("t").alias("timestamp")).distinct()


def select_range(bars: DataFrame, symbols: list[str] | None = None, start=None, end=None) -> DataFrame:
    """Bars of the given symbols between ``start`` and ``end`` (both included).

    Filter after computing window metrics, or the first returns and
    averages of the range change. The filters reach the Parquet scan when
    ``bars`` reads a stored table.
    """
    cond = F.lit(True)
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end).cast("date"))
    return bars.where(cond)
