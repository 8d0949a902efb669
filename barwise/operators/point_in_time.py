"""Bar metrics as they stood when each bar was first known, for honest backtests.

Three steps keep every task small, however often a bar is fetched again:

1. Each bar's arrival is its earliest fetch. A symbol has one bar per day, so the
   arrivals of one symbol are a few thousand rows; they tell which earlier bars
   its metrics read at which moment.
2. These readings meet the bars' periods on (symbol, timestamp), which gives each
   close as known at that moment.
3. Windows run over one symbol at one moment.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.indicators import daily_return
from barwise.functions.parsing import epoch_ms_to_date
from barwise.operators.versions import bar_history

#: A close must exceed its average by this share of it to count as above.
SIGNAL_MARGIN = 1e-9


def _readings(arrivals: DataFrame, frame_rows: int) -> DataFrame:
    """Which bars (timestamp) are read at which moment (known_at, microseconds).

    At each moment these are the bars that arrive then and, for each of them, the
    ``frame_rows - 1`` latest earlier bars that had arrived by then.
    """

    def read_by_moment(symbol: pd.DataFrame) -> pd.DataFrame:
        symbol = symbol.sort_values(["known_at", "timestamp"])
        moments, starts = np.unique(symbol["known_at"].to_numpy(), return_index=True)
        known = np.empty(0, dtype=np.int64)
        parts = []
        for moment, new in zip(moments, np.split(symbol["timestamp"].to_numpy(), starts[1:])):
            known = np.insert(known, np.searchsorted(known, new), new)
            places = np.searchsorted(known, new)[:, None] - np.arange(frame_rows)
            read = known[np.unique(places[places >= 0])]
            parts.append(pd.DataFrame({"symbol": symbol["symbol"].iloc[0], "timestamp": read, "known_at": moment}))
        return pd.concat(parts)

    return arrivals.groupBy("symbol").applyInPandas(read_by_moment, "symbol string, timestamp long, known_at long")


def point_in_time_metrics(elements: DataFrame, times: DataFrame, frame_rows: int = 50) -> DataFrame:
    """Per bar: its close when first known, with daily return and moving average of that moment.

    ``elements`` and ``times`` are the outputs of
    :func:`barwise.sources.payloads.bar_elements` and
    :func:`barwise.sources.payloads.bar_times`. The return is NULL for a symbol's
    first known bar, for a NULL close and for a divisor of 0. Later fetches add rows
    and never change one.
    """
    arrivals = times.groupBy("symbol", F.col("t").alias("timestamp")).agg(
        F.unix_micros(F.min("fetched_at")).alias("known_at")
    )
    closes = bar_history(elements, fields=["c"]).select(
        "symbol",
        "timestamp",
        "close_price",
        F.unix_micros("valid_from").alias("valid_from"),
        F.unix_micros("valid_to").alias("valid_to"),
    )
    first = F.min("valid_from").over(Window.partitionBy("symbol", "timestamp"))
    in_force = (F.col("valid_from") <= F.col("known_at")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("known_at"))
    )
    seen = closes.withColumn("first_known", first).join(_readings(arrivals, frame_rows), ["symbol", "timestamp"]).where(in_force)
    moment = Window.partitionBy("symbol", "known_at").orderBy("timestamp")
    metrics = seen.select(
        "symbol",
        "timestamp",
        "known_at",
        "first_known",
        "close_price",
        daily_return("close_price", F.lag("close_price").over(moment)).alias("daily_return"),
        F.avg("close_price").over(moment.rowsBetween(-(frame_rows - 1), 0)).alias("moving_avg_50"),
    )
    return metrics.where("first_known = known_at").select(
        "symbol",
        epoch_ms_to_date("timestamp").alias("date"),
        "timestamp",
        F.timestamp_micros("known_at").alias("known_at"),
        "close_price",
        "daily_return",
        "moving_avg_50",
    )


def trend_backtest(bars: DataFrame, known_metrics: DataFrame) -> DataFrame:
    """Per symbol: growth from holding it only after closes above their average, and throughout.

    ``bars`` are current bars; those without a positive close are left out.
    ``known_metrics`` is the output of :func:`point_in_time_metrics`: a bar is held
    if the bar before it closed above its average by what was known then. Costs and
    interest play no part.
    """
    average = F.col("known.moving_avg_50")
    signal = F.coalesce(F.col("known.close_price") - average > average * SIGNAL_MARGIN, F.lit(False))
    signals = known_metrics.alias("known").select("symbol", "timestamp", signal.alias("signal"))
    by_time = Window.partitionBy("symbol").orderBy("timestamp")
    priced = bars.where("close_price > 0").select("symbol", "timestamp", "close_price")
    held = (
        priced.join(signals, ["symbol", "timestamp"], "left")
        .withColumn("growth", F.col("close_price") / F.lag("close_price").over(by_time))
        .withColumn("held", F.coalesce(F.lag("signal").over(by_time), F.lit(False)))
        .withColumn("entered", F.col("held") & ~F.lag("held", 1, False).over(by_time))
    )
    return held.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.count_if("held").alias("held"),
        F.count_if("entered").alias("entries"),
        F.coalesce(F.product(F.when(F.col("held"), F.col("growth"))), F.lit(1.0)).alias("strategy_growth"),
        (F.max_by("close_price", "timestamp") / F.min_by("close_price", "timestamp")).alias("hold_growth"),
    )
