"""The warehouse models built from landing rows.

``staging`` passes the 14 landing columns through; ``bars`` and ``macro``
split them; ``bar_metrics``, ``daily_summary`` and ``symbol_summary`` join
bars to macro on date and derive metrics and summaries.

The macro relation keeps one row per landing row that carries a rate, so a
date on which k landing rows carry a rate holds k macro rows, and the left
join on date repeats each bar of that date k times. The models reproduce
that repetition by default (``dedupe_macro=False``) and offer one macro row
per date (its smallest rate) with ``dedupe_macro=True``.

The join is never materialized pair by pair. Macro rows are first reduced
to one row per date (count, sum and smallest rate) - at most one row per
calendar day, so it is broadcast - and every bar carries the number of
joined rows it stands for. Summaries weight their sums by that number, and
the per-bar metrics run on run-length compressed rows
(:mod:`barwise.operators.sequence`), so no task ever holds the repeated
rows of a hot date or symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise import schemas
from barwise.functions.indicators import intraday_volatility, price_change
from barwise.operators.sequence import expand_counts, run_sequence_metrics, sequence_metrics

# Order of bars within a symbol: date, close, then the other output columns.
BAR_METRIC_ORDER = [
    "date",
    "close_price",
    "volume",
    "volume_weighted_avg_price",
    "opening_price",
    "highest_price",
    "lowest_price",
    "number_of_trades",
]

# Order of landing rows within a symbol for the enriched table.
ENRICHED_ORDER = [
    "date",
    "close_price",
    "index",
    "volume",
    "volume_weighted_avg_price",
    "opening_price",
    "highest_price",
    "lowest_price",
    "timestamp",
    "number_of_trades",
    "realtime_start",
    "realtime_end",
    "unemployment_rate",
]

SUMMARY_MEASURES = [
    ("avg_volume", "volume"),
    ("avg_close_price", "close_price"),
    ("avg_opening_price", "opening_price"),
    ("avg_highest_price", "highest_price"),
    ("avg_lowest_price", "lowest_price"),
]


def staging(landing: DataFrame) -> DataFrame:
    """The landing table's 14 columns, unchanged and in order."""
    return landing.select(*schemas.LANDING_COLUMNS)


def split_bars(landing: DataFrame) -> DataFrame:
    """The ten bar columns of every landing row, repeats included."""
    return landing.select(*schemas.BAR_COLUMNS)


def split_macro(landing: DataFrame) -> DataFrame:
    """(date, unemployment_rate) of every landing row that carries a rate."""
    return landing.where(F.col("unemployment_rate").isNotNull()).select("date", "unemployment_rate")


def macro_by_date(macro: DataFrame) -> DataFrame:
    """One row per non-NULL macro date: its row count, rate sum and smallest rate.

    At most one row per calendar day, whatever the data volume.
    """
    return (
        macro.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count("*").alias("_macro_rows"),
            F.sum("unemployment_rate").alias("_rate_sum"),
            F.min("unemployment_rate").alias("_rate_min"),
        )
    )


def weighted_join(bars: DataFrame, macro: DataFrame, dedupe_macro: bool = False) -> DataFrame:
    """Bars left-joined to macro on date, one row per bar with join weights.

    Adds ``_weight`` (joined rows the bar stands for), ``_rate_sum`` (sum of
    the rates over those rows) and ``_rate_rows`` (how many of them carry a
    rate). NULL dates match nothing. The per-date macro side is broadcast:
    it holds at most one row per calendar day.
    """
    per_date = F.broadcast(macro_by_date(macro))
    joined = bars.join(per_date, "date", "left")
    if dedupe_macro:
        matched = F.col("_macro_rows").isNotNull()
        return joined.select(
            *bars.columns,
            F.lit(1).cast("long").alias("_weight"),
            F.col("_rate_min").alias("_rate_sum"),
            F.when(matched, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("_rate_rows"),
        )
    return joined.select(
        *bars.columns,
        F.coalesce(F.col("_macro_rows"), F.lit(1)).cast("long").alias("_weight"),
        F.col("_rate_sum"),
        F.coalesce(F.col("_macro_rows"), F.lit(0)).cast("long").alias("_rate_rows"),
    )


def joined_rows(bars: DataFrame, macro: DataFrame, dedupe_macro: bool = False) -> DataFrame:
    """The literal joined relation: the bar columns plus unemployment_rate.

    One row per bar and matching macro row (or one row with a NULL rate).
    Built from the per-date reduction and expanded in spread chunks, so a
    hot date does not generate its pairs in one task. Both broadcast sides
    are reductions of macro: one row per calendar day, or per day and
    distinct rate value, whatever the number of macro rows.
    """
    per_date = macro_by_date(macro)
    if dedupe_macro:
        rates = per_date.select("date", F.col("_rate_min").alias("unemployment_rate"), F.lit(1).cast("long").alias("_k"))
    else:
        rates = macro.where(F.col("date").isNotNull()).groupBy("date", "unemployment_rate").agg(
            F.count("*").alias("_k")
        )
    matched = bars.join(F.broadcast(rates), "date", "inner")
    matched = matched.select(*bars.columns, "unemployment_rate", F.col("_k").alias("_count"))
    unmatched = bars.join(F.broadcast(per_date.select("date")), "date", "left_anti").select(
        *bars.columns, F.lit(None).cast("double").alias("unemployment_rate"), F.lit(1).cast("long").alias("_count")
    )
    return expand_counts(matched.unionByName(unmatched))


def bar_sequences(bars: DataFrame, macro: DataFrame, dedupe_macro: bool = False, few_copies: bool = False) -> DataFrame:
    """Distinct bars with the metrics that need other bars of their symbol, and ``_count``."""
    weighted = weighted_join(bars, macro, dedupe_macro).select(
        "symbol", *BAR_METRIC_ORDER, "_weight"
    )
    metrics = sequence_metrics(
        weighted,
        partition_col="symbol",
        order_cols=BAR_METRIC_ORDER,
        value_col="close_price",
        weight_col="_weight",
        few_copies=few_copies,
    )
    return metrics.select(*schemas.BAR_METRIC_COLUMNS[:11], "_count")


def bar_metrics_compressed(bars: DataFrame, macro: DataFrame, dedupe_macro: bool = False) -> DataFrame:
    """Per-bar metrics in compressed form: distinct output rows and ``_count``."""
    return bar_sequences(bars, macro, dedupe_macro).select(
        *schemas.BAR_METRIC_COLUMNS[:11],
        price_change("close_price", "opening_price").alias("price_change"),
        intraday_volatility("highest_price", "lowest_price").alias("intraday_volatility"),
        "_count",
    )


def bar_measures_compressed(bars: DataFrame, macro: DataFrame) -> DataFrame:
    """The per-bar columns that need no other row, with ``_count`` joined rows each."""
    return weighted_join(bars, macro).select(
        "symbol",
        "date",
        "volume",
        "number_of_trades",
        intraday_volatility("highest_price", "lowest_price").alias("intraday_volatility"),
        F.col("_weight").alias("_count"),
    )


def bar_metrics(bars: DataFrame, macro: DataFrame, dedupe_macro: bool = False) -> DataFrame:
    """Daily return, 50-row moving average, price change and intraday range.

    One row per joined row (so a bar repeated by the macro join appears
    that many times, unless ``dedupe_macro``). Within each symbol rows are
    ordered by date, close and the other output columns, NULLs last;
    daily_return uses the previous row's close and moving_avg_50 averages
    the non-NULL closes of this row and up to 49 before it.
    """
    return expand_counts(bar_metrics_compressed(bars, macro, dedupe_macro))


def _summary(bars: DataFrame, macro: DataFrame, key: str, dedupe_macro: bool) -> DataFrame:
    weighted = weighted_join(bars, macro, dedupe_macro)
    wt = F.col("_weight")
    measures = []
    for name, column in SUMMARY_MEASURES:
        c = F.col(column)
        measures.append(
            F.try_divide(F.sum(c * wt), F.sum(F.when(c.isNotNull(), wt))).alias(name)
        )
    measures.append(
        F.try_divide(F.sum("_rate_sum"), F.sum(F.when(F.col("_rate_sum").isNotNull(), F.col("_rate_rows")))).alias(
            "avg_unemployment_rate"
        )
    )
    measures.append(F.sum(wt).cast("long").alias("record_count"))
    return weighted.groupBy(key).agg(*measures)


def daily_summary(bars: DataFrame, macro: DataFrame, dedupe_macro: bool = False) -> DataFrame:
    """Per date: means of volume, the four prices and the rate, and the row count.

    Means skip NULLs; record_count counts every joined row, so a date with
    b bars and k macro rows counts b*k (b with ``dedupe_macro``).
    """
    return _summary(bars, macro, "date", dedupe_macro)


def symbol_summary(bars: DataFrame, macro: DataFrame, dedupe_macro: bool = False) -> DataFrame:
    """Per symbol: the same seven measures as :func:`daily_summary`."""
    return _summary(bars, macro, "symbol", dedupe_macro)


def enriched_wide_table(landing: DataFrame) -> DataFrame:
    """The landing columns with daily_return and moving_avg_50 after symbol.

    One row per landing row, no join. Within each symbol rows are ordered by
    date, then close, then the other landing columns, NULLs last. Landed
    rows of one symbol and day differ between files (their ``index``), so
    the window runs over (symbol, date, close) runs, which the calendar
    bounds, rather than over distinct rows.
    """
    metrics = run_sequence_metrics(
        landing.select(*schemas.LANDING_COLUMNS),
        partition_col="symbol",
        order_cols=ENRICHED_ORDER,
        value_col="close_price",
    )
    cols = schemas.LANDING_COLUMNS
    ordered = [*cols[:11], "daily_return", "moving_avg_50", *cols[11:], "_count"]
    return expand_counts(metrics.select(*ordered))
