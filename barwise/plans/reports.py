"""The report tables behind the charts, derived from the per-bar metrics.

Two per-symbol bar charts (mean volume, mean trade count) and three
per-symbol time series (mean daily return, intraday volatility and trade
count per date). The charts average over the metric rows *with* their
repetition, so a bar repeated k times by the macro join counts k times and
a repeated date shows (r + 0 * (k - 1)) / k as its return.

All reports aggregate the compressed metrics (distinct rows plus a
repetition count) with count-weighted sums, so the repeated rows are never
generated. Series are returned ordered by symbol, then date, as the line
charts draw them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import schemas

SERIES_REPORTS = {
    "return_series": "daily_return",
    "volatility_series": "intraday_volatility",
    "trades_series": "number_of_trades",
}
BAR_REPORTS = {
    "avg_volume": "volume",
    "avg_trades": "number_of_trades",
}

# Declared types of the metric columns the reports read.
METRIC_TYPES = {
    "volume": "double",
    "volume_weighted_avg_price": "double",
    "opening_price": "double",
    "close_price": "double",
    "highest_price": "double",
    "lowest_price": "double",
    "number_of_trades": "int",
    "daily_return": "double",
    "moving_avg_50": "double",
    "price_change": "double",
    "intraday_volatility": "double",
}


def _count(metrics: DataFrame) -> Column:
    return F.col("_count") if "_count" in metrics.columns else F.lit(1).cast("long")


def coerce_metric_columns(metrics: DataFrame) -> DataFrame:
    """Cast the numeric metric columns to their declared types.

    Metrics fetched as text (a result set of strings) become numbers again;
    typed input passes through unchanged. ``date`` becomes a DATE.
    """
    casts = {c: F.col(c).cast(t) for c, t in METRIC_TYPES.items() if c in metrics.columns}
    if "date" in metrics.columns:
        casts["date"] = F.col("date").cast("date")
    return metrics.withColumns(casts)


def _weighted_mean(column: str, count: Column) -> Column:
    c = F.col(column).cast("double")
    return F.try_divide(F.sum(c * count), F.sum(F.when(c.isNotNull(), count)))


def symbol_metric_means(metrics: DataFrame) -> DataFrame:
    """Per non-NULL symbol, the mean of each numeric metric column (NULLs skipped)."""
    count = _count(metrics)
    return (
        metrics.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(*[_weighted_mean(c, count).alias(c) for c in schemas.BAR_METRIC_NUMERIC])
    )


def bar_report(metrics: DataFrame, column: str) -> DataFrame:
    """Per non-NULL symbol, the mean of one metric column, as a bar chart shows it."""
    count = _count(metrics)
    return (
        metrics.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(_weighted_mean(column, count).alias(column))
    )


def series_report(metrics: DataFrame, column: str, ordered: bool = True) -> DataFrame:
    """Per (symbol, date), the mean of one metric, dated as a zoneless midnight.

    Rows with a NULL symbol, date or value are left out. Ordered by symbol,
    then date, unless ``ordered`` is False.
    """
    count = _count(metrics)
    value = F.col(column)
    kept = metrics.where(F.col("symbol").isNotNull() & F.col("date").isNotNull() & value.isNotNull())
    out = kept.groupBy("symbol", "date").agg(
        (F.sum(value.cast("double") * count) / F.sum(count)).alias(column)
    )
    out = out.select("symbol", F.col("date").cast("timestamp_ntz").alias("date"), column)
    return out.orderBy("symbol", "date") if ordered else out


def report_tables(metrics: DataFrame, by_symbol: bool = False) -> dict[str, DataFrame]:
    """The five chart tables, keyed by report name.

    If the metrics are kept ``by_symbol``, each symbol's series is put in order where
    it is, which needs no shuffle; otherwise all rows are sorted.
    """
    metrics = coerce_metric_columns(metrics)
    tables = {name: bar_report(metrics, col) for name, col in BAR_REPORTS.items()}
    for name, col in SERIES_REPORTS.items():
        series = series_report(metrics, col, ordered=not by_symbol)
        tables[name] = series.sortWithinPartitions("symbol", "date") if by_symbol else series
    return tables


def long_reports(tables: dict[str, DataFrame]) -> DataFrame:
    """The five reports as one long table: report, symbol, date, value."""
    parts = []
    for name, col in BAR_REPORTS.items():
        parts.append(
            tables[name].select(
                F.lit(name).alias("report"),
                "symbol",
                F.lit(None).cast("timestamp_ntz").alias("date"),
                F.col(col).cast("double").alias("value"),
            )
        )
    for name, col in SERIES_REPORTS.items():
        parts.append(
            tables[name].select(
                F.lit(name).alias("report"), "symbol", "date", F.col(col).cast("double").alias("value")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_reports(
    spark: SparkSession, metrics: DataFrame, location: str, database: str | None = None, stored: bool = False
) -> DataFrame:
    """Write each chart table as its own Parquet table and return the long form.

    The metric rows are stored once under ``location/_metrics`` (cutting
    their lineage, so the five reports do not each recompute them), unless
    they come from a ``stored`` table in buckets of symbols, which is read as it is;
    the tables are written under ``location/<report>`` and, when ``database`` is given, registered as ``<database>.report_<name>``. The returned long
    table reads the written files back, so the reports are computed once.
    """
    from barwise.plans.warehouse import materialize

    if not stored:
        metrics = materialize(spark, coerce_metric_columns(metrics), f"{location.rstrip('/')}/_metrics")
    tables = report_tables(metrics, by_symbol=stored)
    written = {}
    for name, df in tables.items():
        table = f"{database}.report_{name}" if database else None
        written[name] = materialize(spark, df, f"{location.rstrip('/')}/{name}", table)
    return long_reports(written)
