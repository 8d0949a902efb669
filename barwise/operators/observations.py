"""Economic-series observations: usable values, latest vintages, rate selection.

Every fetch of a series is a vintage; the latest value of a (series, date)
is the usable observation from the latest ``fetched_at`` response, then
the larger ``response_id``, then the later list position. As with current
bars, the pick is a ``groupBy`` + ``max`` over an ordering struct, so
partial aggregation collapses vintages before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.parsing import is_decimal_number, parse_decimal, parse_iso_date
from barwise.schemas import UNEMPLOYMENT_SERIES


def usable_observations(elements: DataFrame) -> DataFrame:
    """Observations whose date is a real yyyy-MM-dd date and whose value is a number.

    Adds ``obs_date`` (DATE) and ``obs_value`` (DOUBLE).
    """
    return (
        elements.where(is_decimal_number("value"))
        .withColumn("obs_date", parse_iso_date("date"))
        .where(F.col("obs_date").isNotNull())
        .withColumn("obs_value", parse_decimal("value"))
    )


def latest_observations(elements: DataFrame) -> DataFrame:
    """One row per (series_id, date): the latest usable value and its response.

    Returns series_id, date, value, response_id, fetched_at.
    """
    usable = usable_observations(elements)
    best = usable.groupBy("series_id", "obs_date").agg(
        F.max(F.struct("fetched_at", "response_id", "index", "obs_value")).alias("w")
    )
    return best.select(
        "series_id",
        F.col("obs_date").alias("date"),
        F.col("w.obs_value").alias("value"),
        F.col("w.response_id").alias("response_id"),
        F.col("w.fetched_at").alias("fetched_at"),
    )


def latest_response_id(payloads: DataFrame, series_id: str = UNEMPLOYMENT_SERIES):
    """Scalar column: id of the series' latest response that has observations.

    Latest by ``fetched_at``, then the larger ``response_id``. Evaluated once
    as an uncorrelated scalar subquery.
    """
    candidates = payloads.where((F.col("series_id") == series_id) & F.col("observations").isNotNull())
    return candidates.select(F.max(F.struct("fetched_at", "response_id"))["response_id"].alias("rid")).scalar()


def series_snapshot(payloads: DataFrame, series_id: str = UNEMPLOYMENT_SERIES) -> DataFrame:
    """Observations of the series' latest response (with a list) whose date is valid.

    Returns date (DATE), value (text as stored), realtime_start, realtime_end,
    unemployment_rate (DOUBLE, NULL when the value is not a number) and index.
    The result is one response's list, so it is small and safe to broadcast.
    """
    from barwise.sources.payloads import observation_elements

    chosen = payloads.where(F.col("response_id") == latest_response_id(payloads, series_id))
    return dated_rates(observation_elements(chosen))


def dated_rates(elements: DataFrame) -> DataFrame:
    """Observations with a valid date, their value also read as ``unemployment_rate``."""
    return elements.select(
        parse_iso_date("date").alias("date"),
        F.col("value"),
        "realtime_start",
        "realtime_end",
        parse_decimal("value").alias("unemployment_rate"),
        "index",
    ).where(F.col("date").isNotNull())


def observation_revisions(elements: DataFrame) -> DataFrame:
    """Per (series, date) with at least two distinct usable values across vintages.

    Within one response a repeated date counts its later position. Returns
    first_value (earliest response by fetched_at, then response_id),
    latest_value, distinct_values and vintages (responses in the group).
    """
    usable = usable_observations(elements)
    per_response = usable.groupBy("series_id", "obs_date", "response_id", "fetched_at").agg(
        F.max_by("obs_value", "index").alias("v")
    )
    grouped = per_response.groupBy("series_id", "obs_date").agg(
        F.min(F.struct("fetched_at", "response_id", "v"))["v"].alias("first_value"),
        F.max(F.struct("fetched_at", "response_id", "v"))["v"].alias("latest_value"),
        F.count_distinct("v").alias("distinct_values"),
        F.count("*").alias("vintages"),
    )
    return grouped.where(F.col("distinct_values") >= 2).select(
        "series_id",
        F.col("obs_date").alias("date"),
        "first_value",
        "latest_value",
        "distinct_values",
        "vintages",
    )
