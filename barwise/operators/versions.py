"""What each bar said over time: periods in which its values stayed the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.parsing import epoch_ms_to_date
from barwise.schemas import BAR_FIELD_NAMES

_VALUE_FIELDS = ["v", "vw", "o", "c", "h", "l", "n"]


def _changes(fetches: DataFrame, *keys: str) -> DataFrame:
    """The fetches whose version differs from the one before, per key."""
    before = F.lag("version").over(Window.partitionBy(*keys).orderBy("fetched_at"))
    return fetches.withColumn("_before", before).where(~F.col("version").eqNullSafe(F.col("_before"))).drop("_before")


def bar_history(elements: DataFrame, fields: Sequence[str] = _VALUE_FIELDS) -> DataFrame:
    """One row per (symbol, t) and period in which the given fields kept their values.

    ``elements`` is the output of :func:`barwise.sources.payloads.bar_elements`.
    Of one fetch time the largest response_id and its last element count;
    elements without ``t`` are dropped. ``valid_from`` is the first fetch of the
    period, ``valid_to`` the start of the bar's next one, NULL for the last.

    A popular symbol's bar can be in very many responses. Changes are therefore
    found day by day first; a bar's window then holds only what differed within
    a day or opened one.
    """
    fetches = (
        elements.where(F.col("t").isNotNull())
        .withColumn("day", F.to_date("fetched_at"))
        .repartition("symbol", "t", "day")
        .groupBy("symbol", "t", "day", "fetched_at")
        .agg(F.max_by(F.struct(*fields), F.struct("response_id", "index")).alias("version"))
    )
    periods = _changes(_changes(fetches, "symbol", "t", "day"), "symbol", "t")
    following = Window.partitionBy("symbol", "t").orderBy("fetched_at")
    return periods.select(
        "symbol",
        epoch_ms_to_date("t").alias("date"),
        F.col("t").alias("timestamp"),
        *[F.col(f"version.{f}").alias(BAR_FIELD_NAMES[f]) for f in fields],
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(following).alias("valid_to"),
    )
