"""Data checks that compare relations with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_landing(landing: DataFrame, current: DataFrame) -> DataFrame:
    """(symbol, date) where landed bars and current bars disagree.

    Landing side: rows with a symbol and date, close = the smallest non-NULL
    close of that (symbol, date). Payload side: the close of the current bar
    with the latest timestamp on that date. Status is ``landing_only``,
    ``payload_only`` or ``close_differs`` (closes differ, or exactly one is
    NULL). Both sides are reduced to one row per key before the full outer
    join, so the join never multiplies rows.
    """
    landed = (
        landing.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.min("close_price").alias("landing_close"))
    )
    delivered = current.groupBy("symbol", "date").agg(
        F.max_by("close_price", "timestamp").alias("payload_close")
    )
    lc, pc = F.col("landing_close"), F.col("payload_close")
    in_landing = F.col("_l").isNotNull()
    in_payload = F.col("_p").isNotNull()
    both = landed.withColumn("_l", F.lit(1)).join(
        delivered.withColumn("_p", F.lit(1)), ["symbol", "date"], "full_outer"
    )
    status = (
        F.when(~in_payload, F.lit("landing_only"))
        .when(~in_landing, F.lit("payload_only"))
        .when(~lc.eqNullSafe(pc), F.lit("close_differs"))
    )
    return both.select("symbol", "date", "landing_close", "payload_close", status.alias("status")).where(
        F.col("status").isNotNull()
    )
