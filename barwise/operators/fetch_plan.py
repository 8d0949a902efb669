"""Which dates still have to be fetched: wanted by a watchlist, covered by no response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.parsing import epoch_ms_to_date
from barwise.operators.bar_analytics import weekday_date, weekdays_before
from barwise.operators.watchlists import normalize_symbol


def _span(symbol: Column, first: Column, last: Column, wanted: int, covered: int) -> list[Column]:
    """A date range as weekday numbers, the last one excluded."""
    return [
        symbol.alias("symbol"),
        weekdays_before(first).alias("low"),
        weekdays_before(F.date_add(last, 1)).alias("high"),
        F.lit(wanted).alias("wanted"),
        F.lit(covered).alias("covered"),
    ]


def missing_ranges(bar_payloads: DataFrame, watchlist: DataFrame, first: str, last: str) -> DataFrame:
    """Runs of weekdays that some entry wants and no successful response covers.

    ``first`` and ``last`` stand for open range ends. A response with a list, even
    an empty one, covers its requested dates before the day of its fetch. Friday
    and the next Monday are neighbours; holidays count as weekdays.

    Only the ends of ranges are counted, summed per symbol and weekday before any
    window runs, so a symbol's window is bounded by the calendar.
    """
    wanted = watchlist.select(
        _span(
            normalize_symbol("symbol"),
            F.coalesce("start_date", F.lit(first).cast("date")),
            F.coalesce("end_date", F.lit(last).cast("date")),
            wanted=1,
            covered=0,
        )
    )
    day_before_fetch = F.date_sub(epoch_ms_to_date(F.unix_millis("fetched_at")), 1)
    covered = bar_payloads.where(F.col("results.t").isNotNull()).select(
        _span(F.col("symbol"), F.col("range_from"), F.least("range_to", day_before_fetch), wanted=0, covered=1)
    )
    ends = F.array(
        F.struct(F.col("low").alias("at"), "wanted", "covered"),
        F.struct(F.col("high").alias("at"), (-F.col("wanted")).alias("wanted"), (-F.col("covered")).alias("covered")),
    )
    steps = (
        wanted.unionByName(covered)
        .where("low < high")
        .select("symbol", F.inline(ends))
        .groupBy("symbol", "at")
        .agg(F.sum("wanted").alias("wanted"), F.sum("covered").alias("covered"))
    )
    by_day = Window.partitionBy("symbol").orderBy("at")
    missing = (F.sum("wanted").over(by_day) > 0) & (F.sum("covered").over(by_day) == 0)
    turns = (
        steps.select("symbol", "at", missing.alias("missing"))
        .withColumn("before", F.lag("missing", 1, False).over(by_day))
        .where("missing <> before")
        .withColumn("end", F.lead("at").over(by_day))
    )
    return turns.where("missing").select(
        "symbol",
        weekday_date(F.col("at")).alias("range_from"),
        weekday_date(F.col("end") - 1).alias("range_to"),
        (F.col("end") - F.col("at")).alias("weekdays"),
    )
