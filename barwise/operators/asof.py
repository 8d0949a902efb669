"""As-of join: attach to each row the latest observation dated on or before it.

The observations of one series are few (one per period of the calendar),
so each is turned into a validity interval [date, next date) and expanded to
the calendar months it touches; rows then equi-join on month and keep the
interval that contains their date. Rows dated after the last observation
map to the last observation's month through a scalar subquery, so the open
last interval needs no expansion. The only window
lines up the observations of that one series, and every row matches at most one
interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def asof_join(
    rows: DataFrame,
    observations: DataFrame,
    row_date: str = "date",
    obs_date: str = "obs_date",
    carry: tuple[str, ...] = ("value",),
) -> DataFrame:
    """Left as-of join of ``rows`` to ``observations`` (unique ``obs_date``).

    Adds ``obs_date`` (the greatest observation date on or before the row's
    date) and the ``carry`` columns of that observation; NULL when there is
    none. ``observations`` holds one series and one row per date.
    """
    nxt = F.lead(obs_date).over(Window.orderBy(obs_date))
    intervals = observations.select(obs_date, *carry).withColumn("_next", nxt)
    last_month = intervals.select(F.max(_month_number(F.col(obs_date)))).scalar()
    lo = _month_number(F.col(obs_date))
    hi = F.coalesce(_month_number(F.col("_next")), lo)
    buckets = intervals.withColumn("_m", F.explode(F.sequence(lo, F.least(hi, last_month))))
    keyed = rows.withColumn("_m", F.least(_month_number(F.col(row_date)), last_month))
    d = F.col(row_date)
    cond = (
        (keyed["_m"] == buckets["_m"])
        & (d >= buckets[obs_date])
        & (buckets["_next"].isNull() | (d < buckets["_next"]))
    )
    joined = keyed.join(F.broadcast(buckets), cond, "left")
    return joined.drop(keyed["_m"]).drop(buckets["_m"]).drop("_next")
