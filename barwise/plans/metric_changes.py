"""Keep the metrics of current bars in a stored table and publish what a day changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.bar_analytics import bar_metrics
from barwise.operators.current import current_bars
from barwise.plans.upsert import MONTH_OF_BAR, KeyedStore
from barwise.sources.payloads import bar_elements

KEYS = ("symbol", "timestamp")
MEASURES = ("close_price", "daily_return", "moving_avg_50", "price_change", "intraday_volatility")
TOLERANCE = 1e-9


def metric_store(root: str) -> KeyedStore:
    """Stored metrics by symbol and timestamp; those of a later run replace earlier ones."""
    return KeyedStore(root, keys=KEYS, order=("run",), part=MONTH_OF_BAR)


def _metrics(payloads: DataFrame) -> DataFrame:
    return bar_metrics(current_bars(bar_elements(payloads)))


def update_metrics(spark: SparkSession, store: KeyedStore, payloads: DataFrame) -> bool:
    """Bring the stored metrics up to date with the responses not applied yet.

    A new bar changes the return and averages of later bars of its symbol, so the
    symbols of the new responses are computed anew, and no others. Returns False if
    there was nothing new.
    """
    head = store.head(spark)
    new = store.pending(spark, payloads, head)
    rows = _metrics(payloads.join(new.select("symbol").distinct(), "symbol", "left_semi"))
    run = 1 if head is None else head.seq + 1
    return store.merge(spark, rows.withColumn("run", F.lit(run)), new.select("response_id"), head)


def _differs(new: Column, old: Column) -> Column:
    """Whether two numbers differ by more than the tolerance; two nulls are equal."""
    apart = F.abs(new - old) > TOLERANCE * F.greatest(F.abs(new), F.abs(old))
    return F.coalesce(apart, ~new.eqNullSafe(old))


def newest_changes(payloads: DataFrame) -> DataFrame:
    """Metric rows that the responses of the newest UTC day of fetching added or changed.

    Each has ``change``, ``added`` or ``changed``, and its new values. A corrected or
    late bar also changes later bars whose return or average it enters.
    """
    newest = payloads.agg(F.date_trunc("day", F.max("fetched_at"))).scalar()
    dated = payloads.withColumn("is_new", F.col("fetched_at") >= newest)
    touched = dated.where("is_new").select("symbol").distinct()
    candidates = dated.join(touched, "symbol", "left_semi")
    old = _metrics(candidates.where("not is_new")).select(*KEYS, F.struct(*MEASURES).alias("old"))
    both = _metrics(candidates).join(old, [*KEYS], "left")
    different = [_differs(F.col(name), F.col(f"old.{name}")) for name in MEASURES]
    change = F.when(F.col("old").isNull(), "added").when(F.array_contains(F.array(*different), True), "changed")
    return both.withColumn("change", change).where("change is not null").select("symbol", "date", "timestamp", "change", *MEASURES)
