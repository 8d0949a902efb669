"""Analytics over current bars (one bar per symbol and day).

Windows here are partitioned by symbol and ordered by ``timestamp``. A
symbol's current bars are unique per day, so one window partition holds at
most one row per calendar day of history (about 2,520 for ten years)
however many responses, restatements or symbols the data holds; hot symbols
in the raw responses are collapsed by the current-bar dedup before any
window runs. Cross-symbol work (per date, per month) uses aggregations with
map-side partial aggregation or Spark's partial per-group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.indicators import daily_return, intraday_volatility, price_change
from barwise.functions.parsing import epoch_ms_to_date

# 1970-01-05 was a Monday: day numbers counted from it make weekday arithmetic simple.
_MONDAY = "1970-01-05"


def _by_symbol() -> Window:
    return Window.partitionBy("symbol").orderBy("timestamp")


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` against the symbol's previous current bar by time."""
    prev = F.lag("close_price").over(_by_symbol())
    return bars.withColumn("daily_return", daily_return("close_price", prev))


def bar_metrics(bars: DataFrame, frame_rows: int = 50, keep: tuple[str, ...] = ()) -> DataFrame:
    """Daily return, trailing ``frame_rows``-bar mean close, price change, intraday range.

    ``keep`` names further columns of the bars to pass through.
    """
    w = _by_symbol()
    return bars.select(
        "symbol",
        "date",
        "timestamp",
        "close_price",
        daily_return("close_price", F.lag("close_price").over(w)).alias("daily_return"),
        F.avg("close_price").over(w.rowsBetween(-(frame_rows - 1), 0)).alias("moving_avg_50"),
        price_change("close_price", "opening_price").alias("price_change"),
        intraday_volatility("highest_price", "lowest_price").alias("intraday_volatility"),
        *keep,
    )


def top_returns_by_date(bars: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest daily returns of each date, ties at the cut kept.

    rank = 1 + number of bars that date with a strictly higher return.
    Spark applies the rank limit per map task before the shuffle by date,
    so a date never ships more than about ``k`` rows per task.
    """
    ranked = with_returns(bars).where(F.col("daily_return").isNotNull())
    w = Window.partitionBy("date").orderBy(F.col("daily_return").desc())
    return (
        ranked.select("date", "symbol", "daily_return", F.rank().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("date", "symbol", "daily_return", F.col("rank").cast("int").alias("rank"))
    )


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def monthly_rollup(bars: DataFrame) -> DataFrame:
    """One bar per symbol and calendar month: open of the first bar, close of the
    last, high, low, summed volume and trades, and the number of bars."""
    return (
        bars.withColumn("month", month_start(F.col("date")))
        .groupBy("symbol", "month")
        .agg(
            F.min_by("opening_price", "timestamp").alias("open"),
            F.max_by("close_price", "timestamp").alias("close"),
            F.max("highest_price").alias("high"),
            F.min("lowest_price").alias("low"),
            F.sum("volume").alias("volume"),
            F.sum("number_of_trades").cast("long").alias("trades"),
            F.count("*").alias("bars"),
        )
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Per date: bars traded, advancing and declining counts, mean close, total volume."""
    r = F.col("daily_return")
    return (
        with_returns(bars)
        .groupBy("date")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(r > 0).alias("advancing"),
            F.count_if(r < 0).alias("declining"),
            F.avg("close_price").alias("mean_close"),
            F.sum("volume").alias("total_volume"),
        )
    )


def distinct_symbols_by_month(times: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols with bars per UTC month (HyperLogLog++ sketch).

    Works on all deliveries; sketches merge across tasks, so no symbol list is
    ever gathered in one place. ``rsd`` 0.01 keeps estimates well within 5%.
    """
    return (
        times.withColumn("month", month_start(epoch_ms_to_date("t")))
        .groupBy("month")
        .agg(F.approx_count_distinct("symbol", rsd).alias("symbols"))
    )


def return_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per date: exact count of returns and sketch-based median and 90th percentile."""
    r = F.col("daily_return")
    q = F.percentile_approx(r, [0.5, 0.9], accuracy)
    out = (
        with_returns(bars)
        .where(r.isNotNull())
        .groupBy("date")
        .agg(F.count("*").alias("returns"), q.alias("q"))
    )
    return out.select("date", "returns", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def volume_medians(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: exact count of non-NULL volumes and a sketch-based median."""
    v = F.col("volume")
    return (
        bars.where(v.isNotNull())
        .groupBy("symbol")
        .agg(F.count("*").alias("bars"), F.percentile_approx(v, 0.5, accuracy).alias("median_volume"))
    )


def latest_bar(bars: DataFrame) -> DataFrame:
    """Each symbol's current bar with the greatest timestamp."""
    best = bars.groupBy("symbol").agg(
        F.max_by(F.struct("date", "timestamp", "close_price", "volume", "fetched_at"), "timestamp").alias("b")
    )
    return best.select(
        "symbol",
        F.col("b.date").alias("date"),
        F.col("b.timestamp").alias("timestamp"),
        F.col("b.close_price").alias("close_price"),
        F.col("b.volume").alias("volume"),
        F.col("b.fetched_at").alias("fetched_at"),
    )


def weekdays_before(date: Column) -> Column:
    """Number of Monday-to-Friday days from a fixed Monday up to (not incl.) ``date``."""
    n = F.datediff(date, F.lit(_MONDAY).cast("date"))
    weeks = F.floor(n / 7)
    rest = F.pmod(n, F.lit(7))
    return weeks * 5 + F.least(rest, F.lit(5))


def weekday_date(number: Column) -> Column:
    """The Monday-to-Friday date that has ``number`` weekdays before it."""
    days = F.floor(number / 5) * 7 + F.pmod(number, F.lit(5))
    return F.date_add(F.lit(_MONDAY).cast("date"), days.cast("int"))


def weekdays_between(first: Column, last: Column) -> Column:
    """Monday-to-Friday dates from ``first`` to ``last`` inclusive."""
    return weekdays_before(F.date_add(last, 1)) - weekdays_before(first)


def symbol_coverage(bars: DataFrame) -> DataFrame:
    """Per symbol: first and last date, bars, weekdays in that span and weekdays without a bar."""
    is_weekday = F.weekday("date") < 5
    out = bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("bars"),
        F.count_distinct(F.when(is_weekday, F.col("date"))).alias("_covered"),
    )
    weekdays = weekdays_between(F.col("first_date"), F.col("last_date")).cast("long")
    return out.select(
        "symbol",
        "first_date",
        "last_date",
        "bars",
        weekdays.alias("weekdays"),
        (weekdays - F.col("_covered")).alias("missing"),
    )


def history_gaps(bars: DataFrame, max_days: int = 4) -> DataFrame:
    """Consecutive current bars of a symbol more than ``max_days`` calendar days apart."""
    prev = F.lag("date").over(_by_symbol())
    gaps = bars.select("symbol", prev.alias("prev_date"), "date")
    gap = F.datediff("date", "prev_date")
    return gaps.where(gap > max_days).select("symbol", "prev_date", "date", gap.cast("int").alias("gap_days"))


def bar_revisions(elements: DataFrame) -> DataFrame:
    """(symbol, t) whose delivered values changed between fetches.

    A version is the tuple (v, vw, o, c, h, l, n) with NULLs equal. Repeated
    deliveries of one response count once. Returns versions, responses and
    the close of the earliest and of the latest delivered element. Bars whose
    smallest and largest version agree are set aside before anything is counted.
    """
    version = F.struct("v", "vw", "o", "c", "h", "l", "n")
    order = ["fetched_at", "response_id", "index"]
    delivered = elements.where(F.col("t").isNotNull())
    extremes = delivered.groupBy("symbol", "t").agg(F.min(version).alias("low"), F.max(version).alias("high"))
    revised = extremes.where(~F.col("low").eqNullSafe(F.col("high"))).select("symbol", "t")
    grouped = (
        delivered.join(revised, ["symbol", "t"], "left_semi")
        .groupBy("symbol", "t")
        .agg(
            F.count_distinct(version).alias("versions"),
            F.count_distinct("response_id").alias("responses"),
            F.min(F.struct(*order, "c"))["c"].alias("first_close"),
            F.max(F.struct(*order, "c"))["c"].alias("last_close"),
        )
    )
    return grouped.select(
        "symbol",
        F.col("t").alias("timestamp"),
        epoch_ms_to_date("t").alias("date"),
        "versions",
        "responses",
        "first_close",
        "last_close",
    )


# Trading days per year used to annualize daily volatility.
TRADING_DAYS = 252


def rolling_volatility(bars: DataFrame, frame_rows: int = 20) -> DataFrame:
    """Per current bar: the sample standard deviation of the daily returns of
    this bar and up to ``frame_rows - 1`` bars before it, and that figure
    annualized with the square root of 252 trading days. NULL until two
    returns are in the frame."""
    w = _by_symbol()
    with_ret = with_returns(bars)
    vol = F.stddev_samp("daily_return").over(w.rowsBetween(-(frame_rows - 1), 0))
    return with_ret.select(
        "symbol",
        "date",
        "timestamp",
        "daily_return",
        vol.alias("volatility_20"),
        (vol * F.sqrt(F.lit(float(TRADING_DAYS)))).alias("annualized_volatility"),
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Per symbol: the deepest fall of the close below its running peak.

    drawdown = close / highest earlier-or-same close - 1 (NULL for a NULL
    close or a zero peak). Returns the smallest drawdown, the date of that
    trough (earliest on ties), the trough close and the peak it fell from;
    all NULL for a symbol without any drawdown.
    """
    w = _by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("close_price").over(w)
    marked = bars.select("symbol", "date", "timestamp", "close_price", peak.alias("peak_close"))
    marked = marked.withColumn("drawdown", F.try_divide(F.col("close_price"), F.col("peak_close")) - 1)
    fall = F.struct("drawdown", "timestamp", "date", "close_price", "peak_close")
    trough = marked.groupBy("symbol").agg(F.min(F.when(F.col("drawdown").isNotNull(), fall)).alias("m"))
    return trough.select(
        "symbol",
        F.col("m.drawdown").alias("max_drawdown"),
        F.col("m.date").alias("trough_date"),
        F.col("m.close_price").alias("trough_close"),
        F.col("m.peak_close").alias("peak_close"),
    )


def metrics_with_rate(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Per current bar: volume, close, the four bar metrics, and the rate in force.

    ``rates`` holds one series as (rate_date, unemployment_rate); each bar
    gets the latest rate dated on or before its date (as-of join), or NULL.
    """
    from barwise.operators.asof import asof_join

    w = _by_symbol()
    metrics = bars.select(
        "symbol",
        "date",
        "timestamp",
        "volume",
        "close_price",
        daily_return("close_price", F.lag("close_price").over(w)).alias("daily_return"),
        F.avg("close_price").over(w.rowsBetween(-49, 0)).alias("moving_avg_50"),
        price_change("close_price", "opening_price").alias("price_change"),
        intraday_volatility("highest_price", "lowest_price").alias("intraday_volatility"),
    )
    joined = asof_join(metrics, rates, row_date="date", obs_date="rate_date", carry=("unemployment_rate",))
    return joined.select(*metrics.columns, "rate_date", "unemployment_rate")


def fetch_latency(times: DataFrame) -> DataFrame:
    """How long after its date each bar was first delivered, per symbol and fetch day.

    For every (symbol, t) the first delivery is the earliest ``fetched_at`` of
    any delivery of it (a partial aggregate, so repeated deliveries
    collapse map-side); latency is whole days from the bar's UTC date to the
    UTC date of that first fetch. One row per (symbol, first fetch day):
    bars first delivered that day and their mean and largest latency.
    """
    first = (
        times.groupBy("symbol", "t")
        .agg(F.min("fetched_at").alias("first_fetch"))
        .select(
            "symbol",
            epoch_ms_to_date("t").alias("date"),
            epoch_ms_to_date(F.unix_millis("first_fetch")).alias("fetch_date"),
        )
    )
    latency = F.datediff("fetch_date", "date")
    return first.groupBy("symbol", "fetch_date").agg(
        F.count("*").alias("bars"),
        F.avg(latency).alias("mean_latency_days"),
        F.max(latency).cast("int").alias("max_latency_days"),
    )


def stale_symbols(times: DataFrame, benchmark: str, max_weekdays: int = 5) -> DataFrame:
    """Symbols whose latest bar is over ``max_weekdays`` weekdays older than the benchmark's.

    Symbols are compared as stored, so another spelling is another feed. Counts
    Monday-to-Friday dates after the symbol's latest date up to the benchmark's,
    holidays included. Without a bar of the benchmark there are no rows.
    """
    last = times.groupBy("symbol").agg(epoch_ms_to_date(F.max("t")).alias("last_date"))
    newest = times.where(F.col("symbol") == benchmark).select(epoch_ms_to_date(F.max("t"))).scalar()
    behind = weekdays_between(F.date_add("last_date", 1), F.col("benchmark_date")).cast("long")
    return (
        last.withColumn("benchmark_date", newest)
        .withColumn("weekdays_behind", behind)
        .where(F.col("weekdays_behind") > max_weekdays)
    )


def rate_sensitivity(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Per symbol: correlation of monthly returns with the month's change of a rate.

    ``rates`` holds one series as (date, value). A month counts by its last bar
    and its last rate, and both compare with the calendar month just before; a
    month lacking either is left out. The correlation is NULL for fewer than two
    months, or where returns or changes are all equal.
    """
    before = lambda column: F.add_months(column, -1)
    closes = monthly_rollup(bars).select("symbol", "month", "close")
    by_month = Window.partitionBy("symbol").orderBy("month")
    earlier = F.when(F.lag("month").over(by_month) == before("month"), F.lag("close").over(by_month))
    returns = closes.select("symbol", "month", daily_return("close", earlier).alias("return"))

    monthly = rates.groupBy(month_start(F.col("date")).alias("month")).agg(F.max_by("value", "date").alias("rate"))
    previous = monthly.select(F.add_months("month", 1).alias("month"), F.col("rate").alias("previous"))
    changes = monthly.join(previous, "month").select("month", F.round(F.col("rate") - F.col("previous"), 6).alias("change"))

    # One row per calendar month, so the changes fit in every task.
    both = F.col("return").isNotNull() & F.col("change").isNotNull()
    x, y = F.when(both, F.col("return")), F.when(both, F.col("change"))
    spread = F.stddev_pop(x) * F.stddev_pop(y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return (
        returns.join(F.broadcast(changes), "month", "left")
        .groupBy("symbol")
        .agg(F.count(x).alias("months"), F.when(varies, F.try_divide(F.covar_pop(x, y), spread)).alias("correlation"))
    )


#: Months back to where the periods of a factsheet begin.
TRAILING_MONTHS = {"1M": 1, "3M": 3, "6M": 6, "1Y": 12, "3Y": 36, "5Y": 60}


def trailing_returns(bars: DataFrame, benchmark: str, max_age_days: int = 4) -> DataFrame:
    """Every symbol's return over the usual periods up to the benchmark's latest bar.

    One row per symbol and period; ``YTD`` begins on the last day of the year before.
    The close on a day is that of the latest bar dated on it or up to
    ``max_age_days`` before. Without one at either end the return is NULL. One
    aggregate picks all closes, so no bars are sorted or joined.
    """
    bars = bars.where(F.col("close_price").isNotNull())
    as_of = bars.where(F.col("symbol") == benchmark).agg(F.max("date")).scalar()
    dated = bars.withColumn("as_of", as_of).where("as_of is not null")
    begins = {period: F.add_months("as_of", -months) for period, months in TRAILING_MONTHS.items()}
    begins["YTD"] = F.date_sub(F.trunc("as_of", "year"), 1)

    def close_on(day: Column) -> Column:
        near = F.col("date").between(F.date_sub(day, max_age_days), day)
        return F.max(F.when(near, F.struct("timestamp", "close_price")))["close_price"]

    closes = dated.groupBy("symbol", "as_of").agg(
        close_on(F.col("as_of")).alias("last"), *[close_on(day).alias(period) for period, day in begins.items()]
    )
    periods = [
        F.struct(F.lit(period).alias("period"), day.alias("begin_date"), F.col(period).alias("first")) for period, day in begins.items()
    ]
    returns = closes.select("symbol", "as_of", "last", F.inline(F.array(*periods))).select(
        "symbol", "period", "begin_date", "as_of", daily_return("last", F.col("first")).alias("total_return")
    )
    # One row per period.
    reference = returns.where(F.col("symbol") == benchmark).select("period", F.col("total_return").alias("benchmark_return"))
    return returns.join(F.broadcast(reference), "period").select(
        "symbol", "period", "begin_date", "as_of", "total_return", "benchmark_return"
    )
