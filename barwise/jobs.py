"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the job's result DataFrame.

These are the entry points a scheduler or a notebook calls. Jobs that store
tables or land files write under a fresh folder below the cluster's shared
``spark.checkpoint.dir``; nothing is written next to the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import schemas
from barwise.operators import (
    asof,
    bar_analytics,
    current,
    fetch_plan,
    observations,
    point_in_time,
    validation,
    versions,
    watchlists,
)
from barwise.plans import delivery, ingest, metric_changes, models, quality, refresh, reports, upsert, warehouse
from barwise.session import read_table, scratch_path
from barwise.sources import landing as landing_io
from barwise.sources import payloads as payload_io
from barwise.streaming import jobs as streams

DATABASE = "market"
#: Dates that a watchlist entry without start or end asks for.
HISTORY = ("2015-01-01", "2024-12-31")


# ---------------------------------------------------------------- landing


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return landing_io.scan_landing_lines(spark, folder)


def _bars_and_macro(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    landing = _landing(spark, folder)
    return models.split_bars(landing), models.split_macro(landing)


def scan_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Landed text lines parsed into the 14 typed landing columns."""
    return _landing(spark, folder)


def preview_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Five rows of the landing table."""
    return warehouse.preview(_landing(spark, folder), 5)


def staging_view(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table published unchanged as the ``staging`` view.

    The landed lines are registered as the ``landing`` view first, and
    ``staging`` is defined over it.
    """
    warehouse.publish_view(spark, _landing(spark, folder), "landing")
    return warehouse.publish_view(spark, models.staging(spark.table("landing")), "staging")


def split_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The bar columns of every landing row, stored as the Parquet table ``bars``."""
    warehouse.ensure_database(spark, DATABASE)
    path = scratch_path(spark, "bars")
    return warehouse.materialize(spark, models.split_bars(_landing(spark, folder)), path, f"{DATABASE}.bars")


def split_macro(spark: SparkSession, folder: str) -> DataFrame:
    """Date and rate of every landing row with a rate, stored as the table ``macro``."""
    warehouse.ensure_database(spark, DATABASE)
    path = scratch_path(spark, "macro")
    return warehouse.materialize(spark, models.split_macro(_landing(spark, folder)), path, f"{DATABASE}.macro")


def bar_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-bar metrics over bars joined to macro on date (repetition kept),
    published as the view ``bar_metrics``."""
    bars, macro = _bars_and_macro(spark, folder)
    return warehouse.publish_view(spark, models.bar_metrics(bars, macro), "bar_metrics")


def bar_metrics_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-bar metrics with one macro row per date, so no bar repeats."""
    bars, macro = _bars_and_macro(spark, folder)
    return models.bar_metrics(bars, macro, dedupe_macro=True)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-date means and joined-row count, published as the view ``daily_summary``."""
    bars, macro = _bars_and_macro(spark, folder)
    return warehouse.publish_view(spark, models.daily_summary(bars, macro), "daily_summary")


def daily_summary_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-date summary with one macro row per date."""
    bars, macro = _bars_and_macro(spark, folder)
    return models.daily_summary(bars, macro, dedupe_macro=True)


def symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol means and joined-row count, published as the view ``symbol_summary``."""
    bars, macro = _bars_and_macro(spark, folder)
    return warehouse.publish_view(spark, models.symbol_summary(bars, macro), "symbol_summary")


def symbol_summary_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-symbol summary with one macro row per date."""
    bars, macro = _bars_and_macro(spark, folder)
    return models.symbol_summary(bars, macro, dedupe_macro=True)


def enriched_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows with daily return and 50-row moving average after symbol."""
    return models.enriched_wide_table(_landing(spark, folder))


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that do not fit the landing schema, stored as their own table."""
    warehouse.ensure_database(spark, DATABASE)
    bad = landing_io.quarantine_reasons(landing_io.load_landing_lines(spark, folder))
    return warehouse.materialize(spark, bad, scratch_path(spark, "quarantine"), f"{DATABASE}.landing_quarantine")


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the six models from the landed lines; one row per relation with its size."""
    warehouse.ensure_database(spark, DATABASE)
    location = scratch_path(spark, "models")
    warehouse.materialize(spark, _landing(spark, folder), f"{location}/landing", f"{DATABASE}.landing")
    return warehouse.build_models(spark, f"{DATABASE}.landing", location, DATABASE)


def consolidate_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The current row of every symbol and date over all landed runs, stored as a table."""
    warehouse.ensure_database(spark, DATABASE)
    files = read_table(spark, folder, "landing_files", schemas.LANDING_FILE)
    rows = landing_io.consolidate(landing_io.load_landing_lines(spark, folder), files)
    return warehouse.materialize(spark, rows, scratch_path(spark, "consolidated"), f"{DATABASE}.consolidated")


def repair_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows with missing values mended, stored as a table and as landing text.

    Lines that don't have 14 fields can't be mended; they are stored as ``unmended_lines``.
    """
    warehouse.ensure_database(spark, DATABASE)
    path = scratch_path(spark, "repaired")
    whole, broken = landing_io.split_by_width(landing_io.load_landing_lines(spark, folder))
    warehouse.materialize(spark, broken, f"{path}/unmended", f"{DATABASE}.unmended_lines")
    rows = landing_io.repair(whole, _current(spark, folder))
    rows = warehouse.materialize(spark, rows, f"{path}/rows", f"{DATABASE}.repaired_landing")
    landing_io.write_landing(rows, f"{path}/text", quote="")
    return rows


# ---------------------------------------------------------------- reports


def _compressed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    bars, macro = _bars_and_macro(spark, folder)
    return models.bar_metrics_compressed(bars, macro)


def _compressed_measures(spark: SparkSession, folder: str) -> DataFrame:
    bars, macro = _bars_and_macro(spark, folder)
    return models.bar_measures_compressed(bars, macro)


def symbol_metric_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, the mean of every numeric column of the per-bar metrics."""
    return reports.symbol_metric_means(_compressed_metrics(spark, folder))


def report_avg_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Average volume per symbol, as charted."""
    return reports.bar_report(_compressed_measures(spark, folder), "volume")


def report_avg_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Average number of trades per symbol, as charted."""
    return reports.bar_report(_compressed_measures(spark, folder), "number_of_trades")


def report_return_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily return per symbol and date, ordered by symbol and date."""
    return reports.series_report(_compressed_metrics(spark, folder), "daily_return")


def report_volatility_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean intraday volatility per symbol and date, ordered by symbol and date."""
    return reports.series_report(_compressed_measures(spark, folder), "intraday_volatility")


def report_trades_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean number of trades per symbol and date, ordered by symbol and date."""
    return reports.series_report(_compressed_measures(spark, folder), "number_of_trades")


def build_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The five chart tables, each written as its own table, returned in long form."""
    warehouse.ensure_database(spark, DATABASE)
    return reports.build_reports(
        spark, _compressed_metrics(spark, folder), scratch_path(spark, "reports"), DATABASE
    )


# ---------------------------------------------------------------- responses


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_bars(payload_io.bar_elements(payload_io.load_bar_payloads(spark, folder)))


def _times(spark: SparkSession, folder: str) -> DataFrame:
    return payload_io.bar_times(payload_io.load_bar_payloads(spark, folder))


def read_bar_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered bar element, with response fields and list position."""
    return payload_io.read_bar_payloads(spark, folder)


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per observation of every series response, as text."""
    return payload_io.read_observations(spark, folder)


def current_bar_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return, 50-bar average, price change and intraday range over current bars."""
    return bar_analytics.bar_metrics(_current(spark, folder))


def top_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest daily returns of each date (ties at the cut kept)."""
    return bar_analytics.top_returns_by_date(_current(spark, folder), 10)


def monthly_bar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Current daily bars rolled up to one bar per symbol and month."""
    return bar_analytics.monthly_rollup(_current(spark, folder))


def market_breadth_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: symbols traded, advancing, declining, mean close, total volume."""
    return bar_analytics.market_breadth(_current(spark, folder))


def approx_distinct_symbols_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct symbols with bars per month (sketch, within 5%)."""
    return bar_analytics.distinct_symbols_by_month(_times(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: number of returns and estimated median and 90th percentile."""
    return bar_analytics.return_quantiles(_current(spark, folder))


def approx_volume_median(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: number of volumes and the estimated median daily volume."""
    return bar_analytics.volume_medians(_current(spark, folder))


def latest_bar_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's most recent current bar."""
    return bar_analytics.latest_bar(_current(spark, folder))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: span of current bars and weekdays inside it without a bar."""
    return bar_analytics.symbol_coverage(current.current_dates(_times(spark, folder)))


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Breaks of more than four calendar days between a symbol's consecutive bars."""
    return bar_analytics.history_gaps(current.current_dates(_times(spark, folder)))


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose values changed between fetches of the same symbol and time."""
    elements = payload_io.bar_elements(payload_io.load_bar_payloads(spark, folder))
    return bar_analytics.bar_revisions(elements)


def bar_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each bar said and from when to when, for analyses as of an earlier day."""
    return versions.bar_history(payload_io.bar_elements(payload_io.load_bar_payloads(spark, folder)))


def validate_bar_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine flags for bar responses and elements, stored as their own table."""
    warehouse.ensure_database(spark, DATABASE)
    flags = validation.bar_payload_flags(payload_io.load_bar_payloads(spark, folder))
    return warehouse.materialize(spark, flags, scratch_path(spark, "bar-flags"), f"{DATABASE}.bar_payload_flags")


def validate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine flags for series responses and observations, stored as their own table."""
    warehouse.ensure_database(spark, DATABASE)
    flags = validation.observation_flags(payload_io.load_observation_payloads(spark, folder))
    return warehouse.materialize(
        spark, flags, scratch_path(spark, "observation-flags"), f"{DATABASE}.observation_flags"
    )


def observation_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest usable value of every series and date across all vintages."""
    return observations.latest_observations(payload_io.read_observations(spark, folder))


def observation_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and date, how the value changed between vintages."""
    return observations.observation_revisions(payload_io.read_observations(spark, folder))


def rate_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each current bar with the latest unemployment rate dated on or before it."""
    latest = observations.latest_observations(payload_io.read_observations(spark, folder))
    rates = latest.where(F.col("series_id") == schemas.UNEMPLOYMENT_SERIES).select(
        F.col("date").alias("rate_date"), F.col("value").alias("unemployment_rate")
    )
    bars = _current(spark, folder).select("symbol", "date", "timestamp", "close_price")
    joined = asof.asof_join(bars, rates, row_date="date", obs_date="rate_date", carry=("unemployment_rate",))
    return joined.select("symbol", "date", "timestamp", "close_price", "rate_date", "unemployment_rate")


def unmatched_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Unemployment-rate observations that the exact-date join attaches to no bar."""
    obs = observations.series_snapshot(payload_io.load_observation_payloads(spark, folder))
    bar_dates = current.current_dates(_times(spark, folder)).select("date").distinct()
    missing = obs.join(bar_dates, "date", "left_anti")
    return missing.select("date", "value", (F.weekday("date") + 1).cast("int").alias("weekday"))


def landing_vs_payload_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bars against current bars from the responses: the disagreements."""
    return quality.reconcile_landing(_landing(spark, folder), _current(spark, folder))


# ---------------------------------------------------------------- watchlists


def _watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watchlist", schemas.WATCHLIST)


def watchlist_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per list and normalized symbol with a merged date range."""
    return watchlists.normalized_entries(_watchlist(spark, folder))


def select_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Current bars restricted to each watchlist's symbols and date ranges."""
    span = watchlists.year_span(_times(spark, folder))
    return watchlists.select_universe(_current(spark, folder), _watchlist(spark, folder), span)


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per watchlist entry: current bars inside its range, first and last date."""
    dates = current.current_dates(_times(spark, folder))
    return watchlists.watchlist_coverage(dates, _watchlist(spark, folder))


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of symbols that share a watchlist, the correlation of their daily returns."""
    return watchlists.return_correlations(bar_analytics.with_returns(_current(spark, folder)), _watchlist(spark, folder))


def deliver_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    """One comma-separated file per watchlist with its bars and their metrics, read back."""
    warehouse.ensure_database(spark, DATABASE)
    metrics = bar_analytics.bar_metrics(_current(spark, folder), keep=("volume",))
    watchlist = _watchlist(spark, folder)
    span = watchlists.year_span(_times(spark, folder))
    rows = watchlists.select_universe(metrics, watchlist, span, keep=delivery.METRICS)
    path = scratch_path(spark, "watchlist-files")
    return delivery.deliver(spark, rows, watchlist, path, f"{DATABASE}.watchlist_files")


def plan_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Date ranges that watchlists want and no successful response covers yet."""
    payloads = payload_io.load_bar_payloads(spark, folder)
    return fetch_plan.missing_ranges(payloads, _watchlist(spark, folder), *HISTORY)


# ---------------------------------------------------------------- ingest and refresh


def ingest_integrated(spark: SparkSession, folder: str) -> DataFrame:
    """Integrated table from all responses, landed as text and registered."""
    return ingest.ingest(
        spark,
        payload_io.load_bar_payloads(spark, folder),
        payload_io.load_observation_payloads(spark, folder),
        scratch_path(spark, "integrated"),
        f"{DATABASE}.integrated",
    )


def write_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Integrated rows written as landed text, then read back with the strict scan."""
    path = scratch_path(spark, "landing")
    rows = ingest.integrate(payload_io.load_bar_payloads(spark, folder), payload_io.load_observation_payloads(spark, folder))
    landing_io.write_landing(rows, path)
    return landing_io.read_landing(spark, path)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, land and rebuild all seven relations; one row per relation with its size."""
    return refresh.refresh(
        spark,
        payload_io.load_bar_payloads(spark, folder),
        payload_io.load_observation_payloads(spark, folder),
        scratch_path(spark, "warehouse"),
        DATABASE,
    )


def refresh_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run: refresh the warehouse, then build the five chart tables from it.

    The reports run in a session of their own, which finds the metrics by name.
    """
    refresh_warehouse(spark, folder)
    later = spark.newSession()
    runs = later.table(f"{DATABASE}.bar_metric_runs")
    reports.build_reports(later, runs, scratch_path(spark, "reports"), DATABASE, stored=True)
    return reports.long_reports({name: spark.table(f"{DATABASE}.report_{name}") for name in [*reports.BAR_REPORTS, *reports.SERIES_REPORTS]})


# ---------------------------------------------------------------- stored current bars and streams


def upsert_current_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all bar responses into a stored current-bar table and return it."""
    store = upsert.current_bar_store(scratch_path(spark, "current-bars"))
    upsert.upsert_current_bars(spark, store, payload_io.load_bar_payloads(spark, folder))
    return upsert.current_table(spark, store)


def incremental_refresh(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Apply the responses not yet processed to the stored current-bar table.

    The store remembers the applied responses in each committed snapshot, so
    every run applies only what earlier runs did not, and a run that stopped
    part way is completed by the next one. Pass the same ``store_root`` on
    every run over an append-only response folder; without it the job
    starts a fresh store (a full rebuild), which can never go stale if the
    input was rewritten rather than appended.
    """
    store = upsert.current_bar_store(store_root or scratch_path(spark, "incremental"))
    upsert.upsert_current_bars(spark, store, payload_io.load_bar_payloads(spark, folder))
    return upsert.current_table(spark, store)


def stream_current_bars(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bar responses read as a stream and upserted into the current-bar table.

    ``root`` keeps table and checkpoint between runs, so that a later run over a
    growing folder applies only what arrived since; by default both start afresh.
    """
    root = root or scratch_path(spark, "stream-current-bars")
    stream = streams.response_stream(spark, folder, "bar_payloads", schemas.BAR_PAYLOAD)
    return streams.stream_current_bars(spark, stream, f"{root}/store", f"{root}/checkpoint")


def stream_observation_latest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Series responses read as a stream; latest value per series and date kept.

    ``root`` keeps table and checkpoint between runs, so that a later run over a
    growing folder applies only what arrived since; by default both start afresh.
    """
    root = root or scratch_path(spark, "stream-observations")
    stream = streams.response_stream(spark, folder, "observation_payloads", schemas.OBSERVATION_PAYLOAD)
    return streams.stream_observation_latest(spark, stream, f"{root}/store", f"{root}/checkpoint")


def stream_fetch_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Responses, bars and failures per symbol and fetch day from a response stream.

    ``root`` keeps table and checkpoint between runs, so that a later run over a
    growing folder applies only what arrived since; by default both start afresh.
    """
    root = root or scratch_path(spark, "stream-fetch-counts")
    stream = streams.response_stream(spark, folder, "bar_payloads", schemas.BAR_PAYLOAD)
    return streams.stream_fetch_counts(spark, stream, f"{root}/store", f"{root}/checkpoint")


# ---------------------------------------------------------------- risk


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """20-bar rolling volatility of daily returns per current bar, also annualized."""
    return bar_analytics.rolling_volatility(_current(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's deepest close-to-peak fall over its current bars."""
    return bar_analytics.max_drawdown(_current(spark, folder))


def bar_metrics_current(spark: SparkSession, folder: str) -> DataFrame:
    """Per-bar metrics over current bars with the unemployment rate in force.

    The flagship metrics computed straight from the responses (no landed
    text, no join repetition): daily return, 50-bar moving average, price
    change and intraday range per current bar, plus the latest rate observed
    on or before the bar's date and that observation's date.
    """
    latest = observations.latest_observations(payload_io.read_observations(spark, folder))
    rates = latest.where(F.col("series_id") == schemas.UNEMPLOYMENT_SERIES).select(
        F.col("date").alias("rate_date"), F.col("value").alias("unemployment_rate")
    )
    return bar_analytics.metrics_with_rate(_current(spark, folder), rates)


def fetch_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and fetch day: bars first delivered that day and how late they came."""
    return bar_analytics.fetch_latency(_times(spark, folder))


def watchlist_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Per watchlist and date: the mean daily return of its current bars in range."""
    bars = bar_analytics.with_returns(_current(spark, folder))
    return watchlists.watchlist_returns(bars, _watchlist(spark, folder), watchlists.year_span(_times(spark, folder)))


def stale_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols whose latest bar is more than five weekdays behind the benchmark's."""
    return bar_analytics.stale_symbols(_times(spark, folder), schemas.BENCHMARK_SYMBOL)


def rate_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: how its monthly returns move with the unemployment rate."""
    latest = observations.latest_observations(payload_io.read_observations(spark, folder))
    rates = latest.where(F.col("series_id") == schemas.UNEMPLOYMENT_SERIES).select("date", "value")
    return bar_analytics.rate_sensitivity(_current(spark, folder), rates)


def trailing_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's return over the usual periods up to one date, next to the benchmark's."""
    return bar_analytics.trailing_returns(_current(spark, folder), schemas.BENCHMARK_SYMBOL)


def publish_metric_changes(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Bring the stored bar metrics up to date and return the rows that the newest day changed.

    Pass the same ``store_root`` on every run to keep one table; by default it starts afresh.
    """
    payloads = payload_io.load_bar_payloads(spark, folder)
    store = metric_changes.metric_store(store_root or scratch_path(spark, "bar-metrics"))
    metric_changes.update_metrics(spark, store, payloads)
    return metric_changes.newest_changes(payloads)


def point_in_time_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Each bar's return and 50-bar average as they stood when the bar was first known."""
    elements = payload_io.bar_elements(payload_io.load_bar_payloads(spark, folder))
    return point_in_time.point_in_time_metrics(elements, _times(spark, folder))


def trend_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: holding it only after closes above its 50-bar average against holding it throughout."""
    return point_in_time.trend_backtest(_current(spark, folder), point_in_time_metrics(spark, folder))
