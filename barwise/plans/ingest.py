"""Ingest: responses to the 14-column integrated table, and its landing.

Current bars (latest version of every symbol and day) are left-joined on
exact date to the unemployment-rate observations of the series' latest
response. Only equal dates match, so an observation dated on a non-trading
day attaches to nothing and most bars carry a NULL rate. The observation
side is one response's list and is broadcast; the bars are never shuffled
for the join.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import schemas
from barwise.operators.current import current_bars
from barwise.functions.parsing import epoch_ms_to_date
from barwise.operators.observations import dated_rates, series_snapshot
from barwise.sources.bar_service import fetch_bars
from barwise.sources.landing import write_landing
from barwise.sources.payloads import bar_elements, counted, null_payload_counts
from barwise.sources.series_service import read_series

log = logging.getLogger(__name__)


def integrate(bar_payloads: DataFrame, observation_payloads: DataFrame) -> DataFrame:
    """The integrated table: current bars with the rate of their exact date."""
    bars = current_bars(bar_elements(bar_payloads))
    return with_rates(bars, series_snapshot(observation_payloads))


def with_rates(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Landing rows: each bar with every observation of its date, or with none.

    ``rates`` are the observations of one document, so they are broadcast.
    """
    rates = rates.select("date", "realtime_start", "realtime_end", "unemployment_rate")
    return bars.join(F.broadcast(rates), "date", "left").select(*schemas.LANDING_COLUMNS)


def land(bar_payloads: DataFrame, observation_payloads: DataFrame, landing_path: str, compression: str = "none") -> None:
    """Write the integrated rows as landed text, and log how many responses came without a list.

    Bar responses are read once: they are counted on the way to the files.
    """
    bar_payloads, counts = counted(bar_payloads)
    write_landing(integrate(bar_payloads, observation_payloads), landing_path, compression=compression)
    log.info("bar responses: %s", counts.get)
    null_payload_counts(observation_payloads=observation_payloads)


def ingest(
    spark: SparkSession,
    bar_payloads: DataFrame,
    observation_payloads: DataFrame,
    landing_path: str,
    table: str = "market.integrated",
    show_rows: int = 5,
) -> DataFrame:
    """Build the integrated rows, land them as text and register the table.

    Logs how many responses came without their element list (they are
    skipped, not fatal), writes the landed files (replacing the folder),
    registers them as ``table`` (creating its database) and shows a few rows
    of it. Returns the registered table.
    """
    from barwise.plans.warehouse import preview, register_landing_table

    land(bar_payloads, observation_payloads, landing_path)
    integrated = register_landing_table(spark, table, landing_path)
    if show_rows:
        preview(integrated, show_rows).show(truncate=False)
    return integrated


def fetch_and_ingest(
    spark: SparkSession,
    bar_requests: DataFrame,
    series_requests: DataFrame,
    landing_path: str,
    start: str | None = None,
    end: str | None = None,
    api_key: str | None = None,
    table: str = "market.integrated",
) -> DataFrame:
    """Fetch bars and one economic series from their services, join, land and register them.

    ``bar_requests`` has ``symbol`` and ``url``, ``series_requests`` the ``series_id``
    and ``url`` of the series with the rate, or no row, and then rates are NULL.
    ``index`` is a bar's place among all bars of its symbol. Nothing is registered
    unless every page was fetched.
    """
    from barwise.plans.warehouse import register_landing_table

    bars = fetch_bars(bar_requests, start, end, api_key)
    renamed = bars.withColumnsRenamed(schemas.BAR_FIELD_NAMES).withColumn("date", epoch_ms_to_date("timestamp"))
    write_landing(with_rates(renamed, dated_rates(read_series(series_requests))), landing_path)
    return register_landing_table(spark, table, landing_path)
