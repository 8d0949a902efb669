"""Flatten bar-service and economic-series responses into element rows.

Responses are read with declared nested schemas, so a payload whose shape
drifts fails at read time instead of yielding silently wrong columns.
``posexplode`` keeps each element's 0-based list position; a NULL or empty
list produces no rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise import schemas
from barwise.session import read_table

log = logging.getLogger(__name__)

BAR_VALUE_FIELDS = ["v", "vw", "o", "c", "h", "l", "t", "n"]


def load_bar_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The ``bar_payloads`` Parquet table under ``folder``, declared schema."""
    return read_table(spark, folder, "bar_payloads", schemas.BAR_PAYLOAD)


def load_observation_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The ``observation_payloads`` Parquet table under ``folder``, declared schema."""
    return read_table(spark, folder, "observation_payloads", schemas.OBSERVATION_PAYLOAD)


def read_bar_payload_files(spark: SparkSession, path: str, symbol: str | None = None) -> DataFrame:
    """Bar responses landed as JSON documents (``{"results": [...]}``).

    Each file holds one multi-line document. The symbol comes from the
    request, so it is given here or read from a ``symbol=`` folder in the
    path (partition discovery).
    """
    document = T.StructType([T.StructField("results", T.ArrayType(schemas.BAR_ELEMENT))])
    docs = spark.read.schema(document).json(path, multiLine=True)
    if symbol is not None:
        docs = docs.withColumn("symbol", F.lit(symbol))
    return docs


def bar_elements(payloads: DataFrame) -> DataFrame:
    """One row per element of every response's ``results`` list.

    Columns: response_id, symbol, fetched_at, status, index (0-based list
    position) and the eight bar fields exactly as delivered. Repeated
    deliveries are kept; nothing is reordered.
    """
    exploded = payloads.select(
        "response_id",
        "symbol",
        "fetched_at",
        "status",
        F.posexplode("results").alias("index", "bar"),
    )
    return exploded.select(
        "response_id",
        "symbol",
        "fetched_at",
        "status",
        F.col("index").cast("int").alias("index"),
        *[F.col(f"bar.{f}").alias(f) for f in BAR_VALUE_FIELDS],
    )


def bar_times(payloads: DataFrame) -> DataFrame:
    """symbol, fetched_at and t of every delivered bar with a timestamp.

    For jobs that need no prices: of the nested bars only ``t`` is read.
    """
    times = payloads.select("symbol", "fetched_at", F.explode("results.t").alias("t"))
    return times.where(F.col("t").isNotNull())


def observation_elements(payloads: DataFrame) -> DataFrame:
    """One row per element of every response's ``observations`` list, as text.

    Columns: response_id, series_id, fetched_at, index (0-based position),
    realtime_start, realtime_end, date and value, unparsed.
    """
    exploded = payloads.select(
        "response_id",
        "series_id",
        "fetched_at",
        F.posexplode("observations").alias("index", "obs"),
    )
    return exploded.select(
        "response_id",
        "series_id",
        "fetched_at",
        F.col("index").cast("int").alias("index"),
        F.col("obs.realtime_start").alias("realtime_start"),
        F.col("obs.realtime_end").alias("realtime_end"),
        F.col("obs.date").alias("date"),
        F.col("obs.value").alias("value"),
    )


def null_payload_counts(bar_payloads: DataFrame | None = None, observation_payloads: DataFrame | None = None) -> dict:
    """Count responses whose element list is NULL (error responses).

    Runs as its own job, which of each element reads one field only; meant for
    run logs and health checks. :func:`read_bar_payloads` counts as it reads.
    """
    counts = {}
    if bar_payloads is not None:
        row = bar_payloads.agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("results.t").isNull()).alias("null_results"),
        ).first()
        counts["bar_responses"] = row["responses"]
        counts["bar_null_results"] = row["null_results"]
    if observation_payloads is not None:
        row = observation_payloads.agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("observations.date").isNull()).alias("null_observations"),
        ).first()
        counts["observation_responses"] = row["responses"]
        counts["observation_null_observations"] = row["null_observations"]
    log.info("payload health: %s", counts)
    return counts


def counted(bar_payloads: DataFrame) -> tuple[DataFrame, Observation]:
    """The responses, and what Spark counts while a job reads them: all, and those without a list."""
    counts = Observation("responses")
    found = bar_payloads.observe(
        counts, F.count(F.lit(1)).alias("bar_responses"), F.count_if(F.col("results").isNull()).alias("bar_null_results")
    )
    return found, counts


def read_bar_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Element rows of every delivered bar response under ``folder``.

    While the rows are read, Spark counts the responses and those without a
    ``results`` list (error responses); query listeners receive both counts as
    the observed metrics ``bar_responses``.
    """
    counted = load_bar_payloads(spark, folder).observe(
        "bar_responses",
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("results").isNull()).alias("null_results"),
    )
    return bar_elements(counted)


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Element rows of every economic-series response under ``folder``, as text."""
    return observation_elements(load_observation_payloads(spark, folder))


def read_observation_files(spark: SparkSession, path: str, series_id: str | None = None) -> DataFrame:
    """Series responses landed as JSON documents (``{"observations": [...]}``).

    Each file holds one multi-line document; the series comes from the
    request, so it is given here or read from a ``series_id=`` folder.
    """
    document = T.StructType([T.StructField("observations", T.ArrayType(schemas.OBSERVATION_ELEMENT))])
    docs = spark.read.schema(document).json(path, multiLine=True)
    if series_id is not None:
        docs = docs.withColumn("series_id", F.lit(series_id))
    return docs


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Append per-symbol (or per-request) batches by column name.

    Columns missing from a batch are filled with NULL and duplicates are
    kept. For many batches prefer one multi-file scan of their folder.
    """
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
