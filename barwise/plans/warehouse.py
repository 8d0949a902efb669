"""Warehouse relations: stored Parquet tables, views and the landed text table.

A refresh replaces every relation with the drop that fits its kind (a view
cannot be dropped with DROP TABLE and the reverse), each after its new rows are
written: ``bars`` and ``macro`` are stored as Parquet tables, ``staging``,
``bar_metrics``, ``daily_summary`` and ``symbol_summary`` are catalog views,
which later sessions find by name, and ``integrated`` is an external
comma-separated table over the landed files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import schemas
from barwise.operators.sequence import cut_counts
from barwise.plans import models

log = logging.getLogger(__name__)

MODEL_RELATIONS = ["staging", "bars", "macro", "bar_metrics", "daily_summary", "symbol_summary"]


def relation_kind(spark: SparkSession, name: str) -> str | None:
    """'TEMPORARY', 'VIEW', 'MANAGED', 'EXTERNAL' or None when absent."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.catalog.getTable(name).tableType


def drop_relation(spark: SparkSession, name: str) -> None:
    """Drop a table or view by name with the statement its kind needs."""
    kind = relation_kind(spark, name)
    if kind is None:
        return
    if kind == "TEMPORARY":
        spark.catalog.dropTempView(name)
    elif kind == "VIEW":
        spark.sql(f"DROP VIEW IF EXISTS {name}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def scan_relation(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored table or a view by name."""
    return spark.table(name)


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def materialize(spark: SparkSession, df: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` (replacing it) and return the stored rows.

    With ``table``, the files are then registered as an external Parquet
    table, in place of any relation of that name, which a failed write keeps. Reading the files
    back cuts the lineage, so later jobs never recompute ``df``.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    if table:
        drop_relation(spark, table)
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.read.parquet(path)


def materialize_grouped(spark: SparkSession, df: DataFrame, path: str, table: str, key: str, order: str) -> DataFrame:
    """Store ``df`` as a Parquet table in buckets of ``key``, each key's rows in ``order``.

    Readers can group by the key, alone or with other columns, without a shuffle. Like
    :func:`materialize`, a failed write keeps the relation that had the name.
    """
    written = f"{table}_written"
    drop_relation(spark, written)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.format("parquet").mode("overwrite").option("compression", "zstd").option("path", path)
    writer.bucketBy(buckets, key).sortBy(key, order).saveAsTable(written)
    drop_relation(spark, table)
    spark.sql(f"ALTER TABLE {written} RENAME TO {table}")
    return spark.table(table)


def publish_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Name a query as a (session) view, replacing any relation of that name."""
    kind = relation_kind(spark, name)
    if kind not in (None, "TEMPORARY"):
        drop_relation(spark, name)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def publish_stored_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Name a SQL query over stored relations as a catalog view, which outlives the session."""
    drop_relation(spark, name)
    spark.sql(f"CREATE VIEW {name} AS {query}")
    return spark.table(name)


def register_landing_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Name landed comma-separated files as an external table (header skipped).

    The table reads with the declared 14-column schema, never an inferred
    one. Creates the table's database when it is missing.
    """
    if "." in table:
        ensure_database(spark, table.split(".", 1)[0])
    drop_relation(spark, table)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.LANDING.fields)
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING csv "
        f"OPTIONS (header 'true', nullValue '', emptyValue '', mode 'PERMISSIVE') "
        f"LOCATION '{path}'"
    )
    return spark.table(table)


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """Any ``rows`` rows of a relation (all of them when it has fewer)."""
    return df.limit(rows)


def _row_count(name: str, df: DataFrame, count_col: str | None = None) -> DataFrame:
    total = F.sum(count_col) if count_col else F.count(F.lit(1))
    return df.agg(F.coalesce(total, F.lit(0)).cast("long").alias("row_count")).select(
        F.lit(name).alias("relation"), "row_count"
    )


def build_models(
    spark: SparkSession,
    landing_table: str,
    location: str,
    database: str = "market",
    dedupe_macro: bool = False,
    few_copies: bool = False,
) -> DataFrame:
    """Rebuild the six models from a stored landing table, in dependency order.

    ``bars`` and ``macro`` are Parquet tables under ``location``. ``staging`` is a
    view of the landing table. The other views show results stored beside the
    tables, so that readers don't compute them again: ``bar_metric_runs`` holds the
    rows of ``bar_metrics`` with a count instead of their repetition. It adds what a bar's
    own prices tell to the stored ``bar_sequences``, which are kept by symbol.
    ``few_copies`` says that landing rows hardly repeat.
    Returns one row per relation with the number of rows it holds; the counts run
    as one lazy job when the result is read.
    """
    ensure_database(spark, database)

    def store(df: DataFrame, name: str) -> DataFrame:
        return materialize(spark, df, f"{location}/{name}", f"{database}.{name}")

    landing_columns = ", ".join(f"`{c}`" for c in schemas.LANDING_COLUMNS)
    staging = publish_stored_view(spark, f"{database}.staging", f"SELECT {landing_columns} FROM {landing_table}")
    bars = store(models.split_bars(staging), "bars")
    macro = store(models.split_macro(staging), "macro")
    sequences = cut_counts(models.bar_sequences(bars, macro, dedupe_macro, few_copies))
    path = f"{location}/bar_sequences"
    sequences = materialize_grouped(spark, sequences, path, f"{database}.bar_sequences", "symbol", "date")
    runs = publish_stored_view(
        spark,
        f"{database}.bar_metric_runs",
        f"SELECT {', '.join(c for c in sequences.columns if c != '_count')}, close_price - opening_price AS price_change, "
        "try_divide(highest_price - lowest_price, lowest_price) * 100D AS intraday_volatility, _count "
        f"FROM {database}.bar_sequences",
    )
    publish_stored_view(
        spark,
        f"{database}.bar_metrics",
        f"SELECT {', '.join(c for c in runs.columns if c != '_count')} FROM {database}.bar_metric_runs "
        "LATERAL VIEW explode(array_repeat(1, CAST(_count AS INT))) AS _one",
    )
    daily = store(models.daily_summary(bars, macro, dedupe_macro), "daily_means")
    publish_stored_view(spark, f"{database}.daily_summary", f"SELECT * FROM {database}.daily_means")
    per_symbol = store(models.symbol_summary(bars, macro, dedupe_macro), "symbol_means")
    publish_stored_view(spark, f"{database}.symbol_summary", f"SELECT * FROM {database}.symbol_means")
    log.info("rebuilt models from %s under %s", landing_table, location)
    counts = [
        _row_count("staging", staging),
        _row_count("bars", bars),
        _row_count("macro", macro),
        _row_count("bar_metrics", runs, "_count"),
        _row_count("daily_summary", daily),
        _row_count("symbol_summary", per_symbol),
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
