"""Streaming jobs: responses arrive as a stream and results are kept current.

Each job reads a file stream (new Parquet files of responses appearing in a
folder), keeps its progress in a checkpoint, and either merges every
micro-batch into a stored keyed table (``foreachBatch``) or keeps running
totals in Spark's state store. Merges are exactly once: a micro-batch that
is replayed after a failure finds its responses already applied in the
store (see :mod:`barwise.plans.upsert`) and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.parsing import epoch_ms_to_date
from barwise.operators.observations import usable_observations
from barwise.plans.upsert import KeyedStore, current_bar_store, current_table, upsert_current_bars
from barwise.sources.payloads import observation_elements


def response_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``table`` under ``folder``, in arrival order.

    A table stored as a folder (``<folder>/<table>.parquet/part-*``) streams
    that folder; a table stored as files named ``<table>*.parquet`` directly
    in ``folder`` streams those files. ``files_per_batch`` bounds the size of
    a micro-batch.
    """
    from barwise.session import is_directory

    table_dir = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, table_dir):
        return reader.parquet(table_dir)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def _run(query_builder, checkpoint: str, name: str):
    query = query_builder.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_current_bars(spark: SparkSession, stream: DataFrame, store_root: str, checkpoint: str) -> DataFrame:
    """Upsert every micro-batch of bar responses into the current-bar store.

    Runs until the stream's available input is processed (restartable from
    ``checkpoint``) and returns the stored table.
    """
    store = current_bar_store(store_root)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_current_bars(batch.sparkSession, store, batch)

    _run(stream.writeStream.foreachBatch(merge_batch), checkpoint, "current_bars")
    return current_table(spark, store)


def observation_store(root: str) -> KeyedStore:
    """Store of latest observation values keyed by (series_id, date)."""
    return KeyedStore(root, keys=("series_id", "date"), order=("fetched_at", "response_id", "index"), part="string(year(date))")


def stream_observation_latest(spark: SparkSession, stream: DataFrame, store_root: str, checkpoint: str) -> DataFrame:
    """Keep the latest usable value of every (series, date) from a response stream.

    A late-arriving older vintage loses to the stored newer one.
    """
    store = observation_store(store_root)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        head = store.head(session)
        new = store.pending(session, batch, head)
        usable = usable_observations(observation_elements(new)).select(
            "series_id",
            F.col("obs_date").alias("date"),
            F.col("obs_value").alias("value"),
            "response_id",
            "fetched_at",
            "index",
        )
        store.merge(session, usable, new.select("response_id"), head)

    _run(stream.writeStream.foreachBatch(merge_batch), checkpoint, "observation_latest")
    rows = store.rows(spark)
    if rows is None:
        return spark.createDataFrame([], "series_id string, date date, value double, response_id long, fetched_at timestamp")
    return rows.select("series_id", "date", "value", "response_id", "fetched_at")


def stream_fetch_counts(spark: SparkSession, stream: DataFrame, store_root: str, checkpoint: str) -> DataFrame:
    """Responses, delivered bars and failed responses per symbol and UTC fetch day.

    Repeated deliveries are dropped by ``response_id`` with Spark's streaming
    deduplication; totals live in the streaming state, so late rows update
    their day instead of being dropped. Each micro-batch's changed totals
    are merged into a keyed store (later batch wins).
    """
    store = KeyedStore(store_root, keys=("symbol", "fetch_date"), order=("_batch",), unit="_batch", part="string(year(fetch_date))")
    counts = (
        # Only sizes are kept from here on, so no list of bars is shuffled.
        stream.select(
            "response_id",
            "symbol",
            epoch_ms_to_date(F.unix_millis("fetched_at")).alias("fetch_date"),
            F.when(F.col("results").isNotNull(), F.size("results")).alias("delivered"),
        )
        .dropDuplicates(["response_id"])
        .groupBy("symbol", "fetch_date")
        .agg(
            F.count("*").alias("responses"),
            F.coalesce(F.sum("delivered"), F.lit(0)).cast("long").alias("bars"),
            F.count_if(F.col("delivered").isNull()).alias("failed"),
        )
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        store.merge(session, rows, session.createDataFrame([(batch_id,)], "_batch long"))

    _run(counts.writeStream.outputMode("update").foreachBatch(merge_batch), checkpoint, "fetch_counts")
    rows = store.rows(spark)
    if rows is None:
        return spark.createDataFrame([], "symbol string, fetch_date date, responses long, bars long, failed long")
    return rows.select("symbol", "fetch_date", "responses", "bars", "failed")
