"""Shuffle a corpus into shards in two passes, as an external shuffle does.

The first pass scatters whole records by seeded hashes: the id picks the shard, a
second hash picks one of the shard's buckets, and there are as many buckets as it
takes for each to fit in memory. A task takes many buckets. The second pass runs a Fisher-Yates shuffle over
each bucket (Spark's ``shuffle``) and numbers the records through the shard.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An aggregation holds up to 128 buckets at a time before it sorts them instead.
BUCKET_BYTES = 1 << 20


def record_bytes(text: Column) -> Column:
    """Size of a record: the UTF-8 bytes of its text and one separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """Shard with the highest seeded hash of (key, shard).

    It depends on nothing else, so one more shard only takes records to itself.
    """
    bids = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("bid"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*bids) if shards > 1 else bids[0])["shard"]


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = 16,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """All columns of ``docs`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers a shard's records from 0 without gaps, in shuffled order;
    ``grown_shard`` is where the record goes with one shard more. Columns of
    ``docs`` with these three names are replaced. Reruns over the same rows give
    the same order, as long as ``spark.sql.shuffle.partitions`` stays. Records without an id share one shard but not one bucket. An
    empty table gives an empty result.
    """
    placed = ["shard", "slot", "grown_shard"]
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in placed])
    total = docs.agg(F.sum(record_bytes(F.col(text_col)))).first()[0] or 0
    buckets = max(1, ceil(total / shards / bucket_bytes))
    content = F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    scattered = docs.select(
        shard_of(F.col(id_col), shards, seed).alias("shard"),
        shard_of(F.col(id_col), shards + 1, seed).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col), content), F.lit(buckets)).alias("bucket"),
        F.xxhash64(F.lit(seed + 2), F.col(id_col), content).alias("deal"),
        record.alias("record"),
    )
    # A stated partition count and sorted buckets give the seeded shuffle the same
    # input whenever a task is repeated.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = (
        scattered.repartition(tasks, "shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.sort_array(F.collect_list(F.struct("deal", "grown_shard", "record"))).alias("records"))
        .sortWithinPartitions("shard", "bucket")
        .select("shard", "bucket", F.shuffle("records", seed).alias("records"))
    )
    counts = scattered.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    ahead = F.sum("n").over(_earlier_buckets())
    offsets = counts.select("shard", "bucket", F.coalesce(ahead, F.lit(0)).alias("ahead"))
    return (
        bucketed.join(offsets, ["shard", "bucket"])
        .select("shard", "ahead", F.posexplode("records").alias("pos", "r"))
        .select(
            "r.record.*",
            "shard",
            (F.col("ahead") + F.col("pos")).cast("long").alias("slot"),
            F.col("r.grown_shard").alias("grown_shard"),
        )
    )


def _earlier_buckets():
    from pyspark.sql import Window

    return Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
