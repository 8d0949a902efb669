"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (columns ``a`` and ``b``) the smallest node it reaches.

    Each round moves every node to its smallest neighbour and keeps only edges
    between the nodes that remain, so the graph shrinks to nothing in a few rounds
    whatever its shape. Only minima are aggregated, never lists of neighbours, and
    each round is written to shared storage, which also cuts the lineage.
    """
    spark = edges.sparkSession
    folder = scratch_path(spark, "components")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges-0")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = nodes.select("node", F.col("node").alias("component"))
    step = 0
    while not edges.isEmpty():
        step += 1
        both = edges.union(edges.select("b", "a"))
        moves = both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("to")).withColumn("to", F.least("at", "to"))
        moves = stored(moves, f"moves-{step}")
        labels = stored(
            labels.join(moves, F.col("component") == F.col("at"), "left").select(
                "node", F.coalesce("to", "component").alias("component")
            ),
            f"labels-{step}",
        )
        moved = edges.join(moves, F.col("a") == F.col("at")).select(F.col("to").alias("a"), "b")
        moved = moved.join(moves, F.col("b") == F.col("at")).select("a", F.col("to").alias("b"))
        edges = stored(moved.where("a <> b").distinct(), f"edges-{step}")
    return labels
