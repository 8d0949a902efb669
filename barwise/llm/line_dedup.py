"""Remove lines that recur across documents, using levelled sorted runs of line hashes.

A store of line hashes grows batch by batch, like a log-structured merge tree:

- every batch is merge-anti-joined with the hashes that are already settled and
  adds what is left as a sorted run of its own on level 0;
- ``fan_in`` runs on one level are merged into a single run on the next, so few
  runs are ever read, and an entry is rewritten once per level.

Batches come from the largest ids to the smallest. The first document that brings
a line is therefore the one to keep it, and a line found in ``min_docs`` documents
is settled: later batches need not record it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from barwise.llm.text import SPACE_CHARS, lower_ascii
from barwise.session import scratch_path

MIN_CHARS = 20
MIN_DOCS = 3


def text_lines(text: Column) -> Column:
    """The lines of a text, split at line feeds; one empty line for null or empty."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """A line without outer white space, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(SPACE_CHARS)))


class LineRuns:
    """Sorted runs of (key, docs, last_id) under one folder, merged level by level."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = MIN_DOCS, fan_in: int = 3):
        self.spark, self.folder, self.min_docs, self.fan_in = spark, folder, min_docs, fan_in
        self.levels: list[list[str]] = [[]]

    def add(self, entries: DataFrame) -> None:
        """Record a batch of (doc_id, key) entries, one per document and line."""
        batch = entries.groupBy("key").agg(
            F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last_id")
        )
        if any(self.levels):
            batch = batch.join(self.settled().hint("merge"), "key", "left_anti")
        self.levels[0].append(self._write(batch))
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            merged = self._write(self._merged(self.levels[level]))
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(merged)

    def settled(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, with the largest id of each."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("docs") >= self.min_docs).select("key", "last_id")

    def _merged(self, runs: list[str]) -> DataFrame:
        return (
            self.spark.read.parquet(*runs)
            .groupBy("key")
            .agg(F.sum("docs").alias("docs"), F.max("last_id").alias("last_id"))
        )

    def _write(self, run: DataFrame) -> str:
        path = f"{self.folder}/run-{uuid.uuid4().hex[:12]}"
        run.sortWithinPartitions("key").write.parquet(path)
        return path


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = 4,
) -> DataFrame:
    """All columns of ``docs`` with the cleaned text, ``n_lines`` and ``n_dropped``.

    A line whose key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents stays only in the document with the largest id; there
    every copy of it stays. ``n_lines`` counts the lines before, ``n_dropped``
    those removed. A null or empty text is one empty line. Rows that share an id
    but not the text count as documents of their own; full copies of a row count
    once. A null id is smaller than any other. Columns of ``docs`` named like the
    two new ones are replaced. The hashes are 128 bits long.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "line-runs")
    text = F.col(f"`{text_col}`")
    row = [F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(text).alias("text_hash")]

    edges = docs.agg(
        F.percentile_approx(id_col, [i / batches for i in range(1, batches)], 1000)
    ).first()[0] or []
    batch = sum((F.coalesce(F.col("doc_id") <= e, F.lit(True)).cast("int") for e in edges), F.lit(0))
    entries = (
        docs.select(*row, F.posexplode(F.transform(text_lines(text), line_key)).alias("pos", "line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc_id", "text_hash", "pos", F.unhex(F.md5(F.col("line"))).alias("key"))
        .groupBy("doc_id", "text_hash", "key")
        .agg(F.collect_set("pos").alias("at"))
        .withColumn("batch", batch)
    )
    entries.write.partitionBy("batch").parquet(f"{folder}/entries")
    entries = spark.read.schema(entries.schema).parquet(f"{folder}/entries")

    runs = LineRuns(spark, folder, min_docs)
    for number in range(len(edges) + 1):
        runs.add(entries.where(F.col("batch") == number))

    earlier = F.coalesce(F.col("doc_id") < F.col("last_id"), F.col("last_id").isNotNull())
    dropped = (
        entries.join(runs.settled().hint("merge"), "key")
        .where(earlier)
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.flatten(F.collect_list("at"))).alias("at"))
        .select(F.struct("doc_id", "text_hash").alias("row"), "at")
    )
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    joined = docs.select(
        F.struct(*row).alias("row"),
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"),
        text.alias("text"),
    ).join(dropped, "row", "left")
    lines = text_lines(F.col("text"))
    clean = F.when(F.col("at").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(_without(lines, F.col("at")), "\n")
    )
    result = joined.select(
        "others.*",
        clean.alias(text_col),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("at"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    return result.select(*[f"`{c}`" for c in docs.columns if c in (*others, text_col)], "n_lines", "n_dropped")


def _without(lines: Column, at: Column) -> Column:
    """``lines`` without the ascending positions ``at``, as the stretches between them."""
    ends = F.concat(at, F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform(at, lambda p: p + 1))
    stretches = F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))
    return F.coalesce(F.flatten(stretches), F.array().cast(ArrayType(StringType())))
