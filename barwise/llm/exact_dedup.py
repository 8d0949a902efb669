"""Exact deduplication that stays balanced when one text has very many copies.

Copies meet in three steps, and each compares whole texts, not only digests:

1. every map task merges the copies it has read (the partial aggregate);
2. the survivors of a digest meet in up to ``salts`` groups, dealt by a hash of
   the row's id, so no single task gets all copies of a common text;
3. the at most ``salts`` winners of each text are combined into one.

The verdict returns to the rows over (digest, salt), which is spread the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import SPACE_RUN

SALTS = 64


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS
) -> DataFrame:
    """One row per input row: its id, the id that stays, group size, verdict and digest.

    Texts are equal when they agree after every run of ASCII white space became
    one space; null counts as empty. The smallest id of a group stays. Rows that
    share both id and text share the verdict. A null id never wins against
    another id; a group without any id has a null ``keep_id`` and all of it stays.
    Columns of ``docs`` other than the two named are ignored. Should two
    different texts ever share a SHA-256 digest, the job stops with an error.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE_RUN, " ").alias("content"),
    ).select(
        "doc_id",
        "content",
        F.sha2("content", 256).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"),
    )
    salted = rows.groupBy("text_sha256", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")
    )
    merged = salted.groupBy("text_sha256", "content").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("copies").alias("group_size"),
        F.collect_list("salt").alias("in_salts"),
    )
    verdicts = (
        merged.select("text_sha256", "keep_id", "group_size", F.explode("in_salts").alias("salt"))
        .groupBy("text_sha256", "salt")
        .agg(
            F.count(F.lit(1)).alias("texts"),
            F.min("keep_id").alias("keep_id"),
            F.max("group_size").alias("group_size"),
        )
        .withColumn(
            "group_size",
            F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
                F.raise_error(F.lit("two different texts share one SHA-256 digest")).cast("long")
            ),
        )
    )
    return (
        rows.select("doc_id", "text_sha256", "salt")
        .join(verdicts, ["text_sha256", "salt"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
            "text_sha256",
        )
    )
