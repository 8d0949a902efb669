"""Prepare a training corpus: clean, deduplicate, decontaminate, mix and shuffle.

``STAGES`` names the steps in order. Each takes (spark, documents, folder of input
tables) and returns a table that is stored before the next step reads it, so a lost
executor costs at most the step at hand. All but the last keep the columns of the
documents.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.decontamination import without_benchmark_items
from barwise.llm.jobs import MIX_REPEATS, source_quotas, toxicity_model
from barwise.llm.mixing import mixed_documents
from barwise.llm.ngram_join import marked, marks_of, similar_groups
from barwise.llm.sharding import shuffle_into_shards
from barwise.llm.toxicity import with_features
from barwise.session import read_table, scratch_path

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model, learned from their labels, does not find toxic."""
    lexicon, model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return model.score(with_features(docs, lexicon)).where("score < 0.5").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar texts the one row with the smallest id.

    Texts are similar if they share 80 % of their five-word shingles. Ids may
    repeat or be null. A row without an id stays only if its whole group has none.
    Among rows with the same id a hash of the text decides, among equal ones the
    first stored. Texts without words are similar to nothing, so all of them stay.

    Only rows that may have to go are shuffled with their texts; a filter of bounded
    size lets the others pass.
    """
    place = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    groups = similar_groups(docs.select(place.alias("doc_id"), "text")).where("n_shingles > 0")
    path = scratch_path(spark, "similar-rows")
    groups.groupBy(F.xxhash64("doc_id").alias("name")).agg(
        F.bool_and(F.col("component_id").eqNullSafe(F.col("doc_id"))).alias("first"), F.count(F.lit(1)).alias("rows")
    ).where("not first or rows > 1").write.parquet(path)
    similar = spark.read.parquet(path)
    marks = marks_of(similar.select("name"))

    @F.pandas_udf("boolean")
    def may_go(names: pd.Series) -> pd.Series:
        return pd.Series(marked(marks.value, names.to_numpy()))

    rows = docs.select(F.xxhash64(place).alias("name"), F.struct("*").alias("document"))
    asked = rows.where(may_go("name")).withColumn("row", F.monotonically_increasing_id()).join(similar, "name", "left")
    one_of_equal = asked.where("first").groupBy("name").agg(F.min_by("document", "row").alias("document"))
    stay = [rows.where(~may_go("name")), asked.where("first is null"), one_of_equal]
    return reduce(DataFrame.union, [part.select("document.*") for part in stay])


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    return without_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of weighted sources reads them."""
    quotas = {source: round(target) for source, (_, target) in source_quotas(docs).items()}
    return mixed_documents(docs, quotas, F.array("source"), max_repeats=MIX_REPEATS)


def shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each with its shard and its place there."""
    return shuffle_into_shards(docs, SHARDS).drop("grown_shard")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_leaked),
    ("mixing", mix_sources),
    ("sharding", shuffle),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the shuffled corpus."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
