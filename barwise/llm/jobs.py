"""Corpus jobs by name; each takes (spark, folder of input tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.decontamination import find_benchmark_items
from barwise.llm.exact_dedup import exact_groups
from barwise.llm.html_extraction import learn_labeller, main_text
from barwise.llm.language_id import language_of, learn_languages
from barwise.llm.line_dedup import drop_repeated_lines
from barwise.llm.mixing import mix, weighted_targets
from barwise.llm.ngram_join import similar_groups
from barwise.llm.sharding import record_bytes, shuffle_into_shards
from barwise.llm.text import word_count
from barwise.llm.token_alignment import align_tokens, rate_links
from barwise.llm.token_counts import count_section_tokens
from barwise.llm.toxicity import ToxicityModel, learn_toxicity, with_features
from barwise.llm.url_rules import judge_urls
from barwise.session import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_REPEATS = 2
#: Which sites and sections a crawl keeps; longer rules override shorter ones.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, what is left after lines that recur across documents went."""
    clean = drop_repeated_lines(read_table(spark, sf_dir, "documents"))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document goes when the corpus is shuffled into 16 shards."""
    placed = shuffle_into_shards(read_table(spark, sf_dir, "documents"), shards=16)
    return placed.select(
        "doc_id",
        record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def ngram_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, sf_dir, "documents"), width=4, similarity="0.85")


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document, from whole-document encodings."""
    return count_section_tokens(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with a few edits."""
    return find_benchmark_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def source_quotas(docs: DataFrame) -> dict[str | None, tuple[int, float]]:
    """Size and target in words of every source.

    Sources in code point order, null last, weigh 5, 2, 1 and so on from the start.
    Together they get half as much again as all words, none more than twice its own.
    """
    found = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("size")).collect()
    found = sorted(found, key=lambda r: (r.source is None, r.source or ""))
    weights = [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(found))]
    targets = weighted_targets([r.size for r in found], weights, MIX_SHARE, MIX_REPEATS)
    return {r.source: (r.size, target) for r, target in zip(found, targets)}


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix to weighted source targets takes."""
    docs = read_table(spark, sf_dir, "documents")
    quotas = source_quotas(docs)
    wanted = {source: round(target) for source, (_, target) in quotas.items()}
    table = spark.createDataFrame(
        [(source, size, target) for source, (size, target) in quotas.items()],
        "source string, source_size long, target double",
    )
    mixed = mix(docs, wanted, F.array("source"), max_repeats=MIX_REPEATS).withColumn("source", F.col("sources")[0])
    table = table.select(F.struct("source").alias("key"), "source_size", "target")
    return (
        mixed.withColumn("key", F.struct("source"))
        .join(F.broadcast(table), "key")
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source")
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the group of equal texts it belongs to and whether it stays."""
    return exact_groups(read_table(spark, sf_dir, "documents"))


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """Fold of a document out of ``parts``, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold(4) == 2
    network = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), network).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    lexicon, model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored = model.score(with_features(docs, lexicon))
    return scored.select(
        F.col("document.doc_id").alias("doc_id"),
        (fold(5, "document.doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> tuple[list[str], ToxicityModel]:
    """Lexicon and model from a sample of the labelled documents outside the held-out fold."""
    return learn_toxicity(docs.where(fold(5) != 0), labels)


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    text = main_text(F.col("html"), learn_labeller(pages))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the tokens that two tokenizers make of each document match, judged by the whole corpus."""
    aligned = align_tokens(read_table(spark, sf_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether a crawl keeps each page, by the rules for its URL."""
    return judge_urls(read_table(spark, sf_dir, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))
