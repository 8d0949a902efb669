"""Score texts for toxicity with boosted trees over a few dense features.

The features are rates, computed by Spark's own functions over whole texts: words
of an insult lexicon, how often one stands near a second-person pronoun, capitals,
punctuation and disguised spellings. A fixed list of insults starts the lexicon, and
labelled texts add the words that mark toxic texts there. Gradient-boosted trees rank the texts, and an
isotonic regression on rows kept aside turns ranks into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import scratch_path

#: Common insults and slurs on a person's worth, in English, German, French and Spanish.
INSULTS = """
idiot idiots moron morons stupid dumb dumbass imbecile cretin loser losers clown clowns scum scumbag trash garbage filth
pathetic worthless disgusting useless vile creep vermin jerk bastard bitch asshole fuck fucking shit ugly retard freak coward
idiotin trottel dummkopf arschloch abschaum erbärmlich wertlos ekelhaft versager depp hure drecksau
idiote imbécile crétin abruti connard salope minable ordure dégoûtant débile raclure bouffon
idiota imbécil estúpido estúpida basura escoria patético asqueroso inútil perdedor payaso cabrón gilipollas
""".split()
SECOND_PERSON = "you your yours yourself u ya du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti eres usted vosotros".split()
#: Characters that stand for letters in disguised words, and those letters.
LOOKALIKES = ("013457@$!", "oieastasi")
#: Words that mix letters with such characters. A match can only begin where the word
#: does, and no run is tried again, so the time grows with the length of a word.
DISGUISED = r"(?<![\p{L}0-9@$!])(?:\p{L}++[0-9@$!]|[0-9@$!]++\p{L})[\p{L}0-9@$!]*\p{L}"
FEATURES = ["insults", "insult_count", "aimed", "second_person", "capitals", "marks", "disguised", "revealed", "length"]
NOT_LETTERS = r"[^\p{L}]+"

#: A word joins the lexicon if it follows this many different words in toxic texts,
#: and does so this many times as often as in clean ones.
LEAST_CONTEXTS, LEAST_RATIO = 5, 25.0


def learn_lexicon(labelled: DataFrame, most: int = 500) -> list[str]:
    """Words that mark toxic texts among rows with ``text`` and ``toxic``.

    A word counts once for each word it follows, so copies of one toxic text don't
    put all its words in. At most ``most`` words are returned, the clearest first.
    """
    words = F.split(F.lower("text"), NOT_LETTERS)
    pairs = labelled.where("toxic is not null and text <> ''").select(
        "toxic", F.explode(F.arrays_zip(words.alias("after"), F.slice(words, 2, F.size(words)).alias("word"))).alias("p")
    )
    contexts = pairs.select("toxic", "p.after", "p.word").where("length(word) > 2").distinct()
    by_word = contexts.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    total = by_word.agg(F.sum("bad"), F.sum("good")).first()
    if not total[0] or not total[1]:
        return []
    ratio = (F.col("bad") + 1) / (F.col("good") + 1) * (total[1] / total[0])
    found = by_word.where((F.col("bad") >= LEAST_CONTEXTS) & (ratio >= LEAST_RATIO))
    return [r.word for r in found.orderBy(ratio.desc(), "word").limit(most).collect()]


def with_features(docs: DataFrame, lexicon: list[str], text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` packed as ``document``, and the features of their texts.

    Rates are per word or per character; null counts as an empty text.
    """
    lexicon = sorted({*INSULTS, *lexicon})
    insulting = lambda w: w.isin(lexicon)
    near = F.array(*map(F.lit, SECOND_PERSON))
    around = lambda i: F.slice("words", F.greatest(i - 2, F.lit(1)), F.lit(7))
    share = lambda others: F.char_length(F.regexp_replace("text", others, "")) / (F.char_length("text") + 1)
    counted = (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
        .withColumn("text", F.coalesce(F.col(f"document.`{text_col}`"), F.lit("")))
        .withColumn("words", F.split(F.lower("text"), NOT_LETTERS))
        .select(
            "document",
            F.size("words").alias("n"),
            F.size(F.filter("words", insulting)).alias("n_insults"),
            F.size(F.filter("words", lambda w, i: insulting(w) & F.arrays_overlap(around(i), near))).alias("n_aimed"),
            F.size(F.filter("words", lambda w: w.isin(SECOND_PERSON))).alias("n_second"),
            share(r"[^\p{Lu}]+").alias("capitals"),
            share(r"[\p{L}\p{N}\s]+").alias("marks"),
            F.regexp_extract_all("text", F.lit(DISGUISED), 0).alias("disguises"),
        )
    )
    plain = F.filter("disguises", lambda w: insulting(F.translate(F.lower(w), *LOOKALIKES)))
    columns = {
        "insults": F.col("n_insults") / F.col("n"),
        "insult_count": F.log1p("n_insults"),
        "aimed": F.col("n_aimed") / F.col("n"),
        "second_person": F.col("n_second") / F.col("n"),
        "capitals": F.col("capitals"),
        "marks": F.col("marks"),
        "disguised": F.size("disguises") / F.col("n"),
        "revealed": F.size(plain) / F.col("n"),
        "length": F.log1p("n"),
    }
    return counted.select("document", *[columns[name].cast("double").alias(name) for name in FEATURES])


@dataclass
class ToxicityModel:
    """Trees and calibration, or a constant where the labels held one class only."""

    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0

    def score(self, featured: DataFrame) -> DataFrame:
        """``featured`` with ``score``, the probability of a toxic text, for its features."""
        if self.trees is None:
            return featured.withColumn("score", F.lit(self.constant))
        ranked = _ranked(self.trees, featured)
        scored = self.calibration.transform(ranked)
        return scored.select(*featured.columns, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))


def _ranked(trees: GBTClassificationModel, featured: DataFrame) -> DataFrame:
    packed = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured)
    return trees.transform(packed).withColumn("rank", vector_to_array("probability")[1])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 20_000, seed: int = 11
) -> tuple[list[str], ToxicityModel]:
    """Learn a lexicon and a model from documents and their labels (``toxic`` 0 or 1).

    About ``max_rows`` labelled documents are used, chosen by a hash of their id:
    all for the lexicon, three quarters for the trees, the rest for the
    calibration. Rows without a label are left out. If one class is missing, the
    model is a constant, the share of toxic labels (0 without labels).
    """
    spark = docs.sparkSession
    labels = labels.where("toxic is not null").select(F.col(f"`{id_col}`").alias("id"), "toxic")
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 20)) / (1 << 20)
    chosen = draw < max_rows / max(1, labels.count())
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where(chosen)
    path = scratch_path(spark, "toxicity")
    texts.join(labels.where(chosen), "id").write.parquet(f"{path}/texts")
    sample = spark.read.parquet(f"{path}/texts")
    lexicon = learn_lexicon(sample)
    with_features(sample, lexicon).select(
        F.col("document.toxic").cast("double").alias("label"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "document.id"), F.lit(4)).alias("fold"),
        *FEATURES,
    ).write.parquet(f"{path}/features")
    featured = spark.read.parquet(f"{path}/features").coalesce(6)
    parts = [featured.where("fold > 0"), featured.where("fold = 0")]
    if any(part.agg(F.count_distinct("label")).first()[0] < 2 for part in parts):
        return lexicon, ToxicityModel(None, None, featured.agg(F.avg("label")).first()[0] or 0.0)
    packed = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(parts[0])
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.2, seed=seed).fit(packed)
    calibration = IsotonicRegression(featuresCol="rank", labelCol="label", predictionCol="calibrated")
    return lexicon, ToxicityModel(trees, calibration.fit(_ranked(trees, parts[1])))
