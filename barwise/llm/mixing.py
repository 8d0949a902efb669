"""Mix overlapping sources to target weights with a minimum-cost flow.

Documents are first reduced to one row per membership pattern, the set of sources
that list them. A small flow network then routes words from patterns to source
quotas; reading a pattern's words again costs more each time, so repetition is
used only where a quota needs it. At last seeded documents are chosen until each
pattern gives what its flow says.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable, Sequence
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.text import word_count
from barwise.session import scratch_path

#: Documents per bucket when a pattern gives only part of its documents.
BUCKET_DOCS = 2000
#: Membership patterns that the driver plans for and sends to every task.
MOST_PATTERNS = 100_000


def weighted_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split ``share`` times all words by weight, none above ``most`` times its own size.

    What a source cannot take is shared out again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    left, still = share * sum(sizes), set(range(len(sizes)))
    while still:
        unit = left / sum(weights[i] for i in still)
        full = {i for i in still if weights[i] * unit > most * sizes[i]}
        for i in full or still:
            targets[i] = float(most * sizes[i] if full else weights[i] * unit)
        if not full:
            break
        left -= sum(targets[i] for i in full)
        still -= full
    return targets


def route_words(
    patterns: dict[Hashable, tuple[Sequence[Hashable], int]],
    quotas: dict[Hashable, int],
    max_repeats: int,
) -> dict[tuple[Hashable, Hashable], int]:
    """Words that each pattern gives each of its sources, at the least repetition.

    ``patterns`` maps a name to (sources, words). The n-th reading of a word costs
    n - 1. Quotas are met as far as the patterns' words, read ``max_repeats``
    times, allow. Shortest augmenting paths; every arc is [to, room, cost, back].
    """
    graph: dict[Hashable, list[list]] = {"from": [], "to": []}

    def arc(a, b, room: int, cost: int) -> None:
        there, back = [b, room, cost, None], [a, 0, -cost, None]
        there[3], back[3] = back, there
        graph.setdefault(a, []).append(there)
        graph.setdefault(b, []).append(back)

    for source, quota in quotas.items():
        arc(("source", source), "to", quota, 0)
    for name, (sources, words) in patterns.items():
        for repeat in range(max_repeats):
            arc("from", ("pattern", name), words, repeat)
        for source in sources:
            if source in quotas:
                arc(("pattern", name), ("source", source), max_repeats * words, 0)
    while True:
        cost, via, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            node = queue.popleft()
            for a in graph[node]:
                if a[1] > 0 and cost[node] + a[2] < cost.get(a[0], inf):
                    cost[a[0]], via[a[0]] = cost[node] + a[2], a
                    queue.append(a[0])
        if "to" not in via:
            break
        path, node = [], "to"
        while node != "from":
            path.append(via[node])
            node = via[node][3][0]
        flow = min(a[1] for a in path)
        for a in path:
            a[1] -= flow
            a[3][1] += flow
    return {
        (name, source): back[1]
        for name, (sources, _) in patterns.items()
        for there in graph[("pattern", name)]
        if there[0] != "from"
        for source, back in [(there[0][1], there[3])]
        if back[1]
    }


def mix(
    docs: DataFrame,
    quotas: dict[str | None, int],
    sources: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_repeats: int = 2,
    seed: int = 29,
) -> DataFrame:
    """Per input row its id, ``size`` in words, ``sources`` and how often it is read.

    ``sources`` is an array column, the sources that list a document; a null entry
    is a source of its own, and sources without a quota get nothing. ``repeats``
    runs from 0 to ``max_repeats``. A source gets its quota but for less than one
    document of each pattern. Texts without words are read once; they add nothing
    to any quota. One small row per membership pattern goes to the driver; more than
    ``MOST_PATTERNS`` of them are an error. The same rows and seed give the same choice.
    """
    spark = docs.sparkSession
    text = F.col(f"`{text_col}`")
    path = scratch_path(spark, "mix-sizes")
    docs.select(
        F.col(f"`{id_col}`").alias("doc_id"),
        F.array_sort(F.array_distinct(sources)).alias("sources"),
        word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), text).alias("draw"),
    ).write.parquet(path)
    sized = spark.read.parquet(path)

    totals = sized.groupBy("sources").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"))
    found = totals.limit(MOST_PATTERNS + 1).collect()
    if len(found) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} membership patterns; merge small sources first")
    patterns = {tuple(r.sources or ()): (tuple(r.sources or ()), r.words) for r in found}
    given: dict[tuple, int] = dict.fromkeys(patterns, 0)
    for (name, _), words in route_words(patterns, quotas, max_repeats).items():
        given[name] += words
    plan = spark.createDataFrame(
        [
            (r.sources, given[key] // max(1, r.words), given[key] % max(1, r.words), max(1, r.docs // BUCKET_DOCS))
            for r in found
            for key in [tuple(r.sources or ())]
        ],
        "sources array<string>, whole long, part long, buckets long",
    ).select(F.struct("sources").alias("pattern"), "whole", "part", "buckets")

    dealt = (
        sized.withColumn("pattern", F.struct("sources"))
        .join(F.broadcast(plan), "pattern")
        .withColumn("bucket", F.pmod("draw", "buckets"))
    )
    earlier = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        dealt.groupBy("pattern", "bucket", "part")
        .agg(F.sum("size").alias("words"))
        .withColumn("room", F.col("part") - F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .select("pattern", "bucket", "room", "words")
    )
    placed = dealt.join(cuts, ["pattern", "bucket"])
    split = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    row = ["doc_id", "size", "sources", "draw", "whole", "room"]
    even = placed.where(~split).select(*row, (F.col("room") > 0).cast("int").alias("extra"))
    cut = placed.where(split).select("pattern", *row)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in even.schema)
    chosen = cut.groupBy("pattern").applyInPandas(_fill, schema)
    repeats = F.when(F.col("size") == 0, 1).otherwise(F.col("whole") + F.col("extra"))
    return even.unionByName(chosen).select("doc_id", "size", "sources", "draw", repeats.cast("int").alias("repeats"))


def _fill(bucket: pd.DataFrame) -> pd.DataFrame:
    """Take the bucket's documents in drawn order, each that still fits the room."""
    bucket = bucket.sort_values(["draw", "doc_id"], ignore_index=True)
    room, extra = int(bucket["room"].iloc[0]), []
    for size in bucket["size"]:
        extra.append(int(size <= room))
        room -= size * extra[-1]
    return bucket.drop(columns="pattern").assign(extra=extra)


def mixed_documents(docs: DataFrame, quotas: dict[str | None, int], sources: Column, seed: int = 29, **options) -> DataFrame:
    """The rows of ``docs`` as the mix reads them: left out, once or repeated."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    draw = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    chosen = (
        mix(docs, quotas, sources, seed=seed, **options)
        .groupBy(F.struct("doc_id", "draw").alias("row"))
        .agg(F.max("repeats").alias("repeats"))
        .where(F.col("repeats") > 0)
    )
    return (
        docs.select(F.struct(F.col(f"`{id_col}`").alias("doc_id"), draw.alias("draw")).alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
        .join(chosen, "row")
        .select("document", F.explode(F.sequence(F.lit(1), "repeats")))
        .select("document.*")
    )
