"""Sharding, mixing, token counts and decontamination on rows made up here."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from barwise.llm.decontamination import ItemSearch, best_match, find_benchmark_items, without_benchmark_items
from barwise.llm.mixing import mix, mixed_documents, route_words, weighted_targets
from barwise.llm.sharding import shuffle_into_shards
from barwise.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from barwise.llm.token_counts import count_section_tokens, tokens_per_section

SCHEMA = "doc_id long, text string, source string, shard string, bucket int"


def docs(spark, texts, sources=("a",)):
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "old", 1) for i, t in enumerate(texts)], SCHEMA)


def test_shards_are_gapless_repeatable_and_grow_only_into_the_new_one(spark):
    table = docs(spark, [None, "", *("word " * (i % 9) for i in range(400))])
    first = shuffle_into_shards(table, shards=4, bucket_bytes=300).collect()
    assert sorted(first) == sorted(shuffle_into_shards(table, shards=4, bucket_bytes=300).collect())
    assert sorted(r.doc_id for r in first) == list(range(402))
    for shard in range(4):
        assert sorted(r.slot for r in first if r.shard == shard) == list(range(sum(r.shard == shard for r in first)))
    grown = {r.doc_id: r.shard for r in shuffle_into_shards(table, shards=5).collect()}
    assert all(r.grown_shard == grown[r.doc_id] and r.grown_shard in (r.shard, 4) for r in first)
    ordered = [r.doc_id for r in sorted(first, key=lambda r: (r.shard, r.slot)) if r.shard == 0]
    assert ordered != sorted(ordered)


def test_tasks_do_not_follow_the_buckets(spark):
    table = docs(spark, ["word " * (i % 9) for i in range(400)])
    plan = shuffle_into_shards(table, shards=4, bucket_bytes=50)._jdf.queryExecution().executedPlan().toString()
    tasks = {int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)}
    assert tasks == {int(spark.conf.get("spark.sql.shuffle.partitions"))}


def test_shards_hold_each_row_once_whatever_it_is(spark):
    """Repeated rows, rows without an id and one long text."""
    rows = [(1, "a")] * 5 + [(None, None)] * 3 + [(None, "b"), (2, "long " * 100_000), (3, "")]
    placed = shuffle_into_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=3).collect()
    assert sorted(((r.doc_id, r.text) for r in placed), key=repr) == sorted(rows, key=repr)
    assert len({(r.shard, r.slot) for r in placed}) == len(rows)
    assert len({r.shard for r in placed if r.doc_id == 1}) == 1
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shuffle_into_shards(empty).collect() == []


def test_targets_and_flow():
    assert weighted_targets([100, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert weighted_targets([], [], 1.5, 2) == []
    given = route_words({"both": (("x", "y"), 100), "only": (("x",), 100)}, {"x": 100, "y": 100}, 2)
    assert given == {("both", "y"): 100, ("only", "x"): 100}  # nothing is read twice
    given = route_words({"both": (("x", "y"), 100), "only": (("x",), 10)}, {"x": 60, "y": 120}, 2)
    assert sum(n for (_, source), n in given.items() if source == "x") == 60 and given["both", "y"] == 120
    assert max(0, given["only", "x"] - 10) + given["both", "x"] + 120 - 100 == 70  # words read twice


def test_mix_reaches_quotas_with_whole_documents(spark):
    draw = random.Random(2)
    table = docs(spark, [None, "", *("w " * draw.randrange(1, 40) for _ in range(300))], ("a", "b", None))
    sizes = {r.source: r.n for r in mix(table, {}, F.array("source")).groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("n")).collect()}
    quotas = {"a": sizes["a"] // 2, "b": sizes["b"] * 3 // 2, None: 2 * sizes[None]}
    mixed = mix(table, quotas, F.array("source")).collect()
    assert len(mixed) == 302
    for source, quota in quotas.items():
        taken = sum(r.size * r.repeats for r in mixed if r.sources[0] == source)
        assert quota - 40 < taken <= quota
    repeated = mixed_documents(table, quotas, F.array("source"))
    assert repeated.count() == sum(r.repeats for r in mixed) and repeated.columns == table.columns


def test_section_tokens_add_up_to_the_document(spark):
    texts = [None, "", "one line", "two\nlines é\n", "\n\n  x", "a\r\n\n\n b ñandú " * 5]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    whole = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    for rule in ("start", "end", "most"):
        rows = count_section_tokens(docs(spark, texts), path, rule).collect()
        for i, text in enumerate(texts):
            mine = [r for r in rows if r.doc_id == i]
            assert sum(r.n_tokens for r in mine) == len(whole.encode_ordinary(text or ""))
            assert [r.n_bytes for r in sorted(mine, key=lambda r: r.section)] == [
                len(line.encode()) for line in (text or "").splitlines(keepends=True) or [""]
            ] or "\r" in (text or "")


def test_rules_for_tokens_across_a_boundary():
    starts, ends, cuts = np.array([0, 2, 6]), np.array([2, 6, 9]), np.array([3, 9])
    assert [tokens_per_section(starts, ends, cuts, rule).tolist() for rule in ("start", "end", "most")] == [[2, 1], [1, 2], [1, 2]]


def distance_to_any_part(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    draw = random.Random(5)
    for _ in range(200):
        item, text = ("".join(draw.choices("abc", k=n)) for n in (draw.randrange(1, 12), draw.randrange(20)))
        assert best_match(item, text)[0] == distance_to_any_part(item, text)


def test_items_are_found_within_their_budget_only(spark):
    draw = random.Random(8)
    item = "".join(draw.choices("abcdefgh ijkl", k=100)).strip() + "."
    texts = [None, "", "clean text", f"before {item.upper()} after", "x" + item.replace(" ", "\n  "), item[:40] + "#" + item[41:]]
    far = list(item)
    for i in range(5, 96, 10):
        far[i] = "#"
    texts.append("".join(far))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    found = find_benchmark_items(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(3, 7, 0), (4, 7, 0), (5, 7, 1)]
    assert sorted(r.doc_id for r in without_benchmark_items(docs(spark, texts), benchmark).collect()) == [0, 1, 2, 6]
    assert ItemSearch([]).find("anything") == {}


def test_items_of_repeated_pieces_match_brute_force():
    draw = random.Random(11)
    search = ItemSearch(["abcdefabcdefuvwxyz"], chars_per_edit=9)
    assert search.find("--ab#defabcdefuvwxyz--") == {0: (1, 20)}
    for _ in range(1500):
        pieces = ["".join(draw.choices("abc", k=4)) for _ in range(2)]
        item = "".join(draw.choices(pieces, k=draw.randrange(3, 6)))
        text = list("".join(draw.choices(pieces, k=2)) + item + "".join(draw.choices(pieces, k=2)))
        for _ in range(draw.randrange(5)):
            text[draw.randrange(len(text))] = draw.choice(["", "#", "a", "bc"])
        text = "".join(text)
        least = distance_to_any_part(item, text)
        found = ItemSearch([item], chars_per_edit=6).find(text)
        assert {number: edits for number, (edits, _) in found.items()} == ({0: least} if least <= len(item) // 6 else {})


def test_short_items_are_whole_words_and_remove_nothing(spark):
    texts = ["eyes on 14", "Yes, 4.", "(yes)", "他说你好吗然后", "a yes4", "nothing", "which river is the longest?"]
    items = [(1, "yes"), (2, "4"), (3, "你好吗"), (4, "Which river is the longest?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_items(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (1, 2), (2, 1), (3, 3), (6, 4)]
    assert sorted(r.doc_id for r in without_benchmark_items(docs(spark, texts), benchmark).collect()) == [0, 1, 2, 3, 4, 5]
    strict = without_benchmark_items(docs(spark, texts), benchmark, least_chars=1)
    assert sorted(r.doc_id for r in strict.collect()) == [0, 4, 5]


def test_token_counts_of_long_white_space(spark):
    texts = [" " * 2_000_000, "\n" * 300_000 + "x", "a" + " " * 20_000 + "b", "a" + "\t" * 20_000 + " b", " " * 20_000 + "!"]
    counted = count_section_tokens(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    sums = {r.doc_id: r.n for r in counted.groupBy("doc_id").agg({"n_tokens": "sum"}).toDF("doc_id", "n").collect()}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    whole = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    assert [sums[i] for i in range(1, 5)] == [len(whole.encode_ordinary(t)) for t in texts[1:]]
    assert sums[0] > 0
