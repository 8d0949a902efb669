"""Line, exact and near-duplicate detection against brute force on rows made up here."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from barwise.llm import ngram_join
from barwise.llm.components import connected_components
from barwise.llm.exact_dedup import exact_groups
from barwise.llm.line_dedup import LineRuns, drop_repeated_lines
from barwise.llm.ngram_join import similar_groups
from barwise.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, docs string, component string"
LINE = "a line that is long enough to count"


def table(spark, texts):
    """Texts with ids from 0 and two more columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


def test_lines_stay_in_the_largest_id_only(spark):
    texts = [f"{LINE}\nown 0", f"own 1\n {LINE.upper()}\t\nown", None, "", f"{LINE}\n{LINE}\nshort", "short", "short", "short\n"]
    rows = {r.doc_id: r for r in drop_repeated_lines(table(spark, texts), batches=3).collect()}
    assert [rows[i].text for i in range(8)] == ["own 0", "own 1\nown", "", "", texts[4], "short", "short", "short\n"]
    assert [(rows[i].n_lines, rows[i].n_dropped) for i in (0, 1, 2, 3, 4, 7)] == [(2, 1), (3, 1), (1, 0), (1, 0), (3, 0), (2, 0)]
    assert rows[0].docs == "x"


def test_line_runs_agree_with_one_count_at_any_compaction(spark, tmp_path):
    draw = random.Random(1)
    entries = [(doc, f"{draw.randrange(12)}") for doc in range(40, 0, -1) for _ in range(2)]
    entries = sorted(set(entries), reverse=True)
    runs = LineRuns(spark, str(tmp_path), min_docs=3, fan_in=2)
    for start in range(0, len(entries), 10):
        runs.add(spark.createDataFrame(entries[start : start + 10], "doc_id long, key string"))
    holders = defaultdict(list)
    for doc, key in entries:
        holders[key].append(doc)
    assert {tuple(r) for r in runs.settled().collect()} == {(k, max(v)) for k, v in holders.items() if len(v) >= 3}


def test_exact_groups(spark):
    texts = ["a  b", "a\tb", "a b ", None, "", "A b", "a\n\nb"]
    rows = {r.doc_id: r for r in exact_groups(table(spark, texts), salts=3).collect()}
    assert [rows[i].keep_id for i in range(7)] == [0, 0, 2, 3, 3, 5, 0]
    assert [rows[i].group_size for i in range(7)] == [3, 3, 1, 2, 2, 1, 3]
    assert [i for i in range(7) if rows[i].kept] == [0, 2, 3, 5]
    assert rows[1].text_sha256 == hashlib.sha256(b"a b").hexdigest()


@pytest.mark.parametrize("settings", [{}, {"FILTER_BITS": 1 << 12, "BLOCK_SETS": 4}], ids=["small", "rare and blocks"])
def test_similar_groups_match_brute_force(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(ngram_join, name, value)
    draw = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    passage = draw.choices(words, k=50)
    texts: list[str | None] = [None, "", " \t", "One two", "one  TWO", "one two three"]
    for _ in range(12):
        base = passage + draw.choices(words, k=draw.choice([5, 60]))
        for _ in range(4):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    assert_brute_force_groups(spark, texts)


@pytest.mark.parametrize("filter_bits", [1 << 12, 1 << 26], ids=["full filter", "roomy filter"])
def test_one_large_group_of_near_copies_matches_brute_force(spark, monkeypatch, filter_bits):
    """Copies of two lengths with some edits each, among texts that share only a passage with them."""
    monkeypatch.setattr(ngram_join, "FILTER_BITS", filter_bits)
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(ngram_join, "SLICE_TEXTS", 50)
    monkeypatch.setattr(ngram_join, "SENT_SHINGLES", 5000)
    draw = random.Random(12)
    words = [f"w{i}" for i in range(2000)]
    passage = draw.choices(words, k=80)
    texts = [" ".join(passage + draw.choices(words, k=80)) for _ in range(60)]
    for _ in range(250):
        copy = passage + ["end"] * draw.choice([0, 1, 2]) + passage[: draw.choice([0, 20])]
        for _ in range(draw.randrange(5)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append(" ".join(copy))
    assert_brute_force_groups(spark, texts)


def test_shingles_are_counted_before_they_are_sent():
    draw = random.Random(2)
    everywhere, ranges = 1 << 40, 64
    sets = [np.unique(np.array([everywhere, *(draw.randrange(1 << 64) for _ in range(3))], np.uint64)) for _ in range(9)]
    sent = ngram_join.count_by_range(sets, ranges).to_pydict()
    assert len(sent["range"]) == len({int(x) >> 58 for s in sets for x in s})
    assert sum(map(len, sent["shingles"])) == 4 * (9 * 3 + 1)
    again = np.frombuffer(b"".join(sent["again"]), np.uint32)
    assert again.tolist() == [(everywhere * ranges >> 32) % (1 << 32), 8]


def test_counting_shingles_takes_little_memory():
    """Two tasks of an executor count at once, beside the memory that Spark itself takes."""
    shingles = np.random.default_rng(3).integers(0, 1 << 63, ngram_join.SENT_SHINGLES, np.uint64)
    tracemalloc.start()
    sent = ngram_join.count_by_range([shingles], 64)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sent) == 32 and most < 100e6


def test_packed_steps_are_read_back():
    numbers = np.array([0, 0, 5, 70_000, 1 << 26, (1 << 32) - 1], np.uint32)
    assert ngram_join.unpack_steps(ngram_join.pack_steps(numbers)).tolist() == numbers.tolist()
    assert not len(ngram_join.unpack_steps(ngram_join.pack_steps(numbers[:0])))


def test_only_one_of_equal_texts_sends_its_set(spark):
    texts = spark.range(200).selectExpr("id AS doc_id", "concat('made up text number ', id % 2) AS text").repartition(4)
    nodes = [ngram_join.set_name(s) for s in shingle_sets([f"made up text number {i}" for i in (0, 1)], 4)]
    wanted = spark.createDataFrame([*zip(nodes, (0, 1))], "node long, doc_id long").selectExpr("node", "xxhash64(doc_id) AS copy")
    sent = ngram_join._sets_of(wanted, texts, 4).collect()
    assert {r.node for r in sent} == set(nodes) and len(sent) < 8


@pytest.mark.parametrize("spread", [1, 2], ids=["met again", "common"])
def test_unrelated_texts_of_common_words_share_no_index_entry(spread):
    """Even a full filter, which takes every shingle for shared, must not bring unrelated texts together."""
    draw = random.Random(4)
    words = [f"w{i}" for i in range(16)]
    base = [" ".join(draw.choices(words, k=250)) for _ in range(200)]
    sets = shingle_sets(base + [base[0] + " with an end of its own"], 4)
    entries = [set(ngram_join.index_keys(s, np.full(len(s), spread), Fraction(85, 100)).tolist()) for s in sets]
    shared = [(a, b) for a, b in combinations(range(200), 2) if len(np.intersect1d(sets[a], sets[b]))]
    assert len(shared) > 10_000
    assert not [(a, b) for a, b in shared if entries[a] & entries[b]]
    assert entries[0] & entries[200]


@pytest.mark.parametrize("least", [Fraction(67, 100), Fraction(8, 10), Fraction(85, 100)], ids=str)
def test_similar_sets_share_an_index_entry(least):
    """Sets of all sizes that differ as much as they may, with any shingles taken for common."""
    draw = np.random.default_rng(5)
    for union in [*range(4, 60), *range(60, 400, 7)] * 5:
        different = int((1 - least) * union)
        split = draw.integers(0, different + 1)
        shingles = np.unique(draw.integers(0, 1 << 63, union).astype(np.uint64))
        spread = draw.integers(1, 3, union)
        order = draw.permutation(union)
        spread[order[:different]] = draw.integers(0, 3, different)
        one, other = (np.sort(np.setdiff1d(np.arange(union), lacks)) for lacks in (order[:split], order[split:different]))
        entries = [ngram_join.index_keys(shingles[side], spread[side], least) for side in (one, other)]
        assert not different or len(np.intersect1d(*entries))


def test_too_low_a_similarity_is_refused(spark):
    with pytest.raises(ValueError, match="2/3"):
        similar_groups(table(spark, ["a b c"]), similarity="0.6")


def assert_brute_force_groups(spark, texts):
    """Links of 85 % of four-word shingles, found by comparing all pairs."""
    sets = []
    for text in texts:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))} if tokens else set())
    parent = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and parent[a] != parent[b]:
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    found = similar_groups(table(spark, texts), width=4, similarity="0.85").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), parent[i]) for i, s in enumerate(sets)}


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(60), 60)
    edges = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {*((i, 0) for i in range(60)), (100, 100), (101, 100)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_lines(empty).count() == exact_groups(empty).count() == similar_groups(empty).count() == 0
