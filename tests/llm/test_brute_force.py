"""Operators against plain versions that try or count everything, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from barwise.llm import mixing
from barwise.llm.exact_dedup import exact_groups
from barwise.llm.html_extraction import BlockLabeller
from barwise.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\v\f\r"


def _cost(patterns, given):
    """Cost of reading words again: the n-th reading of a word costs n - 1."""
    total = 0
    for name, (_, words) in patterns.items():
        read = sum(n for (pattern, _), n in given.items() if pattern == name)
        total += sum(max(0, read - again * words) for again in range(1, 4))
    return total


@pytest.mark.parametrize("seed", range(12))
def test_flow_matches_all_splits(seed):
    draw = random.Random(seed)
    patterns = {name: (sources, draw.randrange(1, 4)) for name, sources in {"p": ("x", "y"), "q": ("y",), "r": ("x", "z")}.items()}
    quotas = {source: draw.randrange(5) for source in "xy"}  # z has no quota
    arcs = [(name, source) for name, (sources, _) in patterns.items() for source in sources if source in quotas]
    best = (0, 0)
    for amounts in product(range(5), repeat=len(arcs)):
        given = dict(zip(arcs, amounts))
        per_source, per_pattern = Counter(), Counter()
        for (name, source), words in given.items():
            per_source[source] += words
            per_pattern[name] += words
        fits = all(per_source[s] <= quota for s, quota in quotas.items())
        if fits and all(per_pattern[name] <= 2 * words for name, (_, words) in patterns.items()):
            best = min(best, (-sum(amounts), _cost(patterns, given)))
    found = mixing.route_words(patterns, quotas, 2)
    assert (-sum(found.values()), _cost(patterns, found)) == best


def test_more_patterns_than_the_plan_may_hold_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_PATTERNS", 2)
    table = spark.createDataFrame([(i, "w", f"s{i}") for i in range(3)], "doc_id long, text string, source string")
    with pytest.raises(ValueError, match="patterns"):
        mixing.mix(table, {}, mixing.F.array("source"))
    assert mixing.mix(table.where("doc_id < 2"), {}, mixing.F.array("source")).count() == 2


def test_decoding_matches_all_labellings():
    draw = np.random.default_rng(3)
    for length in (1, 2, 7):
        labeller = BlockLabeller(draw.normal(size=(5, 2)), draw.normal(size=(2, 2)))
        features = draw.normal(size=(length, 5))
        scores = features @ labeller.weights

        def score(labels):
            steps = sum(labeller.steps[a, b] for a, b in zip(labels, labels[1:]))
            return steps + sum(scores[i, label] for i, label in enumerate(labels))

        assert tuple(labeller.decode(features)) == max(product((0, 1), repeat=length), key=score)


def test_exact_groups_match_a_plain_grouping(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices("aA \t\n ", k=draw.randrange(4))) for _ in range(300)] + [None, "b " * 400_000]
    ids = [draw.randrange(10_000) for _ in texts]
    ids = [i * 400 + n for n, i in enumerate(ids)]
    groups = defaultdict(list)
    for i, text in zip(ids, texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    found = exact_groups(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == {
        (i, min(group), len(group), i == min(group), hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items()
        for i in group
    }
    assert len(found) == len(texts)


def test_repeated_lines_match_a_plain_count(spark):
    draw = random.Random(6)
    lines = ["", "short", *(f"{'Long enough to count':s} {i}" for i in range(6)), "exactly nineteen ch", "exactly twenty chars"]
    pads = ["", " ", "\t", "\r", " "]
    texts = ["\n".join(draw.choice(pads) + draw.choice((str, str.upper))(draw.choice(lines)) for _ in range(draw.randrange(6))) for _ in range(40)]
    low = {ord(c): ord(c.lower()) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            holders[line.strip(SPACE).translate(low)].add(i)
    expected = {}
    for i, text in enumerate(texts):
        given = text.split("\n")
        found = [(line, line.strip(SPACE).translate(low)) for line in given]
        stay = [line for line, key in found if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == i]
        expected[i] = ("\n".join(stay), len(given), len(given) - len(stay))
    rows = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == expected
