"""The whole pipeline on the smallest corpus, stage by stage."""

from __future__ import annotations

import os
import random
from pathlib import Path

import corpus_pipeline
from barwise.session import shared_root


def test_stages_keep_what_they_should(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        columns, before = docs.columns, docs.count()
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns[: len(columns)] == columns
        assert docs.count() <= before or name == "mixing"
    assert docs.count() > given / 2
    assert {"shard", "slot"} <= set(docs.columns)


def test_one_row_of_similar_texts_stays(spark):
    # Texts made up for this test; each has its own words.
    own = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"}
    rows = [
        (1, own["a"], "x"), (1, own["a"], "x"), (1, own["a"], "x"),  # repeated rows
        (None, own["b"], "x"), (None, own["b"], "x"), (None, own["b"] + " end", "x"),  # no ids at all
        (None, own["c"], "x"), (7, own["c"] + " end", "y"),  # an id goes before none
        (2, own["d"], "x"), (3, own["d"] + " end", "x"), (3, own["e"], "y"),  # a copy shares its id with another text
        (4, own["f"], "x"), (None, None, "x"), (None, "", "x"), (5, " ", "x"), (5, " ", "x"),  # no words
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    kept = [tuple(r) for r in kept.collect()]
    unnamed = [r for r in kept if r[0] is None and (r[1] or "").startswith("b")]
    assert len(unnamed) == 1
    expected = [rows[0], rows[7], rows[8], *rows[10:]]
    assert sorted((r for r in kept if r not in unnamed), key=str) == sorted(expected, key=str)


def test_texts_are_not_stored_again_to_find_similar_ones(spark, tmp_path):
    draw = random.Random(6)
    rows = [(i, " ".join(f"{draw.getrandbits(40):x}" for _ in range(1500))) for i in range(300)]
    spark.createDataFrame([*rows, (300, rows[0][1])], "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    scratch = Path(shared_root(spark).removeprefix("file://").removeprefix("file:"))
    before = set(scratch.rglob("*.parquet"))
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [*range(300)]
    stored = sum(p.stat().st_size for p in set(scratch.rglob("*.parquet")) - before if p.is_file())
    assert 0 < stored < sum(len(text) for _, text in rows) / 4
