"""Each stage's decision reaches its own row, with ids missing or repeated; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripscope.llm import quality

RNG = random.Random(8)
LONG = [" ".join(RNG.choice("abcdefgh") * RNG.randint(1, 4) for _ in range(300)) for _ in range(3)]
ITEM = "which of these seven rivers is the longest one in the north"


def run(spark, stage, rows, folder=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in left.collect()), key=str)


@pytest.mark.parametrize("doc_id", [None, 4])
def test_a_rejected_text_takes_no_other_along(spark, tmp_path, monkeypatch, doc_id):
    def reject_junk(docs, labels, training):
        return docs.select("doc_id", F.when(F.col("text") == "junk", 0).otherwise(1).alias("predicted"))

    monkeypatch.setattr(quality, "document_quality", reject_junk)
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(doc_id, "junk", "en"), (doc_id, "fine", "en"), (doc_id, None, "en"), (7, "good", "en"), (8, "junk", "en")]
    assert run(spark, corpus_pipeline.keep_good, rows, str(tmp_path)) == sorted(
        [(doc_id, "fine"), (doc_id, None), (7, "good")], key=str)


def test_copies_without_an_id_go(spark):
    rows = [(None, "A b", "en"), (None, "a b", "en"), (None, "x", "en"), (3, "X", "en"), (3, "y", "en"), (None, "x", "en")]
    left = run(spark, corpus_pipeline.drop_copies, rows)
    assert sorted(t.lower() for _, t in left) == ["a b", "x", "y"]
    assert (3, "X") in left


def test_near_copies_without_an_id_go(spark):
    rows = [(None, LONG[0], "en"), (None, LONG[0] + " ", "en"), (None, LONG[1], "en"), (5, LONG[1] + " ", "en"), (5, LONG[2], "en")]
    left = run(spark, corpus_pipeline.drop_near_copies, rows)
    assert sorted(t.strip() for _, t in left) == sorted(LONG)


def test_leaks_without_an_id_go(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {ITEM} then", "en"), (None, LONG[0], "en"), (6, ITEM, "en"), (6, LONG[1], "en")]
    assert run(spark, corpus_pipeline.drop_benchmark_leaks, rows, str(tmp_path)) == sorted([(None, LONG[0]), (6, LONG[1])], key=str)
