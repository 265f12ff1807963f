"""Stages from raw documents to training batches, on rows made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "river stone window garden letter market winter bridge candle forest silver engine harbor meadow ticket".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good texts of many words and bad ones of few, near copies, a leaked question, nulls, empty and repeated rows."""
    rng = random.Random(4)
    good = [" ".join(rng.choices(WORDS, k=120)) + "." for _ in range(60)]
    bad = [" ".join(rng.choices(["buy", "now!!!", "$$$", "click", "here"], k=120)) for _ in range(60)]
    question = "How many silver candles does the old harbor master carry over the narrow bridge every winter morning?"
    extra = [good[0], good[1] + " end", f"{good[2]} {question} {good[3]}", None, ""]
    root = str(tmp_path_factory.mktemp("pipeline"))
    rows = list(enumerate(good + bad + extra))
    # A column named like one that a stage uses by itself.
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string").withColumn("_score", F.lit("mine"))
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: sorted(r["doc_id"] for r in df.select("doc_id").collect())
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        kept[name] = ids(docs)
        assert docs.columns == ["doc_id", "text", "_score"]
        assert docs.where("_score <> 'mine'").isEmpty()
    assert set(range(60)) <= set(kept["quality"]) and not set(range(60, 120)) & set(kept["quality"])
    copies = kept["near_duplicates"]
    assert copies.count(5) == 1 and len({0, 120} & set(copies)) == 1 and len({1, 121} & set(copies)) == 1
    assert 122 in copies and set(copies) - set(kept["benchmark_leaks"]) == {122}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert set(ids(packed)) == set(kept["benchmark_leaks"])


def test_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, folder).isEmpty()
