"""Every stage on small invented rows, odd ones among them, and on an empty table."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, n=80):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 400, n))


def test_stages_drop_what_they_should_and_nothing_else(spark, scratch):
    clean = [sentence(i) for i in range(60)]
    bad = [" ".join(f"{w.upper()}!!" for w in sentence(i).split()) for i in range(100, 130)]
    texts = clean + bad + [clean[0], f"{sentence(200)} {sentence(999, 12)} {sentence(201)}", None, ""]
    docs = spark.createDataFrame([(i, t, None, "ab"[i % 2] if i % 5 else None, None) for i, t in enumerate(texts)], COLUMNS)
    labels = [(i, int(i < 60), 0) for i in range(90)]
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, sentence(999, 12)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in rows}
    assert set(range(60)) <= kept
    assert not kept & set(range(60, 92))
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))

    nothing = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        nothing = stage(spark, nothing, scratch)
        assert nothing.count() == 0
        assert nothing.columns[:5] == docs.columns


def test_documents_more_likely_bad_than_good_go(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(i, f"{i / 10}") for i in range(11)], "doc_id long, text string")
    spark.createDataFrame([(0, 0), (10, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    scored = lambda docs, model: docs.withColumn("quality_score", F.col("text").cast("double"))
    monkeypatch.setattr(corpus_pipeline.quality, "score_quality", scored)
    assert {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, scratch).collect()} == set(range(5, 11))
