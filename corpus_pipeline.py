"""Prepare a text corpus for training, from raw documents to shuffled shards.

Every stage is a function of (spark, docs, tables_dir); it works on all rows
that the stage before it kept and returns the columns of documents, to which
the last stage adds the shard and the slot. The result of each stage is written
to the shared checkpoint folder and read again, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plexus.llm import contamination, labelled, mixing, quality, sharding, simhash
from plexus.session import materialize

#: Documents scored below this go: the classifier finds them more likely bad than good.
KEEP_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that compress like the labelled bad ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality.fit(*labelled.labelled_sample(docs, labels, "quality", 4000))
    return quality.score_quality(docs, model).where(f"quality_score >= {KEEP_QUALITY}").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten words of a benchmark item in a row."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), window=10)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources until every source has its target share of the rows."""
    return mixing.mix_sources(docs).select(docs.columns)


def write_training_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle everything into eight shards."""
    return sharding.write_shards(docs, shards=8)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_target_weights),
    ("sharding", write_training_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
