"""The corpus operators applied to a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm import (
    contamination, divergence, fill_middle, fingerprints, labelled, mixing, quality, quality_rules, repeats, secrets, sharding, simhash, warc,
)
from plexus.llm import toxicity as toxic_terms

#: Labelled documents that a classifier is fitted on, at most.
FIT_ROWS = 4000


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _scored(docs: DataFrame, held_out: Column, score: str) -> DataFrame:
    return docs.select(
        "doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= 0.5).cast("int").alias("predicted")
    )


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from a lexicon learned on the documents that are not held out."""
    docs, labels = (_read(spark, tables_dir, t) for t in ("documents", "labels"))
    model = toxic_terms.fit(*labelled.labelled_sample(docs, labels.where(_fold(5) != 0), "toxic", FIT_ROWS))
    return _scored(toxic_terms.score_toxicity(docs.select("doc_id", "text"), model), _fold(5) == 0, "toxicity")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from dictionaries trained on the documents that are not held out."""
    docs, labels = (_read(spark, tables_dir, t) for t in ("documents", "labels"))
    model = quality.fit(*labelled.labelled_sample(docs, labels.where(_fold(3) != 1), "quality", FIT_ROWS))
    return _scored(quality.score_quality(docs.select("doc_id", "text"), model), _fold(3) == 1, "quality_score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the benchmark's ten-word windows cover in every document."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, _read(spark, tables_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit", F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources, small sources somewhat raised."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs)


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as eight shuffled shards; shard and slot of every document."""
    docs = _read(spark, tables_dir, "documents")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    return sharding.write_shards(docs, shards=8).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(F.col("doc_id"), 9).alias("grown_shard"),
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of the three basic kinds, a digest of their places, and all spans."""
    found = secrets.find_secrets(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter comes from the next document."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranged, in_order = fingerprints.in_ranges(docs)
    ranged = ranged.withColumn("n_chars", F.length("text").cast("long")).withColumn("after", F.lead("text").over(in_order))
    edited = F.expr("concat(left(text, cast(n_chars - n_chars div 4 as int)), left(coalesce(after, ''), cast(n_chars div 4 as int)))")
    printed = ranged.select("doc_id", "_range", "_border", "n_chars", "text", edited.alias("edited"))
    printed = fingerprints.add_fingerprints(printed, {"text": "fingerprint", "edited": "edited_fingerprint"})
    printed = printed.select(
        "doc_id", "_range", "_border", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint"
    ).withColumn("next_fingerprint", F.lead("fingerprint").over(in_order))
    return printed.where("NOT _border").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives and list the records that reading them back gives."""
    records = warc.read_archives(spark, warc.archive_pages(_read(spark, tables_dir, "pages")))
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    stored = F.col("record_type") == "response"
    return records.select(
        number("record_id").alias("page_id"),
        F.when(stored, F.length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    cut = repeats.remove_repeats(_read(spark, tables_dir, "documents").select("doc_id", "text"), length=200)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.length("kept")).alias("n_removed"),
        F.col("n_spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words typical of each."""
    return divergence.audit_sources(_read(spark, tables_dir, "documents").select("text", "lang", "source"), min_docs=30, top_terms=50)


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the new and the restored text."""
    cut = fill_middle.fill_in_middle(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars", F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"),
    )


def junk_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it passes them."""
    return quality_rules.apply_quality_rules(_read(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "rules.*")
