"""Encyclopedia Q&A jobs: ledger, sampling, prompts, parsing, records and reports."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus import schemas
from plexus.functions import text as tx
from plexus.operators import cleaning, evidence, qa
from plexus.plans.sources import question_keywords
from plexus.session import run_folder
from plexus.sources import io

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return io.read_raw(spark, tables_dir, "qa_responses"), io.read_raw(spark, tables_dir, "articles")


def parse_qa_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recorded non-null response parsed into pairs, or rejected as a whole."""
    responses = io.read_raw(spark, tables_dir, "qa_responses").where(F.col("response").isNotNull())
    parsed = responses.select("article_title", "attempt", "requested_at",
                              qa.parse_response(F.col("response")).alias("p"))
    return parsed.select("article_title", "attempt", "requested_at",
                         F.col("p.accepted").alias("accepted"), F.col("p.qa_pairs").alias("qa_pairs"))


def build_qa_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses, articles = _inputs(spark, tables_dir)
    return qa.qa_records(responses, articles)


def qa_records(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Generated Q&A records with full article content, written as JSON.

    Records are first written with a 500-character preview of the content, as
    the generation step stores them; the full text is then restored wherever
    the preview ends in ``...`` and the restored records replace the JSON.
    """
    out = out or run_folder(spark, "qa-records")
    responses, articles = _inputs(spark, tables_dir)
    records = qa.qa_records(responses, articles)
    io.write_json(qa.with_preview(records, "article_content"), f"{out}/preview")
    previews = spark.read.schema(records.schema).json(f"{out}/preview")
    restored = qa.restore_content(previews, articles)
    io.write_json(restored, f"{out}/records")
    final = spark.read.schema(restored.schema).json(f"{out}/records")
    log.info("restored full content of %d records", final.where("restored").count())
    return final.drop("restored")


def wikipedia_trusted_rows(records: DataFrame) -> DataFrame:
    pairs = cleaning.flatten_qa(records)
    rows = pairs.select(
        F.col("category").alias("topic"),
        tx.content_id(F.col("q")).alias("id"),
        F.col("q").alias("title"),
        question_keywords(F.col("q")).alias("keywords"),
        F.col("a").alias("correct_answer"),
    )
    return cleaning.conform(rows, "wikipedia", schemas.WIKIPEDIA_TRUSTED_COLUMNS)


def build_wikipedia_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wikipedia_trusted_rows(build_qa_records(spark, tables_dir))


def wikipedia_trusted(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One trusted question per generated pair; replaces the trusted encyclopedia table."""
    out = out or run_folder(spark, "trusted-wikipedia")
    io.write_table(build_wikipedia_trusted(spark, tables_dir), out)
    return io.read_table(spark, out)


def qa_resume_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose title the ledger of attempted titles does not hold yet."""
    responses, articles = _inputs(spark, tables_dir)
    return qa.resume_queue(articles, responses)


def qa_sampling_quota(spark: SparkSession, tables_dir: str, quota: int = 500, seed: str = "qa-sampling") -> DataFrame:
    """The next articles to generate for, per category up to the quota."""
    responses, articles = _inputs(spark, tables_dir)
    return qa.sampling_quota(articles, responses, quota, seed)


def qa_prompts(spark: SparkSession, tables_dir: str, pairs: int = 2) -> DataFrame:
    """One generation prompt per picked article."""
    responses, articles = _inputs(spark, tables_dir)
    return qa.build_prompts(qa.sampling_quota(articles, responses), articles, pairs)


def generate_qa(spark: SparkSession, tables_dir: str, model_fn: Callable[[str], str],
                ledger: str | None = None, retries: int = 5, backoff_seconds: float = 1.0) -> DataFrame:
    """Generate pairs for the next sampled articles and append them to the ledger.

    The ledger starts from the recorded responses; a rerun samples only
    titles the ledger does not hold, so no article is sent twice.
    """
    responses, articles = _inputs(spark, tables_dir)
    ledger = ledger or run_folder(spark, "qa-ledger")
    if not io.path_exists(spark, ledger):
        io.write_table(responses, ledger)
    known = spark.read.schema(schemas.QA_RESPONSES).parquet(ledger)
    prompts = qa.build_prompts(qa.sampling_quota(articles, known), articles)
    results = qa.generate(prompts, model_fn, retries, backoff_seconds)
    results.write.mode("append").parquet(ledger)
    new_titles = prompts.select(F.col("title").alias("article_title"))
    return spark.read.schema(schemas.QA_RESPONSES).parquet(ledger).join(new_titles, "article_title", "left_semi")


def qa_examples(spark: SparkSession, tables_dir: str, seed: str = "qa-examples") -> DataFrame:
    """One random record per category, then one random pair of it."""
    records = build_qa_records(spark, tables_dir).where(F.size("qa_pairs") > 0)
    picked = records.groupBy("category").agg(
        F.min_by(F.struct("article_title", "qa_pairs"),
                 F.struct(qa.seeded_key(seed, F.col("article_title")), F.col("article_title"))).alias("r")
    )
    pos = F.pmod(F.conv(F.substring(qa.seeded_key(seed, F.col("r.article_title"), F.lit("pair")), 1, 15), 16, 10)
                 .cast("long"), F.size("r.qa_pairs")) + 1
    chosen = picked.select("category", F.col("r.article_title").alias("article_title"),
                           F.element_at(F.col("r.qa_pairs"), pos.cast("int")).alias("pair"))
    return chosen.select("category", "article_title", F.col("pair.q").alias("q"), F.col("pair.a").alias("a"))


def qa_requeue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger titles without a record, with the reason, for another attempt."""
    responses = io.read_raw(spark, tables_dir, "qa_responses")
    latest = qa.latest_responses(responses)
    status = F.when(F.col("answered").isNull(), F.lit("failed")).otherwise(F.lit("rejected"))
    accepted = qa.parse_response(F.col("answered.response"))["accepted"]
    return latest.where(F.col("answered").isNull() | ~accepted).select(
        "article_title",
        F.col("latest.category").alias("category"),
        status.alias("status"),
        F.col("attempts").cast("long").alias("attempts"),
        F.col("latest.error").alias("last_error"),
    )


def qa_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and pairs per category with a grand total row."""
    records = build_qa_records(spark, tables_dir)
    return records.rollup("category").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.size("qa_pairs"), F.lit(0))).cast("long").alias("pairs"),
    )


def duplicate_article_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles held by two or more article rows, with row and file counts."""
    articles = io.read_raw(spark, tables_dir, "articles")
    return (
        articles.groupBy("title")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"))
        .where(F.col("copies") >= 2)
    )


def article_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per category file with a grand total row."""
    articles = io.read_raw(spark, tables_dir, "articles")
    return articles.select(qa.article_category(F.col("source_file")).alias("category")).rollup("category").agg(
        F.count(F.lit(1)).alias("articles")
    )


def answer_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article sentence that best backs each sentence of the generated answers, so that unsupported claims can be held back."""
    return evidence.answer_evidence(build_qa_records(spark, tables_dir))
