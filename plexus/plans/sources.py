"""Q&A-site and trivia jobs: nested pages and API batches -> trusted questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus import schemas
from plexus.functions import text as tx
from plexus.functions.textrank import textrank_top
from plexus.operators import cleaning
from plexus.session import run_folder
from plexus.sources import io


# ------------------------------------------------------------- Q&A sites

def build_stack_exchange_trusted(raw: DataFrame) -> DataFrame:
    items = cleaning.dedupe_site_items(cleaning.site_items_kept(cleaning.flatten_site_pages(raw)))
    return cleaning.stack_exchange_questions(items)


def stack_exchange_trusted(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Flatten collected site pages into the trusted Q&A-site table and replace it."""
    out = out or run_folder(spark, "trusted-stack-exchange")
    io.write_table(build_stack_exchange_trusted(io.read_raw(spark, tables_dir, "site_pages")), out)
    return io.read_table(spark, out)


def site_topic_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q&A-site questions per mapped topic and original site."""
    questions = build_stack_exchange_trusted(io.read_raw(spark, tables_dir, "site_pages"))
    return questions.groupBy("topic", "original_topic").agg(F.count(F.lit(1)).alias("questions"))


def site_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collections, pages and items per site next to the collector's own counts."""
    raw = io.read_raw(spark, tables_dir, "site_pages")
    own_items = F.aggregate(
        F.coalesce(F.col("pages"), F.array()), F.lit(0).cast("long"),
        lambda acc, p: acc + F.coalesce(F.size(p["items"]), F.lit(0)).cast("long"),
    )
    per_row = raw.select(
        "site",
        F.coalesce(F.size("pages"), F.lit(0)).cast("long").alias("n_pages"),
        own_items.alias("n_items"),
        "items_count",
    )
    return (
        per_row.rollup("site")
        .agg(
            F.count(F.lit(1)).alias("collections"),
            F.sum("n_pages").alias("pages"),
            F.sum("n_items").alias("items"),
            F.sum("items_count").alias("claimed"),
            F.count_if(F.col("items_count").isNotNull() & (F.col("items_count") != F.col("n_items")))
            .cast("long").alias("mismatched"),
        )
        .select("site", "collections", "pages", "items", "claimed", "mismatched")
    )


def top_site_questions(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-voted questions of each site over all collections."""
    questions = build_stack_exchange_trusted(io.read_raw(spark, tables_dir, "site_pages"))
    order = Window.partitionBy("original_topic").orderBy(
        F.col("upvotes").desc_nulls_last(), F.col("created_utc_ts").desc_nulls_last(), F.col("id").asc()
    )
    ranked = questions.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("original_topic", F.col("rank").cast("int").alias("rank"), "id", "title", "upvotes")


# ----------------------------------------------------------------- trivia

def trivia_questions_decoded(raw: DataFrame) -> DataFrame:
    """Decoded, complete and de-duplicated trivia elements."""
    return cleaning.dedupe_trivia(cleaning.trivia_kept(cleaning.decode_trivia(cleaning.flatten_trivia(raw))))


def build_trivia_trusted(raw: DataFrame) -> DataFrame:
    return trivia_questions(trivia_questions_decoded(raw))


def trivia_questions(decoded: DataFrame) -> DataFrame:
    """Trusted questions from decoded, complete and de-duplicated trivia elements."""
    rows = decoded.select(
        F.col("category").alias("topic"),
        tx.content_id(F.col("question")).alias("id"),
        F.col("question").alias("title"),
        question_keywords(tx.clean_text(F.col("question"))).alias("keywords"),
        "correct_answer",
        "incorrect_answers",
    )
    return cleaning.conform(rows, "trivia", schemas.TRIVIA_TRUSTED_COLUMNS)


def question_keywords(text, top_n: int = 3):
    """TextRank keywords over the letter-and-digit runs of ``text``, stop words removed."""
    return textrank_top(tx.remove_words(tx.alnum_tokens(text), tx.default_stop_words()), top_n)


def trivia_trusted(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Trivia batches -> trusted questions with TextRank keywords; replaces the table."""
    out = out or run_folder(spark, "trusted-trivia")
    io.write_table(build_trivia_trusted(io.read_raw(spark, tables_dir, "trivia_batches")), out)
    return io.read_table(spark, out)


def textrank_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TextRank top-3 words of every distinct decoded trivia question."""
    return build_trivia_trusted(io.read_raw(spark, tables_dir, "trivia_batches")).select("id", "keywords")
