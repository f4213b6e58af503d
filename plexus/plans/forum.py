"""Forum jobs: historic listing -> trusted questions, keywords and top posts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus import schemas
from plexus.functions import text as tx
from plexus.functions import topics
from plexus.operators import cleaning, keywords
from plexus.session import materialize, run_folder
from plexus.sources import io
from plexus.streaming import daily


@dataclass
class ForumKeywords:
    """The shared stages of the forum keyword jobs."""

    documents: DataFrame  # cleaned, de-duplicated posts with the words that their terms are made of
    doc_terms: DataFrame  # (id, words)
    vocabulary: DataFrame  # (term, df, weight)


def forum_keywords(documents: DataFrame, min_df: int = 3, vocab_size: int = 10_000,
                   stop_words: list[str] | None = None) -> ForumKeywords:
    docs = materialize(documents.withColumn("words", keywords.kept_words(F.col("doc_text"), stop_words)).drop("doc_text"))
    terms = docs.select("id", "words")
    return ForumKeywords(docs, terms, keywords.vocabulary(terms, min_df, vocab_size))


def _trusted_rows(fk: ForumKeywords, top_n: int, blocklist: list[str] | None) -> DataFrame:
    best = fk.documents.withColumn("keywords", keywords.best_terms(F.col("words"), fk.vocabulary, top_n))
    filtered = tx.keep_long_terms(F.col("keywords"))
    if blocklist is not None:
        filtered = tx.drop_blocked_terms(filtered, blocklist)
    return best.withColumn("keywords", filtered).where(F.size("keywords") > 0).select(
        "subreddit",
        tx.map_values(F.col("subreddit"), topics.SUBREDDIT_TOPICS, topics.DEFAULT_TOPIC).alias("topic"),
        "id",
        "author",
        "title",
        "keywords",
        F.col("score").alias("upvotes"),
        "num_comments",
        tx.epoch_to_timestamp(F.col("created_utc"), keep_fraction=False).alias("created_utc_ts"),
    )


def trusted_questions(documents: DataFrame, top_n: int = 4) -> DataFrame:
    """Trusted questions with up to ``top_n`` keywords after the length filter, from cleaned and de-duplicated posts."""
    return cleaning.conform(_trusted_rows(forum_keywords(documents), top_n, blocklist=None), "reddit", schemas.REDDIT_TRUSTED_COLUMNS)


def build_reddit_trusted(raw: DataFrame, top_n: int = 4) -> DataFrame:
    """Trusted forum questions of the historic collection."""
    return trusted_questions(cleaning.forum_documents(raw), top_n)


def build_current_questions(history: DataFrame, listings: DataFrame, top_n: int = 4) -> DataFrame:
    """Trusted forum questions of the historic collection and the daily listings, each in its latest version."""
    return trusted_questions(cleaning.current_forum_documents(history, listings), top_n)


def build_reddit_exploitation(raw: DataFrame, top_n: int = 3) -> DataFrame:
    """Exploitation-zone forum rows: three keywords, blocklist applied, no id or author."""
    rows = _trusted_rows(forum_keywords(cleaning.forum_documents(raw)), top_n, blocklist=tx.GENERIC_WORD_BLOCKLIST)
    return rows.select(
        F.lit("reddit").alias("source"), "subreddit", "topic", "title", "keywords",
        "upvotes", "num_comments", "created_utc_ts",
    )


def reddit_trusted(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean the historic listing into the trusted forum table and replace it."""
    out = out or run_folder(spark, "trusted-reddit")
    io.write_table(build_reddit_trusted(io.read_raw(spark, tables_dir, "reddit_history")), out)
    return io.read_table(spark, out)


def forum_questions_current(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge the daily listings into the trusted forum questions, renew the keywords and replace the table."""
    out = out or run_folder(spark, "trusted-reddit")
    history, listings = (io.read_raw(spark, tables_dir, t) for t in ("reddit_history", "listings"))
    io.write_table(build_current_questions(history, daily.latest_versions(listings)), out)
    return io.read_table(spark, out)


def reddit_exploitation(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build and replace the exploitation-zone forum table."""
    out = out or run_folder(spark, "exploitation-reddit")
    io.write_table(build_reddit_exploitation(io.read_raw(spark, tables_dir, "reddit_history")), out)
    return io.read_table(spark, out)


def tfidf_keywords(spark: SparkSession, tables_dir: str, top_n: int = 4) -> DataFrame:
    """Each cleaned post's ``top_n`` heaviest vocabulary terms, before any length filter."""
    fk = forum_keywords(cleaning.forum_documents(io.read_raw(spark, tables_dir, "reddit_history")))
    ranked = keywords.ranked_terms(fk.doc_terms, fk.vocabulary, top_n)
    return ranked.select("id", "rank", "term", "weight")


def keyword_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forum vocabulary with document frequency and IDF weight."""
    return forum_keywords(cleaning.forum_documents(io.read_raw(spark, tables_dir, "reddit_history"))).vocabulary


# ----------------------------------------------------------------- top posts

def _scored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = cleaning.flatten_reddit(io.read_raw(spark, tables_dir, "reddit_history"))
    return posts.where(F.col("id").isNotNull() & F.col("score").isNotNull())


def top_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-scored posts of each subreddit and UTC day."""
    posts = _scored_posts(spark, tables_dir).where(F.col("created_utc").isNotNull())
    daily = posts.select(
        "subreddit",
        # From the epoch itself, since a timestamp's date depends on the session's time zone.
        F.date_from_unix_date(F.floor(F.round(F.col("created_utc") * 1e6) / 86_400e6).cast("int")).alias("day"),
        "id",
        "score",
    )
    best = daily.groupBy("subreddit", "day", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("subreddit", "day").orderBy(F.col("score").desc(), F.col("id").asc())
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("subreddit", "day", F.col("rank").cast("int").alias("rank"), "id", "score")


def top_posts_overall(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` highest-scored posts of each subreddit over the whole collection."""
    best = _scored_posts(spark, tables_dir).groupBy("subreddit", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("subreddit").orderBy(F.col("score").desc(), F.col("id").asc())
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("subreddit", F.col("rank").cast("int").alias("rank"), "id", "score")
