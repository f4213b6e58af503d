"""The canonical question table and its counts."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plexus import schemas
from plexus.functions import topics
from plexus.operators import cleaning, rejects, rewordings, topic_guess
from plexus.operators.graph import keyed_questions
from plexus.plans import forum, qa, sources
from plexus.session import materialize, run_folder
from plexus.sources import io

log = logging.getLogger(__name__)

QUESTION_COLUMNS = [f.name for f in schemas.QUESTION.fields]


def canonical(df: DataFrame, source: str) -> DataFrame:
    """Pad a trusted source table to the fourteen canonical columns."""
    return cleaning.conform(df.drop("source"), source, QUESTION_COLUMNS)


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of the four trusted sources in the canonical schema."""
    parts = [
        canonical(forum.build_reddit_trusted(io.read_raw(spark, tables_dir, "reddit_history")), "reddit"),
        canonical(sources.build_stack_exchange_trusted(io.read_raw(spark, tables_dir, "site_pages")),
                  "stack_exchange"),
        canonical(sources.build_trivia_trusted(io.read_raw(spark, tables_dir, "trivia_batches")), "trivia"),
        canonical(qa.build_wikipedia_trusted(spark, tables_dir), "wikipedia"),
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def build_all_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical questions, written once for a job that reads them several times."""
    return materialize(union_sources(spark, tables_dir))


def all_questions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the canonical question table and return it."""
    out = out or run_folder(spark, "all-questions")
    io.write_table(union_sources(spark, tables_dir), out)
    return io.read_table(spark, out)


def questions_from_landing(spark: SparkSession, landing: str, out: str | None = None) -> DataFrame:
    """Write the canonical question table from the collectors' JSON files and return it.

    ``landing`` holds ``reddit_history/`` and ``reddit/`` (objects that map each
    subreddit to its posts; the latter are the daily listings), ``site_pages/``
    (arrays of collections), ``trivia_batches/`` (objects with results) and
    ``qa_records/`` (arrays of records).
    """
    out = out or run_folder(spark, "all-questions")
    history = cleaning.listed_as_history(io.read_listings(spark, f"{landing}/reddit_history"))
    daily = io.read_listings(spark, f"{landing}/reddit").withColumn("object_name", F.concat(F.lit("reddit/"), "object_name"))
    documents = lambda name, schema: io.read_documents(spark, f"{landing}/{name}", schema)
    parts = [
        canonical(forum.build_current_questions(history, daily), "reddit"),
        canonical(sources.build_stack_exchange_trusted(documents("site_pages", schemas.SITE_PAGES)), "stack_exchange"),
        canonical(sources.build_trivia_trusted(documents("trivia_batches", schemas.TRIVIA_BATCHES)), "trivia"),
        canonical(qa.wikipedia_trusted_rows(documents("qa_records", schemas.QA_RECORD)), "wikipedia"),
    ]
    io.write_table(functools.reduce(DataFrame.unionByName, parts), out)
    return io.read_table(spark, out)


def repeated_questions(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Questions asked more than once in nearly the same words, so that the app proposes each only once."""
    asked = keyed_questions(build_all_questions(spark, tables_dir)).groupBy("question_key").agg(
        F.min("title").alias("title"), F.max("upvotes").alias("upvotes"))
    return rewordings.repeated_questions(asked, threshold)


def question_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions per source with a grand total row."""
    return build_all_questions(spark, tables_dir).rollup("source").agg(F.count(F.lit(1)).alias("questions"))


def topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions per source and topic."""
    return build_all_questions(spark, tables_dir).groupBy("source", "topic").agg(
        F.count(F.lit(1)).alias("questions")
    )


def topic_keyword_pairs_of(questions: DataFrame) -> DataFrame:
    """Distinct ``(topic, keyword)`` pairs of questions with a topic."""
    return (
        questions.where(F.col("topic").isNotNull())
        .select("topic", F.explode("keywords").alias("keyword"))
        .where(F.col("keyword").isNotNull())
        .distinct()
    )


def topic_keyword_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pool of topic and keyword pairs user interests are drawn from."""
    return topic_keyword_pairs_of(build_all_questions(spark, tables_dir))


def cleaning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept at each cleaning stage of the four source jobs.

    The rows are counted as they pass while each trusted table is written, so
    no source is read or cleaned a second time for it.
    """
    counters: dict[tuple[str, str], Observation] = {}

    def counted(source: str, stage: str, rows: DataFrame) -> DataFrame:
        counters[source, stage] = Observation(f"{source} {stage}")
        return rows.observe(counters[source, stage], F.count(F.lit(1)).alias("rows"))

    raw = lambda name: io.read_raw(spark, tables_dir, name)
    posts = counted("reddit", "read", cleaning.flatten_reddit(raw("reddit_history")))
    posts = counted("reddit", "after_filters", cleaning.forum_posts_kept(posts))
    posts = counted("reddit", "after_dedupe", cleaning.dedupe_forum_posts(cleaning.with_doc_text(posts)))
    materialize(counted("reddit", "written", forum.trusted_questions(posts)), "trusted-reddit")

    items = counted("stack_exchange", "read", cleaning.flatten_site_pages(raw("site_pages")))
    items = counted("stack_exchange", "after_filters", cleaning.site_items_kept(items))
    items = counted("stack_exchange", "after_dedupe", cleaning.dedupe_site_items(items))
    materialize(counted("stack_exchange", "written", cleaning.stack_exchange_questions(items)), "trusted-stack-exchange")

    elements = counted("trivia", "read", cleaning.flatten_trivia(raw("trivia_batches")))
    elements = counted("trivia", "after_filters", cleaning.trivia_kept(cleaning.decode_trivia(elements)))
    elements = counted("trivia", "after_dedupe", cleaning.dedupe_trivia(elements))
    materialize(counted("trivia", "written", sources.trivia_questions(elements)), "trusted-trivia")

    # Generated pairs pass every stage.
    materialize(counted("wikipedia", "written", qa.build_wikipedia_trusted(spark, tables_dir)), "trusted-wikipedia")

    stages = ["read", "after_filters", "after_dedupe", "written"]
    rows = [
        (source, *[counters.get((source, stage), counters[source, "written"]).get["rows"] for stage in stages])
        for source in ("reddit", "stack_exchange", "trivia", "wikipedia")
    ]
    return spark.createDataFrame(rows, "source string, read long, after_filters long, after_dedupe long, written long")


def rejected_questions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every collected question that the cleaning jobs drop, with the reason.

    The quarantine table at ``out`` also holds all collected fields, as JSON in
    ``item``, so that a repaired question can be collected again from there.
    """
    raw = lambda name: io.read_raw(spark, tables_dir, name)
    posts = rejects.numbered(cleaning.flatten_reddit(raw("reddit_history")))
    cleaned = materialize(cleaning.dedupe_forum_posts(cleaning.with_doc_text(cleaning.forum_posts_kept(posts))), "cleaned-posts")
    trusted = materialize(forum.trusted_questions(cleaned.drop("_row")).select("id"), "trusted-ids")
    parts = [
        rejects.rejected_posts(posts, cleaned.select("id", "_row"), trusted),
        rejects.rejected_site_items(rejects.numbered(cleaning.flatten_site_pages(raw("site_pages")))),
        rejects.rejected_trivia(rejects.numbered(cleaning.flatten_trivia(raw("trivia_batches")))),
    ]
    out = out or run_folder(spark, "quarantine")
    io.write_table(functools.reduce(DataFrame.unionByName, parts), out)
    return io.read_table(spark, out).drop("item")


def suggest_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A real topic for every question filed under 'Other', learned from the wording of all others.

    How many questions a model gets right that hasn't seen them is logged.
    """
    asked = keyed_questions(build_all_questions(spark, tables_dir)).where("topic IS NOT NULL")
    worded = topic_guess.worded(asked).groupBy(F.col("question_key").alias("key")).agg(
        F.min("title").alias("title"), F.min("topic").alias("topic"), F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"))
    worded = materialize(worded, "worded-questions")
    known, unnamed = worded.where(F.col("topic") != topics.DEFAULT_TOPIC), worded.where(F.col("topic") == topics.DEFAULT_TOPIC)
    report = topic_guess.held_out_share(known).first()
    log.info("right topics for %s of %d held-out questions; %s by naming the commonest", report["right"], report["questions"], report["commonest"])
    found = topic_guess.suggest(known, unnamed.select("key", "words"))
    return unnamed.select("key", "title").join(found, "key").select(F.col("key").alias("question_key"), "title", "suggested_topic", "score")
