"""Collected questions that the cleaning jobs drop, each with the reason.

Every collected item gets a number, and the cleaning operators themselves decide
which numbers survive, so the reasons can't drift from what the jobs do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plexus.functions import topics
from plexus.operators import cleaning
from plexus.session import materialize


def numbered(items: DataFrame) -> DataFrame:
    """``items``, written once with a number ``_row`` that stays the same each time they are read."""
    return materialize(items.withColumn("_row", F.monotonically_increasing_id()), "collected")


def rejected(items: DataFrame, survivors: DataFrame, reason: Column, source: str, origin: Column, item_id: Column, title: Column) -> DataFrame:
    """The numbered ``items`` that aren't among ``survivors(_row)``, in the columns of the quarantine table.

    ``reason`` is evaluated for these alone. ``item`` holds all collected fields as JSON.
    """
    fields = [c for c in items.columns if c not in ("_row", "_title", "_copy")]
    lost = items.join(survivors, "_row", "left_anti")
    return lost.select(
        F.lit(source).alias("source"), origin.cast("string").alias("origin"), item_id.cast("string").alias("id"), title.alias("title"),
        reason.alias("reason"), F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("item"),
    )


def _first_reason(*reasons: tuple[str, Column], otherwise: str) -> Column:
    found = F.lit(otherwise)
    for name, applies in reversed(reasons):
        found = F.when(applies, name).otherwise(found)
    return found


def _lacks(*columns: str) -> Column:
    return F.array_contains(F.array(*[F.col(c).isNull() for c in columns]), True)


def rejected_posts(posts: DataFrame, cleaned: DataFrame, trusted: DataFrame) -> DataFrame:
    """Numbered forum posts that don't become trusted questions.

    ``cleaned`` are the posts left after de-duplication, ``trusted`` the ids of
    the questions written from them.
    """
    unused = cleaned.join(trusted.select("id"), "id", "left_anti").select("_row", F.lit(True).alias("_copy"))
    reason = _first_reason(
        ("unmapped", ~F.col("subreddit").isin(list(topics.SUBREDDIT_TOPICS))), ("incomplete", _lacks("id", "author", "title")),
        ("no_keywords", F.col("_copy").isNotNull()), otherwise="duplicate",
    )
    survivors = cleaned.join(trusted.select("id"), "id", "left_semi").select("_row")
    return rejected(posts.join(unused, "_row", "left"), survivors, reason, "reddit", F.col("subreddit"), F.col("id"), F.col("title"))


def rejected_site_items(items: DataFrame) -> DataFrame:
    """Numbered Q&A-site items that lack an id or a title, or of which another copy is preferred."""
    kept = cleaning.dedupe_site_items(cleaning.site_items_kept(items)).select("_row")
    reason = _first_reason(("incomplete", _lacks("question_id", "title")), otherwise="duplicate")
    return rejected(items, kept, reason, "stack_exchange", F.col("site"), F.col("question_id"), F.col("title"))


def rejected_trivia(elements: DataFrame) -> DataFrame:
    """Numbered trivia elements that lack a question or an answer, or of which another copy is preferred."""
    decoded = materialize(cleaning.decode_trivia(elements, "_row"), "decoded-trivia")
    kept = cleaning.dedupe_trivia(cleaning.trivia_kept(decoded)).select("_row")
    titled = elements.join(decoded.select("_row", F.col("question").alias("_title")), "_row")
    reason = _first_reason(("incomplete", _lacks("question", "correct_answer")), otherwise="duplicate")
    return rejected(titled, kept, reason, "trivia", F.lit(None), F.lit(None), F.col("_title"))
