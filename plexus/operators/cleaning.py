"""Flattening, filtering and de-duplication of the four question sources.

Every de-duplication is an aggregate that keeps the smallest row by an
explicit ordering key (``min_by``), not a window: partial aggregation collapses
repeated keys on the map side, so a key repeated a million times costs one
row per partition in the shuffle instead of one task holding all copies.
Null filters run before de-duplication so an invalid copy never evicts a
valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plexus import schemas
from plexus.functions import text as tx
from plexus.functions import topics


def asc_nulls_last(col: Column) -> list[Column]:
    """Ordering fields that sort ``col`` ascending with nulls last."""
    return [col.isNull(), col]


def desc_nulls_last(col: Column) -> list[Column]:
    """Ordering fields that sort an integral ``col`` descending with nulls last."""
    return [col.isNull(), F.bitwise_not(col)]


def dedupe(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` struct.

    Add every remaining column at the end of ``order`` to make the pick total.
    """
    columns = df.columns
    key_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)])
    rest = [c for c in columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), key_struct).alias("_row"))
    # Key columns come from the grouping itself, so the hash partitioning on
    # them survives and later joins or windows on the key need no exchange.
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in columns])


def require(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.dropna(subset=cols)


def conform(df: DataFrame, source: str, columns: list[str]) -> DataFrame:
    """Tag the source and project to ``columns`` of the canonical schema, typed."""
    types = {f.name: f.dataType for f in schemas.QUESTION.fields}
    exprs = []
    for name in columns:
        if name == "source":
            exprs.append(F.lit(source).alias("source"))
        elif name in df.columns:
            exprs.append(F.col(name).cast(types[name]).alias(name))
        else:
            exprs.append(F.lit(None).cast(types[name]).alias(name))
    return df.select(*exprs)


# ---------------------------------------------------------------- forum posts

def flatten_reddit(raw: DataFrame) -> DataFrame:
    """One row per post of the historic listing with the subreddit alongside."""
    return raw.select(
        "subreddit",
        *[F.col(f"data.{f.name}").alias(f.name) for f in schemas.REDDIT_HISTORY["data"].dataType.fields],
    )


def forum_posts_kept(posts: DataFrame, subreddits: list[str] | None = None) -> DataFrame:
    """Posts of the mapped subreddits with id, author and title present."""
    names = list(topics.SUBREDDIT_TOPICS) if subreddits is None else subreddits
    return require(posts.where(F.col("subreddit").isin(names)), ["id", "author", "title"])


def dedupe_forum_posts(posts: DataFrame) -> DataFrame:
    """One post per id: highest score, earliest, then smallest subreddit, title, author.

    Remaining ties go to the smaller keyword text, comment count and upvote ratio.
    """
    order = (
        desc_nulls_last(F.col("score"))
        + asc_nulls_last(F.col("created_utc"))
        + [F.col("subreddit"), F.col("title"), F.col("author")]
        + asc_nulls_last(F.col("doc_text"))
        + asc_nulls_last(F.col("num_comments"))
        + asc_nulls_last(F.col("upvote_ratio"))
    )
    return dedupe(posts, ["id"], order)


def with_doc_text(posts: DataFrame) -> DataFrame:
    """Replace the body with the keyword text: cleaned body, or cleaned title when it is empty."""
    text = tx.clean_text(tx.choose_text(F.col("selftext"), F.col("title")))
    return posts.withColumn("doc_text", text).drop("selftext")


def forum_documents(raw: DataFrame) -> DataFrame:
    """Cleaned forum posts with the keyword text: filtered first, then de-duplicated.

    The text is cleaned before de-duplication so that only the cleaned copy,
    not the raw body, travels through the shuffle.
    """
    return dedupe_forum_posts(with_doc_text(forum_posts_kept(flatten_reddit(raw))))


def flatten_listings(listings: DataFrame) -> DataFrame:
    """One row per post of daily listing objects, like those of the historic listing, with its ``object_name``."""
    entries = listings.select("object_name", F.explode("posts").alias("subreddit", "children"))
    posts = entries.select("object_name", "subreddit", F.explode("children").alias("child")) \
        .where(F.col("child.data").isNotNull())
    return posts.select("object_name", "subreddit", "child.data.*")


def listed_as_history(listings: DataFrame) -> DataFrame:
    """Posts of listing objects in the two columns of the historic listing."""
    entries = listings.select(F.explode("posts").alias("subreddit", "children"))
    return entries.select("subreddit", F.explode("children").alias("child")).select("subreddit", "child.data")


def descending_text(col: Column) -> Column:
    """A text that sorts ascending where ``col`` sorts descending."""
    return F.concat(F.translate(F.hex(col), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def current_forum_documents(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Cleaned forum posts of the historic and the daily listings, one per id.

    A daily copy beats a historic one, and of several the one in the object with
    the greatest name, hence the latest date, wins.
    """
    posts = flatten_listings(listings).unionByName(flatten_reddit(history), allowMissingColumns=True)
    texts = with_doc_text(forum_posts_kept(posts).withColumn("raw_text", F.col("selftext")))
    order = (
        [F.col("object_name").isNull(), descending_text(F.col("object_name"))]
        + desc_nulls_last(F.col("score"))
        + asc_nulls_last(F.col("created_utc"))
        + [F.col(c) for c in ("subreddit", "title", "author", "num_comments", "raw_text", "upvote_ratio")]
    )
    return dedupe(texts, ["id"], order).drop("object_name", "raw_text")


# ------------------------------------------------------------- Q&A-site pages

def flatten_site_pages(raw: DataFrame) -> DataFrame:
    """One row per item of every page of every collected site."""
    pages = raw.select("site", F.explode("pages").alias("page"))
    items = pages.select("site", F.explode("page.items").alias("item"))
    return items.select(
        "site",
        F.col("item.question_id").alias("question_id"),
        F.col("item.title").alias("title"),
        F.col("item.body").alias("body"),
        F.col("item.owner.display_name").alias("author"),
        F.col("item.score").alias("score"),
        F.col("item.answer_count").alias("answer_count"),
        F.col("item.creation_date").alias("creation_date"),
        F.col("item.tags").alias("tags"),
    )


def site_items_kept(items: DataFrame) -> DataFrame:
    return require(items, ["question_id", "title"])


def dedupe_site_items(items: DataFrame) -> DataFrame:
    """One item per (site, question id): highest score, latest, smallest title and body."""
    order = (
        desc_nulls_last(F.col("score"))
        + desc_nulls_last(F.col("creation_date"))
        + [F.col("title")]
        + asc_nulls_last(F.col("body"))
        + asc_nulls_last(F.col("author"))
        + asc_nulls_last(F.col("answer_count"))
        + asc_nulls_last(F.to_json(F.col("tags")))
    )
    return dedupe(items, ["site", "question_id"], order)


def stack_exchange_questions(items: DataFrame) -> DataFrame:
    """De-duplicated site items in the trusted Q&A-site schema; tags become keywords."""
    shaped = items.select(
        F.col("site").alias("original_topic"),
        tx.map_values(F.col("site"), topics.SITE_TOPICS, topics.DEFAULT_TOPIC).alias("topic"),
        F.col("question_id").cast("string").alias("id"),
        "author",
        "title",
        F.col("tags").alias("keywords"),
        F.col("score").alias("upvotes"),
        F.col("answer_count").alias("num_comments"),
        F.timestamp_seconds(F.col("creation_date")).alias("created_utc_ts"),
        "body",
    )
    return conform(shaped, "stack_exchange", schemas.STACK_EXCHANGE_TRUSTED_COLUMNS)


# ---------------------------------------------------------------------- trivia

def flatten_trivia(raw: DataFrame) -> DataFrame:
    """One row per element of every batch's results."""
    return raw.select(F.inline("results"))


def decode_trivia(elements: DataFrame, *more: str) -> DataFrame:
    """Decode HTML references in question and answers, once; keep the columns ``more`` as they are."""
    return elements.select(
        "category",
        tx.unescape_html(F.col("question")).alias("question"),
        tx.unescape_html(F.col("correct_answer")).alias("correct_answer"),
        tx.unescape_html_array(F.col("incorrect_answers")).alias("incorrect_answers"),
        *more,
    )


def trivia_kept(decoded: DataFrame) -> DataFrame:
    return require(decoded, ["question", "correct_answer"])


def dedupe_trivia(decoded: DataFrame) -> DataFrame:
    """One row per decoded question: smallest category, answer, then wrong answers."""
    order = (
        asc_nulls_last(F.col("category"))
        + [F.col("correct_answer")]
        + asc_nulls_last(F.array_join(F.col("incorrect_answers"), "|"))
        + asc_nulls_last(F.to_json(F.col("incorrect_answers")))
    )
    return dedupe(decoded, ["question"], order)


# ------------------------------------------------------- encyclopedia records

def flatten_qa(records: DataFrame) -> DataFrame:
    """One row per Q&A pair of each generated record, with the record's category."""
    return records.select("category", F.explode("qa_pairs").alias("pair")).select(
        "category", F.col("pair.q").alias("q"), F.col("pair.a").alias("a")
    )
