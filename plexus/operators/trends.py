"""Keywords that daily forum posts use more than they did before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plexus.functions import text as tx


def trending_keywords(posts: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """Per ``post_date``, the ``k`` keywords whose share of the posts rose most against the ``days`` dates before.

    ``posts`` has ``post_date``, ``id`` and ``title``; rows without one of them
    don't count, and an id counts once a date, with its smallest title. Dates
    without posts are passed over, and the first date has nothing to compare.
    """
    titles = posts.where("post_date IS NOT NULL AND id IS NOT NULL AND title IS NOT NULL") \
        .groupBy("post_date", "id").agg(F.min("title").alias("title"))
    tokens = tx.remove_words(tx.whitespace_tokens(tx.clean_text(F.col("title"))), tx.default_stop_words())
    used = titles.select("post_date", F.explode(tx.keep_long_terms(tx.all_terms(tokens))).alias("keyword")) \
        .groupBy("post_date", "keyword").agg(F.count(F.lit(1)).alias("posts"))

    # One row per date, so the window over all of them is small.
    in_order = Window.orderBy("post_date")
    dates = titles.groupBy("post_date").agg(F.count(F.lit(1)).alias("total")).select(
        "post_date", "total", F.row_number().over(in_order).alias("number"),
        F.sum("total").over(in_order.rowsBetween(-days, -1)).alias("total_before"))
    before = Window.partitionBy("keyword").orderBy("number").rangeBetween(-days, -1)
    compared = used.join(dates, "post_date").withColumn("posts_before", F.coalesce(F.sum("posts").over(before), F.lit(0)))
    # Within a date, shares differ as these whole numbers do.
    rise = F.col("posts") * F.col("total_before") - F.col("posts_before") * F.col("total")
    best = Window.partitionBy("post_date").orderBy(F.desc("rise"), "keyword")
    ranked = compared.withColumn("rise", rise).where("rise > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(
        "post_date", "rank", "keyword", "posts", (F.col("posts") / F.col("total")).alias("share"),
        (F.col("posts_before") / F.col("total_before")).alias("share_before"))
