"""Topics for questions that have none, guessed from their words.

A naive Bayes model: a word speaks for a topic as far as the topic's questions
use it more often than questions on the whole. Only words whose use differs
clearly between topics count, by the likelihood-ratio test, so chance finds and
very common words neither mislead nor burden the search. Weights are whole
numbers of millionths: their sums don't depend on the order in which Spark adds
them, and equal input gives equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plexus.session import materialize

#: Uses of a word that every topic is taken to have besides those seen and those expected.
PRIOR_USES = 0.1
#: Standard deviations by which a word's test value must exceed what chance gives.
CLEARLY = 6
#: Words of one question depend on each other, so each counts less than if it stood alone.
WORD_WEIGHT = 0.5


def worded(questions: DataFrame) -> DataFrame:
    """``questions`` with ``words``: the distinct words of title, body and keywords, of any script and in lower case."""
    text = F.lower(F.concat_ws(" ", "title", "body", "keywords"))
    return questions.withColumn("words", F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)))


def topic_sizes(known: DataFrame) -> DataFrame:
    """One row whose ``topics`` lists every topic, by name, with its ``share`` of the questions and ``uses``, that of all words."""
    sizes = known.groupBy("topic").agg(F.count("*").alias("n"), F.sum(F.size("words")).alias("words"))
    listed = sizes.agg(F.sum("n").alias("all"), F.sum("words").alias("words"), F.array_sort(F.collect_list(F.struct("topic", "n", "words"))).alias("sizes"))
    return listed.select(F.expr("transform(sizes, s -> struct(s.topic AS topic, s.n / all AS share, s.words / greatest(words, 1) AS uses))").alias("topics"))


def word_weights(known: DataFrame, topics: Column) -> DataFrame:
    """``word`` and ``weights``, one for each of ``topics``, of the words whose use differs clearly between them."""
    seen = known.select("topic", F.explode("words").alias("word")).groupBy("word", "topic").agg(F.count("*").alias("n"))
    words = seen.groupBy("word").agg(F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("topic", "n"))).alias("held")).where("all > 1")
    uses = words.withColumn("topics", topics).select("word", "all", F.expr(
        "transform(topics, t -> struct(coalesce(try_element_at(held, t.topic), 0) AS seen, all * t.uses AS expected))").alias("uses"))
    test = "2 * aggregate(uses, 0D, (sum, u) -> sum + if(u.seen > 0, u.seen * ln(u.seen / u.expected), 0))"
    free = "(least(size(uses), all) - 1)"
    return uses.where(f"{free} > 0 AND {test} > {free} + {CLEARLY} * sqrt(2 * {free})").select("word", F.expr(
        f"transform(uses, u -> cast(round({WORD_WEIGHT} * 1e6 * ln((u.seen + {PRIOR_USES}) / (u.expected + {PRIOR_USES}))) AS bigint))").alias("weights"))


def suggest(known: DataFrame, asked: DataFrame) -> DataFrame:
    """``key``, ``suggested_topic`` and ``score`` of each ``asked(key, words)``, learned from ``known(topic, words)``.

    The score is the topic's chance among all topics. A question without known
    words gets the most common topic. Without known questions there is no result.
    """
    topics = materialize(topic_sizes(known), "topic-sizes").select("topics").scalar()
    weighed = word_weights(known, topics)
    told = asked.select("key", F.explode("words").alias("word")).join(weighed, "word") \
        .select("key", F.posexplode("weights").alias("i", "weight")).groupBy("key", "i").agg(F.sum("weight").alias("weight"))
    told = told.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("i", "weight"))).alias("told"))
    ranked = asked.select("key").join(told, "key", "left").withColumn("topics", topics).where(F.size("topics") > 0).select("key", F.expr("""
        array_sort(transform(topics, (t, i) -> struct(
            -cast(round(1e6 * ln(t.share)) AS bigint) - coalesce(try_element_at(told, i), 0) AS cost, t.topic AS topic)))""").alias("ranked"))
    chance = F.expr("1 / aggregate(ranked, 0D, (sum, t) -> sum + exp((ranked[0].cost - t.cost) / 1e6))")
    return ranked.select("key", F.col("ranked")[0]["topic"].alias("suggested_topic"), chance.alias("score"))


def held_out_share(known: DataFrame, folds: int = 5) -> DataFrame:
    """One row: the share of held-out questions labelled right, and that of always naming the commonest topic.

    One fold of ``known(key, topic, title, words)`` is held out; equal titles are in the same one.
    """
    held_out = F.pmod(F.xxhash64(F.lower(F.coalesce("title", F.lit("")))), F.lit(folds)) == 0
    learnt, tested = known.where(~held_out), known.where(held_out)
    guessed = tested.select("key", "topic").join(suggest(learnt, tested.select("key", "words")), "key")
    commonest = learnt.groupBy("topic").count().select(F.max_by("topic", F.struct("count", "topic"))).scalar()
    share = lambda right: F.avg(right.cast("double"))
    return guessed.withColumn("commonest", commonest).agg(
        F.count("*").alias("questions"), share(F.col("topic") == F.col("suggested_topic")).alias("right"),
        share(F.col("topic") == F.col("commonest")).alias("commonest"))
