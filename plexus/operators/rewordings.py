"""Questions asked more than once in nearly the same words.

Two titles repeat each other if the words they share make up enough of the
words found in either. Titles with the same words are taken together first. The
rest is a prefix-filtered join: with the words of each title ordered by rarity,
two titles alike enough must share three of their first few, rare words. Far
fewer titles share three words than one, so hardly any others meet. The join key
also holds the size of the smaller word set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plexus.functions import text as tx
from plexus.functions.exprs import let
from plexus.operators.components import connected_components
from plexus.session import materialize

#: Sets are looked up by three words if these are among so many first ones at most.
MOST_FIRST_WORDS = 12

def _keys(threshold: float) -> Column:
    """Hashes of every three of the first ``rare`` words of a set of ``n``; of every one where three would give too many.

    Two sets alike enough, the smaller one of ``smaller`` words, have one in common.
    """
    n, smaller = F.col("n"), F.col("smaller")
    shared = lambda size: F.ceil((smaller + size) * (threshold / (1 + threshold)) - 1e-9).cast("int")
    longest = F.floor(smaller / threshold + 1e-9) - smaller + 3
    by_three = (shared(smaller) >= 3) & (longest <= MOST_FIRST_WORDS)
    threes = let(F.slice("rare", 1, n - shared(n) + 3), lambda w: F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.flatten(F.transform(
            F.sequence(i + 1, F.size(w) - 2), lambda j: F.transform(
                F.sequence(j + 1, F.size(w) - 1), lambda k: F.xxhash64(F.get(w, i), F.get(w, j), F.get(w, k))))))))
    return F.when(by_three, threes).otherwise(F.transform(F.slice("rare", 1, n - shared(n) + 1), lambda w: F.xxhash64(w)))


def similar_word_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of ``sets(name, words)`` whose shared words are at least ``threshold`` of all their words.

    Each set has a name of its own and distinct words; no pair is missed.
    """
    single = sets.select("name", F.explode("words").alias("word"))
    uses = single.groupBy("word").agg(F.count("*").alias("uses"))
    ordered = single.join(uses, "word").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("uses", "word")))["word"].alias("rare"))
    ordered = materialize(ordered.withColumn("n", F.size("rare")), "words-by-rarity")
    a = ordered.withColumn("smaller", F.col("n"))
    b = ordered.withColumn("smaller", F.explode(F.sequence(F.ceil(F.col("n") * threshold - 1e-9).cast("int"), "n")))
    a, b = (side.select(F.col("name").alias(x), F.col("n").alias(f"n_{x}"), "smaller", F.explode(_keys(threshold)).alias("key")) for x, side in (("a", a), ("b", b)))
    pairs = a.join(b, ["key", "smaller"]).where((F.col("smaller") < F.col("n_b")) | (F.col("a") < F.col("b")))
    words = lambda name: sets.select(F.col("name").alias(name), F.col("words").alias(f"words_{name}"))
    both = pairs.select("a", "b").distinct().join(words("a"), "a").join(words("b"), "b")
    alike = F.size(F.array_intersect("words_a", "words_b")) / F.size(F.array_union("words_a", "words_b"))
    return both.where(alike >= threshold).select("a", "b")


def repeated_questions(questions: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every question of ``questions(question_key, title, upvotes)`` that others repeat, with its group.

    Repeats chain into groups, named by their smallest key. ``keep`` marks the
    question with most upvotes of each group, the smallest key among equals.
    Case, punctuation and word order don't count; titles without words repeat
    nothing.
    """
    words = F.array_sort(F.array_distinct(tx.whitespace_tokens(tx.clean_text(F.col("title")))))
    asked = materialize(questions.select("question_key", "title", "upvotes", words.alias("words")).where(F.size("words") > 0), "titles")
    sets = materialize(asked.groupBy("words").agg(F.min("question_key").alias("name")), "word-sets")
    groups = connected_components(similar_word_sets(sets, threshold))
    named = sets.join(groups, F.col("name") == F.col("node"), "left").select("words", F.coalesce("component", "name").alias("group_id"))
    grouped = materialize(asked.join(named, "words").drop("words"), "grouped-titles")
    best = F.struct(F.col("upvotes").isNull().alias("unknown"), (-F.col("upvotes")).alias("votes"), "question_key")
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("questions"), F.min(best).alias("best")).where("questions > 1")
    return grouped.join(sizes, "group_id").select(
        "question_key", "title", "group_id", "questions", (F.col("question_key") == F.col("best.question_key")).alias("keep"))
