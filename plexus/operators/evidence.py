"""Which sentence of an article backs a sentence of a generated answer.

The search stays inside the row of each article: its sentences are cut into
words once, and every sentence of its answers is compared with them there.
Nothing is shuffled, and only the answers' sentences become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plexus.functions import text as tx
from plexus.functions.exprs import let

# A line ends a sentence, and so does a full stop, exclamation or question mark before white space.
SENTENCE_END = r"[\n\r]|(?<=[.!?])[ \t\x0B\f]"


def sentences(text: Column) -> Column:
    """The sentences of a text that have words: ``text`` and its distinct ``words`` without stop words."""
    stop = F.array(*[F.lit(w) for w in tx.default_stop_words()])
    pieces = F.transform(F.split(text, SENTENCE_END), lambda piece: F.struct(
        F.btrim(piece, F.lit(" \t\n\x0b\f\r")).alias("text"),
        F.array_except(tx.whitespace_tokens(tx.clean_text(piece)), stop).alias("words"),
    ))
    return F.filter(pieces, lambda s: F.size(s["words"]) > 0)


def _best(claim: Column, known: Column) -> Column:
    """Number of words that the claim shares with the known sentence that holds most of them, and its negative place."""
    return F.array_max(F.transform(known, lambda s, i: F.struct(
        F.size(F.array_intersect(claim["words"], s["words"])).alias("shared"), (-i).alias("place"))))


def answer_evidence(records: DataFrame) -> DataFrame:
    """Every sentence of every answer with the article sentence that holds most of its words, the earliest of several.

    ``records`` has ``article_title``, ``article_content`` and ``qa_pairs``.
    ``support`` is the share of the claim's words that the evidence holds; it is
    0, without evidence, where no sentence holds any or the article is missing.
    Answers without words, or null, give no rows.
    """
    none = F.array().cast("array<struct<text:string,words:array<string>>>")
    known = records.select(
        "article_title", F.coalesce(sentences(F.col("article_content")), none).alias("known"),
        F.transform("qa_pairs", lambda pair: F.coalesce(sentences(pair["a"]), none)).alias("answers"),
    )
    backed = let(F.col("known"), lambda all_known: F.transform("answers", lambda claims: F.transform(
        claims, lambda claim: let(_best(claim, all_known), lambda best: F.struct(
            claim["text"].alias("claim"),
            F.when(best["shared"] > 0, F.get(all_known, -best["place"])["text"]).alias("evidence"),
            (F.coalesce(best["shared"], F.lit(0)) / F.size(claim["words"])).alias("support"),
        )))))
    answers = known.select("article_title", F.posexplode(backed).alias("position", "claims"))
    rows = answers.select("article_title", "position", F.posexplode("claims").alias("sentence_no", "of"))
    return rows.select("article_title", (F.col("position") + 1).alias("position"), (F.col("sentence_no") + 1).alias("sentence_no"), "of.*")
