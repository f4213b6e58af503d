"""TF-IDF keyword extraction over a document table.

Terms of a document are its distinct unigrams, bigrams and trigrams, so a
term counts once per document and the weight ``ln((N + 1) / (df + 1))``
ranks terms by rarity. The vocabulary is the ``vocab_size`` most frequent terms
in at least ``min_df`` documents, ties by term.

Most bigrams and trigrams are rare, and there are far more of them than words.
A term ranks behind the shorter term that it begins with, which is in at least
as many documents and sorts first. So terms are counted by length, and only
those that begin with one of the ``vocab_size`` best shorter terms. Partial
counts are made in the tasks; Spark adds them up by term. Each document then
looks its terms up in the vocabulary, which is bounded by ``vocab_size``, and
keeps the rarest, without a shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plexus.functions import text as tx

#: Words in the longest terms.
MAX_WORDS = 3
#: Characters of the texts that a task cuts into terms together, about.
TOGETHER = 4_000_000


def document_terms(docs: DataFrame, id_col: str, text_col: str,
                   stop_words: list[str] | None = None) -> DataFrame:
    """``(id, words)``: the words of each document's cleaned text that its terms are made of, joined by spaces."""
    return docs.select(F.col(id_col).alias("id"), kept_words(F.col(text_col), stop_words).alias("words"))


def kept_words(text: Column, stop_words: list[str] | None = None) -> Column:
    """The words of cleaned text but the stop words, joined by spaces."""
    stop = tx.default_stop_words() if stop_words is None else stop_words
    return F.array_join(tx.remove_words(tx.whitespace_tokens(text), stop), " ")


def _together(texts: pd.Series) -> Iterator[pd.Series]:
    """The texts in runs of about ``TOGETHER`` characters, so that long ones don't fill a task's memory."""
    texts = texts.fillna("")
    yield from (run for _, run in texts.groupby(texts.str.len().cumsum() // TOGETHER))


def _terms(texts: pd.Series, n: int, beginnings: set[str] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of ``n`` words of each text: positions of text and term, and the terms that the latter count.

    With ``beginnings``, only terms whose first ``n - 1`` words are among these.
    """
    texts = texts.to_numpy()
    words, names = pd.factorize(np.array(" ".join(texts).split(" "), dtype=object))
    text = np.repeat(np.arange(len(texts)), [t.count(" ") + 1 for t in texts])
    start, term, single = np.arange(len(words)), words, names
    for k in range(1, n):
        fits = start + k < len(words)
        fits[fits] = text[start[fits]] == text[start[fits] + k]
        if k == n - 1 and beginnings is not None:
            fits &= np.fromiter((name in beginnings for name in names), bool, len(names))[term]
        start, term = start[fits], term[fits]
        term, pairs = pd.factorize(term * len(single) + words[start + k])
        names = names[pairs // len(single)] + " " + single[pairs % len(single)]
    found = pd.unique(text[start] * max(len(names), 1) + term)
    return found // max(len(names), 1), found % max(len(names), 1), names


def _counts(doc_terms: DataFrame, n: int, beginnings: set[str] | None) -> DataFrame:
    """``(term, df)``: documents that hold each term of ``n`` words."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in _together(batch["words"]):
                _, term, names = _terms(texts, n, beginnings)
                yield pd.DataFrame({"term": names, "df": np.bincount(term, minlength=len(names))})

    counts = doc_terms.select("words").where("words <> ''").mapInPandas(partial, "term string, df long")
    return counts.groupBy("term").agg(F.sum("df").alias("df"))


def vocabulary(doc_terms: DataFrame, min_df: int = 3, vocab_size: int = 10_000) -> DataFrame:
    """``(term, df, weight)`` for the kept terms; ``N`` counts every document."""
    spark = doc_terms.sparkSession
    n_docs = doc_terms.select(F.count(F.lit(1))).scalar()
    kept: list[tuple[str, int]] = []
    for n in range(1, MAX_WORDS + 1):
        beginnings = {term for term, _ in kept if term.count(" ") == n - 2} if n > 1 else None
        counts = _counts(doc_terms, n, beginnings).where(F.col("df") >= min_df)
        best = counts.orderBy(F.col("df").desc(), F.col("term").asc()).limit(vocab_size).collect()
        kept = heapq.nsmallest(vocab_size, [*kept, *map(tuple, best)], key=lambda t: (-t[1], t[0]))
    weight = F.log((n_docs + F.lit(1)).cast("double") / (F.col("df") + F.lit(1)).cast("double"))
    return spark.createDataFrame(kept, "term string, df long").select("term", "df", weight.alias("weight"))


def best_terms(words: Column, vocab: DataFrame, top_n: int) -> Column:
    """The ``top_n`` heaviest vocabulary terms of a document's ``words``, heaviest first.

    Only terms with a positive weight count; ties break by term ascending.
    """
    rarest = vocab.where(F.col("weight") > 0).select("term", "df").collect()
    order = {term: i for i, (term, _) in enumerate(sorted(rarest, key=lambda r: (r["df"], r["term"])))}
    beginnings = {term.rpartition(" ")[0] for term in order}
    terms = np.array([*order, None], dtype=object)[:-1]

    def best(texts: pd.Series) -> pd.Series:
        found: list[list[str]] = []
        for run in _together(texts):
            parts = []
            for n in range(1, MAX_WORDS + 1):
                text, term, names = _terms(run, n, beginnings)
                place = np.fromiter((order.get(name, -1) for name in names), np.int64, len(names))[term]
                parts.append((text * len(terms) + place)[place >= 0])
            ranked = np.sort(np.concatenate(parts))
            ends = np.searchsorted(ranked, np.arange(len(run) + 1) * len(terms))
            found += [list(terms[ranked[a:min(a + top_n, b)] % len(terms)]) for a, b in zip(ends, ends[1:])]
        return pd.Series(found)

    # A filter on the terms would be moved below them, and look them up a second time, if Spark took this for deterministic.
    return F.pandas_udf(best, "array<string>").asNondeterministic()(words)


def ranked_terms(doc_terms: DataFrame, vocab: DataFrame, top_n: int) -> DataFrame:
    """``(id, rank, term, weight, df)``: each document's ``top_n`` heaviest terms."""
    best = doc_terms.select("id", F.posexplode(best_terms(F.col("words"), vocab, top_n)).alias("place", "term"))
    return best.join(F.broadcast(vocab), "term").select("id", (F.col("place") + 1).alias("rank"), "term", "weight", "df")


def keyword_arrays(ranked: DataFrame) -> DataFrame:
    """``(id, keywords)``: ranked terms gathered back into rank order."""
    return ranked.groupBy("id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]
        ).alias("keywords")
    )
