"""TextRank keywords of short texts, computed inside each row on the JVM.

Each text's word graph is tiny, so instead of a shuffle per PageRank round the
whole computation stays inside the row: vertices are the distinct tokens,
edges join tokens adjacent in the token sequence, and a fixed number of
rounds of ``s(v) = (1 - d) + d * sum(s(u) / degree(u))`` runs as an
``aggregate`` over the round numbers. Work is linear in the number of rows and
needs no exchange, so it scales with the executors (Mihalcea and Tarau, 2004).

Intermediate arrays are bound with :func:`let`, so each is computed once per
row and never re-evaluated inside the per-element lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plexus.functions.exprs import let


def _adjacent_pairs(toks: Column) -> Column:
    pairs = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.size(toks) - 2),
            lambda i: F.struct(F.get(toks, i).alias("a"), F.get(toks, i + 1).alias("b")),
        ),
        lambda p: p["a"] != p["b"],
    )
    return F.when(F.size(toks) >= 2, pairs).otherwise(
        F.array().cast("array<struct<a:string,b:string>>")
    )


def _neighbours(vertices: Column, pairs: Column) -> Column:
    return F.transform(
        vertices,
        lambda v: F.array_distinct(
            F.transform(
                F.filter(pairs, lambda p: (p["a"] == v) | (p["b"] == v)),
                lambda p: F.when(p["a"] == v, p["b"]).otherwise(p["a"]),
            )
        ),
    )


def textrank_top(tokens: Column, top_n: int = 3, rounds: int = 30, damping: float = 0.85,
                 decimals: int = 6) -> Column:
    """The ``top_n`` best tokens by TextRank, best first.

    Ties break by token ascending after rounding scores to ``decimals``
    places; an isolated token scores ``1 - damping``; no tokens give ``[]``.
    """
    base = F.lit(1.0 - damping)
    d = F.lit(damping)

    def rank(toks: Column) -> Column:
        return let(F.array_distinct(toks), lambda v: let(
            _neighbours(v, _adjacent_pairs(toks)), lambda nbr: let(
                F.transform(nbr, lambda ns: F.transform(ns, lambda u: F.array_position(v, u).cast("int"))),
                lambda idx: let(
                    F.transform(nbr, lambda ns: F.size(ns).cast("double")),
                    lambda deg: _top(v, _scores(v, idx, deg)),
                ),
            ),
        ))

    def _scores(v: Column, idx: Column, deg: Column) -> Column:
        def one_round(scores: Column, _round: Column) -> Column:
            return F.transform(
                idx,
                lambda ns: base + d * F.aggregate(
                    ns, F.lit(0.0), lambda acc, u: acc + F.element_at(scores, u) / F.element_at(deg, u)
                ),
            )

        start = F.transform(v, lambda _: F.lit(1.0))
        return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, one_round)

    def _top(v: Column, scores: Column) -> Column:
        return let(scores, lambda s: F.transform(
            F.slice(
                F.sort_array(
                    F.transform(v, lambda t, j: F.struct(
                        (-F.round(F.get(s, j), decimals)).alias("neg"), t.alias("tok")))
                ),
                1,
                top_n,
            ),
            lambda z: z["tok"],
        ))

    return let(F.coalesce(tokens, F.array().cast("array<string>")), rank)
