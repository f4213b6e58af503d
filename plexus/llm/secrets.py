"""Secrets in documents, found through a trigram index.

From each rule's pattern follow the trigrams that every match must hold. An
inverted index of these trigrams over the documents is intersected for each
rule, and only the documents left are searched with the pattern. A rule without
mandatory trigrams searches every document.
"""

from __future__ import annotations

from re import _constants as regex
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A kind of secret. ``value`` is the pattern's group that holds it and ``least`` the fewest characters in it."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 0


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)

#: Alternatives of one pattern, at most; beyond, a pattern's parts are taken as unknown text.
MOST_ALTERNATIVES = 64


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Lower-case trigrams of a pattern's matches: every match holds all trigrams of at least one set.

    None if some match can do without trigrams, so that nothing can be ruled out.
    """
    # Each alternative is the trigrams so far and the literal text that the next character continues.
    found = _extend([(frozenset(), "")], _parser.parse(pattern))
    clauses = {trigrams | _trigrams(text) for trigrams, text in found}
    if frozenset() in clauses:
        return None
    return sorted((c for c in clauses if not any(o < c for o in clauses)), key=sorted)


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _extend(found: list, parts) -> list:
    for kind, value in parts:
        before = found
        if kind is regex.LITERAL:
            found = [(t, s + chr(value).lower()) for t, s in found]
        elif kind is regex.SUBPATTERN:
            found = _extend(found, value[-1])
        elif kind is regex.BRANCH:
            found = [x for branch in value[1] for x in _extend(found, branch)]
        elif kind is regex.IN and all(k is regex.LITERAL for k, _ in value):
            found = [(t, s + chr(c).lower()) for t, s in found for _, c in value]
        elif kind is regex.MAX_REPEAT and value[:2] == (0, 1):
            found = found + _extend(found, value[2])
        elif kind is regex.MAX_REPEAT and value[0]:
            found = [(t | _trigrams(s), "") for t, s in _extend(found, value[2])]
        else:
            found = [(t | _trigrams(s), "") for t, s in found]
        found = list(dict.fromkeys(found))
        if len(found) > MOST_ALTERNATIVES:
            found = list(dict.fromkeys((t | _trigrams(s), "") for t, s in before))
    return found


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``trigram`` and ``doc_id`` of the documents that hold it in any case."""
    lowered = docs.select("doc_id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and the ``kinds`` of the rules whose trigram query the document meets.

    Rows of one doc_id are taken together, which may add candidates but loses none.
    """
    clauses = [
        (rule.kind, number, trigram, len(clause))
        for rule in rules for number, clause in enumerate(trigram_query(rule.pattern) or ()) for trigram in sorted(clause)
    ]
    wanted = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string, size int")
    postings = trigram_postings(docs, sorted({c[2] for c in clauses}))
    return (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("doc_id", "kind", "clause", "size").agg(F.count("*").alias("held"))
        .where("held >= size")
        .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))
    )


def _matches(rule: Rule, text: Column) -> Column:
    """Of each match in order: the characters before it since the last one, its own, and those of its value."""
    pattern = F.lit(rule.pattern)
    return F.when(F.regexp_like(text, pattern), F.zip_with(
        F.transform(F.split(text, rule.pattern, -1), F.length),
        F.arrays_zip(
            F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("own"),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value)), F.length).alias("value"),
        ),
        lambda gap, match: F.struct(gap.alias("gap"), match["own"].alias("own"), match["value"].alias("value")),
    ))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row: array of ``kind``, ``start`` and ``end`` in code points.

    Matches of one kind don't overlap; those of different kinds may. The array
    is sorted by start, then by the order of the rules, and empty for null,
    empty or harmless texts. Repeated rows are searched one by one.
    """
    found = candidates(docs, rules)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("_row"))
    rows = rows.join(found.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    searched = []
    for order, rule in enumerate(rules):
        matches = _matches(rule, F.col("text"))
        if trigram_query(rule.pattern):
            matches = F.when(F.array_contains("kinds", rule.kind), matches)
        searched.append(F.struct(F.lit(order).alias("order"), matches.alias("matches")))
    each = (
        rows.select("_row", "doc_id", F.explode(F.array(*searched)).alias("rule"))
        .select("_row", "doc_id", "rule.order", F.posexplode_outer("rule.matches").alias("at", "match"))
        .where("match IS NOT NULL OR order = 0")
        .repartition("_row")
    )
    so_far = Window.partitionBy("_row", "order").orderBy("at")
    least = F.element_at(F.array(*[F.lit(r.least) for r in rules]), F.col("order") + 1)
    kind = F.element_at(F.array(*[F.lit(r.kind) for r in rules]), F.col("order") + 1)
    # The text after the last match has no match of its own.
    placed = each.withColumn("end", F.sum(F.col("match.gap") + F.coalesce("match.own", F.lit(0))).over(so_far))
    span = F.struct((F.col("end") - F.col("match.own")).alias("start"), "order", kind.alias("kind"), "end")
    return (
        placed.groupBy("_row", "doc_id")
        .agg(F.array_sort(F.collect_list(F.when(F.col("match.value") >= least, span))).alias("spans"))
        .select("doc_id", F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("secrets"))
    )
