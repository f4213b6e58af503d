"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, which are eight bytes at eight positions. If two
fingerprints differ in at most ``max_bits`` bits, at least ``8 - max_bits`` of
their positional bytes are equal. The inverted index therefore posts every
distinct fingerprint under each set of that many positions with the bytes found
there: two fingerprints meet in a posting exactly if they reach the guaranteed
number of equal bytes, so the index does the counting for all pairs at once.
What meets is verified by its differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.operators.components import connected_components
from plexus.session import materialize


def simhash(text: str, shingle_words: int = 3) -> int:
    """64-bit fingerprint of a text's word shingles as a signed integer.

    Words are separated by ASCII white space, and A-Z count as a-z. A bit is
    set if more than half the shingles' hashes have it, repeats included. A
    text of fewer words is one shingle; a text without words gets 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    last = ends[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_digest
    raw = b"".join([digest(joined[a : b - 1], 42) for a, b in zip(starts, last, strict=False)])
    bits = np.unpackbits(np.frombuffer(raw, np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(0, dtype=np.int64) * 2 > len(bits)
    return int(np.packbits(majority).view(">i8")[0])


def add_simhash(docs: DataFrame, shingle_words: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as a long; null texts count as empty."""

    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return docs.withColumn(name, F.pandas_udf(fingerprints, "long")(F.coalesce(F.col(text), F.lit(""))))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _link_posting(members: list, flips: list[int]) -> list[tuple[int, int]]:
    """Links that connect whatever is connected in one posting, without listing all its pairs.

    Looks up the possible neighbours of each member instead of comparing pairs,
    so a dense posting takes time in proportion to its members.
    """
    names = {m["fingerprint"]: m["doc_id"] for m in members}
    links = []
    while names:
        at, name = names.popitem()
        reached = [at]
        while reached:
            at = reached.pop()
            for flip in flips:
                other = names.pop(at ^ flip, None)
                if other is not None:
                    links.append((name, other))
                    reached.append(at ^ flip)
    return links


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` between the ``doc_id`` of distinct fingerprints at most ``max_bits`` bits apart.

    The links connect the same documents as all such pairs would. A posting
    holds at most ``2 ** (8 * max_bits)`` members, however many documents there are.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    free = [sum(0xFF << 8 * p for p in positions) for positions in combinations(range(8), max_bits)]
    keys = F.array(*[
        F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(_signed(~mask % (1 << 64)))).alias("bytes"))
        for i, mask in enumerate(free)
    ])
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = (
        prints.repartition(partitions, "fingerprint")  # the few bytes read here become many postings
        .select("fingerprint", "doc_id", F.explode(keys).alias("key"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("fingerprint", "doc_id")).alias("members"))
        .where(F.size("members") > 1)
        .select("key.positions", "members")
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flips = [
            [_signed(sum(1 << b for b in chosen))
             for n in range(1, max_bits + 1)
             for chosen in combinations([b for b in range(64) if mask >> b & 1], n)]
            for mask in free
        ]
        for batch in batches:
            found = [x for p, m in zip(batch["positions"], batch["members"], strict=True) for x in _link_posting(m, flips[p])]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return postings.mapInPandas(links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints are at most ``max_bits`` bits apart are
    linked, directly or through others; ``component_id`` is the smallest
    doc_id so reached, its own included. Texts without words share one
    fingerprint and are linked like any other. Rows without a doc_id keep
    their place in the result but link nothing unless a document with a doc_id
    has the same fingerprint.
    """
    prints = materialize(add_simhash(docs.select("doc_id", "text"), shingle_words).drop("text"), "fingerprints")
    named = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    named = materialize(named, "distinct-fingerprints")
    groups = connected_components(link_fingerprints(named.where("doc_id IS NOT NULL"), max_bits))
    named = named.join(groups, named["doc_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: one with the smallest doc_id.

    Every row counts by its own text, so rows that repeat a doc_id or have none
    are copies like any other; a row without a doc_id stays only if its whole
    group has none.
    """
    rows = docs.select(F.struct("*").alias("_doc"), "doc_id", "text", F.monotonically_increasing_id().alias("_row"))
    rows = materialize(add_simhash(rows, shingle_words).drop("text"), "fingerprinted")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    prints = materialize(rows.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(prints.select("fingerprint", F.col("fingerprint").alias("doc_id")), max_bits))
    kept = (
        prints.join(groups, prints["fingerprint"] == groups["node"], "left")
        .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first")).select("first._row")
    )
    copies = rows.select("_row").join(kept, "_row", "left_anti")
    return rows.join(copies, "_row", "left_anti").select("_doc.*")
