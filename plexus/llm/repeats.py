"""Passages that occur more than once in a corpus, found with suffix arrays.

Sorting all suffixes of a large corpus in one place is impossible, and most of
them are unique. So every string of ``length`` bytes is first filed under its
leading part: of all its parts of ``PART`` bytes, the one with the smallest
hash. Equal strings have the same leading part, wherever they stand. Strings in
a row with one leading part make up a segment. Segments whose leading part
occurs once hold no repeat, and equal segments repeat as a whole; neither needs
sorting. The others are gathered by leading part, and a suffix array over each
gathering puts equal strings side by side. A leading part that very many
segments share is too common to tell them apart, so these are filed anew under
longer parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.suffixes import suffix_array
from plexus.session import materialize

PART = 64
#: Leading parts at most this much shorter than the strings aren't made any longer.
SHORTER = 40
#: Bytes of segments that one suffix array takes in, unless a single leading part has more.
GATHERED_BYTES = 1 << 16
#: Segments of one leading part that a suffix array takes in; larger groups are filed under longer parts.
MOST_SEGMENTS = 2000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _part_hashes(raw: bytes, width: int) -> np.ndarray:
    """A hash of each part of ``width`` bytes, from running sums over the powers of a base."""
    size = len(raw)
    if len(_powers[0]) < size + 1:
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(2 * size + 1, factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)) * _powers[1][:size], out=sums[1:])
    found = (sums[width:] - sums[:-width]) * _powers[0][: size - width + 1]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def segments(raw: bytes, length: int, width: int = PART) -> Iterator[tuple[int, int, int]]:
    """Leading part, first start and number of starts for each segment of strings of ``length`` bytes.

    Leading parts have ``width`` bytes.
    """
    if len(raw) < length:
        return
    low = hashes = _part_hashes(raw, width)
    wide, reach = length - width + 1, 1
    while reach * 2 <= wide:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < wide:
        low = np.minimum(low[: len(low) - (wide - reach)], low[wide - reach :])
    # Of equal parts in a string the first one leads. A string that begins with its leading part is the last to hold
    # it there, so each occurrence has a segment of its own and no segment holds a string twice.
    starts = np.concatenate([[0], np.flatnonzero((low[1:] != low[:-1]) | (hashes[: len(low) - 1] == low[:-1])) + 1])
    counts = np.diff(np.append(starts, len(low)))
    yield from zip(low[starts].view(np.int64).tolist(), starts.tolist(), counts.tolist(), strict=True)


def repeated_starts(raw: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``starts`` begin a string of ``length`` bytes that begins at another of them too.

    The suffix array is built over the words, each taken as one symbol. A start
    inside a word belongs to the suffix after that word: among starts with the
    same rest of a word, neighbours in suffix order share the most. Text with
    less than a word in ``length`` bytes is sorted byte by byte.
    """
    codes = np.frombuffer(raw, np.uint8)
    edges = np.flatnonzero(codes <= 32) + 1
    bounds = np.concatenate([[0], edges, [len(raw)]]) if len(edges) and edges[-1] != len(raw) else np.concatenate([[0], edges])
    if len(bounds) < 2 or np.diff(bounds).max() >= length:
        bounds = np.arange(len(raw) + 1)
    words = [raw[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    rank = np.empty(len(bounds), np.int64)
    rank[suffix_array(words)] = np.arange(1, len(bounds))
    rank[-1] = 0
    after = np.searchsorted(bounds, starts, "right")
    ends = bounds[after]
    rest = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    names = {r: i for i, r in enumerate(dict.fromkeys(rest))}
    order = np.lexsort((rank[after], [names[r] for r in rest]))
    places = starts[order].tolist()
    same = np.array([raw[a : a + length] == raw[b : b + length] for a, b in zip(places, places[1:], strict=False)], dtype=bool)
    found = np.zeros(len(starts), bool)
    found[order[:-1][same]] = True
    found[order[1:][same]] = True
    return found


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and end of each run of true flags."""
    change = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(change[::2].tolist(), change[1::2].tolist(), strict=True))


def _scan(length: int, width: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, tag, raw in batch.itertuples(index=False):
                for part, start, n in segments(raw, length, width):
                    whole = xxhash.xxh3_64_intdigest(raw[start : start + n + length - 1])
                    rows.append((name, tag, part, whole - (1 << 63), start, n))
                if len(rows) > 200_000:
                    yield pd.DataFrame(rows, columns=["id", "tag", "part", "segment", "start", "n"])
                    rows = []
            yield pd.DataFrame(rows, columns=["id", "tag", "part", "segment", "start", "n"])

    return scan


def _sort(length: int):
    def settle(gathered: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        sizes = [len(raw) + 1 for _, _, raw in gathered]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        counts = [size - length for size in sizes]
        starts = np.concatenate([np.arange(at, at + n) for at, n in zip(offsets[:-1].tolist(), counts, strict=True)])
        found = repeated_starts(b"\n".join([raw for _, _, raw in gathered]) + b"\n", starts, length)
        pieces = np.split(found, np.cumsum(counts)[:-1])
        rows = [(part, seg, a, b) for (part, seg, _), flags in zip(gathered, pieces, strict=True) for a, b in _runs(flags)]
        return pd.DataFrame(rows, columns=["part", "segment", "first", "end"])

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gathered: list[tuple[int, int, bytes]] = []
        size, last = 0, None
        for batch in batches:
            for part, segment, raw in batch.itertuples(index=False):
                if part != last and size > GATHERED_BYTES:
                    yield settle(gathered)
                    gathered, size = [], 0
                gathered.append((part, segment, bytes(raw)))
                size, last = size + len(raw), part
        if gathered:
            yield settle(gathered)

    return sort


def _count_strings(pieces: DataFrame, length: int) -> DataFrame:
    """Starts of repeated strings in segments, found by counting each string, which no group size can overburden."""
    strings = pieces.select(
        "part", "segment", F.posexplode(F.expr(f"transform(sequence(1, n), i -> substring(raw, i, {length}))")).alias("first", "string")
    ).select("part", "segment", "first", F.xxhash64("string").alias("a"), F.xxhash64(F.lit(1), "string").alias("b"))
    counted = strings.join(strings.groupBy("a", "b").agg(F.count("*").alias("uses")).where("uses > 1"), ["a", "b"])
    return counted.select("part", "segment", "first", (F.col("first") + 1).alias("end"))


def find_repeats(docs: DataFrame, length: int = 200, most_segments: int = MOST_SEGMENTS, width: int = PART) -> DataFrame:
    """``id``, ``tag`` and ``starts`` of the texts that hold repeated strings of ``length`` bytes.

    ``docs`` has ``id``, ``tag`` and the bytes ``raw``; rows with equal ``id``
    and ``tag`` must have equal bytes. ``starts`` are runs (first, end) of the
    places where a string starts that also starts elsewhere, in the same text or
    another. ``width`` is the size of the leading parts.
    """
    if length < PART:
        raise ValueError(f"length must be {PART} or more")
    filed = docs.where(F.length("raw") >= length).select("id", "tag", "raw")
    filed = materialize(filed.mapInPandas(_scan(length, width), "id long, tag long, part long, segment long, start int, n int"), "segments")
    shared = filed.groupBy("part").agg(F.count("*").alias("uses")).where("uses > 1").select("part")
    filed = materialize(filed.join(shared, "part"), "shared-segments")

    distinct = filed.groupBy("part", "segment").agg(
        F.count("*").alias("uses"), F.min(F.struct("id", "tag", "start", "n")).alias("one")
    )
    groups = distinct.groupBy("part").agg(F.count("*").alias("segments"), F.min("uses").alias("least"))
    unsettled = distinct.join(groups.where("segments > 1 AND least = 1"), "part")
    wanted = unsettled.groupBy(F.col("one.id").alias("id"), F.col("one.tag").alias("tag")).agg(
        F.collect_list(F.struct("part", "segment", "segments", "one.start", "one.n")).alias("wanted")
    )
    pieces = docs.join(wanted, ["id", "tag"]).select("raw", F.explode("wanted").alias("of")).select(
        "of.part", "of.segment", "of.segments", "of.n", F.expr(f"substring(raw, of.start + 1, of.n + {length - 1})").alias("raw")
    )
    pieces = materialize(pieces, "segment-texts")
    result = "part long, segment long, first int, end int"
    sorted_out = (
        pieces.where(F.col("segments") <= most_segments).select("part", "segment", "raw")
        .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")
        .sortWithinPartitions("part", "segment").mapInPandas(_sort(length), result)
    )
    crowded = pieces.where(F.col("segments") > most_segments)
    if length - width > SHORTER and not crowded.isEmpty():
        again = crowded.select(F.col("part").alias("id"), F.col("segment").alias("tag"), "raw")
        again = find_repeats(again, length, most_segments, (width + length) // 2)
        spread = again.select(F.col("id").alias("part"), F.col("tag").alias("segment"), F.inline("starts"))
    else:
        spread = _count_strings(crowded, length)
    whole = distinct.where("uses > 1").select("part", "segment", F.lit(0).alias("first"), F.col("one.n").alias("end"))
    hits = whole.union(sorted_out).union(spread)
    return (
        filed.join(hits, ["part", "segment"])
        .groupBy("id", "tag")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end")).alias("end"))).alias("starts"))
    )


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with ``kept``, the bytes of each text that no repeated string covers, and ``n_spans`` removed runs.

    A string of ``length`` bytes is repeated if it also starts anywhere else in
    the corpus, and all its occurrences go. Null texts count as empty. Rows that
    repeat a document remove each other's text. Cutting may part the bytes of a
    character, so ``kept`` is binary. Columns named ``kept`` or ``n_spans`` are
    replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(
        F.struct("*").alias("_row"), F.coalesce(F.col("doc_id"), F.xxhash64(text)).alias("id"), F.hash(text).cast("long").alias("tag"), text.alias("text")
    )
    found = find_repeats(keyed.select("id", "tag", F.col("text").cast("binary").alias("raw")), length)

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts in batches:
            rows = []
            for text, runs in zip(texts, starts, strict=True):
                if text is None:
                    rows.append((None, 0))
                    continue
                raw, pieces, at, spans = text.encode(), [], 0, 0
                for first, end in sorted((r["first"], r["end"]) for r in runs):
                    if first > at or not spans:
                        pieces.append(raw[at:first])
                        spans += 1
                    at = max(at, end + length - 1)
                rows.append((b"".join([*pieces, raw[at:]]), spans))
            yield pd.DataFrame(rows, columns=["kept", "n_spans"])

    cutter = F.pandas_udf(cut, "kept binary, n_spans int")
    joined = keyed.join(found, ["id", "tag"], "left").withColumn("_cut", cutter(F.when(F.col("starts").isNotNull(), F.col("text")), "starts"))
    own = [F.col("_row")[c].alias(c) for c in docs.columns if c not in ("kept", "n_spans")]
    return joined.select(*own, F.coalesce("_cut.kept", F.col("text").cast("binary")).alias("kept"), F.col("_cut.n_spans").alias("n_spans"))
