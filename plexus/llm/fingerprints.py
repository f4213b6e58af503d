"""Document fingerprints by consistent weighted sampling.

Every sample picks one word of the text, so that two texts pick the same word
at the same weight with the probability of their generalised Jaccard similarity:
the sum of the smaller word counts over the sum of the larger. The share of
equal samples in two fingerprints estimates that similarity.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 64
#: Hexadecimal digits of one sample.
DIGITS = 8
_ENTRIES_AT_ONCE = 1 << 16
#: Few enough for their random numbers to stay in a processor's cache.
_WORDS_AT_ONCE = 512


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _draw(words: np.ndarray, counts: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word and sample: the value that the smallest of a text wins with, and the step of the word's weight.

    A word's random numbers depend on the word and the sample alone. ``r`` and
    ``c`` follow a gamma distribution of shape 2, ``b`` is uniform; ``t`` is the
    step of the word's weight on a grid with these.
    """
    stream = np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    first = _mix(words[:, None] + stream)
    second = _mix(first + np.uint64(0xD1B54A32D192ED03))
    part = lambda x, shift, bits: ((x >> np.uint64(shift)) & np.uint64((1 << bits) - 1)).astype(np.float32) + np.float32(0.5)
    r = -np.log(part(first, 0, 21) * part(first, 21, 21) / np.float32(2.0**42))
    log_c = np.log(-np.log(part(second, 0, 21) * part(second, 21, 21) / np.float32(2.0**42)))
    b = part(first, 42, 21) / np.float32(2.0**21)
    t = np.floor(np.log(counts.astype(np.float32))[:, None] / r + b)
    return log_c - r * (t - b + 1), t


def _print_bags(entries: Iterable[tuple[str, int]], bags: list[np.ndarray], samples: int) -> list[str]:
    """Fingerprints of texts whose words and counts are given as places in ``entries``."""
    found = np.zeros((len(bags), samples), np.uint32)
    filled = [i for i, own in enumerate(bags) if len(own)]
    if filled:
        names, numbers = zip(*entries, strict=True)
        words = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w in names], dtype=np.uint64)
        counts = np.array(numbers, dtype=np.int64)
        value, step = (np.empty((len(words), samples), np.float32) for _ in range(2))
        for i in range(0, len(words), _WORDS_AT_ONCE):
            block = slice(i, i + _WORDS_AT_ONCE)
            value[block], step[block] = _draw(words[block], counts[block], samples)
        best = np.array([bags[i][value[bags[i]].argmin(0)] for i in filled])
        steps = step[best, np.arange(samples)].astype(np.int64).astype(np.uint64)
        found[filled] = _mix(words[best] + steps * np.uint64(0x9E3779B97F4A7C15)).astype(np.uint32)
    return [row.tobytes().hex() for row in found.astype(">u4")]


def fingerprint_texts(texts: Sequence[str], samples: int = SAMPLES) -> list[str]:
    """Fingerprints of whole texts; words are parted by white space, and case doesn't count.

    Texts are taken together until they have ``_ENTRIES_AT_ONCE`` different
    words and counts, each of which is drawn once for all of them.
    """
    out: list[str] = []
    known: defaultdict[tuple[str, int], int] = defaultdict()
    known.default_factory = known.__len__
    bags: list[np.ndarray] = []
    for text in texts:
        bags.append(np.array([known[entry] for entry in Counter((text or "").lower().split()).items()], dtype=np.int64))
        if len(known) >= _ENTRIES_AT_ONCE:
            out += _print_bags(known, bags, samples)
            known.clear()
            bags = []
    return out + _print_bags(known, bags, samples)


def add_fingerprints(docs: DataFrame, names: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """``docs`` with the fingerprints of one or more text columns; ``names`` maps each text column to a new one.

    Null, empty and blank texts share one fingerprint. Versions of a text are
    best given together, since the words they share are then drawn once.
    """

    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = fingerprint_texts([text for texts in batch for text in texts], samples)
            yield pd.Series([found[i : i + len(names)] for i in range(0, len(found), len(names))], dtype="object")

    texts = F.array(*[F.coalesce(F.col(text), F.lit("")) for text in names])
    printed = docs.withColumn("_prints", F.pandas_udf(fingerprints, "array<string>")(texts))
    return printed.withColumns({name: F.col("_prints")[i] for i, name in enumerate(names.values())}).drop("_prints")


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples in two fingerprints, from 0 to 1."""
    same = F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda i: a.substr(i * DIGITS + 1, F.lit(DIGITS)) == b.substr(i * DIGITS + 1, F.lit(DIGITS)))
    return F.size(same) / F.lit(samples)


def in_ranges(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, Window]:
    """``docs`` cut into ranges of ``key``, and a window in which the next row is the next document.

    Each range also gets a copy of the first document of the range after it,
    and the last range that of the first, marked ``_border``; so each range can
    be worked on by itself. Rows without a key come last.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    cutter = Bucketizer(
        splits=[float("-inf"), *sorted(set(cuts)), float("inf")], inputCol="_key", outputCol="_range", handleInvalid="keep"
    )
    cut = cutter.transform(docs.withColumn("_key", F.col(key).cast("double"))).drop("_key")
    # One row for each range, so the window over all of them is small.
    firsts = cut.groupBy("_range").agg(F.min(key).alias("_first"))
    in_order = Window.partitionBy(F.lit(1)).orderBy("_range")
    around = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select(
        F.col("_range").alias("_of"), "_first", F.coalesce(F.lag("_range").over(in_order), F.max("_range").over(around)).alias("_to")
    )
    borders = cut.join(F.broadcast(firsts), (F.col("_range") == F.col("_of")) & F.col(key).eqNullSafe(F.col("_first")))
    borders = borders.select(*docs.columns, F.col("_to").alias("_range"), F.lit(True).alias("_border"))
    window = Window.partitionBy("_range").orderBy("_border", F.col(key).asc_nulls_last())
    return cut.withColumn("_border", F.lit(False)).unionByName(borders), window
