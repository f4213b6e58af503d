"""Rules that reject junk text: counts of words and repeats, and compression bands.

zstandard shrinks prose of a given length to a narrow range of sizes. Text far
below that range repeats itself; text far above it is random characters, such
as encoded data. Short texts shrink less than long ones, so the limits depend
on the length. Fixed chunks are measured too, since a long document can hide
repetition in one part and noise in another while its whole looks normal.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: From this many bytes on: the lowest and the highest compressed size per byte that prose of any script has.
BANDS = ((0, 0.30, 1.20), (256, 0.30, 0.90), (1024, 0.25, 0.80), (4096, 0.20, 0.70), (16384, 0.15, 0.65))
#: Bytes of a chunk. Only full chunks are measured.
CHUNK = 4096

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_FIELDS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "ratio": "double", "n_chunks": "long", "n_bad_chunks": "long", "in_bands": "boolean",
}


def repeated_words(words: Sequence[str], window: int = 3) -> int:
    """Words that lie in a run of ``window`` words found more than once in the text."""
    runs = list(zip(*(words[i:] for i in range(window)), strict=False))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    covered = end = 0
    for at, run in enumerate(runs):
        if counts[run] > 1:
            covered += at + window - max(at, end)
            end = at + window
    return covered


def _counts(text: str) -> tuple[int, ...]:
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return (
        len(words), sum(map(len, words)), sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
    )


def _inside(ratio: float, length: int, bands: Sequence[tuple[int, float, float]]) -> bool:
    _, low, high = bands[max(0, bisect_right(bands, length, key=lambda b: b[0]) - 1)]
    return low <= ratio <= high


def compression(
    text: str, compressor: zstandard.ZstdCompressor, bands: Sequence[tuple[int, float, float]] = BANDS, chunk: int = CHUNK,
    bad_chunks: float = 0.25,
) -> tuple[float | None, int, int, bool]:
    """Compressed size per byte, full chunks, those outside their band, and whether the text passes."""
    raw = text.encode()
    if not raw:
        return None, 0, 0, True
    ratio = len(compressor.compress(raw)) / len(raw)
    starts = range(0, len(raw) - chunk + 1, chunk)
    bad = sum(not _inside(len(compressor.compress(raw[i : i + chunk])) / chunk, chunk, bands) for i in starts)
    return ratio, len(starts), bad, _inside(ratio, len(raw), bands) and bad <= bad_chunks * len(starts)


def apply_quality_rules(
    docs: DataFrame, *, text: str = "text", min_words: int = 50, max_repeat_percent: int = 50,
    bands: Sequence[tuple[int, float, float]] = BANDS, chunk: int = CHUNK, bad_chunks: float = 0.25, level: int = 3,
) -> DataFrame:
    """``docs`` with the struct ``rules``: what was counted, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words, or with
    more than ``max_repeat_percent`` of its words in repeated runs of three. One
    that passes is kept if the compression of its whole text, and of all but a
    share of ``bad_chunks`` of its chunks, lies in the band for its length. Null
    and empty texts have no words, so they fail; their ratio is null. A column
    named ``rules`` is replaced; other columns and repeated rows stay.
    """
    bands = sorted(bands)

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=level, write_content_size=False, write_checksum=False, write_dict_id=False)
        for batch in batches:
            rows = [_counts(t) + compression(t, compressor, bands, chunk, bad_chunks) for t in batch]
            yield pd.DataFrame(rows, columns=list(_FIELDS))

    measured = F.pandas_udf(measure, ", ".join(f"{n} {t}" for n, t in _FIELDS.items()))
    failed = F.expr(f"rules.n_words < {min_words} OR 100 * rules.n_repeat_words > {max_repeat_percent} * rules.n_words")
    return (
        docs.withColumn("rules", measured(F.coalesce(F.col(text), F.lit(""))))
        .withColumn("rules", F.struct("rules.*", failed.alias("base_failed"), (~failed & F.col("rules.in_bands")).alias("kept")))
    )
