"""Benchmark passages in documents.

A document holds a benchmark window if all the window's words follow one
another in it. The search is a prefix-filtered join: each window is indexed
under its rarest word alone, since a document without that word can't hold the
window. Where the word occurs, its place in the window says where the window
would begin and end; if that lies inside the document, the words are compared.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.session import materialize

# ASCII signs other than letters and digits part words; A-Z count as a-z.
_WORDS = bytes(
    c | 0x20 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)

RESULT = "n_words long, n_hit long, spans array<int>, items array<string>"


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORDS).split()


def item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of about ``block_words`` words, so that a block's size is bounded."""
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    items = benchmark.where(F.col("text").isNotNull()).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for name, text in items.toLocalIterator():
        words = words_of(text)
        if words:
            block.append((name, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def word_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of the vocabulary occurs in all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update([w for w in words_of(text) if w in vocabulary])
        yield pd.DataFrame({"word": list(total), "n": list(total.values())})

    counted = docs.where(F.col("text").isNotNull()).select("text").mapInPandas(count, "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def index_windows(block: list[tuple[str, list[bytes]]], counts: dict[bytes, int], window: int) -> tuple[dict, dict]:
    """Windows with the items that hold them, and (place, length) of windows under their rarest word."""
    windows: dict[tuple, set[str]] = defaultdict(set)
    for name, words in block:
        for i in range(max(1, len(words) - window + 1)):
            windows[tuple(words[i : i + window])].add(name)
    prefixes: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
    for words in windows:
        rarest = min(words, key=lambda w: (counts.get(w, 0), w))
        prefixes[rarest].add((words.index(rarest), len(words)))
    return dict(windows), {w: sorted(places) for w, places in prefixes.items()}


def find_windows(words: list[bytes], windows: dict, prefixes: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """Spans of words that hold a window, and the items whose windows occur."""
    spans, items = [], set()
    for i in [i for i, w in enumerate(words) if w in prefixes]:
        for place, length in prefixes[words[i]]:
            start = i - place
            if start >= 0 and start + length <= len(words):
                found = windows.get(tuple(words[start : start + length]))
                if found:
                    spans.append((start, start + length))
                    items |= found
    return spans, items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 1_000_000) -> DataFrame:
    """``docs`` with ``contamination``: a struct of what benchmark windows cover in each whole text.

    ``n_words`` counts the text's words, ``n_hit`` those inside a window;
    ``spans`` lists the first word and the end of each covered run, one after
    the other, and ``items`` the sorted ids of the items found. A window is
    ``window`` consecutive words of an item, or the whole item if it is
    shorter. Only one block of items is sent to the tasks at a time; a larger
    benchmark takes another pass over the documents for each block. Null texts
    and items without words hold nothing; an item without an id is called "".
    A column of the name ``contamination`` is replaced; other columns and
    repeated rows stay as they are.
    """
    found = docs.withColumn("contamination", F.expr(
        "named_struct('spans', cast(array() as array<int>), 'items', cast(array() as array<string>))"
    ))
    passes = 0
    for block in itertools.chain(item_blocks(benchmark, block_words), [[]]):
        if passes and not block:
            break
        if passes:
            found = materialize(found, "contamination")
        counts = word_counts(docs, {w for _, words in block for w in words}) if block else {}
        shared = docs.sparkSession.sparkContext.broadcast(index_windows(block, counts, window))
        found = found.withColumn(
            "contamination", _search(shared)(F.coalesce("text", F.lit("")), "contamination.spans", "contamination.items")
        )
        passes += 1
    return found


def _search(shared: Broadcast):
    """Column function that adds one block's hits to those of the blocks before it."""

    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        windows, prefixes = shared.value
        for texts, before, held in batches:
            rows = []
            for text, flat, names in zip(texts, before, held, strict=True):
                words = words_of(text)
                spans, items = find_windows(words, windows, prefixes)
                merged = merge_spans([*spans, *zip(flat[::2], flat[1::2], strict=True)])
                rows.append((
                    len(words), sum(b - a for a, b in merged), [x for span in merged for x in span], sorted({*names, *items})
                ))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

    return F.pandas_udf(search, RESULT)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that hold a benchmark window."""
    return find_contamination(docs, benchmark, window).where("contamination.n_hit = 0").select(docs.columns)
