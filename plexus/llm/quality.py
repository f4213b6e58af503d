"""Quality scores by compression.

A text compresses better with a dictionary of texts like itself. Two
zstandard dictionaries, one trained on good and one on bad labelled text,
compress each whole text. The normalised difference of the two sizes, read
together with how far the text shrinks at all, becomes a calibrated score.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.labelled import fit_sigmoid, sigmoid

# Long texts are compressed piece by piece: a long window would favour them for their length alone.
PIECE = 8192


def _pieces(text: str, size: int = PIECE) -> list[bytes]:
    raw = text.encode()
    return [raw[i : i + size] for i in range(0, len(raw), size)]


def build_dictionary(texts: Sequence[str], size: int, level: int) -> bytes:
    """A dictionary trained on pieces of the texts; plain text where there are too few to train on."""
    samples = [p for t in texts for p in _pieces(t, PIECE // 2)]
    try:
        return zstandard.train_dictionary(size, samples, level=level).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _compressors(model: dict) -> list[zstandard.ZstdCompressor]:
    made = []
    for side in ("good", "bad"):
        known = zstandard.ZstdCompressionDict(model[side])
        if model[side]:
            known.precompute_compress(level=model["level"])
        made.append(zstandard.ZstdCompressor(
            level=model["level"], dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False
        ))
    return made


def measure(text: str, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, float, float]:
    """The difference of the sizes per byte of text and per compressed byte, and the log of the compression."""
    pieces = _pieces(text)
    length = sum(map(len, pieces)) + 16
    good, bad = (sum(len(c.compress(p)) for p in pieces) + 1 for c in compressors)
    return (bad - good) / length, (bad - good) / (bad + good), math.log((good + bad) / length)


def fit(texts: Sequence[str], labels: np.ndarray, dictionary_bytes: int = 65536, level: int = 3) -> dict:
    """Dictionaries from one half of the labelled texts and the calibration from the other half.

    A hash of the text decides the half, so copies of a text are never in both.
    """
    model: dict = {"level": level}
    half = np.array([zlib.crc32(t.encode()) % 2 for t in texts], dtype=bool)
    for side, value in (("good", 1), ("bad", 0)):
        own = [t for t, y, later in zip(texts, labels, half, strict=True) if y == value and not later]
        model[side] = build_dictionary(own, dictionary_bytes, level)
    compressors = _compressors(model)
    x = np.array([measure(t, compressors) for t, later in zip(texts, half, strict=True) if later]).reshape(-1, 3)
    return model | {"curve": fit_sigmoid(x, labels[half])}


def score_quality(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """``docs`` with ``quality_score``: 0 to 1 for every row, from its whole text.

    Null texts count as empty, and all empty texts get the same score. A column
    of the name ``quality_score`` is replaced; other columns and repeated rows
    stay as they are.
    """

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = _compressors(model)
        for batch in batches:
            yield batch.map(lambda t: sigmoid(measure(t, compressors), model["curve"])).astype("float64")

    scorer = F.pandas_udf(scores, "double")
    return docs.withColumn("quality_score", scorer(F.coalesce(F.col(text), F.lit(""))))
