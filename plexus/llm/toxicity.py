"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits count as the
letters they stand for. One Aho-Corasick automaton then finds every lexicon
term and every exception phrase in a single pass over the whole text. The
weights of the hits outside exception phrases, per length of text, become a
calibrated score.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plexus.llm.labelled import fit_sigmoid, sigmoid

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухікмтвнԁѕјԛԝαεορτυικνχ", "aeopcyxikmtbhdsjqwaeoptuikvx", strict=True))
# Digits and signs that stand for letters inside words.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
# Harmless phrases that hold words of abuse.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "take out the trash", "clown fish", "class clown",
    "pond scum", "soap scum", "sore loser", "stupid question",
)

_FOLD = {c: " " for c in range(128) if not chr(c).isalnum()}
_FOLD |= {ord(a): b for a, b in (LOOKALIKES | SUBSTITUTES).items()}
_FOLD |= {c: None for c in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}  # invisible characters


def fold(text: str) -> str:
    """Lower-case text with look-alikes and digits as letters, and a space for every other ASCII sign.

    Full-width and mathematical letters become plain ones, and accents go.
    """
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return f" {text.lower().translate(_FOLD)} "


def learn_lexicon(
    texts: Iterable[str], labels: np.ndarray, *, min_contexts: int = 8, min_weight: float = 2.5,
    stem_lengths: Sequence[int] = (4, 5, 6),
) -> dict[str, float]:
    """Terms that mark toxic texts, with their log-odds as weights.

    A term is a whole word (``" word "``) or the stem of a word family
    (``" stem"``). It must precede at least ``min_contexts`` different words in
    toxic texts: a word that always stands in the same sentence shows a copied
    passage, not abuse.
    """
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    contexts: dict[str, set[str]] = defaultdict(set)
    forms: dict[str, Counter] = defaultdict(Counter)
    for text, label in zip(texts, labels, strict=True):
        words = fold(text).split()
        terms = {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in stem_lengths if len(w) > n}
        seen[int(label)].update(terms)
        if label:
            for word, after in zip(words, [*words[1:], ""], strict=True):
                contexts[f" {word} "].add(after)
                for n in stem_lengths:
                    if len(word) > n:
                        contexts[f" {word[:n]}"].add(after)
                        forms[f" {word[:n]}"][word] += 1
    toxic, clean = labels.sum() + 1, len(labels) - labels.sum() + 1
    lexicon: dict[str, float] = {}
    for term in sorted(contexts, key=lambda t: (t.endswith(" "), len(t), t)):
        weight = math.log((seen[1][term] + 0.5) / toxic) - math.log((seen[0][term] + 0.5) / clean)
        if len(contexts[term]) < min_contexts or weight < min_weight:
            continue
        if term in forms and max(forms[term].values()) * 2 > sum(forms[term].values()):
            continue  # one word makes up the family, so it enters whole
        if not any(term[:n] in lexicon for n in range(2, len(term))):
            lexicon[term] = round(weight, 4)
    return lexicon


def build_automaton(lexicon: dict[str, float], exceptions: Sequence[str] = EXCEPTIONS) -> ahocorasick.Automaton:
    """Automaton over folded text; an exception phrase has no weight and clears the hits inside it."""
    automaton = ahocorasick.Automaton()
    for term, weight in lexicon.items():
        automaton.add_word(term, (len(term), weight))
    for phrase in exceptions:
        folded = " ".join(["", *fold(phrase).split(), ""])
        automaton.add_word(folded, (len(folded), None))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Log of the lexicon weight per thousand characters of the text, 0 without hits."""
    if not text or not len(automaton):
        return 0.0
    hits, excused = {}, set()
    # A 1 stands for an i or an l, so texts with one are read both ways.
    for reading in {text, text.replace("1", "l")}:
        for end, (length, weight) in automaton.iter(fold(reading)):
            if weight is None:
                excused.add((end - length + 1, end))
            else:
                hits[end - length + 1, end] = weight
    # Of the phrases that start up to a place, how far the longest reaches.
    phrases = sorted(excused)
    reach = list(accumulate((end for _, end in phrases), max))
    inside = lambda start, end: (i := bisect_right(phrases, (start, math.inf))) and reach[i - 1] >= end
    weight = sum(w for at, w in sorted(hits.items()) if not inside(*at))
    return math.log1p(1000 * weight / (len(text) + 200))


def fit(texts: Sequence[str], labels: np.ndarray, exceptions: Sequence[str] = EXCEPTIONS) -> dict:
    """Lexicon and calibration from labelled texts."""
    lexicon = learn_lexicon(texts, labels)
    automaton = build_automaton(lexicon, exceptions)
    x = np.array([[density(t, automaton)] for t in texts]).reshape(-1, 1)
    return {"lexicon": lexicon, "exceptions": tuple(exceptions), "curve": fit_sigmoid(x, labels)}


def score_toxicity(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``: 0 to 1 for every row, from its whole text.

    Null texts count as empty, and an empty text gets the score of a text
    without hits. A column of the name ``toxicity`` is replaced; other columns
    and repeated rows stay as they are.
    """

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = build_automaton(model["lexicon"], model["exceptions"])
        for batch in batches:
            yield batch.map(lambda t: sigmoid((density(t, automaton),), model["curve"])).astype("float64")

    scorer = F.pandas_udf(scores, "double")
    return docs.withColumn("toxicity", scorer(F.coalesce(F.col(text), F.lit(""))))
