"""Column expressions for cleaning, tokenizing and filtering question text.

Everything here is a built-in Spark expression evaluated inside the JVM, except
:func:`unescape_html`, which needs the HTML5 entity table of Python's standard
library and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plexus.functions.exprs import let

# Extra words dropped from forum text on top of the engine's English list.
FORUM_EXTRA_STOP_WORDS = ["reddit", "ask", "question", "thanks", "please"]

# Whole words that disqualify an exploitation-zone keyword.
GENERIC_WORD_BLOCKLIST = ["oh", "much", "want", "one", "thing", "dont", "find", "please", "thanks"]

_stop_words_cache: list[str] | None = None


def default_stop_words() -> list[str]:
    """Spark's 181-word English stop list plus the forum extras, in that order."""
    global _stop_words_cache
    if _stop_words_cache is None:
        from pyspark.ml.feature import StopWordsRemover

        words = list(StopWordsRemover.loadDefaultStopWords("english"))
        words += [w for w in FORUM_EXTRA_STOP_WORDS if w not in words]
        _stop_words_cache = words
    return list(_stop_words_cache)


def clean_text(col: Column) -> Column:
    """Delete all but ASCII letters, digits and ASCII white space, then lowercase.

    Java's named classes mean just these, and match several times faster than a
    list of ranges.
    """
    return F.lower(F.regexp_replace(col, r"[^\p{Alnum}\s]+", ""))


def choose_text(body: Column, title: Column) -> Column:
    """The body when cleaning leaves any of it, else the title; neither is cleaned yet.

    A null body falls back to the title; a blank body does not. Only the text
    chosen has to be cleaned then, and only once.
    """
    return F.when(body.rlike(r"[\p{Alnum}\s]"), body).otherwise(title)


def remove_words(tokens: Column, words: list[str]) -> Column:
    """Drop listed words from a token array, keeping order and repeats.

    ``isin`` looks each token up in a hash set, where a search of an array
    would compare it with every word.
    """
    return F.filter(tokens, lambda t: t.isNotNull() & ~t.isin(words))


def whitespace_tokens(text: Column) -> Column:
    """Split cleaned text on white space and drop empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def alnum_tokens(text: Column) -> Column:
    """Maximal runs of ASCII letters and digits, lowercased; null text gives []."""
    runs = F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), 0)
    return F.coalesce(F.transform(runs, lambda t: F.lower(t)), F.array().cast("array<string>"))


def grams(tokens: Column, n: int) -> Column:
    """Space-joined n-grams of consecutive tokens; too few tokens give [].

    ``tokens`` must be a column reference or a lambda variable: a lambda
    re-evaluates any other expression it references for every element.
    """
    size = F.size(tokens)
    joined = F.transform(
        F.sequence(F.lit(0), size - n),
        lambda i: F.concat_ws(" ", *[F.get(tokens, i + k) for k in range(n)]),
    )
    return F.when(size >= n, joined).otherwise(F.array().cast("array<string>"))


def all_terms(tokens: Column) -> Column:
    """Distinct unigrams, bigrams and trigrams of a token array."""
    return let(tokens, lambda t: F.array_distinct(F.concat(t, grams(t, 2), grams(t, 3))))


def keep_long_terms(terms: Column, min_length: int = 4) -> Column:
    """Keep terms of at least ``min_length`` characters that are not all digits."""
    return F.filter(terms, lambda t: (F.length(t) >= min_length) & ~t.rlike("^[0-9]+$"))


def drop_blocked_terms(terms: Column, words: list[str] | None = None) -> Column:
    """Drop terms containing any listed whole word (``one piece`` goes, ``someone`` stays)."""
    words = GENERIC_WORD_BLOCKLIST if words is None else words
    pattern = r"\b(" + "|".join(words) + r")\b"
    return F.filter(terms, lambda t: ~t.rlike(pattern))


def map_values(col: Column, mapping: dict[str, str], default: str | None = "Other") -> Column:
    """Case-sensitive lookup; unknown and null keys give the default."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    looked_up = F.try_element_at(F.create_map(*pairs), col)
    return F.coalesce(looked_up, F.lit(default)) if default is not None else looked_up


def content_id(col: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text: a stable id for a question."""
    return F.md5(F.encode(col, "UTF-8"))


def epoch_to_timestamp(col: Column, keep_fraction: bool) -> Column:
    """Epoch seconds to a UTC timestamp, truncated to whole seconds or kept to microseconds."""
    if keep_fraction:
        return F.timestamp_micros(F.round(col * F.lit(1_000_000)).cast("long"))
    return F.timestamp_seconds(col.cast("long"))


def strip_text(col: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, r"^[\p{IsWhite_Space}\x1c-\x1f]+|[\p{IsWhite_Space}\x1c-\x1f]+$", "")


def _unescape_value(value):
    if value is None:
        return None
    return html.unescape(value) if "&" in value else value


@F.pandas_udf(T.StringType())
def unescape_html(values: pd.Series) -> pd.Series:
    """Decode HTML character references once, by the HTML5 rules; nulls stay null."""
    return values.map(_unescape_value)


@F.pandas_udf(T.ArrayType(T.StringType()))
def unescape_html_array(values: pd.Series) -> pd.Series:
    """:func:`unescape_html` applied to every element of a string array."""
    return values.map(lambda arr: None if arr is None else [_unescape_value(v) for v in arr])
