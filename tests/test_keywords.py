import re
import time

import pytest
from pyspark.sql import functions as F

from plexus.functions import text as tx
from plexus.functions.textrank import textrank_top
from plexus.operators import keywords

DOCS = [
    (1, "Black holes bend light!"),
    (2, "Do black holes emit light?"),
    (3, "black holes and a cat"),
    (4, "light light light cat"),
    (5, "cat 2024 light"),
    (6, "Thanks, Reddit"),
]


def _ranked(spark, top_n):
    docs = spark.createDataFrame(DOCS, "id long, text string").withColumn("doc_text", tx.clean_text(F.col("text")))
    terms = keywords.document_terms(docs, "id", "doc_text")
    vocab = keywords.vocabulary(terms, min_df=3)
    return vocab, keywords.ranked_terms(terms, vocab, top_n)


def test_vocabulary_weights(spark):
    vocab, _ = _ranked(spark, 4)
    got = {r["term"]: round(r["weight"], 6) for r in vocab.collect()}
    assert got == {"black": 0.559616, "black holes": 0.559616, "cat": 0.559616, "holes": 0.559616,
                   "light": 0.336472}


@pytest.mark.parametrize("top_n, expected", [
    (4, {1: ["black", "black holes", "holes", "light"], 2: ["black", "black holes", "holes", "light"],
         3: ["black", "black holes", "holes"], 4: ["light"], 5: ["light"]}),
    (3, {1: ["black", "black holes", "holes"], 2: ["black", "black holes", "holes"],
         3: ["black", "black holes"], 4: ["light"], 5: ["light"]}),
])
def test_top_terms_then_length_filter(spark, top_n, expected):
    _, ranked = _ranked(spark, top_n)
    arrays = keywords.keyword_arrays(ranked).select("id", tx.keep_long_terms(F.col("keywords")).alias("k"))
    got = {r["id"]: r["k"] for r in arrays.collect() if r["k"]}
    assert got == expected


def test_only_terms_that_begin_with_a_kept_term_are_counted(spark):
    import random

    rng = random.Random(3)
    # Made-up words; "all" is in every document, so terms that begin with it outweigh it.
    texts = ["all " + " ".join(rng.choice("pqrstuvw") for _ in range(rng.randint(0, 9))) for _ in range(60)]
    grams = [{" ".join(w[i:i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)} for w in map(str.split, texts)]
    counts = {t: sum(t in g for g in grams) for t in set().union(*grams)}
    best = sorted((t for t in counts if counts[t] >= 3), key=lambda t: (-counts[t], t))
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    terms = keywords.document_terms(docs, "id", "text", stop_words=[])
    for size in (5, 12, 40, 10_000):
        vocab = keywords.vocabulary(terms, vocab_size=size)
        assert [(r["term"], r["df"]) for r in vocab.collect()] == [(t, counts[t]) for t in best[:size]]
        heavy = [t for t in best[:size] if counts[t] < len(texts)]
        expected = {(i, n + 1, t) for i, g in enumerate(grams)
                    for n, t in enumerate(sorted(g & set(heavy), key=lambda t: (counts[t], t))[:4])}
        assert {(r["id"], r["rank"], r["term"]) for r in keywords.ranked_terms(terms, vocab, 4).collect()} == expected
    shuffled = keywords.ranked_terms(terms, vocab, 4)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in shuffled


def test_clean_text_and_blocklist(spark):
    df = spark.createDataFrame([("Don't café-bar?",)], "t string")
    assert df.select(tx.clean_text(F.col("t"))).first()[0] == "dont cafbar"
    terms = spark.createDataFrame([(["one piece", "someone", "2024 2025", "2024", "abc"],)], "t array<string>")
    kept = terms.select(tx.drop_blocked_terms(tx.keep_long_terms(F.col("t")))).first()[0]
    assert kept == ["someone", "2024 2025"]


def test_stop_words_are_looked_up_in_a_hash_set(spark):
    df = spark.createDataFrame([(["a", "the", "cat", None, "a", "cat"],), ([],), (None,)], "t array<string>")
    stop = [*tx.default_stop_words()]
    kept = df.select(tx.remove_words(F.col("t"), stop).alias("k"), tx.remove_words(F.col("t"), []).alias("all"))
    assert [tuple(r) for r in kept.collect()] == [(["cat", "cat"], ["a", "the", "cat", "a", "cat"]), ([], []), (None, None)]
    assert "INSET" in df.select(tx.remove_words(F.col("t"), stop))._jdf.queryExecution().optimizedPlan().toString()


def _textrank_py(tokens, rounds=30, d=0.85):
    vertices = list(dict.fromkeys(tokens))
    nbr = {v: set() for v in vertices}
    for a, b in zip(tokens, tokens[1:]):
        if a != b:
            nbr[a].add(b)
            nbr[b].add(a)
    s = {v: 1.0 for v in vertices}
    for _ in range(rounds):
        s = {v: (1 - d) + d * sum(s[u] / len(nbr[u]) for u in nbr[v]) for v in vertices}
    return [v for v, _ in sorted(s.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))][:3]


def test_textrank_golden_and_brute_force(spark):
    import random

    rng = random.Random(7)
    texts = ["hub red hub green hub blue", "", None, "solo"]
    texts += [" ".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 12))) for _ in range(40)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["k"] for r in df.select(textrank_top(tx.alnum_tokens(F.col("t"))).alias("k")).collect()]
    assert got[0] == ["hub", "blue", "green"]
    assert got[1] == [] and got[2] == [] and got[3] == ["solo"]
    for text, result in zip(texts[4:], got[4:]):
        assert result == _textrank_py(text.split()), text


def test_unescape_html_once(spark):
    # Escaped strings made up for the test.
    df = spark.createDataFrame([("&quot;Dune&quot;",), ("it&#039;s",), ("it&apos;s",), ("&amp;lt;",), (None,)], "t string")
    got = [r[0] for r in df.select(tx.unescape_html(F.col("t"))).collect()]
    assert got == ['"Dune"', "it's", "it's", "&lt;", None]


def test_cleaning_keeps_the_listed_characters_and_is_faster_than_a_list_of_ranges(spark, scratch):
    every = "".join(map(chr, [*range(0x3000), *range(0xFF00, 0xFF70), 0x1D400, 0x1F600]))
    kept = re.sub("[^a-zA-Z0-9 \t\n\x0b\f\r]+", "", every).lower()
    assert spark.createDataFrame([(every,)], "t string").select(tx.clean_text(F.col("t"))).first()[0] == kept
    spark.range(2000).select(F.repeat(F.concat("id", F.lit(" It's a plain text, isn't it?")), 200).alias("t")).write.parquet(f"{scratch}/texts")
    texts = spark.read.parquet(f"{scratch}/texts")

    def seconds(cleaned):
        start = time.monotonic()
        texts.agg(F.sum(F.length(cleaned))).collect()
        return time.monotonic() - start

    ranges = F.lower(F.regexp_replace("t", r"[^a-zA-Z0-9 \t\n\x0B\f\r]+", ""))
    assert 2 * min(seconds(tx.clean_text(F.col("t"))) for _ in range(3)) < min(seconds(ranges) for _ in range(3))
