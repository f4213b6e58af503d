"""Quality rules, fill-in-the-middle and the comparison of sources against plain versions, on small invented rows."""

import base64
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plexus.llm import divergence, fill_middle, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string"
ODD = [
    None, "", " \t\n", "one", "É  ü x ", "a\nb\n\nb\n \n \na", "x " * 30000, "a b c a b c a", "<P>marked text here", "tail \n",
    "<S <M> x", "\x00 nul\x1f", "𝒳𝒴 astral 𝒵",
]


def prose(seed, n=300):
    """Made-up text with the uneven letter and word frequencies of prose."""
    draw = np.random.default_rng(seed)
    words = ["".join(draw.choice(list("etaoinshrdlu"), draw.integers(2, 9))) for _ in range(400)]
    return " ".join(words[int(i)] for i in draw.zipf(1.3, n * 2) if i < 400)[: n * 6]


def frame(spark, texts):
    rows = [(i, t, ["en", None, "fr"][i % 3], f"s{i % 4}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


# --- fill in the middle

def test_rearranged_text_follows_the_draws_and_can_be_restored(spark):
    docs = frame(spark, ODD + [prose(i, 40) for i in range(60)] + ["one two three "] * 3).withColumn("fim", F.lit(1))
    cut = fill_middle.fill_in_middle(docs, percent=80)
    assert cut.columns == docs.columns
    forms = Counter()
    for r in cut.withColumn("back", fill_middle.restore(F.col("fim.output"), F.col("fim.form"))).collect():
        text = r.text or ""
        units = re.findall("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+", text)
        assert (r.fim.n, r.back) == (len(units), text)
        forms[r.fim.form] += 1
        if r.fim.form == "plain":
            assert (r.fim.output, r.fim.prefix_chars, r.fim.middle_chars) == (text, None, None)
            continue
        a, b = r.fim.prefix_chars, r.fim.prefix_chars + r.fim.middle_chars
        ends = {0, *np.cumsum([len(u) for u in units]).tolist()}
        assert {a, b} <= ends
        pieces = {"P": text[:a], "M": text[a:b], "S": text[b:]}
        order = "PSM" if r.fim.form == "psm" else "SPM"
        assert r.fim.output == "".join(f"<{k}>{pieces[k]}" for k in order)
    assert min(forms["psm"], forms["spm"], forms["plain"]) > 2
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_marked_and_empty_texts_stay_plain(spark):
    cut = fill_middle.fill_in_middle(frame(spark, ODD), percent=100).collect()
    assert {r.text for r in cut if r.fim.form == "plain"} == {None, "", "<P>marked text here", "<S <M> x"}


# --- quality rules

def slow_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    again = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text)), again, len(repeated)


def test_rule_counts_match_a_plain_version(spark):
    texts = [t for t in ODD if t is None or len(t) < 1000] + [prose(i, 120) for i in range(20)] + ["a b a b a b # c | d " * 20]
    rules = quality_rules.apply_quality_rules(frame(spark, texts).withColumnRenamed("source", "rules"))
    for r in rules.collect():
        got = r.rules
        expected = slow_counts(r.text or "")
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == expected
        assert got.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert not (got.kept and got.base_failed)
    assert quality_rules.apply_quality_rules(frame(spark, texts).limit(0)).count() == 0


def test_bands_reject_repetition_and_noise_but_keep_prose(spark):
    noise = base64.b64encode(np.random.default_rng(1).bytes(24000)).decode()
    noise = " ".join(noise[i : i + 50] for i in range(0, len(noise), 50))
    numbered = "\n".join(f"{i} line of a list that says the same {i}" for i in range(1500))  # no three words repeat often enough
    long_prose = " ".join(prose(i, 2000) for i in range(5))
    half = long_prose[:20000] + " " + noise[:20000]
    texts = {"prose": prose(3), "long": long_prose, "noise": noise, "list": numbered, "half": half}
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(list(texts.items()), "name string, text string"), max_repeat_percent=100)
    assert {r["name"]: r.rules.kept for r in judged.collect()} == {"prose": True, "long": True, "noise": False, "list": False, "half": False}


# --- comparison of sources

def slow_audit(rows, min_docs, top):
    counts, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, own in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(names, kept=kept, lang=lang):
            n = {t: sum(counts[lang, s][t] for s in names) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 5) // (sum(n.values()) + 5 * len(kept)) for t in kept}

        whole = shares(own)
        for s in own:
            p = shares([s])
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o in own - {s} for q in [shares([o])]]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("block", [10**6, 40])
def test_sources_are_compared_as_by_a_plain_version(spark, block, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_CORRECTIONS", 50)
    draw = np.random.default_rng(5)
    rows = [
        (i, t, [None, "en", "fr", "xx"][min(3, int(draw.integers(0, 12)) // 3)], [None, "a", "B", "é", "z", "", "rare"][int(draw.zipf(1.5)) % 7])
        for i, t in enumerate([*ODD, *[prose(i % 9, 30).title() + " É1é x-y" for i in range(150)]])
    ] + [(None, "9 9", "empty", "q"), (None, None, "empty", "r"), (None, "x", "lone", None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("term", F.lit(1))
    found = divergence.audit_sources(docs, min_docs=4, top_terms=7, block_postings=block).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == slow_audit(rows, 4, 7)
    assert divergence.audit_sources(docs.limit(0)).count() == 0
