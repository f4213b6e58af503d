"""Brute-force comparisons on small invented rows, odd ones among them."""

import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from plexus.llm import contamination, labelled, mixing, quality, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, None, s, None) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


WORDS = [f"w{i}" for i in range(400)]


def sentence(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


ODD = [None, "", " \t\n", "one", "É", "same text here now", "same text here now", "x " * 30000]


# --- near duplicates

def slow_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = [sentence(i, 200) for i in range(30)]
    edited = [t.replace(t.split()[k], "changed", 1) for t in base[:12] for k in (5, 50, 120)]
    docs = documents(spark, base + edited + ODD)
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in range(len(texts))}
    assert len(set(group)) < len(set(prints))


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [sentence(1), sentence(1), sentence(2), None, ""]).withColumnRenamed("lang", "fingerprint")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


# --- benchmark passages

def slow_contamination(text, items, window):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = split(text), set(), set()
    for name, item in items:
        own = split(item)
        for i in range(max(1, len(own) - window + 1)) if own else ():
            part = own[i : i + window]
            for j in range(len(words) - len(part) + 1):
                if words[j : j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    names.add(name)
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("block_words", [10**6, 15])
def test_contamination_matches_every_position(spark, block_words):
    items = [("10", sentence(1, 25)), ("9", "Only, FOUR words-here"), ("3", sentence(1, 12)), ("4", ""), ("5", None), ("6", "É1 x")]
    texts = [
        f"{sentence(7)} {sentence(1, 25)} {sentence(8)}", f"{sentence(9)} only four words here", sentence(1, 11), sentence(1, 9),
        "only four words", "é1 x", "É1.x É1 x", *ODD,
    ]
    docs = documents(spark, texts).withColumnRenamed("lang", "contamination")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination.find_contamination(docs, benchmark, 10, block_words).collect()
    for r in found:
        got = r.contamination
        assert (got.n_words, got.n_hit, got["items"]) == slow_contamination(r.text, items, 10), r.text and r.text[:80]
    none = contamination.find_contamination(docs, benchmark.limit(0)).where("contamination.n_hit > 0")
    assert none.count() == 0


def test_one_row_stays_of_copies_that_share_or_lack_a_doc_id(spark):
    a, b, c, d = (sentence(i, 200) for i in range(4))
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, d), (3, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == Counter([(1, a), (None, b), (2, c), (2, d)])


# --- mixing

def test_mix_stays_within_one_block_of_its_weights(spark):
    sources = ["big"] * 300 + ["mid"] * 90 + ["small"] * 7 + [None] * 3
    docs = documents(spark, [f"t{i}" for i in range(400)], sources)
    weights = {"big": 0.5, "mid": 0.3, "small": 0.15, mixing.NO_SOURCE: 0.05}
    mixed = sorted(mixing.mix_sources(docs, weights, block_rows=4).collect(), key=lambda r: r.mix_position)
    assert [r.mix_position for r in mixed] == list(range(len(mixed)))
    assert {r.doc_id for r in mixed} == set(range(400))
    given = Counter()
    for slot, start in enumerate(range(0, len(mixed), 4), 1):
        block = {r.source or mixing.NO_SOURCE for r in mixed[start : start + 4]}
        assert len(block) == 1
        given[block.pop()] += 1
        assert all(abs(given[s] - w * slot) < 1 for s, w in weights.items())
    uses = Counter(r.doc_id for r in mixed if r.source == "small")
    assert max(uses.values()) - min(uses.values()) <= 1


def test_mix_keeps_uneven_weights_and_very_small_sources(spark):
    sources = ["most"] * 9000 + ["some"] * 3000 + ["tiny"] * 2
    docs = documents(spark, ["t"] * len(sources), sources)
    weights = {"most": 0.7663, "some": 0.2334, "tiny": 0.0003}
    mixed = sorted(mixing.mix_sources(docs, weights, block_rows=2).collect(), key=lambda r: r.mix_position)
    assert [r.mix_position for r in mixed] == list(range(len(mixed)))
    assert {r.doc_id for r in mixed} == set(range(len(sources)))
    assert len(mixed) < 1.1 * len(sources)
    given = Counter()
    for slot, row in enumerate(mixed[::2], 1):
        given[row.source] += 1
        assert all(abs(given[s] - w * slot) < 1 for s, w in weights.items())


def slow_plan(shares, needs):
    """Slot by slot, the released block that is due first."""
    total, given, order = sum(shares), [0] * len(shares), []
    for slot in range(max(-(-n * total // s) for n, s in zip(needs, shares, strict=True))):
        ready = [(-(-(k + 1) * total // s), i) for i, (k, s) in enumerate(zip(given, shares, strict=True)) if k * total // s <= slot]
        order.append(min(ready)[1])
        given[order[-1]] += 1
        assert all(abs(n * total - s * (slot + 1)) < total for n, s in zip(given, shares, strict=True))
    return order


@pytest.mark.parametrize("case", range(10))
def test_mix_planned_in_ranges_is_that_of_a_single_pass(spark, case):
    rng = np.random.default_rng(case)
    rows = (rng.pareto(0.6, [1, 2, 3, 39, 25, 12][case % 6]) * 3 + 1).astype(int).clip(1, 300).tolist()
    weights = [float(n**0.9) if case % 2 else float(rng.random() + 0.01) for n in rows]
    sizes = spark.createDataFrame([(f"s{i:02d}", n, w) for i, (n, w) in enumerate(zip(rows, weights, strict=True))], "name string, rows long, weight double")
    plan = mixing.plan_mix(sizes, 1, range_slots=[16, 7, 64][case % 3]).collect()
    slots = {r._name: r._slots for r in plan}
    order = slow_plan([round(w / sum(weights) * mixing.WHOLE) for w in weights], rows)
    assert slots == {f"s{i:02d}": [t for t, j in enumerate(order) if j == i] for i in range(len(rows))}
    assert all(r._given == len(r._slots) >= rows[int(r._name[1:])] and r._run == 0 for r in plan)


def test_mix_of_no_rows_and_of_clashing_names(spark):
    docs = documents(spark, ["a", None, "b"], ["x", "y", None]).withColumnRenamed("lang", "mix_position")
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    mixed = mixing.mix_sources(docs, block_rows=1)
    assert len(mixed.columns) == len(set(mixed.columns))
    assert {r.doc_id for r in mixed.collect()} == {0, 1, 2}


# --- sharding

def test_shards_hold_every_row_once_in_gapless_slots(spark, scratch):
    docs = documents(spark, [sentence(i, 40) for i in range(300)] + ODD).withColumnRenamed("lang", "slot")
    docs = docs.union(docs.where("doc_id = 5"))
    rows = sharding.write_shards(docs, f"{scratch}/shards", shards=4, bucket_bytes=4000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.slot):
        slots[r.shard].append(r)
    assert set(slots) == set(range(4))
    for shard in slots.values():
        assert [r.slot for r in shard] == list(range(len(shard)))
        assert [r.doc_id for r in shard] != sorted(r.doc_id for r in shard)
    assert sharding.write_shards(docs.limit(0)).count() == 0


def test_one_more_shard_only_takes_rows(spark):
    moved = spark.range(4000).select(*(sharding.shard_of(F.col("id"), n).alias(f"n{n}") for n in (8, 9)))
    rows = moved.collect()
    assert all(r.n8 == r.n9 or r.n9 == 8 for r in rows)
    assert max(Counter(r.n8 for r in rows).values()) < 600


# --- classifiers

def test_toxicity_finds_disguised_words_and_spares_exceptions(spark):
    rude = [f"{sentence(i, 30)} you blorp {sentence(i + 500, 5)} such a blorp" for i in range(40)]
    texts = rude + [sentence(i + 1000, 40) for i in range(80)]
    model = toxicity.fit(texts, np.array([1.0] * 40 + [0.0] * 80), exceptions=("blorp fish",))
    assert set(model["lexicon"]) == {" blorp "}
    found = ["BL0RP off", "blоrp", "b1orp", "ｂｌｏｒｐ", "blórp", "a blorp fish, a blorp"]
    asked = found + ["a nice blorp fish", "plain words", "blorp fish " * 20000, *ODD]
    rows = toxicity.score_toxicity(documents(spark, asked), model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in rows] == [True] * len(found) + [False] * (len(asked) - len(found))
    assert rows[len(found) + 3].toxicity == rows[len(found) + 4].toxicity


def test_a_rare_label_fills_up_to_half_of_the_sample(spark):
    docs = documents(spark, [f"text {i}" for i in range(300)])
    labels = spark.createDataFrame([(i, int(i % 30 == 0)) for i in range(300)] + [(301, None), (302, 7)], "doc_id long, toxic int")
    for rows, rare in ((16, 8), (100, 10)):
        texts, picked = labelled.labelled_sample(docs, labels, "toxic", rows)
        assert (len(texts), picked.sum()) == (rows, rare)
        assert all(y == (int(t.split()[1]) % 30 == 0) for t, y in zip(texts, picked, strict=True))


def test_quality_tells_held_out_texts_apart(spark):
    good = [sentence(i) + "." for i in range(120)]
    bad = [" ".join(f"{w.upper()}!!" for w in sentence(i).split()) for i in range(1000, 1060)]
    model = quality.fit(good[:80] + bad[:40], np.array([1.0] * 80 + [0.0] * 40))
    asked = good[80:] + bad[40:] + ODD
    rows = quality.score_quality(documents(spark, asked), model).orderBy("doc_id").collect()
    assert [r.quality_score >= 0.5 for r in rows[:60]] == [True] * 40 + [False] * 20
    assert all(0 <= r.quality_score <= 1 for r in rows)
    assert rows[60].quality_score == rows[61].quality_score


def test_fit_without_one_of_the_labels():
    assert labelled.sigmoid((1.0,), labelled.fit_sigmoid(np.ones((3, 1)), np.ones(3))) > 0.9
    assert labelled.sigmoid((1.0,), labelled.fit_sigmoid(np.zeros((0, 1)), np.zeros(0))) == 0.5
