"""Repeated passages against a plain search, on small invented texts."""

import random
from collections import Counter

import numpy as np
import pytest

from plexus.llm import repeats
from plexus.llm.suffixes import suffix_array


def test_suffix_array_sorts_suffixes():
    rng = random.Random(1)
    for size in [*range(12)] * 20 + [300]:
        for symbols in (1, 2, 3, 26):
            text = [rng.randrange(symbols) for _ in range(size)]
            assert suffix_array(text) == sorted(range(size), key=lambda i: text[i:])


def slow_kept(texts, length):
    raws = [(t or "").encode() for t in texts]
    uses = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for raw in raws:
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1):
            if uses[raw[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((bytes(b for b, g in zip(raw, gone, strict=False) if not g), int((gone[:-1] < gone[1:]).sum() + gone[0])))
    return out


@pytest.mark.parametrize("most_segments", [repeats.MOST_SEGMENTS, 3])
def test_repeats_match_a_plain_search(spark, monkeypatch, most_segments):
    monkeypatch.setattr(repeats.find_repeats, "__defaults__", (200, most_segments, repeats.PART))
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, near, long = prose(60), prose(35)[:199], prose(400)
    texts = [f"{prose(30)}{shared[i : i + 230 + i]}{prose(20)}" for i in range(12)]
    texts += [long, long, long.replace(long.split()[200], "edited", 1), long[:900] + "X" + long[900:]]
    texts += [near + "1" + prose(9), near + "2" + prose(9), near, "de " * 150, "x" * 450, "y" * 200, "z" * 201, prose(5), None, "", "é" * 150]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    docs = docs.union(spark.createDataFrame([(None, prose(50), None), (3, shared, None)], docs.schema))
    rows = docs.collect()
    want = Counter((r.doc_id, *x) for r, x in zip(rows, slow_kept([r.text for r in rows], 200), strict=True))
    found = repeats.remove_repeats(docs)
    assert Counter((r.doc_id, bytes(r.kept), r.n_spans) for r in found.collect()) == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_repeats_inside_one_text_are_found_wherever_they_stand(spark):
    rng = random.Random(3)
    unique = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    runs = [chr(0x21 + i) * 210 for i in range(12)] + [f"{i:02} again" * 32 for i in range(12)]
    texts = [unique(256 - 8 * (i % 12) - 60) + run + unique(300) for i, run in enumerate(runs)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(docs).collect()}
    assert found == dict(enumerate(slow_kept(texts, 200)))
    assert all(spans == 1 for _, spans in found.values())
