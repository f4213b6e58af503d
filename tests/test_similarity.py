import itertools
import random
import re

import pytest

from plexus import schemas
from plexus.plans import graph, questions


def _brute(sets, threshold, top_k=None):
    pairs = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and sets[a] and sets[b]:
            s = shared / min(len(sets[a]), len(sets[b]))
            if s >= threshold:
                pairs[(a, b)] = s
    if top_k is None:
        return pairs
    chosen = set()
    for node in sets:
        partners = sorted(((s, b if a == node else a) for (a, b), s in pairs.items() if node in (a, b)),
                          key=lambda x: (-x[0], x[1]))[:top_k]
        chosen |= {tuple(sorted((node, p))) for _, p in partners}
    return {p: pairs[p] for p in chosen}


def test_stored_edges_come_from_the_questions_built_once(spark, monkeypatch, scratch):
    made = [("reddit", "1", ["a", "b"]), ("reddit", "2", ["a", "c"]), ("trivia", "3", ["a", "b"])]
    blank = dict.fromkeys(f.name for f in schemas.QUESTION.fields)
    qs = spark.createDataFrame([{**blank, "source": s, "id": i, "title": i, "keywords": k} for s, i, k in made], schemas.QUESTION)
    built = []
    monkeypatch.setattr(questions, "build_all_questions", lambda *_: built.append(1) or qs)
    # With one partner each, the new run has no edge from 1 to 2 unless 2 takes 1.
    got = {(r.question_a, r.question_b): (r.similarity, r.in_new) for r in graph.similarity_edges_merge(spark, scratch, k=1).collect()}
    assert got == {("reddit||1", "reddit||2"): (0.5, True), ("reddit||1", "trivia||3"): (1.0, True)}
    assert len(built) == 1
