"""Topic suggestions on made-up questions."""

import random

from pyspark.sql import functions as F

from plexus.operators import topic_guess

NOISE = [f"word{i}" for i in range(300)]
OWN = {"Birds": ["finch", "wren"], "Ships": ["keel", "mast"], "Солнце": ["луч", "свет"]}


def _questions(spark, rows):
    made = [(str(i), topic, title, None, keywords) for i, (topic, title, keywords) in enumerate(rows)]
    return topic_guess.worded(spark.createDataFrame(made, "key string, topic string, title string, body string, keywords array<string>"))


def test_own_words_decide_and_questions_without_words_get_the_commonest_topic(spark):
    pick = random.Random(5)
    noise = lambda: " ".join(pick.choices(NOISE, k=12))
    sizes = {"Birds": 600, "Ships": 40, "Солнце": 15}
    known = _questions(spark, [(t, f"{noise()}, {OWN[t][0].upper()}?", [OWN[t][1]]) for t, n in sizes.items() for _ in range(n)])
    truth = [t for t in sizes for _ in range(40)]
    asked = _questions(spark, [(None, f"{OWN[t][1]} {noise()} {OWN[t][0]}", None) for t in truth] + [(None, None, None), (None, "?!", [None]), (None, "unseen", [])])
    found = {r.key: (r.suggested_topic, r.score) for r in topic_guess.suggest(known, asked).collect()}
    assert len(found) == len(truth) + 3
    assert sum(found[str(i)][0] == t for i, t in enumerate(truth)) >= 0.95 * len(truth)
    assert all(0 <= score <= 1 for _, score in found.values())
    share = sizes["Birds"] / sum(sizes.values())
    assert all(found[str(len(truth) + i)][0] == "Birds" and abs(found[str(len(truth) + i)][1] - share) < 1e-5 for i in range(3))
    again = topic_guess.suggest(known.repartition(7), asked.repartition(3))
    assert {r.key: (r.suggested_topic, r.score) for r in again.collect()} == found
    report = topic_guess.held_out_share(known).first()
    assert report.right >= 0.95 > report.commonest
    assert topic_guess.suggest(known.where(F.lit(False)), asked).count() == 0
