import itertools
import random
import re

from pyspark.sql import functions as F

from plexus.operators.rewordings import _keys, repeated_questions


def _words(title):
    return frozenset(re.sub(r"[^a-z0-9\s]", "", (title or "").lower()).split())


def _plain(rows, threshold):
    """Groups by comparing every pair of titles."""
    group = {key: key for key, _, _ in rows}
    for (a, x, _), (b, y, _) in itertools.combinations(rows, 2):
        x, y = _words(x), _words(y)
        if x and y and len(x & y) / len(x | y) >= threshold:
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {k: new if g == old else g for k, g in group.items()}
    found = set()
    for name, members in itertools.groupby(sorted(rows, key=lambda r: group[r[0]]), key=lambda r: group[r[0]]):
        members = list(members)
        best = min(members, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
        if len(members) > 1:
            found |= {(key, title, name, len(members), key == best[0]) for key, title, _ in members}
    return found


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    titles = [None, "", "?!", "Why?", "why", "WHY, why!", "a b c d", "a b c d e", "e d c b a", "a b c", "x x x x"]
    for _ in range(40):
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 2) for _ in range(rng.randint(3, 14))]
        titles += [" ".join(words), " ".join([*words[1:], "new"]), " ".join(reversed(words)) + "."]
    rows = [(f"k{i:03d}", t, rng.choice([None, -1, 0, 5])) for i, t in enumerate(titles)]
    table = spark.createDataFrame(rows, "question_key string, title string, upvotes long")
    for threshold in (0.8, 0.5):
        assert {tuple(r) for r in repeated_questions(table, threshold).collect()} == _plain(rows, threshold)
    assert repeated_questions(table.limit(0)).count() == 0


def test_titles_that_share_two_rare_words_are_not_compared(spark):
    rare = list("abcdefghij")
    others = {"one word differs": [*rare[:2], "x", *rare[3:]], "two words shared": [*rare[:2], *"qrstuvwx"]}
    sets = spark.createDataFrame([("title", rare), *others.items()], "name string, rare array<string>")
    keys = dict(sets.select("name", "rare", F.size("rare").alias("n"), F.size("rare").alias("smaller")).select("name", _keys(0.8)).collect())
    assert {name: bool({*keys["title"]} & {*keys[name]}) for name in others} == {"one word differs": True, "two words shared": False}
