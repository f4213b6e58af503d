import datetime as dt
import random
from fractions import Fraction

from plexus.operators import trends


def test_trends_match_a_plain_comparison(spark):
    rng = random.Random(8)
    words = ["quartz", "lantern", "ferry", "otter", "canal", "2024", "abc"]
    first = dt.date(2025, 3, 1)
    posts = [(first + dt.timedelta(days=rng.choice([0, 1, 3, 4, 9, 10])), f"p{rng.randint(0, 60)}", rng.choice(words)) for _ in range(200)]
    posts += [(None, "x", "ferry"), (first, None, "ferry"), (first, "y", None), (first, "z", "?!")]
    held = {}
    for day, name, title in posts:
        if None not in (day, name, title):
            held.setdefault(day, {})[name] = min(title, held.get(day, {}).get(name, title))
    days, expected = sorted(held), set()
    for i, day in enumerate(days[1:], 1):
        before = [t for d in days[max(0, i - 2) : i] for t in held[d].values()]
        now = list(held[day].values())
        rises = [(Fraction(before.count(w), len(before)) - Fraction(now.count(w), len(now)), w) for w in words[:5]]
        for rank, (rise, w) in enumerate(sorted(r for r in rises if r[0] < 0)[:3], 1):
            expected.add((day, rank, w, now.count(w), now.count(w) / len(now), before.count(w) / len(before)))
    df = spark.createDataFrame(posts, "post_date date, id string, title string")
    assert {tuple(r) for r in trends.trending_keywords(df, days=2, k=3).collect()} == expected
