import datetime as dt

from plexus import schemas
from plexus.operators import cleaning
from plexus.plans import forum
from plexus.sources import io

FIELDS = schemas.REDDIT_HISTORY["data"].dataType.fieldNames()
DAY = "reddit/daily_top_posts/2025-03-0"


def _post(**values):
    """A made-up forum post."""
    return {f: values.get(f) for f in FIELDS} | {"author": "ann"}


def _landed(hours):
    return dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def test_daily_copies_win_by_object_name(spark):
    history = spark.createDataFrame([
        {"subreddit": "ask", "data": _post(id="1", title="old", score=99)}, {"subreddit": "ask", "data": _post(id="2", title="kept", score=1)},
    ], schemas.REDDIT_HISTORY)
    listings = spark.createDataFrame([
        {"object_name": f"{DAY}{name}", "landed_at": _landed(1), "posts": {"ask": [{"data": _post(id="1", title=title, score=score)}, {"data": None}], "cats": None}}
        for name, title, score in (("1/a.json", "first", 50), ("2/a.json", "short", 40), ("2/a.json.1", "longer", 3))
    ], schemas.LISTINGS)
    for rows in (listings, listings.union(listings)):
        got = {r.id: (r.title, r.score) for r in cleaning.current_forum_documents(history, rows).collect()}
        assert got == {"1": ("longer", 3), "2": ("kept", 1)}


def test_without_listings_the_questions_are_those_of_the_history(spark, data_dir):
    history = io.read_raw(spark, f"{data_dir}/sf0.001", "reddit_history")
    current = forum.build_current_questions(history, spark.createDataFrame([], schemas.LISTINGS))
    trusted = forum.build_reddit_trusted(history)
    assert current.exceptAll(trusted).isEmpty() and trusted.exceptAll(current).isEmpty() and not trusted.isEmpty()
