"""Corrections that later landings and malformed messages call for."""

import base64
import datetime as dt
import functools
import pathlib
import time

from pyspark.sql import DataFrame

from plexus import schemas
from plexus.plans import forum
from plexus.sources import io

NAME = "reddit/daily_top_posts/2024-05-01/posts.json"


def listing(spark, day, ids, name=NAME):
    """A made-up listing object that landed on a day of May; without ids it has no posts."""
    posts = {"AskReddit": [{"data": {"id": i, "title": 'a, "quoted"\ntitle', "created_utc": 0.0}} for i in ids]} if ids else {}
    return spark.createDataFrame([{"object_name": name, "landed_at": dt.datetime(2024, 5, day), "posts": posts}], schemas.LISTINGS)


def csv_files(root):
    return sorted(str(f.relative_to(root)) for f in pathlib.Path(root).rglob("*.csv"))


def test_many_files_move_at_once_and_replace_older_ones(spark, scratch):
    root = pathlib.Path(scratch)
    (root / "new").mkdir()
    (root / "out/7").mkdir(parents=True)
    for i in range(600):
        (root / f"new/{i}").write_text(f"new {i}")
    (root / "out/7/7.csv").write_text("old")
    start = time.monotonic()
    io.move_files(spark, [(f"{scratch}/new/{i}", f"{scratch}/out/{i % 10}/{i}.csv") for i in range(600)])
    assert time.monotonic() - start < 10
    assert {f.relative_to(root / "out").as_posix(): f.read_text() for f in (root / "out").rglob("*.csv")} == {
        f"{i % 10}/{i}.csv": f"new {i}" for i in range(600)}
    assert not list((root / "new").iterdir())


def test_top_posts_use_the_utc_day(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    utc = sorted(forum.top_posts(spark, tables).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(forum.top_posts(spark, tables).collect()) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
