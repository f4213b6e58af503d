import base64
import datetime as dt
import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from plexus.operators import qa


def test_parse_qa_golden(spark):
    # Model responses made up for the test; "/" in the table stands for a line break.
    cases = [
        ("Q1: a? \nA1: b\nQ2: c?\r\nA2: d", True, [("a?", "b"), ("c?", "d")]),
        ("Q1: a?\nA1: b: c\nmore text", True, [("a?", "b: c")]),
        ("A0: x\nQ1: a?\nA1: b\nAlso: y", True, [("a?", "b")]),
        ("Q1: a?\nQ2: c?\nA2: d", False, []),
        ("Q1: \nA1: b", False, []),
        ("**Q1:** a?\n**A1:** b", False, []),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "r string")
    got = df.select(qa.parse_response(F.col("r")).alias("p")).collect()
    for (_, accepted, pairs), row in zip(cases, got):
        assert row["p"]["accepted"] == accepted
        assert [(p["q"], p["a"]) for p in row["p"]["qa_pairs"]] == pairs


def _b64(obj):
    return base64.b64encode(json.dumps(obj).encode()).decode()


def _listing(name, landed, posts):
    data = {"id": None, "author": "a", "title": "t", "selftext": "", "created_utc": 1700000000.75,
            "num_comments": 1, "score": 2, "upvote_ratio": 0.5}
    return (name, landed, {sub: [({**data, "id": pid},) for pid in ids] for sub, ids in posts.items()})
