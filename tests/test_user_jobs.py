import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plexus import schemas
from plexus.operators import users
from plexus.plans import interests

DAYS = [dt.date(2025, 1, d) for d in (1, 2, 3, 5)]


def _exports(spark, rows):
    """Made-up exports: (day, id, username, favourite sport)."""
    raw = [
        {"doc_key": {"id": i, "name": None}, "username": name, "snapshot_date": day, "sports": "True", "favorite_sport": sport}
        for day, i, name, sport in rows
    ]
    return spark.createDataFrame([{f: r.get(f) for f in schemas.USER_EXPORTS.fieldNames()} for r in raw], schemas.USER_EXPORTS)


def test_history_has_a_version_for_each_unbroken_run_of_equal_values(spark):
    a, b, c, d = DAYS
    exports = _exports(spark, [
        (a, 1, "ann", "chess"), (b, 1, "ann", "chess"), (c, 1, "ann", "golf"), (d, 1, "ann", "golf"),
        (a, 2, "bob", "None"), (c, 2, "bob", "None"), (c, 2, "bob", "None"),
    ])
    got = {(r.user_id, r.valid_from, r.valid_to, r.favorite_sport) for r in users.user_history(exports).collect()}
    assert got == {("1", a, c, "chess"), ("1", c, None, "golf"), ("2", a, b, None), ("2", c, d, None)}


def test_samples_are_distinct_complete_and_even(spark):
    for n in (0, 1, 3, 4, 5, 17, 1000):
        drawn = spark.range(200).select(users.sample_indices(F.lit(n), 4, F.col("id").cast("string")).alias("s")).collect()
        assert all(len(set(r.s)) == len(r.s) == min(n, 4) and all(0 <= i < n for i in r.s) for r in drawn)
    drawn = spark.range(6000).select(F.explode(users.sample_indices(F.lit(17), 4, F.col("id").cast("string"))).alias("i"))
    often = Counter(r.i for r in drawn.collect())
    assert set(often) == set(range(17)) and all(abs(n - 6000 * 4 / 17) < 200 for n in often.values())


def test_coverage_counts_a_keyword_once_and_only_under_its_topic(spark):
    pool = spark.createDataFrame([("Film", "a"), ("Film", "b"), ("film", "a"), ("Art", "c")], "topic string, keyword string")
    drawn = spark.createDataFrame([("1", "Film", ["a"]), ("2", "Film", ["a"]), ("2", "film", ["a"])], "user_id string, topic string, keywords array<string>")
    got = {r.topic: (r.pool_keywords, r.drawn_keywords, r.share) for r in users.interest_coverage(pool, drawn).collect()}
    assert got == {"Film": (2, 1, 0.5), "film": (1, 1, 1.0), "Art": (1, 0, 0.0)}


def test_shared_favorites_are_found_in_titles_as_whole_words(spark):
    who = users.collapse_users(users.user_rows(_exports(spark, [
        (DAYS[0], 1, "ann", "Table tennis!"), (DAYS[0], 2, "bob", "Table tennis!"), (DAYS[0], 3, "cleo", "table tennis"),
        (DAYS[0], 4, "dan", "?!"), (DAYS[0], 5, "eve", "?!"),
    ])))
    met = spark.createDataFrame([("bob", "ann"), ("ann", "bob"), ("ann", "cleo"), ("dan", "eve"), ("ann", None)], "user_a string, user_b string")
    titles = spark.createDataFrame([
        ("q1", "Who won at TABLE tennis?", 5), ("q2", "Table tennis or tennis table, table tennis?", 9), ("q3", "A table; tennisball", 50),
        ("q4", "table tennis", None), ("q5", None, 7), ("q6", "", 7),
    ], "question_key string, title string, upvotes long")
    found = users.favorite_questions(users.pairs_who_met(met, who), who, titles, k=3)
    got = sorted((r.user_a, r.user_b, r.field, r["rank"], r.question_key) for r in found.collect())
    assert got == [("ann", "bob", "favorite_sport", i, q) for i, q in ((1, "q2"), (2, "q1"), (3, "q4"))]


def test_accounts_are_numbered_by_file_and_row(spark, scratch):
    names = [f"n{i}" for i in range(40)]  # made-up names; the second file is far larger, so Spark reads it first
    for part, own in enumerate((names[:3], names[3:39], names[39:])):
        table = pa.table({"firstName": own, "lastName": [n * 2000 if part == 1 else n for n in own]})
        os.makedirs(f"{scratch}/person_names.parquet", exist_ok=True)
        pq.write_table(table, f"{scratch}/person_names.parquet/part-{part:05d}.parquet", row_group_size=7)
    made = interests.generate_users(spark, scratch).where("id % 41 = 0").orderBy("id").collect()
    assert [r.firstName for r in made] == names
