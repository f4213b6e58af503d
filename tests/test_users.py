import datetime as dt
import hashlib
import hmac

from pyspark.sql import functions as F

from plexus import schemas
from plexus.operators import accounts, users

CHOICES = {name: [f"{name} {i}" for i in range(3)] for name in schemas.FAVORITE_COLUMNS}


def _export(day, key_id, name, sports="True", fav="None"):
    return (day, (key_id, name), name, sports, "False", "x", fav, *["None"] * 8, "7")


def test_latest_and_upsert(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 31)
    rows = [_export(d1, None, "ann"), _export(d1, None, "bob", fav="Tennis"), _export(d2, None, "ann", "False"),
            _export(d2, None, "ann", "False"), _export(d2, 5, None)]
    exports = spark.createDataFrame(rows, schemas.USER_EXPORTS)
    typed = users.user_rows(exports)
    latest = {r["user_id"]: r for r in users.collapse_users(users.user_rows(users.latest_export(exports))).collect()}
    ann = hashlib.md5(b"ann").hexdigest()
    assert set(latest) == {ann, "5"}
    assert latest[ann]["sports"] is False and latest[ann]["video"] is None
    merged = users.upsert_users(None, typed)
    got = {r["user_id"]: r for r in merged.collect()}
    assert set(got) == {ann, "5", hashlib.md5(b"bob").hexdigest()}
    assert got[ann]["snapshot_date"] == d2 and got[hashlib.md5(b"bob").hexdigest()]["favorite_sport"] == "Tennis"
    again = users.upsert_users(merged, typed)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_sample_indices(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1, 5, 40, 41, 3000)], "n long")
    rows = df.select("n", users.sample_indices(F.col("n"), 10, F.col("n").cast("string")).alias("s")).collect()
    for r in rows:
        assert len(r["s"]) == min(10, r["n"]) == len(set(r["s"]))
        assert all(0 <= i < r["n"] for i in r["s"])


def test_draw_interests_rules(spark):
    pool = spark.createDataFrame([(f"t{t}", f"k{t}_{k}") for t in range(12) for k in range(t * 60)], "topic string, keyword string")
    who = spark.createDataFrame([("u1", "a"), ("u2", "b")], "user_id string, name string")
    rows = users.draw_interests(who, pool, topics_per_user=10, keywords_per_topic=500).collect()
    for u in ("u1", "u2"):
        mine = [r for r in rows if r["user_id"] == u]
        assert len(mine) == 10
        for r in mine:
            t = int(r["topic"][1:])
            assert len(r["keywords"]) == min(500, t * 60) == len(set(r["keywords"]))
            assert r["keywords"] == sorted(r["keywords"]) and all(k.startswith(f"k{t}_") for k in r["keywords"])
    again = users.draw_interests(who, pool, topics_per_user=10, keywords_per_topic=500).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_draws_are_spread_over_tasks(spark, monkeypatch):
    sizes = spark.createDataFrame([(n, f"key {n}") for n in (0, 1, 5, 40, 41, 3000)], "n long, key string")
    rows = users.draw_rows(sizes, "n", 10, "key", "i").groupBy("n").agg(F.sort_array(F.collect_list("i")).alias("i"))
    listed = sizes.where("n > 0").select("n", F.sort_array(users.sample_indices(F.col("n"), 10, F.col("key"))).alias("i"))
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, listed.collect()))

    monkeypatch.setattr(users, "USERS_TOGETHER", 10)
    pool = spark.createDataFrame([(f"t{t}", f"k{k}") for t in range(12) for k in range(20)], "topic string, keyword string")
    who = spark.range(70).select(F.col("id").cast("string").alias("user_id"), F.lit("a").alias("name")).distinct()
    drawn = users.draw_interests(who, pool).withColumn("task", F.spark_partition_id())
    assert drawn.select("task").distinct().count() == 7


def test_accounts_and_hmac(spark):
    names = spark.createDataFrame([("Ann", "Lee "), ("Bo", None), ("Ann", "Lee ")], schemas.PERSON_NAMES)
    made = accounts.generate_users(names, "example.com").orderBy("id").collect()
    assert [r["id"] for r in made] == list(range(9))
    assert made[0]["username"] == "annlee " and made[1]["username"] is None and made[1]["email"] is None
    assert made[3]["firstName"] == "Bo" and made[3]["lastName"] == "Lee "
    creds = accounts.credential_records(spark.createDataFrame(made), "pw", b"salt").first()
    assert bytes(creds["password_hash"]) == hmac.new(b"salt", b"pw", hashlib.sha256).digest()
    prefs = accounts.assign_preferences(spark.createDataFrame(made), CHOICES).collect()
    for r in prefs:
        assert (r["favorite_sport"] is None) == (not r["sports"])
        assert r["favorite_brand"] is None or r["favorite_brand"] in CHOICES["favorite_brand"]
        assert 0 <= r["tech_dummy_id"] < 32
