import pytest
from pyspark.sql import functions as F
from plexus.sources import io

QUESTIONS = "source string, original_topic string, id string, topic string, title string, keywords array<string>, upvotes long"


def test_upsert_replaces_known_keys_and_keeps_the_rest(spark, scratch):
    table = lambda rows: spark.createDataFrame(rows, "a string, b string, v int")
    path = f"{scratch}/edges"
    io.upsert_table(table([("x", "y", 1), ("x", "z", 2)]), path, ["a", "b"])
    for _ in range(2):
        stored = io.upsert_table(table([("x", "z", 3), ("y", "z", None)]), path, ["a", "b"])
        assert sorted((r.a, r.b, r.v) for r in stored.collect()) == [("x", "y", 1), ("x", "z", 3), ("y", "z", None)]


def test_a_failed_upsert_leaves_the_stored_rows_readable(spark, scratch):
    table = spark.createDataFrame([("x", 1), ("y", 2)], "a string, v int")
    path = f"{scratch}/kept"
    assert io.read_stored(spark, path) is None
    table.write.parquet(path)  # a table from before there were versions
    io.upsert_table(table.where("v = 2").withColumn("v", F.lit(3)), path, ["a"])
    with pytest.raises(Exception, match="made to fail"):
        io.upsert_table(table.withColumn("v", F.expr("if(v = 2, raise_error('made to fail'), v)").cast("int")), path, ["a"])
    # A run that was lost while it wrote leaves a folder without the mark.
    table.limit(1).write.parquet(f"{path}/version-000002")
    rows = lambda: sorted((r.a, r.v) for r in io.read_stored(spark, path).collect())
    assert rows() == [("x", 1), ("y", 3)]
    io.upsert_table(table.where("v = 1").withColumn("v", F.lit(9)), path, ["a"])
    assert rows() == [("x", 9), ("y", 3)]


def test_a_named_table_moves_only_to_a_written_path(spark, scratch):
    table = spark.createDataFrame([("x", 1)], "a string, v int")
    io.publish_table(table, "made_up_scores", f"{scratch}/first")
    with pytest.raises(Exception, match="made to fail"):
        io.publish_table(table.withColumn("v", F.expr("raise_error('made to fail')").cast("int")), "made_up_scores", f"{scratch}/second")
    assert spark.table("made_up_scores").collect() == table.collect()
    moved = io.publish_table(table.withColumn("more", F.lit("z")), "made_up_scores", f"{scratch}/third")
    assert moved.columns == spark.table("made_up_scores").columns == ["a", "v", "more"]
    spark.sql("DROP TABLE made_up_scores")
    table.write.saveAsTable("made_up_managed")
    with pytest.raises(ValueError, match="managed"):
        io.publish_table(table, "made_up_managed", f"{scratch}/fourth")
    spark.sql("DROP TABLE made_up_managed")
