"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters the records over buckets small enough for a task's
memory, by seeded hashes. The second shuffles each bucket by itself and writes
it. A record's shard depends on its key and the number of shards alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plexus.session import run_folder

#: More buckets than this are joined instead of broadcast.
BROADCAST_BUCKETS = 500_000


def shard_of(key: Column, shards: int, seed: int = 42) -> Column:
    """The shard, from 0, whose seeded hash with the key is the highest.

    With one more shard, a record either stays or moves to the new one.
    """
    scores = F.array(*[F.xxhash64(F.lit(seed), F.lit(i), key) for i in range(shards)])
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def write_shards(
    docs: DataFrame, path: str | None = None, *, shards: int = 8, key: str = "doc_id", text: str = "text",
    bucket_bytes: int = 8 << 20, seed: int = 42,
) -> DataFrame:
    """Write ``docs`` as shuffled Parquet shards and return them with ``shard`` and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps in their shuffled
    order. The files go to ``path``, one folder a shard, or to a new folder
    under the checkpoint folder. Rows without a key share one shard. Equal rows,
    however many, are scattered over the buckets of their shard like any
    others. Columns named ``shard``, ``slot`` or ``bucket`` are replaced. An
    empty table gives no files and an empty result.
    """
    spark = docs.sparkSession
    path = path or run_folder(spark, "shards")
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = math.ceil(size / shards / bucket_bytes) or 1
    own = [c for c in docs.columns if c not in ("shard", "slot", "bucket")]
    scattered = docs.select(
        shard_of(F.col(key), shards, seed).alias("shard"),
        F.struct(F.monotonically_increasing_id().alias("_id"), F.struct(*own).alias("_row")).alias("record"),
    ).withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed + 1), "record._id"), F.lit(buckets)))
    # Spark's shuffle() is a Fisher-Yates shuffle; sorting first makes a repeated task deal the same order.
    shuffled = scattered.groupBy("shard", "bucket").agg(
        F.shuffle(F.array_sort(F.collect_list("record")), F.lit(seed)).alias("records")
    )
    shuffled.select("shard", "bucket", F.posexplode("records").alias("place", "record")).select(
        "shard", "bucket", "place", "record._row.*"
    ).write.partitionBy("shard").parquet(path)

    written = spark.read.schema(
        "bucket long, place int, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(own).schema) + ", shard int"
    ).parquet(path)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    if shards * buckets <= BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    return written.join(offsets, ["shard", "bucket"]).select(*own, "shard", (F.col("offset") + F.col("place")).alias("slot"))
