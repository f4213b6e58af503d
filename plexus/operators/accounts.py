"""Test accounts: names list -> users, preferences and credential records.

Account ids follow the names list's stored order: by file, then by row within
the file. Positions are numbered without a single-task window: a tiny table
holds how many rows come before each file, and every row adds that to its index
in the file. The n x n name combinations are generated per first
name with ``sequence`` and an equi-join on the last name's position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plexus import schemas

# Which flag switches each favourite on.
FAVORITE_FLAG = {
    "favorite_sport": "sports", "favorite_league": "sports", "favorite_athlete": "sports",
    "favorite_team": "sports", "favorite_brand": "tech", "favorite_movie": "video",
    "favorite_genre": "video", "favorite_actor": "video", "favorite_director": "video",
}


def with_position(df: DataFrame, col: str = "pos") -> DataFrame:
    """Add the 0-based position of each row in the order of the partitions."""
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_pid", F.spark_partition_id())
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return tagged.join(offsets.select("_pid", "_off", "_first"), "_pid").withColumn(
        col, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("long")
    ).drop("_mid", "_pid", "_off", "_first")


def with_stored_position(df: DataFrame, col: str = "pos") -> DataFrame:
    """Add the 0-based position of each row of a table of Parquet files: by file path, then by row in the file."""
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")).select(
        "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return tagged.join(offsets, "_file").withColumn(col, F.col("_off") + F.col("_row")).drop("_file", "_row", "_off")


def generate_users(names: DataFrame, domain: str) -> DataFrame:
    """``(id, firstName, lastName, username, email)`` for every first x last name pair.

    Names count from 0 in the order of their column ``pos``, or as they come without one.
    """
    positioned = names if "pos" in names.columns else with_position(names)
    n = positioned.select(F.count(F.lit(1))).scalar()
    firsts = positioned.select(F.col("pos").alias("i"), "firstName")
    lasts = positioned.select(F.col("pos").alias("j"), "lastName")
    pairs = firsts.select("i", "firstName", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("j"))
    joined = pairs.join(lasts, "j")
    username = F.concat(F.lower("firstName"), F.lower("lastName"))
    return joined.select(
        (F.col("i") * n + F.col("j")).cast("long").alias("id"),
        "firstName", "lastName",
        username.alias("username"),
        F.concat(username, F.lit("@" + domain)).alias("email"),
    )


def _coin(seed: str, what: str, key: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(what), key), F.lit(2)) == 1


def assign_preferences(accounts: DataFrame, choices: dict[str, list[str]],
                       seed: str = "preferences", none_as_string: bool = False) -> DataFrame:
    """Random interest flags and favourites drawn from ``choices``; repeatable per seed."""
    key = F.col("id")
    flags = {f: _coin(seed, f, key) for f in ("sports", "tech", "video")}
    cols = [F.col("id"), F.col("username")] + [flags[f].alias(f) for f in ("sports", "tech", "video")]
    off = F.lit("None") if none_as_string else F.lit(None).cast("string")
    for fav in schemas.FAVORITE_COLUMNS:
        values = choices[fav]
        pick = F.element_at(
            F.array(*[F.lit(v) for v in values]),
            (F.pmod(F.xxhash64(F.lit(seed), F.lit(fav), key), F.lit(len(values))) + 1).cast("int"),
        )
        cols.append(F.when(flags[FAVORITE_FLAG[fav]], pick).otherwise(off).alias(fav))
    cols.append(F.pmod(F.xxhash64(F.lit(seed), F.lit("tech_dummy_id"), key), F.lit(32)).cast("int")
                .alias("tech_dummy_id"))
    return accounts.select(*cols)


def hmac_sha256(key: bytes, message: Column) -> Column:
    """HMAC-SHA256 of a binary column under a constant key (RFC 2104), on the JVM."""
    block = 64
    if len(key) > block:
        import hashlib

        key = hashlib.sha256(key).digest()
    key = key.ljust(block, b"\0")
    ipad = bytearray(b ^ 0x36 for b in key)
    opad = bytearray(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), message), 256))
    return F.unhex(F.sha2(F.concat(F.lit(opad), inner), 256))


def credential_records(accounts: DataFrame, password: str, salt: bytes) -> DataFrame:
    """``(uid, email, password_hash, password_salt)`` keyed by ``salt`` over the password."""
    return accounts.select(
        F.col("id").alias("uid"),
        "email",
        hmac_sha256(salt, F.encode(F.lit(password), "UTF-8")).alias("password_hash"),
        F.lit(bytearray(salt)).alias("password_salt"),
    )
