"""User tables: dated exports, keyed upserts, interest sampling and profiles.

Interest sampling never pairs every user with every topic keyword. Topics and
keywords get dense per-topic indices once; each user then draws its indices
inside its own row and an equi-join on ``(topic, index)`` fetches the keywords. Work is proportional to the rows
produced, and a topic holding a third of all keywords is indexed in many
salted buckets instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plexus import schemas
from plexus.functions import text as tx
from plexus.functions.exprs import let
from plexus.session import materialize

#: Users whose keywords are drawn in one task, about: their draws are gathered in its memory.
USERS_TOGETHER = 100

USER_COLUMNS = [
    "user_id", "name", "username", "snapshot_date", "sports", "tech", "video",
    *schemas.FAVORITE_COLUMNS, "tech_dummy_id",
]


def _flag(col: Column) -> Column:
    return F.when(col == "True", F.lit(True)).when(col == "False", F.lit(False))


def user_rows(exports: DataFrame) -> DataFrame:
    """Typed user rows with a stable string id; rows without any key are dropped."""
    user_id = F.coalesce(F.col("doc_key.id").cast("string"), tx.content_id(F.col("doc_key.name")))
    rows = exports.select(
        user_id.alias("user_id"),
        F.col("doc_key.name").alias("name"),
        "username",
        "snapshot_date",
        _flag(F.col("sports")).alias("sports"),
        _flag(F.col("tech")).alias("tech"),
        _flag(F.col("video")).alias("video"),
        *[F.when(F.col(c) != "None", F.col(c)).alias(c) for c in schemas.FAVORITE_COLUMNS],
        F.col("tech_dummy_id").try_cast("int").alias("tech_dummy_id"),
    )
    return rows.where(F.col("user_id").isNotNull())


def collapse_users(rows: DataFrame) -> DataFrame:
    """One row per user id: the smallest copy in column order, nulls first."""
    rest = USER_COLUMNS[1:]
    picked = rows.groupBy("user_id").agg(F.min(F.struct(*rest)).alias("_u"))
    return picked.select("user_id", *[F.col(f"_u.{c}").alias(c) for c in rest])


def latest_export(exports: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the newest export as a whole (a scalar subquery, pruned at scan time)."""
    return exports.where(F.col(date_col) == exports.select(F.max(date_col)).scalar())


def upsert_users(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Keyed upsert: a user's row from the newest export replaces its whole older row.

    Users absent from the updates keep their row. Copies within one export
    collapse to the smallest. Applying the same updates twice changes nothing.
    """
    union = updates if target is None else target.select(*USER_COLUMNS).unionByName(updates.select(*USER_COLUMNS))
    rest = USER_COLUMNS[1:]
    picked = union.groupBy("user_id").agg(
        F.min(F.struct((-F.unix_date("snapshot_date")).alias("_newest"), F.struct(*rest).alias("row"))).alias("_u")
    )
    return picked.select("user_id", *[F.col(f"_u.row.{c}").alias(c) for c in rest])


def deleted_users(exports: DataFrame) -> DataFrame:
    """``user_id`` of the users that the latest export no longer has."""
    latest = user_rows(latest_export(exports)).select("user_id")
    return user_rows(exports).select("user_id").distinct().join(latest, "user_id", "left_anti")


def erased_usernames(exports: DataFrame, deleted: DataFrame) -> DataFrame:
    """Every ``username`` that deleted users had in any export, unless a present user holds it."""
    held = collapse_users(user_rows(latest_export(exports))).select("username")
    had = user_rows(exports).join(deleted, "user_id", "left_semi").select("username").where("username IS NOT NULL")
    return had.distinct().join(held, "username", "left_anti")


def without_users(exports: DataFrame, deleted: DataFrame) -> DataFrame:
    """The rows of all exports but those of deleted users; rows without any key stay."""
    user_id = F.coalesce(F.col("doc_key.id").cast("string"), tx.content_id(F.col("doc_key.name")))
    return exports.join(deleted, user_id == deleted["user_id"], "left_anti")


def without_usernames(pairings: DataFrame, erased: DataFrame) -> DataFrame:
    """The pairings in which no erased username takes part."""
    for side in ("user_a", "user_b"):
        pairings = pairings.join(erased.select(F.col("username").alias(side)), side, "left_anti")
    return pairings


# ------------------------------------------------------------ interest draws

def _shifted(half: Column, other: Column, size: Column, key: Column, turn: int) -> Column:
    return F.pmod(half + F.pmod(F.xxhash64(key, F.lit(turn), other), size), size)


def permuted_index(i: Column, n: Column, key: Column) -> Column:
    """Where a pseudo-random permutation of ``[0, n)``, chosen by ``key``, puts ``i``.

    The index is split into a place in a nearly square grid of at least ``n``
    cells, and each half is shifted in turn by a hash of the other (a Feistel
    network), which permutes the cells. A result outside ``[0, n)``, rare since
    fewer than ``sqrt(n)`` cells lie there, is permuted again until it falls
    inside; as many repeats as there are such cells are enough.
    """

    def permute(x: Column, columns: Column, rows: Column) -> Column:
        column, row = x % columns, F.floor(x / columns)
        return let(_shifted(column, row, columns, key, 0), lambda c1: let(
            _shifted(row, c1, rows, key, 1), lambda r1: let(
                _shifted(c1, r1, columns, key, 2), lambda c2: _shifted(r1, c2, rows, key, 3) * columns + c2)))

    def inside(columns: Column, rows: Column) -> Column:
        again = lambda x: F.aggregate(
            F.sequence(F.lit(0).cast("long"), columns * rows - n), x,
            lambda y, _: F.when(y < n, y).otherwise(permute(y, columns, rows)))
        return let(permute(i, columns, rows), lambda x: F.when(x < n, x).otherwise(again(x)))

    return let(F.ceil(F.sqrt(n)), lambda columns: let(F.ceil(n / columns), lambda rows: inside(columns, rows)))


def sample_indices(n: Column, m: int, key: Column) -> Column:
    """``min(m, n)`` distinct pseudo-random indices in ``[0, n)``, keyed by ``key``.

    They are the first ``m`` of a permutation, so the work grows with ``m``
    alone and no list of indices already taken is kept.
    """

    def pick(k: Column, nn: Column) -> Column:
        zero = F.lit(0).cast("long")
        drawn = F.transform(F.sequence(zero, F.lit(m - 1).cast("long")), lambda i: permuted_index(i, nn, k))
        return F.when(nn > m, drawn).when(nn > 0, F.sequence(zero, nn - 1)).otherwise(F.array().cast("array<long>"))

    return let(key, lambda k: let(n.cast("long"), lambda nn: pick(k, nn)))


def draw_rows(df: DataFrame, n: str, m: int, key: str, index: str) -> DataFrame:
    """One row with ``index`` for each of the ``sample_indices`` of every row of ``df``; ``n`` and ``key`` name columns.

    Each turn of the permutation is a column of its own, which Spark compiles;
    inside an array function it would interpret them for every draw.
    """
    col = F.col
    rows = df.withColumn("_columns", F.ceil(F.sqrt(n))).withColumn("_rows", F.ceil(col(n) / col("_columns")))
    rows = rows.where(col(n) > 0).withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"), F.least(col(n), F.lit(m)) - 1)))
    rows = rows.withColumn("_r0", F.floor(col("_i") / col("_columns")))
    rows = rows.withColumn("_c1", _shifted(col("_i") % col("_columns"), col("_r0"), col("_columns"), col(key), 0))
    rows = rows.withColumn("_r1", _shifted(col("_r0"), col("_c1"), col("_rows"), col(key), 1))
    rows = rows.withColumn("_c2", _shifted(col("_c1"), col("_r1"), col("_columns"), col(key), 2))
    rows = rows.withColumn("_x", _shifted(col("_r1"), col("_c2"), col("_rows"), col(key), 3) * col("_columns") + col("_c2"))
    drawn = F.when(col(n) <= m, col("_i")).when(col("_x") < col(n), col("_x")).otherwise(permuted_index(col("_x"), col(n), col(key)))
    # A draw is never null. Saying so keeps joins from working it out twice to make sure.
    return rows.withColumn(index, F.coalesce(drawn, F.lit(0))).drop("_columns", "_rows", "_i", "_r0", "_c1", "_r1", "_c2", "_x")


def dense_index(df: DataFrame, group_cols: list[str], item_col: str, buckets: int = 64) -> DataFrame:
    """Add ``idx``: the 0-based rank of ``item_col`` within its group.

    Items are split into hashed buckets; bucket sizes give per-bucket offsets
    (a tiny table), and rows are numbered within ``(group, bucket)``, so no
    task ever holds a whole hot group.
    """
    b = F.pmod(F.xxhash64(F.col(item_col)), F.lit(buckets)).cast("int")
    with_b = df.withColumn("_b", b)
    sizes = with_b.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    local = with_b.withColumn(
        "_l", F.row_number().over(Window.partitionBy(*group_cols, "_b").orderBy(item_col)) - 1
    )
    return local.join(offsets, [*group_cols, "_b"]).withColumn("idx", (F.col("_off") + F.col("_l")).cast("long")) \
        .drop("_b", "_off", "_l")


def draw_interests(users: DataFrame, pool: DataFrame, topics_per_user: int = 10,
                   keywords_per_topic: int = 500, seed: str = "interests", per_user: bool = True) -> DataFrame:
    """``(user_id, name, topic, keywords)``: up to ``topics_per_user`` topics per user and
    up to ``keywords_per_topic`` sorted keywords per drawn topic, from the pool of
    ``(topic, keyword)`` pairs. ``per_user=False`` shares one draw among all users.
    """
    topics = dense_index(pool.select("topic").distinct(), [], "topic").withColumnRenamed("idx", "tidx")
    n_topics = topics.select(F.count(F.lit(1))).scalar()
    # Written first, so that Spark knows its size: a small pool is sent to the draws instead of shuffling these.
    keywords = materialize(dense_index(pool.select("topic", "keyword").distinct(), ["topic"], "keyword")
                           .withColumnRenamed("idx", "kidx"), "keyword-pool")
    sizes = pool.groupBy("topic").agg(F.count_distinct("keyword").alias("k_t"))

    who = F.col("user_id") if per_user else F.lit("")
    topic_key = F.concat_ws("\u0001", F.lit(seed), F.lit("topic"), who)
    # The topic count is projected first: a subquery may not sit inside a lambda.
    with_n = users.select("user_id", "name", n_topics.alias("_n"))
    user_topics = with_n.select(
        "user_id", "name", F.explode(sample_indices(F.col("_n"), topics_per_user, topic_key)).alias("tidx")
    ).join(topics, "tidx").join(sizes, "topic")
    kw_key = F.concat_ws("\u0001", F.lit(seed), F.lit("keyword"), who, F.col("topic"))
    # Few rows, but each makes hundreds: by their size alone, Spark would put them all in one task.
    tasks = -(-users.count() // USERS_TOGETHER) or 1
    dealt = user_topics.select("user_id", "name", "topic", "k_t", kw_key.alias("key")).repartition(tasks, "user_id", "topic")
    draws = draw_rows(dealt, "k_t", keywords_per_topic, "key", "kidx").select("user_id", "name", "topic", "kidx")
    return draws.join(keywords, ["topic", "kidx"]).groupBy("user_id", "name", "topic").agg(
        F.sort_array(F.collect_list("keyword")).alias("keywords")
    )


def profiles(interests: DataFrame) -> DataFrame:
    """Per user: sorted distinct topics and sorted distinct keywords over all topics."""
    return interests.groupBy("user_id", "name").agg(
        F.sort_array(F.collect_set("topic")).alias("topics"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("keywords")))).alias("keywords"),
    )


def interest_coverage(pool: DataFrame, interests: DataFrame) -> DataFrame:
    """Per topic of the pool, how many of its keywords at least one user drew under it."""
    drawn = interests.select("topic", F.explode("keywords").alias("keyword")).distinct() \
        .groupBy("topic").agg(F.count(F.lit(1)).alias("drawn"))
    sizes = pool.groupBy("topic").agg(F.count(F.lit(1)).alias("pool_keywords"))
    counts = sizes.join(drawn, "topic", "left").select(
        "topic", "pool_keywords", F.coalesce("drawn", F.lit(0)).cast("long").alias("drawn_keywords"))
    return counts.withColumn("share", F.col("drawn_keywords") / F.col("pool_keywords"))


def user_history(exports: DataFrame) -> DataFrame:
    """One row per version of a user's profile, with the export dates between which it held.

    A version lasts while the user is in every export with the same values;
    ``valid_to`` is the first export date after it, or null for current ones.
    """
    values = [c for c in USER_COLUMNS if c not in ("user_id", "snapshot_date")]
    # One row per export date, so the window over all of them is small.
    in_order = Window.orderBy("snapshot_date")
    dates = exports.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(in_order).alias("number"), F.lead("snapshot_date").over(in_order).alias("next_date"))
    daily = user_rows(exports).groupBy("user_id", "snapshot_date").agg(F.min(F.struct(*values)).alias("profile"))
    own = Window.partitionBy("user_id").orderBy("number")
    goes_on = (F.lag("number").over(own) == F.col("number") - 1) & F.lag("profile").over(own).eqNullSafe(F.col("profile"))
    versions = daily.join(dates, "snapshot_date") \
        .withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("starts").over(own))
    return versions.groupBy("user_id", "version").agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("next_date", "number").alias("valid_to"),
        F.min("profile").alias("profile"),
    ).select("user_id", "valid_from", "valid_to", "profile.*")


def _overlap(a: Column, b: Column, shared: Column) -> Column:
    return F.when((F.size(a) > 0) & (F.size(b) > 0),
                  F.size(shared).cast("double") / F.least(F.size(a), F.size(b)).cast("double"))


def pairs_who_met(pairings: DataFrame, users: DataFrame) -> DataFrame:
    """Each unordered pair of known usernames that met, how often, and their user ids ``uid_a`` and ``uid_b``."""
    resolve = users.where(F.col("username").isNotNull()).groupBy("username").agg(F.min("user_id").alias("uid"))
    pairs = (
        pairings.where(F.col("user_a").isNotNull() & F.col("user_b").isNotNull() & (F.col("user_a") != F.col("user_b")))
        .select(F.least("user_a", "user_b").alias("user_a"), F.greatest("user_a", "user_b").alias("user_b"))
        .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("pairings"))
    )
    ra = resolve.select(F.col("username").alias("user_a"), F.col("uid").alias("uid_a"))
    rb = resolve.select(F.col("username").alias("user_b"), F.col("uid").alias("uid_b"))
    return pairs.join(ra, "user_a").join(rb, "user_b")


def user_records(users: DataFrame, exports: DataFrame, pairings: DataFrame, interests: DataFrame) -> DataFrame:
    """Everything stored about each of ``users``: ``user_id``, ``dataset`` and the whole row as JSON in ``record``.

    A meeting counts for both users who took part, known by their username; one
    with oneself counts once. Repeated rows stay repeated.
    """
    iso = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    record = lambda df: F.to_json(F.struct(*df.columns), iso).alias("record")
    user_id = F.coalesce(F.col("doc_key.id").cast("string"), tx.content_id(F.col("doc_key.name")))
    profiles = exports.select(user_id.alias("user_id"), F.lit("user_exports").alias("dataset"), record(exports))
    names = users.where(F.col("username").isNotNull()).groupBy("username").agg(F.min("user_id").alias("user_id"))
    took_part = F.explode(F.array_distinct(F.array("user_a", "user_b"))).alias("username")
    meetings = pairings.select(took_part, F.lit("pairings").alias("dataset"), record(pairings)).join(names, "username")
    drawn = interests.select("user_id", F.lit("user_topic_keywords").alias("dataset"), record(interests))
    return profiles.unionByName(meetings.drop("username")).unionByName(drawn).join(users.select("user_id"), "user_id", "left_semi")


def shared_interests(pairings: DataFrame, users: DataFrame, user_profiles: DataFrame) -> DataFrame:
    """Shared topics and keywords of every pair of users who met, with overlaps."""
    pa = user_profiles.select(F.col("user_id").alias("uid_a"), F.col("topics").alias("ta"), F.col("keywords").alias("ka"))
    pb = user_profiles.select(F.col("user_id").alias("uid_b"), F.col("topics").alias("tb"), F.col("keywords").alias("kb"))
    empty = F.array().cast("array<string>")
    joined = pairs_who_met(pairings, users).join(pa, "uid_a", "left").join(pb, "uid_b", "left")
    ta, tb = F.coalesce("ta", empty), F.coalesce("tb", empty)
    ka, kb = F.coalesce("ka", empty), F.coalesce("kb", empty)
    st = F.array_sort(F.array_intersect(ta, tb))
    sk = F.array_sort(F.array_intersect(ka, kb))
    return joined.select(
        "user_a", "user_b", F.col("pairings").cast("long").alias("pairings"),
        st.alias("shared_topics"), sk.alias("shared_keywords"),
        _overlap(ta, tb, st).alias("topic_overlap"), _overlap(ka, kb, sk).alias("keyword_overlap"),
    )


def favorite_questions(pairs: DataFrame, users: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """For each favourite that two users who met share, the ``k`` most upvoted questions that name it.

    ``questions`` has ``question_key``, ``title`` and ``upvotes``. A title names a
    favourite if it holds the favourite's words in a row, whatever their case and
    punctuation. A favourite's best questions are the same for every pair, so
    they are ranked once.
    """
    of = lambda side: users.select(F.col("user_id").alias(f"uid_{side}"), F.struct(*schemas.FAVORITE_COLUMNS).alias(side))
    same = F.array(*[
        F.when(F.col(f"a.{c}") == F.col(f"b.{c}"), F.struct(F.lit(c).alias("field"), F.col(f"a.{c}").alias("favorite")))
        for c in schemas.FAVORITE_COLUMNS
    ])
    shared = pairs.join(of("a"), "uid_a").join(of("b"), "uid_b") \
        .select("user_a", "user_b", F.explode(F.array_compact(same)).alias("of")).select("user_a", "user_b", "of.*")

    words = lambda c: tx.whitespace_tokens(tx.clean_text(F.col(c)))
    names = shared.select("favorite").distinct().withColumn("words", words("favorite")).where(F.size("words") > 0) \
        .select("favorite", F.array_join("words", " ").alias("phrase"), F.size("words").alias("n"))
    lengths = names.select(F.collect_set("n")).scalar()
    runs = F.expr("""array_distinct(flatten(transform(filter(lengths, n -> n <= size(words)),
        n -> transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' ')))))""")
    titles = questions.select("*", words("title").alias("words"), lengths.alias("lengths"))
    named = titles.select("question_key", "title", "upvotes", F.explode(runs).alias("phrase")).join(names, "phrase")
    best = Window.partitionBy("favorite").orderBy(F.col("upvotes").desc_nulls_last(), F.col("question_key").asc())
    named = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return shared.join(named, "favorite").select(
        "user_a", "user_b", "field", "favorite", F.col("rank").cast("int").alias("rank"), "question_key", "title", "upvotes")
