"""User jobs: latest snapshot, upserts, interest drawing, profiles and pair matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plexus import schemas
from plexus.operators import users
from plexus.operators.graph import keyed_questions, without_edges, without_vertices
from plexus.plans import questions
from plexus.session import materialize, run_folder
from plexus.sources import io

INTEREST_TABLE = "user_topic_keywords"


def land_exports(spark: SparkSession, tables_dir: str, root: str | None = None) -> str:
    """Land the dated user exports under ``root``, one partition per export date."""
    root = root or run_folder(spark, "landing-users")
    io.land(io.read_raw(spark, tables_dir, "user_exports"), root, "snapshot_date", mode="replace")
    return root


def build_users_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    exports = io.read_raw(spark, tables_dir, "user_exports")
    return users.collapse_users(users.user_rows(users.latest_export(exports)))


def user_snapshot_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of the latest dated export, discovered as a date partition."""
    root = land_exports(spark, tables_dir)
    latest = io.read_snapshots(spark, root, latest=True)
    return users.collapse_users(users.user_rows(latest)).select(*users.USER_COLUMNS)


def user_upsert(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply every dated export as a keyed upsert; write the collection to a new path."""
    root = land_exports(spark, tables_dir)
    exports = io.read_snapshots(spark, root, latest=False)
    merged = users.upsert_users(None, users.user_rows(exports))
    out = out or run_folder(spark, "users-upserted")
    io.write_table(merged, out)
    return io.read_table(spark, out).select(*users.USER_COLUMNS)


def erase_deleted_users(spark: SparkSession, tables_dir: str, out: str | None = None, graph: str | None = None) -> DataFrame:
    """Write all stored datasets without the users who deleted their account; rows kept and removed of each.

    The cleaned datasets go to new tables under ``out``. With ``graph``, the
    folder of a stored interest graph, its vertices and edges are cleaned too.
    """
    out = out or run_folder(spark, "erased")
    exports, pairings = (io.read_raw(spark, tables_dir, name) for name in ("user_exports", "pairings"))
    deleted = materialize(users.deleted_users(exports), "deleted-users")
    collection = materialize(users.upsert_users(None, users.user_rows(exports)), "users")
    cleaned = {
        "users": (collection, collection.join(deleted, "user_id", "left_anti")),
        "user_exports": (exports, users.without_users(exports, deleted)),
        "pairings": (pairings, users.without_usernames(pairings, users.erased_usernames(exports, deleted))),
    }
    if graph:
        vertices, edges = (io.read_stored(spark, f"{graph}/{name}") for name in ("vertices", "edges"))
        cleaned |= {"vertices": (vertices, without_vertices(vertices, deleted)), "edges": (edges, without_edges(edges, deleted))}
    count = lambda df: df.select(F.count(F.lit(1))).scalar()
    report = None
    for name, (before, after) in cleaned.items():
        io.write_table(after.select(before.columns), f"{out}/{name}")
        row = spark.range(1).select(F.lit(name).alias("dataset"), count(io.read_table(spark, f"{out}/{name}")).alias("kept"), count(before).alias("all"))
        report = row if report is None else report.unionByName(row)
    return report.select("dataset", "kept", (F.col("all") - F.col("kept")).alias("removed"))


def build_interests(spark: SparkSession, tables_dir: str, seed: str = "interests",
                    per_user: bool = True, all_questions: DataFrame | None = None) -> DataFrame:
    """The interest table; pass ``all_questions`` when the caller already built it."""
    return materialize(_draw(spark, tables_dir, seed, per_user, all_questions))


def _draw(spark: SparkSession, tables_dir: str, seed: str, per_user: bool = True,
          all_questions: DataFrame | None = None) -> DataFrame:
    who = build_users_latest(spark, tables_dir).select("user_id", "name")
    qs = all_questions if all_questions is not None else questions.build_all_questions(spark, tables_dir)
    pool = materialize(questions.topic_keyword_pairs_of(qs))
    return users.draw_interests(who, pool, seed=seed, per_user=per_user)


def user_topic_keywords(spark: SparkSession, tables_dir: str, path: str | None = None,
                        seed: str = "interests") -> DataFrame:
    """Draw and publish the interest table (a named table exported as Parquet)."""
    path = path or run_folder(spark, "interests")
    return io.publish_table(_draw(spark, tables_dir, seed), INTEREST_TABLE, path)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, its interest topics and de-duplicated interest keywords."""
    return users.profiles(build_interests(spark, tables_dir))


def shared_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared topics and keywords of each pair of users who met in the app."""
    pairings = io.read_raw(spark, tables_dir, "pairings")
    who = build_users_latest(spark, tables_dir)
    return users.shared_interests(pairings, who, users.profiles(build_interests(spark, tables_dir)))


def interest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the share of its keywords that at least one user draws, to check the sampler."""
    qs = questions.build_all_questions(spark, tables_dir)
    return users.interest_coverage(questions.topic_keyword_pairs_of(qs), build_interests(spark, tables_dir, all_questions=qs))


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each user's profile over the dated exports, with the dates between which it held."""
    return users.user_history(io.read_raw(spark, tables_dir, "user_exports"))


def user_data_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """All that is stored about each user, for access requests; one folder of JSON Lines for each user under ``out``."""
    exports, pairings = (io.read_raw(spark, tables_dir, name) for name in ("user_exports", "pairings"))
    records = users.user_records(build_users_latest(spark, tables_dir), exports, pairings, build_interests(spark, tables_dir))
    out = out or run_folder(spark, "user-data")
    records.repartition("user_id").write.mode("overwrite").partitionBy("user_id").json(out)
    return spark.read.schema("user_id string, dataset string, record string").json(out).select("user_id", "dataset", "record")


def favorite_questions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Questions about the favourites that two users who met have in common."""
    who = build_users_latest(spark, tables_dir)
    pairs = users.pairs_who_met(io.read_raw(spark, tables_dir, "pairings"), who)
    titles = keyed_questions(questions.build_all_questions(spark, tables_dir)).groupBy("question_key").agg(
        F.min("title").alias("title"), F.max("upvotes").alias("upvotes"))
    return users.favorite_questions(pairs, who, titles, k)


def generated_accounts(spark: SparkSession, tables_dir: str, domain: str = "example.com") -> DataFrame:
    from plexus.operators import accounts

    return accounts.generate_users(accounts.with_stored_position(io.read_raw(spark, tables_dir, "person_names")), domain)


def generate_users(spark: SparkSession, tables_dir: str, out: str | None = None,
                   domain: str = "example.com", password: str = "change-me") -> DataFrame:
    """Test accounts from the names list; writes private and credential users as CSV."""
    users_df = generated_accounts(spark, tables_dir, domain)
    out = out or run_folder(spark, "accounts")
    io.write_csv(users_df.select("id", "firstName", "lastName", "username"), f"{out}/private_users")
    io.write_csv(users_df.select("id", "email", F.lit(password).alias("password")), f"{out}/auth_users")
    return users_df


# Favourites that the test accounts draw from, all invented.
TEST_CHOICES = {
    "favorite_sport": ["hill running", "canal rowing", "roof chess"],
    "favorite_league": ["Lowland Cup", "Harbour League", "Winter Ladder"],
    "favorite_athlete": ["Ada Quill", "Bram Oster", "Cleo Varn"],
    "favorite_team": ["Mill Lane Otters", "Dune Walkers", "Ninth Bridge"],
    "favorite_brand": ["Pellworks", "Ostra", "Kindle Hill Radio"],
    "favorite_movie": ["The Quiet Ferry", "Salt Weather", "Eleven Lanterns"],
    "favorite_genre": ["heist", "fable", "court drama"],
    "favorite_actor": ["Ines Tarrow", "Odd Fenner", "Maya Brisk"],
    "favorite_director": ["Juno Hale", "Piet Lorn", "Sana Wick"],
}


def assign_preferences(spark: SparkSession, tables_dir: str, out: str | None = None,
                       seed: str = "preferences") -> DataFrame:
    """The public user table: random flags and favourites; written as CSV."""
    from plexus.operators import accounts

    public = accounts.assign_preferences(generated_accounts(spark, tables_dir), TEST_CHOICES, seed=seed)
    out = out or run_folder(spark, "accounts-public")
    io.write_csv(public, f"{out}/public_users")
    return public


def credential_records(spark: SparkSession, tables_dir: str, password: str = "change-me",
                       salt: bytes = b"test-accounts-salt") -> DataFrame:
    """Import records for the test accounts with a keyed SHA-256 password digest."""
    from plexus.operators import accounts

    return accounts.credential_records(generated_accounts(spark, tables_dir), password, salt)
