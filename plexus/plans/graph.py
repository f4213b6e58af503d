"""Graph jobs: vertices and edges, degrees, similarity, communities and matching."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus import schemas
from plexus.operators import graph as g
from plexus.operators import louvain as lv
from plexus.operators import matching
from plexus.operators import similarity as sim
from plexus.operators import users
from plexus.plans import interests, questions
from plexus.session import materialize, run_folder
from plexus.sources import io


def build_interest_graph(spark: SparkSession, tables_dir: str) -> g.Graph:
    qs = questions.build_all_questions(spark, tables_dir)
    return g.build(qs, interests.build_interests(spark, tables_dir, all_questions=qs))


def graph_vertices(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """All vertices, each once; one table per label is written under ``out``."""
    graph = build_interest_graph(spark, tables_dir)
    out = out or run_folder(spark, "graph-vertices")
    for label, df in graph.vertices.items():
        io.write_table(df, f"{out}/{label}")
    parts = [io.read_table(spark, f"{out}/{label}").select(F.lit(label).alias("label"), "*")
             for label in graph.vertices]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def build_graph(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write four vertex tables and five edge tables; return the edges."""
    graph = build_interest_graph(spark, tables_dir)
    out = out or run_folder(spark, "graph")
    for label, df in graph.vertices.items():
        io.write_table(df, f"{out}/vertices/{label}")
    for edge_type, df in graph.edges.items():
        io.write_table(df, f"{out}/edges/{edge_type}")
    parts = [io.read_table(spark, f"{out}/edges/{t}").select(F.lit(t).alias("edge_type"), "src", "dst")
             for t in graph.edges]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _question_graph(spark: SparkSession, tables_dir: str) -> g.Graph:
    qs = questions.build_all_questions(spark, tables_dir)
    return g.build(qs, spark.createDataFrame([], "user_id string, name string, topic string, keywords array<string>"))


def keyword_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions per keyword and topics it belongs to."""
    graph = _question_graph(spark, tables_dir)
    return keyword_degrees_of(graph)


def keyword_degrees_of(graph: g.Graph) -> DataFrame:
    holders = graph.edges["HAS_KEYWORD"].groupBy(F.col("dst").alias("keyword")).agg(
        F.count(F.lit(1)).alias("questions"))
    topics = graph.edges["BELONGS"].groupBy(F.col("src").alias("keyword")).agg(F.count(F.lit(1)).alias("topics"))
    return holders.join(topics, "keyword", "left").select(
        "keyword", "questions", F.coalesce("topics", F.lit(0)).cast("long").alias("topics"))


def topic_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interested users per topic, most popular first."""
    edges = g.build(spark.createDataFrame([], schemas.QUESTION),
                    interests.build_interests(spark, tables_dir)).edges["INTERESTED_IN_TOPIC"]
    return edges.groupBy(F.col("dst").alias("topic")).agg(F.count(F.lit(1)).alias("users")) \
        .orderBy(F.col("users").desc(), F.col("topic").asc())


# ---------------------------------------------------------------- similarity

def _with_titles(pairs: DataFrame, qvertices: DataFrame) -> DataFrame:
    ta = qvertices.select(F.col("vertex_key").alias("question_a"), F.col("title").alias("title_a"))
    tb = qvertices.select(F.col("vertex_key").alias("question_b"), F.col("title").alias("title_b"))
    named = pairs.select(F.col("a").alias("question_a"), F.col("b").alias("question_b"), "similarity")
    return named.join(ta, "question_a", "left").join(tb, "question_b", "left").select(
        "question_a", "question_b", "title_a", "title_b", "similarity")


def question_similarity(graph: g.Graph, threshold: float = 0.2, top_k: int | None = None,
                        block_sets: int = sim.BLOCK_SETS) -> DataFrame:
    memberships = graph.edges["HAS_KEYWORD"].select(F.col("src").alias("node"), F.col("dst").alias("item"))
    if top_k is not None:
        return _with_titles(sim.best_partners(memberships, threshold, top_k), graph.vertices["Question"])
    # All pairs are too many to look their titles up afterwards.
    titles = graph.vertices["Question"].select(F.col("vertex_key").alias("node"), "title")
    titled = memberships.join(titles, "node", "left").select(F.struct("node", "title").alias("node"), "item")
    return sim.overlap_pairs(titled, threshold, block_sets=block_sets).select(
        F.col("a.node").alias("question_a"), F.col("b.node").alias("question_b"),
        F.col("a.title").alias("title_a"), F.col("b.title").alias("title_b"), "similarity")


def similar_questions(spark: SparkSession, tables_dir: str, threshold: float = 0.2, out: str | None = None) -> DataFrame:
    """Every question pair whose keyword overlap reaches the threshold, merged into the edges stored at ``out``."""
    result = question_similarity(_question_graph(spark, tables_dir), threshold)
    return io.upsert_table(result, out or run_folder(spark, "similar-questions"), ["question_a", "question_b"])


def similar_questions_topk(spark: SparkSession, tables_dir: str, threshold: float = 0.2, k: int = 10,
                           out: str | None = None) -> DataFrame:
    """Question similarity limited to each question's ``k`` best partners, merged into the edges stored at ``out``."""
    result = question_similarity(_question_graph(spark, tables_dir), threshold, top_k=k)
    return io.upsert_table(result, out or run_folder(spark, "similar-questions-topk"), ["question_a", "question_b"])


def similar_questions_capped(spark: SparkSession, tables_dir: str, threshold: float = 0.2,
                             cap: int = 1000) -> DataFrame:
    """Question similarity for corpora with very common keywords: no task gets over about ``cap`` holders of one.

    Common keywords are split instead of left out, so no pair is missing.
    """
    return question_similarity(_question_graph(spark, tables_dir), threshold, block_sets=cap)


def similarity_edges_merge(spark: SparkSession, tables_dir: str, threshold: float = 0.2, k: int = 10,
                           out: str | None = None) -> DataFrame:
    """Merge the run on all questions into edges stored from the forum questions alone."""
    empty = spark.createDataFrame([], "user_id string, name string, topic string, keywords array<string>")
    qs = questions.build_all_questions(spark, tables_dir)
    stored = question_similarity(g.build(qs.where(F.col("source") == "reddit"), empty), threshold, top_k=k)
    new = question_similarity(g.build(qs, empty), threshold, top_k=k)
    merged = sim.merge_edges(
        stored.select(F.col("question_a").alias("a"), F.col("question_b").alias("b"), "similarity"),
        new.select(F.col("question_a").alias("a"), F.col("question_b").alias("b"), "similarity"),
    )
    out = out or run_folder(spark, "similarity-merged")
    io.write_table(merged, out)
    return io.read_table(spark, out).select(F.col("a").alias("question_a"), F.col("b").alias("question_b"),
                                            "similarity", "in_new")


def user_similarity(interest_rows: DataFrame, threshold: float = 0.1, k: int = 10) -> DataFrame:
    """``(a, b, similarity)`` between users by their topic sets."""
    memberships = interest_rows.select(F.col("user_id").alias("node"), F.col("topic").alias("item"))
    return sim.best_partners(memberships, threshold, k)


def similar_users(spark: SparkSession, tables_dir: str, threshold: float = 0.1, k: int = 10,
                  out: str | None = None) -> DataFrame:
    """Pairs of users with overlapping topics, each keeping its ``k`` best partners, merged into the edges at ``out``."""
    rows = interests.build_interests(spark, tables_dir)
    pairs = user_similarity(rows, threshold, k)
    names = users.profiles(rows).select("user_id", "name")
    na = names.select(F.col("user_id").alias("user_a"), F.col("name").alias("name_a"))
    nb = names.select(F.col("user_id").alias("user_b"), F.col("name").alias("name_b"))
    result = pairs.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "similarity") \
        .join(na, "user_a", "left").join(nb, "user_b", "left") \
        .select("user_a", "user_b", "name_a", "name_b", "similarity")
    return io.upsert_table(result, out or run_folder(spark, "similar-users"), ["user_a", "user_b"])


# --------------------------------------------------------------- communities

def _communities(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    rows = interests.build_interests(spark, tables_dir)
    pairs = user_similarity(rows)
    edges = pairs.select("a", "b", F.col("similarity").alias("w"))
    nodes = users.profiles(rows).select(F.col("user_id").alias("node"))
    assignment = lv.louvain(nodes, edges).select(F.col("node").alias("user_id"), "community_id")
    return rows, edges, assignment


def user_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Louvain communities of the user similarity graph; community id = smallest member."""
    return _communities(spark, tables_dir)[2]


def community_modularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, communities and weighted modularity of the community assignment."""
    _rows, edges, assignment = _communities(spark, tables_dir)
    q = lv.modularity_of(lv.symmetric(edges),
                         assignment.select(F.col("user_id").alias("node"), F.col("community_id").alias("comm")))
    counts = assignment.agg(F.count(F.lit(1)).alias("users"), F.count_distinct("community_id").alias("communities"))
    return counts.join(q, how="inner").select("users", "communities", "modularity")


def community_topic_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics of each community's members, with member counts and shares."""
    rows, _edges, assignment = _communities(spark, tables_dir)
    size = assignment.groupBy("community_id").agg(F.count(F.lit(1)).alias("members"))
    topics = rows.select("user_id", "topic").distinct().join(assignment, "user_id")
    per = topics.groupBy("community_id", "topic").agg(F.count(F.lit(1)).alias("users"))
    return per.join(size, "community_id").select(
        "community_id", "topic", "users", (F.col("users") / F.col("members")).alias("share"))


# -------------------------------------------------------------- stored graph

def _similarity_edges(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(F.col(a).alias("src"), F.col(b).alias("dst"), "similarity")


def publish_graph(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge all vertices and edges, similarity and user communities included, into the graph stored at ``out``.

    Two tables are kept there: ``vertices``, with the columns of each question
    and the community of each user, and ``edges``. Returns both as one table.
    """
    out = out or run_folder(spark, "stored-graph")
    qs = questions.build_all_questions(spark, tables_dir)
    rows = interests.build_interests(spark, tables_dir, all_questions=qs)
    graph = g.build(qs, rows)
    alike = materialize(user_similarity(rows))
    graph.edges["IS_SIMILAR_QUESTION"] = _similarity_edges(question_similarity(graph, top_k=10), "question_a", "question_b")
    graph.edges["SIMILAR_USERS"] = _similarity_edges(alike, "a", "b")
    communities = lv.louvain(
        graph.vertices["User"].select(F.col("vertex_key").alias("node")), alike.select("a", "b", F.col("similarity").alias("w"))
    ).select(F.col("node").alias("vertex_key"), "community_id")

    users_in = graph.vertices["User"].join(communities, "vertex_key", "left")
    asked = graph.vertices["Question"].join(g.question_properties(qs), "vertex_key", "left")
    labelled = {**graph.vertices, "User": users_in, "Question": asked}
    vertices, edges = (functools.reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), [
        df.withColumn(kind, F.lit(name)) for name, df in parts.items()
    ]) for kind, parts in (("label", labelled), ("edge_type", graph.edges)))
    vertices = io.upsert_table(vertices, f"{out}/vertices", ["label", "vertex_key"])
    edges = io.upsert_table(edges, f"{out}/edges", ["edge_type", "src", "dst"])
    none = F.lit(None)
    return vertices.select(
        F.col("label").alias("element"), F.col("vertex_key").alias("src"), none.cast("string").alias("dst"),
        none.cast("double").alias("similarity"), "community_id",
    ).unionByName(edges.select(F.col("edge_type").alias("element"), "src", "dst", "similarity", none.cast("string").alias("community_id")))


def graph_match(spark: SparkSession, tables_dir: str, src_label: str | None = "User",
                edge_type: str | None = "INTERESTED_IN_TOPIC", dst_label: str | None = "Topic") -> DataFrame:
    """Both vertices and the edge of every match of a one-hop pattern; ``None`` matches any label or type."""
    qs = questions.build_all_questions(spark, tables_dir)
    rows = interests.build_interests(spark, tables_dir, all_questions=qs)
    graph = g.build(qs, rows)
    if edge_type in (None, "IS_SIMILAR_QUESTION"):
        alike = question_similarity(graph, top_k=10)
        graph.edges["IS_SIMILAR_QUESTION"] = _similarity_edges(alike, "question_a", "question_b")
    if edge_type in (None, "SIMILAR_USERS"):
        graph.edges["SIMILAR_USERS"] = _similarity_edges(user_similarity(rows), "a", "b")
    return g.match(graph, src_label, edge_type, dst_label)


# ------------------------------------------------------------------ matching

def match_questions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each pair of users who met, the ``k`` questions holding most shared keywords."""
    qs = questions.build_all_questions(spark, tables_dir)
    rows = interests.build_interests(spark, tables_dir, all_questions=qs)
    graph = g.build(qs, rows)
    who = interests.build_users_latest(spark, tables_dir)
    shared = users.shared_interests(io.read_raw(spark, tables_dir, "pairings"), who, users.profiles(rows))
    wanted = materialize(shared.select(F.struct("user_a", "user_b").alias("seeker"), F.explode("shared_keywords").alias("keyword")))
    upvotes = g.keyed_questions(qs).groupBy("question_key").agg(F.max("upvotes").alias("upvotes"))
    held = graph.edges["HAS_KEYWORD"].groupBy(F.col("src").alias("question_key")).agg(F.collect_set("dst").alias("keywords"))
    best = matching.best_questions(wanted, held.join(upvotes, "question_key", "left"), k)
    titles = graph.vertices["Question"].select(F.col("vertex_key").alias("question_key"), "title")
    return best.join(titles, "question_key", "left").select("seeker.*", "rank", "question_key", "title", "matched", "upvotes")
