"""Read-back report of trusted tables and the dataset catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus import schemas
from plexus.plans import forum, questions, sources
from plexus.session import run_folder
from plexus.sources import io


def readback_report(table: str, df: DataFrame, samples: int = 10) -> DataFrame:
    """``(table, section, item, value)`` rows: schema, row count, counts by topic and site, samples."""
    spark = df.sparkSession
    schema_rows = spark.createDataFrame(
        [(table, "schema", f.name, f.dataType.simpleString()) for f in df.schema.fields],
        "table string, section string, item string, value string",
    )
    count = df.agg(F.count(F.lit(1)).cast("string").alias("value")).select(
        F.lit(table).alias("table"), F.lit("rows").alias("section"), F.lit("total").alias("item"), "value")
    by_topic = df.groupBy("topic").agg(F.count(F.lit(1)).cast("string").alias("value")).select(
        F.lit(table).alias("table"), F.lit("topic").alias("section"), F.col("topic").alias("item"), "value")
    parts = [schema_rows, count, by_topic]
    site_col = "original_topic" if "original_topic" in df.columns else "subreddit"
    parts.append(df.groupBy(site_col).agg(F.count(F.lit(1)).cast("string").alias("value")).select(
        F.lit(table).alias("table"), F.lit("site").alias("section"), F.col(site_col).alias("item"), "value"))
    sample = df.orderBy("id").limit(samples)
    parts.append(sample.select(F.lit(table).alias("table"), F.lit("sample").alias("section"),
                               F.col("id").alias("item"),
                               F.to_json(F.struct("topic", "title", "keywords")).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trusted_readback_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trusted forum and Q&A-site tables, read them back and report on them."""
    reddit = forum.reddit_trusted(spark, tables_dir)
    sites = sources.stack_exchange_trusted(spark, tables_dir)
    return readback_report("reddit", reddit).unionByName(readback_report("stack_exchange", sites))


# The raw table that each source's trusted questions come from, and what the exploitation zone joins.
SOURCE_TABLES = {
    "reddit": "reddit_history", "stack_exchange": "site_pages", "trivia": "trivia_batches", "wikipedia": "articles",
    "users": "user_exports",
}


def _catalog_entries(owner: str) -> list[tuple]:
    """One entry per dataset, described from the library's own schemas."""
    entries = []
    for source, table in SOURCE_TABLES.items():
        fields = schemas.RAW_TABLES[table].fields
        dated = any(f.dataType.typeName() in ("date", "timestamp") for f in fields)
        entries.append((source, "landing", table, f"landing/{table}", owner, "as collected: " + ", ".join(f.name for f in fields),
                        "with each export" if dated else "when collected", [source, "raw"]))
        if source != "users":
            columns = ", ".join(schemas.QUESTION.fieldNames())
            entries.append((source, "trusted", "questions", f"trusted/{source}", owner, f"cleaned {table}: {columns}",
                            "after landing", [source, "questions"]))
    entries.append(("all", "exploitation", "interest_graph", "exploitation/interest_graph", owner,
                    "questions, keywords, topics and users with their edges", "after trusted", sorted(SOURCE_TABLES)))
    return entries


def dataset_catalog(spark: SparkSession, tables_dir: str, root: str = "lake", owner: str = "corpus pipeline",
                    out: str | None = None) -> DataFrame:
    """The catalog with measured row counts and quality scores, written as JSON Lines.

    A landing dataset's score is the share of its candidate rows that pass the
    null filters; a trusted dataset's is the share of candidates it keeps. The
    graph's score is the share of all candidates that reach the canonical table.
    """
    entries = spark.createDataFrame(
        _catalog_entries(owner),
        "source string, zone string, dataset string, location string, owner string, description string,"
        " refreshed string, tags array<string>",
    )
    stages = questions.cleaning_counts(spark, tables_dir)
    raw_rows = None
    for source, table in SOURCE_TABLES.items():
        part = io.read_raw(spark, tables_dir, table).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(source).alias("source"), "rows")
        raw_rows = part if raw_rows is None else raw_rows.unionByName(part)
    landing = stages.select("source", (F.col("after_filters") / F.col("read")).alias("share"))
    trusted = stages.select("source", (F.col("written") / F.col("read")).alias("share"))
    overall = stages.agg((F.sum("written") / F.sum("read")).alias("share")).select(F.lit("all").alias("source"), "share")
    trusted_rows = stages.select("source", F.col("written").alias("rows"))
    measured = (
        landing.join(raw_rows, "source", "full").select("source", F.lit("landing").alias("zone"), "share", "rows")
        .unionByName(trusted.join(trusted_rows, "source").select("source", F.lit("trusted").alias("zone"), "share", "rows"))
        .unionByName(overall.select("source", F.lit("exploitation").alias("zone"), "share",
                                    F.lit(None).cast("long").alias("rows")))
    )
    catalog = entries.join(measured, ["source", "zone"], "left").select(
        "source", "zone", "dataset",
        F.concat(F.lit(root.rstrip("/") + "/"), F.col("location")).alias("location"),
        "owner", "description", "refreshed", "tags",
        F.round(F.coalesce(F.col("share"), F.lit(1.0)) * 100).cast("int").alias("quality"),
        F.col("rows").alias("records"),
    )
    out = out or run_folder(spark, "catalog")
    io.write_json(catalog, out)
    return spark.read.schema(catalog.schema).json(out)
