"""Readers and writers at the edges of the jobs.

All readers take an explicit schema so that scans prune nested columns and
never infer; all writers replace whole tables or partitions, so a rerun or a
retried task leaves no duplicates behind.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plexus import schemas
from plexus.session import materialize

#: Empty file that marks a stored version as complete.
COMPLETE = "_COMPLETE"
#: Files that are moved at the same time.
MOVES_AT_ONCE = 16


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Scan a zone table; with a schema, only its columns are read."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed raw table ``<tables_dir>/<name>.parquet`` with its schema."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", schemas.RAW_TABLES[name])


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Multi-line JSON documents; a top-level array gives one row per element."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.json`` below ``root``, an object whose keys are subreddit names, as a map column.

    ``object_name`` is the file's path below ``root``.
    """
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(root, wholetext=True)
    return files.select(
        path_below(root).alias("object_name"),
        F.from_json("value", schemas.LISTINGS["posts"].dataType).alias("posts"),
    )


def path_below(root: str) -> Column:
    """The path below ``root`` of the file that a row was read from."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = re.sub("^[a-zA-Z0-9]+:/*", "", root).strip("/")
    return F.regexp_replace(path, rf"^.*?/\Q{folder}\E/", "")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, **options: bool | str) -> DataFrame:
    """CSV with a header, RFC 4180 quoting and values kept exactly as written."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .options(**options)
        .csv(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Replace a table, schema included."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """Number, folder and completeness of every version stored below ``path``, oldest first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [status.getPath() for status in fs.globStatus(pattern) or []]
    return sorted((int(f.getName().split("-")[1]), f.toString(), path_exists(spark, f"{f.toString()}/{COMPLETE}")) for f in folders)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a table kept by ``upsert_table``, or None if there is none.

    A plain table at ``path`` counts as the version before the first.
    """
    complete = [folder for _, folder, whole in _versions(spark, path) if whole]
    if complete:
        return read_table(spark, complete[-1])
    plain = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*.parquet")
    files = plain.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(plain)
    return read_table(spark, path) if files else None


def upsert_table(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Merge ``df`` into the table at ``path``: rows of a known key replace the stored ones, other stored rows stay.

    ``df`` has each key once, without nulls. The merged table is written to a
    folder of its own below ``path`` and marked as complete at the end, so
    readers keep the version before it until then, also if the run fails. Earlier
    versions stay until their owner removes them. One run at a time may write.
    """
    spark = df.sparkSession
    stored = read_stored(spark, path)
    if stored is not None:
        df = materialize(df)
        df = stored.join(df.select(*keys), keys, "left_anti").unionByName(df)
    versions = _versions(spark, path)
    folder = f"{path}/version-{versions[-1][0] + 1 if versions else 1:06d}"
    df.write.parquet(folder)
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMPLETE}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(mark)
    return read_table(spark, folder)


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, then point the named catalog table to it.

    With a new path for each run, a run that fails leaves the named table as it was.
    A managed table can't be replaced, since its rows would be deleted with it.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; give another name, or drop it first")
    write_table(df, path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, path, "parquet")


def write_csv(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    """CSV with a header; quotes are doubled and no white space is trimmed."""
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Records as JSON Lines."""
    df.write.mode("overwrite").json(path)


def land(df: DataFrame, root: str, partition_col: str, mode: str = "replace") -> None:
    """Land a batch under ``root`` partitioned by ``partition_col``.

    ``replace`` rewrites only the partitions present in the batch, ``append``
    adds a new batch next to earlier ones and ``create`` fails if anything is
    already there.
    """
    modes = {"replace": "overwrite", "append": "append", "create": "errorifexists"}
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode(modes[mode]).partitionBy(partition_col).parquet(root)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_snapshots(spark: SparkSession, root: str, schema: T.StructType | None = None,
                   partition_col: str = "snapshot_date", latest: bool = True) -> DataFrame:
    """Read dated exports discovered as partitions, by default only the latest.

    The latest date is a scalar subquery over the partition column, so the
    scan prunes every other partition at run time without a driver round trip.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(root)
    if not latest:
        return df
    newest = df.select(F.max(partition_col)).scalar()
    return df.where(F.col(partition_col) == newest)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def partition_files(spark: SparkSession, root: str) -> dict[str, str]:
    """The data file of each partition of a folder written with one partition column and one file for each value."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/*=*/part-*")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    paths = [file.getPath() for file in files or []]
    return {unescape(path.getParent().getName().split("=", 1)[1]): path.toString() for path in paths}


def move_files(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move each ``(source, target)``, replacing a file at the target. No target may come twice.

    Only a replacing move is atomic on every store; it takes many times as long
    as a plain one, which does where there is nothing to replace.
    """
    if not moves:
        return
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    store = fs.Path(moves[0][1]).getFileSystem(conf)
    for folder in {target.rpartition("/")[0] for _, target in moves}:
        store.mkdirs(fs.Path(folder))
    overwrite = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    overwrite[0] = fs.Options.Rename.OVERWRITE

    def move(paths: tuple[str, str]) -> None:
        source, target = map(fs.Path, paths)
        if store.exists(target) or not store.rename(source, target):
            fs.FileContext.getFileContext(source.toUri(), conf).rename(source, target, overwrite)

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(move, moves))
