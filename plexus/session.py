"""Session construction and the shared work folder.

Jobs that must cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so a lost executor never loses a written stage.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "plexus", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session pinned to UTC with adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    _ship_package(spark)
    return spark


def _ship_package(spark: SparkSession) -> None:
    """Send the library to the Python workers, which may not have it installed."""
    if "plexus.zip" not in {os.path.basename(f) for f in spark.sparkContext.listFiles}:
        here = os.path.dirname(os.path.abspath(__file__))
        packed = os.path.join(tempfile.mkdtemp(prefix="plexus-"), "plexus")
        spark.sparkContext.addPyFile(shutil.make_archive(packed, "zip", os.path.dirname(here), os.path.basename(here)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/plexus/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and continue from it.

    Used where a stage feeds several later stages: they read the written rows
    instead of recomputing the stage, and the loop or plan above it keeps a
    short lineage that a lost executor does not have to replay. Writing a
    table costs one job, where a reliable RDD checkpoint costs two.
    """
    path = run_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_stage(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run wrote under the checkpoint root and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Rounds:
    """Tables of an iterative job: each round is written once, then the round before it is removed."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._root, self._count = spark, run_folder(spark, name), 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write one round, which may read the round before it, and continue from the written rows."""
        path = f"{self._root}/{self._count}"
        df.write.parquet(path)
        if self._count:
            remove_stage(self._spark, f"{self._root}/{self._count - 1}")
        self._count += 1
        return self._spark.read.schema(df.schema).parquet(path)
