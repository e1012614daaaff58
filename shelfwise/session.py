"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock semantics for timestamp_ntz
# columns, adaptive execution for skew and partition coalescing, Arrow for the
# few pandas steps.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoint files go once nothing refers to them, so a long-running stream doesn't fill the disk.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "shelfwise", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage all
    executors share. Only a local session without that setting gets a fresh
    folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="shelfwise-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path


def decided(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the work folder, for results that several tables follow from."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job under the work folder."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}/{uuid.uuid4().hex}"


def _storage(spark: SparkSession, path: str):
    """The file system that holds a path, as Spark reaches it, and the path for it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path, on any storage that Spark reads, is a single file."""
    fs, place = _storage(spark, path)
    return fs.exists(place) and fs.getFileStatus(place).isFile()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder on any storage that Spark reads; none if it is missing."""
    fs, place = _storage(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(place)] if fs.exists(place) else []
