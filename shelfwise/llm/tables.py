"""Reading and writing of the tables that the jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the shared work folder and read it from there.

    The step then runs once however often its result is read, and a lost executor
    costs only the tasks that it held.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
