"""Readers for data that arrives from outside the stored tables.

* A tenant's own database, read over JDBC in parallel ranges of its id
  column and tagged with the tenant, for the external-data sync.
* Product CSV files uploaded as files rather than through the request log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.catalog_log import read_product_csv


def read_external_jdbc(spark: SparkSession, url: str, table: str, user_id: int,
                       properties: dict | None = None, id_column: str | None = "id",
                       lower: int = 0, upper: int = 1 << 31, partitions: int = 8) -> DataFrame:
    """Read one table of a tenant's database in full and add ``user_id``.

    With ``id_column`` the read is split into ``partitions`` id ranges so
    several executors fetch in parallel; ranges only split the work, rows
    outside the bounds are still read.
    """
    reader = spark.read.options(**(properties or {}))
    if id_column:
        df = reader.jdbc(url, table, column=id_column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions)
    else:
        df = reader.jdbc(url, table)
    return df.withColumn("user_id", F.lit(int(user_id)).cast("bigint"))


def read_product_csv_files(spark: SparkSession, path: str, user_id: int) -> DataFrame:
    """Parse product CSV files (one upload per file) with the same rules as uploads in the log.

    Each file is read whole, gets a stable id from its path, and is parsed
    into rows of the eight product fields with its line numbers.
    """
    files = (spark.read.text(path, wholetext=True)
                  .select(F.xxhash64(F.input_file_name()).alias("request_id"),
                          F.lit(int(user_id)).cast("bigint").alias("user_id"),
                          F.lit("product_csv").alias("kind"),
                          F.current_timestamp().cast("timestamp_ntz").alias("requested_at"),
                          F.col("value").alias("payload")))
    return read_product_csv(files)
