"""Writers: per-tenant CSV reports, the quoted catalog export and per-tenant replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import decided, folder_names

#: Values reach the file unchanged: blanks stay, inner quotes are doubled, times keep their microseconds.
EXACT_CSV = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
#: Column that a table replaced by tenant is partitioned by, and its number of values. Stored tables rely on both.
TENANT_GROUP, TENANT_GROUPS = "tenant_group", 64


def write_report_csv(df: DataFrame, path: str, order: Sequence[Column | str] = (),
                     tenant_col: str = "user_id", mode: str = "errorifexists") -> str:
    """Write a report as CSV with a header, one folder per tenant.

    Rows are clustered by tenant and sorted within each tenant, so every
    tenant's file lists its rows in report order. Nulls become empty fields.
    An existing target is left alone (the write fails) unless ``mode`` says otherwise.
    """
    (df.repartition(tenant_col)
       .sortWithinPartitions(tenant_col, *order)
       .write.mode(mode)
       .partitionBy(tenant_col)
       .options(**EXACT_CSV)
       .option("nullValue", "")
       .option("emptyValue", "")
       .csv(path))
    return path


def write_quoted_csv(df: DataFrame, path: str, header: Sequence[str], order: Sequence[str] = (),
                     tenant_col: str = "user_id", mode: str = "errorifexists") -> str:
    """Write text columns as CSV with every field quoted and inner quotes doubled.

    ``header`` renames the data columns (all but the tenant column) for display.
    """
    data_cols = [c for c in df.columns if c != tenant_col]
    if len(header) != len(data_cols):
        raise ValueError("header must name every data column")
    renamed = df.select(F.col(tenant_col), *[F.col(c).alias(h) for c, h in zip(data_cols, header)])
    (renamed.repartition(tenant_col)
            .sortWithinPartitions(tenant_col, *[F.col(f"`{header[data_cols.index(o)]}`") for o in order])
            .write.mode(mode)
            .partitionBy(tenant_col)
            .options(**EXACT_CSV)
            .option("quoteAll", True)
            .option("emptyValue", '""')
            .option("nullValue", "")
            .csv(path))
    return path


def write_documents(df: DataFrame, path: str, tenant_col: str = "user_id") -> str:
    """Write ``(tenant, document)`` rows as one text file per tenant, each in the tenant's own folder."""
    df.select(tenant_col, "document").repartition(tenant_col).write.partitionBy(tenant_col).text(path)
    return path


def replace_tenant_rows(df: DataFrame, path: str, tenant_col: str = "user_id") -> str:
    """Replace the stored rows of each tenant present in ``df``; other tenants keep theirs.

    A tenant absent from ``df`` (for example one with no new result) keeps its rows. The
    table lies in a fixed number of folders, each with the rows of many tenants, so files
    grow with the rows and not with the tenants. Only folders of tenants present in ``df``
    are written anew. Rows are rebalanced, so that a large tenant is written by several tasks.
    Read the table with ``tenant_rows``.
    """
    spark, group = df.sparkSession, F.pmod(F.hash(F.col(tenant_col).cast("string")), F.lit(TENANT_GROUPS))
    folders = folder_names(spark, path)
    if any(name.startswith(f"{tenant_col}=") for name in folders):
        raise ValueError(f"{path} has a folder for each tenant; store its rows anew under another path")
    rows = df.withColumn(TENANT_GROUP, group)
    if any(name.startswith(f"{TENANT_GROUP}=") for name in folders):
        rows = decided(rows)
        groups = [r[0] for r in rows.select(TENANT_GROUP).distinct().collect()]
        replaced = rows.select(F.col(tenant_col).alias("replaced")).distinct()
        kept = (spark.read.parquet(path).where(F.col(TENANT_GROUP).isin(groups))
                     .join(replaced, F.col(tenant_col).eqNullSafe(F.col("replaced")), "left_anti"))
        rows = rows.unionByName(kept, allowMissingColumns=True)
    (rows.hint("rebalance", TENANT_GROUP)
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(TENANT_GROUP)
         .parquet(path))
    return path


def tenant_rows(spark: SparkSession, path: str) -> DataFrame:
    """A table that ``replace_tenant_rows`` stored."""
    return spark.read.parquet(path).drop(TENANT_GROUP)


def stored(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table and return the rows as written, so they are computed once."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> str:
    """Write a whole table as Parquet; an existing target fails the write unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
