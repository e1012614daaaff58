"""Reusable column expressions.

Everything here is a composition of Spark built-in functions, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The reporting clock: jobs take "now" as a parameter instead of the wall
# clock, so reruns are reproducible. This is the default reporting instant.
AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def as_of_lit(as_of: dt.datetime | None = None) -> Column:
    """A timestamp_ntz literal for the reporting instant."""
    return F.lit(as_of or AS_OF).cast("timestamp_ntz")


def rank_within(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """row_number() over the given partition and order."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order))


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first k rows of each partition in the given order.

    ``row_number() <= k`` is planned by Spark as a per-partition group limit
    (WindowGroupLimit) before the shuffle, so only k rows per group and
    partition cross the network.
    """
    return (df.withColumn(rank_col, rank_within(partition, order))
              .where(F.col(rank_col) <= k))


def stock_status(stock: Column, minimum: Column) -> Column:
    """Catalog screen status: out at exactly 0, low below the minimum, else active."""
    return (F.when(stock == 0, F.lit("Out of Stock"))
             .when(stock < minimum, F.lit("Low Stock"))
             .otherwise(F.lit("Active")))


# --- JSON fields read from a VARIANT -------------------------------------
# Messages are parsed once with try_parse_json; fields are then typed by
# inspecting the variant type, so a JSON number and a JSON string are told
# apart without a Python UDF.

_INT_TEXT = r"^[+-]?[0-9]+$"
INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def json_field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def json_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(json_field(v, name))


def variant_text(field: Column, integers: bool = False) -> Column:
    """The text of a variant that is a string or, if asked for, an integer; else null."""
    kinds = ["STRING", *(INTEGER_TYPES if integers else [])]
    return F.when(F.schema_of_variant(field).isin(kinds), F.try_variant_get(field, "$", "string"))


def int_from_text(text: Column, to: str = "bigint") -> Column:
    """The optionally signed integer that a text holds, else null."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast(to))


def json_int(v: Column, name: str, to: str = "bigint") -> Column:
    """A JSON integer, or a string holding an optionally signed integer, else null."""
    kind = json_type(v, name)
    as_text = F.try_variant_get(v, f"$.{name}", "string")
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                   F.try_variant_get(v, f"$.{name}", to))
             .when((kind == "STRING") & as_text.rlike(_INT_TEXT),
                   as_text.try_cast(to)))


def json_string(v: Column, name: str) -> Column:
    """A JSON string exactly as sent; any other JSON type gives null."""
    return F.when(json_type(v, name) == "STRING",
                  F.try_variant_get(v, f"$.{name}", "string"))


def json_number(v: Column, name: str, to: str = "decimal(20,6)") -> Column:
    """A JSON number (integer or fraction), else null."""
    kind = json_type(v, name)
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                  | kind.startswith("DECIMAL"),
                  F.try_variant_get(v, f"$.{name}", to))


def json_bool(v: Column, name: str) -> Column:
    return F.when(json_type(v, name) == "BOOLEAN",
                  F.try_variant_get(v, f"$.{name}", "boolean"))


def is_json_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text with an offset or Z (none means UTC) as a UTC timestamp_ntz.

    The session time zone is UTC, so converting the zone-aware instant to
    timestamp_ntz yields the UTC wall time with microseconds kept. A time without a
    full date gives null.
    """
    return F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(text)).cast("timestamp_ntz")


def money(c: Column, precision: int = 10) -> Column:
    """Round half up to cents in decimals; null where the amount has too many digits."""
    return F.round(c.try_cast("decimal(38,6)"), 2).try_cast(f"decimal({precision},2)")


def number_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                  name: str = "position", parts: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group in a total order, without a per-group task.

    Rows are range-partitioned on (group, order), so a large group spans
    several partitions. Each (group, partition) numbers its own rows, and the
    row counts of the group's earlier partitions give the starting offset.
    The range-partitioned frame is checkpointed so the counts and the rows
    see the same partition assignment. ``order`` must be a total order.
    """
    from shelfwise.session import work_dir

    spark = df.sparkSession
    work_dir(spark)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(p) for p in partition], *order)
                .withColumn("_pid", F.spark_partition_id())
                .checkpoint(eager=True))
    counts = ranged.groupBy(*partition, "_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*partition).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*partition, "_pid",
                            F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_start"))
    local = ranged.withColumn("_i", F.row_number().over(Window.partitionBy(*partition, "_pid").orderBy(*order)))
    return (local.join(offsets, [*partition, "_pid"])
                 .withColumn(name, (F.col("_start") + F.col("_i")).cast("int"))
                 .drop("_pid", "_i", "_start"))
