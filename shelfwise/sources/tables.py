"""Typed scans of the stored tables.

Each table is one Parquet dataset ``{root}/{name}.parquet``. Reads use an
explicit schema so a job never depends on inference, and a tenant filter is
expressed as a column predicate so Catalyst pushes it into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "tenants": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("created_at", TS),
    ]),
    "products": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("cost_price", T.DecimalType(10, 2)),
        T.StructField("sell_price", T.DecimalType(10, 2)),
        T.StructField("current_stock", T.IntegerType()),
        T.StructField("min_stock_level", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "suppliers": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("contact_person", T.StringType()),
        T.StructField("contact_email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("address", T.StringType()),
        T.StructField("created_at", TS),
    ]),
    "purchase_orders": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("expected_delivery", T.DateType()),
        T.StructField("created_at", TS),
    ]),
    "purchase_order_items": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("po_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
    ]),
    "sales_transactions": T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("timestamp", TS),
    ]),
    "stock_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", TS),
        T.StructField("value", T.StringType()),
    ]),
    "stock_movements": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("movement_type", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("note", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("performed_by", T.StringType()),
        T.StructField("created_at", TS),
    ]),
    "product_alerts": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("alert_message", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("is_active", T.BooleanType()),
    ]),
    "keyed_stock_events": T.StructType([
        T.StructField("partition_no", T.LongType()),
        T.StructField("partition_offset", T.LongType()),
        T.StructField("message_key", T.StringType()),
        T.StructField("received_at", TS),
        T.StructField("value", T.StringType()),
    ]),
    "external_inventory": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("stock_level", T.IntegerType()),
        T.StructField("last_updated", TS),
    ]),
    "external_sales": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("timestamp", TS),
    ]),
    "change_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("requested_at", TS),
        T.StructField("payload", T.StringType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def ensure_utc(spark: SparkSession) -> None:
    """Stored times are UTC wall-clock values; conversions need a UTC session zone.

    Of a key that a JSON message repeats, the last value counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", "UTC") not in ("UTC", "Etc/UTC", "Z", "+00:00"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str,
               tenants: Iterable[int] | None = None) -> DataFrame:
    """Typed scan of one stored table, optionally limited to some tenants.

    The tenant limit applies to the table's tenant column (``id`` for
    ``tenants``, ``user_id`` elsewhere) and is pushed down to the scan. The
    session time zone is set to UTC if it is not, because event-time parsing
    and time bins treat stored times as UTC.
    """
    ensure_utc(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if tenants is not None:
        key = "id" if name == "tenants" else "user_id"
        if key not in df.columns:
            raise ValueError(f"table {name} has no tenant column")
        df = df.where(F.col(key).isin([int(t) for t in tenants]))
    return df


class Tables:
    """Lazy, typed access to all stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def read(self, name: str, tenants: Iterable[int] | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, tenants)
