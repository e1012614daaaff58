"""Catalog views and screens: stock view, bands, status, search, paging, exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.expressions import number_within, rank_within, stock_status, top_k


def inventory_view(products: DataFrame) -> DataFrame:
    """The stock view of the catalog under the view's column names."""
    return products.select(
        "user_id",
        F.col("sku").alias("product_id"),
        F.col("current_stock").alias("stock_level"),
        F.col("updated_at").alias("last_updated"),
    )


def stock_bands(products: DataFrame, low: int = 50, medium: int = 100) -> DataFrame:
    """Dashboard band per product: low below ``low``, medium below ``medium``, else high."""
    stock = F.col("current_stock")
    return products.select(
        "user_id", "sku", stock.alias("stock_level"),
        F.when(stock < low, "low").when(stock < medium, "medium").otherwise("high").alias("band"),
    )


def product_status(products: DataFrame) -> DataFrame:
    """Screen status and stock value (cost x stock, exact decimals) per product."""
    return products.select(
        "user_id", "sku",
        stock_status(F.col("current_stock"), F.col("min_stock_level")).alias("status"),
        (F.col("cost_price") * F.col("current_stock")).cast("decimal(21,2)").alias("stock_value"),
    )


def status_filter(status: str):
    stock, minimum = F.col("current_stock"), F.col("min_stock_level")
    if status == "active":
        return (stock >= minimum) & (stock > 0)
    if status == "low":
        return (stock > 0) & (stock < minimum)
    if status == "out":
        return stock == 0
    raise ValueError(f"unknown status filter {status!r}")


def search_products(products: DataFrame, text: str | None = None, category: str | None = None,
                    warehouse: str | None = None, status: str | None = None) -> DataFrame:
    """Catalog search: AND of four optional filters, as the catalog screen applies them.

    Text matches a case-blind substring of SKU or name; category and warehouse
    compare lower-cased values exactly (no trimming); status is active, low or out.
    """
    cond = F.lit(True)
    if text:
        t = text.lower()
        cond = cond & (F.lower("sku").contains(t) | F.lower("product_name").contains(t))
    if category:
        cond = cond & F.coalesce(F.lower("category") == category.lower(), F.lit(False))
    if warehouse:
        cond = cond & F.coalesce(F.lower("warehouse") == warehouse.lower(), F.lit(False))
    if status:
        cond = cond & status_filter(status)
    return products.where(cond)


# The four saved searches of the catalog screen exercised by the search job.
DEFAULT_SEARCHES: Sequence[dict] = (
    {"text": "ka"},
    {"category": "snacks", "status": "low"},
    {"warehouse": "wh-north", "status": "out"},
    {"text": "ka", "category": "snacks", "status": "active"},
)


def search_products_sets(products: DataFrame, searches: Sequence[dict] = DEFAULT_SEARCHES) -> DataFrame:
    """Run several searches over one scan; a row per (filter set, matching product).

    The filter sets become one literal array that each product is exploded
    against after filtering, so the catalog is scanned once.
    """
    matches = []
    for i, spec in enumerate(searches, start=1):
        cond = F.lit(True)
        text = spec.get("text")
        if text:
            cond = cond & (F.lower("sku").contains(text.lower())
                           | F.lower("product_name").contains(text.lower()))
        if spec.get("category"):
            cond = cond & F.coalesce(F.lower("category") == spec["category"].lower(), F.lit(False))
        if spec.get("warehouse"):
            cond = cond & F.coalesce(F.lower("warehouse") == spec["warehouse"].lower(), F.lit(False))
        if spec.get("status"):
            cond = cond & status_filter(spec["status"])
        matches.append(F.when(cond, F.lit(i)))
    sets = F.filter(F.array(*matches), lambda x: x.isNotNull())
    return (products
            .select(F.explode(sets).alias("filter_set"), "user_id", "sku", "product_name",
                    "current_stock", "min_stock_level")
            .withColumn("filter_set", F.col("filter_set").cast("int")))


def inventory_valuation(products: DataFrame) -> DataFrame:
    """Stock at cost per product, rounded half up to cents; largest value first per tenant."""
    return (products
            .select("user_id", "sku", "product_name", "category", "current_stock", "cost_price",
                    F.round(F.col("cost_price") * F.col("current_stock"), 2)
                     .cast("decimal(21,2)").alias("total_value"))
            .orderBy("user_id", F.col("total_value").desc(), "sku"))


def low_stock_report(products: DataFrame) -> DataFrame:
    """Products below their minimum with the shortage; largest shortage first per tenant."""
    return (products
            .where(F.col("current_stock") < F.col("min_stock_level"))
            .select("user_id", "sku", "product_name", "category", "warehouse", "current_stock",
                    "min_stock_level",
                    (F.col("min_stock_level") - F.col("current_stock")).alias("shortage"))
            .orderBy("user_id", F.col("shortage").desc(), "sku"))


def in_stock_products(inventory: DataFrame) -> DataFrame:
    """Stock-view rows with stock on hand (stock_level > 0)."""
    return (inventory.where(F.col("stock_level") > 0)
                     .select("user_id", "product_id", "stock_level"))


def product_names(products: DataFrame) -> DataFrame:
    """One name per exact (user_id, sku) key, robust to repeated catalog rows."""
    return (products.groupBy("user_id", "sku")
                    .agg(F.min("product_name").alias("product_name")))


def inventory_enriched(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock rows with the product name, or the product id when no catalog row matches."""
    names = product_names(products).withColumnRenamed("sku", "product_id")
    return (inventory.join(names, ["user_id", "product_id"], "left")
                     .select("user_id", "product_id",
                             F.coalesce("product_name", "product_id").alias("product_name"),
                             "stock_level")
                     .orderBy("user_id", "product_id"))


def catalog_page(products: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """One page per tenant of the catalog sorted by SKU (case-blind, then binary).

    A page past the end shows the last page. Position is 1-based in the
    tenant's whole order. Only the first ``page * size`` positions can be
    shown, so ranking is a bounded top-k (a per-partition group limit before
    the shuffle) and the page count comes from a partial-aggregated count;
    a tenant's whole catalog never sits in one window partition.
    """
    order = [F.lower("sku"), F.col("sku")]
    first_rows = top_k(products, ["user_id"], order, page * size, rank_col="position")
    counts = (products.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
                      .withColumn("total_pages", F.greatest(F.lit(1), F.ceil(F.col("n") / size)).cast("int"))
                      .withColumn("shown_page", F.least(F.lit(page), F.col("total_pages")).cast("int")))
    paged = first_rows.join(counts, "user_id")
    first = (F.col("shown_page") - 1) * size + 1
    return (paged.where(F.col("position").between(first, F.col("shown_page") * size))
                 .select("user_id", F.col("position").cast("int").alias("position"), "sku", "product_name",
                         "current_stock", "shown_page", "total_pages"))


def sorted_listing(df: DataFrame, by: str, ascending: bool = True, tie: str = "id",
                   partition: Sequence[str] = ("user_id",)) -> DataFrame:
    """Rows of each tenant numbered in a sort order; text columns compare case-blind."""
    key = F.lower(by) if dict(df.dtypes)[by] == "string" else F.col(by)
    key = key.asc() if ascending else key.desc()
    return df.withColumn("position", rank_within(list(partition), [key, F.col(tie).asc()]))


def sorted_suppliers(suppliers: DataFrame) -> DataFrame:
    """Supplier directory per tenant by lower-cased name, then id.

    Every row needs its position, so numbering is range-partitioned rather
    than one window partition per tenant.
    """
    numbered = number_within(suppliers, ["user_id"], [F.lower("supplier_name").asc(), F.col("id").asc()])
    return numbered.select("user_id", "id", "supplier_name", "position")


def sorted_inventory(products: DataFrame) -> DataFrame:
    """Each product's place in its tenant's stock list, by id and by stock, rising and falling.

    Ids compare without case and surrounding blanks; ties stand by the unchanged id.
    """
    rows = products.select("user_id", F.col("sku").alias("product_id"), F.col("current_stock").alias("stock_level"))
    plain, stock = F.lower(F.trim("product_id")), F.col("stock_level")
    for name, key in (("by_id_asc", plain.asc()), ("by_id_desc", plain.desc()), ("by_stock_asc", stock.asc()), ("by_stock_desc", stock.desc())):
        rows = number_within(rows, ["user_id"], [key, F.col("product_id").asc()], name)
    return rows


def export_rows(products: DataFrame) -> DataFrame:
    """Catalog export rows: ten display fields as text per product."""
    value = F.round(F.col("cost_price") * F.col("current_stock"), 2).cast("decimal(21,2)")
    return products.select(
        "user_id", "sku", "product_name",
        F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("warehouse", F.lit("")).alias("warehouse"),
        F.col("cost_price").cast("decimal(10,2)").cast("string").alias("cost_price"),
        F.col("sell_price").cast("decimal(10,2)").cast("string").alias("sell_price"),
        F.col("current_stock").cast("string").alias("stock"),
        F.col("min_stock_level").cast("string").alias("min_stock"),
        value.cast("string").alias("total_value"),
        stock_status(F.col("current_stock"), F.col("min_stock_level")).alias("status"),
    )


EXPORT_HEADER = ("SKU", "Product Name", "Category", "Warehouse", "Cost Price", "Sell Price",
                 "Stock", "Min Stock", "Total Value", "Status")
