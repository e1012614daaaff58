"""shelfwise: retail sales and inventory analytics on Spark.

Multi-tenant catalog, stock, sales and purchasing data is processed as Spark
DataFrames: event ingest into stock levels and an audit ledger, catalog and
purchasing changes applied in bulk, KPI and valuation reports, per-product
demand forecasts, stock-out alerts, forecast backtests and co-purchase rules.
Every job covers all tenants at once; ``user_id`` leads every key.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
