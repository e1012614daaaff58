"""One tenant's rows never change another tenant's results."""

from pyspark.sql import functions as F

from shelfwise.operators import baskets as B
from shelfwise.operators import reports
from shelfwise.sources.tables import Tables
from tests.oracle import rows_of


def test_reports_isolated(spark, small_root):
    t = Tables(spark, small_root)
    keep = [2, 3, 5]
    sub = {n: t.read(n).where(F.col("id" if n == "tenants" else "user_id").isin(keep))
           for n in ("tenants", "products", "sales_transactions")}
    full_kpi = reports.kpi_summary(t.tenants, t.products, t.sales_transactions).where(F.col("user_id").isin(keep))
    part_kpi = reports.kpi_summary(sub["tenants"], sub["products"], sub["sales_transactions"])
    assert rows_of(full_kpi) == rows_of(part_kpi)
    full_top = reports.top_sellers(t.sales_transactions, t.products).where(F.col("user_id").isin(keep))
    part_top = reports.top_sellers(sub["sales_transactions"], sub["products"])
    assert rows_of(full_top) == rows_of(part_top)


def test_rules_isolated(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, root)
    full = B.time_baskets(t.sales_transactions, t.tenants)
    users = [r.user_id for r in full.select("user_id").distinct().limit(3).collect()]
    sales = t.sales_transactions.where(F.col("user_id").isin(users))
    part = B.time_baskets(sales, t.tenants)
    f_rules = B.select_rules(B.pair_rules(B.frequent_itemsets(full), full)).where(F.col("user_id").isin(users))
    p_rules = B.select_rules(B.pair_rules(B.frequent_itemsets(part), part))
    assert rows_of(f_rules) == rows_of(p_rules)
