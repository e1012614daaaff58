"""Every job that has reference SQL returns exactly the SQL's rows and columns."""

import os

import pytest

from shelfwise.plans import baskets, changes, demand, erasure, forecast, replenishment, reports, valuation
from tests.conftest import data_root
from tests.oracle import rows_of, sql_rows

CASES = [
    (reports.kpi_summary_job, reports.KPI_SUMMARY_SQL),
    (reports.sales_performance_job, reports.SALES_PERFORMANCE_SQL),
    (reports.top_sellers_job, reports.TOP_SELLERS_SQL),
    (reports.top_shortages_job, reports.TOP_SHORTAGES_SQL),
    (reports.recent_movements_job, reports.RECENT_MOVEMENTS_SQL),
    (reports.movements_report_job, reports.MOVEMENTS_REPORT_SQL),
    (reports.largest_sales_job, reports.LARGEST_SALES_SQL),
    (reports.sales_profile_job, reports.SALES_PROFILE_SQL),
    (reports.purchase_order_summary_job, reports.PURCHASE_ORDER_SUMMARY_SQL),
    (reports.tenant_table_scan_job, reports.TENANT_TABLE_SCAN_SQL),
    (reports.active_tenant_rows_job, reports.ACTIVE_TENANT_ROWS_SQL),
    (reports.inventory_view_job, reports.INVENTORY_VIEW_SQL),
    (reports.stock_bands_job, reports.STOCK_BANDS_SQL),
    (reports.product_status_job, reports.PRODUCT_STATUS_SQL),
    (reports.search_products_job, reports.SEARCH_PRODUCTS_SQL),
    (reports.inventory_valuation_job, reports.INVENTORY_VALUATION_SQL),
    (reports.low_stock_report_job, reports.LOW_STOCK_REPORT_SQL),
    (reports.in_stock_products_job, reports.IN_STOCK_PRODUCTS_SQL),
    (reports.inventory_enriched_job, reports.INVENTORY_ENRICHED_SQL),
    (reports.catalog_page_job, reports.CATALOG_PAGE_SQL),
    (reports.sorted_suppliers_job, reports.SORTED_SUPPLIERS_SQL),
    (reports.sorted_inventory_job, reports.SORTED_INVENTORY_SQL),
    (baskets.time_baskets_job, baskets.TIME_BASKETS_SQL),
    (baskets.frequent_itemsets_job, baskets.FREQUENT_ITEMSETS_SQL),
    (demand.demand_by_timestamp_job, demand.DEMAND_BY_TIMESTAMP_SQL),
    (demand.daily_demand_job, demand.DAILY_DEMAND_SQL),
    (demand.series_eligibility_job, demand.SERIES_ELIGIBILITY_SQL),
    (demand.train_test_split_job, demand.TRAIN_TEST_SPLIT_SQL),
    (demand.seasonal_naive_mae_job, demand.SEASONAL_NAIVE_MAE_SQL),
    (forecast.linear_weekday_forecast_job, forecast.LINEAR_WEEKDAY_FORECAST_SQL),
    (forecast.low_stock_alerts_job, forecast.LOW_STOCK_ALERTS_SQL),
    (forecast.active_alerts_job, forecast.ACTIVE_ALERTS_SQL),
    (changes.consolidate_po_lines_job, changes.CONSOLIDATE_PO_LINES_SQL),
    (changes.delete_products_job, changes.DELETE_PRODUCTS_SQL),
    (baskets.pair_rules_job, baskets.PAIR_RULES_SQL),
    (baskets.select_rules_job, baskets.SELECT_RULES_SQL),
    (baskets.top_rules_job, baskets.TOP_RULES_SQL),
    (demand.reorder_suggestions_job, demand.REORDER_SUGGESTIONS_SQL),
    (forecast.predicted_stockout_alerts_job, forecast.PREDICTED_STOCKOUT_ALERTS_SQL),
    (valuation.monthly_margin_job, valuation.MONTHLY_MARGIN_SQL),
    (valuation.stock_history_job, valuation.STOCK_HISTORY_SQL),
    (valuation.sales_sku_repair_job, valuation.SALES_SKU_REPAIR_SQL),
    (replenishment.purchase_plan_job, replenishment.PURCHASE_PLAN_SQL),
    (replenishment.stock_ageing_job, replenishment.STOCK_AGEING_SQL),
    (erasure.tenant_erasure_job, erasure.TENANT_ERASURE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    root = data_root(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    df = job(spark, root)
    cols, expected = sql_rows(root, sql)
    assert df.columns == cols
    assert rows_of(df) == expected
