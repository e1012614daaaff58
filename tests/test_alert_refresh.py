"""Alerts are replaced by tenant and type, also where ids repeat or are missing (made-up alerts)."""

import datetime as dt

from shelfwise.operators import alerts as A
from shelfwise.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 6, 1)


def test_refresh_leaves_other_tenants_and_types_alone(spark):
    old = spark.createDataFrame([
        (1, 1, "A", "LOW_STOCK", "old", None, T0, True), (1, 2, "A", "LOW_STOCK", "other tenant", None, T0, True),
        (1, 1, "A", "MANUAL", "by hand", None, T0, True), (7, 1, "B", "PREDICTED_STOCK_OUT", "old", None, T0, False)], SCHEMAS["product_alerts"])
    new = spark.createDataFrame([(1, "B", "LOW_STOCK", "new", "warning"), (3, "B", "LOW_STOCK", "closed tenant", "warning")],
                                "user_id long, product_id string, alert_type string, alert_message string, severity string")
    got = A.refresh_alerts(old, new, spark.createDataFrame([(1,), (1,)], "user_id long"))
    assert got.columns == A.ALERT_COLUMNS
    assert sorted(r.alert_message for r in got.collect()) == ["by hand", "new", "other tenant"]
