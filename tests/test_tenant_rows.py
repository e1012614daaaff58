"""Tables whose rows are replaced tenant by tenant (made-up rows)."""

import os

import pytest

from shelfwise.sources import sinks


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_only_tenants_with_new_rows_are_replaced(spark, tmp_path):
    path = str(tmp_path / "table")
    old = [(t, f"old {n}") for t in range(300) for n in range(2)]
    sinks.replace_tenant_rows(spark.createDataFrame(old + [(None, "old")], "user_id long, text string"), path)
    assert _rows(sinks.tenant_rows(spark, path).where("user_id IS NOT NULL")) == sorted(old)
    new = [(7, "new"), (None, "new"), (1000, "first")]
    for _ in range(2):
        sinks.replace_tenant_rows(spark.createDataFrame(new, "user_id long, text string"), path)
        stored = sinks.tenant_rows(spark, path)
        assert stored.columns == ["user_id", "text"]
        assert {tuple(r) for r in stored.collect()} == {r for r in old if r[0] != 7} | set(new)
        assert stored.count() == 2 * 299 + 3
    sinks.replace_tenant_rows(spark.createDataFrame([], "user_id long, text string"), path)
    assert sinks.tenant_rows(spark, path).count() == 2 * 299 + 3


def test_folders_do_not_grow_with_the_tenants(spark, tmp_path):
    for tenants in (1_000, 3_000):
        path = sinks.replace_tenant_rows(spark.range(tenants).withColumnRenamed("id", "user_id"), str(tmp_path / str(tenants)))
        assert sum(os.path.isdir(f"{path}/{name}") for name in os.listdir(path)) <= sinks.TENANT_GROUPS


def test_a_table_with_a_folder_per_tenant_is_left_alone(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).selectExpr("id AS user_id", "id AS n").write.partitionBy("user_id").parquet(path)
    with pytest.raises(ValueError, match="folder for each tenant"):
        sinks.replace_tenant_rows(spark.range(1).selectExpr("id AS user_id", "id AS n"), path)
    assert spark.read.parquet(path).count() == 3
