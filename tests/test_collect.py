"""The collected click table: order of sources, reruns and features."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from clickscope.plans import collect
from clickscope.plans.shared_sql import CLEANED_CTE, SESSIONS_CTE, with_ctes
from clickscope.runtime import new_run_dir
from tests.helpers import rows_of, same_value


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_features_cover_all_sources_in_any_order(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    found = collect.merge_click_sources(spark, tables).toPandas()
    store = collect.ClickStore(spark, new_run_dir(spark, "store"))
    for source in ("form", "upload", "log", "form", "log", "upload"):
        store.take_in(source, collect.source_rows(spark, tables, source))
    store.clicks().write.parquet(f"{tmp_path}/clicks")
    con = duckdb.connect()
    sql = with_ctes(f"clicks AS (SELECT * FROM '{tmp_path}/clicks/*.parquet')", SESSIONS_CTE, CLEANED_CTE)
    expected = con.execute(sql + "SELECT k.source, k.source_id, k.row_number, c.* FROM cleaned AS c JOIN clicks AS k USING (click_id)").df()
    assert list(found.columns) == list(expected.columns) and len(found) == len(expected)
    assert found["click_id"].is_unique and set(found["source"]) == {"log", "upload", "form"}
    assert all(same_value(a, b, 1e-9) for a, b in zip(rows_of(found), rows_of(expected)))


def test_an_earlier_delivery_wins_and_nothing_is_added_twice(spark, sf_tiny):
    rows = collect.source_rows(spark, sf_tiny, "log")
    store = collect.ClickStore(spark, new_run_dir(spark, "store"))
    late = rows.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 DAY")).withColumn("price", F.lit(1.0))
    n = rows.count()
    assert [store.take_in("log", x) for x in (late, rows, rows, late)] == [n, n, 0, 0]
    clicks = store.clicks()
    assert clicks.count() == n and clicks.where("price = 1").count() == rows.where("price = 1").count()
