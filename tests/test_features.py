"""Clean clicks, session metrics, median and the cleaned / app feature tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickscope.operators import features as feat
from clickscope.plans import features as jobs
from clickscope.sources.click_log import clicks_from_log
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_clean_clicks_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(jobs.load_click_log(spark, tables), tables, jobs.LOAD_CLICK_LOG_SQL)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_session_metrics_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(jobs.session_metrics(spark, tables), tables, jobs.SESSION_METRICS_SQL)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_median_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(jobs.median_price(spark, tables), tables, jobs.MEDIAN_PRICE_SQL)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_cleaned_table_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(jobs.build_cleaned_clicks(spark, tables), tables, jobs.BUILD_CLEANED_CLICKS_SQL)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_app_features_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(jobs.build_app_features(spark, tables), tables, jobs.BUILD_APP_FEATURES_SQL)


def test_validation_report_matches_sql(spark, odd_dir):
    assert_matches_sql(
        jobs.validate_session_features(spark, odd_dir), odd_dir, jobs.VALIDATE_SESSION_FEATURES_SQL
    )


def test_validation_rejects_missing_column(spark, sf_tiny):
    cleaned = jobs.cleaned_table(spark, sf_tiny).drop("avg_price")
    with pytest.raises(feat.FeatureCheckError):
        feat.app_features(cleaned)


HAND_ROWS = [
    # click_id, year, month, day, order, country, session, category, model, colour, location, photo, price, page
    (1, 2008, 4, 4, 2, 29, 1, 2, "B4", 3, 2, 1, 40.0, 2),
    (2, 2008, 4, 4, 1, 29, 1, 1, "A13", 1, 5, 1, 28.0, 1),
    (3, 2008, 4, 4, 3, 29, 1, 1, "A13", 1, 5, 1, 28.0, 1),
    (4, 2008, 4, 5, 1, 9, 2, 4, "P2", 2, 1, 2, 62.0, 5),
    (5, 2008, 4, 6, 1, 29, 3, 3, "C7", 14, 3, 1, 38.0, 1),
    (6, 2008, 4, 6, 2, 29, 3, 3, "C9", 12, 4, 2, 48.0, 3),
    (7, 2008, 5, 1, 1, 47, 4, 4, "P2", 2, 1, 2, 38.0, 1),
    # odd rows: a redelivery of click 7 with a later time, a NaN price,
    # a null session, and an impossible date
    (7, 2008, 5, 1, 1, 47, 4, 4, "P2", 2, 1, 2, 38.0, 1),
    (8, 2008, 4, 6, None, 29, 3, None, None, 12, 4, 2, float("nan"), 3),
    (9, 2008, 4, 7, 1, 29, None, 1, "A1", 1, 1, 1, 10.0, 1),
    (10, 2008, 2, 30, 1, 29, 5, 1, "A1", 1, 1, 1, 10.0, 1),
]


def hand_log(spark):
    from datetime import datetime, timedelta

    from clickscope.schema import CLICK_LOG

    base = datetime(2008, 9, 1)
    rows = [r + (base + timedelta(minutes=i),) for i, r in enumerate(HAND_ROWS)]
    return spark.createDataFrame(rows, CLICK_LOG)


def test_hand_checked_sessions(spark):
    clicks = clicks_from_log(hand_log(spark))
    assert clicks.count() == 10
    cleaned = {r.click_id: r for r in feat.cleaned_clicks(clicks).collect()}
    assert 10 not in cleaned  # 30 February is quarantined
    assert cleaned[1].total_clicks == 3 and cleaned[1].avg_price == pytest.approx(32.0)
    assert cleaned[1].unique_products == 2 and cleaned[1].browsing_depth == 2
    assert cleaned[4].weekday == 5 and cleaned[4].weekend == 1
    assert cleaned[5].total_clicks == 2  # the NaN-price click has no click_order
    assert cleaned[5].avg_price == pytest.approx(43.0)  # NaN price ignored
    assert cleaned[9].total_clicks is None  # null session keeps the click
    median = feat.median_price(clicks).first()
    assert median.median_price == pytest.approx(38.0) and median.n_prices == 9
    flagged = sorted(k for k, r in cleaned.items() if r.high_price_preference == 1)
    assert flagged == [1, 4, 6]
    assert cleaned[8].high_price_preference == 0


def test_invalid_dates_are_quarantined(spark):
    clicks = clicks_from_log(hand_log(spark))
    bad = feat.invalid_date_quarantine(clicks).collect()
    assert [(r.click_id, r.reason) for r in bad] == [(10, "invalid_date")]


def test_paths_follow_click_order(spark):
    from clickscope.operators.sessions import session_paths

    paths = {r.session_id: (r.path, r.path_length) for r in session_paths(clicks_from_log(hand_log(spark))).collect()}
    assert paths[1] == ("1 -> 2 -> 1", 3)
    assert paths[3] == ("3 -> 3", 2)
    assert paths[2] == ("4", 1)


def test_paths_chunking_does_not_change_result(spark, sf_tiny):
    from clickscope.operators.sessions import session_paths
    from clickscope.sources.click_log import load_clicks

    clicks = load_clicks(spark, sf_tiny)
    a = session_paths(clicks, chunk=3).orderBy("session_id").collect()
    b = session_paths(clicks, chunk=1 << 30).orderBy("session_id").collect()
    assert a == b


def test_approximate_products_are_close(spark, sf_small):
    exact = jobs.session_metrics(spark, sf_small).select("session_id", F.col("unique_products").alias("exact"))
    both = jobs.approx_unique_products(spark, sf_small).join(exact, "session_id")
    off = F.abs(F.col("unique_products") - F.col("exact"))
    assert both.where(off > 0.2 * F.col("exact")).count() == 0
    assert both.agg(F.avg((off <= 0.05 * F.col("exact")).cast("int"))).first()[0] > 0.95


def test_very_active_session_is_split(spark, tmp_path):
    """The join with a written session table becomes a skew join."""
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    n = F.col("id")
    clicks = spark.range(0, 60_000, 1, 8).select(
        n.alias("click_id"), F.when(n % 10 < 7, 1).otherwise(n).alias("session_id"), F.lit(2008).alias("year"),
        F.lit(5).alias("month"), F.lit(3).alias("day"), n.alias("click_order"), F.lit(1).alias("country"),
        F.lit(1).alias("page1_main_category"), F.sha2(n.cast("string"), 256).alias("page2_clothing_model"),
        F.lit(1).alias("colour"), F.lit(1).alias("location"), F.lit(1).alias("model_photography"),
        (n % 50).cast("double").alias("price"), F.lit(1).alias("price_2"), F.lit(1).alias("page"),
    )
    clicks.write.parquet(f"{tmp_path}/clicks")
    clicks = spark.read.parquet(f"{tmp_path}/clicks")
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        joined = feat.cleaned_clicks(clicks, jobs.written_sessions(clicks, str(tmp_path)))
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_very_active_session_is_dealt_to_shares(spark):
    """Each share of a session, and the clicks without one, get the right metrics; no task gets them all."""
    n = F.col("id")
    session = F.when(n % 10 < 6, 1).when(n % 10 < 8, None).otherwise(n)
    clicks = spark.range(20_000).select(n.alias("click_id"), session.alias("session_id"))
    sessions = clicks.where("session_id IS NOT NULL").groupBy("session_id").agg(F.count("*").alias("total_clicks"))
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in plain}
    try:
        for key, value in plain.items():
            spark.conf.set(key, value)
        rows = feat.with_session_metrics(clicks, sessions, share=500).withColumn("task", F.spark_partition_id())
        assert rows.groupBy("task").count().agg(F.max("count")).first()[0] < 10_000
        found = {tuple(r) for r in rows.select("click_id", "session_id", "total_clicks").collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == {(k, 1, 12_000) if k % 10 < 6 else (k, None, None) if k % 10 < 8 else (k, k, 1) for k in range(20_000)}
