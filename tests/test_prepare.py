"""Split, imputation, scaling, one-hot codes and the preprocessor."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from clickscope.operators import prepare
from clickscope.plans import prepare as jobs
from clickscope.plans.features import cleaned_table
from tests.helpers import assert_matches_sql

EXACT = [
    ("impute_mean_features", "IMPUTE_MEAN_FEATURES_SQL"),
    ("standardize_features", "STANDARDIZE_FEATURES_SQL"),
    ("one_hot_codes", "ONE_HOT_CODES_SQL"),
    ("preprocess_features", "PREPROCESS_FEATURES_SQL"),
    ("prepare_model_table", "PREPARE_MODEL_TABLE_SQL"),
]


@pytest.mark.parametrize("job,sql", EXACT)
def test_prepare_matches_sql(spark, odd_dir, job, sql):
    assert_matches_sql(getattr(jobs, job)(spark, odd_dir), odd_dir, getattr(jobs, sql))


def test_split_is_exact_and_partition_independent(spark, sf_tiny):
    cleaned = cleaned_table(spark, sf_tiny)
    n = cleaned.count()
    a = prepare.train_test_split(cleaned).select("click_id", "is_test")
    b = prepare.train_test_split(cleaned.repartition(7).orderBy(F.rand(1))).select("click_id", "is_test")
    assert a.where("is_test").count() == math.ceil(0.2 * n)
    assert a.exceptAll(b).count() == 0
    c = prepare.train_test_split(cleaned, seed=66).select("click_id", "is_test")
    assert a.exceptAll(c).count() > 0


def test_preprocessor_reloads_and_ignores_column_order(spark, sf_tiny, tmp_path):
    cleaned = cleaned_table(spark, sf_tiny)
    pre = prepare.fit_preprocessor(cleaned, ["browsing_depth", "avg_price"], ["page", "colour"])
    pre.pipeline().write().save(str(tmp_path / "pre"))
    loaded = PipelineModel.load(str(tmp_path / "pre"))
    shuffled = cleaned.select(*reversed(cleaned.columns))
    one = pre.pipeline().transform(cleaned).select("click_id", "features").orderBy("click_id").collect()
    two = loaded.transform(shuffled).select("click_id", "features").orderBy("click_id").collect()
    assert one == two


def test_unseen_code_is_all_zero(spark):
    fit = spark.createDataFrame([(1,), (2,), (3,)], "page int")
    other = spark.createDataFrame([(9,), (None,), (2,)], "page int")
    cats = prepare.fit_categories(fit, ["page"])
    rows = prepare.one_hot_transformer(cats).transform(other).collect()
    assert [r.page_onehot for r in rows] == [[0, 0, 0], [0, 0, 0], [0, 1, 0]]


def test_dummy_columns_replace_codes(spark, sf_tiny):
    out = jobs.dummy_code_columns(spark, sf_tiny)
    assert "colour" not in out.columns and "page" in out.columns
    assert any(c.startswith("colour_") for c in out.columns)
    row = out.select(*[c for c in out.columns if c.startswith("location_")]).first()
    assert sum(row) in (0, 1)


def test_indicators_of_many_codes_are_one_short_expression(spark):
    codes = list(range(300))
    sql = prepare.one_hot_expression("c", codes, as_double=True)
    assert sql.count("CASE") == 1
    rows = spark.createDataFrame([(7,), (None,), (999,)], "c int").selectExpr("c", f"{sql} AS x").collect()
    assert [[i for i, v in enumerate(r.x) if v == 1.0] for r in rows] == [[7], [], []]
    assert all(len(r.x) == 300 for r in rows)
