"""Model-preparation jobs: split, imputation, scaling, codes, preprocessor.

``prepare_model_table`` is the offline preparation job: it drops id columns,
prunes correlated columns, writes the model table and saves the fitted
preprocessor (fitted on training rows only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import correlation, prepare
from clickscope.operators import features as feat
from clickscope.plans.features import app_feature_table, cleaned_table, written_clicks, written_sessions
from clickscope.plans.profile import ID_COLUMNS, PRUNABLE, _matrix_cte
from clickscope.plans.shared_sql import CLEANED_CTE, CLICKS_CTE, SESSIONS_CTE, with_ctes
from clickscope.runtime import new_run_dir
from clickscope.schema import (
    CLEANED_COLUMNS,
    PREPROCESS_CODES,
    PREPROCESS_NUMERIC,
    SEGMENT_FEATURES,
    SPENDING_FEATURES,
)

DUMMY_CODES = [c for c in PREPROCESS_CODES if c != "page"]


def split_cleaned(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 65) -> DataFrame:
    """The cleaned table with its ``is_test`` flag."""
    return prepare.train_test_split(cleaned_table(spark, tables_dir), test_fraction, seed)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split of the cleaned rows by a seeded hash of click_id."""
    return split_cleaned(spark, tables_dir).select("click_id", "is_test")


def impute_mean_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spending model's fifteen features as doubles, NULLs filled with means."""
    features = app_feature_table(spark, tables_dir)
    return prepare.impute_mean(features, SPENDING_FEATURES).select("click_id", *SPENDING_FEATURES)


_APP_SQL = """
, app AS (
  SELECT *,
         CAST(total_clicks AS DOUBLE) / CASE WHEN unique_products = 0 THEN 1 ELSE unique_products END
           AS clicks_per_product,
         avg_price / CASE WHEN total_clicks = 0 THEN 1 ELSE total_clicks END AS price_per_click,
         avg_price * browsing_depth AS price_browsing_interaction,
         ln(1 + total_clicks) AS log_total_clicks, ln(1 + unique_products) AS log_unique_products,
         ln(1 + avg_price) AS log_avg_price
  FROM cleaned
  WHERE coalesce(total_clicks < 0, false) = false AND coalesce(unique_products < 0, false) = false
    AND coalesce(avg_price < 0, false) = false AND coalesce(browsing_depth < 0, false) = false
)"""

IMPUTE_MEAN_FEATURES_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE) + _APP_SQL + "SELECT click_id, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), avg(CAST({c} AS DOUBLE)) OVER ()) AS {c}" for c in SPENDING_FEATURES
) + " FROM app"


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six segmentation features z-scored over all cleaned rows.

    The fitted means and deviations are saved next to the run's output.
    """
    cleaned = cleaned_table(spark, tables_dir)
    stats = prepare.fit_scaler(cleaned, SEGMENT_FEATURES)
    out = new_run_dir(spark, "scaler")
    spark.createDataFrame(
        prepare.scaler_table(stats), "feature string, mean double, deviation double, constant boolean"
    ).write.parquet(f"{out}/stats")
    return stats.transformer().transform(cleaned).select("click_id", *SEGMENT_FEATURES)


STANDARDIZE_FEATURES_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE) + """
, stats AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}, min({c}) < max({c}) AS v_{c}" for c in SEGMENT_FEATURES
) + """ FROM cleaned)
SELECT click_id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN v_{c} AND s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}"
    for c in SEGMENT_FEATURES
) + " FROM cleaned CROSS JOIN stats"


def one_hot_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator arrays of the six codes, categories fitted on all cleaned rows."""
    cleaned = cleaned_table(spark, tables_dir)
    categories = prepare.fit_categories(cleaned, PREPROCESS_CODES)
    return prepare.one_hot_transformer(categories).transform(cleaned).select(
        "click_id", *[f"{c}_onehot" for c in PREPROCESS_CODES]
    )


ONE_HOT_CODES_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE) + """
, cats AS (SELECT """ + ", ".join(
    f"list_sort(list_distinct(list({c}))) AS k_{c}" for c in PREPROCESS_CODES
) + """ FROM cleaned)
SELECT click_id, """ + ", ".join(
    f"list_transform(k_{c}, lambda v: CASE WHEN {c} = v THEN 1 ELSE 0 END) AS {c}_onehot" for c in PREPROCESS_CODES
) + " FROM cleaned CROSS JOIN cats"


def dummy_code_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table with five code columns replaced by 0/1 indicator columns."""
    return prepare.dummy_columns(cleaned_table(spark, tables_dir), DUMMY_CODES)


def preprocess_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted preprocessor applied to every cleaned row (fitted on all rows)."""
    cleaned = cleaned_table(spark, tables_dir)
    pre = prepare.fit_preprocessor(cleaned, PREPROCESS_NUMERIC, PREPROCESS_CODES)
    out = new_run_dir(spark, "preprocessor")
    model = pre.pipeline()
    model.write().save(f"{out}/model")
    return model.transform(cleaned).select("click_id", "features", "slots")


PREPROCESS_FEATURES_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE) + """
, stats AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}, min({c}) < max({c}) AS v_{c}" for c in PREPROCESS_NUMERIC
) + ", " + ", ".join(
    f"list_sort(list_distinct(list({c}))) AS k_{c}" for c in PREPROCESS_CODES
) + """ FROM cleaned)
SELECT click_id, list_concat(""" + ", ".join(
    [
        f"[CASE WHEN {c} IS NULL THEN NULL WHEN v_{c} AND s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END]"
        for c in PREPROCESS_NUMERIC
    ]
    + [f"list_transform(k_{c}, lambda v: CASE WHEN {c} = v THEN 1.0 ELSE 0.0 END)" for c in PREPROCESS_CODES]
) + """) AS features,
       list_concat(""" + ", ".join(
    [f"['{c}']" for c in PREPROCESS_NUMERIC]
    + [f"list_transform(k_{c}, lambda v: '{c}=' || CAST(v AS VARCHAR))" for c in PREPROCESS_CODES]
) + """) AS slots
FROM cleaned CROSS JOIN stats"""


def prepare_model_table(spark: SparkSession, tables_dir: str, protected: list[str] | None = None) -> DataFrame:
    """Offline preparation: prune columns, write the model table, save the preprocessor.

    Returns the action taken for each cleaned column.
    """
    out = new_run_dir(spark, "model_table")
    clicks = written_clicks(spark, tables_dir, out)
    feat.cleaned_clicks(clicks, written_sessions(clicks, out)).write.parquet(f"{out}/cleaned")
    cleaned = spark.read.parquet(f"{out}/cleaned")
    matrix = correlation.correlation_matrix(cleaned, PRUNABLE)
    columns = [c for c in CLEANED_COLUMNS if c != "click_id"]
    plan = correlation.prune_plan(matrix, PRUNABLE, ID_COLUMNS, columns, protected=protected)
    plan.write.parquet(f"{out}/plan")
    plan = spark.read.parquet(f"{out}/plan")
    kept = [r["column_name"] for r in plan.where(F.col("action") == "kept").collect()]
    kept = [c for c in columns if c in kept]
    cleaned.select("click_id", *kept).write.parquet(f"{out}/model_table")
    split = prepare.train_test_split(cleaned, 0.2, 65)
    training = split.where(~F.col("is_test"))
    prepare.fit_preprocessor(training, PREPROCESS_NUMERIC, PREPROCESS_CODES).pipeline().write().save(
        f"{out}/preprocessor"
    )
    return plan


PREPARE_MODEL_TABLE_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE, _matrix_cte(PRUNABLE)) + """
, partners AS (
  SELECT "primary" AS column_name, CAST(count(*) AS INTEGER) AS n FROM matrix WHERE abs(score) > 0.65 GROUP BY 1
), names AS (
  SELECT unnest([""" + ", ".join(f"'{c}'" for c in CLEANED_COLUMNS if c != "click_id") + """]) AS column_name
)
SELECT names.column_name,
       CASE WHEN names.column_name IN (""" + ", ".join(f"'{c}'" for c in ID_COLUMNS) + """) THEN 'dropped_id'
            WHEN coalesce(partners.n, 0) > 0 THEN 'dropped_correlated' ELSE 'kept' END AS action,
       CASE WHEN names.column_name IN (""" + ", ".join(f"'{c}'" for c in ID_COLUMNS) + """) THEN NULL
            ELSE coalesce(partners.n, 0) END AS partners
FROM names LEFT JOIN partners USING (column_name)
"""
