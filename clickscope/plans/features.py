"""Jobs of the offline feature chain: clean clicks, sessions, cleaned table.

These are the jobs most other work starts from.  In production the clean
click table is written once by :func:`load_click_log` and the later jobs read
it; each job here also accepts the raw tables folder and derives what it
needs, so it can run on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import features as feat
from clickscope.operators import sessions as sess
from clickscope.plans.shared_sql import CLEANED_CTE, CLICKS_CTE, SESSIONS_CTE, with_ctes
from clickscope.runtime import new_run_dir
from clickscope.schema import CLEANED_COLUMNS
from clickscope.sources.click_log import load_clicks, read_clean_clicks, write_clean_clicks


def load_click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dedupe the raw log, null out NaN prices, write the clean click table.

    The table is written partitioned by year and month into a fresh run
    folder and committed atomically, then read back; a rerun or a rerun after
    a stop gives the same table with no click twice.
    """
    out = new_run_dir(spark, "clean_clicks")
    write_clean_clicks(load_clicks(spark, tables_dir), out)
    return read_clean_clicks(spark, out)


LOAD_CLICK_LOG_SQL = with_ctes(CLICKS_CTE) + "SELECT * FROM clicks"


def session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: counted clicks, mean price, distinct products, deepest page."""
    return sess.session_metrics(load_clicks(spark, tables_dir))


SESSION_METRICS_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE) + "SELECT * FROM sessions"


def median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interpolated median click price (100 without prices) and its count."""
    return feat.median_price(load_clicks(spark, tables_dir))


MEDIAN_PRICE_SQL = with_ctes(CLICKS_CTE) + (
    "SELECT CAST(coalesce(median(price), 100.0) AS DOUBLE) AS median_price, "
    "count(price) AS n_prices FROM clicks"
)


def cleaned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned click table, built from one scan of the raw log and written once.

    Jobs read it several times (to fit, to count, to score); each read then
    takes only its columns instead of repeating the dedup and the joins.
    """
    out = new_run_dir(spark, "cleaned_clicks")
    clicks = written_clicks(spark, tables_dir, out)
    feat.cleaned_clicks(clicks, written_sessions(clicks, out)).write.parquet(f"{out}/cleaned")
    return spark.read.parquet(f"{out}/cleaned").select(*CLEANED_COLUMNS)


def written_clicks(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write the clean click table under ``out`` once and read it back.

    The session metrics, the median and the widened clicks all start from
    the clean table; reading a written table three times (each read pruned
    to its columns) replaces three repetitions of the dedup shuffle.
    """
    load_clicks(spark, tables_dir).write.parquet(f"{out}/clicks")
    return read_clean_clicks(spark, f"{out}/clicks")


def written_sessions(clicks: DataFrame, out: str) -> DataFrame:
    """Write the session metrics of ``clicks`` under ``out`` and read them back.

    A join with a written table shuffles both sides for itself, so AQE can
    split the rows of a very active session; joined with the aggregate
    directly, they would stay in one task.
    """
    sess.session_metrics(clicks).write.parquet(f"{out}/sessions")
    return clicks.sparkSession.read.parquet(f"{out}/sessions")


def build_cleaned_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline feature job: write the cleaned table and its date quarantine."""
    out = new_run_dir(spark, "cleaned_clicks")
    clicks = written_clicks(spark, tables_dir, out)
    feat.invalid_date_quarantine(clicks).write.parquet(f"{out}/quarantine")
    feat.cleaned_clicks(clicks, written_sessions(clicks, out)).write.parquet(f"{out}/cleaned")
    return spark.read.parquet(f"{out}/cleaned").select(*CLEANED_COLUMNS)


BUILD_CLEANED_CLICKS_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE) + "SELECT * FROM cleaned"


def validate_session_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per checked session column: null rows, negative rows, pass flag."""
    return feat.validate_session_features(cleaned_table(spark, tables_dir))


VALIDATE_SESSION_FEATURES_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} < 0) AS negative_rows, "
    f"count(*) FILTER (WHERE {c} < 0) = 0 AS passes FROM cleaned"
    for c in feat.CHECKED_SESSION_COLUMNS
)


def app_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app feature table over the written cleaned clicks."""
    return feat.app_features(cleaned_table(spark, tables_dir))


def build_app_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The app's feature chain: check, quarantine negatives, write features."""
    out = new_run_dir(spark, "app_features")
    clicks = written_clicks(spark, tables_dir, out)
    cleaned = feat.cleaned_clicks(clicks, written_sessions(clicks, out))
    features = feat.app_features(cleaned)
    feat.negative_metric_quarantine(cleaned).write.parquet(f"{out}/quarantine")
    features.write.parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features").select(*features.columns)


BUILD_APP_FEATURES_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE) + """
SELECT *,
       CAST(total_clicks AS DOUBLE) / CASE WHEN unique_products = 0 THEN 1 ELSE unique_products END
         AS clicks_per_product,
       avg_price / CASE WHEN total_clicks = 0 THEN 1 ELSE total_clicks END AS price_per_click,
       avg_price * browsing_depth AS price_browsing_interaction,
       CAST(weekend * total_clicks AS BIGINT) AS weekend_clicks,
       ln(1 + total_clicks) AS log_total_clicks,
       ln(1 + unique_products) AS log_unique_products,
       ln(1 + avg_price) AS log_avg_price
FROM cleaned
WHERE coalesce(total_clicks < 0, false) = false
  AND coalesce(unique_products < 0, false) = false
  AND coalesce(avg_price < 0, false) = false
  AND coalesce(browsing_depth < 0, false) = false
"""


def session_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's main-category path in click order."""
    return sess.session_paths(load_clicks(spark, tables_dir))


SESSION_PATHS_CTE = """
paths AS (
  SELECT session_id,
         coalesce(string_agg(CAST(page1_main_category AS VARCHAR), ' -> '
                             ORDER BY click_order NULLS LAST, click_id), '') AS path,
         CAST(count(page1_main_category) AS INTEGER) AS path_length
  FROM clicks
  WHERE session_id IS NOT NULL
  GROUP BY session_id
)"""

SESSION_PATHS_SQL = with_ctes(CLICKS_CTE, SESSION_PATHS_CTE) + "SELECT * FROM paths"


def top_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most common whole-session paths."""
    return sess.top_paths(session_paths(spark, tables_dir))


TOP_PATHS_SQL = with_ctes(CLICKS_CTE, SESSION_PATHS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, path) AS INTEGER) AS rank, path, sessions
FROM (SELECT path, count(*) AS sessions FROM paths GROUP BY path) AS counted
ORDER BY sessions DESC, path
LIMIT 10
"""


def approx_unique_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: exact click count, sketched distinct-product count."""
    return sess.approx_session_products(load_clicks(spark, tables_dir))
