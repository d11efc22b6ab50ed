"""Profiling jobs: shape, summaries, counts, activity, distributions, quality.

These are the tables behind the exploratory charts of the click data, plus
the data-quality report of the entry form's value ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import correlation, distributions, profile
from clickscope.operators.sessions import session_metrics
from clickscope.plans.features import cleaned_table, written_clicks
from clickscope.plans.shared_sql import CLEANED_CTE, CLICKS_CTE, SESSIONS_CTE, with_ctes
from clickscope.runtime import new_run_dir
from clickscope.schema import CLEANED_COLUMNS, CLEANED_NUMERIC, CLICK_NUMERIC
from clickscope.sources.click_log import load_clicks, read_click_log
from clickscope.sources.tables import read_code_labels


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and column names of the raw click log."""
    return profile.table_shape(read_click_log(spark, tables_dir))


TABLE_SHAPE_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       (SELECT count(*) FROM shop_click_log) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'shop_click_log') AS INTEGER)
         AS column_count
FROM information_schema.columns
WHERE table_name = 'shop_click_log'
"""


def preview_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five clicks with the smallest click_id."""
    return profile.preview(read_click_log(spark, tables_dir))


PREVIEW_CLICKS_SQL = with_ctes(CLICKS_CTE) + "SELECT * FROM clicks ORDER BY click_id LIMIT 5"


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the numeric click columns."""
    clicks = written_clicks(spark, tables_dir, new_run_dir(spark, "numeric_summary"))
    return profile.describe_numeric(clicks, CLICK_NUMERIC)


DESCRIBE_NUMERIC_SQL = with_ctes(CLICKS_CTE) + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS {c} FROM clicks) AS col_{c}"""
    for c in CLICK_NUMERIC
)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per main product category name."""
    return profile.label_counts(
        load_clicks(spark, tables_dir), read_code_labels(spark, tables_dir),
        "page1_main_category", "page1_main_category", "category",
    )


def _label_count_sql(column: str, dimension: str, out: str) -> str:
    return with_ctes(CLICKS_CTE) + f"""
SELECT l.label AS {out}, count(*) AS clicks
FROM clicks AS c
JOIN (SELECT code, min(label) AS label FROM code_labels WHERE dimension = '{dimension}' GROUP BY code) AS l
  ON c.{column} = l.code
GROUP BY l.label
"""


CATEGORY_COUNTS_SQL = _label_count_sql("page1_main_category", "page1_main_category", "category")


def colour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per colour name."""
    return profile.label_counts(
        load_clicks(spark, tables_dir), read_code_labels(spark, tables_dir), "colour", "colour", "colour"
    )


COLOUR_COUNTS_SQL = _label_count_sql("colour", "colour", "colour")


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and distinct sessions per month number."""
    return profile.monthly_activity(load_clicks(spark, tables_dir))


MONTHLY_ACTIVITY_SQL = with_ctes(CLICKS_CTE) + """
SELECT month, count(*) AS clicks, count(DISTINCT session_id) AS sessions
FROM clicks WHERE session_id IS NOT NULL GROUP BY month
"""


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and distinct sessions per calendar date."""
    return profile.daily_activity(load_clicks(spark, tables_dir))


DAILY_ACTIVITY_SQL = with_ctes(CLICKS_CTE) + """
SELECT d AS activity_date, count(*) AS clicks, count(DISTINCT session_id) AS sessions
FROM (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d FROM clicks) AS dated
WHERE session_id IS NOT NULL AND d IS NOT NULL
GROUP BY d
"""


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the most clicks, with their names."""
    return profile.top_countries(load_clicks(spark, tables_dir), read_code_labels(spark, tables_dir))


TOP_COUNTRIES_SQL = with_ctes(CLICKS_CTE) + """
SELECT t.rank, t.country, l.label AS country_name, t.clicks
FROM (
  SELECT CAST(row_number() OVER (ORDER BY clicks DESC, country) AS INTEGER) AS rank, country, clicks
  FROM (SELECT country, count(*) AS clicks FROM clicks WHERE country IS NOT NULL GROUP BY country) AS counted
  ORDER BY clicks DESC, country
  LIMIT 10
) AS t
LEFT JOIN (SELECT code, min(label) AS label FROM code_labels WHERE dimension = 'country' GROUP BY code) AS l
  ON t.country = l.code
"""


def decode_click_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with country, category and colour labels."""
    return profile.decode_click_codes(load_clicks(spark, tables_dir), read_code_labels(spark, tables_dir))


DECODE_CLICK_CODES_SQL = with_ctes(CLICKS_CTE) + """
SELECT c.click_id, c.country, co.label AS country_label,
       c.page1_main_category, ca.label AS category_label, c.colour, cl.label AS colour_label
FROM clicks AS c
LEFT JOIN (SELECT code, min(label) AS label FROM code_labels WHERE dimension = 'country' GROUP BY code) AS co
  ON c.country = co.code
LEFT JOIN (SELECT code, min(label) AS label FROM code_labels
           WHERE dimension = 'page1_main_category' GROUP BY code) AS ca
  ON c.page1_main_category = ca.code
LEFT JOIN (SELECT code, min(label) AS label FROM code_labels WHERE dimension = 'colour' GROUP BY code) AS cl
  ON c.colour = cl.code
"""


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per value of the high-price label."""
    return profile.class_balance(cleaned_table(spark, tables_dir))


CLASS_BALANCE_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE) + """
SELECT high_price_preference AS label, count(*) AS rows,
       count(*) / sum(count(*)) OVER () AS share
FROM cleaned GROUP BY high_price_preference
"""


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data-quality rule: breaking clicks and their share."""
    return profile.check_domains(load_clicks(spark, tables_dir))


def _domain_rule_sql() -> str:
    ranges = profile.FormRanges()
    rules = []
    for c in ["year", "month", "day"]:
        lo, hi = getattr(ranges, c)
        rules.append((c, f"coalesce(NOT ({c} BETWEEN {lo} AND {hi}), true)"))
    rules.append(("valid_date", "TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NULL"))
    for c in ["session_id", "click_order", "country", "page1_main_category", "colour", "location",
              "model_photography", "price", "page"]:
        lo, hi = getattr(ranges, c)
        rules.append((c, f"coalesce(NOT ({c} BETWEEN {lo} AND {hi}), true)"))
    rules.append(("page2_clothing_model", "coalesce(trim(page2_clothing_model) = '', true)"))
    return with_ctes(CLICKS_CTE) + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {pred}) AS violations, "
        f"CAST(count(*) FILTER (WHERE {pred}) AS DOUBLE) / nullif(count(*), 0) AS share FROM clicks"
        for name, pred in rules
    )


CHECK_DOMAINS_SQL = _domain_rule_sql()


def approx_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded-memory median click price with the exact price count."""
    return profile.approx_median(load_clicks(spark, tables_dir))


def approx_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per main category: exact count and extremes, sketched quartiles."""
    return profile.approx_quartiles(load_clicks(spark, tables_dir))


def _histogram_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks = load_clicks(spark, tables_dir)
    sessions = session_metrics(clicks)
    return (
        clicks.select(F.lit("click_price").alias("series"), F.col("price").alias("v"))
        .unionByName(sessions.select(F.lit("session_total_clicks").alias("series"),
                                     F.col("total_clicks").cast("double").alias("v")))
        .unionByName(sessions.select(F.lit("session_avg_price").alias("series"), F.col("avg_price").alias("v")))
    )


def value_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histograms of click price, session clicks and session mean price."""
    return distributions.histogram(_histogram_series(spark, tables_dir), 30)


SERIES_CTE = """
series_values AS (
  SELECT 'click_price' AS series, price AS v FROM clicks WHERE price IS NOT NULL
  UNION ALL SELECT 'session_total_clicks', CAST(total_clicks AS DOUBLE) FROM sessions WHERE total_clicks IS NOT NULL
  UNION ALL SELECT 'session_avg_price', avg_price FROM sessions WHERE avg_price IS NOT NULL
)"""

VALUE_HISTOGRAMS_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, SERIES_CTE) + """
, bounds AS (
  SELECT series,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM series_values GROUP BY series
), widths AS (SELECT series, lo, hi, (hi - lo) / 30 AS w FROM bounds),
counted AS (
  SELECT s.series, least(30, CAST(floor((s.v - b.lo) / b.w) AS INTEGER) + 1) AS bin, count(*) AS rows
  FROM series_values AS s JOIN widths AS b USING (series) GROUP BY ALL
)
SELECT b.series, CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM widths AS b CROSS JOIN range(1, 31) AS g(bin)
LEFT JOIN counted AS c ON c.series = b.series AND c.bin = g.bin
"""


def density_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel densities of the three histogram series on 200 points."""
    return distributions.kernel_density(_histogram_series(spark, tables_dir), 200)


DENSITY_CURVES_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, SERIES_CTE) + """
, params AS (
  SELECT series, count(v) AS n, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(v), -0.2) AS h
  FROM series_values GROUP BY series HAVING count(v) >= 2 AND stddev_samp(v) > 0
), grid AS (
  SELECT p.series, CAST(g.point AS INTEGER) AS point, p.lo + (p.hi - p.lo) * (g.point - 1) / 199 AS x, p.n, p.h
  FROM params AS p CROSS JOIN range(1, 201) AS g(point)
)
SELECT g.series, g.point, g.x,
       sum(exp(-((g.x - s.v) * (g.x - s.v)) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid AS g JOIN series_values AS s USING (series)
GROUP BY g.series, g.point, g.x, g.n, g.h
"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric cleaned-table columns."""
    return correlation.correlation_matrix(cleaned_table(spark, tables_dir), CLEANED_NUMERIC)


CORRELATION_MATRIX_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE) + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS primary, '{b}' AS secondary,
       CASE WHEN var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END)
                 * var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN greatest(-1.0, least(1.0, covar_pop({a}, {b}) / sqrt(
                 var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END)
                 * var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END))))
       END AS score FROM cleaned"""
    if a != b
    else f"SELECT '{a}' AS primary, '{b}' AS secondary, CASE WHEN var_pop({a}) > 0 THEN 1.0 END AS score FROM cleaned"
    for a in CLEANED_NUMERIC
    for b in CLEANED_NUMERIC
)


def _matrix_cte(columns: list[str]) -> str:
    union = "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS primary, '{b}' AS secondary,
       CASE WHEN var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END)
                 * var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN greatest(-1.0, least(1.0, covar_pop({a}, {b}) / sqrt(
                 var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END)
                 * var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END))))
       END AS score, {i} AS p_pos, {j} AS s_pos FROM cleaned"""
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
        if i < j
    )
    return f"matrix AS ({union})"


def correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-triangle column pairs with |r| above 0.65, strongest positive first."""
    matrix = correlation.correlation_matrix(cleaned_table(spark, tables_dir), CLEANED_NUMERIC)
    return correlation.correlated_pairs(matrix, CLEANED_NUMERIC)


CORRELATED_PAIRS_SQL = with_ctes(CLICKS_CTE, SESSIONS_CTE, CLEANED_CTE, _matrix_cte(CLEANED_NUMERIC)) + """
SELECT "primary", secondary, score FROM matrix
WHERE abs(score) > 0.65
ORDER BY score DESC, "primary", secondary
"""

ID_COLUMNS = ["year", "session_id", "page2_clothing_model"]
PRUNABLE = [c for c in CLEANED_NUMERIC if c not in ID_COLUMNS]


def prune_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned column: dropped as id, dropped as correlated, or kept."""
    cleaned = cleaned_table(spark, tables_dir)
    matrix = correlation.correlation_matrix(cleaned, PRUNABLE)
    columns = [c for c in CLEANED_COLUMNS if c != "click_id"]
    return correlation.prune_plan(matrix, PRUNABLE, ID_COLUMNS, columns)

