"""Jobs on visitors' journeys: where they drop off, and what to recommend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import journeys
from clickscope.plans.shared_sql import CLICKS_CTE, with_ctes
from clickscope.runtime import new_run_dir
from clickscope.sources.click_log import load_clicks


def page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves from page to page over all sessions, from ``start`` to ``exit``."""
    path = new_run_dir(spark, "page_flow")
    load_clicks(spark, tables_dir).select("session_id", "click_order", "click_id", "page").write.parquet(path)
    return journeys.page_moves(spark.read.parquet(path))


PAGE_FLOW_SQL = with_ctes(CLICKS_CTE) + """
, steps AS (
  SELECT page, lag(page) OVER w AS before, lead(page) OVER w AS after
  FROM clicks WHERE session_id IS NOT NULL AND page IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY click_order NULLS LAST, click_id)
), moves AS (
  SELECT CAST(page AS VARCHAR) AS from_page, coalesce(CAST(after AS VARCHAR), 'exit') AS to_page FROM steps
  UNION ALL SELECT 'start', CAST(page AS VARCHAR) FROM steps WHERE before IS NULL
)
SELECT from_page, to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves GROUP BY from_page, to_page
"""


def recommend_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each product the ``k`` products most often viewed in the same sessions."""
    path = new_run_dir(spark, "product_views")
    load_clicks(spark, tables_dir).select("session_id", "page2_clothing_model").write.parquet(path)
    return journeys.viewed_together(spark.read.parquet(path), k)


RECOMMEND_PRODUCTS_SQL = with_ctes(CLICKS_CTE) + """
, coded AS (
  SELECT session_id, regexp_replace(upper(trim(page2_clothing_model)), '^(.)-', '\\1') AS product FROM clicks
), viewed AS (
  SELECT DISTINCT session_id, product FROM coded
  WHERE session_id IS NOT NULL AND regexp_full_match(product, '[ABCP][0-9]+')
), pairs AS (
  SELECT a.product, b.product AS recommended, count(*) AS sessions
  FROM viewed AS a JOIN viewed AS b ON a.session_id = b.session_id AND a.product <> b.product
  GROUP BY a.product, b.product
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY sessions DESC, recommended) AS rank FROM pairs
)
SELECT product, CAST(rank AS INTEGER) AS rank, recommended, sessions, sessions / n AS share
FROM ranked JOIN (SELECT product, count(*) AS n FROM viewed GROUP BY product) USING (product)
WHERE rank <= 10
"""
