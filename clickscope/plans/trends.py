"""Jobs on time: how long visitors look at a category, and what products will bring in."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import dwell, forecast
from clickscope.plans.shared_sql import CLICKS_CTE, with_ctes
from clickscope.runtime import new_run_dir
from clickscope.sources.click_log import load_clicks


def time_per_category(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Seconds that each session spends in each main product category."""
    return dwell.time_per_category(load_clicks(spark, tables_dir), pause_minutes)


TIME_PER_CATEGORY_SQL = with_ctes(CLICKS_CTE) + """
, timed AS (
  SELECT session_id, page1_main_category,
         epoch_us(lead(received_at) OVER (PARTITION BY session_id ORDER BY received_at, click_id))
         - epoch_us(received_at) AS lasts
  FROM clicks WHERE session_id IS NOT NULL
)
SELECT session_id, page1_main_category,
       CAST(sum(CASE WHEN lasts <= 1800000000 THEN lasts ELSE 0 END) AS DOUBLE) / 1000000 AS seconds
FROM timed WHERE page1_main_category IS NOT NULL
GROUP BY session_id, page1_main_category
"""


def forecast_product_spending(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Spending expected for every product on each of the next ``days`` days.

    Beside the forecast, a table ``error`` is saved in the run's folder: how far
    a forecast of the last ``days`` days, made from the days before them, would
    have been off.
    """
    folder = new_run_dir(spark, "spending_forecast")
    forecast.daily_spending(load_clicks(spark, tables_dir)).write.parquet(f"{folder}/daily")
    daily = spark.read.parquet(f"{folder}/daily")
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if last is None:  # no spending at all: any day gives the empty forecast
        first = last = datetime.date(2000, 1, 1)
    known = last - datetime.timedelta(days=days)
    if known >= first:
        past = forecast.weekday_forecast(daily, first, known, days)
        forecast.forecast_error(past, daily).write.parquet(f"{folder}/error")
    forecast.weekday_forecast(daily, first, last, days).write.parquet(f"{folder}/forecast")
    return spark.read.parquet(f"{folder}/forecast")
