"""Forecasts of daily spending by product."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.calendar import click_date
from clickscope.operators.journeys import product_code


def daily_spending(clicks: DataFrame) -> DataFrame:
    """``product, date, spending``: the prices of each product's clicks on each day that has any."""
    rows = clicks.where("price > 0").select(
        product_code(F.col("page2_clothing_model")).alias("product"), click_date().alias("date"), "price"
    )
    return rows.dropna().groupBy("product", "date").agg(F.sum("price").alias("spending"))


def weekday_forecast(
    daily: DataFrame, first: datetime.date, last: datetime.date, days: int = 28, weeks: int = 8
) -> DataFrame:
    """``product, forecast_date, forecast_spending`` for the ``days`` days after ``last``.

    A day's forecast is the product's mean over the same weekday of the last
    ``weeks`` weeks up to ``last``, days without clicks included.  Days before
    ``first`` are no history.  A weekday that the history lacks gets the mean of
    all its days.  Products without clicks in these weeks get 0.
    """
    start = max(first, last - datetime.timedelta(days=7 * weeks - 1))
    history = [start + datetime.timedelta(days=k) for k in range((last - start).days + 1)]
    recent = F.col("date").between(F.lit(start), F.lit(last))
    means = []
    for weekday in range(7):
        count = sum(date.weekday() == weekday for date in history)
        counted = recent & (F.weekday("date") == weekday) if count else recent
        means.append(F.sum(F.when(counted, F.col("spending")).otherwise(0.0)) / max(count or len(history), 1))
    after, until = (F.lit(last + datetime.timedelta(days=k)) for k in (1, days))
    return (
        daily.groupBy("product")
        .agg(F.array(*means).alias("means"))
        .select("product", "means", F.explode(F.sequence(after, until)).alias("forecast_date"))
        .select("product", "forecast_date", F.get("means", F.weekday("forecast_date")).alias("forecast_spending"))
    )


def forecast_error(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """One row on how far a forecast was from what happened: ``spending, forecast, mean_absolute_error, relative_error``.

    The mean is taken over products and days; the relative error is the sum of
    absolute errors over the sum of spending.
    """
    actual = daily.select("product", F.col("date").alias("forecast_date"), "spending")
    both = forecast.join(actual, ["product", "forecast_date"], "left").fillna(0.0, ["spending"])
    error = F.abs(F.col("forecast_spending") - F.col("spending"))
    return both.agg(
        F.sum("spending").alias("spending"),
        F.sum("forecast_spending").alias("forecast"),
        F.avg(error).alias("mean_absolute_error"),
        F.try_divide(F.sum(error), F.sum("spending")).alias("relative_error"),
    )
