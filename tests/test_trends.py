"""Time per category against SQL and plain Python; spending forecasts against their laws."""

from __future__ import annotations

import collections
import datetime

import numpy as np
import pytest

from clickscope.operators import dwell, forecast
from clickscope.plans import trends
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_time_per_category_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(trends.time_per_category(spark, tables), tables, trends.TIME_PER_CATEGORY_SQL)


def test_pauses_and_stretches_of_a_long_session(spark):
    rng = np.random.default_rng(4)
    begin = datetime.datetime(2008, 4, 1)
    steps = rng.choice([0, 1, 599, 1800, 1801, 7200], 400)
    rows = [(1, k, int(c) or None, begin + datetime.timedelta(seconds=int(t))) for k, (c, t) in
            enumerate(zip(rng.integers(0, 4, 400), np.cumsum(steps)))]
    expected = collections.defaultdict(float)
    for (_, _, category, time), after in zip(rows, [*rows[1:], None]):
        lasts = (after[3] - time).total_seconds() if after else 0
        if category:
            expected[category] += lasts if lasts <= 1800 else 0
    clicks = spark.createDataFrame(rows, "session_id long, click_id long, page1_main_category int, received_at timestamp")
    found = {r.page1_main_category: r.seconds for r in dwell.time_per_category(clicks).collect()}
    assert found == expected
    assert dwell.time_per_category(clicks.limit(0)).count() == 0


def test_weekly_spending_is_forecast_exactly(spark):
    first = datetime.date(2008, 4, 1)
    days = [first + datetime.timedelta(days=k) for k in range(60)]
    rows = [(f"A{p}", d, float(10 * p + d.weekday())) for p in (1, 2) for d in days if d.weekday() != p]
    daily = spark.createDataFrame([*rows, ("B1", first, 5.0)], "product string, date date, spending double")
    found = forecast.weekday_forecast(daily, first, days[-1]).collect()
    assert len(found) == 3 * 28 and min(r.forecast_date for r in found) == days[-1] + datetime.timedelta(days=1)
    for row in found:
        product, weekday = int(row["product"][1:]), row.forecast_date.weekday()
        steady = row["product"] != "B1" and weekday != product
        assert row.forecast_spending == pytest.approx(10 * product + weekday if steady else 0)
    past = forecast.weekday_forecast(daily, first, days[-8], 7, weeks=4)
    assert forecast.forecast_error(past, daily).first().relative_error == pytest.approx(0)


def test_forecast_job_covers_every_product(spark, odd_dir):
    rows = trends.forecast_product_spending(spark, odd_dir).collect()
    assert len(rows) == 28 * len({r["product"] for r in rows}) > 0
    assert all(r.forecast_spending >= 0 for r in rows)
