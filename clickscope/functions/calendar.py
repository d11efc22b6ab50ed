"""Calendar fields from the stored year, month and day of a click.

The source stores the date as three integers that are not always a real
date (31 April, 30 February).  ``make_date`` raises on those under ANSI mode,
so validity is decided arithmetically first and the date is only built for
valid rows (a CASE branch is evaluated only when taken).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """True when year-month-day is a real calendar date; NULL parts are invalid."""
    y, m, d = F.col(year), F.col(month), F.col(day)
    month_ok = y.isNotNull() & m.between(1, 12) & d.isNotNull()
    first_of_month = F.when(month_ok & y.between(1, 9999), F.make_date(y, m, F.lit(1)))
    days_in_month = F.dayofmonth(F.last_day(first_of_month))
    return F.coalesce(month_ok & y.between(1, 9999) & d.between(F.lit(1), days_in_month), F.lit(False))


def click_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The click's date, NULL when the stored parts are not a real date."""
    return F.when(is_valid_date(year, month, day), F.make_date(F.col(year), F.col(month), F.col(day)))


def weekday(date: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(date).cast("int")


def weekend(weekday_col: Column) -> Column:
    """1 for Saturday and Sunday, else 0 (NULL weekday gives 0)."""
    return F.when(weekday_col >= 5, 1).otherwise(0).cast("int")
