"""The click feature chain: median price, cleaned clicks and app features.

``cleaned_clicks`` widens every click with its session metrics, calendar
fields and the high-price flag.  ``app_features`` adds the ratio,
interaction and log features the spending and scoring models use, after the
session-metric check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions import calendar, ratios
from clickscope.operators.sessions import session_metrics
from clickscope.schema import CLEANED_COLUMNS, SESSION_METRICS

DEFAULT_MEDIAN = 100.0


def median_price(clicks: DataFrame, default: float = DEFAULT_MEDIAN) -> DataFrame:
    """One row: the interpolated median of non-null prices and their count.

    ``median`` is Spark's exact percentile; its buffer holds one counter per
    distinct price, which stays small for prices (whole dollars, a few
    outliers).  ``approx_median_price`` is the bounded-memory variant.
    """
    return clicks.agg(
        F.coalesce(F.median("price"), F.lit(default)).cast("double").alias("median_price"),
        F.count("price").alias("n_prices"),
    )


def split_valid_dates(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clicks with a real calendar date, the others with a reason)."""
    valid = calendar.is_valid_date()
    good = clicks.where(valid)
    bad = clicks.where(~valid).withColumn("reason", F.lit("invalid_date"))
    return good, bad


def with_session_metrics(clicks: DataFrame, sessions: DataFrame, share: int = 100_000) -> DataFrame:
    """All clicks, each with the metrics of its session if it has any.

    The clicks of a very active session are dealt to shares of about ``share``
    clicks, and its metrics are repeated for each share, so that no task gets
    the whole session.  Only sessions of more than one share are broadcast.
    Clicks without a session are spread out, too.
    """
    shares = (F.floor(F.col("total_clicks") / share) + 1).cast("int")
    large = sessions.where(F.col("total_clicks") >= share).select("session_id", shares.alias("_shares"))
    number = F.when(F.col("session_id").isNull(), 1000).otherwise(F.coalesce("_shares", F.lit(1)))
    dealt = clicks.join(F.broadcast(large), "session_id", "left").withColumn(
        "_share", F.pmod(F.xxhash64("click_id"), number).cast("int")).drop("_shares")
    repeated = sessions.withColumn("_share", F.explode(F.sequence(F.lit(0), F.greatest(shares, F.lit(1)) - 1)))
    return dealt.join(repeated, ["session_id", "_share"], "left").drop("_share")


def cleaned_clicks(
    clicks: DataFrame,
    sessions: DataFrame | None = None,
    median: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Clicks with a real date, widened with session and calendar fields.

    Session metrics and the median are computed over *all* clicks, including
    those with an invalid date, then attached.  The session table grows with
    the data, so the broadcast decision is left to AQE's measured sizes.  Pass
    ``sessions`` as a written table, which is read twice.  The median
    is a one-row aggregate, so broadcasting it is always safe.  ``keep`` names
    further columns of ``clicks`` to put first.
    """
    sessions = session_metrics(clicks) if sessions is None else sessions
    median = median_price(clicks) if median is None else median
    date = calendar.click_date()
    wd = calendar.weekday(date)
    price_flag = F.when(F.col("price") > F.col("median_price"), 1).otherwise(0).cast("int")
    good, _ = split_valid_dates(clicks)
    return (
        with_session_metrics(good, sessions)
        .crossJoin(F.broadcast(median.select("median_price")))
        .withColumn("weekday", wd)
        .withColumn("weekend", calendar.weekend(F.col("weekday")))
        .withColumn("high_price_preference", price_flag)
        .select(*keep, *CLEANED_COLUMNS)
    )


def invalid_date_quarantine(clicks: DataFrame) -> DataFrame:
    """Clicks set aside by :func:`cleaned_clicks`, with the reason."""
    return split_valid_dates(clicks)[1]


CHECKED_SESSION_COLUMNS = ["total_clicks", "unique_products", "avg_price", "browsing_depth", "weekend"]


class FeatureCheckError(ValueError):
    """The session metrics needed by the app features are missing or not numeric."""


def validate_session_features(cleaned: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per checked column: nulls, negatives and whether it passes.

    Raises :class:`FeatureCheckError` when a column is absent or not numeric,
    because the derived features would be meaningless.
    """
    columns = columns or CHECKED_SESSION_COLUMNS
    fields = {f.name: f.dataType for f in cleaned.schema.fields}
    missing = [c for c in columns if c not in fields]
    not_numeric = [c for c in columns if c in fields and not isinstance(fields[c], T.NumericType)]
    if missing or not_numeric:
        raise FeatureCheckError(f"missing columns: {missing}; non-numeric columns: {not_numeric}")
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c) < 0).alias(f"{c}__neg"))
    row = cleaned.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("null_rows"),
                F.col(f"{c}__neg").alias("negative_rows"),
            )
            for c in columns
        ]
    )
    return row.select(F.inline(entries)).withColumn("passes", F.col("negative_rows") == 0)


def has_negative_metric(columns: list[str] | None = None):
    """True when any of the session metrics is below zero (NULL is not)."""
    condition = F.lit(False)
    for c in columns or SESSION_METRICS:
        condition = condition | F.coalesce(F.col(c) < 0, F.lit(False))
    return condition


def app_features(cleaned: DataFrame) -> DataFrame:
    """Cleaned clicks without a negative session metric, plus derived features.

    Runs the session-metric check first (it raises on missing or non-numeric
    columns).  A NULL input gives a NULL feature.
    """
    validate_session_features(cleaned)
    return (
        cleaned.where(~has_negative_metric())
        .withColumn("clicks_per_product", ratios.safe_ratio("total_clicks", "unique_products"))
        .withColumn("price_per_click", ratios.safe_ratio("avg_price", "total_clicks"))
        .withColumn("price_browsing_interaction", (F.col("avg_price") * F.col("browsing_depth")).cast("double"))
        .withColumn("weekend_clicks", (F.col("weekend") * F.col("total_clicks")).cast("long"))
        .withColumn("log_total_clicks", ratios.log1p("total_clicks"))
        .withColumn("log_unique_products", ratios.log1p("unique_products"))
        .withColumn("log_avg_price", ratios.log1p("avg_price"))
    )


def negative_metric_quarantine(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with a negative session metric, with the reason."""
    return cleaned.where(has_negative_metric()).withColumn("reason", F.lit("negative_session_metric"))


def cleaned_per_batch(rows: DataFrame, batch: str, keys: list[str]) -> DataFrame:
    """The cleaned-table columns computed over each batch on its own.

    Used for uploaded files: each file's sessions, median price and calendar
    fields come from that file alone.  Rows must have a real date; the
    session metrics and median are per (batch, session) and per batch.
    """
    with_session = rows.where(F.col("session_id").isNotNull())
    sessions = with_session.groupBy(batch, "session_id").agg(
        F.count("click_order").alias("total_clicks"),
        F.avg("price").alias("avg_price"),
        F.countDistinct("page2_clothing_model").alias("unique_products"),
        F.max("page").alias("browsing_depth"),
    )
    medians = rows.groupBy(batch).agg(
        F.coalesce(F.median("price"), F.lit(DEFAULT_MEDIAN)).cast("double").alias("median_price")
    )
    date = calendar.click_date()
    good, _ = split_valid_dates(rows)
    return (
        good.join(sessions, [batch, "session_id"], "left")
        .join(medians, batch, "left")
        .withColumn("weekday", calendar.weekday(date))
        .withColumn("weekend", calendar.weekend(F.col("weekday")))
        .withColumn(
            "high_price_preference", F.when(F.col("price") > F.col("median_price"), 1).otherwise(0).cast("int")
        )
        .drop("median_price")
    )
