"""The raw click log and the clean click table derived from it.

The collector delivers some clicks more than once (exact copies and later
re-sends) and stores rows in arrival order.  A click is one ``click_id``; the
clean table keeps, for each click, the values of its earliest delivery and
that delivery's ``received_at``.  NaN prices become NULL, because Spark's
``avg`` would otherwise propagate NaN.  Everything else passes through as
stored: checking domains is a separate job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.schema import CLICK_LOG
from clickscope.sources.tables import read_table


def read_click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw click log as stored, repeated deliveries included."""
    return read_table(spark, tables_dir, "shop_click_log")


def earliest_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``click_id``: the delivery with the earliest ``received_at``.

    ``row_number() = 1`` is planned with a partial group limit before the
    shuffle, so repeated deliveries inside one input split are dropped
    map-side; the shuffle on ``click_id`` is never skewed (a click has a
    handful of deliveries at most).  Deliveries with equal ``received_at`` are
    exact copies, so which of them survives does not matter.
    """
    first = Window.partitionBy("click_id").orderBy("received_at")
    return (
        raw.withColumn("_delivery", F.row_number().over(first))
        .where(F.col("_delivery") == 1)
        .drop("_delivery")
    )


def null_nan_prices(df: DataFrame, column: str = "price") -> DataFrame:
    """Turn NaN into NULL so means, medians and comparisons ignore it."""
    return df.withColumn(column, F.when(F.isnan(column), None).otherwise(F.col(column)))


def clicks_from_log(raw: DataFrame) -> DataFrame:
    """The clean click table: one row per click, NaN prices as NULL."""
    names = [f.name for f in CLICK_LOG.fields]
    return null_nan_prices(earliest_deliveries(raw)).select(*names)


def load_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean clicks computed from the raw log of a tables folder."""
    return clicks_from_log(read_click_log(spark, tables_dir))


def write_clean_clicks(clicks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the clean click table as Parquet partitioned by year and month.

    The ``rebalance`` hint hash-distributes rows by the partition columns and
    lets AQE split oversized months, so each task writes a few partition
    folders of reasonable size instead of one file per task per month.
    """
    (
        clicks.hint("rebalance", "year", "month")
        .write.mode(mode)
        .partitionBy("year", "month")
        .parquet(path)
    )


def read_clean_clicks(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean click table written by :func:`write_clean_clicks`."""
    names = [f.name for f in CLICK_LOG.fields]
    return spark.read.schema(CLICK_LOG).parquet(path).select(*names)
