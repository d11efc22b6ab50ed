"""One growing click table over the click log, uploaded files and form entries.

Every click is known by its source, its id there and its row number, so a
source can be taken in again, or in any order, without adding a click twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.operators import features as feat
from clickscope.operators.sessions import session_metrics
from clickscope.runtime import new_run_dir, table_version, work_root
from clickscope.schema import CLICK_LOG
from clickscope.sources import form_entries, uploads
from clickscope.sources.click_log import load_clicks, null_nan_prices
from clickscope.sources.tables import read_code_labels, read_table
from clickscope.streaming.batches import CommittedBatches

KEY = ("source", "source_id", "row_number")
CLICK_COLUMNS = [f.name for f in CLICK_LOG.fields]
STORED = "source_id long, row_number int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLICK_LOG.fields)
SOURCES = ("log", "upload", "form")


class ClickStore:
    """The stored clicks of all sources, one table for each, under a folder of its own."""

    def __init__(self, spark: SparkSession, root: str):
        self.batches = {source: CommittedBatches(spark, f"{root}/{source}") for source in SOURCES}

    def take_in(self, source: str, rows: DataFrame) -> int:
        """Append the clicks of a source that it doesn't hold yet; returns their number.

        An earlier delivery of a known click is appended too, and wins when the
        table is read.  Only the keys of the same source are compared.
        """
        store = self.batches[source]
        batch = max(store.committed(), default=-1) + 1
        if batch:
            held = store.read("clicks", STORED).groupBy("source_id", "row_number").agg(F.min("received_at").alias("_held"))
            rows = rows.join(held, ["source_id", "row_number"], "left")
            rows = rows.where("_held IS NULL OR received_at < _held").drop("_held")
        staged = store.staged(batch, rows.select("source_id", "row_number", *CLICK_COLUMNS))
        new = staged.count()
        if new:
            store.write(batch, {"clicks": staged})
        return new

    def clicks(self) -> DataFrame:
        """All clicks, each with the values of its earliest delivery."""
        out = None
        for source, store in self.batches.items():
            rows = store.read("clicks", STORED)
            if len(store.committed()) > 1:
                first = Window.partitionBy("source_id", "row_number").orderBy("received_at")
                rows = rows.withColumn("_delivery", F.row_number().over(first)).where("_delivery = 1").drop("_delivery")
            rows = rows.select(F.lit(source).alias("source"), "*")
            out = rows if out is None else out.unionByName(rows)
        return out


def source_rows(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """The clicks of one source of a tables folder, with their key."""
    if source == "log":
        return load_clicks(spark, tables_dir).select(F.col("click_id").alias("source_id"), F.lit(1).alias("row_number"), *CLICK_COLUMNS)
    if source == "form":
        coded = form_entries.coded_entries(read_table(spark, tables_dir, "form_entries"), read_code_labels(spark, tables_dir))
        rows = coded.withColumnRenamed("entry_id", "source_id").withColumn("row_number", F.lit(1))
    else:
        raw = read_table(spark, tables_dir, "click_uploads")
        arrived = raw.select("upload_id", F.col("uploaded_at").alias("received_at"))
        rows = uploads.parse_uploads(raw).join(arrived, "upload_id").withColumn("click_id", uploads.upload_click_id())
        rows = rows.withColumnRenamed("upload_id", "source_id")
    return null_nan_prices(rows).select("source_id", "row_number", *CLICK_COLUMNS)


def store_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the clicks of a tables folder are collected; new files start a new store."""
    versions = [table_version(spark, tables_dir, t) for t in ("shop_click_log", "click_uploads", "form_entries", "code_labels")]
    return f"{work_root(spark)}/clickscope/all_clicks/{hashlib.sha1(repr(versions).encode()).hexdigest()[:16]}"


def merge_click_sources(spark: SparkSession, tables_dir: str, order: tuple[str, ...] = SOURCES) -> DataFrame:
    """Collect all sources in the stored click table and compute the click features over all of them.

    Writes the feature table, the clicks without a real date and the rejected
    uploads with the reason; returns the feature table with each click's key.
    """
    out = new_run_dir(spark, "all_clicks")
    store = ClickStore(spark, store_root(spark, tables_dir))
    report = uploads.validation_report(read_table(spark, tables_dir, "click_uploads"))
    uploads.rejected_uploads(report).write.parquet(f"{out}/rejected_uploads")
    for source in order:
        store.take_in(source, source_rows(spark, tables_dir, source))
    clicks = store.clicks()
    session_metrics(clicks).write.parquet(f"{out}/sessions")
    feat.invalid_date_quarantine(clicks).write.parquet(f"{out}/invalid_dates")
    feat.cleaned_clicks(clicks, spark.read.parquet(f"{out}/sessions"), keep=KEY).write.parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")
