"""Reading the shop's raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.runtime import table_path
from clickscope.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the shop's Parquet tables with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_code_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code dictionaries: (dimension, code, label, app_label)."""
    return read_table(spark, tables_dir, "code_labels")
