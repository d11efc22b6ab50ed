"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..runtime import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to a fresh shared folder and read it back.

    Later steps then read the files instead of repeating the work, whichever
    executors are lost meanwhile.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
