"""Code dictionaries: decoding click codes to labels and encoding labels.

``code_labels`` holds one row per (dimension, code) with the analysis label
(lower case, e.g. ``sale``) and the label shown in the entry form
(``Sales``).  It is a fixed-size dictionary, but a lookup still checks its
size before broadcasting it and falls back to a shuffle join beyond the
bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dictionary slice broadcast to every task.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def labels_for(code_labels: DataFrame, dimension: str, label_col: str = "label") -> DataFrame:
    """(code, label) pairs of one dimension, one row per code."""
    return (
        code_labels.where(F.col("dimension") == dimension)
        .groupBy("code")
        .agg(F.min(label_col).alias("label"))
    )


def decode(df: DataFrame, code_labels: DataFrame, column: str, dimension: str, out: str) -> DataFrame:
    """Add ``out``: the label of ``column``'s code, NULL when unknown or NULL."""
    lookup = labels_for(code_labels, dimension).select(
        F.col("code").alias(f"_{out}_code"), F.col("label").alias(out)
    )
    lookup = bounded_broadcast(lookup)
    return df.join(lookup, df[column] == lookup[f"_{out}_code"], "left").drop(f"_{out}_code")


def normalise_label(column) -> F.Column:
    """Case-insensitive form of a label, outer blanks removed."""
    return F.lower(F.trim(column))


def label_lookup(code_labels: DataFrame, dimension: str) -> DataFrame:
    """(key, code): both label spellings of a dimension, normalised.

    A key that would name two codes keeps the smaller code, so a lookup
    never multiplies rows.
    """
    rows = code_labels.where(F.col("dimension") == dimension)
    keys = rows.select(normalise_label(F.col("label")).alias("key"), "code").unionByName(
        rows.select(normalise_label(F.col("app_label")).alias("key"), "code")
    )
    return keys.groupBy("key").agg(F.min("code").alias("code"))
