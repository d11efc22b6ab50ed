"""Places of documents in per-source queues, without moving a document.

Each task numbers its own rows; the totals of the tasks, one row for each task
and queue, then give where each task's stretch of a queue begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .store import saved


class RunningTotals:
    """Sums by queue of what a task has seen so far."""

    def __init__(self) -> None:
        self._total: dict[object, int] = {}

    def starts(self, queue: pa.Array, size: np.ndarray) -> np.ndarray:
        """For each row, the sum of the sizes before it in its queue."""
        coded = queue.dictionary_encode(null_encoding="encode")
        code, names = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
        order = np.argsort(code, kind="stable")
        before = np.cumsum(size[order]) - size[order]
        first = np.searchsorted(code[order], np.arange(len(names)))
        held = np.array([self._total.get(name, 0) for name in names], np.int64)
        out = np.empty(len(code), np.int64)
        out[order] = before + (held - before[first])[code[order]] if len(code) else before
        for k, name in enumerate(names):
            self._total[name] = int(held[k] + size[code == k].sum())
        return out


def queue_starts(df: DataFrame, queue: str, size: str, name: str) -> DataFrame:
    """Save ``df`` with ``queue_start``: the sum of ``size`` over the earlier rows of the same queue.

    Rows keep their input order.  The result may be read again and again with
    the same starts.
    """
    kept = df.columns
    schema = StructType([*df.schema, StructField("_task", LongType()), StructField("queue_start", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, task = RunningTotals(), TaskContext.get().partitionId()
        for batch in batches:
            starts = totals.starts(batch.column(queue), batch.column(size).to_numpy())
            columns = [*batch.columns, pa.array(np.full(batch.num_rows, task, np.int64)), pa.array(starts)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "_task", "queue_start"])

    return with_task_offsets(saved(df.mapInArrow(run, schema), name), queue, size, name)


def with_task_offsets(numbered: DataFrame, queue: str, size: str, name: str) -> DataFrame:
    """Turn the starts within a task into starts within the whole queue; drops ``_task``."""
    earlier = Window.partitionBy("_queue").orderBy("_of_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy(F.col("_task").alias("_of_task"), F.col(queue).alias("_queue"))
        .agg(F.sum(size).alias("_total"))
        .select("_of_task", "_queue", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    )
    # Saved, so that Spark knows its size and sends it to the rows if it is small.
    offsets = saved(offsets, name)
    joined = numbered.join(offsets, (F.col("_task") == F.col("_of_task")) & F.col(queue).eqNullSafe(F.col("_queue")))
    return joined.withColumn("queue_start", F.col("queue_start") + F.col("_offset")).drop(
        "_task", "_of_task", "_queue", "_offset"
    )
