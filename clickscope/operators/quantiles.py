"""Exact interpolated quantiles without gathering a column in one task.

Spark's exact ``percentile`` keeps one counter per distinct value in a single
aggregation buffer, which does not fit for high-cardinality columns on large
tables.  Here an exact quantile is found by selection in bounded steps:

1. values are counted per distinct value, and approximate cut points split
   these into ranges;
2. adding up the counts per range (a small table) locates the range that
   holds each needed order statistic and its rank inside that range;
3. only those ranges are resolved: a running sum over their distinct values
   finds the value.

The quantile at p is interpolated between the order statistics at
floor((n - 1) p) and ceil((n - 1) p), as in ``percentile``.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.runtime import work_root


def exact_quantiles(values: DataFrame, probs: list[float], ranges: int = 128) -> DataFrame:
    """(key, p, value) for a long table of (key, v); NULL values ignored.

    ``ranges`` value ranges per key bound the work of the final step to
    about 1 / ``ranges`` of a key's distinct values.  These are read by several
    passes, so they are checkpointed once first.
    """
    spark = values.sparkSession
    work_root(spark)
    values = values.where(F.col("v").isNotNull()).groupBy("key", "v").agg(F.count("*").alias("n")).checkpoint(eager=True)
    cut_probs = [i / ranges for i in range(1, ranges)]
    stats = values.groupBy("key").agg(
        F.sum("n").alias("n"), F.percentile_approx("v", cut_probs, 10 * ranges).alias("cuts")
    )
    info = {r["key"]: (r["n"], sorted(set(r["cuts"] or []))) for r in stats.collect()}
    if not info:
        return spark.createDataFrame([], "key string, p double, value double")
    # value range of every value: a binary search over its key's cut points
    parts = []
    for key, (_, cuts) in info.items():
        splits = [float("-inf"), *cuts, float("inf")]
        parts.append(
            Bucketizer(splits=splits, inputCol="v", outputCol="_r")
            .transform(values.where(F.col("key") == key))
            .select("key", "v", "n", F.col("_r").cast("int").alias("r"))
        )
    ranged = reduce(DataFrame.unionByName, parts)
    counts = ranged.groupBy("key", "r").agg(F.sum("n").alias("count")).collect()
    per_key: dict = {}
    for row in counts:
        per_key.setdefault(row["key"], []).append((row["r"], row["count"]))
    wanted = []  # (key, p, rank, range, rank inside range)
    for key, (n, _) in info.items():
        table = sorted(per_key.get(key, []))
        for p in probs:
            for rank in sorted({math.floor((n - 1) * p), math.ceil((n - 1) * p)}):
                seen = 0
                for r, c in table:
                    if rank < seen + c:
                        wanted.append((key, float(p), int(rank), int(r), int(rank - seen)))
                        break
                    seen += c
    targets = spark.createDataFrame(wanted, "key string, p double, rank long, r int, inner long")
    needed = targets.select("key", "r").distinct()
    distinct = ranged.join(F.broadcast(needed), ["key", "r"])
    upto = Window.partitionBy("key", "r").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    located = distinct.withColumn("hi", F.sum("n").over(upto)).withColumn("lo", F.col("hi") - F.col("n"))
    order_stats = targets.join(located, ["key", "r"]).where(
        (F.col("inner") >= F.col("lo")) & (F.col("inner") < F.col("hi"))
    ).select("key", "p", "rank", "v")
    rows = {(r["key"], r["p"], r["rank"]): r["v"] for r in order_stats.collect()}
    out = []
    for key, (n, _) in info.items():
        for p in probs:
            pos = (n - 1) * p
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = rows[(key, float(p), lo)], rows[(key, float(p), hi)]
            out.append((key, float(p), a + (b - a) * (pos - lo)))
    return spark.createDataFrame(out, "key string, p double, value double")
