"""Pairwise Pearson correlation and correlation-based column pruning.

Each pair uses the rows where both values are present.  The pairwise
moments of all pairs come from one pass: every partition accumulates, with
NumPy, the count, means, centred sums of squares and co-moment of each pair
(merging its Arrow batches with Chan's parallel update), and emits one row
per pair.  Spark then merges the partitions' rows with the same update.  A
side is constant when its minimum equals its maximum over the pair's rows;
that test is exact, whereas a merged variance of a constant column can come
out as a rounding residue instead of 0.  A pair with fewer than two rows or
a constant side gets NULL.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.runtime import work_root

MOMENT_FIELDS = ["n", "ma", "mb", "m2a", "m2b", "cab", "amin", "amax", "bmin", "bmax"]

MOMENT_SCHEMA = T.StructType(
    [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("n", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in MOMENT_FIELDS[1:]]
)


def _batch_moments(x: np.ndarray, ii: np.ndarray, jj: np.ndarray) -> dict[str, np.ndarray]:
    """Pairwise-complete moments of one batch for the pairs (ii[k], jj[k])."""
    present = ~np.isnan(x)
    a, b = x[:, ii], x[:, jj]
    m = present[:, ii] & present[:, jj]
    n = m.sum(axis=0).astype(np.float64)
    safe = np.where(n > 0, n, 1.0)
    az, bz = np.where(m, a, 0.0), np.where(m, b, 0.0)
    ma, mb = az.sum(axis=0) / safe, bz.sum(axis=0) / safe
    da, db = np.where(m, a - ma, 0.0), np.where(m, b - mb, 0.0)
    return {
        "n": n,
        "ma": ma,
        "mb": mb,
        "m2a": (da * da).sum(axis=0),
        "m2b": (db * db).sum(axis=0),
        "cab": (da * db).sum(axis=0),
        "amin": np.where(m, a, np.inf).min(axis=0),
        "amax": np.where(m, a, -np.inf).max(axis=0),
        "bmin": np.where(m, b, np.inf).min(axis=0),
        "bmax": np.where(m, b, -np.inf).max(axis=0),
    }


def _merge(s: dict[str, np.ndarray], t: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Chan's parallel update of two sets of pairwise moments."""
    n = s["n"] + t["n"]
    safe = np.where(n > 0, n, 1.0)
    w = s["n"] * t["n"] / safe
    da, db = t["ma"] - s["ma"], t["mb"] - s["mb"]
    return {
        "n": n,
        "ma": s["ma"] + da * t["n"] / safe,
        "mb": s["mb"] + db * t["n"] / safe,
        "m2a": s["m2a"] + t["m2a"] + da * da * w,
        "m2b": s["m2b"] + t["m2b"] + db * db * w,
        "cab": s["cab"] + t["cab"] + da * db * w,
        "amin": np.minimum(s["amin"], t["amin"]),
        "amax": np.maximum(s["amax"], t["amax"]),
        "bmin": np.minimum(s["bmin"], t["bmin"]),
        "bmax": np.maximum(s["bmax"], t["bmax"]),
    }


def pairwise_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Merged pairwise moments for i <= j: one row per pair (i, j)."""
    k = len(columns)
    ii, jj = np.triu_indices(k)
    names = [f"c{i}" for i in range(k)]
    values = df.select(*[F.col(c).cast("double").alias(n) for c, n in zip(columns, names)])

    def accumulate(batches):
        state = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = pdf[names].to_numpy(dtype=np.float64, na_value=np.nan)
            part = _batch_moments(x, ii, jj)
            state = part if state is None else _merge(state, part)
        if state is not None:
            out = pd.DataFrame({"i": ii.astype("int32"), "j": jj.astype("int32")})
            for name in MOMENT_FIELDS:
                out[name] = state[name]
            out["n"] = out["n"].astype("int64")
            yield out[out["n"] > 0]

    # One row per pair and partition: small, and read twice below, so it is
    # checkpointed to the shared checkpoint folder instead of recomputed.
    work_root(df.sparkSession)
    parts = values.mapInPandas(accumulate, MOMENT_SCHEMA).checkpoint(eager=True)
    totals = parts.groupBy("i", "j").agg(
        F.sum("n").alias("tn"),
        (F.sum(F.col("n") * F.col("ma")) / F.sum("n")).alias("tma"),
        (F.sum(F.col("n") * F.col("mb")) / F.sum("n")).alias("tmb"),
    )
    return (
        parts.join(totals, ["i", "j"])
        .groupBy("i", "j")
        .agg(
            F.first("tn").alias("n"),
            (F.sum("m2a") + F.sum(F.col("n") * (F.col("ma") - F.col("tma")) ** 2)).alias("m2a"),
            (F.sum("m2b") + F.sum(F.col("n") * (F.col("mb") - F.col("tmb")) ** 2)).alias("m2b"),
            (F.sum("cab") + F.sum(F.col("n") * (F.col("ma") - F.col("tma")) * (F.col("mb") - F.col("tmb")))).alias(
                "cab"
            ),
            (F.min("amin") < F.max("amax")).alias("a_varies"),
            (F.min("bmin") < F.max("bmax")).alias("b_varies"),
        )
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ordered pair (diagonal included): primary, secondary, score."""
    moments = pairwise_moments(df, columns)
    den = F.col("m2a") * F.col("m2b")
    r = F.col("cab") / F.sqrt(den)
    score = F.when(
        (F.col("n") >= 2) & F.col("a_varies") & F.col("b_varies") & (den > 0),
        F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))),
    )
    upper = moments.select("i", "j", score.alias("score"))
    both = upper.unionByName(upper.where(F.col("i") != F.col("j")).select(
        F.col("j").alias("i"), F.col("i").alias("j"), "score"))
    spark = df.sparkSession
    # all ordered pairs, so a pair without any shared row still appears (NULL)
    pairs = spark.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(columns) for j, b in enumerate(columns)],
        "i int, j int, primary string, secondary string",
    )
    return pairs.join(both, ["i", "j"], "left").select("primary", "secondary", "score")


def correlated_pairs(matrix: DataFrame, columns: list[str], threshold: float = 0.65) -> DataFrame:
    """Upper-triangle pairs with |score| above ``threshold``, strongest first."""
    position = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    return (
        matrix.where(
            (position[F.col("primary")] < position[F.col("secondary")])
            & (F.abs("score") > threshold)
        )
        .orderBy(F.desc("score"), "primary", "secondary")
    )


def prune_plan(
    matrix: DataFrame,
    numeric: list[str],
    id_columns: list[str],
    all_columns: list[str],
    threshold: float = 0.65,
    protected: list[str] | None = None,
) -> DataFrame:
    """Action per column: ``dropped_id``, ``dropped_correlated`` or ``kept``.

    ``partners`` counts the correlated pairs in which the column comes first;
    every column with partners is dropped (not just enough to break the
    pairs), unless protected.  Id columns get a NULL partner count.
    """
    protected = protected or []
    pairs = correlated_pairs(matrix, numeric, threshold)
    partners = pairs.groupBy(F.col("primary").alias("column_name")).agg(F.count("*").cast("int").alias("n"))
    spark = matrix.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(all_columns)], "column_name string, pos int")
    joined = names.join(partners, "column_name", "left")
    is_id = F.col("column_name").isin(id_columns) if id_columns else F.lit(False)
    is_protected = F.col("column_name").isin(protected) if protected else F.lit(False)
    n = F.coalesce(F.col("n"), F.lit(0))
    action = (
        F.when(is_id, F.lit("dropped_id"))
        .when((n > 0) & ~is_protected, F.lit("dropped_correlated"))
        .otherwise(F.lit("kept"))
    )
    return joined.select(
        "column_name",
        action.alias("action"),
        F.when(is_id, F.lit(None).cast("int")).otherwise(n).alias("partners"),
    )
