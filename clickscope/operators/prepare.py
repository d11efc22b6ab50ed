"""Model preparation: split, imputation, scaling, one-hot codes, preprocessor.

Fitted preparation steps are stored as ordinary ``pyspark.ml`` stages: the
fitted numbers (means, deviations, categories) are written into a
``SQLTransformer`` statement, so a preprocessor saves and loads with
``PipelineModel`` and applies to new rows unchanged, with no custom classes.
Only model-sized values (a mean per column, the categories of a code) are
fetched to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# ---------------------------------------------------------------- split ---
def split_key(seed: int, id_col: str = "click_id") -> F.Column:
    """A seeded 64-bit hash of the row id: the row's place in the shuffle."""
    return F.xxhash64(F.lit(seed), F.col(id_col))


def _kth_smallest_key(df: DataFrame, k: int, seed: int, id_col: str) -> tuple[int, int] | None:
    """The k-th smallest (hash, id) pair, found without a global sort.

    Rows are counted per hash prefix (65,536 ranges, a bounded table); the
    range holding the k-th row is then ranked on its own.
    """
    if k <= 0:
        return None
    keyed = df.select(split_key(seed, id_col).alias("_h"), F.col(id_col).alias("_id"))
    prefix = F.shiftright(F.col("_h"), 48)
    counts = keyed.groupBy(prefix.alias("_p")).count().orderBy("_p").collect()
    seen = 0
    for row in counts:
        if seen + row["count"] >= k:
            rank = k - seen
            inside = keyed.where(prefix == row["_p"]).withColumn(
                "_r", F.row_number().over(Window.partitionBy(prefix).orderBy("_h", "_id"))
            )
            hit = inside.where(F.col("_r") == rank).first()
            return int(hit["_h"]), int(hit["_id"])
        seen += row["count"]
    return None


def train_test_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 65, id_col: str = "click_id") -> DataFrame:
    """``df`` with ``is_test``: exactly ceil(fraction * n) test rows.

    The test rows are the ones with the smallest seeded hash of their id, so
    the split depends only on the ids, the seed and n -- not on partitioning
    or row order -- and different seeds give different splits.
    """
    n = df.count()
    k = math.ceil(Fraction(str(test_fraction)) * n)
    cut = _kth_smallest_key(df, k, seed, id_col)
    if cut is None:
        return df.withColumn("is_test", F.lit(False))
    key = F.struct(split_key(seed, id_col), F.col(id_col))
    return df.withColumn("is_test", key <= F.struct(F.lit(cut[0]), F.lit(cut[1]).cast("long")))


# -------------------------------------------------------------- impute ---
def impute_mean(df: DataFrame, features: list[str]) -> DataFrame:
    """Features as doubles, NULL replaced by the column's mean over ``df``.

    A column without values stays NULL.  The means are one aggregate row,
    broadcast to every task.
    """
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in features])
    out = df.crossJoin(F.broadcast(means))
    for c in features:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.col(f"_mean_{c}")))
    return out.drop(*[f"_mean_{c}" for c in features])


# ---------------------------------------------------------------- scale ---
@dataclass
class ScalerStats:
    """Fitted z-score statistics: mean and population deviation per feature.

    ``varies`` is False for a column constant over the fitting rows; such a
    column scales to 0.
    """

    features: list[str]
    means: dict[str, float | None]
    stds: dict[str, float | None]
    varies: dict[str, bool]

    def expression(self, c: str, source: str | None = None) -> str:
        src = f"`{source or c}`"
        if not self.varies.get(c) or not self.stds.get(c):
            return f"CASE WHEN {src} IS NULL THEN CAST(NULL AS DOUBLE) ELSE 0.0D END"
        return f"(CAST({src} AS DOUBLE) - ({float(self.means[c])!r}D)) / ({float(self.stds[c])!r}D)"

    def transformer(self, suffix: str = "") -> SQLTransformer:
        """A stage replacing (or, with ``suffix``, adding) the scaled columns."""
        if suffix:
            cols = ", ".join(f"{self.expression(c)} AS `{c}{suffix}`" for c in self.features)
            return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")
        kept = ", ".join(f"`{c}`" for c in self.features)
        replaced = ", ".join(f"{self.expression(c)} AS `{c}`" for c in self.features)
        return SQLTransformer(statement=f"SELECT * EXCEPT ({kept}), {replaced} FROM __THIS__")


def fit_scaler(fit_rows: DataFrame, features: list[str]) -> ScalerStats:
    """Means and population deviations of ``features`` over ``fit_rows``."""
    row = fit_rows.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)],
        *[(F.min(c) < F.max(c)).alias(f"v{i}") for i, c in enumerate(features)],
    ).first()
    return ScalerStats(
        features=list(features),
        means={c: row[f"m{i}"] for i, c in enumerate(features)},
        stds={c: row[f"s{i}"] for i, c in enumerate(features)},
        varies={c: bool(row[f"v{i}"]) for i, c in enumerate(features)},
    )


def scaler_table(stats: ScalerStats) -> list[tuple]:
    """(feature, mean, deviation, constant) rows, for saving next to a model."""
    return [(c, stats.means[c], stats.stds[c], not stats.varies[c]) for c in stats.features]


# -------------------------------------------------------------- one-hot ---
def fit_categories(fit_rows: DataFrame, columns: list[str]) -> dict[str, list[int]]:
    """Distinct non-null values per code column, ascending (model-sized)."""
    row = fit_rows.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in columns]).first()
    return {c: [int(v) for v in (row[c] or [])] for c in columns}


def one_hot_expression(column: str, categories: list[int], as_double: bool = False) -> str:
    """SQL array with one slot per category: 1 where the value equals it."""
    one, zero = ("1.0D", "0.0D") if as_double else ("1", "0")
    if not categories:
        return f"CAST(array() AS array<{'double' if as_double else 'int'}>)"
    # One expression for all slots: a hundred of them would make code too long for the JVM to compile.
    return f"transform(array({', '.join(map(str, categories))}), known -> CASE WHEN `{column}` = known THEN {one} ELSE {zero} END)"


def one_hot_transformer(categories: dict[str, list[int]], suffix: str = "_onehot") -> SQLTransformer:
    cols = ", ".join(f"{one_hot_expression(c, v)} AS `{c}{suffix}`" for c, v in categories.items())
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def dummy_columns(df: DataFrame, columns: list[str], fit_rows: DataFrame | None = None) -> DataFrame:
    """Replace each code column by one 0/1 column per value, ``<column>_<value>``.

    NULL or unseen values give 0 in every indicator of that column.
    """
    categories = fit_categories(fit_rows if fit_rows is not None else df, columns)
    out = df
    for c in columns:
        for v in categories[c]:
            name = f"{c}_{v}" if v >= 0 else f"{c}_minus{-v}"
            out = out.withColumn(name, F.when(F.col(c) == v, 1).otherwise(0))
    return out.drop(*columns)


# ---------------------------------------------------------- preprocessor ---
@dataclass
class Preprocessor:
    """The fitted preprocessor: scaled numeric columns, then one-hot blocks."""

    scaler: ScalerStats
    categories: dict[str, list[int]]

    @property
    def slots(self) -> list[str]:
        names = list(self.scaler.features)
        for c, values in self.categories.items():
            names += [f"{c}={v}" for v in values]
        return names

    def features_sql(self) -> str:
        parts = [f"array({self.scaler.expression(c)})" for c in self.scaler.features]
        parts += [one_hot_expression(c, v, as_double=True) for c, v in self.categories.items()]
        return f"concat({', '.join(parts)})"

    def pipeline(self, out: str = "features") -> PipelineModel:
        slots = ", ".join(f"'{s}'" for s in self.slots)
        stage = SQLTransformer(
            statement=f"SELECT *, {self.features_sql()} AS `{out}`, array({slots}) AS slots FROM __THIS__"
        )
        return PipelineModel(stages=[stage])


def fit_preprocessor(fit_rows: DataFrame, numeric: list[str], codes: list[str]) -> Preprocessor:
    return Preprocessor(scaler=fit_scaler(fit_rows, numeric), categories=fit_categories(fit_rows, codes))
