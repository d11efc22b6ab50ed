"""Regression of the session mean price: rows, boosted trees, spending model.

Linear models live in :mod:`clickscope.models.linear`; this module prepares
their rows and holds the boosted trees.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.models import trees
from clickscope.models.boosting import BoostedTreesModel
from clickscope.models.tuning import SearchResult, sample_settings, with_folds
from clickscope.operators import prepare

# Search space of the tuned boosted regressor.
BOOSTED_GRID = {
    "trees": [100, 200, 300],
    "rate": [0.01, 0.05, 0.1, 0.2],
    "depth": [3, 5, 7, 10],
    "rows": [0.7, 0.8, 1.0],
    "leaf": [1, 2, 4],
}
BOOSTED_SETTINGS = 20


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no NULL among ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def scaled_split(split: DataFrame, features: list[str], target: str) -> tuple[DataFrame, DataFrame, prepare.ScalerStats]:
    """Complete rows of a split table, z-scored with training statistics."""
    rows = complete_rows(split, [target, *features])
    stats = prepare.fit_scaler(rows.where(~F.col("is_test")), features)
    scaled = stats.transformer().transform(rows)
    return scaled.where(~F.col("is_test")), scaled.where(F.col("is_test")), stats


def rank_by_importance(data: DataFrame, names: list[str], n_trees: int = 200, seed: int = 65) -> list[tuple[str, float]]:
    """(name, share of the total split gain) of each slot of ``features``, most important first.

    ``data`` holds ``features`` and ``label`` of training rows; ties order by name.
    """
    setting = {"trees": n_trees, "depth": 5, "rate": 0.1, "loss": "squared"}
    shares = trees.refit(data, trees.training_cells(data), setting, seed).importance(len(names))
    return sorted(((n, float(s)) for n, s in zip(names, shares)), key=lambda pair: (-pair[1], pair[0]))


def boosted_search(train: DataFrame, features: list[str], target: str, seed: int = 65) -> SearchResult:
    """Random search of the boosted regressor by 3-fold CV mean squared error."""
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(with_folds(train, 3, seed))
    data = rows.select("features", F.col(target).cast("double").alias("label"), "fold")
    settings = sample_settings(BOOSTED_GRID, BOOSTED_SETTINGS, seed)
    cells = trees.training_cells(data)
    full = [{**s, "loss": "squared"} for s in settings]
    errors = trees.search_ensembles(data, cells, full, 3, seed)
    best = min(range(len(errors)), key=errors.__getitem__)
    model = trees.TreeEnsembleModel.of(trees.refit(data, cells, full[best], seed), cells.edges, classes=False)
    return SearchResult(settings[best], errors[best], list(zip(settings, errors)), model)


def boosted_pipeline(stats: prepare.ScalerStats, model, features: list[str]) -> PipelineModel:
    """Scaler, assembler and fitted trees as one saveable pipeline."""
    return PipelineModel(
        stages=[stats.transformer(), VectorAssembler(inputCols=features, outputCol="features"), model]
    )


def spending_model(rows: DataFrame, features: list[str], target: str = "avg_price", trees: int = 100,
                   depth: int = 3, rate: float = 0.1, seed: int = 42) -> PipelineModel:
    """Impute means, z-score, fit boosted trees on ``rows`` (all of them).

    Squared loss with full-row trees keeps the sum of predictions equal to
    the sum of the target: each tree's leaves are residual means.  Scaled
    features go to columns of their own, because the target is one of them.
    """
    means = rows.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features]).first()
    fill = ", ".join(
        f"coalesce(CAST(`{c}` AS DOUBLE), {means[c]!r}D) AS `{c}`" if means[c] is not None else
        f"CAST(`{c}` AS DOUBLE) AS `{c}`" for c in features
    )
    kept = ", ".join(f"`{c}`" for c in features)
    impute = SQLTransformer(statement=f"SELECT * EXCEPT ({kept}), {fill} FROM __THIS__")
    imputed = impute.transform(rows)
    stats = prepare.fit_scaler(imputed, features)
    prepared = PipelineModel(stages=[
        impute, stats.transformer(suffix="_z"), VectorAssembler(inputCols=[f"{c}_z" for c in features], outputCol="features")])
    data = prepared.transform(rows).select("features", F.col(target).alias("label"))
    boosted = BoostedTreesModel.fit_to(data, "predicted_spending", trees, depth, rate, seed)
    return PipelineModel(stages=[*prepared.stages, boosted])
