"""Tree ensembles on weighted cells, against splits tried one by one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from clickscope.models import trees

RNG = np.random.default_rng(4)


def rows_of(spark, x: np.ndarray, y: np.ndarray):
    rows = [(Vectors.dense(v), float(t), k % 3) for k, (v, t) in enumerate(zip(x.tolist(), y))]
    return spark.createDataFrame(rows, ["features", "label", "fold"])


@pytest.fixture(scope="module")
def data(spark):
    x = np.column_stack([RNG.integers(0, 9, 600), RNG.integers(0, 2, 600), RNG.integers(0, 2, 600)]).astype(float)
    y = ((x[:, 0] > 4) ^ (x[:, 1] > 0)).astype(float)
    y[:30] = 1 - y[:30]
    return x, y, rows_of(spark, x, y)


def plain_tree(x: np.ndarray, y: np.ndarray, depth: int, least: int) -> np.ndarray:
    """Predictions of a regression tree that tries every split of every row."""
    best = (1e-9, None)
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            if depth and min(left.sum(), (~left).sum()) >= least:
                gain = y.var() * len(y) - y[left].var() * left.sum() - y[~left].var() * (~left).sum()
                best = max(best, (gain, left.tolist()), key=lambda b: b[0] - 1e-9 * (b is not best))
    if best[1] is None:
        return np.full(len(y), y.mean())
    out, left = np.empty(len(y)), np.array(best[1])
    for side in (left, ~left):
        out[side] = plain_tree(x[side], y[side], depth - 1, least)
    return out


def test_a_tree_finds_the_best_splits(data):
    x, y, rows = data
    cells = trees.training_cells(rows.drop("fold"))
    assert cells.weight.sum() == 600 and len(cells.weight) <= 36
    for depth, least in ((1, 1), (3, 1), (3, 60)):
        fitted = trees.fit_ensemble(cells, {"trees": 1, "depth": depth, "leaf": least}, 1)
        mine = next(fitted.outputs(trees.binned(x, cells.edges)))
        assert np.mean((mine - y) ** 2) == pytest.approx(np.mean((plain_tree(x, y, depth, least) - y) ** 2))


def test_squared_boosting_keeps_the_total_and_lowers_the_error(data):
    x, y, rows = data
    cells = trees.training_cells(rows.drop("fold"))
    fitted = trees.fit_ensemble(cells, {"trees": 20, "depth": 2, "rate": 0.3, "loss": "squared"}, 1)
    errors = []
    for output in fitted.outputs(trees.binned(x, cells.edges), list(range(1, 21))):
        assert output.sum() == pytest.approx(y.sum())
        errors.append(np.mean((output - y) ** 2))
    assert errors == sorted(errors, reverse=True) and errors[-1] < 0.06


def test_search_prefers_settings_that_can_learn_the_label(spark, data, tmp_path):
    x, y, rows = data
    cells = trees.training_cells(rows)
    base = {"rate": 0.3, "loss": "logistic", "rows": 0.8}
    settings = [{"trees": 1, "depth": 1, **base}, {"trees": 5, "depth": 3, **base}, {"trees": 40, "depth": 3, **base},
                {"trees": 30, "depth": 3, "features": 0.6, "bootstrap": True}]
    errors = trees.search_ensembles(rows, cells, settings, 3, 1)
    assert errors[0] > 0.3 and max(errors[2:]) < 0.1
    for setting in settings[2:]:
        model = trees.TreeEnsembleModel.of(trees.refit(rows, cells, setting, 1), cells.edges, classes=True)
        path = f"{tmp_path}/{setting['trees']}"
        PipelineModel(stages=[model]).write().save(path)
        scored = PipelineModel.load(path).transform(rows).collect()
        assert np.mean([r.prediction == r.label for r in scored]) > 0.9
        assert all(r.prediction == (r.probability[1] > 0.5) and 0 <= r.probability[1] <= 1 for r in scored)


def test_rows_beyond_the_bound_are_sampled(spark):
    x = RNG.normal(size=(3000, 3))
    cells = trees.training_cells(rows_of(spark, x, x[:, 0]), max_cells=500)
    assert 350 < len(cells.weight) < 650
