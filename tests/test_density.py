"""DBSCAN against a brute-force computation on small inputs."""

from __future__ import annotations

import numpy as np
import pytest

from clickscope.models.density import dbscan


def brute_force(x: np.ndarray, eps: float, min_points: int):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    near = d <= eps
    core = near.sum(1) >= min_points
    label = -np.ones(len(x), dtype=int)
    comp = 0
    for i in np.argsort(np.arange(len(x))):
        if core[i] and label[i] < 0:
            stack = [i]
            label[i] = comp
            while stack:
                j = stack.pop()
                for k in np.where(near[j] & core)[0]:
                    if label[k] < 0:
                        label[k] = comp
                        stack.append(k)
            comp += 1
    return core, label, near


@pytest.mark.parametrize("seed", [1, 2])
def test_dbscan_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    blobs = [rng.normal(c, 0.15, size=(40, 3)) for c in ([0, 0, 0], [2, 2, 0], [0, 3, 1])]
    x = np.round(np.vstack(blobs + [rng.uniform(-2, 5, size=(20, 3))]), 2)
    x = np.vstack([x, x[:5]])  # repeated rows count as neighbours
    ids = np.arange(len(x)) + 100
    df = spark.createDataFrame([(int(i), *map(float, p)) for i, p in zip(ids, x)], "click_id long, a double, b double, c double")
    got = {r.click_id: (r.cluster, r.is_core) for r in dbscan(df, ["a", "b", "c"], 0.5, 5).collect()}
    core, label, near = brute_force(x, 0.5, 5)
    # renumber brute-force components by their smallest core id
    first = {}
    for i in np.argsort(ids):
        if core[i] and label[i] not in first:
            first[label[i]] = len(first)
    for i, cid in enumerate(ids):
        cluster, is_core = got[int(cid)]
        assert is_core == bool(core[i])
        if core[i]:
            assert cluster == first[label[i]]
        elif near[i][core].any():
            assert cluster in {first[label[k]] for k in np.where(near[i] & core)[0]}
        else:
            assert cluster == -1
