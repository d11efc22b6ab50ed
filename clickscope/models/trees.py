"""Tree ensembles fitted to weighted cells instead of rows.

Histogram trees only look at binned features, so all rows with the same bins
count as one cell with a weight and a mean label.  Spark makes the cells in one
aggregation over every row; a fit then takes seconds whatever the size of the
table, and each setting and fold of a search is a task of its own.
"""

from __future__ import annotations

import base64
import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.runtime import new_run_dir

BINS = 64


@dataclass
class Cells:
    """Binned training data; ``bins`` has a row for each feature."""

    edges: list[np.ndarray]
    bins: np.ndarray
    weight: np.ndarray
    label: np.ndarray
    spread: np.ndarray  # variance of the labels within the cell
    fold: np.ndarray

    @cached_property
    def flags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The features with two bins, and where they are in the second one, as cells and places in that list."""
        two = np.flatnonzero([len(e) == 1 for e in self.edges])
        place, cell = np.nonzero(self.bins[two])
        return two, cell, place

    def part(self, rows: np.ndarray) -> Cells:
        return Cells(self.edges, self.bins[:, rows], self.weight[rows], self.label[rows], self.spread[rows], self.fold[rows])


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Bin of each value: the number of edges below it, by feature (rows)."""
    return np.array([np.searchsorted(e, column, side="left") for e, column in zip(edges, values.T)], np.uint8).reshape(len(edges), -1)


def training_cells(rows: DataFrame, max_cells: int = 100_000, sampled: int = 50_000) -> Cells:
    """Cells of all ``rows``, which hold ``features`` (vector), ``label`` and, for cross-validation, ``fold``.

    Up to ``max_cells`` cells all rows count.  If many fine features leave more,
    about that many cells are kept, chosen by a hash of their bins.  The edges
    of the bins are quantiles of about ``sampled`` rows.
    """
    spark = rows.sparkSession
    fold = F.col("fold").cast("int") if "fold" in rows.columns else F.lit(0)
    arrays = rows.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("y"), fold.alias("fold"))
    n_rows = arrays.count()
    if not n_rows:
        raise ValueError("no rows to fit")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.less(batch.column("place"), sampled)).select(["x"])

    some = arrays.select("x")
    if n_rows > sampled:
        # chosen in Arrow: a filter in Spark would build every vector a second time, for its hash
        some = arrays.select("x", F.pmod(F.xxhash64("x", "y"), F.lit(n_rows)).alias("place")).mapInArrow(pick, "x array<double>")
    seen = np.stack(some.toPandas()["x"].to_numpy())
    # The first quantile is the least value, so a rare second value gets a bin of its own.
    cuts = np.quantile(seen, np.arange(BINS) / BINS, axis=0, method="lower")
    edges = [np.unique(c[c < top]) if top > c[0] else c[:1] for c, top in zip(cuts.T, seen.max(axis=0))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                cells = np.ascontiguousarray(binned(values, edges).T)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([c.tobytes() for c in cells], pa.binary()), batch.column("y"), batch.column("fold")], names=["cell", "y", "fold"])

    path = new_run_dir(spark, "tree_cells")
    found = arrays.mapInArrow(run, "cell binary, y double, fold int").groupBy("cell", "fold")
    found.agg(F.count("*").cast("double").alias("w"), F.avg("y").alias("y"), F.var_pop("y").alias("spread")).write.parquet(path)
    cells = spark.read.parquet(path)
    n = cells.count()
    if n > max_cells:
        cells = cells.where(F.pmod(F.xxhash64("cell"), F.lit(n)) < max_cells)
    table = cells.toPandas().sort_values(["cell", "fold"])
    bins = np.frombuffer(b"".join(table["cell"]), np.uint8).reshape(len(table), -1).T
    return Cells(edges, np.ascontiguousarray(bins), *(table[c].to_numpy() for c in ("w", "y", "spread", "fold")))


@dataclass
class Ensemble:
    """Fitted trees; ``child`` is 0 for a leaf, else its first child, the second following.

    ``values`` adds up over trees for boosted ones (from ``start`` on) and is averaged for a forest.
    """

    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    start: float
    boosted: bool

    def outputs(self, bins: np.ndarray, stages: list[int] | None = None) -> Iterator[np.ndarray]:
        """The output for each column of ``bins`` after the first trees, for each number in ``stages`` (default: all)."""
        total, place = np.zeros(bins.shape[1]), np.arange(bins.shape[1])
        stages = [len(self.roots)] if stages is None else stages
        for n, root in enumerate(self.roots[: max(stages)], start=1):
            node, inner = np.full(len(total), root), place
            while len(inner):
                at = node[inner]
                inner, at = inner[self.child[at] > 0], at[self.child[at] > 0]
                node[inner] = self.child[at] + (bins[self.feature[at], inner] > self.cut[at])
            total += self.value[node]
            if n in stages:
                yield self.start + total if self.boosted else total / n

    def importance(self, features: int) -> np.ndarray:
        """Each feature's share of the total split gain."""
        gains = np.bincount(self.feature, self.gain, minlength=features)
        return gains / gains.sum() if gains.sum() > 0 else np.full(features, 1 / features)


def _impurity(kind: str, weight: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Weighted impurity less what does not depend on the split."""
    weight = np.maximum(weight, 1e-12)
    if kind == "entropy":
        p = np.clip(total / weight, 1e-12, 1 - 1e-12)
        return -weight * (p * np.log(p) + (1 - p) * np.log(1 - p))
    return -total * total / weight  # Gini and squared error agree here


def _grow(cells: Cells, weight: np.ndarray, target: np.ndarray, setting: dict, rng: np.random.Generator):
    """One tree, level by level: its nodes, and the leaf of every cell."""
    kind, least, tries = setting.get("impurity", "gini"), setting.get("leaf", 1), setting.get("features", 1.0)
    widths = [len(e) + 1 for e in cells.edges]
    tries = max(1, round(tries * len(widths)))
    feature, cut, child, gain = [], [], [], []
    leaf, rows, node, n, made = np.zeros(len(weight), np.int64), np.arange(len(weight)), np.zeros(len(weight), np.int64), 1, 0
    sums = weight * target
    two, flagged, flag = cells.flags
    where = np.zeros(len(weight), np.int64)  # the open node of every cell, or -1
    means = []
    for level in range(setting["depth"] + 1):
        w, s = np.bincount(node, weight[rows], n), np.bincount(node, sums[rows], n)
        means.append(s / np.maximum(w, 1e-12))
        best, chosen, at = np.zeros(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
        if level < setting["depth"] and w.max() >= 2 * least:
            whole = _impurity(kind, w, s)
            open_ = np.ones((len(widths), n), bool)
            if tries < len(widths):
                open_ = rng.random(open_.shape).argsort(axis=0) < tries

            def offer(left: np.ndarray, part: np.ndarray, allowed: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> None:
                """Keep the best of some splits for each node (rows), given the weight and sum on their left."""
                right = w[:, None] - left
                won = whole[:, None] - _impurity(kind, left, part) - _impurity(kind, right, s[:, None] - part)
                won[(left < least - 1e-9) | (right < least - 1e-9) | ~allowed] = 0
                split = won.argmax(axis=1)
                won = won[np.arange(n), split]
                better = won > best + 1e-9
                best[better], chosen[better], at[better] = won[better], features[split[better]], cuts[split[better]]

            if len(two):
                still = where[flagged] >= 0
                flagged, flag = flagged[still], flag[still]
                place = where[flagged] * len(two) + flag
                ones = [np.bincount(place, x[flagged], n * len(two)).reshape(n, -1) for x in (weight, sums)]
                offer(w[:, None] - ones[0], s[:, None] - ones[1], open_[two].T, two, np.zeros(len(two), np.int64))
            for f, width in enumerate(widths):
                if width > 2 and open_[f].any():
                    place = node * width + cells.bins[f, rows]
                    left, part = (np.bincount(place, x[rows], n * width).reshape(n, width).cumsum(axis=1)[:, :-1] for x in (weight, sums))
                    offer(left, part, open_[f][:, None], np.full(width, f), np.arange(width))
        splits = best > 1e-9
        first = made + n + 2 * (np.cumsum(splits) - splits)
        for out, values in ((feature, chosen), (cut, at), (child, np.where(splits, first, 0)), (gain, best)):
            out.append(values)
        going = splits[node]
        leaf[rows[~going]] = made + node[~going]
        rows, node = rows[going], node[going]
        node = first[node] + (cells.bins[chosen[node], rows] > at[node]) - made - n
        where[:] = -1
        where[rows] = node
        made, n = made + n, 2 * int(splits.sum())
        if not n:
            break
    return *(np.concatenate(x) for x in (feature, cut, child, means, gain)), leaf


def fit_ensemble(cells: Cells, setting: dict, seed: int) -> Ensemble:
    """Fit ``setting['trees']`` trees.

    Other keys: ``depth``; ``leaf``, the fewest rows in a leaf; ``features``, the
    share of them tried at each split; ``impurity`` (``gini`` or ``entropy``).
    With a ``rate`` the trees are boosted, by ``loss`` (``logistic`` or
    ``squared``), on a share ``rows`` of the rows each; without, each tree of the
    forest sees a bootstrap sample if ``bootstrap`` is set.
    """
    rng, boosted, logistic = np.random.default_rng(seed), "rate" in setting, setting.get("loss") == "logistic"
    mean = np.average(cells.label, weights=cells.weight)
    start = 0.0 if not boosted else float(np.log(np.clip(mean, 1e-6, 1 - 1e-6) / np.clip(1 - mean, 1e-6, 1))) if logistic else float(mean)
    score, roots, parts, made = np.full(len(cells.weight), start), [], [], 0
    for _ in range(setting["trees"]):
        weight, target = cells.weight, cells.label
        if boosted:
            weight = rng.binomial(weight.astype(np.int64), setting["rows"]).astype(float) if setting.get("rows", 1.0) < 1 else weight
            p = 1 / (1 + np.exp(-score)) if logistic else score
            target = cells.label - p
        elif setting.get("bootstrap"):
            weight = rng.poisson(weight).astype(float)
        feature, cut, child, value, gain, leaf = _grow(cells if boosted else cells.part(weight > 0), *(
            (weight, target) if boosted else (weight[weight > 0], target[weight > 0])), setting, rng)
        if boosted:
            if logistic:  # a Newton step in every leaf
                curve = np.bincount(leaf, weight * p * (1 - p), len(value))
                value = np.clip(np.bincount(leaf, weight * target, len(value)) / np.maximum(curve, 1e-6), -10, 10)
            value = setting["rate"] * value
            score += value[leaf]
        roots.append(made)
        parts.append((feature, cut, np.where(child > 0, child + made, 0), value, gain))
        made += len(value)
    feature, cut, child, value, gain = (np.concatenate(x) for x in zip(*parts))
    return Ensemble(np.array(roots), feature, cut, child, value, gain, start, boosted)


def _error(cells: Cells, output: np.ndarray, setting: dict) -> float:
    """Share of wrong classes, or the mean squared error."""
    if setting.get("loss") == "squared":
        return float(np.average((output - cells.label) ** 2 + cells.spread, weights=cells.weight))
    one = output > (0.0 if "rate" in setting else 0.5)
    return float(np.average(np.where(one, 1 - cells.label, cells.label), weights=cells.weight))


def search_ensembles(rows: DataFrame, cells: Cells, settings: list[dict], folds: int, seed: int) -> list[float]:
    """Cross-validated error of every setting; each fit is a Spark task.

    Settings that differ only in the number of trees share one fit, which is
    scored after each of these numbers.
    """
    spark = rows.sparkSession
    groups: dict[str, list[int]] = {}
    for k, setting in enumerate(settings):
        groups.setdefault(str(sorted((n, str(v)) for n, v in setting.items() if n != "trees")), []).append(k)
    work = [(ks, fold) for ks in groups.values() for fold in range(folds)]
    work.sort(key=lambda job: -max(settings[k]["trees"] * settings[k]["depth"] for k in job[0]))
    shared = spark.sparkContext.broadcast(cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column("id").to_pylist()):
            ks, fold = work[number]
            train, held = shared.value.part(shared.value.fold != fold), shared.value.part(shared.value.fold == fold)
            stages = sorted({settings[k]["trees"] for k in ks})
            errors = [0.0] * len(stages)
            if len(train.weight) and len(held.weight):
                fitted = fit_ensemble(train, {**settings[ks[0]], "trees": stages[-1]}, seed)
                errors = [_error(held, output, settings[ks[0]]) for output in fitted.outputs(held.bins, stages)]
            by_trees = dict(zip(stages, errors))
            values = [by_trees[settings[k]["trees"]] for k in ks]
            yield pa.RecordBatch.from_arrays([pa.array(ks, pa.int64()), pa.array(values, pa.float64())], names=["setting", "error"])

    tasks = spark.range(0, len(work), 1, len(work))
    means = tasks.mapInArrow(run, "setting long, error double").groupBy("setting").agg(F.avg("error").alias("error")).collect()
    return [m.error for m in sorted(means, key=lambda m: m.setting)]


def refit(rows: DataFrame, cells: Cells, setting: dict, seed: int) -> Ensemble:
    """Fit one setting to all cells, in a task."""
    shared = rows.sparkSession.sparkContext.broadcast(cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in (n for batch in batches for n in batch.column("id").to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array([_packed(fit_ensemble(shared.value, setting, seed))], pa.binary())], names=["trees"])

    return _unpacked(rows.sparkSession.range(1).mapInArrow(run, "trees binary").first().trees)


def _packed(trees: Ensemble, **more: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez_compressed(out, **vars(trees), **more)
    return out.getvalue()


def _unpacked(data: bytes) -> Ensemble:
    found = np.load(io.BytesIO(bytes(data)))
    names = Ensemble.__dataclass_fields__
    return Ensemble(**{n: found[n] if found[n].ndim else found[n].item() for n in names})


class TreeEnsembleModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction`` and, for classes, ``probability`` (of 0 and 1) from the vector column ``features``."""

    trees = Param(Params._dummy(), "trees", "the fitted trees and bin edges", TypeConverters.toString)
    classes = Param(Params._dummy(), "classes", "whether labels are 0 and 1", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, trees: str = "", classes: bool = True):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, trees: Ensemble, edges: list[np.ndarray], classes: bool) -> TreeEnsembleModel:
        sizes, flat = np.array([len(e) for e in edges]), np.concatenate(edges)
        return cls(trees=base64.b64encode(_packed(trees, sizes=sizes, edges=flat)).decode(), classes=classes)

    def ensemble(self) -> tuple[Ensemble, list[np.ndarray]]:
        data = base64.b64decode(self.getOrDefault(self.trees))
        found = np.load(io.BytesIO(data))
        return _unpacked(data), np.split(found["edges"], np.cumsum(found["sizes"])[:-1])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = self.getOrDefault(self.classes)
        shared = dataset.sparkSession.sparkContext.broadcast(self.ensemble())

        @F.pandas_udf("double")
        def output(features):
            trees, edges = shared.value
            if not len(features):
                return features.astype(float)
            out = next(trees.outputs(binned(np.stack(features.to_numpy()), edges)))
            return type(features)(1 / (1 + np.exp(-out)) if classes and trees.boosted else out)

        scored = dataset.withColumn("prediction", output(vector_to_array("features")))
        if not classes:
            return scored
        scored = scored.withColumn("probability", array_to_vector(F.array(1 - F.col("prediction"), "prediction")))
        return scored.withColumn("prediction", (F.col("prediction") > 0.5).cast("double"))
