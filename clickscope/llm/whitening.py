"""Whitening of embeddings, with exact covariances by polarisation.

Entries become whole numbers, so sums have no rounding error.  One aggregation
gives the squared deviations of every dimension and of the sum of every two
dimensions; half the difference between the variance of a sum and those of its
parts is their covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS = 4096  # vectors handled at once in a task


def whole_entries(column: pa.Array, dims: int, scale: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors with ``dims`` entries, and ``floor(scale * entry) + shift``."""
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dims)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    scaled = np.floor(scale * flat.reshape(len(rows), dims))
    usable = (np.abs(scaled) < 2.0**62).all(axis=1)  # false also for NaN, which stands for null
    return rows[usable], scaled[usable].astype(np.int64) + shift


def _exact(values: np.ndarray) -> np.ndarray:
    """The same whole numbers, as Python integers if sums of their squares could pass 64 bits."""
    return values if not values.size or np.abs(values).max() < 1 << 23 else values.astype(object)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _sums(df: DataFrame, scale: int, shift: int) -> dict[int, tuple[int, list[int]]]:
    """By vector length: the number of usable vectors and the sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[int, np.ndarray]] = {}
        for part in _parts(batches):
            column = part.column("vector")
            for dims in np.unique(column.value_lengths().drop_null().to_numpy(zero_copy_only=False)).tolist():
                _, x = whole_entries(column, dims, scale, shift)
                n, total = held.get(dims, (0, 0))
                held[dims] = n + len(x), total + _exact(x).sum(axis=0).astype(object)
        for dims, (n, total) in held.items():
            if n and dims:
                columns = [pa.array([v] * dims, pa.int64()) for v in (dims, n)]
                columns += [pa.array(np.arange(dims)), pa.array(total.tolist(), pa.decimal128(38, 0))]
                yield pa.RecordBatch.from_arrays(columns, names=["dims", "n", "i", "total"])

    found = df.mapInArrow(run, "dims long, n long, i long, total decimal(38,0)").groupBy("dims", "i")
    out: dict[int, tuple[int, list[int]]] = {}
    for row in found.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dims", "i").collect():
        out.setdefault(row.dims, (row.n, []))[1].append(int(row.total))
    return out


@dataclass
class Whitening:
    """Everything needed to whiten a vector; ``floor_mean + rest / n`` is the exact mean."""

    n: int
    floor_mean: np.ndarray
    rest: np.ndarray
    directions: np.ndarray  # a column for each component, divided by its deviation; zero without variance
    explained: np.ndarray
    scale: int
    shift: int

    def centred(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Usable rows and their entries less the whole part of the mean."""
        rows, x = whole_entries(column, len(self.rest), self.scale, self.shift)
        return rows, x - self.floor_mean

    def project(self, z: np.ndarray) -> np.ndarray:
        return (z - self.rest / self.n) @ self.directions

    def deviations(self, z: np.ndarray) -> list[int | None]:
        """Squared distance of each vector to the mean, times n squared; None where it exceeds 64 bits."""
        squares = (_exact(z) ** 2).sum(axis=1).tolist()
        products = (z.astype(object) @ self.rest.astype(object)).tolist() if self.n >= 1 << 30 else (z @ self.rest).tolist()
        fixed = sum(r * r for r in self.rest.tolist())
        whole = [self.n * self.n * s - 2 * self.n * p + fixed for s, p in zip(squares, products)]
        return [w if w < 1 << 63 else None for w in whole]


def fit_whitening(df: DataFrame, vector: str, components: int = 32, scale: int = 64, shift: int = 1_000_000) -> Whitening | None:
    """Principal components of all usable vectors of a table; None if there is none.

    The driver holds one number for each pair of dimensions, whatever the number
    of rows.  If vectors differ in length, those of the most frequent length
    count.
    """
    rows = df.select(F.col(f"`{vector}`").alias("vector"))
    sums = _sums(rows, scale, shift)
    if not sums:
        return None
    dims = max(sums, key=lambda d: (sums[d][0], d))
    n, totals = sums[dims]
    floor_mean = np.array([t // n for t in totals], np.int64)
    rest = np.array([t % n for t in totals], np.int64)
    left, right = np.triu_indices(dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(left), object)
        for part in _parts(batches):
            z = _exact(whole_entries(part.column("vector"), dims, scale, shift)[1] - floor_mean)
            sums = [(z[:, i] ** 2).sum(keepdims=True) if j == i else ((z[:, i, None] + z[:, j:]) ** 2).sum(axis=0)
                    for i in range(dims) for j in (i, i + 1) if j < dims]
            held += np.concatenate(sums).astype(object)
        columns = [pa.array(left), pa.array(right), pa.array(held.tolist(), pa.decimal128(38, 0))]
        yield pa.RecordBatch.from_arrays(columns, names=["i", "j", "total"])

    pairs = rows.mapInArrow(run, "i long, j long, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    squares = {(r.i, r.j): int(r.total) for r in pairs.collect()}
    # Squared deviations from the exact mean, times n squared.
    spread = {}
    for (i, j), total in squares.items():
        off = int(rest[i]) if i == j else int(rest[i]) + int(rest[j])
        spread[i, j] = n * n * total - n * off * off
    covariance = np.zeros((dims, dims))
    for i, j in spread:
        shared = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = shared / (2 * n**3)
    value, direction = np.linalg.eigh(covariance)
    value, direction = value[::-1][:components], direction[:, ::-1][:, :components]
    real = value > value[0] * dims * 1e-15
    scaled = np.where(real, direction / np.sqrt(np.where(real, value, 1.0)), 0.0)
    trace = np.trace(covariance)
    explained = np.where(real, value / trace, 0.0) if trace > 0 else np.zeros(len(value))
    return Whitening(n, floor_mean, rest, scaled, explained, scale, shift)


def identity_error(df: DataFrame, vector: str, fitted: Whitening) -> float:
    """Largest absolute entry of the covariance of the whitened rows minus the identity, over components with variance."""
    size = len(fitted.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for part in _parts(batches):
            white = fitted.project(fitted.centred(part.column("vector"))[1])
            total += white.T @ white
        place = np.arange(size * size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel())], names=["place", "total"])

    rows = df.select(F.col(f"`{vector}`").alias("vector")).mapInArrow(run, "place long, total double")
    covariance = np.zeros(size * size)
    for row in rows.groupBy("place").agg(F.sum("total").alias("total")).collect():
        covariance[row.place] = row.total / fitted.n
    real = np.flatnonzero(fitted.explained)
    off = covariance.reshape(size, size)[np.ix_(real, real)] - np.eye(len(real))
    return float(np.abs(off).max(initial=0.0))


def whiten(df: DataFrame, id_: str, vector: str, components: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """One row for each usable vector and component, by falling variance.

    Every entry c counts as the whole number ``floor(scale * c) + shift``.
    ``whitened`` has mean 0, variance 1 and no correlation between components;
    it is null for a component without variance (fewer rows than dimensions,
    constant or repeated ones).  ``deviation`` is the exact squared distance to
    the mean times n squared, null beyond 64 bits.

    Vectors that are null, empty, of an unusual length or that hold null or
    non-finite entries take no part.  Repeated rows give repeated results, a
    table without usable vectors an empty one.  Other columns are left out.
    """
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = df.select(F.col(f"`{id_}`").alias("id"), F.col(f"`{vector}`").alias("vector"))
    schema = StructType().add(id_, rows.schema["id"].dataType)
    for name, kind in zip(names, ["integer", "long", "long", "double", "double", "double"]):
        schema = schema.add(name, kind)
    fitted = fit_whitening(df, vector, components, scale, shift)
    if fitted is None:
        return df.sparkSession.createDataFrame([], schema)
    error = identity_error(df, vector, fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(fitted.explained)
        for part in _parts(batches):
            at, z = fitted.centred(part.column("vector"))
            white, n = fitted.project(z), len(at)
            missing = np.tile(fitted.explained == 0, n)
            deviation = pa.array(fitted.deviations(z), pa.int64())
            columns = [
                part.column("id").take(pa.array(np.repeat(at, size))),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), n)),
                pa.array(np.full(n * size, fitted.n, np.int64)),
                deviation.take(pa.array(np.repeat(np.arange(n), size))),
                pa.array(white.ravel(), mask=missing),
                pa.array(np.tile(fitted.explained, n)),
                pa.array(np.full(n * size, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
