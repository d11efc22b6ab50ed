"""Nearest neighbours by cosine, along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with its own projection and shift.  A query first meets the rows
in the window around its place on every curve, which gives a lower bound for
its best scores.  Blocks of rows that are neighbours on one curve then join in,
except those whose cone of directions cannot hold a better score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import saved

PROJECTED, LEVELS = 6, 10
BLOCK = 4096


def hilbert_index(cells: np.ndarray, levels: int) -> np.ndarray:
    """Place of each grid cell (rows of whole numbers below ``2 ** levels``) on the Hilbert curve.

    Descends from the largest cube to the smallest.  Each cube is entered at one
    corner and left along one axis; the Gray code gives the order of its parts.
    """
    n, dims = cells.shape
    mask = np.int64((1 << dims) - 1)
    entry, axis = np.zeros(n, np.int64), np.zeros(n, np.int64)
    out = np.zeros(n, np.int64)

    def turned(x: np.ndarray, by: np.ndarray) -> np.ndarray:
        return ((x << by) | (x >> (dims - by))) & mask

    for level in range(levels - 1, -1, -1):
        corner = (((cells >> level) & 1) << np.arange(dims)).sum(axis=1)
        part = turned(corner ^ entry, (dims - axis - 1) % dims)
        for shift in (1, 2, 4, 8, 16, 32):
            part ^= part >> shift  # from the Gray code to the rank
        out = (out << dims) | part
        first = np.where(part == 0, 0, 2 * ((part - 1) // 2))
        entry ^= turned(first ^ (first >> 1), (axis + 1) % dims)
        odd = np.where(part == 0, 0, np.where(part % 2 == 0, part - 1, part))
        trailing = np.bitwise_count(((odd + 1) & ~odd) - 1)
        axis = (axis + np.where(part == 0, 0, trailing) + 1) % dims
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _scores(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosines of pairs of vectors, the same for equal pairs wherever they stand."""
    return (query * rows).sum(axis=-1) / np.sqrt((query**2).sum(axis=-1) * (rows**2).sum(axis=-1))


def _best(query: np.ndarray, query_id: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` nearest rows of each query other than itself, ties to the smaller id."""
    scale = np.sqrt((rows**2).sum(axis=1))
    rough = (query / np.sqrt((query**2).sum(axis=1))[:, None]) @ (rows / scale[:, None]).T
    rough[query_id[:, None] == ids[None, :]] = -np.inf
    last = min(k, len(ids)) - 1
    floor = -np.partition(-rough, last, axis=1)[:, last]
    one, two = np.nonzero((rough >= floor[:, None] - 1e-9) & np.isfinite(rough))
    score = _scores(query[one], rows[two])
    order = np.lexsort((ids[two], -score, one))
    one, two, score = one[order], two[order], score[order]
    rank = np.arange(len(one)) - np.searchsorted(one, one)
    return one[rank < k], two[rank < k], score[rank < k]


def _result(query_id: np.ndarray, ids: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query_id), pa.array(ids), pa.array(score)], names=["query_id", "vec_id", "score"])


def _prepare(df: DataFrame, id_: str, vector: str, curves: int, dims: int, seed: int) -> DataFrame:
    """Rows with a usable vector, as bytes of doubles, with their place on every curve."""
    rng = np.random.default_rng(seed)
    width = min(PROJECTED, dims)
    turns = [np.linalg.qr(rng.normal(size=(dims, dims)))[0][:, :width] for _ in range(curves)]
    shifts = rng.uniform(0, 0.5, size=(curves, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("v").to_pylist(), np.float64).reshape(batch.num_rows, dims)
            unit = rows / np.sqrt((rows**2).sum(axis=1))[:, None] if len(rows) else rows
            places = []
            for turn, shift in zip(turns, shifts):
                # Coordinates of unit vectors lie within 1; most lie within a few times 1 / sqrt(dims).
                inner = 0.5 + np.arctan(unit @ turn * np.sqrt(dims)) / np.pi
                places.append(pa.array(hilbert_index(((inner + shift) / 1.5 * (1 << LEVELS)).astype(np.int64), LEVELS)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([r.tobytes() for r in rows], pa.binary()), *places],
                names=["id", "v", *(f"place{k}" for k in range(curves))],
            )

    values = F.col("v")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("v") == dims) & finite & F.exists(values, lambda x: x != 0))
    schema = "id long, v binary, " + ", ".join(f"place{k} long" for k in range(curves))
    return rows.mapInArrow(run, schema)


def _windows(rows: DataFrame, place: str, window: int, k: int, every: int) -> DataFrame:
    """Best scores of the queries among the rows within ``window`` places on one curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            ids, vectors = table.column("id").to_numpy(), _matrix(table.column("v"))
            for at in np.flatnonzero(ids % every == 0):
                a, b = max(0, at - window), at + window + 1
                _, two, score = _best(vectors[at : at + 1], ids[at : at + 1], vectors[a:b], ids[a:b], k)
                yield _result(np.full(len(two), ids[at]), ids[a:b][two], score)
            held = table.slice(max(0, table.num_rows - 2 * window))

    return rows.repartitionByRange(place).sortWithinPartitions(place, "id").mapInArrow(run, "query_id long, vec_id long, score double")


def _blocks(rows: DataFrame, place: str, parts: int) -> DataFrame:
    """Neighbours on a curve as blocks of at most ``BLOCK`` rows, each with its mean direction and widest angle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                data = _matrix(part.column("v"))
                unit = data / np.sqrt((data**2).sum(axis=1))[:, None]
                centre = unit.mean(axis=0)
                centre /= max(np.sqrt((centre**2).sum()), 1e-300)
                angle = float(np.arccos(np.clip((unit @ centre).min(), -1, 1)))
                floor = part.column("floor").to_numpy() if "floor" in part.schema.names else np.zeros(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x]) for x in (part.column("id").to_numpy().tobytes(), data.tobytes(), centre.tobytes(), angle, floor.tobytes())],
                    names=["ids", "v", "centre", "angle", "floor"],
                )

    placed = rows.repartitionByRange(parts, place).sortWithinPartitions(place)
    return placed.mapInArrow(run, "ids binary, v binary, centre binary, angle double, floor binary")


def nearest_neighbours(
    df: DataFrame,
    id_: str = "vec_id",
    vector: str = "embedding",
    every: int = 50,
    k: int = 5,
    curves: int = 4,
    window: int = 64,
    seed: int = 7,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest cosine for each row whose id is divisible by ``every``.

    The result is exact; ties go to the smaller id.  Vectors that are null,
    zero, hold a null or non-finite number, or do not have the most common length
    take no part, nor do null ids.  Repeated ids count once.
    """
    sizes = df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), "size").first()
    if usual is None:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = usual["size"]
    # Of equal vectors only the smallest k + 1 ids can be among a query's best, or be asked for as queries.
    prepared = _prepare(df, id_, vector, curves, usual["size"], seed)
    first = F.min(F.struct(*prepared.columns[1:])).alias("row")
    all_rows = saved(prepared.groupBy("id").agg(first).select("id", "row.*"), "vectors")
    equal = Window.partitionBy("v").orderBy("id")
    rows = saved(all_rows.withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1).drop("n"), "vectors")
    queries = all_rows.where(F.col("id") % every == 0)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    near = _windows(all_rows, "place0", window, k, every)
    for c in range(1, curves):
        near = near.union(_windows(all_rows, f"place{c}", window, k, every))
    near = saved(best(near), "vectors")
    floors = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    asked = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(-2.0)))
    asked = saved(_blocks(asked, "place0", asked.count() // BLOCK + 1), "vectors")
    blocks = saved(_blocks(rows, "place0", rows.count() // BLOCK + 1), "vectors")
    # Every block of queries visits every block of rows; both sides are blocks, not rows.
    pairs = blocks.select([F.col(c).alias(f"row_{c}") for c in blocks.columns]).crossJoin(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                query, floor = np.frombuffer(pair["v"]).reshape(-1, dims), np.frombuffer(pair["floor"])
                query_id = np.frombuffer(pair["ids"], np.int64)
                cosine = np.clip(query @ np.frombuffer(pair["row_centre"]) / np.sqrt((query**2).sum(axis=1)), -1, 1)
                reach = np.cos(np.maximum(0, np.arccos(cosine) - pair["row_angle"]))
                open_ = reach >= floor - 1e-9
                if open_.any():
                    ids, vectors = np.frombuffer(pair["row_ids"], np.int64), np.frombuffer(pair["row_v"]).reshape(-1, dims)
                    one, two, score = _best(query[open_], query_id[open_], vectors, ids, k)
                    yield _result(query_id[open_][one], ids[two], score)

    rest = pairs.mapInArrow(run, "query_id long, vec_id long, score double")
    return best(near.select("query_id", "vec_id", "score").union(rest)).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
