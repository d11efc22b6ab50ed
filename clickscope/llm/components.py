"""Connected components of large graphs given as links between 64-bit ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import saved


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as many as connect the same nodes: each node to the smallest of its component."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = flat[: len(a)], flat[len(a) :]
    parent = np.arange(len(nodes))
    while True:
        x, y = parent[left], parent[right]
        apart = x != y
        if not apart.any():
            break
        left, right, x, y = left[apart], right[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent != (up := parent[parent])).any():
            parent = up
    child = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[child], nodes[parent[child]]


def forest_batches(links: Iterator[tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Spanning forests of a stream of links, reduced whenever ``limit`` links have gathered."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for link in links:
        held.append(link)
        size += len(link[0])
        if size > limit:
            held = [spanning_forest(*map(np.concatenate, zip(*held)))]
            size = len(held[0][0])
            if size > limit // 2:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], names=["a", "b"])
                held, size = [], 0
    if held:
        forest = spanning_forest(*map(np.concatenate, zip(*held)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)``; the root is the smallest id of the component.

    Alternates two steps until the links no longer change: link every larger
    neighbour of a node to its smallest neighbour, then do the same for the
    smaller ones.  No step holds a component or a neighbourhood in one place.
    Nodes that only link to themselves, and nulls, are left out.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges = saved(edges, "components")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        pairs = larger.join(smallest, "u")
        edges = saved(
            pairs.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*")
            .where("u > v")
            .distinct(),
            "components",
        )
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if before == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
