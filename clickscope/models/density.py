"""Density-based segmentation (DBSCAN) on grid cells.

* Cells have a diagonal of eps, so all rows of a cell are neighbours.  A cell
  of ``min_points`` rows or more is dense: each of its rows is core, and no pair
  of its rows is ever looked at.
* Only the few rows of sparse cells are compared with the rows around them, to
  count their neighbours.
* Core rows of one cell belong together, so clusters are connected groups of
  cells.  Two dense cells are linked when their first rows are within eps;
  rows are compared only for near cells that the links so far leave apart.
* A row that is not core joins the first cluster with a core row within eps of
  it; the rest is noise (-1).  Clusters are numbered from 0 in ascending order
  of their smallest core id.

The number of occupied cells depends on the spread of the data, not on the
number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators import grid
from clickscope.runtime import work_root


def connected(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node reachable over ``edges`` (a, b), in any direction.

    Every pass takes the smallest label among neighbours and then the label of
    that label, so long chains shorten quickly; it runs until nothing changes.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a != b").distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a"), "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        after = lower.join(jump, "label").select("node", "old", F.least("label", "next").alias("label")).checkpoint()
        labels = after.select("node", "label")
        if after.where("label != old").isEmpty():
            return labels


def _near_cells(cells: DataFrame, dims: list[int], reach: int, eps: float, n: int) -> DataFrame:
    """Pairs of cells (a, b), each with itself too, whose bounds are at most eps apart."""
    blocks = cells.withColumn("block", F.array(*[F.floor(F.col("cell")[i] / reach) for i in dims]))
    names = ["cell", "dense", "lo", "hi", "first"]
    left = blocks.select("block", *[F.col(c).alias(f"{c}_a") for c in names])
    right = blocks.select("block", *[F.col(c).alias(f"{c}_b") for c in names])
    gap = sum(F.greatest(F.lit(0.0), F.col("lo_a")[i] - F.col("hi_b")[i], F.col("lo_b")[i] - F.col("hi_a")[i]) ** 2
              for i in range(n))
    linked = grid.squared_distance(F.col("first_a"), F.col("first_b"), n) <= eps * eps
    # the gap is rounded differently from a distance of two rows: keep cells at the very limit
    return grid.touching(left, right, len(dims)).where(gap <= eps * eps * (1 + 1e-9)).select(
        F.col("cell_a").alias("a"), F.col("cell_b").alias("b"), "dense_a", "dense_b", linked.alias("linked"))


def dbscan(rows: DataFrame, features: list[str], eps: float = 0.5, min_points: int = 5,
           id_col: str = "click_id") -> DataFrame:
    """(click_id, cluster, is_core) for every row of ``rows``; features must not be NULL."""
    work_root(rows.sparkSession)
    n = len(features)
    side = eps / math.sqrt(n) * (1 - 1e-9)
    at = F.array(*[F.col(c).cast("double") + F.lit(0.0) for c in features])
    cell = F.array(*[F.floor((F.col(c).cast("double") + F.lit(0.0)) / side) for c in features])
    placed = rows.select(F.col(id_col), at.alias("at"), cell.alias("cell"))
    points = placed.groupBy("cell", "at").agg(F.count("*").alias("w"), F.min(id_col).alias("pid")).checkpoint()
    bounds = [F.array(*[end(F.col("at")[i]) for i in range(n)]).alias(name)
              for name, end in (("lo", F.min), ("hi", F.max))]
    cells = points.groupBy("cell").agg((F.sum("w") >= min_points).alias("dense"), F.min("pid").alias("pid"),
                                       F.min_by("at", "pid").alias("first"), *bounds).checkpoint()
    dims, _ = grid.widest(points, "at", n)
    near = _near_cells(cells, dims, math.ceil(math.sqrt(n)), eps, n).checkpoint()

    # rows of sparse cells: neighbours per cell around them; a sparse cell has few points to list
    within = grid.squared_distance(F.col("at"), F.col("at_b"), n) <= eps * eps
    others = points.select(F.col("cell").alias("b"), F.col("at").alias("at_b"), F.col("w").alias("w_b"),
                           F.col("pid").alias("pid_b"))
    hits = (
        near.where("NOT dense_a").join(points.withColumnRenamed("cell", "a"), "a").join(others, "b").where(within)
        .groupBy("pid", "a", "b", "dense_b")
        .agg(F.sum("w_b").alias("n"), F.collect_list(F.when(~F.col("dense_b"), F.col("pid_b"))).alias("pids_b"))
        .checkpoint()
    )
    sparse_core = hits.groupBy("pid", "a").agg(F.sum("n").alias("n")).where(F.col("n") >= min_points).select("pid", "a")
    sparse_core = sparse_core.checkpoint()
    core_b = sparse_core.select(F.col("pid").alias("pid_b"))
    # (row of a sparse cell, cell with a core row within eps of it)
    reached = hits.where("dense_b").select("pid", "a", "b").unionByName(
        hits.where("NOT dense_b").select("pid", "a", "b", F.explode("pids_b").alias("pid_b"))
        .join(core_b, "pid_b", "left_semi").select("pid", "a", "b")
    ).distinct().checkpoint()

    nodes = cells.where("dense").select(F.col("cell").alias("node")).unionByName(
        sparse_core.select(F.col("a").alias("node"))).distinct().checkpoint()
    dense_pairs = near.where("dense_a AND dense_b AND a < b")
    links = dense_pairs.where("linked").select("a", "b").unionByName(
        reached.join(sparse_core.select("pid"), "pid", "left_semi").select("a", "b"))
    labels = connected(nodes, links)
    apart = (
        dense_pairs.where("NOT linked").select("a", "b")
        .join(labels.select(F.col("node").alias("a"), F.col("label").alias("label_a")), "a")
        .join(labels.select(F.col("node").alias("b"), F.col("label").alias("label_b")), "b")
        .where("label_a != label_b")
    )
    late = apart.join(points.select(F.col("cell").alias("a"), "at"), "a").join(others, "b").where(within).select(
        F.col("label_a").alias("a"), F.col("label_b").alias("b")).distinct()
    joined = connected(labels.select(F.col("label").alias("node")).distinct(), late)
    labels = labels.join(joined.select(F.col("node").alias("label"), F.col("label").alias("group")), "label").select(
        F.col("node").alias("cell"), "group")

    core_ids = cells.where("dense").select("cell", "pid").unionByName(sparse_core.select(F.col("a").alias("cell"), "pid"))
    numbers = labels.join(core_ids, "cell").groupBy("group").agg(F.min("pid").alias("pid")).select(
        "group", (F.row_number().over(Window.orderBy("pid")) - 1).cast("int").alias("cluster"))
    clusters = labels.join(numbers, "group").select("cell", "cluster").checkpoint()

    dense = cells.where("dense").join(clusters, "cell").select("cell", F.col("cluster").alias("dense_cluster"))
    own = sparse_core.join(clusters.withColumnRenamed("cell", "a"), "a").select("pid", "cluster", F.lit(True).alias("core"))
    border = reached.join(sparse_core.select("pid"), "pid", "left_anti").join(
        clusters.withColumnRenamed("cell", "b"), "b").groupBy("pid").agg(F.min("cluster").alias("cluster"))
    sparse = points.join(own.unionByName(border.withColumn("core", F.lit(False))), "pid").select(
        "at", F.col("cluster").alias("sparse_cluster"), "core")
    return placed.join(dense.checkpoint(), "cell", "left").join(sparse.checkpoint(), "at", "left").select(
        id_col,
        F.coalesce("dense_cluster", "sparse_cluster", F.lit(-1)).alias("cluster"),
        (F.col("dense_cluster").isNotNull() | F.coalesce("core", F.lit(False))).alias("is_core"),
    )
