"""How visitors move through the shop: page to page, and product with product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page_moves(clicks: DataFrame) -> DataFrame:
    """``from_page, to_page, moves, share`` over all sessions, with ``start`` and ``exit``.

    Clicks are sorted by session and click order over ranges of equal size, so a
    session of any length is spread over tasks.  Each task counts the moves
    within its range; the last click of a range is then matched with the first
    of the next one.  Clicks without a session or page take no part.  The table
    is read twice, so pass a written one.
    """
    order = ["session_id", F.col("click_order").isNull(), "click_order", "click_id"]
    seen = clicks.where("session_id IS NOT NULL AND page IS NOT NULL")
    sorted_ = seen.repartitionByRange(*order).sortWithinPartitions(*order).select("session_id", F.col("page").cast("long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        task = TaskContext.get().partitionId()
        for batch in batches:
            if not batch.num_rows:
                continue
            session, page = (column.to_numpy() for column in batch.columns)
            if last is None:
                first = session[0], page[0]
            else:
                session, page = np.concatenate([[last[0]], session]), np.concatenate([[last[1]], page])
            last = session[-1], page[-1]
            same = session[1:] == session[:-1]
            moves, n = np.unique(np.stack([page[:-1][same], page[1:][same]]), axis=1, return_counts=True)
            ends, ended = np.unique(page[:-1][~same], return_counts=True)
            starts, started = np.unique(page[1:][~same], return_counts=True)
            yield _move_rows(
                np.concatenate([moves[0], ends, np.zeros_like(starts)]), np.concatenate([moves[1], np.zeros_like(ends), starts]),
                np.repeat([0, 1, 2], [len(n), len(ends), len(starts)]), np.concatenate([n, ended, started]))
        if last is not None:
            # What comes before the first and after the last click depends on the neighbouring ranges.
            edge = {"task": [task], "first_session": [first[0]], "first_page": [first[1]], "last_session": [last[0]], "last_page": [last[1]]}
            yield pa.RecordBatch.from_pydict({**{k: [None] for k in MOVES}, **edge}, pa.schema([(k, pa.int64()) for k in [*MOVES, *edge]]))

    counted = sorted_.mapInArrow(run, ", ".join(f"{name} long" for name in [*MOVES, *EDGE]))
    totals = counted.groupBy("kind", "from", "to", *EDGE).agg(F.sum("n").alias("n"))
    before, after = Window.orderBy("task"), F.lit(None).cast("long")
    edges = totals.where("task IS NOT NULL").select(
        "*",
        F.lag("last_session").over(before).eqNullSafe(F.col("first_session")).alias("goes_on"),
        F.lag("last_page").over(before).alias("page_before"),
        F.coalesce(F.lead("first_session").over(before) != F.col("last_session"), F.lit(True)).alias("ends"),
    )
    joined = edges.select(F.inline(F.array(
        F.struct(F.when(F.col("goes_on"), 0).otherwise(2).alias("kind"), F.when(F.col("goes_on"), F.col("page_before")).alias("from"),
                 F.col("first_page").alias("to"), F.lit(1).alias("n")),
        F.struct(F.when(F.col("ends"), 1).alias("kind"), F.col("last_page").alias("from"), after.alias("to"), F.lit(1).alias("n")),
    ))).where("kind IS NOT NULL")
    page = lambda name, kind, text: F.when(F.col("kind") == kind, text).otherwise(F.col(name).cast("string"))
    moves = totals.where("task IS NULL").select("kind", "from", "to", "n").unionByName(joined)
    moves = moves.groupBy(page("from", 2, "start").alias("from_page"), page("to", 1, "exit").alias("to_page")).agg(F.sum("n").alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


MOVES = ["from", "to", "kind", "n"]  # kind: 0 within a session, 1 its end, 2 its start
EDGE = ["task", "first_session", "first_page", "last_session", "last_page"]


def _move_rows(before: np.ndarray, after: np.ndarray, kind: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(x.astype(np.int64)) for x in (before, after, kind, n)]
    return pa.RecordBatch.from_arrays(columns + [pa.nulls(len(n), pa.int64())] * len(EDGE), names=MOVES + EDGE)


def product_code(column: Column) -> Column:
    """The code in capital letters without outer blanks and hyphen; null if it is no code."""
    trimmed = F.regexp_replace(column, r"(?U)^\s+|\s+$", "")  # also no-break spaces
    code = F.regexp_replace(F.upper(trimmed), "^(.)-", "$1")
    return F.when(code.rlike(r"\A[ABCP][0-9]+\z"), code)


def viewed_together(clicks: DataFrame, k: int = 10, slice_size: int = 1000) -> DataFrame:
    """The ``k`` products that share most sessions with each product: ``product, rank, recommended, sessions, share``.

    A session counts once for a pair, however often it viewed both.  Pairs are
    counted where they are made, before the shuffle.  A session that viewed more
    than ``slice_size`` products is dealt to several tasks, each of which meets
    its products with one slice of them.
    """
    viewed = clicks.select("session_id", product_code(F.col("page2_clothing_model")).alias("product")).dropna().distinct()
    slices = viewed.groupBy("session_id").agg(F.ceil(F.count("*") / slice_size).cast("int").alias("slices"))
    sliced = viewed.join(slices, "session_id")
    left = sliced.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select("session_id", "slice", "product")
    right = sliced.select("session_id", F.pmod(F.hash("product"), F.col("slices")).alias("slice"), F.col("product").alias("recommended"))
    pairs = left.join(right, ["session_id", "slice"]).where(F.col("product") != F.col("recommended"))
    counts = pairs.groupBy("product", "recommended").agg(F.count("*").alias("sessions"))
    rank = F.row_number().over(Window.partitionBy("product").orderBy(F.desc("sessions"), "recommended"))
    totals = viewed.groupBy("product").agg(F.count("*").alias("_all"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= k).join(totals, "product")
    return best.select("product", "rank", "recommended", "sessions", (F.col("sessions") / F.col("_all")).alias("share"))
