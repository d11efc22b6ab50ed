"""Per-session aggregates: metrics, browsing paths and path popularity.

Sessions are given by ``session_id``; they are never inferred from time gaps.
One crawler session can hold a tenth of all clicks, so every aggregate here
is either combinable map-side (count, sum, max) or split into bounded pieces
before it is gathered (distinct counts, paths).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_metrics(clicks: DataFrame) -> DataFrame:
    """One row per non-null session_id.

    * ``total_clicks``    -- clicks with a non-null ``click_order``
    * ``avg_price``       -- mean of non-null prices
    * ``unique_products`` -- distinct non-null product codes, as stored
    * ``browsing_depth``  -- largest page number

    Spark plans the distinct count in two phases keyed by (session, product),
    so a huge session is spread over many tasks instead of one.
    """
    return (
        clicks.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count("click_order").alias("total_clicks"),
            F.avg("price").alias("avg_price"),
            F.countDistinct("page2_clothing_model").alias("unique_products"),
            F.max("page").alias("browsing_depth"),
        )
    )


def approx_session_products(clicks: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Session click counts with a HyperLogLog estimate of distinct products.

    For logs too large for exact distinct counts: one pass, a fixed-size sketch
    per session, no (session, product) shuffle.  The sketch has
    ``2 ** lg_config_k`` buckets; small sessions are counted almost exactly.
    """
    return (
        clicks.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count("click_order").alias("total_clicks"),
            F.coalesce(
                F.hll_sketch_estimate(F.hll_sketch_agg("page2_clothing_model", lg_config_k)), F.lit(0)
            ).alias("unique_products"),
        )
    )


def session_paths(
    clicks: DataFrame,
    code: str = "page1_main_category",
    separator: str = " -> ",
    chunk: int = 4096,
) -> DataFrame:
    """Each session's main-category codes in click order, joined by arrows.

    Order: ``click_order`` ascending with NULL last, ties by ``click_id``.
    Clicks with a NULL code are skipped; a session without codes gets ''.

    The path is built in two aggregation steps so no task ever gathers a
    whole long session: clicks are first grouped into chunks of at most
    ``chunk`` consecutive click_order values (NULL click_order rows are
    chunked by click_id), each chunk is sorted and joined, and the ordered
    chunk strings are then concatenated per session.
    """
    order_null = F.col("click_order").isNull().cast("int")
    piece = F.floor(F.coalesce(F.col("click_order").cast("long"), F.col("click_id")) / chunk)
    item = F.when(
        F.col(code).isNotNull(),
        F.struct(F.col("click_order"), F.col("click_id"), F.col(code).cast("string").alias("c")),
    )
    chunks = (
        clicks.where(F.col("session_id").isNotNull())
        .groupBy("session_id", order_null.alias("order_null"), piece.alias("piece"))
        .agg(F.array_sort(F.collect_list(item)).alias("items"))
        .select(
            "session_id",
            F.struct(
                "order_null",
                "piece",
                F.array_join(F.transform("items", lambda x: x["c"]), separator).alias("text"),
                F.size("items").alias("n"),
            ).alias("seg"),
        )
    )
    return (
        chunks.groupBy("session_id")
        .agg(F.array_sort(F.collect_list("seg")).alias("segs"))
        .select(
            "session_id",
            F.array_join(
                F.transform(F.filter("segs", lambda s: s["n"] > 0), lambda s: s["text"]),
                separator,
            ).alias("path"),
            F.aggregate("segs", F.lit(0), lambda acc, s: acc + s["n"]).cast("int").alias("path_length"),
        )
    )


def top_paths(paths: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` paths held by the most sessions; ties by path (byte order).

    The count is a map-side-combined aggregate; the top-k is a
    ``TakeOrderedAndProject``, so only k rows per task reach the final step.
    """
    counts = paths.groupBy("path").agg(F.count("*").alias("sessions"))
    top = counts.orderBy(F.desc("sessions"), F.asc("path")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("sessions"), F.asc("path")))
    return top.select(rank.cast("int").alias("rank"), "path", "sessions")
