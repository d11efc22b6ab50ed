"""Shards by jump consistent hashing: no table of shards, and little moves when one is added."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .queues import queue_starts


def jump_hash(key: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, by the published jump consistent hash.

    A key moves only when a new shard takes it, which happens to one key in
    ``shards`` when the last of them is added.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = key.astype(np.uint64)
    shard, jump = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    live = np.arange(len(state))
    while len(live):
        shard[live] = jump[live]
        # Constants of the generator in the algorithm's definition.
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        spread = float(1 << 31) / ((state[live] >> np.uint64(33)).astype(np.float64) + 1)
        jump[live] = ((shard[live] + 1) * spread).astype(np.int64)
        live = live[jump[live] < shards]
    return shard


def shard_documents(df: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 8) -> DataFrame:
    """Put every row into a shard chosen by its key alone, and number the rows of each shard from 0.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` and ``grown_shard``, the shard with one shard more.
    Null texts count as empty, null keys as one key.  Equal keys share a shard.
    """

    def choose(count: int):
        return F.pandas_udf(lambda keys: pd.Series(jump_hash(keys.to_numpy(), count)), "int")

    bytes_ = F.encode(F.coalesce(text, F.lit("")), "utf-8")
    placed = df.select(
        key,
        (F.octet_length(bytes_) + 1).cast("long").alias("size"),
        F.crc32(bytes_).alias("text_crc32"),
        F.xxhash64(key).alias("_hash"),
    ).select(
        key,
        "size",
        "text_crc32",
        choose(shards)("_hash").alias("shard"),
        choose(shards + 1)("_hash").alias("grown_shard"),
        F.lit(1).cast("long").alias("_one"),
    )
    return queue_starts(placed, "shard", "_one", "shards").select(
        key, "size", "text_crc32", "shard", F.col("queue_start").alias("slot"), "grown_shard"
    )
