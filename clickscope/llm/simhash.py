"""SimHash near-duplicates.

A text's fingerprint holds, bit by bit, the majority of its shingles' hashes.
To find fingerprints that differ in few bits, each half of a fingerprint is
embedded as the bit counts of its two-bit segments.  The Manhattan distance of
two such points never exceeds the number of differing bits, so of two
fingerprints within 4 bits one half lies within 2 steps, and its neighbourhoods
of one step share a grid point.  Fingerprints that meet at a grid point are
then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, forest_batches
from .store import saved
from .text_arrays import TextBlock, map_texts
from .xxh64 import xxh64

_LOW_BITS = np.uint64(0x0101010101010101)
_SEGMENTS = 0x55555555
SEED = 42


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the number whose bits are set in over half of them; 0 for an empty run."""
    filled = np.flatnonzero(counts)
    out = np.zeros((len(counts), 8), np.uint8)
    if not len(filled):
        return out.view(np.uint64).ravel()
    runs = counts[filled]
    # Eight byte-wide counters are summed at a time, so no stretch has more than 255 hashes.
    stretches = -(-runs // 255)
    first = np.cumsum(stretches) - stretches
    within = np.arange(stretches.sum()) - np.repeat(first, stretches)
    starts = np.repeat(np.cumsum(runs) - runs, stretches) + 255 * within
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, starts)
        ones = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first)
        out[filled] |= (2 * ones > runs[:, None]).astype(np.uint8) << np.uint8(bit)
    return out.view(np.uint64).ravel()


def shingle_hashes(block: TextBlock, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every window of ``shingle`` lower-cased, space-joined words, and the number of windows of each text.

    A text of fewer words is one window, a text without words has none.
    """
    start, end, doc = block.words()
    words = np.bincount(doc, minlength=block.n)
    # All words with one space after each.
    size = end - start
    joined_end = np.cumsum(size + 1) - 1
    joined_start = joined_end - size
    source = np.arange(joined_end[-1] + 1 if len(size) else 0) + np.repeat(start - joined_start, size + 1)
    joined = np.append(block.data, np.uint8(0x20))[source]
    joined[joined_end] = 0x20
    joined = np.where((joined >= 0x41) & (joined <= 0x5A), joined + 32, joined).astype(np.uint8)
    last = np.cumsum(words)[doc] - 1
    first = last - words[doc] + 1
    index = np.arange(len(doc))
    heads = np.flatnonzero((index + shingle - 1 <= last) | (index == first))
    tails = np.minimum(heads + shingle - 1, last[heads])
    hashes = xxh64(joined, joined_start[heads], joined_end[tails] - joined_start[heads], SEED)
    return hashes, np.bincount(doc[heads], minlength=block.n)


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (a signed 64-bit integer) to every row; null and wordless texts get 0."""

    def make():
        def function(texts: pa.Array) -> dict[str, pa.Array]:
            return {"fingerprint": majority_bits(*shingle_hashes(TextBlock(texts), shingle)).view(np.int64)}

        return function

    return map_texts(df, text, "fingerprint long", make, keep)


def _grid_points(half: int) -> F.Column:
    """Grid points within one step of half a fingerprint, tagged with the half."""
    bits = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(0xFFFFFFFF)
    low, high = bits.bitwiseAND(_SEGMENTS), F.shiftright(bits, 1).bitwiseAND(_SEGMENTS)
    steps = []
    for k in range(16):
        one = 1 << (2 * k)
        count = F.shiftright(F.col("point"), 2 * k).bitwiseAND(3)
        steps += [F.when(count < 2, F.col("point") + one), F.when(count > 0, F.col("point") - one)]
    around = F.array_compact(F.array(F.col("point"), *steps))
    return (low + high).alias("point"), F.transform(around, lambda p: p * 2 + half).alias("points")


def _meetings(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the fingerprints of each grid point; rows arrive sorted by point."""
    rest_point, rest_print = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def compare(point: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        at, step = np.arange(len(point)), 0
        while True:
            step += 1
            at = at[at + step < len(point)]
            at = at[point[at] == point[at + step]]
            if not len(at):
                return
            near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_bits]
            if len(near):
                yield prints[near], prints[near + step]

    for batch in batches:
        point = np.concatenate([rest_point, batch.column("point").to_numpy()])
        prints = np.concatenate([rest_print, batch.column("fingerprint").to_numpy()])
        if not len(point):
            continue
        cut = np.searchsorted(point, point[-1])  # the last point may go on in the next batch
        yield from compare(point[:cut], prints[:cut])
        rest_point, rest_print = point[cut:], prints[cut:]
    yield from compare(rest_point, rest_print)


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` (at most 5) of each other.

    Not every pair is listed: each grid point yields only as many links as
    connect the same fingerprints.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must lie between 0 and 5")
    near = []
    for half in (0, 1):
        point, points = _grid_points(half)
        near.append(prints.select("fingerprint", point).select("fingerprint", F.explode(points).alias("point")))
    met = near[0].union(near[1]).repartition("point").sortWithinPartitions("point")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from forest_batches(_meetings(batches, max_bits))

    return met.mapInArrow(run, "a long, b long")


def near_duplicates(df: DataFrame, id_: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``id_, fingerprint (16 hex digits), component_id`` for every row.

    Texts are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach, the text's own
    included.  Null and wordless texts have fingerprint zero and link like any
    other.  Rows with a null id are kept but never name a component.  Repeated
    rows stay repeated; an empty table gives an empty result.
    """
    prints = saved(fingerprints(df, text, shingle, keep=[id_]), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min(id_).alias("first_id")), "fingerprints")
    components = connected_components(link_fingerprints(distinct, max_bits))
    rooted = distinct.join(components, distinct.fingerprint == components.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Written first, so that the join below can split the rows of a large group of copies.
    classes = saved(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprints")
    return prints.join(classes, "fingerprint").select(
        id_, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
