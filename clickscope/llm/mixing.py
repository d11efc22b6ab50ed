"""Mix document sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of equal size.  A source of weight ``w`` owes its
block ``i`` to the time between ``i / w`` and ``(i + 1) / w``; in each time slot
the released block with the earliest deadline goes next.  At any point of the
mixture, every source is then less than one block away from its target.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .queues import queue_starts

BLOCK_BYTES = 65_536


class FairOrder:
    """Earliest-deadline-first order of blocks, known at any slot without the slots before it.

    Weights are whole numbers out of ``scale``, which is as large as ``horizon``
    slots allow in 64 bits, so rounding adds up to nothing that counts.
    """

    def __init__(self, weights: np.ndarray, horizon: int):
        self.horizon, self.scale = horizon, (1 << 62) // (horizon + 1)
        shares = np.floor(weights / weights.sum() * self.scale).astype(np.int64)
        self.shares = np.where(weights > 0, np.maximum(shares, 1), 0)
        self.shares[weights.argmax()] += self.scale - int(self.shares.sum())

    def window(self, source: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Release time and deadline of blocks."""
        return block * self.scale // self.shares[source], -(-(block + 1) * self.scale // self.shares[source])

    def given(self, time: int) -> np.ndarray:
        """Blocks that each source has given in the first ``time`` slots.

        All blocks due by then are among them.  Of the blocks released but not
        yet due, one for each source, those of earliest deadline are, as long as
        every stretch of slots up to ``time`` has room for what is released in it.
        """
        out, rest = np.divmod(self.shares * time, self.scale)
        room = time - int(out.sum())
        if not room:
            return out
        early = np.flatnonzero(rest)
        release, deadline = self.window(early, out[early])
        # Stretches that begin before the second release always have room enough.
        begin = int(np.sort(release)[1])
        first = -(-self.shares * begin // self.scale)
        count = np.maximum(out - first, 0)
        source = np.repeat(np.arange(len(out)), count)
        block = np.arange(len(source)) + np.repeat(first - np.cumsum(count) + count, count)
        due = np.bincount(self.window(source, block)[0] - begin, minlength=time - begin)
        free = np.arange(time - begin, 0, -1) - np.cumsum(due[::-1])[::-1]
        for k in np.argsort(deadline, kind="stable"):
            stretches = free[: max(int(release[k]) - begin + 1, 0)]
            if room and (stretches > 0).all():
                stretches -= 1
                room -= 1
                out[early[k]] += 1
        return out

    def first_end(self, blocks: np.ndarray) -> int:
        """The number of slots after which the first source has given all its blocks."""
        used = self.shares > 0
        low, high = 1, self.horizon
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if (self.given(middle) >= blocks)[used].any() else (middle + 1, high)
        return low


class Schedule:
    """Slots of all blocks of all sources, each found by itself.

    When a source has no blocks left, the others go on with their weights, so
    there are at most as many phases as sources, and nothing kept here grows
    with the number of blocks.
    """

    def __init__(self, blocks: np.ndarray, weights: np.ndarray):
        done, time = np.zeros(len(blocks), np.int64), 0
        self.phases: list[tuple[int, np.ndarray, FairOrder]] = []
        while (left := blocks - done).any():
            active = np.where(left > 0, weights, 0.0)
            order = FairOrder(active if active.sum() > 0 else (left > 0).astype(float), int(left.sum()))
            length = order.first_end(left)
            self.phases.append((time, done, order))
            done, time = done + order.given(length), time + length

    def slots(self, source: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, release time and deadline of each given block."""
        pairs, inverse = np.unique(np.stack([source, block]), axis=1, return_inverse=True)
        source, block = pairs
        phase = np.zeros(len(block), np.int64)
        for p, (_, done, _) in enumerate(self.phases):
            phase[block >= done[source]] = p
        slot, release, deadline = (np.zeros(len(block), np.int64) for _ in range(3))
        for p in np.unique(phase):
            time, done, order = self.phases[p]
            given = functools.cache(order.given)
            at = np.flatnonzero(phase == p)
            own = block[at] - done[source[at]]
            begin, end = order.window(source[at], own)
            release[at], deadline[at] = time + begin, time + end
            for i, k, b, low, high in zip(*(x.tolist() for x in (at, source[at], own, begin, np.minimum(end, order.horizon) - 1))):
                while low < high:
                    middle = (low + high) // 2
                    low, high = (low, middle) if given(middle + 1)[k] > b else (middle + 1, high)
                slot[i] = time + low
        inverse = inverse.ravel()
        return slot[inverse], release[inverse], deadline[inverse]


def mix_sources(
    df: DataFrame,
    source: str = "source",
    text: str = "text",
    weights: dict[str, float] | None = None,
    balance: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the place of every row in the mixture: ``slot``, then ``queue_start`` within a slot.

    Also adds ``block``, ``release`` and ``deadline``.  A block is a stretch of
    ``block_bytes`` of a source's texts in input order, and a document belongs
    to the block in which it starts.  Without ``weights`` a source counts by its size
    to the power ``balance``; less than 1 lifts small sources.  A source without a
    weight has weight 0 and follows when all others are used up.  Every row
    stays in the result.  Null sources form one source, null texts are empty.
    The number of sources must fit in the driver; nothing else goes there.
    ``keep`` names the columns to return, the source among them; default: all.
    """
    names = ("block", "slot", "release", "deadline", "queue_start", "_size")
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("_size")
    rows = df.select(*[df[f"`{c}`"] for c in (df.columns if keep is None else keep) if c not in names], size)
    placed = queue_starts(rows, source, "_size", "mixture")
    totals = {r[0]: r[1] for r in placed.groupBy(source).agg(F.max("queue_start")).collect()}
    order = sorted(totals, key=lambda name: (name is None, name))
    blocks = np.array([totals[name] // block_bytes + 1 for name in order], np.int64)
    given = blocks**balance if weights is None else np.array([float(weights.get(name, 0)) for name in order])
    schedule = Schedule(blocks, given)
    kept = [c for c in placed.columns if c != "_size"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: k for k, name in enumerate(order)}
        for batch in batches:
            coded = batch.column(source).dictionary_encode(null_encoding="encode")
            codes = np.array([place[name] for name in coded.dictionary.to_pylist()], np.int64)
            block = batch.column("queue_start").to_numpy() // block_bytes
            times = schedule.slots(codes[coded.indices.to_numpy(zero_copy_only=False)] if len(codes) else block, block)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(x) for x in (block, *times)],
                names=[*kept, "block", "slot", "release", "deadline"],
            )

    schema = placed.select(*kept).schema
    for name in ("block", "slot", "release", "deadline"):
        schema = schema.add(name, "long")
    return placed.mapInArrow(run, schema)


def stored_weights(mixed: DataFrame, source: str = "source", text: str = "text") -> dict[str, float]:
    """The weights by which a written and reread table interleaves its sources.

    Files count in the order of their names.  Every source is set against the
    one that ends last: its weight is its size over what that one gives until
    the source ends, exact to about a block.  Null sources form one source; an
    empty table has no weights.  The number of sources must fit in the driver.
    """
    file = mixed.metadataColumn("_metadata")
    rows = mixed.select(
        F.col(source).alias("source"),
        F.struct(file["file_name"].alias("file"), file["row_index"].alias("row")).alias("place"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
    )
    ends = rows.groupBy("source").agg(F.max("place").alias("end"), F.sum("size").alias("size")).orderBy("end").collect()
    if not ends:
        return {}
    bounds = F.array(*[F.struct(F.lit(r.end.file).alias("file"), F.lit(r.end.row).alias("row")) for r in ends])
    passed = F.size(F.filter(bounds, lambda end: end < F.col("place")))
    steady = rows.where(F.col("source").eqNullSafe(F.lit(ends[-1].source)))
    steps = dict(steady.groupBy(passed.alias("passed")).agg(F.sum("size")).collect())
    given = np.cumsum([steps.get(k, 0) for k in range(len(ends))])
    return {r.source: r.size / max(int(total), BLOCK_BYTES) for r, total in zip(ends, given)}
