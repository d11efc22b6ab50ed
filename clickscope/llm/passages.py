"""Passages that different documents share, by a sparse suffix array.

Only suffixes that start at a minimiser enter the array: the smallest hash of a
few words within a sliding window.  A minimiser depends on the words alone, so
copies of a passage keep the same suffixes.  Suffixes are sorted by the words
that follow, and once more by those before; neighbours from different documents
are compared and their match is extended to both sides.  In large groups of
edited copies a partner may share enough words on both sides together without
being the nearest on either; where the neighbours leave that open, the passages
around the seed are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import saved
from .text_arrays import Rolling, TextBlock, pieces

SEED_WORDS = 12
WORD_BYTES = 4  # of a word's hash in a suffix


def minimisers(word: np.ndarray, doc: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and seed hashes such that every ``passage`` words of a text hold at least one whole seed."""
    at = np.flatnonzero(doc[: len(doc) - SEED_WORDS + 1] == doc[SEED_WORDS - 1 :]) if len(doc) >= SEED_WORDS else doc[:0]
    seed = Rolling(word).hash(at, at + SEED_WORDS)
    span = passage - SEED_WORDS + 1
    if len(at) < span:
        return at[:0], seed[:0]
    # Smallest hash of each ``span`` places: two overlapping powers of two cover it.
    low, width = seed.copy(), 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(at) - span + 1], low[span - width :])
    whole = doc[at[: len(low)]] == doc[at[span - 1 :]]
    chosen = np.zeros(len(at), bool)
    for shift in range(span):  # a place counts if it has the smallest hash of any window around it
        chosen[shift : shift + len(low)] |= whole & (seed[shift : shift + len(low)] == low)
    return at[chosen], seed[chosen]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    block = TextBlock(texts)
    start, end, doc = block.words()
    return block.rolling().hash(start, end), doc


def _seeds(df: DataFrame, id_: str, text: str, passage: int) -> DataFrame:
    """Each distinct seed of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                word, doc = _words(piece.column("text"))
                at, seed = minimisers(word, doc, passage)
                key = np.unique(np.stack([doc[at], seed.view(np.int64)], axis=1), axis=0)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id").take(pa.array(key[:, 0])), pa.array(key[:, 1])], names=["id", "seed"]
                )

    rows = df.select(F.col(id_).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    return rows.mapInArrow(run, rows.select("id").schema.add("seed", "long"))


def _suffixes(shared: DataFrame, passage: int) -> DataFrame:
    """Suffixes at shared seeds: hashes of the words that follow and, backwards, of those before."""
    back = passage - SEED_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                word, doc = _words(piece.column("text"))
                at, seed = minimisers(word, doc, passage)
                wanted = piece.column("seeds")
                sizes = np.diff(wanted.offsets.to_numpy())
                owner = np.repeat(np.arange(len(sizes)), sizes)
                known = np.stack([owner, wanted.flatten().to_numpy()], axis=1)
                own = np.stack([doc[at], seed.view(np.int64)], axis=1)
                pair = np.dtype([("doc", np.int64), ("seed", np.int64)])
                hit = np.isin(*(np.ascontiguousarray(x).view(pair).ravel() for x in (own, known)))
                at = at[hit]
                firsts = np.searchsorted(doc, np.arange(piece.num_rows + 1))
                short = (word >> np.uint64(32)).astype(">u4")
                after = np.minimum(at + passage, firsts[doc[at] + 1]) if len(at) else at
                before = np.maximum(at - back, firsts[doc[at]]) if len(at) else at
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("id").take(pa.array(doc[at])),
                        pa.array(at - firsts[doc[at]] if len(at) else at),
                        pa.array([short[a:b].tobytes() for a, b in zip(at, after)], pa.binary()),
                        pa.array([short[a:b][::-1].tobytes() for a, b in zip(before, at)], pa.binary()),
                    ],
                    names=["id", "at", "following", "preceding"],
                )

    schema = shared.select("id").schema.add("at", "long").add("following", "binary").add("preceding", "binary")
    return shared.mapInArrow(run, schema)


def _common(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Number of equal leading 32-bit words of each pair of byte strings."""

    def matrix(x: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(x.buffers()[1], np.int32)[x.offset : x.offset + len(x) + 1].astype(np.int64) // 4
        data = np.frombuffer(x.buffers()[2] or b"", np.uint32)
        size = np.diff(offsets)
        out = np.zeros((len(x), int(size.max(initial=0)) + 1), np.uint32)
        row = np.repeat(np.arange(len(x)), size)
        out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = data[offsets[0] : offsets[-1]]
        return out, size

    (x, n), (y, m) = matrix(a), matrix(b)
    width = min(x.shape[1], y.shape[1])
    differ = x[:, :width] != y[:, :width]
    differ[:, -1] = True
    return np.minimum(differ.argmax(axis=1), np.minimum(n, m))


def _matches(table: pa.Table, block: int = 10_000) -> Iterator[pa.RecordBatch]:
    """What each suffix has in common with the nearest ones of another document, before and after it."""
    ids = table.column("id").combine_chunks().to_numpy(zero_copy_only=False)
    turn = np.flatnonzero(ids[1:] != ids[:-1]) + 1
    run = np.searchsorted(turn, np.arange(len(ids)), side="right")
    bounds = np.concatenate([[0], turn, [len(ids)]])
    back, ahead = np.flatnonzero(run > 0), np.flatnonzero(run < len(turn))
    one = np.concatenate([back, ahead])
    two = np.concatenate([bounds[run[back]] - 1, bounds[run[ahead] + 1]])
    at = table.column("at").to_numpy()
    for first in range(0, len(one), block):
        x, y = one[first : first + block], two[first : first + block]
        right, left = (
            _common(*(pa.concat_arrays(table.column(c).take(pa.array(rows)).chunks) for rows in (x, y))) for c in ("following", "preceding")
        )
        good = right >= SEED_WORDS
        x, y = x[good], y[good]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[x]), pa.array(at[x]), pa.array(left[good]), pa.array(right[good]), pa.array(ids[y])],
            names=["id", "at", "left", "right", "other"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes with their nearest neighbours from other documents.

    What waits in memory is at most one document's suffixes and a batch.
    """
    held: list[pa.RecordBatch] = []
    waiting = False
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        goes_on = bool(held) and held[-1].column("id")[-1].as_py() == ids[0]
        held.append(batch)
        waiting = True
        other = np.flatnonzero(ids != ids[-1])
        if goes_on and not len(other):
            continue  # no other document yet
        yield from _matches(pa.Table.from_batches(held))
        # The last document's suffixes and the one before meet the next batch.
        if len(other):
            held = [batch.slice(int(other[-1]))]
        elif len(held) > 1:
            held = [held[-2].slice(held[-2].num_rows - 1), batch]
        waiting = False
    if waiting:
        yield from _matches(pa.Table.from_batches(held))


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task whose nearest row of another document may lie in another task, and the row next to them.

    These are the first document's rows up to the next document, and the last
    document's.
    """
    opening, first = True, None
    last: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        if opening:
            first = ids[0] if first is None else first
            other = np.flatnonzero(ids != first)
            opening = not len(other)
            yield batch.slice(0, int(other[0]) + 1 if len(other) else batch.num_rows)
        other = np.flatnonzero(ids != ids[-1])
        if len(other):
            last = [batch.slice(int(other[-1]))]
        elif last and last[-1].column("id")[-1].as_py() != ids[-1]:
            last = [last[-1].slice(last[-1].num_rows - 1), batch]
        else:
            last.append(batch)
    if not opening:
        yield from last


def seed_of() -> Column:
    """The seed at which a suffix starts."""
    return F.substring("following", 1, WORD_BYTES * SEED_WORDS)


def _neighbours(suffixes: DataFrame) -> DataFrame:
    """For each suffix, the words in common with its nearest neighbours in both orders: ``id, at, left, right, other``."""
    found = suffixes.select("id", "at").schema.add("left", "long").add("right", "long").add("other", suffixes.schema["id"].dataType)
    matches = []
    for order in (["following", "preceding", "id", "at"], [seed_of(), "preceding", "following", "id", "at"]):
        array = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
        edges = array.mapInArrow(_edges, suffixes.schema).repartition(1).sortWithinPartitions(*order)
        matches += [array.mapInArrow(_compare, found), edges.mapInArrow(_compare, found)]
    return reduce(DataFrame.union, matches)


def _between(suffixes: DataFrame, neighbours: DataFrame, passage: int) -> DataFrame:
    """Shared passages around the seeds where a partner may be hidden behind nearer neighbours."""
    reach = neighbours.groupBy("id", "at").agg(
        F.max(F.struct("right", "left")).alias("ahead"), F.max(F.struct("left", "right")).alias("behind")
    )
    reach = saved(reach.where(F.col("ahead.right") + F.col("behind.left") >= passage), "passages")
    unsure = reach.where(F.col("behind.right") + F.col("ahead.left") < passage - 1).select("id", "at")
    # Suffixes with the same words around the seed count as one context, and joins carry hashes instead of words.
    seed, context = F.xxhash64(seed_of()).alias("seed"), F.xxhash64("following", "preceding").alias("context")
    places = suffixes.select("id", "at", seed, context)
    seeds = saved(places.join(unsure, ["id", "at"], "left_semi").select("seed").distinct(), "passages")
    places = places.join(seeds, "seed", "left_semi").join(reach, ["id", "at"])
    places = saved(places.select("id", "at", "context", F.col("ahead.right").alias("right"), F.col("behind.left").alias("left")), "passages")
    bounds = places.groupBy("context").agg(
        F.min("id").alias("a"), F.max("id").alias("b"), F.max("right").alias("right"), F.max("left").alias("left")
    )
    words = suffixes.select("following", "preceding", seed, context).join(seeds, "seed", "left_semi")
    words = words.groupBy("context").agg(F.any_value("following").alias("following"), F.any_value("preceding").alias("preceding"))
    # One key for each way to place a passage around the seed, as far as any other document has the same words.
    low, high = F.greatest(F.lit(SEED_WORDS), passage - F.col("left")).cast("int"), F.col("right").cast("int")
    keys = F.transform(
        F.sequence(low, high),
        lambda ahead: F.struct(
            ahead.alias("ahead"),
            F.xxhash64(ahead, F.substring("preceding", F.lit(1), WORD_BYTES * (passage - ahead)), F.substring("following", F.lit(1), WORD_BYTES * ahead)).alias("key"),
        ),
    )
    placed = saved(words.join(bounds, "context").select("context", "a", "b", F.inline(keys)), "passages")
    shared = placed.groupBy("key").agg(F.min("a").alias("a"), F.max("b").alias("b")).where("a < b")
    found = placed.select("context", "ahead", "key").join(shared, "key").groupBy("context").agg(
        F.min("ahead").alias("low"), F.max("ahead").alias("high"), F.collect_set(F.struct("a", "b")).alias("ends")
    )
    other = F.array_min(F.transform("ends", lambda end: F.when(end["a"] == F.col("id"), end["b"]).otherwise(end["a"])))
    return places.join(found, "context").select(
        "id", (F.col("at") + F.col("low") - passage).alias("start"), (F.col("at") + F.col("high")).alias("end"), other.alias("other")
    )


def shared_passages(df: DataFrame, id_: str = "doc_id", text: str = "text", passage: int = 50) -> DataFrame:
    """Stretches of documents that also occur in another document, ``passage`` words or more.

    One row for each stretch: the id, ``start_word``, ``end_word`` (exclusive),
    ``n_words`` and ``other_id``, the smallest id found beside it.  Overlapping
    matches form one stretch.  What a document repeats only within itself is
    not listed.  Words are runs of non-space characters and compare by 32-bit
    hashes of fifty in a row.  Rows with a null id or text take no part.
    Repeated rows count as one document.
    """
    if passage < 2 * SEED_WORDS:
        raise ValueError(f"passage must be at least {2 * SEED_WORDS} words")
    seeds = saved(_seeds(df, id_, text, passage), "passages")
    common = saved(seeds.groupBy("seed").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("seed"), "passages")
    wanted = saved(seeds.join(common, "seed").groupBy("id").agg(F.collect_set("seed").alias("seeds")), "passages")
    texts = df.select(F.col(id_).alias("id"), F.col(text).alias("text"))
    suffixes = saved(_suffixes(texts.join(wanted, "id").select("id", "text", "seeds"), passage), "passages")
    neighbours = saved(_neighbours(suffixes), "passages")
    near = neighbours.where(F.col("left") + F.col("right") >= passage).select(
        "id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"), "other"
    )
    return merge_stretches(near.union(_between(suffixes, neighbours, passage))).withColumnRenamed("id", id_)


def merge_stretches(found: DataFrame) -> DataFrame:
    """Join overlapping or touching stretches ``[start, end)`` of each id."""
    before = Window.partitionBy("id").orderBy("start", "end")
    opened = found.withColumn("reached", F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "group", F.sum(F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)).over(before)
    )
    return (
        opened.groupBy("id", "group")
        .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other").alias("other_id"))
        .select("id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_id")
    )
