"""Merkle manifest of a dataset: one root for all rows, and a witness for each row.

Rows are leaves, ordered within their group.  A task appends the leaves of an
aligned block one by one: finished subtrees wait until their run of siblings is
complete, and each completion extends the witnesses of all leaves below.  The
block roots are appended in the same way as the leaves of the next stage, until
one root of each group remains; the roots of the groups form the last tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .queues import queue_starts
from .store import saved

ARITY = 3


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row's values, each as its byte count, a colon and itself, or as ``-`` if null."""

    def item(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(item, columns)).cast("binary"), 256))


def joined_digest(digests: list[bytes]) -> bytes:
    """Digest of a node: that of its children's digests in hexadecimal."""
    return hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()


class Subtrees:
    """The tree of one block, built leaf by leaf.

    A witness has one step for each level: the place in the run of siblings,
    the length of the run, and the digests of the others from left to right.
    """

    def __init__(self, levels: int) -> None:
        self.levels = levels
        self.waiting: list[list[tuple[bytes, int, int]]] = [[] for _ in range(levels + 1)]
        self.witnesses: list[bytearray] = []

    def append(self, digest: bytes) -> None:
        leaf = len(self.witnesses)
        self.witnesses.append(bytearray())
        self._add(0, (digest, leaf, leaf + 1))

    def _add(self, level: int, subtree: tuple[bytes, int, int]) -> None:
        self.waiting[level].append(subtree)
        if len(self.waiting[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.waiting[level] = self.waiting[level], []
        digests = [digest for digest, _, _ in run]
        for place, (_, first, end) in enumerate(run):
            step = bytes([place, len(run)]) + b"".join(digests[:place] + digests[place + 1 :])
            for leaf in range(first, end):
                self.witnesses[leaf] += step
        self._add(level + 1, (joined_digest(digests), run[0][1], run[-1][2]))

    def root(self, alone: bool) -> bytes:
        """Complete what is still waiting: up to a single node if the block is ``alone``, else up to the level of all blocks."""
        levels = self.levels
        if alone:
            levels = next(k for k in range(levels + 1) if len(self.witnesses) <= ARITY**k)
        for level in range(levels):
            if self.waiting[level]:
                self._complete(level)
        return self.waiting[levels][0][0]


def fold(digest: bytes, witness: bytes) -> bytes:
    """The root that follows from a leaf and its witness."""
    at = 0
    while at < len(witness):
        place, size = witness[at], witness[at + 1]
        end = at + 2 + 32 * (size - 1)
        others = [witness[k : k + 32] for k in range(at + 2, end, 32)]
        digest, at = joined_digest(others[:place] + [digest] + others[place:]), end
    return digest


def siblings(witness: bytes) -> str:
    """All sibling digests of a witness in hexadecimal, from the leaf up."""
    out, at = [], 0
    while at < len(witness):
        end = at + 2 + 32 * (witness[at + 1] - 1)
        out.append(witness[at + 2 : end].hex())
        at = end
    return "".join(out)


def _blocks(batches: Iterator[pa.RecordBatch], first: Callable[[pa.Table], np.ndarray]) -> Iterator[pa.Table]:
    """Cut a sorted stream into blocks, each beginning at a row that ``first`` marks."""
    held = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            cuts = np.flatnonzero(first(table)).tolist()
            for a, b in zip(cuts, cuts[1:]):
                yield table.slice(a, b - a)
            held = table.slice(cuts[-1])
    if held is not None:
        yield held


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    within = F.pmod(F.col("place"), F.lit(ARITY**levels))
    return nodes.withColumn("block", ((F.col("place") - within) / ARITY**levels).cast("long"))


def _block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """``group, place, digest`` of the root of every block of nodes."""
    rows = _in_blocks(nodes.select("group", "place", "digest"), levels).repartition("group", "block")
    schema = rows.select("group", "place", "digest").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, lambda t: t.column("place").to_numpy() % ARITY**levels == 0):
            tree, number = Subtrees(levels), block.column("block")[0].as_py()
            for digest in block.column("digest").to_pylist():
                tree.append(digest)
            group = block.column("group").slice(0, 1).combine_chunks()
            columns = [group, pa.array([number]), pa.array([tree.root(number == 0)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.sortWithinPartitions("group", "block", "place").mapInArrow(run, schema)


def _stages(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of every stage, leaves first, and the ``group, place, digest`` of each group's root."""
    stages = [nodes]
    while True:
        roots = saved(_block_roots(stages[-1], levels), "manifest")
        if not (roots.agg(F.max("place")).first()[0] or 0):
            return stages, roots
        stages.append(roots)


def _witnesses(stages: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """``group, row, digest, top, witness`` of every leaf, from ``group, top, witness`` of the groups' roots."""
    above = above.select("group", F.lit(0).cast("long").alias("block"), "top", "witness")
    for nodes in reversed(stages):
        nodes = nodes if "row" in nodes.columns else nodes.withColumn("row", F.lit(None).cast("struct<none:int>"))
        rows = _in_blocks(nodes, levels).unionByName(above, allowMissingColumns=True).repartition("group", "block")
        rows = rows.select("group", "block", "place", "digest", "row", "top", "witness")
        schema = rows.drop("block").schema

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Every block follows the row that holds its own witness.
            for block in _blocks(batches, lambda t: t.column("place").is_null().to_numpy()):
                tree, leaves = Subtrees(levels), block.slice(1).combine_chunks()
                for digest in leaves.column("digest").to_pylist():
                    tree.append(digest)
                tree.root(block.column("block")[0].as_py() == 0)
                top, higher = block.column("top")[0].as_py(), block.column("witness")[0].as_py()
                witness = [bytes(w) + higher for w in tree.witnesses]
                leaves = leaves.set_column(5, "top", pa.array([top] * len(witness), pa.binary()))
                leaves = leaves.set_column(6, "witness", pa.array(witness, pa.binary()))
                yield from leaves.drop_columns("block").to_batches()

        done = rows.sortWithinPartitions("group", "block", F.asc_nulls_first("place")).mapInArrow(run, schema)
        above = done.select("group", F.col("place").alias("block"), "top", "witness")
    return done.drop("place")


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Save ``group, place, digest, row`` with each node's place in its group."""
    spread = nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    ones = spread.select("group", "digest", "row", F.lit(1).cast("long").alias("one"))
    return queue_starts(ones, "group", "one", "manifest").withColumnRenamed("queue_start", "place").drop("one")


def build_manifest(df: DataFrame, group: str, order: str, columns: list[str], keep: list[str], levels: int = 7) -> DataFrame:
    """The columns of ``keep`` with ``leaf``, ``subroot`` (of the row's group), ``root`` and ``witness``, all binary.

    A leaf is the digest of ``columns``.  Leaves ascend by ``order`` within a
    group, nulls first, ties by digest; while several nodes remain, every three
    neighbours become one, the last run having fewer.  The groups' roots, by the
    group's name and null first, form one more tree in the same way.

    Repeated rows are leaves of their own.  An empty table gives an empty result.
    A task builds trees of ``3 ** levels`` leaves; the result is the same for every number.
    The columns of ``keep`` must not have the names of the new ones.
    """
    leaves = df.select(
        F.col(f"`{group}`").alias("group"),
        F.col(f"`{order}`").alias("key"),
        record_digest([F.col(f"`{c}`") for c in columns]).alias("digest"),
        F.monotonically_increasing_id().alias("number"),  # spreads equal rows over tasks
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
    )
    stages, subroots = _stages(_placed(saved(leaves, "manifest"), ["key", "digest", "number"]), levels)
    whole = subroots.select(F.lit(0).alias("group"), "digest", F.col("group").alias("name"), F.struct("group").alias("row"))
    top_stages, top = _stages(_placed(whole, ["name"]), levels)
    root = top.select("group", F.col("digest").alias("top"), F.lit(b"").alias("witness"))
    of_groups = _witnesses(top_stages, root, levels).select("row.group", F.col("digest").alias("top"), "witness")
    found = _witnesses(stages, saved(of_groups, "manifest"), levels)
    last = top.first()
    value = F.lit(bytes(last.digest) if last else None).cast("binary")
    return found.select("row.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), value.alias("root"), "witness")


def check_rows(manifest: DataFrame, claimed: str, keep: list[str]) -> DataFrame:
    """Fold the digests in column ``claimed`` with the witnesses of a manifest.

    Returns ``keep``, the digests ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (of all siblings) and ``folded_root`` in lower-case
    hexadecimal, and ``verified``: whether the folded root is the manifest's.
    """
    rows = manifest.select(*keep, "leaf", "subroot", "root", F.col(claimed).alias("claimed"), "witness")
    texts = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    schema = rows.select(*keep).schema
    for name in texts:
        schema = schema.add(name, "string")
    schema = schema.add("verified", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            witness = batch.column("witness").to_pylist()
            folded = [fold(d, w) for d, w in zip(batch.column("claimed").to_pylist(), witness)]
            known = {name: batch.column(name).to_pylist() for name in texts[:3]}
            columns = [batch.column(name) for name in keep]
            columns += [pa.array([d.hex() for d in digests], pa.string()) for digests in known.values()]
            columns.append(pa.array([hashlib.sha256(siblings(w).encode()).hexdigest() for w in witness], pa.string()))
            columns.append(pa.array([d.hex() for d in folded], pa.string()))
            columns.append(pa.array([a == b for a, b in zip(folded, known["root"])], pa.bool_()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
