"""Pack tokenised documents into training sequences that all have the same mixture of sources.

Sources are queues of tokens, served in turn by deficit round-robin: a window
of ``length`` tokens credits each queue with its share of the window, takes the
whole tokens of that credit and carries the remainder on.  The sum that a queue
has given after any number of windows has a closed form, so each task finds the
cuts of its own documents, and remainders carry over tasks as well as windows.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from .queues import RunningTotals, with_task_offsets
from .store import saved
from .text_arrays import pieces

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0


def vocabulary_of(rank_file: str) -> str:
    """The JSON file of the same name beside a rank file: the same vocabulary, with the tokens added to its byte merges."""
    with open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as file:
        return file.read()


def load_encoding(content: bytes, added: dict[str, int]) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content (a base64 token and its id on each line) and of added tokens."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    if max([*ranks.values(), *added.values()], default=0) >= 1 << 16:
        raise ValueError("ids must fit in 16 bits")
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def encoder(ranks: bytes, vocabulary: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids.

    The fast tokenizer refuses texts with about a million blanks in a row; these
    go through the slower one.
    """
    fast = load_encoding(ranks, {token["content"]: token["id"] for token in json.loads(vocabulary)["added_tokens"]})
    slow: list[Tokenizer] = []

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            if not slow:
                slow.append(Tokenizer.from_str(vocabulary))
            return slow[0].encode(text, add_special_tokens=False).ids

    return encode


def tokenize(df: DataFrame, id_: str, text: str, queue: str, rank_file: str) -> DataFrame:
    """Save ``id_, queue, ids`` (16-bit little-endian, ended by id 0), their number and the place in the queue."""
    rows = df.select(F.col(id_).alias("id"), F.col(queue).alias("queue"), F.coalesce(text, F.lit("")).alias("text"))
    schema = StructType([rows.schema["id"], rows.schema["queue"]])
    schema = schema.add("ids", "binary").add("doc_tokens", "long").add("_task", "long").add("queue_start", "long")
    with open(rank_file, "rb") as file:  # a few megabytes, whatever the size of the table
        files = df.sparkSession.sparkContext.broadcast((file.read(), vocabulary_of(rank_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(*files.value)
        totals, task = RunningTotals(), TaskContext.get().partitionId()
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids = [np.array([*encode(t), END], np.uint16) for t in piece.column("text").to_pylist()]
                size = np.fromiter(map(len, ids), np.int64, len(ids))
                starts = totals.starts(piece.column("queue"), size)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("id"),
                        piece.column("queue"),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                        pa.array(size),
                        pa.array(np.full(len(ids), task, np.int64)),
                        pa.array(starts),
                    ],
                    names=schema.names,
                )

    return with_task_offsets(saved(rows.mapInArrow(run, schema), "tokens"), "queue", "doc_tokens", "tokens")


def _split(tokens: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Divide each number of tokens among the queues by weight; no queue's part ever shrinks as the number grows."""
    out, rest, weight = np.zeros((len(weights), len(tokens)), np.int64), tokens, int(weights.sum())
    for k in np.flatnonzero(weights):
        out[k] = rest * weights[k] // weight
        rest, weight = rest - out[k], weight - int(weights[k])
    return out


class RoundRobin:
    """How many tokens each queue has given after any number of tokens.

    When a queue is empty the others share its part, so there are at most as
    many phases as queues.
    """

    def __init__(self, totals: np.ndarray, weights: np.ndarray):
        self.total, given, time = int(totals.sum()), np.zeros(len(totals), np.int64), 0
        scaled = np.where(weights > 0, np.maximum(1, np.rint(weights / max(weights.max(), 1e-300) * 50_000)), 0).astype(np.int64)
        self.times: list[int] = []
        self.phases: list[tuple[np.ndarray, np.ndarray]] = []
        while time < self.total:
            left = totals - given
            active = np.where(left > 0, scaled, 0)
            active = active if active.any() else (left > 0).astype(np.int64)
            self.times.append(time)
            self.phases.append((given, active))
            low, high = 1, self.total - time
            while low < high:  # the longest stretch that asks no queue for more than it has
                middle = (low + high + 1) // 2
                fits = (_split(np.array([middle]), active)[:, 0] <= left).all()
                low, high = (middle, high) if fits else (low, middle - 1)
            given, time = given + _split(np.array([low]), active)[:, 0], time + low

    def given(self, tokens: np.ndarray) -> np.ndarray:
        """Tokens given by each queue (rows) after each number of tokens (columns)."""
        tokens = np.minimum(tokens, self.total)
        phase = np.searchsorted(self.times, tokens, side="right") - 1
        out = np.zeros((len(self.phases[0][0]), len(tokens)), np.int64)
        for p in np.unique(phase):
            at = phase == p
            before, weights = self.phases[p]
            out[:, at] = before[:, None] + _split(tokens[at] - self.times[p], weights)
        return out

    def windows(self, queue: int, start: int, end: int, length: int) -> tuple[int, np.ndarray]:
        """The first window that holds token ``start`` of a queue, and what all queues have given before each window up to ``end``."""
        low, high = 0, self.total // length
        while low < high:
            middle = (low + high + 1) // 2
            ahead = self.given(np.array([middle * length]))[queue, 0] > start
            low, high = (low, middle - 1) if ahead else (middle, high)
        count = 64
        while True:
            given = self.given(np.arange(low, low + count + 1) * length)
            if given[queue, -1] >= end:
                return low, given
            count *= 4


def pack_documents(
    df: DataFrame,
    rank_file: str,
    id_: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: dict[str, float] | None = None,
    balance: float = 1.0,
    length: int = 1024,
) -> DataFrame:
    """One row for each piece of a document, with its sequence and offset there.

    Every sequence but the last is full.  Columns: the id, ``start``, ``length``
    and ``doc_tokens`` (in the document), ``ids_crc32``, ``sequence_id`` and
    ``offset``.  ``weights`` are the target token shares of the sources, by
    default their shares of all tokens; a source without a weight comes last.
    Null texts count as empty and give their end token.  An added token of the
    vocabulary that a text spells out gets its own id.  Null sources form one
    queue.  The number of sources must fit in the driver.
    """
    tokens = tokenize(df, id_, text, source, rank_file)
    totals = {r[0]: r[1] for r in tokens.groupBy("queue").agg(F.sum("doc_tokens")).collect()}
    order = sorted(totals, key=lambda name: (name is None, name))
    sizes = np.array([totals[name] for name in order], np.int64)
    shares = sizes.astype(float) ** balance if weights is None else np.array([float(weights.get(name, 0)) for name in order])
    robin = RoundRobin(sizes, shares) if order else None
    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = StructType().add(id_, tokens.schema["id"].dataType)
    for name in columns:
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: k for k, name in enumerate(order)}
        for batch in batches:
            queue = np.array([place[name] for name in batch.column("queue").to_pylist()], np.int64)
            begins, size = batch.column("queue_start").to_numpy(), batch.column("doc_tokens").to_numpy()
            ids, stretches = batch.column("ids"), []
            for k in np.unique(queue):
                rows = np.flatnonzero(queue == k)
                rows = rows[np.argsort(begins[rows])]
                # A batch may hold far stretches of a queue; the windows between them are never listed.
                gaps = np.flatnonzero(begins[rows][1:] != (begins[rows] + size[rows])[:-1]) + 1
                stretches += [(k, stretch) for stretch in np.split(rows, gaps)]
            for k, rows in stretches:
                first, end = begins[rows], begins[rows] + size[rows]
                window, given = robin.windows(k, int(first[0]), int(end[-1]), length)
                cuts = given[k]
                at = np.unique(np.concatenate([first, cuts[(cuts > first[0]) & (cuts < end[-1])]]))
                doc = np.searchsorted(first, at, side="right") - 1
                step = np.searchsorted(cuts, at, side="right") - 1
                until = np.minimum(end[doc], cuts[step + 1])
                before = (given[:k, step + 1] - given[:k, step]).sum(axis=0)
                start = at - first[doc]
                checks = np.empty(len(at), np.int64)
                held, data = -1, memoryview(b"")
                for i, (d, a, b) in enumerate(zip(doc.tolist(), start.tolist(), (until - first[doc]).tolist())):
                    if d != held:
                        held, data = d, memoryview(np.frombuffer(ids[int(rows[d])].as_buffer(), "<u2").astype("<u4")).cast("B")
                    checks[i] = zlib.crc32(data[4 * a : 4 * b])
                values = [start, until - at, checks, size[rows][doc], window + step, before + at - cuts[step]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows[doc])), *map(pa.array, values)], names=[id_, *columns]
                )

    return tokens.mapInArrow(run, schema)
