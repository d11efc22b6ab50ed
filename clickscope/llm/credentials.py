"""Secrets in texts: strict patterns, and formats inferred from labelled credentials.

The credentials of each label form a prefix tree.  States whose continuations do
not differ significantly are merged, which leaves a small probabilistic
automaton of the format.  Every long run of key signs in a text is then scored
by how much likelier a format makes it than the ordinary use of signs in the
corpus does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .credential_examples import labelled_credentials
from .text_arrays import TextBlock, map_texts, pieces

KINDS = ("assign", "access", "hex")
_NAMES = r"(?:password|passwd|secret|token|api_?key)"
PATTERNS = {
    "assign": re.compile(rf"""{_NAMES}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
# Texts without these hold no match.
HINTS = {"assign": f"(?i){_NAMES}", "access": "AKIA", "hex": "[0-9a-f]{16}"}

SIGNS = b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_.=-"
EDGE = len(SIGNS)  # what stands before a run, and any other byte
_CODE = np.full(256, EDGE, np.int64)
_CODE[list(SIGNS)] = np.arange(EDGE)
SHORTEST = 12


def certain_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of what the strict patterns find, by start, then kind."""
    found = []
    for order, kind in enumerate(KINDS):
        for match in PATTERNS[kind].finditer(text):
            if (kind != "assign" or len(match[1]) >= 12) and (kind != "access" or len(match[0]) >= 18):
                found.append((match.start(), order, match.end()))
    return [(start, end, KINDS[order]) for start, order, end in sorted(found)]


class Automaton:
    """A probabilistic automaton, inferred from strings of sign codes."""

    def __init__(self, strings: list[list[int]], doubt: float = 0.05):
        self.following: list[dict[int, int]] = [{}]
        self.count: list[dict[int, int]] = [{}]  # by sign; EDGE counts the strings that end
        self.total = [0]
        self._bound = np.sqrt(0.5 * np.log(2 / doubt))
        for codes in strings:
            state = 0
            for code in [*codes, EDGE]:
                self.count[state][code] = self.count[state].get(code, 0) + 1
                self.total[state] += 1
                if code != EDGE:
                    if code not in self.following[state]:
                        self.following[state][code] = len(self.total)
                        self.following.append({})
                        self.count.append({})
                        self.total.append(0)
                    state = self.following[state][code]
        self.states = self._merge()

    def _alike(self, one: int, two: int) -> bool:
        """Whether no continuation of two states differs more than chance allows."""
        pairs = [(one, two)]
        while pairs:
            a, b = pairs.pop()
            if min(self.total[a], self.total[b]) < 2:
                continue  # a single string is no evidence
            allowed = self._bound * (self.total[a] ** -0.5 + self.total[b] ** -0.5)
            for code in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(code, 0) / self.total[a] - self.count[b].get(code, 0) / self.total[b]) > allowed:
                    return False
            pairs += [(self.following[a][c], self.following[b][c]) for c in self.following[a].keys() & self.following[b].keys()]
        return True

    def _merge(self) -> list[int]:
        """Merge states, most frequent first; returns those that stay."""
        settled = [0]
        open_ = {state: (0, code) for code, state in self.following[0].items()}
        while open_:
            state = max(open_, key=lambda s: (self.total[s], -s))
            parent, code = open_.pop(state)
            like = next((s for s in reversed(settled) if self._alike(s, state)), None)
            if like is None:
                settled.append(state)
                open_ |= {child: (state, c) for c, child in self.following[state].items()}
                continue
            self.following[parent][code] = like
            pairs = [(like, state)]
            while pairs:  # the merged state is the root of a tree, so this ends
                a, b = pairs.pop()
                self.total[a] += self.total[b]
                for c, n in self.count[b].items():
                    self.count[a][c] = self.count[a].get(c, 0) + n
                for c, child in self.following[b].items():
                    if c in self.following[a]:
                        pairs.append((self.following[a][c], child))
                    else:
                        self.following[a][c] = child
                        if a in settled:
                            open_[child] = (a, c)
        return settled

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Next state and log-probability for each state and sign; an unknown sign is very unlikely and changes nothing."""
        place = {state: k for k, state in enumerate(self.states)}
        following = np.repeat(np.arange(len(place))[:, None], EDGE + 1, axis=1)
        count = np.full((len(place), EDGE + 1), 0.5 / (EDGE + 1))
        for state, k in place.items():
            for code, n in self.count[state].items():
                count[k, code] += n
            for code, after in self.following[state].items():
                following[k, code] = place[after]
        return following, np.log(count / count.sum(axis=1, keepdims=True))


class Formats:
    """The automata of all labels side by side."""

    def __init__(self, credentials: dict[str, list[str]]):
        self.labels = sorted(credentials)
        self.longest = 2 * max((len(c) for label in self.labels for c in credentials[label]), default=0)
        following, chance, self.first, n = [], [], [], 0
        for label in self.labels:
            strings = [_CODE[np.frombuffer(c.encode(), np.uint8)].tolist() for c in credentials[label]]
            after, logs = Automaton(strings).tables()
            self.first.append(n)
            following.append(after + n)
            chance.append(logs)
            n += len(after)
        self.following, self.chance = (np.concatenate(x) if x else np.zeros((0, EDGE + 1)) for x in (following, chance))

    def likelihood(self, codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log-probability of each run (columns) as a whole credential of each label (rows)."""
        order = np.argsort(start - end, kind="stable")
        begin, size = start[order], (end - start)[order]
        state = np.repeat(np.array(self.first, np.int64)[:, None], len(order), axis=1)
        total = np.zeros(state.shape)
        for step in range(int(size.max(initial=0))):
            n = int(np.searchsorted(-size, -step, side="left"))
            sign = codes[begin[:n] + step]
            total[:, :n] += self.chance[state[:, :n], sign]
            state[:, :n] = self.following[state[:, :n], sign]
        out = np.empty_like(total)
        out[:, order] = total + self.chance[state, EDGE]
        return out


def _runs(block: TextBlock, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of key signs in a text."""
    inside = np.concatenate([[False], codes < EDGE, [False]])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    inner = block.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(codes))]
    first[inner] = inside[1:-1][inner]
    last[inner - 1] = inside[1:-1][inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def ordinary_use(df: DataFrame, text: str) -> np.ndarray:
    """Log-probability of each sign after each other one, over all texts of a table.

    Half of it is what the runs show that are too short for a credential, so it
    stays the same however many credentials there are.  Half is a general habit:
    mostly the next sign is of the same class (digits, small or capital letters).
    """
    size = EDGE + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for piece in (piece for batch in batches for piece in pieces(batch, "text")):
            block = TextBlock(piece.column("text"))
            codes = _CODE[block.data]
            start, end = _runs(block, codes)
            short = end - start < SHORTEST
            change = np.bincount(start[short], minlength=len(codes) + 1) - np.bincount(end[short], minlength=len(codes) + 1)
            after = np.flatnonzero(np.cumsum(change[:-1]))
            opens = np.zeros(len(codes), bool)
            opens[start] = True
            before = np.where(opens[after], EDGE, codes[after - 1])
            total += np.bincount(before * size + codes[after], minlength=size * size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pair", "n"])

    counted = df.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    seen = np.zeros(size * size)
    for row in counted.collect():
        seen[row.pair] = row.n
    kind = np.array([0] * 10 + [1] * 26 + [2] * 26 + [3] * 6 + [4])
    same = kind[:, None] == kind[None, :EDGE]
    habit = np.where(same, 0.85 / np.maximum(same.sum(axis=1, keepdims=True), 1), 0.15 / (~same).sum(axis=1, keepdims=True))
    habit[EDGE] = 1 / EDGE
    seen = seen.reshape(size, size)[:, :EDGE] + habit  # signs that never occur follow the habit alone
    return np.log(0.5 * seen / seen.sum(axis=1, keepdims=True) + 0.5 * habit)


def own_habits(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Log-probability of each run if every sign is foretold by what followed the sign before it earlier in the run."""
    size = end - start
    run = np.repeat(np.arange(len(start)), size)
    place = np.arange(len(run)) + np.repeat(start - np.cumsum(size) + size, size)
    before = np.where(place == start[run], EDGE, codes[place - 1])
    pair, times = np.unique((run * (EDGE + 1) + before) * EDGE + codes[place], return_counts=True)
    sign, uses = np.unique(run * (EDGE + 1) + before, return_counts=True)
    again = np.concatenate([[0.0], np.cumsum(np.log(np.arange(size.max(initial=0)) + 1 / EDGE))])
    total = np.concatenate([[0.0], np.cumsum(np.log(np.arange(size.max(initial=0)) + 1.0))])
    return (np.bincount(pair // EDGE // (EDGE + 1), again[times], len(start))
            - np.bincount(sign // (EDGE + 1), total[uses], len(start)))


def likely_credentials(texts: pa.Array, formats: Formats, usual: np.ndarray, odds: float) -> list[tuple[int, int, int, str]]:
    """``text, start, end, label`` of the runs that a format makes at least ``odds`` times likelier; places are code points."""
    block = TextBlock(texts)
    codes = _CODE[block.data]
    start, end = _runs(block, codes)
    fits = end - start >= SHORTEST
    start, end = start[fits], end[fits]
    if not len(start) or not formats.labels:
        return []
    before = np.concatenate([[0.0, 0.0], np.cumsum(usual[codes[:-1], np.minimum(codes[1:], EDGE - 1)])])
    plain = usual[EDGE, codes[start]] + before[end] - before[start + 1]
    long = np.flatnonzero(end - start > formats.longest)
    plain[long] = np.maximum(plain[long], own_habits(codes, start[long], end[long]))
    # Runs that no format could make likely enough, whatever its state, need no closer look.
    top = formats.chance.max(axis=0)
    most = np.concatenate([[0.0], np.cumsum(top[codes])])
    open_ = most[end] - most[start] + top[EDGE] - plain >= np.log(odds) - 1e-3
    start, end, plain = start[open_], end[open_], plain[open_]
    if not len(start):
        return []
    score = formats.likelihood(codes, start, end) - plain
    best = score.argmax(axis=0)
    hit = np.flatnonzero(score.max(axis=0) >= np.log(odds))
    if not len(hit):
        return []
    doc = np.searchsorted(block.offsets, start[hit], side="right") - 1
    points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    base = points[block.offsets[doc]]
    places = zip(doc.tolist(), (points[start[hit]] - base).tolist(), (points[end[hit]] - base).tolist(), best[hit].tolist())
    return [(d, a, b, formats.labels[k]) for d, a, b, k in places]


def _uncovered(spans: list[tuple[int, int, str]], certain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The spans that no certain one covers whole; both are in order of their start."""
    out, k, reach = [], 0, 0
    for start, end, label in spans:
        while k < len(certain) and certain[k][0] <= start:
            reach = max(reach, certain[k][1])
            k += 1
        if reach < end:
            out.append((start, end, label))
    return out


SPAN = "array<struct<kind:string,start:int,end:int>>"


def find_credentials(
    df: DataFrame,
    text: str = "text",
    credentials: dict[str, list[str]] | None = None,
    odds: float = 1e9,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``certain`` and ``spans``, both arrays of ``kind, start, end``, to every row.

    ``certain`` has what the strict patterns find; ``spans`` also has the runs
    that an inferred format makes at least ``odds`` times likelier than ordinary
    use.  Both are in order of start; places are code points, the end is exclusive.
    ``credentials`` are labelled examples, by default made-up ones in the formats
    of common services.  A run of more than twice the length of the longest
    example must also be that much likelier than its own habits make it, which
    leaves out long repetitions.

    Null and empty texts have no spans.  Repeated rows give repeated results, an
    empty table an empty one.  Other columns stay; one named like a new one is
    replaced.
    """
    formats = Formats(labelled_credentials() if credentials is None else credentials)
    shared = df.sparkSession.sparkContext.broadcast((formats, ordinary_use(df, text)))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def make():
        formats, usual = shared.value

        def function(texts: pa.Array) -> dict[str, pa.Array]:
            certain: dict[int, list] = {}
            hints = [pc.fill_null(pc.match_substring_regex(texts, hint), False).to_numpy(zero_copy_only=False) for hint in HINTS.values()]
            for k in np.flatnonzero(np.logical_or.reduce(hints)).tolist():
                certain[k] = certain_spans(texts[k].as_py())
            added: dict[int, list] = {}
            for k, start, end, label in likely_credentials(texts, formats, usual, odds):
                added.setdefault(k, []).append((start, end, label))
            both = {k: sorted(certain.get(k, []) + _uncovered(found, certain.get(k, [])), key=lambda s: s[0]) for k, found in added.items()}

            def column(spans: dict[int, list]) -> pa.Array:
                return pa.array([[{"kind": s[2], "start": s[0], "end": s[1]} for s in spans.get(k, ())] for k in range(len(texts))], kind)

            return {"certain": column(certain), "spans": column(certain | both)}

        return function

    return map_texts(df, text, f"certain {SPAN}, spans {SPAN}", make, keep)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
