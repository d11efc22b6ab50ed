"""Whole texts as flat NumPy arrays, so that words and passages are hashed without a Python object each.

``map_texts`` streams a DataFrame through Arrow in pieces of bounded size and
keeps every other column untouched.  ``TextBlock`` holds the UTF-8 bytes of one
such piece; ``Rolling`` gives a 64-bit hash of any stretch of a sequence in
constant time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PIECE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Rolling:
    """Polynomial hashes of all stretches of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.full(n + 1, _BASE, np.uint64)
        inverses = np.full(n + 1, _INVERSE, np.uint64)
        powers[0] = inverses[0] = 1
        self._inverses = np.cumprod(inverses, dtype=np.uint64)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * np.cumprod(powers, dtype=np.uint64)[:n], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each stretch [start, end); equal stretches hash alike wherever they lie."""
        return mix((self._sums[end] - self._sums[start]) * self._inverses[start])


class TextBlock:
    """Bytes, documents and words of some texts; null texts count as empty."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.n = len(texts)
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every run of non-space bytes, and the index of its text."""
        solid = ~_SPACE[self.data]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        last = solid.copy()
        last[:-1] &= ~solid[1:]
        inner = self.offsets[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        first[inner] = solid[inner]
        last[inner - 1] = solid[inner - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        return start, end, np.searchsorted(self.offsets, start, side="right") - 1

    def rolling(self) -> Rolling:
        return Rolling(_BYTE_VALUES[self.data])


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``limit`` bytes of text, a longer text alone."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def map_texts(
    df: DataFrame,
    text: str,
    fields: str,
    make: Callable[[], Callable[[pa.Array], dict[str, object]]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from whole texts.

    ``make`` runs once in each task and returns the function that maps an Arrow
    array of texts to one array per column of ``fields`` (a DDL string).  The
    columns of ``keep`` (default: all) pass through unchanged; one that has the
    name of a new column is replaced by it.
    """
    added = StructType.fromDDL(fields)
    names = [f.name for f in added]
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    hidden = "_text_to_map"
    source = df.select(*[df[f"`{c}`"] for c in kept], df[f"`{text}`"].alias(hidden))
    schema = StructType([source.schema[c] for c in kept] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for piece in pieces(batch, hidden):
                values = function(piece.column(hidden))
                columns = [piece.column(c) for c in kept]
                columns += [v if isinstance(v, pa.Array) else pa.array(v) for v in (values[n] for n in names)]
                yield pa.RecordBatch.from_arrays(columns, names=kept + names)

    return source.mapInArrow(run, schema)
