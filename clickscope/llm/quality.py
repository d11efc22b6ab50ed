"""Text quality by logistic regression on hashed word n-grams.

The weights are learned by follow-the-regularised-leader: each coordinate has
its own learning rate, and those with little evidence stay exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import Rolling, TextBlock, map_texts, pieces

BITS = 18


def _kinds() -> np.ndarray:
    """0 for spaces, 1 for letters, 2 for digits, 3 for all other signs."""
    kind = np.full(256, 3, np.uint8)
    kind[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
    kind[0x30:0x3A] = 2
    kind[0x41:0x5B] = kind[0x61:0x7B] = kind[0x80:] = 1
    return kind


_KIND = _kinds()


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, bucket and weight of each word and word pair.

    Words are runs of letters, digits or other signs.  A pair of equal words
    falls into one bucket whatever the word.  The weights of a text's n-grams
    add up to 10.
    """
    block = TextBlock(texts)
    kind = _KIND[block.data]
    change = np.ones(len(kind), bool)
    change[1:] = kind[1:] != kind[:-1]
    inner = block.offsets[1:-1]
    change[inner[inner < len(kind)]] = True
    start = np.flatnonzero(change)
    end = np.append(start[1:], len(kind))
    solid = kind[start] > 0
    start, end = start[solid], end[solid]
    doc = np.searchsorted(block.offsets, start, side="right") - 1
    word = block.rolling().hash(start, end)
    pair = np.flatnonzero(doc[1:] == doc[:-1])
    pairs = Rolling(word).hash(pair, pair + 2)
    pairs[word[pair] == word[pair + 1]] = 1
    docs = np.concatenate([doc, doc[pair]])
    bucket = (np.concatenate([word, pairs]) & np.uint64((1 << BITS) - 1)).astype(np.int64)
    return docs, bucket, 10.0 / np.bincount(docs, minlength=block.n)[docs]


def fit_ftrl(
    features: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    passes: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.1,
) -> np.ndarray:
    """Logistic regression weights from sparse rows ``(buckets, values)``; the last weight is the intercept."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weight(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for (at, value), label in zip(features, labels):
            w = weight(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            grown = n[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weight(np.arange(len(z)))


def train_quality(
    documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_texts: int = 12_000
) -> np.ndarray:
    """Weights learned from at most ``max_texts`` labelled documents, the first by a hash of ``key``.

    The bound keeps the fit small whatever the size of the tables; it runs in
    one task and only the weights reach the driver.  Rows with a null key or
    label take no part.  Without rows all weights are zero and every score is
    one half.
    """
    sample = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("id"), F.col(label).cast("double").alias("label"), F.xxhash64(key).alias("place"))
        .orderBy("place", "id", "label")
        .limit(max_texts)
    )
    texts = documents.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(sample), "id").select("place", "text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, known = [], []
        for piece in (piece for batch in batches for piece in pieces(batch, "text")):
            doc, bucket, value = hashed_ngrams(piece.column("text"))
            found, back = np.unique(doc << BITS | bucket, return_inverse=True)
            value = np.bincount(back, value, minlength=len(found)).astype(np.float32)
            cuts = np.searchsorted(found >> BITS, np.arange(piece.num_rows + 1))
            found = (found & ((1 << BITS) - 1)).astype(np.int32)
            for a, b in zip(cuts, cuts[1:]):
                features.append((np.append(found[a:b], np.int32(1 << BITS)), np.append(value[a:b], np.float32(1))))
            known.append(piece.column("label").to_numpy())
        weights = fit_ftrl(features, np.concatenate(known)) if known else np.zeros((1 << BITS) + 1)
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()])], names=["weights"])

    together = rows.repartition(1).sortWithinPartitions("place", "text", "label")
    fitted = together.mapInArrow(run, "weights binary").first()
    return np.frombuffer(fitted.weights, np.float32) if fitted else np.zeros((1 << BITS) + 1, np.float32)


def score_quality(
    df: DataFrame, weights: np.ndarray, text: str = "text", threshold: float = 0.7, keep: list[str] | None = None
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    Null and empty texts are scored by the intercept alone.
    """
    shared = df.sparkSession.sparkContext.broadcast(weights.astype(np.float64))

    def make():
        weight = shared.value

        def function(texts: pa.Array) -> dict[str, np.ndarray]:
            doc, bucket, value = hashed_ngrams(texts)
            total = np.bincount(doc, weight[bucket] * value, minlength=len(texts)) + weight[-1]
            score = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

        return function

    return map_texts(df, text, "score double, predicted int", make, keep)
