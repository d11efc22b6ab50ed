"""Repetition rules: how much of a text is made of passages that it repeats.

The words of each text are ordered as a suffix array.  The longest prefix that a
suffix shares with a neighbour in that order is the longest passage that starts
there and occurs elsewhere in the text, so these intervals cover exactly the
words of all maximal repeated passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text_arrays import Rolling, TextBlock, map_texts, mix

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_words long, longest_repeat long, base_failed boolean, kept boolean"
)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _seen_twice(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    return out


def _covered(start: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in at least one of the given intervals."""
    change = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def longest_repeats(word: np.ndarray, text_end: np.ndarray, doc: np.ndarray, shortest: int) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and occurs twice in its text.

    Passages of fewer than ``shortest`` words give 0.  ``word`` holds word
    hashes, ``text_end`` the index after the last word of each word's text.
    """
    n = len(word)
    out = np.zeros(n, np.int64)
    at = np.flatnonzero(np.arange(n) + shortest <= text_end)
    rolling = Rolling(word)
    key = rolling.hash(at, at + shortest) ^ mix(doc[at].astype(np.uint64))
    at, key = (x[_seen_twice(key)] for x in (at, key))
    if not len(at):
        return out
    # Suffixes of all texts with such a passage, ordered by their first word, then by twice as many each time.
    with_repeats = np.zeros(int(doc[-1]) + 1, bool)
    with_repeats[doc[at]] = True
    place = np.flatnonzero(with_repeats[doc])
    local = np.full(n + 1, len(place))
    local[place] = np.arange(len(place))
    rank = np.unique(word[place] ^ mix(doc[place].astype(np.uint64)), return_inverse=True)[1]
    step = 1
    while True:
        ends = place + step >= text_end[place]
        after = np.where(ends, 0, rank[np.where(ends, 0, local[np.minimum(place + step, n)])] + 1)
        key = rank * (len(place) + 1) + after
        order = np.argsort(key, kind="stable")
        ranks = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        if ranks[-1] == len(place) - 1:
            break
        rank = np.empty_like(rank)
        rank[order] = ranks
        step *= 2
    repeated = np.zeros(n, bool)
    repeated[at] = True
    at = place[order]
    at = at[repeated[at]]
    left, right = at[:-1], at[1:]
    low, high = np.zeros(len(left), np.int64), np.minimum(text_end[left] - left, text_end[right] - right)
    high[doc[left] != doc[right]] = 0
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        same = rolling.hash(left, left + middle) == rolling.hash(right, right + middle)
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    np.maximum.at(out, left, low)
    np.maximum.at(out, right, low)
    out[out < shortest] = 0
    return out


def measure(texts: pa.Array, shortest: int, max_fraction: float, max_repeat: int) -> dict[str, np.ndarray]:
    """The repetition columns of some texts."""
    block = TextBlock(texts)
    start, end, doc = block.words()
    bytes_ = block.rolling()
    word = bytes_.hash(start, end)
    firsts = np.searchsorted(doc, np.arange(block.n + 1))
    n_words = np.diff(firsts)
    text_end = firsts[doc + 1] if len(doc) else doc

    solid = np.zeros(len(block.data) + 1, np.int8)
    solid[start] = 1
    solid[end] -= 1
    inside = np.cumsum(solid[:-1], dtype=np.int8) > 0
    characters = inside & ((block.data & 0xC0) != 0x80)

    # Lines that hold a word, by text and content; each but the first of its kind counts.
    breaks = np.flatnonzero(block.data == 0x0A)
    line_start = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(block.data)]
    line_doc = np.searchsorted(block.offsets, line_start, side="right") - 1
    next_break = np.concatenate([breaks, [len(block.data)]])[np.searchsorted(breaks, line_start)]
    line_end = np.minimum(next_break, block.offsets[line_doc + 1])
    with_word = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_doc, line_start, line_end = (x[with_word] for x in (line_doc, line_start, line_end))
    lines = bytes_.hash(line_start, line_end) ^ mix(line_doc.astype(np.uint64))
    distinct = np.bincount(line_doc[np.unique(lines, return_index=True)[1]], minlength=block.n)

    threes = np.flatnonzero(np.arange(len(word)) + 3 <= text_end)
    repeated = threes[_seen_twice(Rolling(word).hash(threes, threes + 3) ^ mix(doc[threes].astype(np.uint64)))]
    in_threes = _covered(repeated, np.full(len(repeated), 3), len(word))

    length = longest_repeats(word, text_end, doc, shortest)
    starts = np.flatnonzero(length)
    covered = np.bincount(doc[_covered(starts, length[starts], len(word))], minlength=block.n)
    longest = np.zeros(block.n, np.int64)
    np.maximum.at(longest, doc[starts], length[starts])
    n_repeat = np.bincount(doc[in_threes], minlength=block.n)
    failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
    return {
        "n_words": n_words,
        "word_chars": _per_text(characters, block.offsets),
        "n_symbols": _per_text(_SYMBOL[block.data], block.offsets),
        "n_dup_lines": np.bincount(line_doc, minlength=block.n) - distinct,
        "n_repeat_words": n_repeat,
        "repeated_words": covered,
        "longest_repeat": longest,
        "base_failed": failed,
        "kept": ~failed & (covered <= max_fraction * n_words) & (longest <= max_repeat),
    }


def repetition_rules(
    df: DataFrame,
    text: str = "text",
    shortest: int = 8,
    max_fraction: float = 0.3,
    max_repeat: int = 200,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the repetition measures of every text and the verdict ``kept``.

    A text is rejected if it has fewer than 50 words, if more than half of its
    words lie in repeated three-word windows, if more than ``max_fraction`` of
    its words lie in passages of ``shortest`` or more words that occur twice in
    it, or if such a passage has more than ``max_repeat`` words.

    Null and empty texts have no words and are rejected.  Repeated rows give
    repeated results, an empty table an empty one.  Other columns stay; one
    named like a measure is replaced.
    """

    def make():
        return lambda texts: measure(texts, shortest, max_fraction, max_repeat)

    return map_texts(df, text, FIELDS, make, keep)
