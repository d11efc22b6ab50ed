"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled
text.  A new text is cut greedily into the longest phrases that the automaton
knows; the fewer phrases per letter, the closer the language.  All texts of a
batch are parsed side by side, one letter at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text_arrays import TextBlock, map_texts

UNKNOWN = "und"
LANE = 256


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with every run of other signs as one space, and the offsets of the texts."""
    block = TextBlock(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    data = block.data
    letter = (data >= 0x80) | ((data >= 0x61) & (data <= 0x7A))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    total = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, data, 0x20)[keep], total[block.offsets]


def suffix_automaton(data: bytes, code: np.ndarray, width: int) -> np.ndarray:
    """Transitions ``table[state, letter code]`` of the automaton of all substrings; 0 is the root and means none."""
    following: list[list[int]] = [[0] * width]
    length, link, last = [0], [-1], 0
    for letter in code[np.frombuffer(data, np.uint8)].tolist():
        new = len(following)
        following.append([0] * width)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and not following[at][letter]:
            following[at][letter] = new
            at = link[at]
        if at < 0:
            link.append(0)
        else:
            target = following[at][letter]
            if length[at] + 1 == length[target]:
                link.append(target)
            else:
                copy = len(following)
                link.append(copy)
                following.append(following[target][:])
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and following[at][letter] == target:
                    following[at][letter] = copy
                    at = link[at]
        last = new
    return np.array(following, np.int32)


def _parse_table(data: bytes, code: np.ndarray, width: int) -> np.ndarray:
    """The automaton as one flat array for greedy parsing.

    An entry holds twice the position of the next state's row; it is odd if the
    letter ends the current phrase and the next one starts at the root.
    """
    table = suffix_automaton(data, code, width).astype(np.int64) * (2 * width)
    return np.where(table == 0, table[0] + 1, table).ravel()


def phrase_counter(samples: dict[str, bytes]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that counts, for each language and text, the phrases of the greedy parse per letter."""
    seen = np.unique(np.frombuffer(b"".join(samples.values()), np.uint8))
    code = np.zeros(256, np.int64)  # 0: a letter that no sample has
    code[seen] = np.arange(1, len(seen) + 1)
    tables = [_parse_table(sample, code, len(seen) + 1) for sample in samples.values()]
    # Phrases are normalised by what a pointer into the sample costs.
    cost = np.log2([max(2, len(s)) for s in samples.values()])[:, None]

    def count(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        letters = code[data]
        size = np.diff(offsets)
        lanes = -(-size // LANE)
        doc = np.repeat(np.arange(len(size)), lanes)
        within = np.arange(len(doc)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        start = offsets[doc] + within * LANE
        length = np.minimum(LANE, offsets[doc + 1] - start)
        order = np.argsort(-length, kind="stable")
        start, length, doc = start[order], length[order], doc[order]
        active = np.searchsorted(-length, -np.arange(LANE), side="left")
        state = np.zeros((len(tables), len(doc)), np.int64)
        phrases = np.ones(state.shape, np.int64)
        for step, n in enumerate(active[active > 0]):
            letter = letters[start[:n] + step]
            for k, table in enumerate(tables):
                after = table[state[k, :n] + letter]
                phrases[k, :n] += after & 1
                np.right_shift(after, 1, out=state[k, :n])
        totals = np.array([np.bincount(doc, row, minlength=len(size)) for row in phrases])
        return totals * cost / np.maximum(size, 1)

    return count


def labelled_samples(
    labelled: DataFrame,
    text: str,
    lang: str,
    order: list[str],
    max_texts: int = 400,
    max_chars: int = 24_000,
    piece_chars: int = 2000,
) -> dict[str, bytes]:
    """Up to ``max_chars`` bytes of normalised labelled text for each language, from ``max_texts`` texts at most.

    A text gives ``piece_chars`` characters in a row, from a place set by a hash
    of ``order``, so headers that many texts share don't fill the sample.  The
    texts are the first by that hash, whatever the partitioning.  A language's
    texts are counted first; only about four times as many as needed are then
    ranked, so no task sorts them all.  Repeated rows count once.
    """
    known = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(*order).alias("place")).dropna()
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    # The hash as a number from 0 to 1.
    level = F.col("place") / 2.0**64 + 0.5
    last_start = F.greatest(F.length("text") - piece_chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("place"), last_start).cast("int") + 1
    rows = (
        known.join(sizes, "lang")
        .where(level * F.col("n") <= 4 * max_texts)
        .select("lang", "place", F.substring("text", start, F.lit(piece_chars)).alias("text"))
        .distinct()
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place", "text")))
        .where(F.col("rank") <= max_texts)
        .orderBy("lang", "rank")
        .select("lang", "text")
        .collect()
    )
    samples: dict[str, bytes] = {}
    for language in sorted({r.lang for r in rows}):
        data, _ = _letters(pa.array([r.text for r in rows if r.lang == language]))
        if len(data):
            samples[language] = data[:max_chars].tobytes()
    return samples


def identify_languages(
    df: DataFrame, samples: dict[str, bytes], text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the lead over the second language) to every row.

    Texts that are null or have no letter get ``und`` and 0, and so do all if
    there is no sample.  Ties go to the language that sorts first.
    """

    def make():
        names = pa.array(list(samples) + [UNKNOWN])
        count = phrase_counter(samples) if samples else None

        def function(texts: pa.Array) -> dict[str, object]:
            blank = ~pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(texts), len(samples)), np.zeros(len(texts))
            if count is not None:
                rates = count(*_letters(texts))
                best = np.where(blank, best, rates.argmin(axis=0))
                ranked = np.sort(rates, axis=0)
                second = ranked[1] if len(ranked) > 1 else ranked[0] * 2
                share = second / np.maximum(ranked[0] + second, 1e-9)
                score = np.where(blank, 0.0, np.clip(share, 0.0, 1.0))
            return {"lang_pred": names.take(pa.array(best)), "score": score}

        return function

    return map_texts(df, text, "lang_pred string, score double", make, keep)
