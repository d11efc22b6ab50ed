"""Cross-parsing against a plain parse, and how labelled samples are chosen.  All texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from clickscope.llm.langid import LANE, labelled_samples, phrase_counter

RNG = np.random.default_rng(5)


def plain_phrases(text: str, sample: str) -> int:
    """Phrases of the greedy parse of each stretch of a text, by looking each phrase up in the sample."""
    count = 0
    for start in range(0, len(text), LANE):
        phrase, count = "", count + 1
        for letter in text[start : start + LANE]:
            if phrase + letter in sample:
                phrase += letter
            else:
                phrase, count = letter if letter in sample else "", count + 1
    return count


def test_phrases_match_a_plain_parse():
    samples = {name: "".join(RNG.choice(list(letters), 300)) for name, letters in [("x", "abc "), ("y", "bcd "), ("z", "a")]}
    texts = ["".join(RNG.choice(list("abcde "), int(n))) for n in [1, 2, 30, LANE, LANE + 1, 900]] + ["", "eee"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    rates = phrase_counter({name: sample.encode() for name, sample in samples.items()})(data, offsets)
    for k, sample in enumerate(samples.values()):
        expected = [plain_phrases(text, sample) * np.log2(len(sample)) / max(len(text), 1) for text in texts]
        assert rates[k] == pytest.approx(expected)


def test_samples_come_from_all_over_the_texts(spark):
    header = "licence " * 100
    rows = [(k, header + f"body{'abcdefghij'[k % 10]} " * 900, "aa") for k in range(300)]
    rows += [(1000, "few words", "bb"), (1001, None, "bb"), (1002, "none", None), (1003, "", "cc")]
    table = spark.createDataFrame(rows + rows[:1] * 500, "id long, text string, lang string")
    samples = labelled_samples(table, "text", "lang", ["id"], max_texts=20, max_chars=10_000, piece_chars=400)
    assert set(samples) == {"aa", "bb"} and samples["bb"].split() == [b"few", b"words"]
    words = samples["aa"].split()
    assert words.count(b"licence") < len(words) / 3
    assert len({w for w in words if len(w) == 5 and w.startswith(b"body")}) > 5
    again = labelled_samples(table.repartition(7, "id"), "text", "lang", ["id"], max_texts=20, max_chars=10_000, piece_chars=400)
    assert again == samples
