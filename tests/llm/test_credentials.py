"""Secrets in texts; all credentials and texts here are made up for the test."""

from __future__ import annotations

import random
import re

from clickscope.llm.credential_examples import labelled_credentials
from clickscope.llm.credentials import Automaton, find_credentials

KEY = "AKIA" + "Q7" * 8
HASH = "0123456789abcdef" * 2
TEXTS = [
    None,
    "",
    f'é TOKEN = "{HASH}" and api-key: shrt, Api_Key={HASH[:14]}xyz.',
    f"{KEY} AKIASHORT {HASH[:15]} {HASH[:16]}g AKIA{KEY}",
    "password password: aaaaaaaaaaaa token" + " " * 5000 + "=" + "b" * 40,
    "token=" * 50,
    "word " * 30_000 + HASH,
]
PLAIN = ["https://www.example.com/2020/01/17/some-long-title.html", "Donaudampfschifffahrtsgesellschaft", "getResponseCodeFromServer2",
         "550e8400-e29b-41d4-a716-446655440000", "=" * 60, "1234-5678-9012-3456-7890-1234", "aA1" * 200]


def certain(text: str) -> list[tuple]:
    """The strict patterns, written out."""
    found = []
    for match in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", text):
        found += [(match.start(), 0, match.end(), "assign")] * (len(match[2]) >= 12)
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_certain_spans_match_the_patterns(spark):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)] * 2
    found = find_credentials(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [tuple(s) for s in row.certain] == certain(TEXTS[row.doc_id] or "")
        assert set(row.certain) <= set(row.spans)
    assert find_credentials(spark.createDataFrame([], "text string")).count() == 0


def test_formats_are_found_without_a_cue(spark):
    held_out = [(label, value) for label, values in labelled_credentials(40, seed=7).items() for value in values]
    rows = [(k, f"ß {value} end") for k, (_, value) in enumerate(held_out)] + [(-1 - k, f"see {text} here") for k, text in enumerate(PLAIN)]
    rows += [(-100 - k, "The quick brown fox jumps over the lazy dog near the riverbank, notwithstanding misunderstandings. " * 20) for k in range(5)]
    found = {r.doc_id: r.spans for r in find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not [k for k, spans in found.items() if k < 0 and spans]
    whole = [any((s.start, s.end) == (2, 2 + len(value)) for s in found[k]) for k, (_, value) in enumerate(held_out)]
    missed = [label for (label, _), ok in zip(held_out, whole) if not ok]
    assert len(missed) <= 0.05 * len(whole), missed


def test_long_credentials_are_found(spark):
    rng = random.Random(5)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-"
    token = ".".join(["eyJ" + "".join(rng.choices(signs, k=33)), "eyJ" + "".join(rng.choices(signs, k=2000)), "".join(rng.choices(signs, k=43))])
    texts = [f"see {token} here", "see " + "aA1_" * 500 + " here", "-" * 100_000]  # made up for the test
    rows = find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(s.start, s.end) for s in row.spans] for row in rows] == [[(4, 4 + len(token))], [], []]


def test_merged_states_form_the_language():
    rng = random.Random(1)
    strings = [[7, *rng.choices([1, 2], k=rng.randint(0, 30)), 8] for _ in range(500)]
    automaton = Automaton(strings)
    assert len(automaton.states) <= 4
    following, chance = automaton.tables()

    def score(codes: list[int]) -> float:
        state, total = 0, 0.0
        for code in codes:
            total, state = total + chance[state, code], following[state, code]
        return total + chance[state, -1]

    assert score([7, 1, 2, 1, 1, 8]) > -12 > score([7, 1, 3, 1, 1, 8]) and score([1, 2, 1]) < -12
