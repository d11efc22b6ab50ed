"""Text measures against plain Python versions, on small texts made up for the test."""

from __future__ import annotations

import collections
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clickscope.llm.langid import identify_languages, labelled_samples, suffix_automaton
from clickscope.llm.privacy import find_personal_data, redact, span_list
from clickscope.llm.quality import score_quality, train_quality
from clickscope.llm.repetition import repetition_rules
from clickscope.llm.xxh64 import xxh64

WORD = r"[^\x20\x09-\x0D]+"
RNG = np.random.default_rng(5)
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "é# ü$\n\né# ü$\né# ü$ \x0b end",
    " ".join(f"w{k}" for k in range(80)),
    " ".join(f"w{k}" for k in range(40)) + " " + " ".join(f"w{k}" for k in range(40)),
    " ".join(f"w{k}" for k in RNG.integers(0, 9, 400)),
    "a b c\n" * 300,
    " ".join(f"v{k}" for k in RNG.integers(0, 10**6, 30_000)),
]


@pytest.fixture(scope="module")
def texts(spark):
    """Odd texts with a repeated row and columns named like results."""
    rows = [(k, t, "x", 1.5) for k, t in enumerate(TEXTS)] + [(4, TEXTS[4], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double")


def test_many_hashes_at_once():
    data = RNG.integers(0, 256, 5000, dtype=np.uint8)
    start = RNG.integers(0, 4800, 400)
    size = RNG.integers(0, 200, 400)
    expected = [xxhash.xxh64_intdigest(data[a : a + n].tobytes(), 42) for a, n in zip(start, size)]
    assert xxh64(data, start, size, 42).tolist() == expected


def longest_repeats(words: list[str], shortest: int) -> tuple[int, int]:
    """Covered words and longest repeat, by comparing all pairs of places."""
    covered, longest = set(), 0
    for i in range(len(words)):
        for j in range(i):
            n = 0
            while i + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            if n >= shortest:
                covered |= {*range(i, i + n), *range(j, j + n)}
                longest = max(longest, n)
    return len(covered), longest


def test_repetition_matches_plain_counts(texts):
    rows = repetition_rules(texts).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        words = re.findall(WORD, text)
        threes = collections.Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if threes[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(inside))
        if len(words) < 1000:
            assert (row.repeated_words, row.longest_repeat) == longest_repeats(words, 8)
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert {r.doc_id for r in rows if r.kept} == {5, 9}


def test_suffix_automaton_knows_all_substrings():
    code = np.zeros(256, np.int64)
    code[list(b"abc")] = [1, 2, 3]
    text = b"abcbcababccba"
    table = suffix_automaton(text, code, 4)
    for word in {text[a:b] for a in range(13) for b in range(a + 1, 14)} | {b"aa", b"cc", b"abcc", b"abca"}:
        state = 0
        for letter in code[list(word)]:
            state = table[state, letter] if state >= 0 else -1
            state = state or -1
        assert (state > 0) == (word in text)


def test_languages_are_told_apart(spark, texts):
    # Two languages made up for the test, each with its own syllables.
    speak = lambda parts, n: " ".join("".join(RNG.choice(parts, 3)) for _ in range(n))
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "en", "ge"]}
    known = [(k, speak(parts[lang], 60), lang) for k, lang in enumerate(["aa", "bb", None] * 20) if lang]
    labelled = spark.createDataFrame([*known, (99, None, "cc"), (98, "x", None)], "doc_id long, text string, lang string")
    samples = labelled_samples(labelled, "text", "lang", ["doc_id"])
    assert set(samples) == {"aa", "bb"}
    new = spark.createDataFrame([(speak(parts[lang], 20), lang) for lang in ["aa", "bb"] * 20], "text string, lang string")
    result = identify_languages(new, samples).collect()
    assert all(r.lang_pred == r.lang and 0.5 <= r.score <= 1 for r in result)
    odd = identify_languages(texts, samples).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3 and odd[0].score == 0
    assert {r.lang_pred for r in identify_languages(texts, {}).collect()} == {"und"}


def test_quality_scores_hold_on_unseen_texts(spark, texts):
    def row(k: int):
        words = [f"w{x}" for x in RNG.integers(0, 50, 60)]
        return k, " ".join(w + "***" * (k % 2) for w in words), 1 - k % 2

    fields = "doc_id long, text string, quality int"
    known = spark.createDataFrame([row(k) for k in range(200)], fields)
    weights = train_quality(known, known, "doc_id", "text", "quality")
    unseen = score_quality(spark.createDataFrame([row(k) for k in range(200, 300)], fields), weights).collect()
    assert all(r.predicted == r.quality for r in unseen)
    assert all(0 <= r.score <= 1 for r in score_quality(texts, weights).collect())
    empty = train_quality(known, known.limit(0), "doc_id", "text", "quality")
    assert {r.score for r in score_quality(texts, empty).collect()} == {0.5}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> str:
    out = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c.isdigit()][::-1]
            check = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and check % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                out.append(f"{kind}:{match.start()}:{match.end()}")
    return ",".join(out)


def test_certain_personal_data_matches_patterns(spark):
    # Addresses and numbers made up for the test.
    made_up = [
        None,
        "",
        "no data here",
        "a@b.com_x@y.org é 12.1.2.3.4.5.6.7 999.1.1.1 4111 1111 1111 1111 +1 (900) 555-2077",
        "\U0001f600 a@b.cd 1.2.3.4 token 4111111111111112",
        "x" * 2000 + "@",
        "1" * 2000,
        "1.2.3.4 " * 200,
        "4111-1111-1111-1111-4111 é@ü.de a@b a@b.c@d.e +123",
    ]
    df = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    found = find_personal_data(df).withColumn("clean", redact(F.col("text"), F.col("spans")))
    for row in found.withColumn("list", span_list(F.col("certain"))).collect():
        assert row.list == plain_spans(row.text or "")
        assert set(row.certain) <= set(row.spans)
        assert (row.clean == row.text) == (not row.spans)
    assert "<email>" in found.where("doc_id = 4").first().clean
    assert "Python" not in found._jdf.queryExecution().toString()


def test_local_phone_numbers_are_found_and_order_numbers_are_not(spark):
    # Numbers made up for the test; no strict pattern matches any of them.
    phones = ["Please call (555) 010-4477 today", "my number (555) 010-2231, evenings", "phone: 555-010-9921 or come by"]
    others = ["your order 5550104477 was sent", "order number 83920174 is late", "paid on 2021-03-14 in full"]
    df = spark.createDataFrame(list(enumerate(phones + others)), "doc_id long, text string")
    found = find_personal_data(df).withColumn("clean", redact(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    assert ["<phone>" in r.clean for r in found] == [True] * 3 + [False] * 3
    assert [r.clean for r in found[3:]] == others and not any(r.certain for r in found)


def test_a_server_log_takes_seconds(spark):
    log = " ".join(f"é 10.{k % 250}.{k // 250 % 250}.{k // 62500} ok" for k in range(60_000))
    start = time.perf_counter()
    found = find_personal_data(spark.createDataFrame([(1, log), (2, None)], "doc_id long, text string"))
    row = found.select("doc_id", redact(F.col("text"), F.col("spans")).alias("text")).where("doc_id = 1").first()
    assert row.text == " ".join(["é <ip> ok"] * 60_000)
    assert time.perf_counter() - start < 60


def test_overlapping_spans_across_chunks_are_redacted_once(spark):
    rng = np.random.default_rng(1)
    text = "".join(rng.choice(list("abcdé \n"), 4000))
    spans = sorted({(int(a), int(a + n)) for a, n in zip(rng.integers(0, 3900, 700), rng.choice([1, 2, 3, 90], 700))})
    expected, at = "", 0
    for start, end in spans:
        expected += text[at:start] + ("<ip>" if start >= at else "")
        at = max(at, end)
    df = spark.createDataFrame([(text, [(1, a, b) for a, b in spans])], "text string, spans array<struct<kind:int,start:int,end:int>>")
    assert df.select(redact(F.col("text"), F.col("spans")).alias("r")).first().r == expected + text[at:]


def test_values_called_secret_are_found(spark):
    text = 'so token = "0f0f0f0f0f0f0f0f" and password: short, Api_Key=abcdefghijkl.'
    row = find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert [text[s.start : s.end] for s in row.spans if s.kind == 4] == ['token = "0f0f0f0f0f0f0f0f', "Api_Key=abcdefghijkl."]
    assert all(s.kind < 4 for s in row.certain)


def test_the_longest_of_three_repeats_counts(spark):
    new = iter(range(10**6))
    fresh = lambda n: " ".join(f"n{next(new)}" for _ in range(n))
    three = [" ".join(f"{name}{k}" for k in range(size)) for name, size in (("a", 10), ("b", 3), ("c", 200))]
    short = f"{three[0]} {fresh(40)} {three[0]} {three[1]} {fresh(40)} {three[0]} {three[1]} {fresh(60)}"
    long = f"{three[2]} {fresh(500)} {three[2]} again {fresh(700)} {three[2]} again {fresh(900)}"
    limit = f"{three[2]} {fresh(500)} {three[2]} {fresh(700)} {three[2]} {fresh(900)}"
    rows = spark.createDataFrame([(0, short), (1, long), (2, limit)], "doc_id long, text string")
    found = {r.doc_id: (r.longest_repeat, r.kept) for r in repetition_rules(rows).collect()}
    assert found == {0: (13, True), 1: (201, False), 2: (200, True)}
