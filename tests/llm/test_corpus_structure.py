"""Duplicates, neighbours, order and packing against brute force, on small tables made up for the test."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickscope.llm import passages
from clickscope.llm.components import connected_components
from clickscope.llm.jobs import rank_file
from clickscope.llm.mixing import Schedule, mix_sources, stored_weights
from clickscope.llm.neighbours import hilbert_index, nearest_neighbours
from clickscope.llm.packing import pack_documents
from clickscope.llm.passages import shared_passages
from clickscope.llm.sharding import jump_hash, shard_documents
from clickscope.llm.simhash import link_fingerprints, near_duplicates
from clickscope.llm.store import saved

RNG = np.random.default_rng(11)
FIELDS = "doc_id long, text string, source string, task string"


def words(n: int) -> list[str]:
    return [f"w{k}" for k in RNG.integers(0, 10**6, n)]


@pytest.fixture(scope="module")
def documents(spark):
    passage = words(60)
    texts = [None, "", "one two", "One  TWO", *(" ".join(words(int(n))) for n in RNG.integers(1, 300, 40))]
    texts += [" ".join(words(int(n)) + passage + words(20)) for n in RNG.integers(0, 90, 12)]
    texts += [texts[10]] * 15 + [" ".join(words(20_000))]
    texts += ["one page  <|endoftext|> \n<|endoftext|><|endoftext|>next <|endoftext"]
    rows = [(k, t, ["a", "b", None][min(k % 7, 2)], "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, FIELDS).repartition(5, "doc_id").cache()


def components(prints: list[int], bits: int) -> dict[int, int]:
    """Smallest index that each fingerprint reaches, by comparing all pairs."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return dict(enumerate(root))


def test_fingerprint_links_find_all_near_pairs(spark):
    centres = RNG.integers(0, 1 << 63, 12).tolist()
    prints = {0, (1 << 64) - 1}
    for centre in centres:
        for _ in range(12):
            flips = RNG.choice(64, int(RNG.integers(0, 7)), replace=False)
            prints.add(centre ^ sum(1 << int(b) for b in flips))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    root = {r.node: r.root for r in connected_components(link_fingerprints(df, 4)).collect()}
    groups = lambda labels: {frozenset(k for k, v in labels.items() if v == x) for x in set(labels.values())}
    mine = {k: root.get(p, p) for k, p in enumerate(signed)}
    assert groups(mine) == groups(components(prints, 4))


def test_near_copies_share_a_component(documents):
    rows = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert len(rows) == documents.count()
    assert rows[0].fingerprint == "0" * 16 == rows[1].fingerprint and rows[1].component_id == 0
    assert rows[2].fingerprint == rows[3].fingerprint and rows[3].component_id == 2
    assert {rows[k].component_id for k in range(56, 71)} == {10}
    assert near_duplicates(documents.limit(0)).count() == 0


def shared_words(rows: list) -> set[tuple[int, int]]:
    """Document and place of every word in fifty that another document has too, by looking at all windows."""
    texts = {r.doc_id: re.findall(r"\S+", r.text or "") for r in rows}
    owners: dict[tuple, set] = {}
    for k, text in texts.items():
        for i in range(len(text) - 49):
            owners.setdefault(tuple(text[i : i + 50]), set()).add(k)
    starts = [(k, i) for k, text in texts.items() for i in range(len(text) - 49) if len(owners[tuple(text[i : i + 50])]) > 1]
    return {(k, i + j) for k, i in starts for j in range(50)}


def test_shared_passages_match_all_windows(documents):
    found = shared_passages(documents).collect()
    assert {(r.doc_id, i) for r in found for i in range(r.start_word, r.end_word)} == shared_words(documents.collect())
    assert all(r.other_id != r.doc_id for r in found)
    assert shared_passages(documents.limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 12])
def test_edited_copies_and_repeats_lose_no_passage(spark, partitions):
    page, repeated = words(400), words(55)
    texts = []
    for _ in range(60):
        copy = list(page)
        for k in RNG.integers(0, len(copy), 7):
            copy[k] = f"edit{RNG.integers(10**9)}"
        texts.append(copy)
    texts += [repeated * 30, words(5) + repeated + words(5), repeated[:49]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = shared_passages(docs).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {(r.doc_id, i) for r in found for i in range(r.start_word, r.end_word)} == shared_words(docs.collect())


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    place = hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_match_brute_force(spark):
    vectors = RNG.normal(size=(300, 8))
    vectors[50:90] = vectors[7]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [1.0] * 3), (None, [1.0] * 8), (304, [None] * 8)]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), every=10).collect()
    got: dict[int, list] = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 300, 10))
    for q, mine in got.items():
        score = (vectors * vectors[q]).sum(axis=1) / np.sqrt((vectors**2).sum(axis=1) * (vectors[q] ** 2).sum())
        assert mine == [k for k in np.lexsort((np.arange(300), -score)) if k != q][:5]


def test_mixture_stays_within_a_block_of_its_weights(documents):
    rows = mix_sources(documents, weights={"a": 3, "b": 1}, block_bytes=50).collect()
    assert len(rows) == documents.count() and all(r.release <= r.slot < r.deadline for r in rows)
    source = {r.slot: r.source for r in rows}
    assert len(source) == len({(r.source, r.block) for r in rows})
    blocks = {s: max(r.block for r in rows if r.source == s) + 1 for s in ("a", "b", None)}
    both = int(min(blocks["a"] / 0.75, blocks["b"] / 0.25)) - 1
    last = {s: max((r.block for r in rows if r.source == s and r.slot < both), default=-1) + 1 for s in ("a", "b")}
    assert last["a"] <= 0.75 * both + 1 and last["b"] <= 0.25 * both + 1
    assert min(r.slot for r in rows if r.source is None) > max(r.slot for r in rows if r.source)


def test_uneven_weights_hold_over_many_blocks():
    weights = np.sqrt([34, 21, 19, 15, 11, 1e-5])
    weights /= weights.sum()
    blocks = np.ceil(weights * 20_000).astype(np.int64)
    source = np.repeat(np.arange(6), blocks)
    block = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    slot, release, deadline = Schedule(blocks, weights).slots(source, block)
    assert sorted(slot) == list(range(len(slot))) and ((release <= slot) & (slot < deadline)).all()
    given = np.cumsum(source[np.argsort(slot)][:19_990, None] == np.arange(6), axis=0)
    assert (np.abs(given - weights * np.arange(1, 19_991)[:, None]) < 1).all()


def test_shards_take_rows_only_into_a_new_one(documents):
    keys = RNG.integers(0, 1 << 63, 20_000)
    for n in (1, 2, 8, 30):
        now, grown = jump_hash(keys, n), jump_hash(keys, n + 1)
        moved = now != grown
        assert (grown[moved] == n).all() and abs(moved.mean() - 1 / (n + 1)) < 0.02
    rows = shard_documents(documents).collect()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_packing_is_an_exact_round_trip(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in documents.collect()}
    pieces = pack_documents(documents, rank_file(), length=256).collect()
    seen = {k: 0 for k in ids}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert p.start == seen[p.doc_id] and p.ids_crc32 == zlib.crc32(part.tobytes()) and p.doc_tokens == len(ids[p.doc_id])
        seen[p.doc_id] += p.length
    assert seen == {k: len(v) for k, v in ids.items()}
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert [filled[k] for k in sorted(filled)][:-1] == [256] * (len(filled) - 1)
    assert sorted(filled) == list(range(len(filled)))
    assert pack_documents(documents.where(F.lit(False)), rank_file()).count() == 0


def test_pipeline_keeps_clean_documents_and_all_columns(spark, tmp_path):
    from corpus_pipeline import STAGES

    clean = [" ".join(words(80)) for _ in range(6)]
    extra = ["n_words", "kept", "spans", "block", "_row", "slot"]
    rows = [(k, t, "en", "a", len(t or ""), *extra) for k, t in enumerate([*clean, clean[0], "too short", None])]
    fields = ", ".join(f"{name} string" for name in extra)
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {fields}")
    columns = docs.columns
    for k, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.columns == columns
    found = docs.collect()
    assert {r.doc_id: r.text for r in found} == dict(enumerate(clean)) and all(list(r)[5:] == extra for r in found)
    assert STAGES[-1][1](spark, docs, str(tmp_path)).count() > 0


def test_one_document_of_each_group_of_copies_stays(spark, tmp_path):
    from corpus_pipeline import drop_near_copies

    one, two, three, four = (" ".join(words(80)) for _ in range(4))
    rows = [(1, one), (1, one), (None, two), (None, two), (None, one), (2, one), (2, three), (None, four), (5, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in drop_near_copies(spark, docs, str(tmp_path)).collect()]
    assert len(kept) == 4 and set(kept) == {(1, one), (None, two), (2, three), (5, four)}


def test_very_long_blanks_are_packed(spark):
    text = "a" + " " * 1_500_000 + "b"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    pieces = pack_documents(spark.createDataFrame([(1, "s", text)], "doc_id long, source string, text string"), rank_file()).collect()
    assert sum(p.length for p in pieces) == len(ids) == pieces[0].doc_tokens
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())


def test_stored_order_gives_back_the_weights_of_the_mixture(spark, tmp_path):
    sizes = {"a": 4000, "b": 2000, None: 1000}
    rows = [(k, name, "x" * 999) for name, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for k, weights in enumerate([{"a": 1.0, "b": 1.0, None: 1.0}, {"a": 1.0, "b": 3.0, None: 2.0}]):
        mixed = mix_sources(docs, weights=weights, block_bytes=20_000).repartitionByRange(5, "slot", "queue_start")
        mixed.sortWithinPartitions("slot", "queue_start").select(docs.columns).write.parquet(f"{tmp_path}/{k}")
        found = stored_weights(spark.read.parquet(f"{tmp_path}/{k}"))
        assert {name: found[name] / found["a"] for name in sizes} == pytest.approx(weights, rel=0.05)
    assert stored_weights(spark.read.parquet(f"{tmp_path}/0").where("false")) == {}


def test_packed_sequences_follow_the_mixing_weights(spark, tmp_path, monkeypatch):
    import corpus_pipeline

    rows = [(k, "big" if k % 10 else "small", " ".join(words(1500))) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    shares = []
    for balance in (1.0, 0.0):
        monkeypatch.setattr(corpus_pipeline, "BALANCE", balance)
        path = f"{tmp_path}/{balance}"
        corpus_pipeline.mix(spark, docs, str(tmp_path)).write.parquet(path)
        packed = corpus_pipeline.pack(spark, spark.read.parquet(path), str(tmp_path)).where("sequence_id < 20")
        shares.append(packed.agg(F.sum(F.when(F.col("doc_id") % 10 == 0, F.col("length"))) / F.sum("length")).first()[0])
    assert shares == pytest.approx([0.1, 0.5], abs=0.1)


def test_equal_contexts_are_compared_once(spark, monkeypatch):
    """Many copies of a passage take no more room than two when partners are looked up by hash."""
    sizes = []

    def counted(df, name):
        out = saved(df, name)
        if "key" in out.columns:
            sizes.append(out.count())
        return out

    monkeypatch.setattr(passages, "saved", counted)
    seed = "0123456789ab" * 4  # made up for the test: hashes of twelve words
    # Ids 1 to 40 share all words around the seed; the neighbours found leave one of them in doubt.
    rows = [(i, 100, bytearray((seed + "x" * 152).encode()), bytearray(b"y" * 152)) for i in range(1, 41)]
    suffixes = spark.createDataFrame(rows, "id long, at long, following binary, preceding binary")
    near = [(i, 100, 0, 50, i % 40 + 1) for i in range(2, 41)] + [(1, 100, 5, 40, 2), (1, 100, 38, 5, 3)]
    neighbours = spark.createDataFrame(near, "id long, at long, left long, right long, other long")
    found = passages._between(suffixes, neighbours, 50).collect()
    assert {r.id for r in found} == set(range(1, 41))
    assert sizes and max(sizes) <= 39
