"""The manifest against a plain tree over lists, on small tables made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from clickscope.llm.manifest import build_manifest, check_rows, record_digest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, block string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of every leaf from the leaf up."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    paths[leaf] += [nodes[k] for k in run if k != node]
        below = [[leaf for node in run for leaf in below[node]] for run in runs]
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_matches_a_plain_tree(spark, levels):
    rows = [(k, "big", f"tëxt\n{k % 5}", "x") for k in range(41)] + [(k, f"s{k}", None, None) for k in range(50, 55)]
    rows += [(60, None, "", "x"), (61, None, "a\nb", "x"), (62, "two", "a", "x"), (63, "two", "b", "x"), (64, "é", "b", "x")]
    rows += [(70, "same", "copy", "x")] * 4
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    claimed = df.withColumn("claimed", record_digest([F.col("doc_id"), F.col("source"), changed]))
    built = build_manifest(claimed, "source", "doc_id", COLUMNS, ["doc_id", "block", "claimed"], levels)
    found = check_rows(built, "claimed", ["doc_id", "block"])

    def leaf(row: tuple) -> str:
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    groups: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: b"" if name is None else name.encode())
    trees = {name: plain_tree([leaf(row) for row in groups[name]]) for name in names}
    root, upper = plain_tree([trees[name][0] for name in names])
    expected = [
        (row[0], row[3], leaf(row), trees[name][0], root, sha("".join(path + upper[names.index(name)])),
         row[0] % 2 == 1 or "\n" not in (row[2] or ""))
        for name in names for row, path in zip(groups[name], trees[name][1])
    ]
    got = found.collect()
    key = lambda r: (r[0], r[5])
    mine = [(r.doc_id, r.block, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got]
    assert sorted(mine, key=key) == sorted(expected, key=key)
    assert all(r.verified == (r.folded_root == root) for r in got)


def test_tables_of_one_row_or_none(spark):
    one = spark.createDataFrame([(1, None, "a", "x")], SCHEMA)
    row = build_manifest(one, "source", "doc_id", COLUMNS, ["doc_id"]).first()
    assert row.leaf == row.subroot == row.root and row.witness == b""
    assert build_manifest(one.limit(0), "source", "doc_id", COLUMNS, ["doc_id"]).count() == 0
