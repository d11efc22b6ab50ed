"""Page moves and recommendations against SQL and plain Python."""

from __future__ import annotations

import collections
import itertools

import numpy as np
import pytest

from clickscope.operators import journeys
from clickscope.plans import journeys as jobs
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_jobs_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(jobs.page_flow(spark, tables), tables, jobs.PAGE_FLOW_SQL)
    assert_matches_sql(jobs.recommend_products(spark, tables), tables, jobs.RECOMMEND_PRODUCTS_SQL)


def test_sessions_longer_than_a_task_stay_whole(spark):
    rng = np.random.default_rng(2)
    rows = [(int(s), None if o == 7 else int(o), k, int(p)) for k, (s, o, p) in
            enumerate(zip(rng.choice([1, 1, 1, 2, 3], 900), rng.integers(0, 50, 900), rng.integers(1, 6, 900)))]
    rows += [(None, 1, 901, 1), (4, 1, 902, None), (5, None, 903, 9)]
    expected = collections.Counter()
    for session in range(1, 6):
        clicks = sorted((r for r in rows if r[0] == session and r[3]), key=lambda r: (r[1] is None, r[1], r[2]))
        path = ["start", *(str(r[3]) for r in clicks), "exit"] if clicks else []
        expected.update(itertools.pairwise(path))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clicks = spark.createDataFrame(rows, "session_id long, click_order int, click_id long, page int")
        found = {(r.from_page, r.to_page): r.moves for r in journeys.page_moves(clicks).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == expected
    assert journeys.page_moves(clicks.limit(0)).count() == 0


def test_slices_of_a_large_session_count_every_pair(spark):
    rng = np.random.default_rng(3)
    rows = [(1, f"A{k}") for k in range(40)] + [(int(s), f" a-{k}\xa0") for s, k in zip(rng.integers(2, 30, 300), rng.integers(0, 40, 300))]
    clicks = spark.createDataFrame(rows + [(None, "A1"), (1, None), (1, "A1x"), (1, "A-1")], "session_id long, page2_clothing_model string")
    baskets = collections.defaultdict(set)
    for session, code in rows:
        baskets[session].add(code.strip().upper().replace("-", ""))
    counts = collections.Counter(pair for basket in baskets.values() for pair in itertools.permutations(basket, 2))
    expected = set()
    for product in {a for a, _ in counts}:
        best = sorted((-n, b) for (a, b), n in counts.items() if a == product)[:3]
        expected |= {(product, rank, b, -n) for rank, (n, b) in enumerate(best, start=1)}
    for slice_size in (3, 1000):
        found = journeys.viewed_together(clicks, 3, slice_size).collect()
        assert {(r.product, r["rank"], r.recommended, r.sessions) for r in found} == expected
