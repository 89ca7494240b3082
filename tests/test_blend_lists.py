"""Hybrid lists per blend weight and their coverage, against a plain Python version."""

import random

import pytest

from cinerank.plans.hybrid_jobs import SWEEP_WEIGHTS, coverage_per_weight, lists_per_weight


def _scaled(pool):
    low, high = min(pool.values()), max(pool.values())
    return {i: 0.5 if high == low else (v - low) / (high - low) for i, v in pool.items()}


def _expected(als, content):
    """{(weight, user): ranked items}"""
    lists = {}
    for user in set(als) | set(content):
        items = set(als.get(user, {})) | set(content.get(user, {}))
        a = _scaled({i: als.get(user, {}).get(i, 0.0) for i in items})
        c = _scaled({i: content.get(user, {}).get(i, 0.0) for i in items})
        for w in SWEEP_WEIGHTS:
            lists[w, user] = sorted(items, key=lambda i: (-round(w * a[i] + (1 - w) * c[i], 9), i))[:10]
    return lists


def test_lists_and_coverage_per_weight(spark):
    rng = random.Random(4)
    pool = lambda low: {i: rng.choice([0.1, 0.25, 0.7, rng.random()]) for i in rng.sample(range(low, low + 60), 30)}
    als = {u: pool(1) for u in range(1, 9)}
    content = {u: pool(31) for u in range(3, 12)}
    content[12] = {5: 0.4, 3: 0.4}  # all equal
    table = lambda pools, name: spark.createDataFrame(
        [(u, 1, i, s) for u, p in pools.items() for i, s in p.items()], f"user_id BIGINT, rank INT, item_id BIGINT, {name} DOUBLE")
    lists = lists_per_weight(table(als, "als"), table(content, "content"))
    want, got = _expected(als, content), {}
    for r in lists.orderBy("rank").collect():
        got.setdefault((r.weight, r.user_id), []).append(r.item_id)
    assert got == want

    movies = spark.createDataFrame([(i,) for i in range(1, 200, 2)], "movie_id BIGINT")
    for r in coverage_per_weight(lists, movies).collect():
        n = len({i for (w, _), items in want.items() if w == r.weight for i in items if i % 2})
        assert (r.n_catalog, r.n_recommended, r.coverage) == (100, n, pytest.approx(n / 100))
    nothing = coverage_per_weight(lists.limit(0), movies.limit(0)).collect()
    assert [tuple(r)[1:] for r in nothing] == [(0, 0, None)] * len(SWEEP_WEIGHTS)


def test_each_weight_sorts_the_pool_by_itself(spark):
    pool = lambda name: spark.createDataFrame([(1, 1, 2, 0.5)], f"user_id BIGINT, rank INT, item_id BIGINT, {name} DOUBLE")
    plan = lists_per_weight(pool("als"), pool("content"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan  # no sort of a copy of the pool for every weight
