"""Best products by predicted rating: equal to scoring every pair, while most blocks are passed over."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingsmith.operators import scoring


def _factors(spark, sizes, key, seed):
    """Made-up factors: lengths vary a lot, as those of rarely and often rated products do."""
    draw = np.random.default_rng(seed)
    rows = [(name, i, [float(x) for x in (draw.random(6) + 0.2) * scale])
            for name, n in sizes.items() for i, scale in enumerate(draw.pareto(2, n) + 0.1)]
    return spark.createDataFrame(rows, f"category string, {key} int, features array<float>").repartition(4)


def _by_brute_force(users, products, k):
    out = {}
    items = {}
    for r in products.collect():
        items.setdefault(r["category"], []).append((r["product_index"], r["features"]))
    for r in users.collect():
        if r["category"] in items:
            scores = [float(np.dot(np.float32(r["features"]), np.float32(v))) for _, v in items[r["category"]]]
            out[r["category"], r["user_index"]] = sorted(scores, reverse=True)[:k]
    return out


@pytest.mark.parametrize("leaders", [20, 1_000])
def test_lists_equal_scoring_every_pair(spark, monkeypatch, leaders):
    monkeypatch.setattr(scoring, "BLOCK", 16)
    users = _factors(spark, {"a": 150, "b": 40, "no products": 3}, "user_index", 1)
    silent = spark.createDataFrame([("a", 999, [0.0] * 6)], users.schema)
    users = users.unionByName(silent)
    products = _factors(spark, {"a": 600, "b": 7, "no users": 5}, "product_index", 2)
    got = {(r["category"], r["user_index"]): r["recommendations"]
           for r in scoring.best_products(users, products, leaders=leaders).collect()}
    want = _by_brute_force(users, products, 10)
    assert got.keys() == want.keys()
    for user, scores in want.items():
        assert np.allclose([r["rating"] for r in got[user]], scores, rtol=1e-5)
        assert len({r["product_index"] for r in got[user]}) == len(scores)


def test_blocks_too_short_to_matter_are_passed_over(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK", 16)
    users = _factors(spark, {"a": 200}, "user_index", 3).withColumn("need", F.col("user_index") / 100 + 1)
    products = _factors(spark, {"a": 800}, "product_index", 4).withColumn("length", scoring.length("features"))
    pairs = scoring.block_pairs(users.withColumn("to_beat", F.lit(1.0)), products, "user_index", 3)
    seen = pairs.select("low", "longest").collect()
    every = (200 / 16) * (800 / 16)
    assert 0 < len(seen) < every / 2
    assert all(r["longest"] * scoring.SLACK > r["low"] for r in seen)


def test_only_rows_with_a_better_product_are_sorted(monkeypatch):
    sorted_rows, best = [], scoring._best
    monkeypatch.setattr(scoring, "_best", lambda scores, *rest: sorted_rows.append(len(scores)) or best(scores, *rest))
    scores = np.tile(np.float32([1, 3, 2]), (500, 1))
    to_beat = np.full(500, 3.0)
    to_beat[[7, 20]] = 1.5, 2.5
    rows, ids, found, wanted = scoring.better_products(scores, to_beat, np.array([10, 11, 12]), 2)
    assert sorted_rows == [2] and rows.tolist() == [7, 20]
    assert ids.tolist() == [[11, 12]] * 2 and found.tolist() == [[3, 2]] * 2
    assert wanted.tolist() == [[True, True], [True, False]]
    assert len(scoring.better_products(scores, np.full(500, 3.0), np.array([10, 11, 12]), 2)[0]) == 0
