"""Recommenders tuned on held-out ratings, and lists for reviewers whom a saved model does not know."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingsmith.operators import folding, recommender
from ratingsmith.plans import models
from ratingsmith.session import fresh_path


def _best_by_active_sets(products, ratings, penalty):
    """The best non-negative factors, by trying every set of factors that may be above zero."""
    rank = products.shape[1]
    loss = lambda x: ((products @ x - ratings) ** 2).sum() + penalty * len(ratings) * (x ** 2).sum()
    best = np.zeros(rank)
    for size in range(1, rank + 1):
        for chosen in map(list, combinations(range(rank), size)):
            part = products[:, chosen]
            x = np.zeros(rank)
            x[chosen] = np.linalg.solve(part.T @ part + penalty * len(ratings) * np.eye(size), part.T @ ratings)
            if (x >= 0).all() and loss(x) < loss(best):
                best = x
    return best


def test_fitted_factors_are_the_best_non_negative_ones(spark):
    # Made-up ratings; low ones of products with large factors push some factors to zero.
    draw = np.random.default_rng(5)
    rows, want = [], {}
    for category, rank in [("a", 4), ("b", 3)]:
        for user in range(12):
            products = (draw.random((1 + user % 6, rank)) * 2).astype(np.float32)
            ratings = draw.integers(1, 6, len(products)).astype(np.float32)
            rows += [(category, f"U{user}", float(r), p.tolist()) for r, p in zip(ratings, products, strict=True)]
            want[category, f"U{user}"] = _best_by_active_sets(products.astype(float), ratings.astype(float), 0.1)
    ratings = spark.createDataFrame(rows, "category string, user_id string, rating float, features array<float>")
    got = {(r["category"], r["user_id"]): r["features"] for r in folding.fit_users(ratings, 4, 0.1).collect()}
    assert got.keys() == want.keys()
    assert any((x == 0).any() for x in want.values())
    for user, factors in want.items():
        assert np.allclose(got[user], factors, atol=1e-5)


def test_new_reviewers_get_lists_from_a_saved_model(spark, sf0001):
    store, until = fresh_path(spark, "recommenders"), 1_262_304_000
    first = models.recommend_new_reviewers(spark, sf0001, until, store).collect()
    before = models.saved_fingerprints(spark, store)
    again = models.recommend_new_reviewers(spark, sf0001, until, store).collect()
    assert sorted(map(str, first)) == sorted(map(str, again)) and models.saved_fingerprints(spark, store) == before

    clean = models._clean(spark, sf0001)
    old = clean.where(F.col("review_time") < until)
    known = old.select("category", "product_id").distinct()
    new = (clean.join(old, ["category", "user_id"], "left_anti").join(known, ["category", "product_id"], "left_semi")
           .select("category", "user_id").distinct())
    sizes = {r["category"]: min(10, r["count"]) for r in known.groupBy("category").count().collect()}
    ranks = {}
    for r in first:
        ranks.setdefault((r["category"], r["user_id"]), []).append(r["rank"])
    assert ranks.keys() == {(r["category"], r["user_id"]) for r in new.collect()} and ranks
    assert all(sorted(r) == list(range(1, sizes[category] + 1)) for (category, _), r in ranks.items())


def test_each_category_gets_its_best_settings(spark, sf0001):
    store = fresh_path(spark, "recommenders")
    rows = models.tune_recommender(spark, sf0001, ranks=(4,), regularizations=(0.3,), store=store).collect()
    names = {r["category"] for r in rows}
    assert {(r["category"], r["model_rank"], r["regularization"]) for r in rows} == {
        (n, *s) for n in names for s in [(4, 0.3), (10, 0.1)]}
    saved = models.load_recommender(spark, store)
    assert saved.models.keys() == names
    for name in names:
        mine = [r for r in rows if r["category"] == name]
        chosen = [r for r in mine if r["chosen"]]
        assert len(chosen) == 1 and saved.models[name].rank == chosen[0]["model_rank"]
        assert all(r["rmse"] is None or r["rmse"] >= chosen[0]["rmse"] for r in mine)
    usual = {r["category"]: r["rmse"] for r in models.recommendation_holdout_error(spark, sf0001).collect()}
    tried = {r["category"]: r["rmse"] for r in rows if r["model_rank"] == recommender.ALS_PARAMS["rank"]}
    # Fits differ in their last digits, as Spark may add up the same ratings in another order.
    scored = {name: error for name, error in usual.items() if error is not None}
    assert tried == {name: None for name in usual} | {name: pytest.approx(error, rel=1e-3) for name, error in scored.items()}


def test_settings_share_one_copy_of_the_ratings(spark, sf0001, monkeypatch):
    copies, copy = [], recommender.materialize
    monkeypatch.setattr(recommender, "materialize", lambda rows: copies.append(rows) or copy(rows))
    rows = models.tune_recommender(spark, sf0001, ranks=(4,), regularizations=(0.3,)).collect()
    assert rows and not copies
