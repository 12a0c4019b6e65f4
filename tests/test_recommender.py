"""Recommender invariants: factors, top-k exactness, labelling, fallback and learning."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingsmith.operators import cleaning, indexing, rankings, recommender
from ratingsmith.plans import models
from ratingsmith.sources import tables


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    clean = cleaning.clean_reviews(tables.reviews(spark, sf001))
    return models.build_recommender(clean)


def _factors(rec):
    out = defaultdict(dict)
    for r in recommender.factors(rec.models).collect():
        out[(r["category"], r["side"])][r["index"]] = np.array(r["features"], dtype=np.float64)
    return out


def test_every_index_has_ten_nonnegative_factors(fitted):
    facts = _factors(fitted)
    idx = fitted.indexes.groupBy("category", "side").agg(F.count("*").alias("n"), F.max("index").alias("top")).collect()
    for r in idx:
        got = facts[(r["category"], r["side"])]
        assert len(got) == r["n"] == r["top"] + 1
        for vec in got.values():
            assert vec.shape == (10,) and np.all(vec >= 0) and np.all(np.isfinite(vec))


def test_model_beats_the_mean_rating(fitted):
    facts = _factors(fitted)
    indexed = indexing.index_ratings(fitted.clean, fitted.indexes).collect()
    by_cat = defaultdict(list)
    for r in indexed:
        u = facts[(r["category"], "user")][r["user_index"]]
        p = facts[(r["category"], "product")][r["product_index"]]
        by_cat[r["category"]].append((float(u @ p), r["rating"]))
    for cat, pairs in by_cat.items():
        pred = np.array([p for p, _ in pairs])
        actual = np.array([a for _, a in pairs])
        model_rmse = np.sqrt(np.mean((pred - actual) ** 2))
        mean_rmse = np.sqrt(np.mean((actual.mean() - actual) ** 2))
        assert model_rmse < mean_rmse, cat


def test_top_ten_is_exact_over_all_products(fitted):
    facts = _factors(fitted)
    flat = recommender.flatten(recommender.recommendation_lists(fitted.models)).collect()
    per_user = defaultdict(list)
    for r in flat:
        per_user[(r["category"], r["user_index"])].append((r["rank"], r["product_index"], r["score"]))
    users = {k for k in facts if k[1] == "user"}
    for cat, _ in users:
        assert len([k for k in per_user if k[0] == cat]) == len(facts[(cat, "user")])
    for (cat, user), rows in per_user.items():
        items = facts[(cat, "product")]
        ids = np.array(sorted(items))
        mat = np.stack([items[i] for i in ids])
        scores = mat @ facts[(cat, "user")][user]
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, min(10, len(ids)) + 1))
        assert len({r[1] for r in rows}) == len(rows)
        kept = [r[2] for r in rows]
        assert all(a >= b - 1e-6 for a, b in zip(kept, kept[1:]))
        assert all(s >= 0 for s in kept)
        for _, item, score in rows:
            assert abs(scores[np.searchsorted(ids, item)] - score) < 1e-4
        omitted = np.delete(scores, [np.searchsorted(ids, r[1]) for r in rows])
        if omitted.size:
            assert omitted.max() <= kept[-1] + 1e-4


def test_label_recommendations_fixed_list(spark):
    # Made-up lookup and list for the test.
    lookup = spark.createDataFrame(
        [("c", 0, "P1", "Hex Bolt"), ("c", 1, "P2", "Écrou M4"), ("c", 1, "P2", "Écrou M6"), ("c", 2, "P3", None)],
        "category string, product_index int, product_id string, title string")
    lists = spark.createDataFrame(
        [("c", 0, [(1, 4.125), (99, 4.0), (2, 3.5)]), ("c", 1, []), ("c", 2, None)],
        "category string, user_index int, recommendations array<struct<product_index:int, rating:float>>")
    got = sorted(tuple(r) for r in recommender.label_recommendations(lists, lookup).collect())
    assert got == [("c", 0, 1, "P2", "Écrou M4", 4.12), ("c", 0, 3, "P3", None, 3.5)]


def test_unknown_user_gets_exactly_the_popular_list(spark, sf001):
    cat = "Shop_Tools"
    got = models.recommend_with_fallback(spark, sf001, cat, ["no-such-user", "unknown"]).collect()
    clean = cleaning.clean_reviews(tables.reviews(spark, sf001))
    popular = rankings.popular_products(clean.where(F.col("category") == cat)).collect()
    mine = sorted((r["rank"], r["product_id"], r["title"], r["score"]) for r in got if r["user_id"] == "no-such-user")
    assert {r["source"] for r in got if r["user_id"] == "no-such-user"} == {"popular"}
    assert mine == sorted((p["rank"], p["product_id"], p["title"], round(p["avg_rating"], 2)) for p in popular)
    assert {r["source"] for r in got if r["user_id"] == "unknown"} == {"als"}


def test_model_learns_group_preferences(spark):
    # Made-up ratings: two user groups that each like their own product group.
    rows = []
    for u in range(20):
        for p in range(20):
            if (u + p) % 5 == 0:
                continue
            same = (u < 10) == (p < 10)
            rows.append(("g", f"U{u:02d}", f"P{p:02d}", 5.0 if same else 1.0))
    clean = spark.createDataFrame(rows, "category string, user_id string, product_id string, rating double")
    for c in ["title", "user_name", "helpfulness", "review_summary", "review_text"]:
        clean = clean.withColumn(c, F.lit(None).cast("string"))
    clean = (clean.withColumn("price", F.lit(None).cast("double")).withColumn("review_time", F.lit(1).cast("long"))
             .withColumn("rating", F.col("rating").cast("float")))
    rec = models.build_recommender(clean, reuse=False)
    labelled = models.labelled_recommendations(rec, k=5).collect()
    for r in labelled:
        own = int(r["user_id"][1:]) < 10
        assert (int(r["product_id"][1:]) < 10) == own, r
