"""Serving from saved recommenders, serving without any, and errors on held-out ratings."""

import pytest
from pyspark.sql import functions as F

from ratingsmith.plans import batch, catalog_check, models
from ratingsmith.schema import STORED_REVIEW_SCHEMA
from ratingsmith.sources import tables
from ratingsmith.sources.csv import read_csv


def test_saved_models_serve_known_reviewers_without_training(spark, sf0001, tmp_path, monkeypatch):
    store, until = f"{tmp_path}/store", 1_262_304_000
    first = models.recommend_from_saved_models(spark, sf0001, until, store).collect()

    def no_training(*args, **kwargs):
        raise AssertionError("trained again")

    monkeypatch.setattr(models, "build_recommender", no_training)
    again = models.recommend_from_saved_models(spark, sf0001, until, store).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)

    old = models.stored_clean(spark, sf0001).where(F.col("review_time") < until)
    known = {tuple(r) for r in old.select("category", "user_id").distinct().collect()}
    asked = {r["request_id"]: (r["category"], r["selected_id"])
             for r in tables.dashboard_requests(spark, sf0001).collect()}
    assert {r["source"] for r in again} == {"als", "popular"}
    for row in again:
        assert (row["source"] == "als") == (asked[row["request_id"]] in known)


@pytest.fixture
def numbered_category(spark, tmp_path):
    """A folder with reviews alone, made up for the test, of a category whose name looks like a number."""
    rows = [("007", f"P{(u * k) % 9}", f"t{(u * k) % 9}", None, f"U{u}", "n", None, 1.0 + (u + k) % 5, 1_200_000_000 + k, None, None)
            for u in range(12) for k in range(1, 6)]
    spark.createDataFrame(rows, STORED_REVIEW_SCHEMA).write.parquet(f"{tmp_path}/tables/reviews.parquet")
    return f"{tmp_path}/tables"


def test_fallback_lists_and_exports_need_reviews_alone(spark, numbered_category):
    rows = models.recommend_with_fallback(spark, numbered_category, ids=["U1", "nobody"]).collect()
    assert {(row.user_id, row.source) for row in rows} == {("U1", "als"), ("nobody", "popular")}
    assert catalog_check.export_csv_roundtrip(spark, numbered_category).count() == 60


def test_everyone_gets_the_popular_list_without_a_model(spark, sf0001):
    clean = batch.clean(spark, sf0001)
    asks = clean.select("category", "user_id").distinct()
    rows = models.personal_or_popular(None, asks, ["category", "user_id"], clean=clean)
    assert {r["source"] for r in rows.select("source").distinct().collect()} == {"popular"}


def test_holdout_error_counts_every_rating(spark, sf001):
    rows = {r["category"]: r for r in models.recommendation_holdout_error(spark, sf001).collect()}
    clean = [tuple(r) for r in batch.clean(spark, sf001).select("category", "user_id", "product_id").collect()]
    for category in {c for c, _, _ in clean}:
        of_category = [(u, p) for c, u, p in clean if c == category]
        held = set(sorted(set(of_category))[4::5])
        training = [pair for pair in of_category if pair not in held]
        users, products = {u for u, _ in training}, {p for _, p in training}
        row = rows[category]
        assert row["train_rows"] == len(training)
        assert row["held_out_rows"] == len(of_category) - len(training)
        assert row["scored_rows"] == sum(u in users and p in products for u, p in of_category if (u, p) in held)
        assert row["scored_rows"] == 0 or 0 < row["rmse"] < 10 and 0 < row["baseline_rmse"] < 10
