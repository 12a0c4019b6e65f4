"""Retraining touches only the categories whose stored reviews changed."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from ratingsmith.plans import models
from ratingsmith.sources import tables


def _folder_times(store: str) -> dict:
    root = os.path.join(store, "models")
    return {name: os.path.getmtime(os.path.join(root, name, "metadata")) for name in os.listdir(root)}


def test_only_changed_categories_retrain(spark, sf001):
    work = tempfile.mkdtemp(prefix="retrain-")
    changed_dir = os.path.join(work, "tables")
    os.makedirs(changed_dir)
    for name in ["categories", "dashboard_requests", "dump_files", "dump_lines"]:
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), changed_dir)
    reviews = tables.reviews(spark, sf001)
    # Made-up extra review for the test, added to one category only.
    extra = reviews.where(F.col("category") == "Pet_Care").limit(1).withColumn("user_id", F.lit("A-new-reviewer"))
    (reviews.unionByName(extra).coalesce(1).write.parquet(os.path.join(work, "reviews_out")))
    part = [f for f in os.listdir(os.path.join(work, "reviews_out")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(work, "reviews_out", part), os.path.join(changed_dir, "reviews.parquet"))

    store = os.path.join(work, "store")
    first = {r["category"]: r["status"] for r in models.retrain_changed_categories(spark, sf001, store).collect()}
    assert set(first.values()) == {"trained"}
    again = {r["category"]: r["status"] for r in models.retrain_changed_categories(spark, sf001, store).collect()}
    assert set(again.values()) == {"unchanged"}
    before = _folder_times(store)
    after_change = {r["category"]: r["status"]
                    for r in models.retrain_changed_categories(spark, changed_dir, store).collect()}
    assert after_change["Pet_Care"] == "retrained"
    assert {c for c, s in after_change.items() if s != "unchanged"} == {"Pet_Care"}
    after = _folder_times(store)
    assert after["Pet_Care"] > before["Pet_Care"]
    assert all(after[c] == before[c] for c in before if c != "Pet_Care")
    saved = models.saved_fingerprints(spark, store)
    assert set(saved) == set(first)
