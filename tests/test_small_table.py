"""Hand-computed results on a small table with odd rows."""

import pytest
from pyspark.sql import functions as F

from ratingsmith.operators import cleaning, indexing, rankings
from ratingsmith.schema import STORED_REVIEW_SCHEMA

# Made-up reviews for the test; columns not listed are null.
ROWS = [
    ("P1", "Hex Bolt", "U1", "Ana", 5.0, 1356998400),
    ("P1", "Hex Bolt", "U2", "Bo (Jr)", 4.0, 1325376000),
    ("P1", "Hex Bolt", "U1", "Ana", 3.0, 0),
    ("P2", "Écrou M4", "U1", "Ana", 5.0, None),
    ("P2", "Écrou M6", "U3", None, 4.5, 1293840000),
    ("P3", None, "U1", "Ana B", 4.0, 1262304000),
    ("P3", None, "unknown", "unknown", 1.0, 1262304000),
    ("P4", "Pin", "U2", "Bo (Jr)", float("nan"), 1262304000),
    ("P4", "Pin", "U2", "Bo (Jr)", None, 1262304000),
    (None, "Pin", "U2", "Bo (Jr)", 5.0, 1262304000),
    ("P4", "Pin", None, "Cy", 5.0, 1262304000),
]


@pytest.fixture(scope="module")
def raw(spark):
    full = [("c", p, t, None, u, n, None, r, ts, None, None) for p, t, u, n, r, ts in ROWS]
    return spark.createDataFrame(full, STORED_REVIEW_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_reviews(raw)


def _sel(spark, ids):
    return spark.createDataFrame([("c", i) for i in ids], "category string, selected_id string")


def test_clean_keeps_first_seven(clean):
    assert clean.count() == 7


def test_rankings(clean):
    top = [(r["product_id"], r["title"], r["avg_rating"]) for r in rankings.top_products(clean).orderBy("rank").collect()]
    assert top == [("P2", "Écrou M4", 5.0), ("P2", "Écrou M6", 4.5), ("P1", "Hex Bolt", 4.0), ("P3", None, 2.5)]
    assert rankings.popular_products(clean).count() == 0
    pop = rankings.popular_products(clean, min_reviews=2).orderBy("rank").collect()
    assert [r["product_id"] for r in pop] == ["P1", "P3"]
    sim = rankings.similar_products(clean).where(F.col("anchor_product_id") == "P2").orderBy("rank").collect()
    assert [r["product_id"] for r in sim] == ["P1", "P3"]
    sim1 = rankings.similar_products(clean).where(F.col("anchor_product_id") == "P1").orderBy("rank").collect()
    assert [(r["product_id"], r["title"]) for r in sim1] == [("P2", "Écrou M4"), ("P2", "Écrou M6"), ("P3", None)]


def test_indexes(clean):
    idx = {(r["side"], r["id"]): r["index"] for r in indexing.rating_indexes(clean).collect()}
    assert [idx[("user", u)] for u in ["U1", "U2", "U3", "unknown"]] == [0, 1, 2, 3]
    assert [idx[("product", p)] for p in ["P1", "P2", "P3"]] == [0, 1, 2]
    lookups = indexing.user_lookup(clean, indexing.rating_indexes(clean)).collect()
    assert len(lookups) == 5


def test_rounding_matches_exact_binary_value(spark):
    from ratingsmith.functions import rating_label, round_half_even
    vals = [4.25, 4.35, 4.125, 4.135, 0.0, None, 2.05, 1234.56]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select(rating_label(F.col("x")).alias("l"), round_half_even(F.col("x"), 2).alias("r")).collect()
    assert [r["l"] for r in rows] == [
        (f"{v:.1f}/5" if v else "N/A") for v in vals]
    assert [r["r"] for r in rows] == [None if v is None else round(v, 2) for v in vals]


@pytest.mark.parametrize("k", [1, 2, 3])
def test_other_top_products_matches_brute_force(spark, clean, k):
    stats = rankings.group_stats(clean)
    groups = [(r["product_id"], r["title"], r["total_reviews"], r["avg_rating"]) for r in stats.collect()]
    groups.sort(key=lambda g: (-g[3], -g[2], g[0], (g[1] is None, g[1] or "")))
    anchors = spark.createDataFrame([("c", a) for a in ["P1", "P2", "P3", "P9"]], "category string, anchor string")
    got = sorted(tuple(r) for r in rankings.other_top_products(stats, anchors, "anchor", k).collect())
    want = sorted(("c", a, i + 1, *g) for a in ["P1", "P2", "P3", "P9"]
                  for i, g in enumerate([g for g in groups if g[0] != a][:k]))
    assert got == want


def test_blueprint_entry_points(spark, clean):
    from ratingsmith.operators import recommender

    triples = indexing.index_ratings(clean)
    assert triples.count() == 7
    models = recommender.train_als(triples)
    lists = recommender.recommend(models, k=2).collect()
    assert len(lists) == 4 and all(len(r["recommendations"]) == 2 for r in lists)
