"""Related products and the data sample, against plain calculations on made-up reviews."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ratingsmith.operators import cleaning, rankings, related
from ratingsmith.schema import STORED_REVIEW_SCHEMA


def made_up_reviews(spark, rows):
    """Reviews of (category, product, title, user); everything else is the same."""
    return cleaning.clean_reviews(spark.createDataFrame(
        [(c, p, t, None, u, "name", None, 4.0, 1262304000, None, None) for c, p, t, u in rows], STORED_REVIEW_SCHEMA))


def related_by_comparing_all(rows, k=10):
    reviewers, titles = defaultdict(set), defaultdict(set)
    for category, product, title, user in rows:
        if user != "unknown":
            reviewers[category, product].add(user)
            titles[category, product].add(title)
    found = []
    for category, product in reviewers:
        others = [(-len(reviewers[category, product] & users), len(users), other) for (c, other), users in reviewers.items()
                  if c == category and other != product and reviewers[category, product] & users]
        for rank, (shared, _, other) in enumerate(sorted(others)[:k], 1):
            title = min((t for t in titles[category, other] if t is not None), default=None)
            found.append((category, product, rank, other, title, -shared))
    return Counter(found)


@pytest.mark.parametrize("chunk_products", [500, 7])
def test_related_products_equal_comparing_all(spark, chunk_products):
    chooser = random.Random(4)
    rows = [(chooser.choice("ab"), f"P{chooser.randrange(60):02}", chooser.choice(["x", "y", None]), f"U{chooser.randrange(40)}")
            for _ in range(700)]
    rows += [("a", f"P{i:02}", "x", "busy") for i in range(60)] * 2  # one reviewer of everything, twice
    rows += [("a", f"Q{i}", "x", "unknown") for i in range(20)] + [("b", "alone", "x", "once")]
    found = related.co_reviewed_products(made_up_reviews(spark, rows), chunk_products=chunk_products)
    assert Counter(map(tuple, found.collect())) == related_by_comparing_all(rows)


def test_busy_reviewers_are_cut_into_chunks(spark):
    reviewed = spark.createDataFrame([("c", "busy", f"P{i}") for i in range(1000)] + [("c", "calm", "P1")],
                                     "category string, user_id string, product_id string")
    chunks = related.product_chunks(reviewed, 50).collect()
    busy = [len(row.products) for row in chunks if row.user_id == "busy"]
    assert len(busy) == 20 and sum(busy) == 1000 and max(busy) < 100
    assert [(row.chunk, row.chunks) for row in chunks if row.user_id == "calm"] == [(0, 1)]


def test_sample_sorts_little_more_than_it_takes(spark):
    rows = [("a", f"P{i % 500:03}", f"t{i}", f"U{i}") for i in range(20_000)] + [("b", "P1", "t", "U1")] * 3
    clean = made_up_reviews(spark, rows).repartition(6)
    assert rankings.sample_candidates(clean, 100).groupBy("category").count().collect() in (
        [("a", 120), ("b", 3)], [("b", 3), ("a", 120)])  # three products of 40 rows
    taken = rankings.sample_reviews(clean, 100).where(F.col("category") == "a").orderBy("position").collect()
    wanted = sorted((p, t) for c, p, t, _ in rows if c == "a")[:100]
    assert [(row.position, row.product_id, row.title) for row in taken] == [(i, *pair) for i, pair in enumerate(wanted, 1)]
