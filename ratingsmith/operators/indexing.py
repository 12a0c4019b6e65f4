"""Dense index tables for the recommender, and the lookups from indexes back to names.

Indexes number each category's users and products from 0, most frequent first, then by id in
code-point order, as Spark's `StringIndexer` does by default. Unlike `StringIndexer` the ids
never pass through the driver: the per-id counts are numbered within (category, side)
groups, and a group holding more ids than one task should sort (every id of a large category)
takes the range-partitioned numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.operators.numbering import number_within_groups


def index_order():
    return [F.col("count").desc(), F.col("id").asc()]


def rating_indexes(clean: DataFrame) -> DataFrame:
    """(category, side, id, index, count) for side `user` and `product`; indexes are integers."""
    users = clean.groupBy("category", F.col("user_id").alias("id")).count().withColumn("side", F.lit("user"))
    products = (clean.groupBy("category", F.col("product_id").alias("id")).count()
                .withColumn("side", F.lit("product")))
    counts = users.unionByName(products)
    numbered = number_within_groups(counts, ["category", "side"], index_order(), name="position")
    return numbered.select("category", "side", "id", (F.col("position") - 1).cast("int").alias("index"), "count")


def side_index(indexes: DataFrame, side: str, id_col: str, index_col: str) -> DataFrame:
    return indexes.where(F.col("side") == F.lit(side)).select(
        "category", F.col("id").alias(id_col), F.col("index").alias(index_col))


def index_ratings(clean: DataFrame, indexes: DataFrame | None = None) -> DataFrame:
    """One (user index, product index, rating) triple per clean row, repeats kept; the index
    tables are computed from `clean` when not given.

    Two equi-joins on (category, id); a hot user such as `unknown` is split by adaptive
    execution's skew-join handling.
    """
    if indexes is None:
        indexes = rating_indexes(clean)
    return (clean.select("category", "user_id", "product_id", "rating")
            .join(side_index(indexes, "user", "user_id", "user_index"), ["category", "user_id"])
            .join(side_index(indexes, "product", "product_id", "product_index"), ["category", "product_id"])
            .select("category", "user_id", "product_id", "user_index", "product_index",
                    F.col("rating").cast("float").alias("rating")))


def product_lookup(clean: DataFrame, indexes: DataFrame) -> DataFrame:
    """(category, product_index, product_id, title), one row per distinct title.

    The titles are de-duplicated before the join, so the join is dimension to dimension and
    no row repeats however many reviews a product has.
    """
    titles = clean.select("category", "product_id", "title").distinct()
    return titles.join(side_index(indexes, "product", "product_id", "product_index"),
                       ["category", "product_id"]).select("category", "product_index", "product_id", "title")


def user_lookup(clean: DataFrame, indexes: DataFrame) -> DataFrame:
    """(category, user_index, user_id, user_name), one row per distinct name."""
    names = clean.select("category", "user_id", "user_name").distinct()
    return names.join(side_index(indexes, "user", "user_id", "user_index"),
                      ["category", "user_id"]).select("category", "user_index", "user_id", "user_name")


_CLEAN = """clean AS (SELECT category, product_id, title, user_id, user_name, CAST(rating AS FLOAT) AS rating
    FROM reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))"""
_INDEXES = """counts AS (
    SELECT category, 'user' AS side, user_id AS id, COUNT(*) AS count FROM clean GROUP BY category, user_id
    UNION ALL
    SELECT category, 'product' AS side, product_id AS id, COUNT(*) AS count FROM clean GROUP BY category, product_id),
idx AS (SELECT category, side, id,
    CAST(row_number() OVER (PARTITION BY category, side ORDER BY count DESC, id ASC) - 1 AS INTEGER) AS index, count
    FROM counts)"""

RATING_INDEXES_SQL = f"WITH {_CLEAN}, {_INDEXES} SELECT category, side, id, index, count FROM idx"

INDEX_RATINGS_SQL = f"""WITH {_CLEAN}, {_INDEXES}
SELECT c.category, c.user_id, c.product_id, u.index AS user_index, p.index AS product_index, c.rating
FROM clean c
JOIN idx u ON u.category = c.category AND u.side = 'user' AND u.id = c.user_id
JOIN idx p ON p.category = c.category AND p.side = 'product' AND p.id = c.product_id
"""

PRODUCT_LOOKUP_SQL = f"""WITH {_CLEAN}, {_INDEXES}
SELECT DISTINCT c.category, p.index AS product_index, c.product_id, c.title
FROM clean c JOIN idx p ON p.category = c.category AND p.side = 'product' AND p.id = c.product_id
"""

USER_LOOKUP_SQL = f"""WITH {_CLEAN}, {_INDEXES}
SELECT DISTINCT c.category, u.index AS user_index, c.user_id, c.user_name
FROM clean c JOIN idx u ON u.category = c.category AND u.side = 'user' AND u.id = c.user_id
"""
