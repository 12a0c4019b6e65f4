"""Product rankings: top products, popular products, "similar" products and the data sample.

Rankings order (product_id, title) groups by mean rating descending, then rating count
descending, product id and title ascending, nulls last, text in code-point order. Top-k per
category is a `row_number` filter, which Spark plans with a partial `WindowGroupLimit` before
the shuffle, so each map task sends at most k rows per category however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.operators.numbering import number_within_groups
from ratingsmith.operators.selection import restrict
from ratingsmith.session import materialize


def rank_order() -> list[Column]:
    return [
        F.col("avg_rating").desc_nulls_last(),
        F.col("total_reviews").desc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
    ]
STAT_COLUMNS = ["product_id", "title", "total_reviews", "avg_rating"]

def group_stats(clean: DataFrame) -> DataFrame:
    """Rating count and mean per (category, product_id, title); a null title is one group."""
    return clean.groupBy("category", "product_id", "title").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
    )


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first `k` rows of each group in `order`, numbered 1.. in column `name`.

    For k up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default) each map task
    sends at most k rows of a group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(k))


def top_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated groups of each category, with no minimum number of ratings."""
    ranked = top_k(group_stats(clean), ["category"], rank_order(), k)
    return ranked.select("category", "rank", *STAT_COLUMNS)


def popular_products(clean: DataFrame, k: int = 10, min_reviews: int = 10) -> DataFrame:
    """The k best-rated groups among those with at least `min_reviews` ratings, by mean."""
    qualifying = group_stats(clean).where(F.col("total_reviews") >= F.lit(min_reviews))
    return top_k(qualifying, ["category"], rank_order(), k).select("category", "rank", *STAT_COLUMNS)


def other_top_products(stats: DataFrame, anchors: DataFrame, anchor_col: str, k: int = 10) -> DataFrame:
    """For each anchor row, the first k groups of its category whose product id differs.

    `anchors` holds `category` and `anchor_col` plus any columns to carry. Only the products
    of a category's own top k (its leaders) can change its list: an anchor outside them gets
    the plain top k. A leader with m groups (titles) removes at most m groups, so its list lies
    within the category's top k + M, where M is the most groups any leader has. The plan
    therefore ranks the groups once, keeps the top k + M per category (one small job finds M),
    and builds each leader's list from that short table. Every table broadcast here holds at
    most k + M or k * (k + M) rows per category, and no anchor is paired with more than k
    groups.
    """
    first = top_k(stats, ["category"], rank_order(), k)
    leaders = first.select(F.col("category").alias("_lcat"), F.col("product_id").alias("_excluded")).distinct()
    widest = (stats.join(F.broadcast(leaders), (F.col("category") == F.col("_lcat"))
                         & (F.col("product_id") == F.col("_excluded")))
              .groupBy("_lcat", "_excluded").count().agg(F.max("count")).collect()[0][0]) or 0
    wide = top_k(stats, ["category"], rank_order(), k + widest)
    top = wide.where(F.col("rank") <= F.lit(k))
    without = wide.join(
        F.broadcast(leaders),
        (F.col("category") == F.col("_lcat")) & (F.col("product_id") != F.col("_excluded")),
    ).select(F.col("_lcat").alias("category"), "_excluded", *STAT_COLUMNS)
    top_without = top_k(without, ["category", "_excluded"], rank_order(), k).select(
        F.col("category").alias("_lcat"), "_excluded", F.col("rank").alias("_rank"),
        *[F.col(c).alias(f"_{c}") for c in STAT_COLUMNS])
    plain_top = top.select(F.col("category").alias("_lcat"), F.col("rank").alias("_rank"),
                           *[F.col(c).alias(f"_{c}") for c in STAT_COLUMNS])

    is_leader = (F.col("category") == F.col("_lcat")) & (F.col(anchor_col) == F.col("_excluded"))
    leading = anchors.join(F.broadcast(leaders), is_leader, "left_semi")
    rest = anchors.join(F.broadcast(leaders), is_leader, "left_anti")

    carried = [F.col(c) for c in anchors.columns]
    picked = [F.col("_rank").alias("rank")] + [F.col(f"_{c}").alias(c) for c in STAT_COLUMNS]
    plain = rest.join(F.broadcast(plain_top), F.col("category") == F.col("_lcat")).select(*carried, *picked)
    special = leading.join(
        F.broadcast(top_without),
        (F.col("category") == F.col("_lcat")) & (F.col(anchor_col) == F.col("_excluded")),
    ).select(*carried, *picked)
    return plain.unionByName(special)


def similar_products(clean: DataFrame, k: int = 10, ids=None) -> DataFrame:
    """For every product of every category (or those in `ids`), the k best-rated groups of
    other products."""
    stats = group_stats(clean)
    anchors = restrict(clean, "product_id", ids).select(
        "category", F.col("product_id").alias("anchor_product_id")).distinct()
    out = other_top_products(stats, anchors, "anchor_product_id", k)
    return out.select("category", "anchor_product_id", "rank", *STAT_COLUMNS)


SAMPLE_ORDER = ["product_id", "title", "price", "user_id", "user_name", "helpfulness", "rating",
                "review_time", "review_summary", "review_text"]


def sample_cut_offs(clean: DataFrame, n: int) -> DataFrame:
    """(category, last_product): the product, in id order, that holds each category's n-th row.

    Null for a category with fewer rows. Products are numbered in range partitions; the first n
    of a category hold at least n rows, so only their counts are summed up in one place.
    """
    counts = clean.groupBy("category", "product_id").agg(F.count(F.lit(1)).alias("rows"))
    first = number_within_groups(counts, ["category"], [F.asc("product_id")], name="place", strategy="range").where(
        F.col("place") <= F.lit(n))
    so_far = first.withColumn("so_far", F.sum("rows").over(Window.partitionBy("category").orderBy("place")))
    return so_far.groupBy("category").agg(F.min(F.when(F.col("so_far") >= n, F.col("product_id"))).alias("last_product"))


def sample_candidates(clean: DataFrame, n: int) -> DataFrame:
    """The rows of products up to each category's cut-off; the others are dropped where they are read."""
    cut_offs = materialize(sample_cut_offs(clean, n))
    return clean.join(F.broadcast(cut_offs), "category").where(
        F.col("last_product").isNull() | (F.col("product_id") <= F.col("last_product"))).drop("last_product")


def sample_reviews(clean: DataFrame, n: int = 10000) -> DataFrame:
    """Up to n clean rows per category: the first n in the order of all ten columns.

    Little more than the sample is sorted. If the product at the cut-off is very large, its
    category is sorted in range partitions.
    """
    order = [F.col(c).asc_nulls_last() for c in SAMPLE_ORDER]
    return number_within_groups(sample_candidates(clean, n), ["category"], order).where(
        F.col("position") <= F.lit(n)).select("category", "position", *SAMPLE_ORDER)


_CLEAN = """clean AS (SELECT category, product_id, title, price, user_id, user_name, helpfulness,
        CAST(rating AS FLOAT) AS rating, review_time, review_summary, review_text FROM reviews
        WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))"""
_STATS = """stats AS (SELECT category, product_id, title, COUNT(*) AS total_reviews,
        AVG(CAST(rating AS DOUBLE)) AS avg_rating FROM clean GROUP BY category, product_id, title)"""
_ORDER = "avg_rating DESC NULLS LAST, total_reviews DESC NULLS LAST, product_id ASC NULLS LAST, title ASC NULLS LAST"

TOP_PRODUCTS_SQL = f"""
WITH {_CLEAN}, {_STATS},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY {_ORDER}) AS INTEGER) AS rank FROM stats)
SELECT category, rank, product_id, title, total_reviews, avg_rating FROM ranked WHERE rank <= 10
"""

POPULAR_PRODUCTS_SQL = f"""
WITH {_CLEAN}, {_STATS},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY {_ORDER}) AS INTEGER) AS rank
           FROM stats WHERE total_reviews >= 10)
SELECT category, rank, product_id, title, total_reviews, avg_rating FROM ranked WHERE rank <= 10
"""

SIMILAR_PRODUCTS_SQL = f"""
WITH {_CLEAN}, {_STATS},
anchors AS (SELECT DISTINCT category, product_id AS anchor_product_id FROM clean),
pairs AS (SELECT a.category, a.anchor_product_id, s.product_id, s.title, s.total_reviews, s.avg_rating
          FROM anchors a JOIN stats s ON a.category = s.category AND s.product_id <> a.anchor_product_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category, anchor_product_id ORDER BY {_ORDER}) AS INTEGER) AS rank
           FROM pairs)
SELECT category, anchor_product_id, rank, product_id, title, total_reviews, avg_rating FROM ranked WHERE rank <= 10
"""

SAMPLE_REVIEWS_SQL = f"""
WITH {_CLEAN},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY
    product_id ASC NULLS LAST, title ASC NULLS LAST, price ASC NULLS LAST, user_id ASC NULLS LAST,
    user_name ASC NULLS LAST, helpfulness ASC NULLS LAST, rating ASC NULLS LAST, review_time ASC NULLS LAST,
    review_summary ASC NULLS LAST, review_text ASC NULLS LAST) AS INTEGER) AS position FROM clean)
SELECT category, position, product_id, title, price, user_id, user_name, helpfulness, rating, review_time,
       review_summary, review_text FROM ranked WHERE position <= 10000
"""
