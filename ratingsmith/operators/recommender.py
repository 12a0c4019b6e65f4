"""Per-category ALS recommender: training, top-k scoring, labelling and the popular fallback.

Each category gets its own explicit-feedback, non-negative ALS model (rank 10, 15 iterations,
regularization 0.1, fixed seed) trained on all its clean ratings, repeats included. Separate
models keep scoring inside a category and let a changed category be retrained alone. MLlib
distributes each fit over user and item blocks, so a category holding a third of all ratings
is still trained by many tasks; the block count grows with the category's rating count.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions import round_half_even
from ratingsmith.operators.scoring import best_products
from ratingsmith.session import materialize, shuffle_partitions

ALS_PARAMS = {
    "rank": 10,
    "maxIter": 15,
    "regParam": 0.1,
    "nonnegative": True,
    "implicitPrefs": False,
    "coldStartStrategy": "drop",
    "seed": 20240601,
}
# Ratings per ALS block; a category gets one block per this many ratings, up to the
# session's shuffle partitions.
RATINGS_PER_BLOCK = 100_000
# Categories trained at the same time; each fit is itself distributed.
CONCURRENT_FITS = 8


def block_count(ratings: int, most: int) -> int:
    """Blocks of users, and of products, that a category's ratings are dealt into; each is a task of every step."""
    return max(1, min(most, math.ceil(ratings / RATINGS_PER_BLOCK)))


def _als(blocks: int, **params) -> ALS:
    settings = {**ALS_PARAMS, **params}
    return ALS(userCol="user_index", itemCol="product_index", ratingCol="rating",
               numUserBlocks=blocks, numItemBlocks=blocks, **settings)


def train_models(indexed: DataFrame, categories: dict[str, int] | None = None, **params) -> dict[str, ALSModel]:
    """Fits one model per category of `indexed` (category, user_index, product_index, rating).

    `categories` maps the categories to train to their rating counts; by default every
    category of `indexed` is trained. Fits run concurrently from driver threads, a bounded
    number since the catalog is small and fixed.
    """
    data = materialize(indexed.select("category", "user_index", "product_index", "rating"))
    return fit_models(data, rating_counts(data) if categories is None else categories, **params)


def rating_counts(indexed: DataFrame) -> dict[str, int]:
    """The number of ratings of each category."""
    return {r["category"]: r["count"] for r in indexed.groupBy("category").count().collect()}


def fit_models(data: DataFrame, categories: dict[str, int], **params) -> dict[str, ALSModel]:
    """What `train_models` does, for `data` that is materialized already and may serve several calls."""
    parts = shuffle_partitions(data.sparkSession)

    def fit(item):
        name, rows = item
        subset = data.where(F.col("category") == F.lit(name))
        return name, _als(block_count(rows, parts), **params).fit(subset)

    todo = sorted(categories.items(), key=lambda kv: -kv[1])
    if not todo:
        return {}
    with ThreadPoolExecutor(max_workers=min(CONCURRENT_FITS, len(todo))) as pool:
        return dict(pool.map(fit, todo))


def train_als(indexed: DataFrame, **params) -> dict[str, ALSModel]:
    """One fitted model per category of `indexed`; keyword arguments override the ALS settings."""
    return train_models(indexed, **params)


def recommend(models: dict[str, ALSModel], users: DataFrame | None = None, k: int = 10) -> DataFrame | None:
    """Each given (or every) user's top k products by predicted rating, as lists per user.

    `users` holds (category, user_index); products already rated are not excluded and scores
    are not clamped.
    """
    return recommendation_lists(models, users, k)


def _per_category(models: dict[str, ALSModel], build) -> DataFrame | None:
    frames = [build(name, model).withColumn("category", F.lit(name)) for name, model in sorted(models.items())]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def factors(models: dict[str, ALSModel]) -> DataFrame | None:
    """(category, side, index, features) for every user and product of every model."""
    def build(_, model):
        users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").alias("index"), "features")
        items = model.itemFactors.select(F.lit("product").alias("side"), F.col("id").alias("index"), "features")
        return users.unionByName(items)
    out = _per_category(models, build)
    return None if out is None else out.select("category", "side", "index", "features")


def recommendation_lists(models: dict[str, ALSModel], users: DataFrame | None = None, k: int = 10) -> DataFrame | None:
    """(category, user_index, recommendations) with each user's top k by predicted rating.

    `users` (category, user_index) restricts scoring to those users; by default every user
    of every model is scored. See `scoring` for how most pairs are passed over.
    """
    every = factors(models)
    if every is None:
        return None
    sides = {side: every.where(F.col("side") == F.lit(side)).select("category", F.col("index").alias(f"{side}_index"), "features")
             for side in ("user", "product")}
    if users is not None:
        sides["user"] = sides["user"].join(users, ["category", "user_index"], "left_semi")
    return best_products(sides["user"], sides["product"], k)


def flatten(lists: DataFrame, key: str = "user_index") -> DataFrame:
    """One row per list element: category, key, rank (1-based position), product_index, score."""
    item = F.posexplode("recommendations").alias("pos", "item")
    return lists.select("category", key, item).select(
        "category", key, (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("item.product_index").alias("product_index"), F.col("item.rating").alias("score"))


def one_title_per_index(lookup: DataFrame) -> DataFrame:
    """The product lookup reduced to one row per index, with the smallest title."""
    return lookup.groupBy("category", "product_index").agg(
        F.min("product_id").alias("product_id"), F.min("title").alias("title"))


def label_recommendations(lists: DataFrame, lookup: DataFrame, key: str = "user_index") -> DataFrame:
    """Flattened lists labelled with product id, one title and a score rounded to two places.

    Elements whose index the lookup lacks are dropped and leave gaps in the ranks.
    """
    flat = flatten(lists, key)
    return (flat.join(one_title_per_index(lookup), ["category", "product_index"])
            .select("category", key, "rank", "product_id", "title",
                    round_half_even(F.col("score").cast("double"), 2).alias("score")))


def popular_fallback(popular: DataFrame) -> DataFrame:
    """The popular list as recommendation rows: score is the mean rating rounded to two places."""
    return popular.select("category", "rank", "product_id", "title",
                          round_half_even(F.col("avg_rating"), 2).alias("score"))


def with_fallback(requests: DataFrame, personal: DataFrame, popular: DataFrame, key: list[str]) -> DataFrame:
    """Personal rows for requests that have them, the category's popular list for the rest.

    `requests` holds `key`, `category` and `user_id`; `personal` holds (category, user_id, rank,
    product_id, title, score). Requests are split with semi and anti joins on whether their
    user has personal rows; the popular list is at most k rows per category, so joining it
    by category is a broadcast of a bounded table.
    """
    known = personal.select(F.col("category").alias("_kcat"), F.col("user_id").alias("_kuser")).distinct()
    is_known = (F.col("category") == F.col("_kcat")) & (F.col("user_id") == F.col("_kuser"))
    mine = requests.join(known, is_known, "left_semi")
    others = requests.join(known, is_known, "left_anti")
    als_rows = (mine.join(personal.withColumnRenamed("category", "_pcat").withColumnRenamed("user_id", "_puser"),
                          (F.col("category") == F.col("_pcat")) & (F.col("user_id") == F.col("_puser")))
                .select(*key, "rank", "product_id", "title", "score", F.lit("als").alias("source")))
    pop = popular_fallback(popular).withColumnRenamed("category", "_pcat")
    pop_rows = (others.join(F.broadcast(pop), F.col("category") == F.col("_pcat"))
                .select(*key, "rank", "product_id", "title", "score", F.lit("popular").alias("source")))
    return als_rows.unionByName(pop_rows)
