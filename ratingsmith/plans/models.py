"""Training, saving, reusing and serving the per-category recommenders.

A category's model is valid only with the index tables it was trained on, and those follow
from the category's clean reviews. Each category's clean reviews get a fingerprint (row count
and the sum of a 64-bit hash of every row, summed as a 38-digit decimal so it cannot overflow),
and a trained model is registered under it. A later job over unchanged data reuses the model;
a category whose rows changed is retrained alone. A saved store keeps the same fingerprints next
to each model, its index tables and lookups.
"""

from __future__ import annotations

import re
from collections import OrderedDict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.operators import cleaning, folding, indexing, rankings, recommender, scoring
from ratingsmith.operators.numbering import number_within_groups
from ratingsmith.plans.requests import served_requests
from ratingsmith.schema import REVIEW_COLUMNS
from ratingsmith.session import fresh_path, materialize
from ratingsmith.sources import catalog as catalog_source
from ratingsmith.sources import tables

class _Recent(OrderedDict):
    """A mapping that keeps only its `limit` most recently used entries, so a long-running
    process does not hold every model version it ever trained."""

    def __init__(self, limit: int):
        super().__init__()
        self.limit = limit

    def __getitem__(self, key):
        value = super().__getitem__(key)
        self.move_to_end(key)
        return value

    def __setitem__(self, key, value):
        super().__setitem__(key, value)
        self.move_to_end(key)
        while len(self) > self.limit:
            self.popitem(last=False)


# Keys of all three begin with the Spark application, whose end also ends what they hold.
# Models trained in this process, by (category, rows, digest): see the module docstring.
_TRAINED: _Recent = _Recent(64)
# Checkpointed index tables, by the fingerprints of all categories they cover.
_INDEXES: _Recent = _Recent(8)
# Checkpointed top-k lists of every user, by model fingerprints and k.
_LISTS: _Recent = _Recent(8)


RATING_COLUMNS = ("category", "user_index", "product_index", "rating")
#: Settings that are tried at the same time, so that the last steps of one leave no cores idle.
SETTINGS_AT_ONCE = 2
LABELLED_SCHEMA = "category string, user_id string, rank int, product_id string, title string, score double"


@dataclass
class Recommender:
    clean: DataFrame
    indexes: DataFrame
    models: dict[str, ALSModel]
    fingerprints: dict[str, tuple]

    def product_lookup(self) -> DataFrame:
        return indexing.product_lookup(self.clean, self.indexes)

    def user_lookup(self) -> DataFrame:
        return indexing.user_lookup(self.clean, self.indexes)

    def user_index(self) -> DataFrame:
        return indexing.side_index(self.indexes, "user", "user_id", "user_index")


@dataclass
class SavedRecommender:
    """A recommender read back from its store; it needs none of the reviews it was trained on."""

    indexes: DataFrame
    models: dict[str, ALSModel]
    lookup: DataFrame

    def product_lookup(self) -> DataFrame:
        return self.lookup

    def user_index(self) -> DataFrame:
        return indexing.side_index(self.indexes, "user", "user_id", "user_index")


def fingerprints(clean: DataFrame) -> dict[str, tuple]:
    """(rows, digest) per category of `clean`; one small aggregation, one row per category."""
    # The hash skips nulls, so each column's null flag is hashed too.
    row = [*REVIEW_COLUMNS, *[F.col(c).isNull() for c in REVIEW_COLUMNS]]
    digest = F.sum(F.xxhash64(*row).cast("decimal(38,0)"))
    rows = clean.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest")).collect()
    return {r["category"]: (r["rows"], str(r["digest"])) for r in rows}


def build_recommender(clean: DataFrame, only: set[str] | None = None, reuse: bool = True,
                      prints: dict[str, tuple] | None = None) -> Recommender:
    """Index tables and one fitted model per category of `clean` (or of `only`).

    `prints` are the fingerprints of `clean`, where the caller has them.
    """
    prints = fingerprints(clean) if prints is None else prints
    app = clean.sparkSession.sparkContext.applicationId
    whole = (app, *sorted(prints.items()))
    if not (reuse and whole in _INDEXES):
        _INDEXES[whole] = materialize(indexing.rating_indexes(clean))
    indexes = _INDEXES[whole]
    if only is not None:
        prints = {c: fp for c, fp in prints.items() if c in only}
    key = {c: (app, c, *fp) for c, fp in prints.items()}
    # Held here too, since the registry may be smaller than the number of categories.
    fitted = {c: _TRAINED[key[c]] for c in prints if reuse and key[c] in _TRAINED}
    todo = {c: prints[c][0] for c in prints if c not in fitted}
    if todo:
        indexed = indexing.index_ratings(clean.where(F.col("category").isin(list(todo))), indexes)
        for c, model in recommender.train_models(indexed, todo).items():
            fitted[c] = _TRAINED[key[c]] = model
    return Recommender(clean, indexes, fitted, prints)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_reviews(tables.reviews(spark, tables_dir))


def all_lists(rec: Recommender, k: int = 10) -> DataFrame | None:
    """Every user's top-k list, scored once per model version and checkpointed; None without models."""
    if not rec.models:
        return None
    # The model objects are part of the key: a forced retrain on the same rows is scored anew.
    fitted = tuple(sorted((c, id(m)) for c, m in rec.models.items()))
    key = (rec.clean.sparkSession.sparkContext.applicationId, tuple(sorted(rec.fingerprints.items())), fitted, k)
    if key not in _LISTS:
        _LISTS[key] = materialize(recommender.recommendation_lists(rec.models, None, k))
    return _LISTS[key]


def labelled_recommendations(rec: Recommender, users: DataFrame | None = None, k: int = 10) -> DataFrame:
    """(category, user_id, rank, product_id, title, score) for the given or all users."""
    idx = rec.user_index()
    spark = idx.sparkSession
    if users is None:
        lists = all_lists(rec, k)
    else:
        # Only these users are scored; the models read the selection once for each category.
        wanted = materialize(users.join(idx, ["category", "user_id"]).select("category", "user_index"))
        lists = recommender.recommendation_lists(rec.models, wanted, k)
    if lists is None:
        return spark.createDataFrame([], LABELLED_SCHEMA)
    labelled = recommender.label_recommendations(lists, rec.product_lookup())
    return labelled.join(idx, ["category", "user_index"]).select(
        "category", "user_id", "rank", "product_id", "title", "score")


def train_als(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """User and product factors of every category's model, saved with the index tables it needs."""
    rec = build_recommender(_clean(spark, tables_dir))
    save_recommender(rec, store or fresh_path(spark, "recommenders"))
    return recommender.factors(rec.models)


def recommend_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each indexed user's top 10 products by predicted rating, unrounded."""
    rec = build_recommender(_clean(spark, tables_dir))
    return recommender.flatten(all_lists(rec)).select(
        "category", "user_index", "rank", "product_index", "score")


def recommend_all_users(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Labelled top 10 for every reviewer, written as one table per category."""
    rec = build_recommender(_clean(spark, tables_dir))
    path = output or fresh_path(spark, "recommendations")
    labelled_recommendations(rec).write.mode("overwrite").partitionBy("category").parquet(path)
    return spark.read.schema(LABELLED_SCHEMA).parquet(path)


def personal_or_popular(rec: Recommender | SavedRecommender | None, requests: DataFrame, key: list[str],
                        k: int = 10, clean: DataFrame | None = None) -> DataFrame:
    """Recommendations for (key..., category, user_id) requests with the popular fallback.

    The popular lists come from the reviews in `clean`, by default those behind the model.
    Without a model (`rec` is None) everyone gets the popular list.
    """
    clean = rec.clean if clean is None else clean
    users = requests.select("category", "user_id").distinct()
    if rec is None or not rec.models:
        personal = requests.sparkSession.createDataFrame([], LABELLED_SCHEMA)
    else:
        # Checkpointed once: the fallback split and the join both read the scored lists.
        personal = materialize(labelled_recommendations(rec, users, k))
    popular = rankings.popular_products(clean, k)
    return recommender.with_fallback(requests, personal, popular, key)


def recommend_with_fallback(spark: SparkSession, tables_dir: str, category: str | None = None,
                            ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Personal recommendations for known reviewers of a category, the popular list otherwise.

    `ids` is a list of user ids, a one-column DataFrame of them, or None for every reviewer
    of the category; `category` defaults to the first one with clean reviews, in name order.
    """
    clean = _clean(spark, tables_dir)
    name = category if category is not None else clean.agg(F.min("category")).first()[0]
    clean = clean.where(F.col("category") == F.lit(name))
    if ids is None:
        users = clean.select("user_id").distinct()
    elif isinstance(ids, DataFrame):
        users = ids.select(F.col(ids.columns[0]).alias("user_id")).distinct()
    else:
        users = spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], "user_id string")
    requests = users.withColumn("category", F.lit(name))
    rec = build_recommender(clean)
    return personal_or_popular(rec, requests, ["user_id"]).select(
        "user_id", "rank", "product_id", "title", "score", "source")


def _recommendation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    served = served_requests(tables.dashboard_requests(spark, tables_dir), tables.categories(spark, tables_dir),
                             "user", "selected_id")
    return served.select("request_id", "category", F.col("selected_id").alias("user_id"))


def request_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each served user-page request with personal or popular recommendations."""
    rec = build_recommender(_clean(spark, tables_dir))
    return personal_or_popular(rec, _recommendation_requests(spark, tables_dir), ["request_id"]).select(
        "request_id", "rank", "product_id", "title", "score", "source")


def recommend_from_saved_models(spark: SparkSession, tables_dir: str, trained_until: int = 1_262_304_000,
                                store: str | None = None) -> DataFrame:
    """Answers user-page requests from recommenders saved before the newest reviews came in.

    Models are trained on reviews older than `trained_until` (Unix seconds) and saved, unless
    `store` holds some already. Requests are answered from the store alone; reviewers it does
    not know get the popular list over all reviews.
    """
    root = store or fresh_path(spark, "recommenders")
    if not saved_fingerprints(spark, root):
        older = stored_clean(spark, tables_dir).where(F.col("review_time") < F.lit(trained_until))
        save_recommender(build_recommender(older), root)
    return personal_or_popular(load_recommender(spark, root), _recommendation_requests(spark, tables_dir),
                               ["request_id"], clean=_clean(spark, tables_dir)).select(
        "request_id", "rank", "product_id", "title", "score", "source")


def _held_out_split(clean: DataFrame) -> DataFrame:
    """Clean ratings with `held_out`: every fifth pair of user and product, in the order of their
    ids, is held out with all its ratings."""
    clean = clean.select("category", "user_id", "product_id", "rating")
    pairs = number_within_groups(clean.select("category", "user_id", "product_id").distinct(), ["category"],
                                 [F.col("user_id").asc(), F.col("product_id").asc()])
    return materialize(clean.join(pairs, ["category", "user_id", "product_id"])
                       .withColumn("held_out", F.col("position") % 5 == 0))


def _indexed_held_out(split: DataFrame, indexes: DataFrame) -> DataFrame:
    """RATING_COLUMNS of the held-out ratings whose user and product are in `indexes`."""
    return (split.where("held_out").join(indexing.side_index(indexes, "user", "user_id", "user_index"), ["category", "user_id"])
            .join(indexing.side_index(indexes, "product", "product_id", "product_index"), ["category", "product_id"])
            .select(*RATING_COLUMNS))


def _held_out_guesses(held_out: DataFrame, models: dict[str, ALSModel]) -> DataFrame:
    """(category, rating, guess) for the indexed held-out ratings whose user and product the models know."""
    factors = recommender.factors(models)
    users, products = [factors.where(F.col("side") == F.lit(side)).select(
        "category", F.col("index").alias(f"{side}_index"), F.col("features").alias(side)) for side in ("user", "product")]
    product = F.zip_with("user", "product", lambda a, b: a.cast("double") * b)
    return (held_out.join(users, ["category", "user_index"]).join(products, ["category", "product_index"])
            .select("category", "rating", F.aggregate(product, F.lit(0.0), lambda total, x: total + x).alias("guess")))


def _root_mean_square(guess: str):
    return F.sqrt(F.avg(F.pow(F.col("rating") - F.col(guess), 2)))


def recommendation_holdout_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's error on ratings its model has not seen, next to guessing the mean rating.

    Every fifth pair of user and product is held out. Pairs whose user or product has no other
    ratings cannot be scored.
    """
    split = _held_out_split(_clean(spark, tables_dir))
    training = split.where("NOT held_out")
    indexes = materialize(indexing.rating_indexes(training))
    models = recommender.train_models(indexing.index_ratings(training, indexes))
    sizes = split.groupBy("category").agg(
        F.count_if(~F.col("held_out")).alias("train_rows"), F.count_if("held_out").alias("held_out_rows"),
        F.avg(F.when(~F.col("held_out"), F.col("rating").cast("double"))).alias("mean"))
    scored = spark.createDataFrame([], "category string, scored_rows long, rmse double, baseline_rmse double")
    if models:
        guesses = _held_out_guesses(_indexed_held_out(split, indexes), models).join(F.broadcast(sizes.select("category", "mean")), "category")
        scored = guesses.groupBy("category").agg(
            F.count(F.lit(1)).alias("scored_rows"), _root_mean_square("guess").alias("rmse"),
            _root_mean_square("mean").alias("baseline_rmse"))
    return sizes.join(scored, "category", "left").select(
        "category", "train_rows", "held_out_rows", F.coalesce("scored_rows", F.lit(0)).cast("bigint").alias("scored_rows"),
        "rmse", "baseline_rmse")


def tune_recommender(spark: SparkSession, tables_dir: str, ranks: tuple[int, ...] = (10, 20),
                     regularizations: tuple[float, ...] = (0.1, 0.2, 0.4), store: str | None = None) -> DataFrame:
    """Tries settings on held-out ratings, then trains and saves each category's model with its best.

    Returns every category's error with each pair of rank and regularization, and which one was
    chosen: the lowest error, then the lower rank, then the larger regularization. The standard
    settings are always tried, and stay where nothing can be scored.
    """
    usual = (recommender.ALS_PARAMS["rank"], recommender.ALS_PARAMS["regParam"])
    settings = sorted({usual, *[(rank, reg) for rank in ranks for reg in regularizations]})
    clean = _clean(spark, tables_dir)
    split = _held_out_split(clean)
    training = split.where("NOT held_out")
    indexes = materialize(indexing.rating_indexes(training))
    indexed = materialize(indexing.index_ratings(training, indexes).select(*RATING_COLUMNS))
    counts = recommender.rating_counts(indexed)
    held_out = materialize(_indexed_held_out(split, indexes))
    prints = fingerprints(clean)

    def held_out_errors(setting: tuple[int, float]) -> dict[tuple, tuple]:
        rank, reg = setting
        models = recommender.fit_models(indexed, counts, rank=rank, regParam=reg)
        if not models:
            return {}
        rows = _held_out_guesses(held_out, models).groupBy("category").agg(
            F.count(F.lit(1)).alias("rows"), _root_mean_square("guess").alias("rmse")).collect()
        return {(row["category"], rank, reg): (row["rows"], row["rmse"]) for row in rows}

    errors = {}
    with ThreadPoolExecutor(max_workers=SETTINGS_AT_ONCE) as pool:
        for found in pool.map(held_out_errors, settings):
            errors |= found

    best = {}
    for name in prints:
        tried = [(errors[name, rank, reg][1], rank, -reg) for rank, reg in settings if (name, rank, reg) in errors]
        best[name] = (min(tried)[1], -min(tried)[2]) if tried else usual
    if prints:
        whole = materialize(indexing.rating_indexes(clean))
        ratings = materialize(indexing.index_ratings(clean, whole).select(*RATING_COLUMNS))
        final = {}
        for rank, reg in sorted(set(best.values())):
            sizes = {name: prints[name][0] for name in prints if best[name] == (rank, reg)}
            final |= recommender.fit_models(ratings, sizes, rank=rank, regParam=reg)
        save_recommender(Recommender(clean, whole, final, prints), store or fresh_path(spark, "recommenders"))
    rows = [(name, rank, reg, *errors.get((name, rank, reg), (0, None)), best[name] == (rank, reg))
            for name in sorted(prints) for rank, reg in settings]
    return spark.createDataFrame(rows, "category string, model_rank int, regularization double, scored_rows long, "
                                       "rmse double, chosen boolean")


def recommend_new_reviewers(spark: SparkSession, tables_dir: str, trained_until: int = 1_262_304_000,
                            store: str | None = None) -> DataFrame:
    """Personal top 10 for reviewers who came after the models were trained, without training again.

    Models are trained on reviews older than `trained_until` (Unix seconds) and saved, unless `store`
    holds some already. Each later reviewer's factors are fitted to their own ratings of products that
    the saved model knows; reviewers without any get no list.
    """
    root = store or fresh_path(spark, "recommenders")
    clean = _clean(spark, tables_dir)
    if not saved_fingerprints(spark, root):
        older = clean.where(F.col("review_time") < F.lit(trained_until))
        save_recommender(build_recommender(older), root)
    saved = load_recommender(spark, root)
    if saved is None:
        return spark.createDataFrame([], LABELLED_SCHEMA)
    products = recommender.factors(saved.models).where("side = 'product'").select(
        "category", F.col("index").alias("product_index"), "features")
    known = products.join(indexing.side_index(saved.indexes, "product", "product_id", "product_index"),
                          ["category", "product_index"])
    ratings = (clean.select("category", "user_id", "product_id", "rating")
               .join(saved.user_index(), ["category", "user_id"], "left_anti")
               .join(known, ["category", "product_id"]).select("category", "user_id", "rating", "features"))
    largest = max(model.rank for model in saved.models.values())
    users = materialize(folding.fit_users(ratings, largest, recommender.ALS_PARAMS["regParam"]))
    lists = scoring.best_products(users, products, key="user_id")
    return recommender.label_recommendations(lists, saved.product_lookup(), "user_id").select(
        "category", "user_id", "rank", "product_id", "title", "score")


def _encode(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", lambda m: f"~{ord(m.group()):04x}", name)


def save_recommender(rec: Recommender, root: str, categories: set[str] | None = None) -> None:
    """Saves models, index tables, lookups and fingerprints of `categories` (default all).

    Tables are partitioned by category and written with dynamic partition overwrite, so
    saving some categories leaves the others' files untouched.
    """
    spark = rec.clean.sparkSession
    cats = set(rec.models) if categories is None else categories
    with ThreadPoolExecutor(max_workers=max(1, min(4, len(cats)))) as pool:
        list(pool.map(lambda c: rec.models[c].write().overwrite().save(f"{root}/models/{_encode(c)}"), sorted(cats)))
    keep = F.col("category").isin(sorted(cats))

    def put(df: DataFrame, name: str) -> None:
        (df.where(keep).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("category").parquet(f"{root}/{name}"))

    put(rec.indexes, "indexes")
    put(rec.product_lookup(), "product_lookup")
    put(rec.user_lookup(), "user_lookup")
    prints = [(c, rec.fingerprints[c][0], rec.fingerprints[c][1]) for c in sorted(cats)]
    put(spark.createDataFrame(prints, "category string, rows long, digest string"), "fingerprints")


def saved_fingerprints(spark: SparkSession, root: str) -> dict[str, tuple]:
    rows = tables.read_written(spark, f"{root}/fingerprints")
    return {} if rows is None else {r["category"]: (r["rows"], r["digest"]) for r in rows.collect()}


def load_model(root: str, category: str) -> ALSModel:
    return ALSModel.load(f"{root}/models/{_encode(category)}")


def load_recommender(spark: SparkSession, root: str) -> SavedRecommender | None:
    """The recommenders that `save_recommender` wrote under `root`; None if it holds none."""
    categories = sorted(saved_fingerprints(spark, root))
    if not categories:
        return None
    with ThreadPoolExecutor(max_workers=min(4, len(categories))) as pool:
        models = dict(zip(categories, pool.map(lambda c: load_model(root, c), categories), strict=True))
    indexes = spark.read.schema("side string, id string, index int, count long, category string").parquet(f"{root}/indexes")
    lookup = spark.read.schema("product_index int, product_id string, title string, category string").parquet(
        f"{root}/product_lookup")
    return SavedRecommender(indexes, models, lookup)


def stored_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews of the categories the catalog lists with a stored table."""
    stored = catalog_source.stored_categories(tables.categories(spark, tables_dir)).select(
        F.col("category").alias("_stored"))
    return _clean(spark, tables_dir).join(F.broadcast(stored), F.col("category") == F.col("_stored"), "left_semi")


def model_rows(rec: Recommender) -> DataFrame:
    """(category, side, id, index, name, features): every indexed id with its factors."""
    facts = recommender.factors(rec.models)
    names_u = rec.clean.groupBy("category", F.col("user_id").alias("id")).agg(F.min("user_name").alias("name"))
    names_p = rec.clean.groupBy("category", F.col("product_id").alias("id")).agg(F.min("title").alias("name"))
    names = (names_u.withColumn("side", F.lit("user"))
             .unionByName(names_p.withColumn("side", F.lit("product"))))
    return (rec.indexes.join(names, ["category", "side", "id"])
            .join(facts, ["category", "side", "index"])
            .select("category", "side", "id", "index", "name", "features"))


def train_recommender(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Trains every stored category's model and saves it with its index tables and lookups."""
    rec = build_recommender(stored_clean(spark, tables_dir))
    root = store or fresh_path(spark, "recommenders")
    save_recommender(rec, root)
    return model_rows(rec)


def retrain_changed_categories(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Retrains and resaves only the categories whose clean reviews changed since their model.

    Returns one row per stored category: its status (`retrained`, `trained` for a category
    the store did not hold, or `unchanged`), clean rows and fingerprint digest.
    """
    root = store or fresh_path(spark, "recommenders")
    clean = stored_clean(spark, tables_dir)
    current = fingerprints(clean)
    saved = saved_fingerprints(spark, root)
    changed = {c for c, fp in current.items() if saved.get(c) != fp}
    if changed:
        # A model registered under the same fingerprint was trained on identical rows.
        rec = build_recommender(clean, only=changed, prints=current)
        save_recommender(rec, root, changed)
    status = [(c, "unchanged" if c not in changed else ("retrained" if c in saved else "trained"),
               current[c][0], current[c][1]) for c in sorted(current)]
    return spark.createDataFrame(status, "category string, status string, rows long, digest string")
