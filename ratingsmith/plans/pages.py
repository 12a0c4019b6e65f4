"""Serving whole dashboard pages in bulk, with the CSV exports each page offers.

Exports are written as headered CSV, one folder per file stem (`file_stem=<stem>`), by one
partitioned write per export kind rather than one job per file; `dashboard_csv_exports` puts
each page's stems under `page=user`, `page=product` and `page=global`. A stem folder may hold
several part files, each with the header, when its rows span tasks; reading the folder back
with a header gives the export. Stems follow the dashboard's download names:

* user page: `historique_{user}_{category}` (offered when the user has clean reviews) and
  `recommandations_{user}_{category}` (personal, or the popular list);
* product page: `produit_{product}_{category}` (offered when the product has clean reviews)
  and `similaires_{product}_{category}`;
* global page: `distribution_notes_{category}`, `top_produits_{category}` and
  `donnees_{category}`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.operators import cleaning, counts, history, rankings
from ratingsmith.plans import models
from ratingsmith.plans.requests import (
    histories_for,
    page_summaries,
    product_reviews_for,
    served_requests,
)
from ratingsmith.session import fresh_path, materialize, shuffle_partitions
from ratingsmith.sources import catalog as catalog_source
from ratingsmith.sources import csv as csv_io
from ratingsmith.sources import tables


#: Columns that only order an export's rows; files have no index column.
RUNNING_NUMBERS = ("position", "rank")


def _stem(prefix: str, *parts) -> F.Column:
    pieces = [F.lit(prefix)]
    for p in parts:
        pieces += [F.lit("_"), p]
    return F.concat(*pieces)


def _write(df: DataFrame, root: str, order: list[str]) -> DataFrame:
    """Writes `df` (with `file_stem` and `category`) and returns its row count per stem.

    The export is checkpointed first, so the CSV write and the row counts read the same
    computed rows instead of planning the export twice.
    """
    done = materialize(df)
    # Range partitioning on (stem, order) keeps each stem's rows together and in order, lets
    # many small stems share a task, and still splits a very large stem over several tasks.
    keys = ["file_stem", *order]
    data = (done.drop("category").repartitionByRange(shuffle_partitions(df.sparkSession), *keys)
            .sortWithinPartitions(*keys).drop(*RUNNING_NUMBERS))
    csv_io.export_groups(data, root, "file_stem")
    return done.groupBy("file_stem", "category").agg(F.count(F.lit(1)).alias("rows"))


def _selections(served: DataFrame) -> DataFrame:
    return served.select("category", "selected_id").distinct()


def user_exports(clean: DataFrame, served: DataFrame, rec: models.Recommender, root: str) -> DataFrame:
    """Writes the history and recommendation exports of the served user requests."""
    picks = _selections(served)
    hist = histories_for(clean, picks).withColumn("file_stem", _stem("historique", F.col("user_id"), F.col("category")))
    hist_counts = _write(hist.select("file_stem", "category", "position", *history.USER_HISTORY_COLUMNS),
                         root, ["position"])
    asks = picks.select("category", F.col("selected_id").alias("user_id"))
    recs = (models.personal_or_popular(rec, asks, ["category", "user_id"])
            .withColumn("file_stem", _stem("recommandations", F.col("user_id"), F.col("category"))))
    rec_counts = _write(recs.select("file_stem", "category", "rank", "product_id", "title", "score"), root, ["rank"])
    # A recommendation list may be empty (no popular products yet) and still be offered.
    offered = asks.select(_stem("recommandations", F.col("user_id"), F.col("category")).alias("file_stem"), "category")
    return hist_counts.unionByName(_with_zeros(offered, rec_counts, root, ["product_id", "title", "score"]))


def product_exports(clean: DataFrame, served: DataFrame, root: str) -> DataFrame:
    """Writes the product review and other-top-products exports of the served requests."""
    picks = _selections(served)
    revs = product_reviews_for(clean, picks).withColumn(
        "file_stem", _stem("produit", F.col("product_id"), F.col("category")))
    rev_counts = _write(revs.select("file_stem", "category", "position", *history.PRODUCT_REVIEW_COLUMNS),
                        root, ["position"])
    others = rankings.other_top_products(rankings.group_stats(clean), picks, "selected_id")
    sim = others.withColumn("file_stem", _stem("similaires", F.col("selected_id"), F.col("category")))
    sim_counts = _write(sim.select("file_stem", "category", "rank", *rankings.STAT_COLUMNS), root, ["rank"])
    offered = picks.select(_stem("similaires", F.col("selected_id"), F.col("category")).alias("file_stem"), "category")
    return rev_counts.unionByName(_with_zeros(offered, sim_counts, root, rankings.STAT_COLUMNS))


def global_exports(clean: DataFrame, raw: DataFrame, cats: DataFrame, root: str) -> DataFrame:
    """Writes the distribution, top products and sample exports of the given categories."""
    wanted = cats.select(F.col("category").alias("_gcat")).distinct()
    keep = F.broadcast(wanted)
    c = clean.join(keep, F.col("category") == F.col("_gcat"), "left_semi")
    r = raw.join(keep, F.col("category") == F.col("_gcat"), "left_semi")
    stars = cats.select("category").distinct().withColumn("rating", F.explode(F.sequence(F.lit(1), F.lit(5))))
    dist = (stars.join(counts.rating_distribution(r), ["category", "rating"], "left")
            .withColumn("count", F.coalesce(F.col("count"), F.lit(0).cast("bigint")))
            .withColumn("file_stem", _stem("distribution_notes", F.col("category"))))
    out = _write(dist.select("file_stem", "category", "rating", "count"), root, ["rating"])
    top = rankings.top_products(c).withColumn("file_stem", _stem("top_produits", F.col("category")))
    out = out.unionByName(_write(top.select("file_stem", "category", "rank", *rankings.STAT_COLUMNS), root, ["rank"]))
    sample = rankings.sample_reviews(c).withColumn("file_stem", _stem("donnees", F.col("category")))
    out = out.unionByName(_write(sample.select("file_stem", "category", "position", *rankings.SAMPLE_ORDER),
                                 root, ["position"]))
    for prefix, columns in [("top_produits", rankings.STAT_COLUMNS), ("donnees", rankings.SAMPLE_ORDER)]:
        offered = cats.select(_stem(prefix, F.col("category")).alias("file_stem"), "category").distinct()
        out = _with_zeros(offered, out, root, columns)
    return out


def _with_zeros(offered: DataFrame, written: DataFrame, root: str, columns: list[str]) -> DataFrame:
    """Row counts of every offered stem; one without rows gets a file that has the header alone."""
    empty = offered.join(written.select("file_stem"), "file_stem", "left_anti")
    csv_io.export_headers(empty.select("file_stem"), root, columns)
    filled = offered.join(written.select("file_stem", "rows"), "file_stem", "left")
    extra = written.join(offered.select("file_stem"), "file_stem", "left_anti")
    return (filled.select("file_stem", "category", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"))
            .unionByName(extra))


def _inputs(spark: SparkSession, tables_dir: str):
    raw = tables.reviews(spark, tables_dir)
    return raw, cleaning.clean_reviews(raw), tables.dashboard_requests(spark, tables_dir), tables.categories(
        spark, tables_dir)


def user_page_batch(spark: SparkSession, tables_dir: str, exports: str | None = None) -> DataFrame:
    """Summaries of every served user-page request; writes their history and recommendations."""
    _, clean, reqs, catalog = _inputs(spark, tables_dir)
    served = served_requests(reqs, catalog, "user", "selected_id")
    user_exports(clean, served, models.build_recommender(clean), exports or fresh_path(spark, "exports"))
    return page_summaries(clean, served, "user_id")


def product_page_batch(spark: SparkSession, tables_dir: str, exports: str | None = None) -> DataFrame:
    """Summaries of every served product-page request; writes their reviews and similar lists."""
    _, clean, reqs, catalog = _inputs(spark, tables_dir)
    served = served_requests(reqs, catalog, "product", "selected_id")
    product_exports(clean, served, exports or fresh_path(spark, "exports"))
    return page_summaries(clean, served, "product_id")


def stored_category_counts(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Users, products and ratings of every stored category, zeros for one without rows."""
    stored = catalog_source.stored_categories(catalog).select("category")
    figures = counts.global_counts(raw)
    return (stored.join(figures, "category", "left")
            .select("category", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                                  for c in ["users", "products", "ratings"]]))


def global_page_report(spark: SparkSession, tables_dir: str, exports: str | None = None) -> DataFrame:
    """Headline figures of every stored category; writes its distribution, top and sample exports."""
    raw, clean, _, catalog = _inputs(spark, tables_dir)
    stored = catalog_source.stored_categories(catalog).select("category")
    global_exports(clean, raw, stored, exports or fresh_path(spark, "exports"))
    return stored_category_counts(raw, catalog)


def dashboard_csv_exports(spark: SparkSession, tables_dir: str, exports: str | None = None) -> DataFrame:
    """Writes every export the dashboard offers for the logged requests; one row per file."""
    raw, clean, reqs, catalog = _inputs(spark, tables_dir)
    root = exports or fresh_path(spark, "exports")
    users = served_requests(reqs, catalog, "user", "selected_id")
    products = served_requests(reqs, catalog, "product", "selected_id")
    stored = catalog_source.stored_categories(catalog).select(F.col("category").alias("_stored"))
    global_cats = (reqs.where(F.col("page") == F.lit("global")).select("category").distinct()
                   .join(F.broadcast(stored), F.col("category") == F.col("_stored"), "left_semi"))
    rec = models.build_recommender(clean)
    # The three pages' exports are independent jobs, submitted from three driver threads. Each
    # writes under its own `page=` folder, since concurrent jobs must not share an output
    # folder's commit area.
    work = [
        lambda: user_exports(clean, users, rec, f"{root}/page=user"),
        lambda: product_exports(clean, products, f"{root}/page=product"),
        lambda: global_exports(clean, raw, global_cats, f"{root}/page=global"),
    ]
    with ThreadPoolExecutor(max_workers=len(work)) as pool:
        parts = list(pool.map(lambda job: job(), work))
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    path = fresh_path(spark, "export_report")
    report.write.parquet(path)
    return spark.read.parquet(path).select("file_stem", "category", "rows")


GLOBAL_PAGE_REPORT_SQL = """
WITH clean AS (SELECT * FROM reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL
               AND rating IS NOT NULL AND NOT isnan(rating))
SELECT c.category, COUNT(DISTINCT r.user_id) AS users, COUNT(DISTINCT r.product_id) AS products,
       COUNT(r.product_id) AS ratings
FROM categories c LEFT JOIN clean r ON r.category = c.category
WHERE c.table_path IS NOT NULL GROUP BY c.category
"""
