"""Batch jobs over a folder of stored tables.

Each job takes a session and the folder holding `reviews.parquet`, `categories.parquet`,
`dump_lines.parquet`, `dump_files.parquet` and `dashboard_requests.parquet`, and returns a
DataFrame over the whole tables. The jobs are thin: the work is in `ratingsmith.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsmith.operators import (
    cleaning,
    counts,
    directory,
    history,
    indexing,
    keywords,
    rankings,
    related,
    summaries,
    trends,
)
from ratingsmith.sources import catalog as catalog_source
from ratingsmith.sources import tables


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_reviews(tables.reviews(spark, tables_dir))


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with both ids and a real rating, rating as a float."""
    return clean(spark, tables_dir)


def review_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored review with its display date."""
    return cleaning.review_dates(tables.reviews(spark, tables_dir))


def duplicate_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reviews that occur more than once; cleaning keeps them, so they count in every mean."""
    return cleaning.repeated_reviews(tables.reviews(spark, tables_dir))


def global_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.global_counts(tables.reviews(spark, tables_dir))


def overall_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.overall_counts(tables.reviews(spark, tables_dir))


def approx_global_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.global_counts(tables.reviews(spark, tables_dir), approx=True)


def approx_overall_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.overall_counts(tables.reviews(spark, tables_dir), approx=True)


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.rating_distribution(tables.reviews(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_products(clean(spark, tables_dir))


def popular_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.popular_products(clean(spark, tables_dir))


def similar_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.similar_products(clean(spark, tables_dir))


def co_reviewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's ten closest others by reviewers in common."""
    return related.co_reviewed_products(clean(spark, tables_dir))


def monthly_review_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's reviews, mean rating, reviewers and new reviewers by month."""
    return trends.monthly_trends(clean(spark, tables_dir))


def sample_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.sample_reviews(clean(spark, tables_dir))


def user_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.user_directory(clean(spark, tables_dir))


def product_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.product_directory(clean(spark, tables_dir))


def search_users(spark: SparkSession, tables_dir: str, pattern: str = "") -> DataFrame:
    """Reviewers whose label matches `pattern`; the empty default lists every named reviewer."""
    return directory.search_users(clean(spark, tables_dir), pattern)


def search_products(spark: SparkSession, tables_dir: str, pattern: str = "") -> DataFrame:
    return directory.search_products(clean(spark, tables_dir), pattern)


def user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.user_summary(clean(spark, tables_dir))


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.product_summary(clean(spark, tables_dir))


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.user_history(clean(spark, tables_dir))


def product_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.product_reviews(clean(spark, tables_dir))


def rating_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexing.rating_indexes(clean(spark, tables_dir))


def _indexed(spark: SparkSession, tables_dir: str):
    c = clean(spark, tables_dir)
    return c, indexing.rating_indexes(c)


def index_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, idx = _indexed(spark, tables_dir)
    return indexing.index_ratings(c, idx)


def product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, idx = _indexed(spark, tables_dir)
    return indexing.product_lookup(c, idx)


def user_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    c, idx = _indexed(spark, tables_dir)
    return indexing.user_lookup(c, idx)


def read_category_reviews(spark: SparkSession, tables_dir: str, category: str | None = None) -> DataFrame:
    """One category's stored rows, uncleaned; by default the picker's first category."""
    cat = tables.categories(spark, tables_dir)
    name = category if category is not None else catalog_source.default_category(cat)
    return catalog_source.read_category_reviews(cat, tables.reviews(spark, tables_dir), name)


def category_review_load(spark: SparkSession, tables_dir: str, category: str | None = None) -> DataFrame:
    """One category's stored rows, cleaned, as the dashboard loads them before every page."""
    raw = read_category_reviews(spark, tables_dir, category)
    return cleaning.clean_reviews(raw)


def product_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's ten words that its reviewers use more than those of the category's other products."""
    return keywords.product_keywords(clean(spark, tables_dir))
