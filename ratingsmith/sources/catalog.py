"""The category catalog: which categories exist and where their stored tables live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from ratingsmith.sources.csv import read_csv


class UnknownCategoryError(ValueError):
    """The category is not in the catalog."""


class UnconvertedCategoryError(ValueError):
    """The category is in the catalog but has no stored table yet."""


def resolve_category(catalog: DataFrame, category: str) -> str:
    """The table path of `category` (exact, case-sensitive name); raises when there is none.

    The catalog is a fixed, small table, so fetching its one matching row is cheap.
    """
    rows = catalog.where(F.col("category") == F.lit(category)).select("table_path").limit(2).collect()
    if not rows:
        raise UnknownCategoryError(f"unknown category: {category!r}")
    if rows[0]["table_path"] is None:
        raise UnconvertedCategoryError(f"category {category!r} has no stored table")
    return rows[0]["table_path"]


def stored_categories(catalog: DataFrame) -> DataFrame:
    """Catalog rows of categories that have a stored table."""
    return catalog.where(F.col("table_path").isNotNull())


def default_category(catalog: DataFrame) -> str:
    """The first listed, converted category in name order: the dashboard picker's first entry."""
    rows = (stored_categories(catalog).where(F.col("listed"))
            .select("category").orderBy("category").limit(1).collect())
    if not rows:
        rows = stored_categories(catalog).select("category").orderBy("category").limit(1).collect()
    if not rows:
        raise UnconvertedCategoryError("the catalog has no converted category")
    return rows[0]["category"]


def read_category_reviews(catalog: DataFrame, reviews: DataFrame, category: str) -> DataFrame:
    """The stored, uncleaned review rows of one category, with the ten typed review columns.

    Fails on an unknown or unconverted category. The category filter reaches the Parquet scan,
    so only that category's row groups are read when the table is sorted or partitioned by it.
    """
    resolve_category(catalog, category)
    return reviews.where(F.col("category") == F.lit(category)).select(*REVIEW_COLUMNS)


def read_category_table(catalog: DataFrame, category: str, root: str, fmt: str = "csv",
                        line_breaks: bool = True) -> DataFrame:
    """One category's stored table read from `<root>/<table_path>` with fixed column types.

    A headered CSV table is bound by column name and cast, so ids keep leading zeros and
    no type is inferred from values. `line_breaks` is as in `read_csv`.
    """
    path = f"{root.rstrip('/')}/{resolve_category(catalog, category)}"
    spark = catalog.sparkSession
    if fmt == "csv":
        return read_csv(spark, path, REVIEW_SCHEMA, line_breaks)
    return spark.read.schema(REVIEW_SCHEMA).parquet(path).select(*REVIEW_COLUMNS)


def read_reviews(catalog: DataFrame, category: str, root: str, fmt: str = "csv") -> DataFrame:
    """The stored table of `category`, resolved through the catalog; see `read_category_table`."""
    return read_category_table(catalog, category, root, fmt)
