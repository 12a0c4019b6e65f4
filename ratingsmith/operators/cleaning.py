"""Cleaning stored review rows the way the dashboard does before every page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsmith.functions import review_date


def is_clean(rating: str = "rating") -> Column:
    """Both ids present and a rating that is neither null nor NaN."""
    r = F.col(rating)
    return (F.col("product_id").isNotNull() & F.col("user_id").isNotNull()
            & r.isNotNull() & ~F.isnan(r))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Keeps rows with both ids and a real rating, with the rating as a 32-bit float.

    Nothing else is dropped: repeated rows, ratings outside 1-5, halves and placeholder values
    such as `unknown` stay. The filter is pushed into the Parquet scan.
    """
    cols = [F.col("rating").cast("float").alias("rating") if c == "rating" else F.col(c)
            for c in raw.columns]
    return raw.where(is_clean()).select(*cols)


def review_dates(raw: DataFrame) -> DataFrame:
    """Every review row, repeats kept, with its display date."""
    return raw.select("category", "product_id", "user_id", "review_time",
                      review_date("review_time").alias("date"))


def repeated_reviews(raw: DataFrame) -> DataFrame:
    """Review rows stored more than once in a category, with their number of copies."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > F.lit(1))


REPEATED_REVIEWS_SQL = "SELECT *, COUNT(*) AS copies FROM reviews GROUP BY ALL HAVING COUNT(*) > 1"

CLEAN_REVIEWS_SQL = """
SELECT category, product_id, title, price, user_id, user_name, helpfulness,
       CAST(rating AS FLOAT) AS rating, review_time, review_summary, review_text
FROM reviews
WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
"""

REVIEW_DATES_SQL = """
SELECT category, product_id, user_id, review_time,
       CASE WHEN review_time IS NULL OR review_time = 0
                 OR review_time < -62135596800 OR review_time >= 253402300800 THEN 'N/A'
            ELSE strftime(DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER), '%d/%m/%Y')
       END AS date
FROM reviews
"""
