"""How each category's reviews develop from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.functions import review_date

SECONDS_PER_DAY = 86_400


def monthly_trends(clean: DataFrame) -> DataFrame:
    """(category, month, reviews, avg_rating, reviewers, new_reviewers) of months with reviews, in UTC.

    Reviews without a usable time are left out. A reviewer is new in the month of their first
    review in the category. Rows are first added up per reviewer and month, so the window that
    finds first months sees one row for each, also for placeholder users with very many reviews.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("review_time") / SECONDS_PER_DAY).cast("int"))
    dated = clean.where(review_date("review_time") != "N/A")
    active = dated.groupBy("category", "user_id", F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("rating").cast("double")).alias("stars"))
    first = F.min("month").over(Window.partitionBy("category", "user_id"))
    return active.withColumn("new", F.col("month") == first).groupBy("category", "month").agg(
        F.sum("rows").alias("reviews"), (F.sum("stars") / F.sum("rows")).alias("avg_rating"),
        F.count(F.lit(1)).alias("reviewers"), F.count_if("new").alias("new_reviewers"))


MONTHLY_TRENDS_SQL = """
WITH dated AS (SELECT category, user_id, CAST(CAST(rating AS FLOAT) AS DOUBLE) AS rating,
                      CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER)) AS DATE) AS month
               FROM reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
                 AND review_time <> 0 AND review_time >= -62135596800 AND review_time < 253402300800),
firsts AS (SELECT category, user_id, MIN(month) AS first_month FROM dated GROUP BY category, user_id)
SELECT category, month, COUNT(*) AS reviews, AVG(rating) AS avg_rating, COUNT(DISTINCT user_id) AS reviewers,
       COUNT(DISTINCT CASE WHEN month = first_month THEN user_id END) AS new_reviewers
FROM dated JOIN firsts USING (category, user_id) GROUP BY category, month
"""
