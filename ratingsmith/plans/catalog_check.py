"""Checking the category catalog against the data, and the CSV export round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from ratingsmith.session import fresh_path
from ratingsmith.sources import csv as csv_io
from ratingsmith.sources import tables


def category_catalog_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per category name found anywhere, flagged `ok`, `unconverted` or `unknown`.

    Each table is reduced to one row per category before the joins, so the joins are among
    small per-category tables and the catalog is broadcast.
    """
    catalog = tables.categories(spark, tables_dir)
    reviews = tables.reviews(spark, tables_dir).groupBy("category").agg(F.count(F.lit(1)).alias("review_rows"))
    files = (tables.dump_files(spark, tables_dir).where(F.col("category").isNotNull())
             .groupBy("category").agg(F.count(F.lit(1)).alias("dump_files")))
    requests = (tables.dashboard_requests(spark, tables_dir).where(F.col("category").isNotNull())
                .groupBy("category").agg(F.count_distinct("request_id").alias("requests")))
    names = (catalog.select("category").unionByName(reviews.select("category"))
             .unionByName(files.select("category")).unionByName(requests.select("category"))
             .where(F.col("category").isNotNull()).distinct())
    entries = catalog.select("category", "listed", F.col("table_path").isNotNull().alias("has_table"),
                             F.lit(True).alias("in_catalog"))
    joined = (names.join(F.broadcast(entries), "category", "left").join(reviews, "category", "left")
              .join(files, "category", "left").join(requests, "category", "left"))
    in_catalog = F.coalesce(F.col("in_catalog"), F.lit(False))
    status = (F.when(in_catalog & F.col("has_table"), F.lit("ok"))
              .when(in_catalog, F.lit("unconverted")).otherwise(F.lit("unknown")))
    return joined.select(
        "category", in_catalog.alias("in_catalog"), "listed", "has_table",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["review_rows", "dump_files", "requests"]],
        status.alias("status"))


def export_csv_roundtrip(spark: SparkSession, tables_dir: str, category: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Writes a category's stored rows (by default the first category's) as a dashboard CSV export and reads them back."""
    reviews = tables.reviews(spark, tables_dir)
    name = category if category is not None else reviews.agg(F.min("category")).first()[0]
    rows = reviews.where(F.col("category") == F.lit(name)).select(*REVIEW_COLUMNS)
    target = path or fresh_path(spark, "csv_exports")
    csv_io.export_csv(rows, target)
    return csv_io.read_csv(spark, target, REVIEW_SCHEMA)


CATEGORY_CATALOG_CHECK_SQL = """
WITH names AS (SELECT category FROM categories UNION SELECT category FROM reviews
               UNION SELECT category FROM dump_files UNION SELECT category FROM dashboard_requests),
rv AS (SELECT category, COUNT(*) AS n FROM reviews GROUP BY category),
df AS (SELECT category, COUNT(*) AS n FROM dump_files GROUP BY category),
rq AS (SELECT category, COUNT(DISTINCT request_id) AS n FROM dashboard_requests GROUP BY category)
SELECT n.category, c.category IS NOT NULL AS in_catalog, c.listed,
       CASE WHEN c.category IS NULL THEN NULL ELSE c.table_path IS NOT NULL END AS has_table, coalesce(rv.n, 0) AS review_rows, coalesce(df.n, 0) AS dump_files, coalesce(rq.n, 0) AS requests,
       CASE WHEN c.category IS NOT NULL AND c.table_path IS NOT NULL THEN 'ok'
            WHEN c.category IS NOT NULL THEN 'unconverted' ELSE 'unknown' END AS status
FROM names n LEFT JOIN categories c ON c.category = n.category LEFT JOIN rv ON rv.category = n.category
LEFT JOIN df ON df.category = n.category LEFT JOIN rq ON rq.category = n.category
WHERE n.category IS NOT NULL
"""
