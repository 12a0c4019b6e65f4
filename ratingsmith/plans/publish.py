"""Publishing converted dumps, so that the catalog leads to each category's new table.

A run writes the tables of all its categories in one pass, into a folder of their own beside the
tables that pages read meanwhile. Only when all are complete does one small file in
`catalog_paths` lead to them, for all categories at once; a run that fails before leaves every
old table in place. `published_catalog` is the catalog with the newest paths. Tables that
nothing leads to any more stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.operators import parsing
from ratingsmith.operators.cleaning import is_clean
from ratingsmith.plans.ingest import DUMP_TO_REVIEW_TABLE_SQL, review_rows
from ratingsmith.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from ratingsmith.session import fresh_path, materialize
from ratingsmith.sources import tables
from ratingsmith.sources.catalog import read_category_table


def current_paths(spark: SparkSession, root: str) -> DataFrame | None:
    """(category, table_path) of the newest table of each category published under `root`."""
    published = tables.read_written(spark, f"{root}/catalog_paths")
    return None if published is None else published.groupBy("category").agg(
        F.max_by("table_path", "version").alias("table_path"))


def published_catalog(catalog: DataFrame, root: str) -> DataFrame:
    """`catalog` with the paths of the tables published under `root`."""
    published = current_paths(catalog.sparkSession, root)
    if published is None:
        return catalog
    return (catalog.join(F.broadcast(published.withColumnRenamed("table_path", "_newest")), "category", "left")
            .withColumn("table_path", F.coalesce("_newest", "table_path")).select(*catalog.columns))


def publish_tables(rows: DataFrame, categories: list[str], root: str) -> None:
    """Writes a new table for each of `categories` from stored rows, then leads the catalog to them.

    Rows of other categories are left out; a category without rows gets an empty table.
    """
    spark = rows.sparkSession
    folder = f"tables/{uuid.uuid4().hex}"
    numbers = spark.createDataFrame(list(enumerate(categories)), "table int, category string")
    # Categories are numbered, so that no name has to be fit for a folder.
    rows.join(F.broadcast(numbers), "category").select("table", *REVIEW_COLUMNS).write.partitionBy("table").parquet(
        f"{root}/{folder}/rows")
    spark.createDataFrame([], REVIEW_SCHEMA).write.parquet(f"{root}/{folder}/empty")
    written = tables.read_written(spark, f"{root}/{folder}/rows")
    filled = set() if written is None else {row["table"] for row in written.select("table").distinct().collect()}
    paths = [(name, f"{folder}/rows/table={number}" if number in filled else f"{folder}/empty")
             for number, name in enumerate(categories)]
    earlier = tables.read_written(spark, f"{root}/catalog_paths")
    version = 1 + ((earlier and earlier.agg(F.max("version")).first()[0]) or 0)
    spark.createDataFrame([(*path, version) for path in paths], "category string, table_path string, version long").coalesce(
        1).write.mode("append").parquet(f"{root}/catalog_paths")


def publish_dumps(lines: DataFrame, files: DataFrame, catalog: DataFrame, root: str) -> list[tuple[str, bool]]:
    """Publishes the table of each delivered category in the catalog; returns (category, first table)."""
    known = published_catalog(catalog, root).join(files.select("category"), "category", "left_semi")
    delivered = [tuple(row) for row in known.select("category", F.col("table_path").isNull()).distinct().collect()]
    publish_tables(review_rows(parsing.parsed_records(lines), files), [category for category, _ in delivered], root)
    return delivered


def merge_reviews(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Each review of both once: rows are the same review if all their columns are equal."""
    return stored.unionByName(new.where(F.col("category").isNotNull())).distinct()


def merge_new_reviews(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merges the delivered dumps into the stored reviews and publishes one table per category.

    Returns the merged tables, read back. Tables that an earlier run left in `root` are merged,
    too, so deliveries may come a few at a time, in any order and more than once.
    """
    root = root or fresh_path(spark, "merged")
    stored = tables.reviews(spark, tables_dir)
    earlier = read_published(spark, root)
    new = review_rows(parsing.parsed_records(tables.dump_lines(spark, tables_dir)), tables.dump_files(spark, tables_dir))
    merged = materialize(merge_reviews(stored if earlier is None else stored.unionByName(earlier), new))
    publish_tables(merged, [row[0] for row in merged.select("category").distinct().collect()], root)
    return read_published(spark, root)


def read_published(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest stored rows of every category published under `root`, or None before the first."""
    paths = current_paths(spark, root)
    if paths is None:
        return None
    return reduce(DataFrame.unionByName, [
        spark.read.schema(REVIEW_SCHEMA).parquet(f"{root}/{path}").select(F.lit(category).alias("category"), *REVIEW_COLUMNS)
        for category, path in paths.collect()])


def publish_converted_dumps(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publishes all delivered dumps, then opens each table by name and counts what pages would show."""
    root = root or fresh_path(spark, "published")
    catalog = tables.categories(spark, tables_dir)
    published = publish_dumps(tables.dump_lines(spark, tables_dir), tables.dump_files(spark, tables_dir), catalog, root)
    current = published_catalog(catalog, root)
    counts = [read_category_table(current, category, root, "parquet").agg(
        F.count(F.lit(1)).alias("stored_rows"), F.count_if(is_clean()).alias("ratings"),
        F.count_distinct(F.when(is_clean(), F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(is_clean(), F.col("product_id"))).alias("products"),
    ).select(F.lit(category).alias("category"), "*", F.lit(first).alias("first_table")) for category, first in published]
    nothing = spark.createDataFrame([], "category string, stored_rows long, ratings long, users long, products long, "
                                        "first_table boolean")
    return reduce(DataFrame.unionByName, counts, nothing)


PUBLISHED_DUMPS_SQL = f"""WITH stored AS ({DUMP_TO_REVIEW_TABLE_SQL}),
clean AS (SELECT * FROM stored WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL
          AND NOT isnan(rating)),
kept AS (SELECT category, COUNT(*) AS ratings, COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT product_id) AS products
         FROM clean GROUP BY category),
sizes AS (SELECT category, COUNT(*) AS stored_rows FROM stored GROUP BY category)
SELECT c.category, coalesce(stored_rows, 0) AS stored_rows, coalesce(ratings, 0) AS ratings, coalesce(users, 0) AS users,
       coalesce(products, 0) AS products, c.table_path IS NULL AS first_table
FROM categories c LEFT JOIN sizes USING (category) LEFT JOIN kept USING (category)
WHERE c.category IN (SELECT category FROM dump_files)
"""

MERGED_REVIEWS_SQL = f"""WITH converted AS ({DUMP_TO_REVIEW_TABLE_SQL})
SELECT DISTINCT * FROM (SELECT * FROM reviews UNION ALL SELECT * FROM converted WHERE category IS NOT NULL)
"""
