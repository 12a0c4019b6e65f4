"""Converted dumps in the catalog, repeated deliveries, repeated reviews and ingest by manifest."""

import pytest
from pyspark.sql import functions as F
from ratingsmith.plans import publish
from ratingsmith.schema import STORED_REVIEW_SCHEMA


def test_publishing_again_keeps_paths_and_counts(spark, sf0001, tmp_path):
    root = f"{tmp_path}/published"
    first = {tuple(r)[:-1]: r["first_table"] for r in publish.publish_converted_dumps(spark, sf0001, root).collect()}
    again = {tuple(r)[:-1]: r["first_table"] for r in publish.publish_converted_dumps(spark, sf0001, root).collect()}
    assert first.keys() == again.keys()
    assert any(first.values()) and not any(again.values())


STORED = "category string, product_id string, review_time long"


def stored(spark, rows):
    """Made-up stored rows of (category, product, time); the other columns are null."""
    table = spark.createDataFrame(rows, STORED)
    return table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in STORED_REVIEW_SCHEMA])


def published(spark, root):
    return sorted((r.category, r.product_id, r.review_time) for r in publish.read_published(spark, root).collect())


def test_failed_run_leaves_old_tables_readable(spark, tmp_path):
    root = str(tmp_path)
    assert publish.read_published(spark, root) is None
    publish.publish_tables(stored(spark, [("007", "P1", 1), ("a/b", "P2", 2), ("other", "P3", 3)]), ["007", "a/b", "none"], root)
    before = published(spark, root)
    assert before == [("007", "P1", 1), ("a/b", "P2", 2)]
    # Fails after its first rows are written.
    broken = stored(spark, [("007", "P1", i) for i in range(2000)]).withColumn(
        "review_time", F.when(F.col("review_time") < 1999, F.col("review_time")).otherwise(F.raise_error(F.lit("broken")).cast("long")))
    with pytest.raises(Exception, match="broken"):
        publish.publish_tables(broken, ["007", "a/b"], root)
    assert published(spark, root) == before
    publish.publish_tables(stored(spark, [("007", "P9", 9)]), ["007"], root)
    assert published(spark, root) == [("007", "P9", 9), ("a/b", "P2", 2)]


def test_merging_in_parts_gives_the_same_rows(spark, sf0001, tmp_path):
    whole = publish.merge_new_reviews(spark, sf0001, f"{tmp_path}/merged")
    count = whole.count()
    again = publish.merge_new_reviews(spark, sf0001, f"{tmp_path}/merged")
    assert again.count() == count and again.exceptAll(whole).count() == 0


def test_same_review_if_all_columns_are_equal(spark):
    rows = stored(spark, [("c", "P1", 1), ("c", "P1", 1), ("c", None, 1), (None, "P1", 1)])
    kinds = rows.withColumn("rating", F.lit(float("nan"))).unionByName(rows.withColumn("rating", F.lit(-0.0))).unionByName(
        rows.withColumn("rating", F.lit(0.0)))
    assert publish.merge_reviews(kinds.limit(0), kinds).count() == 4
