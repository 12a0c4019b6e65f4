"""Catalog resolution, the catalog check and the CSV export round trip."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratingsmith.plans import batch, catalog_check
from ratingsmith.schema import REVIEW_COLUMNS
from ratingsmith.sources import tables
from ratingsmith.sources.catalog import UnconvertedCategoryError, UnknownCategoryError
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catalog_check_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(catalog_check.category_catalog_check(spark, tables_dir), duck(tables_dir),
                catalog_check.CATEGORY_CATALOG_CHECK_SQL)


def test_unknown_and_unconverted_categories_fail(spark, sf001):
    with pytest.raises(UnknownCategoryError):
        batch.read_category_reviews(spark, sf001, "Toys")
    with pytest.raises(UnknownCategoryError):
        batch.read_category_reviews(spark, sf001, "shop_tools")
    with pytest.raises(UnconvertedCategoryError):
        batch.category_review_load(spark, sf001, "Craft_Kits")


def test_read_category_keeps_every_row(spark, sf001):
    got = batch.read_category_reviews(spark, sf001, "Sound_Gear")
    assert got.columns == REVIEW_COLUMNS
    raw = tables.reviews(spark, sf001).where(F.col("category") == "Sound_Gear")
    assert got.count() == raw.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_round_trip_keeps_rows(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    cat = "Shop_Tools"
    back = catalog_check.export_csv_roundtrip(spark, tables_dir, cat)
    raw = tables.reviews(spark, tables_dir).where(F.col("category") == cat).select(*REVIEW_COLUMNS)

    def norm(rows):
        out = []
        for r in rows:
            out.append(tuple(None if (isinstance(v, str) and v == "") else
                             ("NaN" if isinstance(v, float) and v != v else v) for v in r))
        return Counter(out)

    assert norm(back.collect()) == norm(raw.collect())


def test_csv_fixture_keeps_quotes_commas_and_zeros(spark, tmp_path):
    # Made-up export rows for the test.
    text = ('product_id,title,price,user_id,user_name,helpfulness,rating,review_time,review_summary,review_text\n'
            '007,"1/2"" nut, steel",,U1,Ana,2/3,5.0,1356998400.0,Good,Fits\n'
            '008,Pin,1.5,U2,,0/0,oops,,Bad,Bent\n'
            '009,Pin,1.5,,Cy,0/0,4.0,0.0,Fine,Fine\n')
    path = tmp_path / "f2.csv"
    path.write_text(text, encoding="utf-8")
    from ratingsmith.operators.cleaning import clean_reviews
    from ratingsmith.schema import REVIEW_SCHEMA
    from ratingsmith.sources.csv import read_csv
    rows = read_csv(spark, str(path), REVIEW_SCHEMA)
    got = {r["product_id"]: r for r in rows.collect()}
    assert set(got) == {"007", "008", "009"}
    assert got["007"]["title"] == '1/2" nut, steel' and got["007"]["review_time"] == 1356998400
    assert got["008"]["rating"] is None
    kept = clean_reviews(rows.withColumn("category", F.lit("c"))).collect()
    assert [r["product_id"] for r in kept] == ["007"]


def test_read_category_table_through_catalog_path(spark, tmp_path):
    from ratingsmith.sources.catalog import read_category_table
    from ratingsmith.sources.csv import export_csv

    # A made-up catalog and stored table.
    catalog = spark.createDataFrame([("Tools", "Outils", "processed/tools", "raw/Tools", True)],
                                    "category string, display_name string, table_path string, dump_dir string, "
                                    "listed boolean")
    rows = spark.createDataFrame([("007", 'A "b", c', None, "U1", "Ana", "1/2", 4.5, 12, "s", "t")],
                                 "product_id string, title string, price double, user_id string, user_name string, "
                                 "helpfulness string, rating double, review_time long, review_summary string, "
                                 "review_text string")
    export_csv(rows, str(tmp_path / "processed/tools"))
    got = read_category_table(catalog, "Tools", str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in rows.collect()]
    with pytest.raises(UnknownCategoryError):
        read_category_table(catalog, "tools", str(tmp_path))
