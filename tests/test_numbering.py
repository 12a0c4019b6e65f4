"""Skew-safe numbering gives the same positions as a plain window, whichever path runs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratingsmith.operators.numbering import number_within_groups


@pytest.mark.parametrize("strategy,hot_rows", [("auto", None), ("auto", 3), ("auto", 10**9), ("range", None)])
def test_positions_match_window(spark, strategy, hot_rows):
    # Made-up rows: one hot group, a null group key, ties and null order values.
    rows = [("hot", i % 17, f"t{i % 5}") for i in range(400)]
    rows += [("cold", i, None) for i in range(7)] + [(None, 3, "x"), (None, 1, None)]
    df = spark.createDataFrame(rows, "g string, v int, s string").repartition(5)
    order = [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_last()]
    got = number_within_groups(df, ["g"], order, hot_rows=hot_rows, strategy=strategy)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "v", "s", "position").collect()), key=str) == \
        sorted(map(tuple, want.select("g", "v", "s", "position").collect()), key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 5)),
                          st.sampled_from(["x", "y", None])), min_size=1, max_size=200),
       st.sampled_from([("auto", None), ("auto", 1), ("auto", 5), ("range", None)]))
def test_random_groups_match_window(spark, rows, path):
    strategy, hot_rows = path
    df = spark.createDataFrame(rows, "g string, v int, s string").repartition(3)
    order = [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_last()]
    got = number_within_groups(df, ["g"], order, hot_rows=hot_rows, strategy=strategy)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    key = lambda r: (str(r[0]), str(r[3]))
    assert sorted(map(tuple, got.select("g", "v", "s", "position").collect()), key=key) == \
        sorted(map(tuple, want.select("g", "v", "s", "position").collect()), key=key)
