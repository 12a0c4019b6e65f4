"""Restricting an operator to selected ids.

Where the dashboard serves one selected user or product, the operators take `ids`: a list of
ids, a one-column DataFrame of them, or None for every id. A selection is applied with a
semi-join, so it is the same plan for one id or millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingsmith.session import shuffle_partitions


def id_frame(spark, ids) -> DataFrame:
    """`ids` as a one-column DataFrame `_id` of distinct ids."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("string").alias("_id")).distinct()
    return spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], "_id string")


def restrict(df: DataFrame, key: str, ids) -> DataFrame:
    """Rows of `df` whose `key` is one of `ids`; all rows when `ids` is None."""
    if ids is None:
        return df
    wanted = id_frame(df.sparkSession, ids)
    return df.join(wanted, F.col(key) == F.col("_id"), "left_semi")


#: Parts that the rows of each key are dealt into where every row goes to every request for its key.
SPREAD = 64


def answer_requests(requests: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each of `rows` once for every one of `requests` with the same `keys`, with the columns of both.

    Much asked keys often have many rows too, and their answers are the product of both. The rows of a key
    are therefore dealt out over many tasks, to each of which go all its requests.
    """
    values = [c for c in rows.columns if c not in keys]
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    asked = requests.select(*[F.col(c).alias(f"_asked_{c}") if c in keys else c for c in requests.columns],
                            parts.alias("_asked_part"))
    # Dealt by number: the rows are few until they meet the requests, so Spark would gather them in a few tasks.
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*values), F.lit(SPREAD)).cast("int")).repartition(
        shuffle_partitions(rows.sparkSession), *keys, "_part")
    same = F.col("_part") == F.col("_asked_part")
    for key in keys:
        same = same & (F.col(key) == F.col(f"_asked_{key}"))
    # Requests are short, and stand on the right, where a merge join holds the rows of a key.
    return dealt.join(asked.hint("merge"), same).select(
        *[c for c in requests.columns if c not in keys], *rows.columns)
