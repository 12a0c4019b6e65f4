"""Numbering rows within groups without putting a hot group into one task.

A `row_number()` window sends every row of a group to one task. That is fine for ordinary
groups but not for a placeholder user such as `unknown` or a very hot product, which may hold
a large share of all rows. `number_within_groups` routes the few groups larger than a fair
share of one task to a range-partitioned path:

1. the hot rows are range-partitioned and sorted on (group, order), so a hot group spans
   several partitions, and each row gets its index within its partition;
2. a small table counts each group's rows per partition; a running sum over it gives the
   rows of the group in earlier partitions;
3. position = rows in earlier partitions + index within the group's run in this partition.

The sorted rows are checkpointed to the shared folder so both uses see the same partitions.
Ordinary groups keep the plain window. Both paths number exactly the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingsmith.session import materialize, shuffle_partitions

# A group is hot when it holds more than this share of the rows one shuffle partition gets
# on average, and more than HOT_FLOOR_ROWS rows (one task sorts fewer rows without trouble).
HOT_SHARE_OF_PARTITION = 0.25
HOT_FLOOR_ROWS = 250_000
# Groups that the search for hot ones keeps count of, for each that can be hot; more make the counts
# more exact. Spark tracks up to a million.
TRACKED_PER_HOT_GROUP = 100
MOST_TRACKED = 1_000_000


def _hot_groups(df: DataFrame, group: Column, min_rows: int | None) -> list[int]:
    """Hashes of the groups above the hot threshold, from one pass over the group columns.

    Rows are counted and frequent groups found together, in a sketch of fixed size, so no group's
    count is shuffled. At most shuffle partitions / HOT_SHARE_OF_PARTITION groups can be hot. A group
    close to the threshold may fall on either side of it; both paths number alike.
    """
    most = int(shuffle_partitions(df.sparkSession) / HOT_SHARE_OF_PARTITION)
    tracked = min(MOST_TRACKED, most * TRACKED_PER_HOT_GROUP)
    total, frequent = df.select(group.alias("g")).agg(
        F.count(F.lit(1)), F.expr(f"approx_top_k(g, {min(most, tracked)}, {tracked})")).first()
    if min_rows is None:
        min_rows = max(HOT_FLOOR_ROWS, total // most)
    return [item["item"] for item in frequent if item["count"] > min_rows]


def _range_numbered(df: DataFrame, group_cols: list[str], order: list[Column], name: str) -> DataFrame:
    parts = shuffle_partitions(df.sparkSession)
    keys = [F.col(c).asc_nulls_last() for c in group_cols] + order
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    tagged = materialize(ranged.withColumn("_pid", pid).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)))
    runs = tagged.groupBy("_pid", *group_cols).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Null-safe equality: a group key may be null.
    cond = F.col("t._pid") == F.col("r._pid")
    for c in group_cols:
        cond = cond & F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}"))
    joined = tagged.alias("t").join(runs.alias("r"), cond)
    position = (F.col("r._before") + F.col("t._idx") - F.col("r._first") + F.lit(1)).cast("int")
    return joined.select("t.*", position.alias(name)).drop("_pid", "_idx")


def number_within_groups(df: DataFrame, group_cols: list[str], order: list[Column],
                         name: str = "position", hot_rows: int | None = None,
                         strategy: str = "auto") -> DataFrame:
    """`df` with a 1-based position of each row within its group, in `order`.

    Rows tied on every order key get distinct, arbitrary positions. `hot_rows` overrides the
    size above which a group takes the range-partitioned path. `strategy="range"` sends every
    group down that path, for tables whose few groups are all large (such as one group per
    category holding all its ids), which saves the pass that finds hot groups.
    """
    if strategy == "range":
        return _range_numbered(df, group_cols, order, name)
    # Whether each column is null is hashed too, since the hash itself skips nulls.
    group = F.xxhash64(*group_cols, *[F.col(c).isNull() for c in group_cols])
    hot = _hot_groups(df, group, hot_rows)
    w = Window.partitionBy(*group_cols).orderBy(*order)
    if not hot:
        return df.withColumn(name, F.row_number().over(w))
    is_hot = group.isin(hot)
    ordinary = df.where(~is_hot).withColumn(name, F.row_number().over(w))
    return ordinary.unionByName(_range_numbered(df.where(is_hot), group_cols, order, name))
