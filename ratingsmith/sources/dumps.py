"""Reading raw review dump files as numbered lines.

Files are read with Spark's text source, which splits large files across tasks and accepts
LF, CRLF and CR line ends. Line numbers are rebuilt without a per-file window: within one
file split, `monotonically_increasing_id` is consecutive in reading order, so a line's number
is the lines of the file's earlier splits (a running sum over one small row per split) plus
its offset from the split's first id. A record that spans two splits is therefore rebuilt
whole by the record step, whatever the split size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingsmith.operators.parsing import dump_records


def read_dump_lines(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """(file_name, line_no, value) for every line of the dump files under `root`.

    `file_name` is the path relative to `root`, as the delivery manifest names files. With
    `paths`, only those files (relative to `root`) are read.
    """
    base = root.rstrip("/")
    sources = [f"{base}/{p}" for p in paths] if paths else [base]
    reader = spark.read.option("recursiveFileLookup", "true") if not paths else spark.read
    raw = reader.text(sources).select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    return numbered_lines(raw, base)


def numbered_lines(raw: DataFrame, base: str) -> DataFrame:
    """Turns (value, _path, _block, _id) rows of a text scan into numbered lines."""
    splits = raw.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    line_no = F.col("_before") + F.col("_id") - F.col("_first") + F.lit(1)
    return raw.join(splits, ["_path", "_block"]).select(
        relative_name(F.col("_path"), base).alias("file_name"), line_no.cast("long").alias("line_no"), "value")


def relative_name(path: F.Column, base: str) -> F.Column:
    """`path` without its scheme and the `base` folder prefix."""
    plain = F.regexp_replace(path, r"^file:(//)?", "")
    local = base[len("file:"):] if base.startswith("file:") else base
    prefix = local.rstrip("/") + "/"
    return F.when(plain.startswith(prefix), F.substr(plain, F.lit(len(prefix) + 1))).otherwise(plain)


def read_dump_records(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Blank-line-separated records of the dump files under `root`, whole however files split.

    One row per record: file_name, start_line, end_line and its stripped lines in order.
    """
    return dump_records(read_dump_lines(spark, root, paths))
