"""Dashboard CSV exports and headered CSV review tables.

Files are UTF-8 with one header line and no index column. Fields holding a comma, quote or
line break are quoted and embedded quotes are doubled, so titles such as `1/2" nut, steel`
survive a round trip; null is an empty field. Reading binds columns by header name and casts
them to fixed types, so ids keep leading zeros and no type is inferred from values.
"""

from __future__ import annotations

import csv
import os
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Writes `df` as CSV files under `path`, one folder per value of `partition_by`."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """`path` as the operating system names it, or None if it lies in another kind of store."""
    scheme = urlsplit(path).scheme or urlsplit(spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")).scheme
    return re.sub("^file:/+", "/", path) if scheme == "file" else None


def export_groups(df: DataFrame, path: str, by: str) -> None:
    """Adds CSV files under `path`, in one folder for each value of `by`, whose rows stand together in `df`.

    In mounted folders, Spark's writer starts several processes for each file to set its permissions. Tasks
    write there themselves, since exports are many and short. A file gets its name once it is complete, and
    the same name if its task is repeated.
    """
    root = _mounted_folder(df.sparkSession, path)
    if root is None:
        export_csv(df, path, mode="append", partition_by=[by])
        return
    names, run = [c for c in df.columns if c != by], uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, part = f"part-{TaskContext.get().partitionId():05}-{run}.csv", f".{uuid.uuid4().hex}"
        current, folder, out = None, "", None
        for batch in batches:
            for value, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None or value != current:
                    if out is not None:
                        out.close()
                        os.replace(f"{folder}/{part}", f"{folder}/{name}")
                    current, folder = value, f"{root}/{by}={_folder_value(value)}"
                    os.makedirs(folder, exist_ok=True)
                    out = open(f"{folder}/{part}", "w", encoding="utf-8", newline="")
                    csv.writer(out, lineterminator="\n").writerow(names)
                out.write(f"{line}\n")
        if out is not None:
            out.close()
            os.replace(f"{folder}/{part}", f"{folder}/{name}")
        yield from ()

    lines = df.select(by, F.to_csv(F.struct(*names), CSV_OPTIONS).alias("line"))
    lines.mapInArrow(write, "written long").write.format("noop").mode("overwrite").save()


def _folder_value(value: str | None) -> str:
    """`value` as Spark writes it in the name of a folder."""
    if not value:
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda found: f"%{ord(found.group()):02X}", value)


def export_headers(stems: DataFrame, path: str, columns: list[str]) -> None:
    """Adds a file with the header alone for each `file_stem`, for exports without rows."""
    header = stems.select("file_stem", *[F.lit(name).alias(name) for name in columns])
    header.write.mode("append").options(**{**CSV_OPTIONS, "header": "false"}).partitionBy("file_stem").csv(path)


def _typed(text: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.LongType):
        # Integers written as `1.0` come back through double; exact digits are cast directly.
        return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))
    if isinstance(dtype, T.IntegerType):
        return F.coalesce(text.try_cast("int"), text.try_cast("double").try_cast("int"))
    return text.try_cast(dtype)


def folder_columns(spark: SparkSession, path: str) -> list[str]:
    """Names of the columns that the folders under `path` give, as in `category=Tools`."""
    return [name for name in spark.read.text(path).columns if name != "value"]


def split_records(spark: SparkSession, path: str) -> DataFrame:
    """(first, text) of each CSV record under `path`; `first` marks a file's first one, its header.

    Folder names such as `category=007` become text columns.

    A line begins a record if an even number of quotes stands before it in its file. Files are
    split across tasks anywhere: each split counts its quotes, and a running sum over one small
    row a split tells the others how it begins. Only records that hold line breaks are put
    together from several rows.
    """
    folders = folder_columns(spark, path)
    named = T.StructType([T.StructField(name, T.StringType()) for name in ["value", *folders]])
    lines = spark.read.option("lineSep", "\n").schema(named).text(path).select(
        "value", *folders, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("_quotes"))
    in_split = Window.partitionBy("_path", "_block").orderBy("_id")
    lines = lines.withColumn("_open", (F.sum("_quotes").over(in_split) - F.col("_quotes")) % 2)
    # How many records begin in a split depends on whether it begins within quotes.
    splits = lines.groupBy("_path", "_block").agg(
        F.sum("_quotes").alias("_in_split"), F.count_if(F.col("_open") == 0).alias("_even"), F.count_if(F.col("_open") == 1).alias("_odd"))
    in_file = Window.partitionBy("_path").orderBy("_block")
    splits = splits.withColumn("_within", (F.sum("_in_split").over(in_file) - F.col("_in_split")) % 2).withColumn(
        "_begun", F.when(F.col("_within") == 0, F.col("_even")).otherwise(F.col("_odd")))
    splits = splits.select("_path", "_block", "_within", (F.sum("_begun").over(in_file) - F.col("_begun")).alias("_earlier"))
    begins = (F.col("_open") + F.col("_within")) % 2 == 0
    numbered = lines.join(splits, ["_path", "_block"]).withColumn("_begins", begins).withColumn(
        "_record", F.col("_earlier") + F.count_if("_begins").over(in_split))
    alone = F.col("_begins") & (F.col("_quotes") % 2 == 0)
    parts = F.sort_array(F.collect_list(F.struct("_block", "_id", "value")))
    joined = numbered.where(~alone).groupBy("_path", "_record", *folders).agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("text"))
    return (numbered.where(alone).select("_record", *folders, F.col("value").alias("text")).unionByName(joined.drop("_path"))
            .select(*folders, (F.col("_record") == 1).alias("first"), F.regexp_replace("text", "\r$", "").alias("text")))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Reads headered CSV under `path`, binding `schema`'s columns by name.

    Columns are read as text and cast by name; a column missing from the header is null. Large
    files are split across tasks, also where fields hold line breaks; turn `line_breaks` off for
    files without any, which saves a pass. Fields that hold quotes must be quoted themselves.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(line_breaks).lower())
    columns = reader.csv(path).columns
    raw = reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in columns])).csv(path)
    if line_breaks and columns:
        folders = folder_columns(spark, path)
        fields = columns[: len(columns) - len(folders)]
        options = {**CSV_OPTIONS, "header": "false", "multiLine": "true", "maxCharsPerColumn": "-1"}
        parsed = F.from_csv("text", ", ".join(f"_{place} string" for place in range(len(fields))), options)
        raw = (split_records(spark, path).where(~F.col("first") & (F.col("text") != ""))
               .select(parsed.alias("_row"), *folders).select("_row.*", *folders).toDF(*columns))
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_typed(F.col(f"`{field.name}`"), field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
