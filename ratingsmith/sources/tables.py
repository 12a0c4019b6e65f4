"""Readers for the stored tables, each with its fixed schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratingsmith.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads `<tables_dir>/<name>.parquet` with the table's fixed schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_written(spark: SparkSession, path: str, text: tuple[str, ...] = ("category",)) -> DataFrame | None:
    """The Parquet rows a job has written under `path` so far, or None before its first rows.

    Only a missing or empty folder counts as unwritten; damaged files are errors. Columns in
    `text` stay text when they are folder names that look like numbers.
    """
    try:
        found = spark.read.parquet(path).schema
        fields = [T.StructField(f.name, T.StringType()) if f.name in text else f for f in found.fields]
        return spark.read.schema(T.StructType(fields)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}:
            return None
        raise


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines")


def dump_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_files")


def categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "categories")


def dashboard_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dashboard_requests")
