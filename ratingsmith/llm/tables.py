"""Reading the corpus tables and keeping what a job needs twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsmith.session import fresh_path
from ratingsmith.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def keep(rows: DataFrame, purpose: str) -> DataFrame:
    """Writes `rows` as Parquet under the shared work folder and returns them read back.

    Later steps then read the columns they need instead of repeating the work, and an executor
    lost later costs nothing that was written.
    """
    path = fresh_path(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
