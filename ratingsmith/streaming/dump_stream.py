"""Converting dump files continuously as they are delivered.

The stream watches a dump folder with Spark's file source, which takes new files in arrival
order and remembers in its checkpoint which files it has taken, so each file is converted
once, whole, and a re-sent copy under another name is a new file. Each micro-batch's lines are
numbered, split into records and parsed exactly as the batch conversion does, then appended to
the category tables as partitions (category, batch): replaying a batch after a failure
rewrites only that batch's partitions, so nothing is lost or doubled by a restart. The
malformed numbers of each batch's files are listed beside the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.operators import parsing
from ratingsmith.plans.ingest import review_rows
from ratingsmith.schema import STORED_REVIEW_SCHEMA
from ratingsmith.session import fresh_path, materialize
from ratingsmith.sources import tables
from ratingsmith.sources.dumps import numbered_lines
from ratingsmith.sources.tables import read_written
from ratingsmith.streaming.common import MAX_FILE_AGE, run_available, table_stream


def dump_ingest_writer(spark: SparkSession, inbox: str, manifest: DataFrame, table_root: str,
                       malformed_root: str, max_files: int = 64):
    """The streaming write that converts each newly delivered file under `inbox`."""
    lines = (spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
             .option("maxFilesPerTrigger", str(max_files)).text(inbox)
             .select("value", F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_block_start").alias("_block")))

    def convert(batch: DataFrame, batch_id: int) -> None:
        numbered = numbered_lines(batch.withColumn("_id", F.monotonically_increasing_id()), inbox)
        append_batch(numbered, manifest, batch_id, table_root, malformed_root)

    return lines.writeStream.outputMode("append").foreachBatch(convert)


def append_batch(lines: DataFrame, manifest: DataFrame, batch_id: int, table_root: str, malformed_root: str) -> None:
    """Converts the numbered lines of one batch's files and appends them as that batch's partitions."""
    records = materialize(parsing.parsed_records(lines))
    (parsing.malformed_from_records(records).write.mode("overwrite")
     .parquet(f"{malformed_root}/batch={batch_id}"))
    (review_rows(records, manifest).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("category", "batch").parquet(table_root))


def delivery_ingest_writer(deliveries: DataFrame, lines: DataFrame, table_root: str, malformed_root: str):
    """The streaming write that converts each file once it is listed in the stream of `deliveries`.

    For dumps kept as a table of `lines`; a file that is listed again is not converted again.
    """
    def convert(batch: DataFrame, batch_id: int) -> None:
        listed = materialize(batch)
        delivered = lines.join(listed.select("file_name"), "file_name", "left_semi")
        append_batch(delivered, listed, batch_id, table_root, malformed_root)

    return deliveries.dropDuplicates(["file_name"]).writeStream.outputMode("append").foreachBatch(convert)


def dump_ingest_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Follows the delivery manifest, converts each delivered file once and returns the stored rows.

    Given the same `folder` again, it converts only files delivered since.
    """
    run = folder or fresh_path(spark, "dump_ingest")
    deliveries = table_stream(spark, tables_dir, "dump_files", glob="dump_files.parquet")
    writer = delivery_ingest_writer(deliveries, tables.dump_lines(spark, tables_dir), f"{run}/tables", f"{run}/malformed")
    run_available(writer, f"{run}/checkpoint")
    return read_ingested(spark, f"{run}/tables")


def run_dump_ingest(spark: SparkSession, inbox: str, manifest: DataFrame, table_root: str,
                    malformed_root: str, checkpoint: str, max_files: int = 64) -> None:
    """Converts every file delivered so far that earlier runs have not converted."""
    run_available(dump_ingest_writer(spark, inbox, manifest, table_root, malformed_root, max_files), checkpoint)


def read_ingested(spark: SparkSession, table_root: str) -> DataFrame:
    """The rows appended so far, with the stored review columns."""
    rows = read_written(spark, table_root)
    if rows is None:
        return spark.createDataFrame([], STORED_REVIEW_SCHEMA)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORED_REVIEW_SCHEMA.fields])
