"""Token files: one long array of ids, with Elias-Fano coded ends of its documents.

A store is a Parquet folder of segments in the order of `doc_id`. Each segment holds

  part, start          its place: range partition, and ids before it there
  doc_ids              ids of its documents
  ids                  their token ids end to end, little-endian unsigned 32-bit
  low_bits, low, high, samples   Elias-Fano code of where each document ends, in ids

Parquet's own compression removes the unused bytes of the ids, and Spark commits the files, so a
store written through lost executors is whole. Null texts are stored as empty documents, which
have the end id alone. Documents without an id come first; repeated ids stay apart. A store of no
documents reads as no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingsmith.llm import tokens
from ratingsmith.llm.elias_fano import EliasFano
from ratingsmith.llm.tables import documents
from ratingsmith.session import fresh_path

#: A segment ends with the document that brings it to this many bytes of ids.
SEGMENT_BYTES = 2 << 20
SCHEMA = ("part int, start long, doc_ids array<long>, ids binary, "
          "low_bits int, low binary, high binary, samples binary")


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encodes the whole text of every document into a new store at `path`."""
    file = tokens.tokenizer_file(tokenizer)
    names = [field.name for field in docs.sparkSession.createDataFrame([], SCHEMA).schema]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.load(file)
        start, doc_ids, parts, size, part = 0, [], [], 0, None

        def segment() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(ids) // tokens.ID_BYTES for ids in parts]))
            row = [part, start, doc_ids, b"".join(parts), ends.low_bits, ends.low, ends.high, ends.samples]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.int32(), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        for batch in batches:
            part = batch.column("part")[0].as_py() if len(batch) else part
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = next(encoder.encode([text.as_py()]))
                doc_ids.append(doc_id.as_py())
                parts.append(ids)
                size += len(ids)
                if size >= SEGMENT_BYTES:
                    yield segment()
                    start, doc_ids, parts, size = start + size // tokens.ID_BYTES, [], [], 0
        if parts:
            yield segment()

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    ordered.mapInArrow(segments, SCHEMA).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of each stored document."""
    stored = spark.read.schema(SCHEMA).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum(F.octet_length("ids") / tokens.ID_BYTES).cast("long").alias("n"))
    # One short row for each range partition of the writing job.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["samples"]).numbers()
                cuts = np.concatenate([[0], ends])
                ids = row["ids"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + cuts[:-1]), pa.array(np.diff(cuts)),
                     pa.array([ids[a * tokens.ID_BYTES : b * tokens.ID_BYTES] for a, b in zip(cuts, ends, strict=False)],
                              pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    placed = stored.join(F.broadcast(starts), "part").withColumn("start", F.col("start") + F.col("part_start"))
    return placed.mapInArrow(
        split, "doc_id long, start long, n_tokens long, ids binary")


def find_tokens(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """doc_id, n_tokens and ids of the stored documents whose `doc_id` is in `wanted`.

    Only segments with such documents are opened, and only the ends of these documents and of those
    before them are decoded. Ids that the store lacks, and nulls, give no row; a document
    stored several times gives as many.
    """
    stored = spark.read.schema(SCHEMA).parquet(path)
    places = (stored.select("part", "start", F.posexplode("doc_ids").alias("place", "doc_id"))
              .join(wanted.select("doc_id"), "doc_id", "left_semi")
              .groupBy("part", "start").agg(F.collect_list("place").alias("places")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["samples"])
                cuts = [(ends.select(place - 1) if place else 0, ends.select(place)) for place in row["places"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"][place] for place in row["places"]], pa.int64()),
                     pa.array([end - first for first, end in cuts], pa.int64()),
                     pa.array([row["ids"][first * tokens.ID_BYTES : end * tokens.ID_BYTES] for first, end in cuts],
                              pa.binary())], ["doc_id", "n_tokens", "ids"])

    return stored.join(places, ["part", "start"]).mapInArrow(cut_out, "doc_id long, n_tokens long, ids binary")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's token ids to a store and reads back where and what they are."""
    path = fresh_path(spark, "token-store")
    write_tokens(documents(spark, tables_dir), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
