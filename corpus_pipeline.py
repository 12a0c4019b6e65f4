"""Turns raw documents into packed training sequences.

Each stage reads what the one before it wrote, and all but the last return the columns of
`documents`: bad documents go, then exact copies, near copies and documents that hold benchmark
items; what stays is tokenized and packed. Without quality labels for any of the documents there is
nothing to tell bad ones by, and all go on to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingsmith.llm import decontamination, exact_dedup, near_dedup, packing, quality
from ratingsmith.llm.tables import documents, keep
from ratingsmith.sources.tables import read_table

#: Documents with this many hundredths of their shingles in common are near copies.
NEAR_COPY = 80


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    weights = quality.train(quality.training_rows(spark, docs, tables_dir))
    if not weights.any():
        return docs
    # Columns go by place here, since a column of the documents may be called `score`, too.
    places = [f"column_{place}" for place in range(len(docs.columns))]
    scored = quality.score_quality(docs, weights, docs.columns).toDF(*places, "score")
    return scored.filter(scored["score"] >= quality.GOOD).select(*places).toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs, NEAR_COPY)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark items", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; returns the packed pieces."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, tables_dir), "pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
