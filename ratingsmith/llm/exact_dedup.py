"""Exact duplicates: of documents with the same text, the one with the largest id stays.

Texts are the same when they are identical after folding A-Z to a-z; a null text counts as
empty. Digests that many documents share are found first and settled map-side from a broadcast
of at most 1,000 rows; the rest are shuffled by digest. Everything runs as Spark SQL expressions.

Rows without an id lose to rows with one. An empty table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingsmith.llm.groups import add_group_facts, frequent_keys
from ratingsmith.llm.tables import documents, keep

DUPLICATE_GROUPS_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def fold_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_digest(text: Column) -> Column:
    return F.sha2(fold_ascii(F.coalesce(text, F.lit(""))), 256)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each document: the id that stays, its group's size, whether it stays, its digest.

    A row repeated with the same id is one more member, and every such repeat counts as kept.
    """
    digests = keep(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "text-digests")
    facts = {"keep_id": F.max("doc_id"), "group_size": F.count(F.lit(1))}
    frequent = frequent_keys(digests, "text_sha256", facts)
    return add_group_facts(digests, "text_sha256", facts, frequent).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One whole row of each group of equal texts, with the columns of `docs`."""
    rows = docs.select(F.struct("*").alias("row"), text_digest(F.col("text")).alias("digest"),
                       F.col("doc_id").alias("id"))
    frequent = frequent_keys(rows.select("digest", "id"), "digest", {"keep_id": F.max("id")})
    left = rows.join(F.broadcast(frequent), "digest", "left").filter(
        F.col("keep_id").isNull() | F.col("id").eqNullSafe(F.col("keep_id")))
    best = Window.partitionBy("digest").orderBy(F.desc_nulls_last("id"))
    return left.withColumn("place", F.row_number().over(best)).filter("place = 1").select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document of the same text that stays in its place."""
    return duplicate_groups(documents(spark, tables_dir))
