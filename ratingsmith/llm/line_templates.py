"""Line deduplication: lines that follow a template seen in an earlier document are dropped.

Lines are parsed down a tree of fixed depth: number of words, then the leading words, then the
template. A template is the rest of the line with its variable fields left open. Fields are words
that hold a digit or an @, and, in lines of FIELD_WORDS words or more, any one quarter of the
rest, so that a name or title may change from line to line. Two lines with one template thus agree
in at least three quarters of their other words. A template has at least as many fixed words as open
ones; lines with fewer, such as rows of numbers, recur only where every word is the same.

The document with the smallest id keeps a recurring line; later ones lose it. Lines of fewer than
LEAST_WORDS words recur by chance and always stay. Null texts stay null. Rows that repeat an id
are one document, and rows without an id keep all their lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.tables import documents, keep
from ratingsmith.llm.words import NOT_SPACE, find_words, mix, slices

LEADING_WORDS = 2
LEAST_WORDS, FIELD_WORDS = 5, 8
QUARTERS = 4

VARIABLE = np.zeros(256, np.int64)
VARIABLE[48:58] = VARIABLE[ord("@")] = 1


def template_keys(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(line, key) of the templates that each line follows."""
    words = find_words(lines, NOT_SPACE)
    marks = np.concatenate([[0], np.cumsum(VARIABLE[words.data])])
    variable = marks[words.end] > marks[words.start]
    token = np.where(variable, np.uint64(0), words.hash)
    bounds = words.bounds()
    sizes = np.diff(bounds)
    place = (np.arange(len(token)) - bounds[:-1][words.text]).astype(np.uint64)
    sums, exact = (
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + place * np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)])
        for values in (token, words.hash))
    fixed = np.concatenate([[0], np.cumsum(~variable)])
    n_fixed = fixed[bounds[1:]] - fixed[bounds[:-1]]
    long_enough = np.flatnonzero(sizes >= LEAST_WORDS)
    whole = sums[bounds[1:]] - sums[bounds[:-1]] + mix(sizes.astype(np.uint64))
    same = exact[bounds[1:]] - exact[bounds[:-1]] + mix(sizes.astype(np.uint64))
    line, key = [long_enough], [mix(np.where(2 * n_fixed >= sizes, whole, same)[long_enough])]
    open_fields = np.flatnonzero(sizes >= FIELD_WORDS)
    first, rest = bounds[open_fields] + LEADING_WORDS, sizes[open_fields] - LEADING_WORDS
    for quarter in range(QUARTERS):
        start, end = first + rest * quarter // QUARTERS, first + rest * (quarter + 1) // QUARTERS
        key_of_all = mix(whole[open_fields] - (sums[end] - sums[start]) + np.uint64(quarter + 1))
        enough = 2 * (n_fixed[open_fields] - (fixed[end] - fixed[start])) >= sizes[open_fields]
        line.append(open_fields[enough])
        key.append(key_of_all[enough])
    return np.concatenate(line), np.concatenate(key)


def parse_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line (from 0) and template of every line, once for each template it follows."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column("text")):
                split = pc.split_pattern(texts, "\n")
                line, key = template_keys(split.flatten())
                text = pc.list_parent_indices(split).to_numpy()
                first = np.searchsorted(text, np.arange(len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + text[line])),
                     pa.array((line - first[text[line]]).astype(np.int32)), pa.array(key.view(np.int64))],
                    ["doc_id", "line", "template"])

    kept = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    return kept.mapInArrow(parse, f"doc_id {dict(docs.dtypes)['doc_id']}, line int, template long")


def recurring_lines(docs: DataFrame) -> DataFrame:
    """For each document with recurring lines: their numbers, and those that an earlier one has."""
    lines = keep(parse_lines(docs), "line-templates")
    recurring = keep(lines.groupBy("template").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                     .filter("first < last").select("template", "first"), "recurring-templates")
    return (lines.join(recurring, "template")
            .groupBy("doc_id").agg(
                F.collect_set("line").alias("recurring"),
                F.collect_set(F.when(F.col("doc_id") > F.col("first"), F.col("line"))).alias("dropped")))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """`docs` with `text` less its dropped lines, and their numbers in `recurring` and `dropped`.

    Columns of `docs` with those two names give way to the new ones.
    """
    found = recurring_lines(docs)
    rows = docs.drop("recurring", "dropped").join(found, "doc_id", "left")
    none = F.array().cast("array<int>")
    lines = F.filter(F.split("text", "\n"), lambda line, number: ~F.array_contains("dropped", number))
    return rows.withColumns({"recurring": F.coalesce("recurring", none), "dropped": F.coalesce("dropped", none)}).withColumn(
        "text", F.when(F.size("dropped") > 0, F.array_join(lines, "\n")).otherwise(F.col("text")))


def template_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines whose template an earlier document has."""
    return drop_recurring_lines(documents(spark, tables_dir)).select(
        "doc_id", F.size("recurring").alias("n_recurring"), F.size("dropped").alias("n_dropped"), "text")
