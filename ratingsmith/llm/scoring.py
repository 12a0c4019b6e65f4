"""Splits of labelled documents and scores written by one function for a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsmith.llm.words import slices


def split_number(doc_id: Column, parts: int) -> Column:
    """A document's part, from 0, by the crc32 of its id written as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def drawn_rows(rows: DataFrame, most: int) -> DataFrame:
    """About `most` of the rows, or all if there are fewer, drawn by `doc_id`."""
    return rows.filter(F.shiftrightunsigned(F.xxhash64("doc_id"), 1) < F.lit(drawn_hashes(most, rows.select("doc_id").count())))


def drawn_hashes(most: int, count: int) -> int:
    """How many of 2^63 hash values to draw so that about `most` of `count` rows have one."""
    return min((1 << 63) - 1, (most << 63) // max(1, count))


def score_batches(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], keep: list[str],
                  names: tuple[str, ...]) -> DataFrame:
    """The `keep` columns of each document and, after them, `names`: the rows of numbers that `score` gives for texts.

    A column of `docs` that is called like a number and kept comes first, unchanged.
    """
    kept = [f"kept_{place}" for place in range(len(keep))]
    given = [f"given_{place}" for place in range(len(names))]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(source)):
                part = batch.slice(row, len(texts))
                numbers = [pa.array(np.asarray(values, np.float64)) for values in score(texts)]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *numbers], [*kept, *given])

    source = kept[keep.index("text")] if "text" in keep else "text"
    read = dict(zip(kept, keep, strict=True)) | {source: "text"}
    rows = docs.select(*(F.col(f"`{name}`").alias(alias) for alias, name in read.items()))
    schema = rows.select(*kept, *(F.lit(0.0).alias(name) for name in given)).schema
    return rows.mapInArrow(scored, schema).toDF(*keep, *names)
