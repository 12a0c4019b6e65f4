"""Facts about groups of rows that share a key, given to every row, however large a group is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A key held by more than this share of the rows is frequent, so there are at most 1,000.
FREQUENT_SHARE = 0.001
#: A set of hashes is known by this many of their bits, which takes 8 MB however many there are.
HASH_BITS = 26


def frequent_keys(rows: DataFrame, key: str, facts: dict[str, Column]) -> DataFrame:
    """Keys that may exceed FREQUENT_SHARE, with their exact facts; 1 / FREQUENT_SHARE at most.

    Misra-Gries counting, which `freqItems` does, misses no frequent key but names others too.
    A second pass verifies the candidates by computing the facts from all of their rows.
    """
    found = rows.filter(F.col(key).isNotNull()).freqItems([key], FREQUENT_SHARE)
    candidates = found.select(F.explode(found.columns[0]).alias(key))
    return (rows.join(F.broadcast(candidates), key, "left_semi")
            .groupBy(key).agg(*[fact.alias(name) for name, fact in facts.items()]))


def add_group_facts(rows: DataFrame, key: str, facts: dict[str, Column], frequent: DataFrame) -> DataFrame:
    """`rows` with each of `facts` (aggregates) of the row's group, by `key`.

    Rows of frequent keys get them from a broadcast and are never shuffled; what is left has no
    large group and is shuffled by key.
    """
    group = Window.partitionBy(key)
    common = rows.join(F.broadcast(frequent), key)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return common.unionByName(others.select("*", *[fact.over(group).alias(name) for name, fact in facts.items()]))


def join_facts(rows: DataFrame, facts: DataFrame, key: str, frequent: DataFrame) -> DataFrame:
    """`rows` with the columns of `facts`, which has one row for a key at most, or nulls.

    Rows of frequent keys get theirs from a broadcast, so no task receives them all.
    """
    keys = F.broadcast(frequent.select(key))
    common = rows.join(keys, key, "left_semi").join(F.broadcast(facts.join(keys, key, "left_semi")), key, "left")
    return common.unionByName(rows.join(keys, key, "left_anti").join(facts, key, "left"))


def hash_bits(rows: DataFrame, hashed: Column) -> np.ndarray:
    """A bit for each value of HASH_BITS bits: whether some hash in `rows` may end so."""
    slot = hashed.bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    found = (rows.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot") % (1 << 15)).alias("bits")))
    bits = np.zeros((1 << HASH_BITS) // 8, np.uint8)
    for part, some in found.collect():  # one row for each 4 kB of the bits at most
        bits[part << 12 : part + 1 << 12] = np.frombuffer(some, np.uint8)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set; those that are in it always are."""
    slot = hashes.astype(np.uint64, copy=False) & np.uint64((1 << HASH_BITS) - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def with_likely_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` may be in `keys`, and few others, so that a join after it moves little else."""
    shared = rows.sparkSession.sparkContext.broadcast(hash_bits(keys, F.xxhash64(key)))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
            yield batch.filter(pa.array(may_hold(shared.value, hashes))).select(range(batch.num_columns - 1))

    return rows.select("*", F.xxhash64(key).alias("_hash")).mapInArrow(choose, rows.schema)
