"""Near duplicates: documents that share most of their five-word shingles, by b-bit MinHash.

1. Each text becomes its set of shingles, their minima under many permutations, a key for each
   band of minima, and a signature of the minima's lowest bits.
2. Documents with equal sets are one class from here on, represented by the smallest id.
3. Classes that share a band key are candidates. Connected candidates form neighbourhoods.
4. Similarity is estimated from the bits that two signatures share, less what chance would give.
   Small neighbourhoods are compared whole, larger ones band key by band key. What the estimates
   leave connected is a close neighbourhood; only its texts are fetched.
5. Within close neighbourhoods, links are confirmed on the full sets.
6. Connected links give the groups; the smallest id of each group stays.

Words are runs of anything but ASCII white space, with A-Z folded. A text with fewer words than
a shingle is one shingle; texts without words, and nulls, are linked with nothing. A row repeated
with the same id is in one group with itself. Rows without an id get groups but are never linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingsmith.llm.components import components
from ratingsmith.llm.groups import add_group_facts, frequent_keys, with_likely_keys
from ratingsmith.llm.tables import documents, keep
from ratingsmith.llm.words import NOT_SPACE, find_words, mix, runs, slices

SHINGLE_WORDS = 5
#: Links need at least this many hundredths of the joint set in common, unless told otherwise.
SIMILARITY = 85
#: A pair with 80 hundredths in common shares no band with a chance of 1 in 2 million.
BANDS, MINIMA_PER_BAND = 48, 6
MINIMA = BANDS * MINIMA_PER_BAND
#: Lowest bits kept of each minimum; the signature holds 32 minima in each 64-bit word.
BITS = 2
#: Estimates this far below a similarity of 80 hundredths or more are 5 standard errors away from it.
MARGIN = 0.15
#: Texts, and signatures, compared by one task at once.
TEXTS, SIGNATURES = 1_000, 5_000

_numbers = np.random.default_rng(85)
FACTORS = _numbers.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
SHIFTS = _numbers.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text of one slice."""
    words = find_words(texts, NOT_SPACE)
    first, shingles = runs(words, SHINGLE_WORDS)
    of_text = np.searchsorted(words.text[first], np.arange(words.texts + 1))
    bounds = words.bounds()
    for text in range(words.texts):
        found = shingles[of_text[text] : of_text[text + 1]]
        if not len(found) and bounds[text + 1] > bounds[text]:
            few = words.hash[bounds[text] : bounds[text + 1]]
            found = mix(mix(few + np.arange(len(few), dtype=np.uint64)).sum(keepdims=True))
        yield np.unique(found)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each permutation."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(((values[at : at + 4096, None] ^ SHIFTS) * FACTORS)).min(0) for at in range(0, len(values), 4096)]
    return np.min(parts, 0)


def pack_bits(values: np.ndarray) -> np.ndarray:
    """The lowest BITS of each minimum, 32 to a 64-bit word."""
    low = (values & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=1)


def estimate(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one signature to others, corrected for bits that are equal by chance."""
    differ = signature ^ others
    differ = (differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
    share = 1 - np.bitwise_count(differ).sum(axis=1) / MINIMA
    chance = 1 / (1 << BITS)
    return (share - chance) / (1 - chance)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_digest, band keys and signature; the last three null for empty sets."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch in batches:
            for row, texts in slices(batch.column("text")):
                sizes, digests, bands, signatures = [], [], [], []
                for shingles in shingle_sets(texts):
                    sizes.append(len(shingles))
                    if not len(shingles):
                        digests.append(None), bands.append(None), signatures.append(None)
                        continue
                    values = minima(shingles)
                    key = salts.copy()
                    for part in values.reshape(BANDS, MINIMA_PER_BAND).T:
                        key = mix(key ^ part)
                    digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    bands.append(key.view(np.int64))
                    signatures.append(pack_bits(values).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                     pa.array(signatures, pa.binary())], names)

    names = ["doc_id", "n_shingles", "set_digest", "bands", "signature"]
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        of_batches, f"doc_id {kind}, n_shingles long, set_digest binary, bands array<long>, signature binary")


def shared_bands(classes: DataFrame) -> DataFrame:
    """(band, leader): each band key that several classes have, with the smallest of them."""
    return (classes.select("doc_id", F.explode("bands").alias("band")).groupBy("band")
            .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("other"))
            .filter("leader < other").select("band", "leader"))


def band_members(classes: DataFrame, bands: DataFrame) -> DataFrame:
    """(unit, leader, doc_id): the classes that have each of `bands`, which is the unit."""
    keys = classes.select("doc_id", F.explode("bands").alias("band"))
    return keys.join(bands, "band").select(F.col("band").alias("unit"), "leader", "doc_id")


def whole_members(neighbourhoods: DataFrame) -> DataFrame:
    """(unit, leader, doc_id) with each neighbourhood as one unit, named and led by its smallest class."""
    return neighbourhoods.select(F.col("component").alias("unit"), F.col("component").alias("leader"),
                                 F.col("node").alias("doc_id"))


def spanning_links(ids: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all documents which are connected by any links.

    Documents are taken from a queue, compared with all that no link has reached yet, and those
    that are linked join the queue. So no link between two groups goes unseen, and a group of
    near copies takes few comparisons. `linked` says which of some places are linked with one.
    """
    left = np.arange(len(ids))
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            reached = linked(at, left)
            yield from ((int(ids[at]), int(ids[other])) for other in reached)
            queue += reached.tolist()
            left = np.setdiff1d(left, reached, assume_unique=True)


def with_facts(rows: DataFrame, key: str, **facts: Column) -> DataFrame:
    """`rows` with facts about each one's group, whose frequent keys no task receives whole."""
    return add_group_facts(rows, key, facts, frequent_keys(rows, key, facts))


def in_parts(members: DataFrame, at_once: int) -> DataFrame:
    """(doc_id, part, task): where each of `members` is compared, with about `at_once` rows a task.

    A unit whose `size` is up to `at_once` is one part. Of a larger one, members marked `everywhere`
    go to all of its parts, the others to one.
    """
    parts = F.ceil(F.col("size") / at_once)
    own = F.pmod(F.xxhash64("doc_id"), parts)
    chosen = F.when(F.col("everywhere"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(own))
    tasks = max(1, members.count() // at_once)
    return (members.select("unit", "doc_id", F.explode(chosen).alias("own"))
            .select("doc_id", F.xxhash64("unit", "own").alias("part"))
            .withColumn("task", F.pmod(F.xxhash64("part"), F.lit(tasks))))


def connect(members: DataFrame, at_once: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that connect all members of a unit which are connected by any links in it.

    First each part of a unit is compared with itself and the unit's leader. That connects a group of
    near copies, however large. Members not connected with their leader then meet the whole unit.
    """
    members = keep(with_facts(keep(members, "members"), "unit", size=F.count(F.lit(1))), "sized-members")
    led = members.withColumn("everywhere", F.col("doc_id") == F.col("leader"))
    found = keep(compare(in_parts(led, at_once)), "links")
    large = members.filter(F.col("size") > at_once)
    if large.isEmpty():
        return found
    groups = components(found).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    grouped = keep(large.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id")), "grouped-members")
    of_leader = F.max(F.when(F.col("doc_id") == F.col("leader"), F.col("group")))
    apart = keep(with_facts(grouped, "unit", led_by=of_leader, least=F.min("group"), most=F.max("group"))
                 .filter("least < most").withColumn("everywhere", F.col("group") != F.col("led_by")), "members-apart")
    return found.union(keep(compare(in_parts(apart, at_once)), "links"))


def close_neighbourhoods(classes: DataFrame, similarity: int) -> DataFrame:
    """(node, component) of classes connected by links that their signatures leave possible."""
    bands = keep(shared_bands(classes), "shared-bands")
    candidates = band_members(classes, bands).filter("doc_id > leader")
    near = components(candidates.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct())
    near = keep(with_facts(near, "component", size=F.count(F.lit(1))), "neighbourhoods")
    members = whole_members(near.filter(F.col("size") <= SIGNATURES))
    inside = near.filter(F.col("size") > SIGNATURES).select(F.col("node").alias("doc_id"))
    if not inside.isEmpty():
        members = members.union(band_members(classes.join(inside, "doc_id", "left_semi"), bands))
    least = similarity / 100 - MARGIN

    def possible_links(rows: pa.Table) -> pa.Table:
        signatures, ids, parts = signature_words(rows), rows["doc_id"].to_numpy(), rows["part"].to_numpy()
        found = []
        for part in pd.Series(parts).groupby(parts).indices.values():
            own = signatures[part]
            found += spanning_links(ids[part], lambda at, left, own=own: left[estimate(own[at], own[left]) >= least])
        return link_table(found)

    def compare(placed: DataFrame) -> DataFrame:
        rows = classes.select("doc_id", "signature").join(placed, "doc_id")
        return rows.groupBy("task").applyInArrow(possible_links, "a long, b long")

    return components(connect(members, SIGNATURES, compare))


def signature_words(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64).reshape(len(rows), -1)


def link_table(found: list[tuple[int, int]]) -> pa.Table:
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def links(docs: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """Confirmed links (a, b) between classes, enough to connect every group."""
    close = close_neighbourhoods(classes, similarity)
    texts = keep(with_likely_keys(docs.select("doc_id", "text"), close.select(F.col("node").alias("doc_id")), "doc_id")
                 .join(close.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                 .join(classes.select("doc_id", "signature"), "doc_id"), "close-texts")

    def confirmed_links(rows: pa.Table) -> pa.Table:
        sets = [shingles for _, part in slices(rows["text"]) for shingles in shingle_sets(part)]
        signatures, ids, parts = signature_words(rows), rows["doc_id"].to_numpy(), rows["part"].to_numpy()

        def linked(at: int, left: np.ndarray) -> np.ndarray:
            possible = left[estimate(signatures[part[at]], signatures[part[left]]) >= similarity / 100 - MARGIN]
            return np.array([other for other in possible if similar(sets[part[at]], sets[part[other]], similarity)], np.int64)

        found = []
        for part in pd.Series(parts).groupby(parts).indices.values():
            found += spanning_links(ids[part], linked)
        return link_table(found)

    def compare(placed: DataFrame) -> DataFrame:
        return texts.join(placed, "doc_id").groupBy("task").applyInArrow(confirmed_links, "a long, b long")

    return connect(whole_members(close), TEXTS, compare)


def similar(one: np.ndarray, other: np.ndarray, similarity: int) -> bool:
    """Whether two sets have at least `similarity` hundredths of their union in common."""
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= similarity * (len(one) + len(other) - common)


def near_duplicate_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of `docs`; `similarity` is 80 or more."""
    prints = keep(fingerprints(docs), "fingerprints")
    sets = prints.select("doc_id", "n_shingles", "set_digest")
    full = sets.filter("n_shingles > 0")
    facts = {"class_id": F.min("doc_id")}
    members = keep(add_group_facts(full, "set_digest", facts, frequent_keys(full, "set_digest", facts)), "classes")
    chosen = members.filter("doc_id = class_id").select("doc_id").distinct()
    classes = prints.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id", "set_digest"])
    groups = components(links(docs, keep(classes, "class-fingerprints"), similarity))
    grouped = members.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    alone = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One whole row of each group of near duplicates, with the columns of `docs`."""
    stays = near_duplicate_groups(docs, similarity).filter("kept").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    first = Window.partitionBy("id").orderBy(F.xxhash64("row.text"))
    return (rows.join(stays, rows["id"].eqNullSafe(stays["id"]), "left_semi")
            .withColumn("place", F.when(F.col("id").isNull(), 1).otherwise(F.row_number().over(first)))
            .filter("place = 1").select("row.*"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it stays."""
    return near_duplicate_groups(documents(spark, tables_dir))
