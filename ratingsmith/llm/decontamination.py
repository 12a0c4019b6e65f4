"""Benchmark decontamination: documents that hold a test item, found by BM25 with block-max WAND.

Test items form an inverted index. Each document is a query, and an item's score is its share of
the score that the item's own text would get. What an item must score to be retrieved follows from
the words that may be lacking while the overlaps below are still reached, so retrieval rejects
nothing that they accept. Words whose highest scores together stay far below that need no look-up
unless some rarer word is there; blocks of items whose highest scores cannot add up to it are
skipped. That leaves few documents to score in full, and loses none.

A retrieved item counts as found if the document holds at least OVERLAP of the five-word shingles
of its first half (the question) and of its second half (the answer). Items of under five words
must stand there as they are. Null and empty items or texts match nothing. Items that repeat an id
or a text are found separately.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingsmith.llm.tables import documents, keep
from ratingsmith.llm.words import ALPHANUMERIC, Words, find_words, runs, slices
from ratingsmith.sources.tables import read_table

OVERLAP = 0.8
#: Share of the score needed that the commonest words may have together without a look-up.
IDLE = 0.1
#: Room for sums in single precision.
ROUNDING = 1e-4
SHINGLE_WORDS = 5
#: BM25's usual settings for repeated words and long items.
K1, B = 1.2, 0.75
#: Items whose highest scores are kept together.
BLOCK_ITEMS = 8
#: Items in one index; more items take further passes over the documents.
INDEX_ITEMS = 20_000


def most_lacking(values: np.ndarray, shingles: np.ndarray, length: int) -> float:
    """The most of an item's word `values` that a text can lack while OVERLAP of both halves is there.

    A word is lacking only where all shingles over it are. Going from left to right, `best` holds
    the most so far by how many of the last shingles lack in a row, and how many in this half.
    """
    half = -(-len(shingles) // 2)
    best = np.zeros((length + 1, 1))
    best[:length] = -np.inf
    for start, end in ((0, half), (half, len(shingles))):
        firsts = np.unique(shingles[start:end], return_index=True)[1]
        counts = np.isin(np.arange(end - start), firsts)
        allowed = int(len(firsts) * (1 - OVERLAP) + 1e-9)
        best = np.column_stack([best.max(axis=1), np.full((length + 1, allowed), -np.inf)])
        for value, counted in zip(values[start:end], counts, strict=True):
            lacks = best
            if counted:
                lacks = np.full_like(best, -np.inf)
                lacks[:, 1:] = best[:, :-1]
            best = np.vstack([best.max(axis=0), lacks[:-1]])
            best[length] = np.maximum(best[length], lacks[length]) + value
    # The last words have no shingle of their own; as many of them lack as shingles before them.
    ends = np.concatenate([[0], np.cumsum(values[len(shingles) :][::-1])])
    return float((best.max(axis=1) + np.append(ends, ends[-1])).max())


class ItemIndex:
    """Inverted index of the words of test items, with block-wise highest scores."""

    def __init__(self, texts: list[str]) -> None:
        words = find_words(pc.utf8_lower(pa.array(texts, pa.large_string())), ALPHANUMERIC)
        sizes, bounds = words.counts(), words.bounds()
        self.items = len(texts)
        self.blocks = -(-self.items // BLOCK_ITEMS)
        self.words, term = np.unique(words.hash, return_inverse=True)
        pair, times = np.unique(term * self.items + words.text, return_counts=True)
        self.term, self.item = pair // self.items, pair % self.items
        holders = np.bincount(self.term, minlength=len(self.words))
        rarity = np.log(1 + (self.items - holders + 0.5) / (holders + 0.5))
        length = 1 - B + B * sizes / max(sizes.mean() if len(sizes) else 1, 1)
        score = rarity[self.term] * times * (K1 + 1) / (times + K1 * length[self.item])
        self.score = score / np.bincount(self.item, score, self.items)[self.item]
        #: The share of its own score at which each item is retrieved.
        self.least = np.ones(self.items)
        self.halves = []
        worth = self.score / times
        for item, size in enumerate(sizes):
            place = slice(bounds[item], bounds[item + 1])
            own = Words(1, np.zeros(size, int), *[None] * 2, words.hash[place], *[None] * 2)
            length = min(SHINGLE_WORDS, int(size))
            shingles = runs(own, length)[1] if size else np.zeros(0, np.uint64)
            half = -(-len(shingles) // 2)
            self.halves.append((length, np.unique(shingles[:half]), np.unique(shingles[half:])))
            if size:
                values = worth[np.searchsorted(pair, term[place] * self.items + item)]
                self.least[item] = (1 - most_lacking(values, shingles, length)) * (1 - ROUNDING)
        # From here on an item is retrieved at a score of 1.
        self.score /= self.least[self.item]
        self.first = np.searchsorted(self.term, np.arange(len(self.words) + 1))
        # Each word's highest score in each block that holds it, in the order of words and blocks.
        holding = self.term * self.blocks + self.item // BLOCK_ITEMS
        begins = np.flatnonzero(np.append(True, holding[1:] != holding[:-1])) if len(holding) else np.zeros(0, int)
        self.highest = np.maximum.reduceat(self.score, begins) if len(begins) else np.zeros(0)
        self.block = holding[begins] % max(self.blocks, 1)
        self.first_block = np.searchsorted(holding[begins], np.arange(len(self.words) + 1) * self.blocks)
        # The commonest words by their highest scores, while they cannot reach 1 together.
        top = np.maximum.reduceat(self.highest, self.first_block[:-1]) if len(begins) else np.zeros(0)
        order = np.argsort(top)
        total = np.cumsum(top[order])
        idle = total < IDLE
        self.needed = np.ones(len(self.words), bool)
        self.needed[order[idle]] = False
        self.idle_score = float(total[idle].max(initial=0))

    @staticmethod
    def entries(first: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entries of all terms, one after another, number of each term's), where a term's begin at `first`."""
        times = first[terms + 1] - first[terms]
        return np.arange(times.sum()) + np.repeat(first[terms + 1] - np.cumsum(times), times), times

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of the items in one slice."""
        if not len(self.words):
            return
        words = find_words(pc.utf8_lower(texts), ALPHANUMERIC)
        bounds = words.bounds()
        term = np.minimum(np.searchsorted(self.words, words.hash), len(self.words) - 1)
        known = np.flatnonzero(self.words[term] == words.hash)
        text = words.text[known]
        needed = self.needed[term[known]]
        pairs = np.unique(text[needed] * len(self.words) + term[known][needed])
        listed, times = self.entries(self.first_block, pairs % len(self.words))
        cell = np.repeat(pairs // len(self.words), times) * self.blocks + self.block[listed]
        reach = np.bincount(cell, self.highest[listed], len(texts) * self.blocks).reshape(-1, self.blocks) + self.idle_score
        for at in np.flatnonzero(reach.max(axis=1) >= 1):
            terms = np.unique(term[known[slice(*np.searchsorted(text, [at, at + 1]))]])
            listed, _ = self.entries(self.first, terms)
            listed = listed[reach[at][self.item[listed] // BLOCK_ITEMS] >= 1]
            scores = np.bincount(self.item[listed], self.score[listed], self.items)
            own = words.hash[bounds[at] : bounds[at + 1]]
            shingles: dict[int, np.ndarray] = {}
            for item in np.flatnonzero(scores >= 1):
                length, *halves = self.halves[item]
                if length not in shingles:
                    shingles[length] = np.unique(runs(Words(1, np.zeros(len(own), int), *[None] * 2, own, *[None] * 2), length)[1])
                overlaps = [_share_in(half, shingles[length]) for half in halves]
                if min(overlaps) >= OVERLAP:
                    yield int(at), int(item), min(float(scores[item] * self.least[item]), 1.0), *overlaps


def _share_in(half: np.ndarray, shingles: np.ndarray) -> float:
    """The share of `half` that is among the sorted `shingles`; 1 if it is empty."""
    if not len(half) or not len(shingles):
        return float(not len(half))
    return float((shingles[np.minimum(np.searchsorted(shingles, half), len(shingles) - 1)] == half).mean())


def find_test_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, score and overlaps for each test item that each document holds.

    `items` has `item_id` and `text`. They are indexed INDEX_ITEMS at a time.
    """
    spark = docs.sparkSession
    kinds = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(items.dtypes)['item_id']}"
    schema = f"{kinds}, score double, question_overlap double, answer_overlap double"
    items = items.filter("length(trim(text)) > 0").select("item_id", "text")
    parts = max(1, -(-items.count() // (INDEX_ITEMS // 2)))

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("item_id", "ascending"), ("text", "ascending")])
        index = ItemIndex(rows["text"].to_pylist()), rows["item_id"].to_pylist()
        return pa.table({"part": rows["part"][:1], "index": pa.array([pickle.dumps(index)], pa.binary())})

    # Indexes are built in tasks; one at a time comes to the driver, to be sent out.
    built = keep(items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))).repartition(parts, "part")
                 .groupBy("part").applyInArrow(build, "part long, index binary"), "item-indexes")
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        for row in built.filter(F.col("part") == part).collect():
            matches = docs.select("doc_id", "text").mapInArrow(_finder(spark.sparkContext.broadcast(pickle.loads(row["index"]))), schema)
            found = found.unionByName(matches)
    return found


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids = shared.value
        for batch in batches:
            for row, texts in slices(batch.column("text")):
                matches = list(index.find(texts))
                if matches:
                    owner, item, *scores = zip(*matches, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array([row + o for o in owner])),
                         pa.array([item_ids[i] for i in item]), *map(pa.array, scores)],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return find


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no test item; rows without an id are judged by their text alone."""
    own = F.coalesce(F.col("doc_id").cast("string"), F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = docs.select(F.struct("*").alias("row"), own.alias("own"))
    found = find_test_items(docs.select(own.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("own")).distinct()
    return rows.join(found, "own", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    return find_test_items(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
