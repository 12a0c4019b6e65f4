"""Each user's best products by predicted rating, without scoring every pair.

A predicted rating is the dot product of two factor vectors, so it is at most the product of
their lengths. That makes most pairs unnecessary:

1. every user is scored against the category's longest product vectors, a small bounded table;
2. the k-th score found, divided by the length of the user's vector, is the length that any other
   product needs to enter the list;
3. the other products are put in blocks of similar length and the users in blocks of similar
   need, and only blocks that can change a list are scored against each other.

The lists are exact: a block is passed over only if none of its products can enter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingsmith.operators.rankings import top_k
from ratingsmith.session import materialize, shuffle_partitions

#: Products of each category that every user is scored against. Spark cuts such lists off before
#: the shuffle up to this size.
LEADERS = 1_000
#: Users, and products, in a block.
BLOCK = 2_048
#: User blocks that share one copy of a category's product blocks.
BLOCKS_PER_COPY = 16
#: Room for rounding when lengths are compared.
SLACK = 1 + 1e-5

LISTS = "array<struct<product_index:int,rating:float>>"


def length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(vectors), -1)


def _by_category(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Parts of at most BLOCK rows, each of one category, in the order of the rows."""
    names = np.asarray(batch.column("category").to_pylist(), dtype=object)
    for name in dict.fromkeys(names):
        part = batch.take(pa.array(np.flatnonzero(names == name)))
        for at in range(0, len(part), BLOCK):
            yield name, part.slice(at, BLOCK)


def _best(scores: np.ndarray, products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Product numbers and scores of the k highest scores in each row; ties go to smaller numbers."""
    k = min(k, scores.shape[1])
    top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    found, ids = np.take_along_axis(scores, top, 1), products[top]
    order = np.lexsort((ids, -found))
    return np.take_along_axis(ids, order, 1), np.take_along_axis(found, order, 1)


def _lists(ids: np.ndarray, scores: np.ndarray, wanted: np.ndarray) -> pa.Array:
    items = pa.StructArray.from_arrays([pa.array(ids[wanted], pa.int32()), pa.array(scores[wanted], pa.float32())],
                                       ["product_index", "rating"])
    ends = np.concatenate([[0], wanted.sum(1).cumsum()])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)


def _score_leaders(users: DataFrame, leaders: dict[str, tuple[np.ndarray, np.ndarray]], k: int, key: str) -> DataFrame:
    """`users` with their best leaders, the score to beat, and the length a product needs for it."""
    shared = users.sparkSession.sparkContext.broadcast(leaders)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, part in _by_category(batch):
                if name not in shared.value:
                    continue
                products, vectors = shared.value[name]
                mine = _matrix(part.column("features"))
                ids, scores = _best(mine @ vectors.T, products, k)
                to_beat = scores[:, -1].astype(np.float64)
                own = np.sqrt((mine.astype(np.float64) ** 2).sum(1))
                need = np.divide(to_beat, own, out=np.full(len(own), np.inf), where=own > 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("category"), part.column(key), part.column("features"),
                     _lists(ids, scores, np.ones(ids.shape, bool)), pa.array(to_beat), pa.array(need)], names)

    names = ["category", key, "features", "recommendations", "to_beat", "need"]
    kind = dict(users.dtypes)[key]
    return users.select("category", key, "features").mapInArrow(
        score, f"category string, {key} {kind}, features array<float>, recommendations {LISTS}, to_beat double, need double")


def _in_blocks(rows: DataFrame, by: str, key: str) -> DataFrame:
    """One row for each block of rows with similar `by`: its range, and the rows' columns as lists."""
    columns = [c for c in rows.columns if c not in ("category", by)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, part in _by_category(batch):
                values = part.column(by).to_numpy()
                lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(c)) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([values.min()]), pa.array([values.max()]), *lists],
                    ["category", "low", "high", *columns])

    kinds = dict(rows.dtypes)
    ordered = (rows.repartitionByRange(shuffle_partitions(rows.sparkSession), "category", by, key)
               .sortWithinPartitions("category", by, key))
    return ordered.mapInArrow(gather, "category string, low double, high double, " + ", ".join(
        f"{c} array<{kinds[c]}>" for c in columns))


def block_pairs(users: DataFrame, products: DataFrame, key: str, copies: int) -> DataFrame:
    """Blocks of users beside the blocks of products that hold something long enough for one of them.

    Each category's product blocks are copied `copies` times, and its user blocks spread over the
    copies, so a category with most of the users is scored by many tasks.
    """
    mine = _in_blocks(users, "need", key).withColumn("copy", F.pmod(F.xxhash64(key), F.lit(copies)))
    theirs = _in_blocks(products, "length", "product_index").select(
        F.col("category").alias("of"), F.col("high").alias("longest"), "product_index", F.col("features").alias("vectors"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("of_copy"))
    return mine.join(theirs, (F.col("category") == F.col("of")) & (F.col("copy") == F.col("of_copy"))
                     & (F.col("longest") * SLACK > F.col("low")))


def better_products(scores: np.ndarray, to_beat: np.ndarray, products: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of `scores` above their score to beat, with product numbers and scores of each one's k best, and which count.

    Most rows have none, so only the others are sorted.
    """
    some = np.flatnonzero(scores.max(axis=1) > to_beat)
    if not len(some):
        return some, np.zeros((0, 0), np.int32), np.zeros((0, 0), np.float32), np.zeros((0, 0), bool)
    ids, best = _best(scores[some], products, k)
    return some, ids, best, best > to_beat[some, None]


def _score_pairs(pairs: DataFrame, k: int, key: str) -> DataFrame:
    """What each pair of blocks adds to its users' lists."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                users, mine, to_beat, products, theirs = [
                    batch.column(c)[row].values for c in (key, "features", "to_beat", "product_index", "vectors")]
                some, ids, scores, wanted = better_products(
                    _matrix(mine) @ _matrix(theirs).T, to_beat.to_numpy(), products.to_numpy(), k)
                if len(some):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column("category")[row].as_py()] * len(some)), users.take(pa.array(some)),
                         _lists(ids, scores, wanted)], ["category", key, "recommendations"])

    kind = dict(pairs.dtypes)[key].removeprefix("array<").removesuffix(">")
    return pairs.select("category", key, "features", "to_beat", "product_index", "vectors").mapInArrow(
        score, f"category string, {key} {kind}, recommendations {LISTS}")


def best_products(users: DataFrame, products: DataFrame, k: int = 10, key: str = "user_index",
                  leaders: int = LEADERS) -> DataFrame:
    """(category, key, recommendations): each user's k products with the highest predicted ratings.

    `users` holds (category, key, features) and `products` (category, product_index, features), with
    vectors of one size in each category. A category with fewer than k products gives shorter lists;
    users of a category without products get no row.
    """
    products = products.select("category", "product_index", "features", length("features").alias("length"))
    longest = [F.col("length").desc(), F.col("product_index").asc()]
    tops: dict[str, list] = {}
    for row in top_k(products, ["category"], longest, max(k, leaders), "place").orderBy("category", "place").collect():
        tops.setdefault(row["category"], []).append(row)
    scored = _score_leaders(users, {
        name: (np.array([r["product_index"] for r in rows], np.int32), np.array([r["features"] for r in rows], np.float32))
        for name, rows in tops.items()}, k, key)
    last = [(name, rows[-1]["length"], rows[-1]["product_index"])
            for name, rows in tops.items() if len(rows) == max(k, leaders)]
    if not last:
        return scored.select("category", key, "recommendations")

    scored = materialize(scored)
    ends = F.broadcast(users.sparkSession.createDataFrame(last, "category string, end double, end_index int"))
    open_lists = scored.join(ends, "category").where(F.col("end") * SLACK > F.col("need"))
    needs = open_lists.groupBy("category").agg(F.min("need").alias("least"), F.count(F.lit(1)).alias("users"))
    needs = [tuple(r) for r in needs.collect()]
    if not needs:
        return scored.select("category", key, "recommendations")
    least = F.broadcast(users.sparkSession.createDataFrame(needs, "category string, least double, users long"))
    rest = products.join(ends, "category").join(least, "category").where(
        (F.col("length") * SLACK > F.col("least"))
        & ((F.col("length") < F.col("end")) | ((F.col("length") == F.col("end")) & (F.col("product_index") > F.col("end_index")))))
    copies = 1 + max(n for _, _, n in needs) // (BLOCK * BLOCKS_PER_COPY)
    pairs = block_pairs(open_lists.select("category", key, "features", "to_beat", "need"),
                        rest.select("category", "product_index", "features", "length"), key,
                        min(copies, shuffle_partitions(users.sparkSession)))
    parts = scored.select("category", key, "recommendations").unionByName(_score_pairs(pairs, k, key))
    lists = F.collect_list("recommendations")
    ranked = F.transform(F.flatten(lists), lambda item: F.struct(
        (-item["rating"]).alias("below"), item["product_index"].alias("product_index")))
    best = F.transform(F.slice(F.sort_array(ranked), 1, k), lambda item: F.struct(
        item["product_index"].alias("product_index"), (-item["below"]).alias("rating")))
    # Most users have their first list alone, which is in order.
    return parts.groupBy("category", key).agg(F.when(F.size(lists) == 1, lists[0]).otherwise(best).alias("recommendations"))
