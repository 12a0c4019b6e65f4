"""Hard negatives: rows that are close to an anchor, though not as close as its positives, but have another label.

Anchors are compared with all rows, block by block. Within a block, rows above a threshold are found
the way L2AP joins do it: dimensions that carry most come first, and a row's last ones stay out of the
index as long as the norm of what they hold can't reach the threshold. Scores are added up over the
indexed dimensions, pairs that the rest can't lift to the threshold fall away, and what is left is
scored exactly. Thresholds start high and are lowered for anchors that still lack rows.

1. Each anchor's positives are the nearest rows with its label; blocks offer their nearest ones.
2. Each positive sets a window of scores, and blocks offer their best rows of other labels within it.

Rows without a label or vector, or with a component that is null, NaN or infinite, take no part. Of rows with
the same id, one counts. Shorter vectors are taken to go on with zeros. Ties go to the smaller id.
Scores must fit in 64 bits. Without anchors or rows there are no results; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingsmith.llm.tables import keep
from ratingsmith.sources.tables import read_table

POSITIVES, NEGATIVES = 5, 3
#: A negative has between these hundredths of the positive's score.
LOWEST, HIGHEST = 50, 95
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Numbers in the vectors of a block; a task holds one block of rows and one of anchors.
BLOCK_NUMBERS = 1 << 18
#: Queries searched at once, and dimensions that enter the index together.
QUERIES_AT_ONCE, STEP = 256, 8
#: Thresholds for positives, as shares of the highest score that is possible; the last takes in every row.
SHARES_OF_HIGHEST = (0.4, 0.3, 0.2, -2.0)
#: Thresholds for negatives: how far down into the lowest window.
SHARES_OF_WINDOW = (0.05, 0.2, 1.0)


class VectorIndex:
    """Rows of whole numbers, searched for those whose inner product with a query reaches a threshold."""

    def __init__(self, rows: np.ndarray) -> None:
        values = rows.astype(np.float64)
        self.rows = rows
        self.dimensions = np.argsort(-(values ** 2).sum(0), kind="stable")
        self.values = values[:, self.dimensions]
        self.rest = self.norms_of_rest(self.values)

    @staticmethod
    def norms_of_rest(values: np.ndarray) -> np.ndarray:
        """Norms of what follows the first 0, STEP, 2 * STEP ... dimensions."""
        ends = np.arange(0, values.shape[1], STEP)
        squares = np.add.reduceat(values ** 2, ends, axis=1) if len(ends) else np.zeros((len(values), 0))
        return np.sqrt(np.concatenate([squares[:, ::-1].cumsum(1)[:, ::-1], np.zeros((len(values), 1))], axis=1))

    def search(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of all pairs that reach the query's threshold."""
        values = queries[:, self.dimensions].astype(np.float64)
        rest = self.norms_of_rest(values)
        # What a row must hold at least so that some query can reach its threshold by it.
        needed = np.min(least / np.maximum(rest[:, 0], 1e-9), initial=np.inf)
        indexed = (self.rest >= needed).sum(1).clip(0, self.rest.shape[1] - 1)
        order = np.argsort(-indexed, kind="stable")
        longer = np.searchsorted(-indexed[order], -np.arange(self.rest.shape[1] + 1), side="right")
        scores = np.zeros((len(queries), len(order)))
        for step in range(self.rest.shape[1] - 1):
            part, holding = slice(step * STEP, (step + 1) * STEP), order[: longer[step + 1]]
            scores[:, : len(holding)] += values[:, part] @ self.values[holding, part].T
        for step in range(self.rest.shape[1]):
            same = slice(longer[step + 1], longer[step])
            scores[:, same] += rest[:, step, None] * self.rest[order[same], step]
        query, place = np.nonzero(scores >= (least - 1e-9 * np.abs(scores).max(initial=0) - 1e-3)[:, None])
        row = order[place]
        exact = np.concatenate([np.einsum("ij,ij->i", queries[query[at : at + 65536]], self.rows[row[at : at + 65536]])
                                for at in range(0, len(row), 65536)] or [np.zeros(0, np.int64)])
        reached = exact >= least[query]
        return query[reached], row[reached], exact[reached]


def lower_until_filled(index: VectorIndex, queries: np.ndarray, thresholds: list[np.ndarray],
                       choose: Callable[[int, np.ndarray, np.ndarray], tuple[list[tuple], bool]]) -> list[tuple]:
    """What `choose` takes of each query's rows at the first of the falling thresholds that gives it enough.

    `choose` gets the query's number, rows and scores, and returns what it takes and whether that is all it needs.
    """
    taken, left = [], np.arange(len(queries))
    for least in thresholds:
        unfilled = []
        for at in range(0, len(left), QUERIES_AT_ONCE):
            some = left[at : at + QUERIES_AT_ONCE]
            query, row, score = index.search(queries[some], least[some])
            bounds = np.searchsorted(query, np.arange(len(some) + 1))
            for i, number in enumerate(some):
                chosen, filled = choose(number, row[bounds[i] : bounds[i + 1]], score[bounds[i] : bounds[i + 1]])
                if filled or least is thresholds[-1]:
                    taken += chosen
                else:
                    unfilled.append(number)
        left = np.array(unfilled, np.int64)
    return taken


def nearest_alike(rows: pa.Table, anchors: pa.Table) -> list[tuple]:
    """(anchor, positive, score): the POSITIVES nearest rows of one block with the anchor's label."""
    (ids, labels, vectors), (anchor_ids, anchor_labels, queries) = arrays(rows, anchors)
    found = []
    for label in np.intersect1d(anchor_labels, labels):
        alike, asking = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
        index = VectorIndex(vectors[alike])
        highest = np.linalg.norm(queries[asking].astype(np.float64), axis=1) * index.rest[:, 0].max()

        def choose(number: int, row: np.ndarray, score: np.ndarray) -> tuple[list[tuple], bool]:
            anchor, others = anchor_ids[asking[number]], ids[alike[row]]
            best = np.lexsort((others, -score))[: POSITIVES + 1]
            best = best[others[best] != anchor][:POSITIVES]
            return [(anchor, others[i], score[i]) for i in best], len(best) == POSITIVES

        found += lower_until_filled(index, queries[asking], [share * highest for share in SHARES_OF_HIGHEST], choose)
    return found


def best_unlike(rows: pa.Table, anchors: pa.Table) -> list[tuple]:
    """(anchor, positive, positive's score, negative, score): the NEGATIVES best rows of one block in each window."""
    (ids, labels, vectors), (anchor_ids, anchor_labels, queries) = arrays(rows, anchors)
    windows = [[(p["id"], p["score"], -(-LOWEST * p["score"] // 100), HIGHEST * p["score"] // 100) for p in some]
               for some in anchors["positives"].to_pylist()]
    top, bottom = (np.array([min(w[i] for w in some) for some in windows], np.float64) for i in (3, 2))

    def choose(number: int, row: np.ndarray, score: np.ndarray) -> tuple[list[tuple], bool]:
        unlike = labels[row] != anchor_labels[number]
        others, score = ids[row[unlike]], score[unlike]
        order = np.lexsort((others, -score))
        others, score, chosen, filled = others[order], score[order], [], True
        for positive, its_score, low, high in windows[number]:
            first = np.searchsorted(-score, -high)
            best = [i for i in range(first, min(first + NEGATIVES, len(score))) if score[i] >= low]
            filled &= len(best) == NEGATIVES or low > high
            chosen += [(anchor_ids[number], positive, its_score, others[i], score[i]) for i in best]
        return chosen, filled

    thresholds = [top - share * np.maximum(top - bottom, 0) for share in SHARES_OF_WINDOW]
    return lower_until_filled(VectorIndex(vectors), queries, [*thresholds[:-1], np.minimum(top, bottom)], choose)


def arrays(*tables: pa.Table) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, vectors) of each table; all vectors get the length of the longest."""
    lists = [table["vector"].combine_chunks() for table in tables]
    lengths = [np.diff(found.offsets.to_numpy()) for found in lists]
    width = max((int(length.max(initial=0)) for length in lengths), default=0) or 1
    result = []
    for table, found, length in zip(tables, lists, lengths, strict=True):
        vectors = np.zeros((len(length), width), np.int64)
        vectors[np.arange(width) < length[:, None]] = found.flatten().to_numpy()
        result.append((table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors))
    return result


def in_blocks(rows: DataFrame, anchors: DataFrame, find: Callable[[pa.Table, pa.Table], list[tuple]],
              names: list[str]) -> DataFrame:
    """What `find` gives for each block of rows with each block of anchors; all columns are long."""
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    size = max(1, BLOCK_NUMBERS // max(width, 1))
    of_rows, of_anchors = -(-n // size) or 1, -(-anchors.count() // size) or 1

    def dealt(table: DataFrame, own: int, others: int, cell: Callable[[Column, Column], Column]) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own))
        cells = F.transform(F.sequence(F.lit(0), F.lit(others - 1)), lambda other: cell(block, other))
        return table.withColumn("cell", F.explode(cells)).repartition(2 * of_rows * of_anchors, "cell").groupBy("cell")

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = find(rows, anchors) if len(rows) and len(anchors) else []
        return pa.table(dict(zip(names, np.array(found, np.int64).reshape(-1, len(names)).T, strict=True)))

    return dealt(rows, of_rows, of_anchors, lambda block, other: block * of_anchors + other).cogroup(
        dealt(anchors, of_anchors, of_rows, lambda block, other: other * of_anchors + block)
    ).applyInArrow(compare, ", ".join(f"{name} long" for name in names))


def usable_rows(vectors: DataFrame) -> DataFrame:
    """vec_id, label and vector of whole numbers of the rows (vec_id, label, embedding) that take part."""
    number = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return (vectors.filter(F.col("label").isNotNull() & F.col("embedding").isNotNull() & number)
            .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def first_rows(found: DataFrame, group: list[str], score: str, row: str, most: int) -> DataFrame:
    """`found` with `rank` from 1 within its group, by falling score and then by id, up to `most`."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores, for rows (vec_id, label, embedding)."""
    rows = keep(usable_rows(vectors), "vectors")
    anchors = keep(rows.filter(is_anchor), "anchors")
    positives = keep(first_rows(in_blocks(rows, anchors, nearest_alike, ["anchor_id", "positive_id", "positive_score"]),
                                ["anchor_id"], "positive_score", "positive_id", POSITIVES), "positives")
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    found = in_blocks(rows, anchors.join(windows, "vec_id"), best_unlike,
                      ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return first_rows(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth row of the embeddings table, a seventh of whose labels count as the next one."""
    mislabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", mislabelled.alias("label"), "embedding")
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0)
