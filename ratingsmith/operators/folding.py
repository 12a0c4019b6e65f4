"""Factors of users whom a trained model does not know, fitted to their own ratings.

With the products' factors fixed, a user's factors are the non-negative vector with the least squared
error over their ratings, plus a penalty on its length that grows with the number of ratings. All
that the fit needs of the ratings are sums, which Spark adds up before the shuffle, so a user
with a very large share of the ratings is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A fit ends when no factor moves by more than this, or after this many rounds.
PRECISION, ROUNDS = 1e-10, 20_000


def non_negative_least_squares(squares: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For each row, the x >= 0 that minimises x.squares.x / 2 - targets.x, by coordinate descent."""
    found = np.zeros_like(targets)
    active = np.arange(len(targets))
    for _ in range(ROUNDS):
        moved = np.zeros(len(active))
        a, b, x = squares[active], targets[active], found[active]
        for i in range(targets.shape[1]):
            step = np.maximum(x[:, i] + (b[:, i] - np.einsum("nj,nj->n", a[:, i], x)) / a[:, i, i], 0)
            moved = np.maximum(moved, np.abs(step - x[:, i]))
            x[:, i] = step
        found[active] = x
        active = active[moved > PRECISION]
        if not len(active):
            break
    return found


def fit_users(ratings: DataFrame, rank: int, regularization: float) -> DataFrame:
    """(category, user_id, features) for each user of `ratings` (category, user_id, rating, features of
    the rated product). `rank` is the largest number of factors of any category."""
    value = [F.coalesce(F.get("features", F.lit(i)).cast("double"), F.lit(0.0)) for i in range(rank)]
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = ratings.groupBy("category", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("size"),
        F.array(*[F.sum(value[i] * value[j]) for i, j in pairs]).alias("squares"),
        F.array(*[F.sum(value[i] * F.col("rating")) for i in range(rank)]).alias("targets"))
    row, column = np.array(pairs).T

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            n = batch.column("n").to_numpy()
            squares = np.zeros((len(batch), rank, rank))
            squares[:, row, column] = batch.column("squares").flatten().to_numpy().reshape(len(batch), -1)
            squares[:, column, row] = squares[:, row, column]
            squares[:, range(rank), range(rank)] += regularization * n[:, None]
            targets = batch.column("targets").flatten().to_numpy().reshape(len(batch), -1)
            found = non_negative_least_squares(squares, targets)
            sizes = batch.column("size").to_numpy()
            own = np.arange(rank) < sizes[:, None]
            vectors = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], sizes.cumsum()]), pa.int32()),
                                               pa.array(found[own], pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("category"), batch.column("user_id"), vectors],
                                             ["category", "user_id", "features"])

    return sums.mapInArrow(fit, "category string, user_id string, features array<float>")
