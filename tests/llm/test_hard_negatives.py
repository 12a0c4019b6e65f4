import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingsmith.llm import hard_negatives
from ratingsmith.llm.hard_negatives import VectorIndex


def by_comparing_all(rows, is_anchor):
    """The same rows found by comparing every anchor with every row."""
    usable = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows if label is not None
              and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    result = []
    for anchor in filter(is_anchor, usable):
        label, query = usable[anchor]
        scores = sorted((-sum(a * b for a, b in zip(query, vector)), i) for i, (_, vector) in usable.items() if i != anchor)
        for p, positive in [s for s in scores if usable[s[1]][0] == label][:5]:
            window = [(s, i) for s, i in scores if usable[i][0] != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            result += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(window, 1)]
    return sorted(result)


def test_index_finds_all_pairs_above_a_threshold():
    chooser = np.random.default_rng(3)
    rows = chooser.integers(-90, 90, (300, 20)) // np.arange(1, 21)
    queries, least = rows[:40], chooser.integers(-500, 9000, 40).astype(float)
    query, row, score = VectorIndex(rows).search(queries, least)
    wanted = {(q, r) for q, r in zip(*np.nonzero(queries @ rows.T >= least[:, None]))}
    assert {(q, r) for q, r in zip(query, row)} == wanted and len(query) == len(wanted)
    assert (score == (queries @ rows.T)[query, row]).all()


@pytest.mark.parametrize("numbers", [1 << 18, 200])
def test_equal_to_comparing_all_rows(spark, monkeypatch, numbers):
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", numbers)
    chooser = np.random.default_rng(1)
    middle = chooser.normal(size=(4, 9))
    rows = [(i, i % 4, (middle[i % 4] + chooser.normal(size=9)).round(3).tolist()) for i in range(150)]
    rows += [(200 + i, i % 3, rows[10][2]) for i in range(40)]  # copies, whose scores tie
    rows += [(300, None, [1.0] * 9), (301, 1, None), (302, 1, [1.0, None]), (303, 1, [math.nan]), (304, 1, [math.inf]),
             (310, 1, []), (311, 77, [0.5] * 9), (312, 1, [0.5, -0.5]), (320, 2, [0.0] * 9)]
    table = spark.createDataFrame([(*row, 1, 2) for row in rows],
                                  "vec_id long, label int, embedding array<double>, rank int, cell int")
    got = hard_negatives.hard_negatives(table.union(table.limit(30)), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == by_comparing_all(rows, lambda i: i % 10 == 0)


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(none, F.col("vec_id") % 10 == 0).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_equals_comparing_all_rows(spark, sf001, odd, folder):
    tables = {"sf0.01": sf001, "odd": odd}[folder]
    rows = [(r.vec_id, r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10, r.embedding)
            for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    got = hard_negatives.embedding_hard_negatives(spark, tables).collect()
    assert got and sorted(map(tuple, got)) == by_comparing_all(rows, lambda i: i % 50 == 0)
