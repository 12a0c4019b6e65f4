"""Jobs whose tasks would otherwise grow with the table get more tasks instead."""

import pytest

from ratingsmith import session
from ratingsmith.operators import recommender
from ratingsmith.plans import batch
from tests.compare import rows_of_spark


@pytest.mark.parametrize("job, rows", [(batch.product_keywords, 500), (batch.co_reviewed_products, 20)])
def test_more_rows_get_more_tasks(spark, sf0001, monkeypatch, job, rows):
    usual = rows_of_spark(job(spark, sf0001))
    monkeypatch.setattr(session, "ROWS_PER_TASK", rows, raising=False)
    spread = job(spark, sf0001)
    assert spread.rdd.getNumPartitions() > session.shuffle_partitions(spark)
    assert rows_of_spark(spread) == usual


def test_a_large_category_is_fitted_by_many_tasks():
    assert recommender.block_count(15_000, 32) == 1
    assert recommender.block_count(1_500_000, 32) == 15
    assert recommender.block_count(90_000_000, 32) == 32
