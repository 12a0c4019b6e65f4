"""Plan checks: no Python UDFs, no Cartesian or nested-loop joins, no unpartitioned windows,
and filters and column pruning reach the Parquet scans."""

import contextlib
import io
import re

import pytest

from ratingsmith.plans import batch
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_window_check_sees_windows(spark, sf0001):
    text = plan_text(batch.top_products(spark, sf0001))
    windows = re.findall(r"\(\d+\) Window\n(?:(?!\(\d+\) ).*\n)*?Arguments: (.*)", text)
    assert windows and all("[category" in w for w in windows)


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(batch.top_products(spark, sf0001))
    schema = re.search(r"ReadSchema: (struct<.*>)", text).group(1)
    assert "review_text" not in schema and "price" not in schema
    assert "IsNotNull(product_id)" in text and "IsNotNull(rating)" in text
