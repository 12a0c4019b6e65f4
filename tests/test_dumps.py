"""Dump splitting and parsing: SQL over the real tables, known rows for
edge cases, and split safety when dump files are read as text."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from ratingsmith.sources.dumps import read_dump_lines


A = "product/productId: A"
B = "product/productId: B"
#: Lines of a file, and the rows expected of it: start line and the columns that are not null.
EDGE_CASES = {
    "no_final_newline": ([A, "", B], [(1, {"product_id": "A"}), (3, {"product_id": "B"})]),
    "leading_and_runs": (["", "", A, "", "", "", "", B, "", ""], [(3, {"product_id": "A"}), (8, {"product_id": "B"})]),
    "whitespace_separator": ([A, " \t", B], [(1, {"product_id": "A"}), (3, {"product_id": "B"})]),
    "ideographic_space_separator": ([A, "\u3000", B], [(1, {"product_id": "A"}), (3, {"product_id": "B"})]),
    "indented_key": (["\t " + A], [(1, {"product_id": "A"})]),
    "no_separator_merges": ([A, B], [(1, {"product_id": "B"})]),
    "unknown_key_only": (["other/key: x"], []),
    "continuation_ignored": (["review/text: one", "two"], [(1, {"review_text": "one"})]),
    "unknown_price_only": (["product/price: unknown"], [(1, {})]),
    "repeated_key_text": (["review/text: a review/text: b"], [(1, {"review_text": "a"})]),
    "empty_title": ([A, "product/title:"], [(1, {"product_id": "A"})]),
    "bom_first_line": (["\ufeffproduct/productId: A", "product/title: T"], [(1, {"title": "T"})]),
    "quotes_in_name": ([A, 'review/profileName: Ana "Fixer"'], [(1, {"product_id": "A", "user_name": "Ana Fixer"})]),
    "bad_numbers": ([A, "product/price: Unknown", "review/score:", "review/time: 1.5"], [(1, {"product_id": "A"})]),
    "signed_time": ([A, "review/time: +1356998400", "review/score: 4.0e0"],
                    [(1, {"product_id": "A", "review_time": 1356998400, "rating": 4.0})]),
    "huge_time": ([A, "review/time: 99999999999999999999"], [(1, {"product_id": "A"})]),
}


@pytest.fixture(scope="module")
def numbered_dump():
    """20,000 numbered records with mixed line ends and separators, in two files."""
    root = tempfile.mkdtemp(prefix="dumps-")
    seps = ["\n", "\r\n", "\r"]
    blanks = ["", " \t", "　", "", ""]
    expected = {}
    for f in range(2):
        name = f"raw/Cat/reviews_{f}.txt"
        os.makedirs(os.path.join(root, "raw/Cat"), exist_ok=True)
        parts = []
        for i in range(10000):
            rid = f"{f}-{i:05d}"
            eol = seps[(i + f) % 3]
            parts.append(f"product/productId: {rid}{eol}review/text: body {rid}{eol}")
            parts.append(blanks[i % 5] + eol)
            if i % 7 == 0:
                parts.append(eol)
            expected[rid] = f"body {rid}"
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(parts).rstrip("\r\n"))
    return root, expected


def test_text_line_numbers_follow_file_order(spark, numbered_dump):
    root, _ = numbered_dump
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5003")
    try:
        lines = read_dump_lines(spark, root)
        firsts = lines.where(F.col("line_no") == 1).select("file_name", "value").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["file_name"], r["value"]) for r in firsts) == [
        ("raw/Cat/reviews_0.txt", "product/productId: 0-00000"),
        ("raw/Cat/reviews_1.txt", "product/productId: 1-00000"),
    ]


def test_dump_ingest_stream_restart_converts_each_file_once(spark, numbered_dump):
    from ratingsmith.streaming.dump_stream import read_ingested, run_dump_ingest

    root, expected = numbered_dump
    run = tempfile.mkdtemp(prefix="ingest-")
    inbox = f"{run}/inbox"
    names = ["raw/Cat/reviews_0.txt", "raw/Cat/reviews_1.txt"]
    # A made-up manifest; the second file also arrives again under a second name.
    manifest = spark.createDataFrame(
        [(names[0], "Cat"), (names[1], "Cat"), ("raw/Cat/reviews_1_resent.txt", "Cat")],
        "file_name string, category string")

    def deliver(src, dst):
        os.makedirs(os.path.dirname(os.path.join(inbox, dst)), exist_ok=True)
        with open(os.path.join(root, src), "rb") as a, open(os.path.join(inbox, dst), "wb") as b:
            b.write(a.read())

    deliver(names[0], names[0])
    args = (spark, inbox, manifest, f"{run}/tables", f"{run}/malformed", f"{run}/ckpt")
    run_dump_ingest(*args, max_files=1)
    deliver(names[1], names[1])
    deliver(names[1], "raw/Cat/reviews_1_resent.txt")
    run_dump_ingest(*args, max_files=1)
    run_dump_ingest(*args, max_files=1)
    got = Counter((r["category"], r["product_id"], r["review_text"]) for r in read_ingested(spark, f"{run}/tables").collect())
    want = Counter(("Cat", k, v) for k, v in expected.items())
    want.update(("Cat", k, v) for k, v in expected.items() if k.startswith("1-"))
    assert got == want


def test_read_dump_records_from_text_files(spark, numbered_dump):
    from ratingsmith.sources.dumps import read_dump_records

    root, expected = numbered_dump
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4097")
    try:
        records = read_dump_records(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(records) == len(expected)
    assert all(len(r["lines"]) == 2 and r["end_line"] == r["start_line"] + 1 for r in records)
