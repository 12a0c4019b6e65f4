"""Reading CSV files split anywhere, with line breaks, quotes and commas in their fields."""

import csv
import random
from collections import Counter

import pytest
from pyspark.sql import types as T

from ratingsmith.sources.csv import CSV_OPTIONS, export_csv, export_groups, read_csv

SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("code", "title", "text")]
                      + [T.StructField("number", T.LongType())])


def odd_rows(count):
    """Made-up rows whose texts hold everything that CSV has to quote."""
    chooser = random.Random(6)
    parts = ["plain", 'a "quoted" word', "one\ntwo", "\n", ",", '"', "é", "carriage\r\nreturn", " padded ", '",\n"', None, "x" * 300]
    return [(f"{i:05}", *(None if (t := [chooser.choice(parts) for _ in range(3)])[0] is None else "".join(p or "" for p in t)
                          for _ in range(2)), i) for i in range(count)]


@pytest.fixture
def split_size(spark, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(request.param))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("split_size", [1_500, 20_011, 1 << 27], indirect=True)
def test_same_rows_at_every_split_size(spark, split_size, tmp_path):
    rows = odd_rows(1500)
    file = tmp_path / "one.csv"
    with file.open("w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerows([[field.name for field in SCHEMA], *rows])
    found = read_csv(spark, str(tmp_path), SCHEMA)
    assert Counter(map(tuple, found.collect())) == Counter((a, b or None, c or None, n) for a, b, c, n in rows)
    if split_size < file.stat().st_size / 2:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5


def test_same_rows_as_the_reader_for_whole_files(spark, tmp_path):
    path = str(tmp_path / "table")
    export_csv(spark.createDataFrame(odd_rows(300), SCHEMA).repartition(3), path)
    whole = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(SCHEMA).csv(path)
    assert Counter(map(tuple, read_csv(spark, path, SCHEMA).collect())) == Counter(map(tuple, whole.collect()))


def test_groups_are_written_as_spark_writes_them(spark, tmp_path):
    """Made-up names and rows that hold everything that folders and CSV have to escape."""
    groups = ["plain", "a/b", "50% = 'half'?", "[x]{y}^#*:", "é\\", "tab\tend", " ", "tilde~&+,;<>|", '"q"', "unknown"]
    schema = T.StructType([T.StructField("stem", T.StringType()), *SCHEMA])
    rows = spark.createDataFrame([(groups[i % 10], *row) for i, row in enumerate(odd_rows(300))], schema)
    rows = rows.repartitionByRange(4, "stem", "number").sortWithinPartitions("stem", "number")
    export_groups(rows, str(tmp_path / "ours"), "stem")
    export_csv(rows, str(tmp_path / "usual"), partition_by=["stem"])

    def texts(root):
        return sorted((path.parent.name, path.read_bytes()) for path in root.glob("*/*.csv"))

    assert texts(tmp_path / "ours") == texts(tmp_path / "usual")
    # Spark's writer leaves a checksum beside each file, by which its own files are told here.
    assert not list((tmp_path / "ours").glob("*/.*"))
