"""Page batches write the dashboard's exports, and the report counts what was written."""

import glob
import os
import tempfile
from urllib.parse import unquote

from pyspark.sql import functions as F

from ratingsmith.plans import pages
from ratingsmith.schema import REVIEW_SCHEMA
from ratingsmith.sources import csv as csv_io


def test_dashboard_exports_match_report(spark, sf001):
    root = tempfile.mkdtemp(prefix="exports-")
    report = {r["file_stem"]: r for r in pages.dashboard_csv_exports(spark, sf001, exports=root).collect()}
    written = spark.read.options(**csv_io.CSV_OPTIONS).csv(root)
    on_disk = {r["file_stem"]: r["count"] for r in written.groupBy("file_stem").count().collect()}
    assert {s for s, r in report.items() if r["rows"] > 0} == set(on_disk)
    files = {os.path.basename(folder)[len("file_stem="):]: names for folder, _, names in os.walk(root) if "file_stem=" in folder}
    assert set(report) == {unquote(stem) for stem in files}
    headers = {open(path, encoding="utf-8").readline() for path in glob.glob(f"{root}/**/*.csv", recursive=True)}
    assert all(line and "position" not in line and "rank" not in line for line in headers)
    assert all(report[s]["rows"] == n for s, n in on_disk.items())
    kinds = {s.split("_")[0] for s in report}
    assert kinds == {"historique", "recommandations", "produit", "similaires", "distribution", "top", "donnees"}
    assert all(r["rows"] == 5 for s, r in report.items() if s.startswith("distribution_notes_"))
    assert all(r["rows"] <= 10 for s, r in report.items() if s.startswith(("recommandations_", "similaires_")))


def test_sample_export_round_trips_text(spark, sf001):
    root = tempfile.mkdtemp(prefix="exports-")
    pages.global_page_report(spark, sf001, exports=root).collect()
    back = csv_io.read_csv(spark, root, REVIEW_SCHEMA)
    assert back.where(F.col("title").contains('"')).count() > 0
    assert back.where(F.col("product_id").startswith("0")).count() > 0
