"""Readers and writers, each by a round trip through a fresh folder."""

from __future__ import annotations

import csv
import gc
import io
import json
import os
import random
import tempfile
import time
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest
from fixtures import ten_flights, tables
from pyspark.sql import functions as F

from tripscope.plans.diagnostics import TravelDiagnostics
from tripscope.sources import sinks


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="tripscope-test-")


def test_report_sinks(spark):
    d = TravelDiagnostics(tables(spark, ten_flights()), generated_at=F.lit("2026-01-01T00:00:00Z"))
    out = _fresh()
    path = sinks.write_json_reports(d.json_reports, os.path.join(out, "json"))
    lines = [json.loads(r["value"]) for r in spark.read.text(path).collect()]
    assert len(lines) == 1
    doc = lines[0]
    assert doc["traveler_id"] is not None
    assert doc["meta"]["generated_at"] == "2026-01-01T00:00:00Z"
    assert doc["airline_analysis"]["top_airline"] == "IndiGo"
    assert "note" in doc["loyalty_leakage"] and doc["loyalty_leakage"]["missing_pnrs"] is None
    md_path = sinks.write_markdown_reports(d.markdown_reports, os.path.join(out, "md"))
    docs = sinks.read_markdown_reports(spark, md_path).collect()
    assert docs == d.markdown_reports.collect() and docs[0]["markdown"].startswith("# Travel Diagnostics Report")
    sinks.write_markdown_reports(d.markdown_reports, md_path)
    assert sinks.read_markdown_reports(spark, md_path).count() == 1


def test_markdown_files_follow_size_and_not_travelers(spark):
    reports = spark.range(500).select(F.col("id").alias("traveler_id"), F.format_string("# %d\n\nline\r\n", "id").alias("markdown"))
    path = sinks.write_markdown_reports(reports, os.path.join(_fresh(), "md"))
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) <= 8
    assert sorted(sinks.read_markdown_reports(spark, path).collect()) == sorted(reports.collect())


CELLS = ["plain", "", "a,b", "two\nlines", 'say ""so""', "x\r\ny", "é\n\n→", '5" tall', "\n" * 30, "w" * 90]


def test_a_stopped_run_leaves_the_last_table(spark):
    name = f"table-{random.random()}"
    for n in (3, 5, 4):
        assert sinks.replace_table(spark.range(n), "replace", name).count() == n
    with pytest.raises(Exception, match="stopped half-way"):
        sinks.replace_table(spark.range(9).select(F.raise_error(F.lit("stopped half-way")).cast("long").alias("id")), "replace", name)
    assert spark.read.parquet(sinks.current(spark, sinks.output_dir(spark, f"replace/{name}"))).count() == 4
