"""Claims, quarterly reviews and consolidation targets on made-up histories."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import tables
from pyspark.sql import functions as F

from tripscope.functions import latin1_text
from tripscope.plans.diagnostics import UPLOAD, TravelDiagnostics


@pytest.fixture(scope="module")
def year(spark):
    rows = [("IndiGo", "DEL", "BOM", "2024-01-01", "2024-02-29", "A"),
            ("Vistara", "BOM", "DEL", "2024-01-01", "2024-03-02", "A"),
            ("IndiGo", "DEL", "BLR", "2024-01-01", "2024-05-01", "B"),
            ("SpiceJet", "DEL", "BOM", "2024-01-01", "2024-12-31", None),
            ("Unknown", "DEL", "GOI", "2024-01-01", "2025-01-01", "C")]
    return TravelDiagnostics(tables(spark, rows, [("B", 500.0)]))


def test_charts_of_one_file(year):
    alone = TravelDiagnostics(year.t, UPLOAD)
    rows = alone.chart_series.collect()
    credit = {r.position: r.value for r in rows if r.series == "credit"}
    assert credit == {1: 20.0, 2: 40.0} and sum(r.series == "booking_window" for r in rows) == 5
    assert {r.upload_id for r in rows} == {10}


def test_latin1_text(spark):
    texts = ["DEL → BOM ≥ ₹5 ✔", "⚠️ 🔴late – é", "é 😀\t", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", latin1_text(F.col("text")).alias("printable"))
    assert [r.printable for r in df.collect()] == ["DEL -> BOM >= Rs.5 ", "(!) late - é", "e? ?\t", "", None]
