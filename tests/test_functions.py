"""Column helpers against Python's own semantics."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripscope.functions import (
    normalize_code,
    parse_date_text,
    pct,
    round1,
    standardize_airline,
    strip_ws,
    title_case,
)


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round1_matches_python_on_percentages(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(0, 5000), rng.randint(1, 5000)) for _ in range(4000)]
    pairs += [(1, 16), (1, 2000), (3, 2000), (1, 8), (3, 8), (5, 8), (7, 40)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [round(a / b * 100, 1) for a, b in pairs]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=50))
def test_round1_property(spark, values):
    got = _one_column(spark, values, round1, "double")
    assert got == [round(v, 1) for v in values]


def test_title_case_follows_letters(spark):
    values = ["air-india", "6e", "IndiGo", "o'neil  x", "ÉCOLE air", "a1b"]
    assert _one_column(spark, values, title_case) == ["Air-India", "6E", "Indigo", "O'Neil  X",
                                                      "École Air", "A1B"]


def test_strip_ws_unicode(spark):
    # no-break spaces and tabs around the value are made up for the test
    assert _one_column(spark, ["  IndiGo\t", " x y ", "　z"], strip_ws) == ["IndiGo", "x y", "z"]


def test_normalize_code(spark):
    got = _one_column(spark, [" del ", "bom", "", "  ", "N/A", None], normalize_code)
    assert got == ["DEL", "BOM", None, None, None, None]


def test_parse_dates(spark):
    values = ["2024-06-01", "2024-6-1", "2024-06-01 09:05", "2024-06-01T09:05:07", "03/04/2024",
              "03/27/2024", "31/02/2024", "5.6.2024", "05-Jun-2025", "5 jun 2025", "TBD", "N/A",
              "2025-13-40", "2024", " 2024-06-01 "]
    got = _one_column(spark, values, parse_date_text)
    d = dt.datetime
    assert got == [d(2024, 6, 1), d(2024, 6, 1), d(2024, 6, 1, 9, 5), d(2024, 6, 1, 9, 5, 7),
                   d(2024, 4, 3), None, None, d(2024, 6, 5), d(2025, 6, 5), d(2025, 6, 5), None, None,
                   None, None, d(2024, 6, 1)]


def test_parse_dates_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = _one_column(spark, ["2024-03-10 02:30"], parse_date_text)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2024, 3, 10, 2, 30)]


def test_standardize_airline(spark):
    aliases = spark.createDataFrame([("bsa", "Blue Sky Air"), ("blue-sky air", "Blue Sky Air")],
                                    "alias string, airline string")
    raw = [" 6e", "AIRASIA INDIA", "i5", "bsa", "N/A", None, "  ", "akasa air", "new carrier-x",
           "Blue Sky Air"]
    df = spark.createDataFrame([(v,) for v in raw], "raw string")
    out = standardize_airline(df, "raw", aliases, out="airline")
    got = dict((r["raw"], r["airline"]) for r in out.collect())
    assert got == {" 6e": "IndiGo", "AIRASIA INDIA": "AirAsia India", "i5": "AirAsia India",
                   "bsa": "Blue Sky Air", "N/A": "Unknown", None: "Unknown", "  ": "Unknown",
                   "akasa air": "Akasa Air", "new carrier-x": "New Carrier-X",
                   "Blue Sky Air": "Blue Sky Air"}
    again = standardize_airline(out.select(F.col("airline").alias("raw")), "raw", aliases, out="airline")
    assert all(r["raw"] == r["airline"] for r in again.collect())
