"""Flags, labels, insight rules and documents, each on the values around its threshold."""

from __future__ import annotations

import pytest
from fixtures import tables, ten_flights
from pyspark.sql import functions as F

from tripscope.functions import thousands
from tripscope.operators import headers, ingest, loyalty, questions, report
from tripscope.plans.diagnostics import TravelDiagnostics
from tripscope.rules import Rules

#: A traveler to whom no rule applies, but for a large share of one airline.
PLAIN = {
    "traveler_id": 1, "total_flights": 40, "unique_airlines": 4, "top_airline": "IndiGo", "top_airline_share_pct": 60.0,
    "is_fragmented": False, "avg_booking_gap_days": 8.0, "last_minute_pct": 30.0, "last_minute_count": 12,
    "total_bookings": 40, "early_booking_pct": 20.0, "unique_routes": 15, "most_frequent_route": "A → B",
    "most_frequent_route_count": 3, "repeated_route_pct": 60.0, "loyalty_data_available": True, "missing_credit_pct": 0.0,
    "missing_credits": 0, "credited_flights": 40, "estimated_miles_lost": 0, "estimated_inr_value": 0.0,
    "total_routes_flown": 40, "median_booking_gap_days": 8.0,
}
SCHEMA = ", ".join(f"{k} {dict(int='long', str='string', float='double', bool='boolean')[type(v).__name__]}" for k, v in PLAIN.items())


def changed(spark, *changes):
    """One row for each set of changes, numbered as travelers."""
    rows = [tuple((PLAIN | {"traveler_id": i} | c).values()) for i, c in enumerate(changes)]
    return spark.createDataFrame(rows, SCHEMA)


def test_flags_labels_and_value(spark):
    df = changed(spark, {}, {"is_fragmented": True, "missing_credit_pct": 20.1}, {"last_minute_pct": 30.1, "missing_credit_pct": 20.0},
                 {"loyalty_data_available": False, "missing_credit_pct": 100.0, "estimated_inr_value": 750.0})
    assert sorted(tuple(r)[1:] for r in report.executive_flags(df).where("traveler_id < 3").collect()) == [
        (False, False, False, True), (False, True, False, False), (True, False, True, False)]
    labels = {r.traveler_id: tuple(r)[1:] for r in report.status_labels(df).collect()}
    assert labels == {0: ("Consolidated", "green", "Fully credited", "green"), 1: ("Fragmented", "red", "Significant", "red"),
                      2: ("Consolidated", "green", "Minor", "yellow"), 3: ("Consolidated", "green", "Not available", "red")}
    assert {r.traveler_id: r.recoverable_value for r in report.recoverable_value(df).collect()} == {0: 0.0, 1: 0.0, 2: 30000.0, 3: 750.0}


def test_rows_are_counted_where_references_are_missing(spark):
    d = TravelDiagnostics(tables(spark, ten_flights(), [(None, 100.0)] * 4))
    sheets = d.t.upload_sheets.withColumn("headers", F.filter("headers", lambda h: h != "PNR"))
    d.t.upload_sheets = sheets
    record = d.leakage.first()
    assert (record["mode"], record.credited_flights, record.missing_credits, record.missing_credit_pct) == ("count", 4, 6, 60.0)
    assert [tuple(r) for r in loyalty.loyalty_count_fallback(d.leakage).collect()] == [(1, 4, 6)]


def test_missing_references_are_sampled_in_order(spark):
    missing = spark.createDataFrame([(t, f"P{i:03d}") for t in (1, 2) for i in range(30 if t == 1 else 3)], "traveler_id long, pnr string")
    got = sorted(tuple(r) for r in loyalty.missing_pnr_sample(missing).collect())
    assert got == [(1, i + 1, f"P{i:03d}") for i in range(20)] + [(2, i + 1, f"P{i:03d}") for i in range(3)]


def test_sections_of_questions(spark):
    asked = ["Which airline and what total?", "Any route advice, any suggestion?", "Points I lost?", "Last-minute gap", "Hello", None]
    df = spark.createDataFrame(list(enumerate(asked)), "question_id long, question string")
    got = {r.question_id: r.sections for r in questions.relevant_sections(df).collect()}
    assert got == {0: ["meta", "airline_analysis"], 1: ["route_analysis", "insights"], 2: ["loyalty_leakage"],
                   3: ["booking_behavior"], 4: None, 5: None}


def test_required_columns_and_incomplete_rows(spark):
    rows = [("IndiGo", "DEL", "BOM", "2024-01-01", "2024-01-05", "A"), (None, "DEL", "BOM", "x", "y", "B"),
            ("IndiGo", " ", "BOM", "2024-01-01", "x", "C"), ("IndiGo", " ", None, "2024-01-01", "2024-01-05", "D"),
            ("IndiGo", "DEL", None, "2024-01-01", "2024-01-05", "E"), (None, "DEL", "BOM", "2024-01-01", "2024-01-06", "F")]
    d = TravelDiagnostics(tables(spark, rows), staged=False)
    reasons = {r.row_idx: (r.kept, r.reason) for r in ingest.drop_incomplete(d.coerced).collect()}
    assert reasons == {0: (True, None), 1: (False, "booking_date"), 2: (False, "travel_date"), 3: (False, "origin"),
                       4: (False, "destination"), 5: (True, None)}
    manifest = ingest.ingest_manifest(d.status, d.ingested).first()
    assert (manifest.upload_id, manifest.rows_loaded, manifest.rows_clean, manifest.has_loyalty) == (10, 2, 2, False)
    sheet = spark.createDataFrame([(1, 0, ["Carrier", "From", "Fare"])], "upload_id long, sheet_idx int, headers array<string>")
    found = headers.validate_required(sheet).first().asDict()
    assert sorted(found["missing"]) == ["booking_date", "destination", "travel_date"]


def test_amounts(spark):
    values = [(0.5, "0"), (1.5, "2"), (1234567.0, "1,234,567"), (-1000.0, "-1,000"), (None, None)]
    df = spark.createDataFrame(values, "x double, text string")
    assert all(r.text == r.got for r in df.withColumn("got", thousands(F.col("x"))).collect())


def test_markdown_document(spark):
    stamp = F.lit("2026-01-01T00:00:00Z")
    ledger = [(f"PNR{i:03d}", 500.0) for i in range(6)]
    own = TravelDiagnostics(tables(spark, ten_flights(), ledger), generated_at=stamp)
    text = own.markdown_reports.first().markdown
    for part in ("_Made on 2026-01-01 from uploads/trips.xlsx · Period: 2024-06-01 to 2024-08-30 · Flights analysed: 10",
                 "- 40.0% of bookings are last-minute.", "- 40.0% of flights lack loyalty credit.", "| Top airline | IndiGo |",
                 "## Airline Concentration — Consolidated", "| IndiGo | 7 | 70.0% |", "| 1 | DEL → BLR | 5 | 50.0% |",
                 "Last-minute bookings: 4 (40.0%). Early bookings: 6 (60.0%).", "| 0-3 days (last minute) | 4 | 40.0% |",
                 "## Loyalty Crediting — Significant", "## Credits to Claim\n\n- PNR006\n- PNR007\n- PNR008\n- PNR009\n"):
        assert part in text
    steps = text.split("## Next Steps\n\n")[1].split("\n\n")[0].split("\n")
    advice = [r.recommendation for r in own.insight_rows.where("rule <> 'filler'").orderBy("id").collect()]
    assert [s.split(". ", 1)[1].startswith(a) for s, a in zip(steps, advice, strict=True)] == [True] * len(advice)

    bare = TravelDiagnostics(tables(spark, ten_flights()), generated_at=stamp).markdown_reports.first().markdown
    assert f"_{loyalty.NO_LEDGER_NOTE}_" in bare and "Upload a loyalty ledger" in bare


def test_distributions_lie_in_bounded_chunks(spark):
    routes = spark.createDataFrame([(t, f"R{i:04d}", i + 1, 0.1) for t, n in ((1, 700), (2, 3)) for i in range(n)],
                                   "traveler_id long, route string, count long, share_pct double")
    airlines = spark.createDataFrame([(1, "IndiGo", 5, 100.0)], "traveler_id long, airline string, flights long, share_pct double")
    rules = Rules(listed_items=100)
    chunks = report.distribution_chunks(airlines, routes, r=rules).collect()
    assert max(len(c["items"]) for c in chunks) <= 100 and {c.chunks for c in chunks if c.traveler_id == 1 and c.section == "route"} == {14}
    assert sorted((c.traveler_id, i["name"], i.trips) for c in chunks for i in c["items"] if c.section == "route") == sorted(
        (r.traveler_id, r.route, r["count"]) for r in routes.collect())
    none = spark.createDataFrame([], "traveler_id long, rank int, route string, count long, share_pct double, pnr string")
    record = {r.traveler_id: r for r in report.distribution_maps(airlines, routes, none, none, ["traveler_id"], rules).collect()}
    assert sorted(record[1].route_distribution) == [f"R{i:04d}" for i in range(600, 700)] and len(record[2].route_distribution) == 3
