"""Worked examples on the ten-flight history and single-purpose inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import ten_flights, tables

from tripscope.operators.booking import booking_gap
from tripscope.plans.diagnostics import TravelDiagnostics


def _row(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


@pytest.fixture(scope="module")
def no_ledger(spark):
    return TravelDiagnostics(tables(spark, ten_flights()))


@pytest.fixture(scope="module")
def with_ledger(spark):
    ledger = [(f"PNR{i:03d}", 500.0) for i in range(6)]
    return TravelDiagnostics(tables(spark, ten_flights(), ledger))


def test_airline_summary(no_ledger):
    a = _row(no_ledger.airline_summary)
    assert a["top_airline"] == "IndiGo" and a["top_airline_share_pct"] == 70.0
    assert not a["is_fragmented"] and a["unique_airlines"] == 3 and a["total_flights"] == 10
    shares = {r["airline"]: r["share_pct"] for r in no_ledger.airlines.collect()}
    assert shares == {"IndiGo": 70.0, "Air India": 20.0, "SpiceJet": 10.0}


def test_booking_summary(no_ledger):
    b = _row(no_ledger.booking_summary)
    assert (b["avg_booking_gap_days"], b["median_booking_gap_days"]) == (9.4, 15.0)
    assert (b["min_booking_gap_days"], b["max_booking_gap_days"]) == (1, 15)
    assert (b["last_minute_count"], b["last_minute_pct"]) == (4, 40.0)
    assert (b["early_booking_count"], b["early_booking_pct"]) == (6, 60.0)
    assert [g["count"] for g in b["gap_distribution"]] == [4, 0, 0, 6, 0]


def test_route_summary(no_ledger):
    r = _row(no_ledger.route_summary)
    assert (r["unique_routes"], r["repeated_route_pct"]) == (2, 100.0)
    assert (r["most_frequent_route"], r["most_frequent_route_count"]) == ("DEL → BLR", 5)
    assert _row(no_ledger.date_range)["date_range"] == "2024-06-01 to 2024-08-30"


def test_no_ledger_estimate(no_ledger):
    lk = _row(no_ledger.leakage)
    assert lk["mode"] == "none" and not lk["loyalty_data_available"]
    assert (lk["missing_credits"], lk["missing_credit_pct"]) == (10, 100.0)
    assert (lk["estimated_miles_lost"], lk["estimated_inr_value"]) == (15000, 7500.0)
    kpi = _row(no_ledger.kpis)
    assert kpi["recoverable_value"] == 37500.0 and kpi["loyalty_value_k"] == 8


def test_pnr_matching(with_ledger):
    lk = _row(with_ledger.leakage)
    assert lk["mode"] == "pnr"
    assert (lk["credited_flights"], lk["missing_credits"], lk["missing_credit_pct"]) == (6, 4, 40.0)
    assert (lk["estimated_miles_lost"], lk["estimated_inr_value"]) == (6000, 3000.0)
    assert lk["miles_already_earned"] == 3000
    assert sorted(r["pnr"] for r in with_ledger.missing.collect()) == [f"PNR00{i}" for i in range(6, 10)]


def test_insights_without_ledger(no_ledger):
    rows = sorted(no_ledger.insight_rows.collect(), key=lambda r: r["id"])
    assert [r["rule"] for r in rows] == ["consolidated", "top_route", "repeated_routes", "no_ledger",
                                         "filler"]
    row = rows[0]
    assert all(row[f] for f in ("observation", "implication", "recommendation", "impact"))


def test_ten_airlines_fragmented(spark):
    rows = [(f"Carrier {chr(65 + i)}", "DEL", "BOM", "2024-01-01", "2024-01-10", f"P{i}") for i in range(10)]
    a = _row(TravelDiagnostics(tables(spark, rows), staged=False).airline_summary)
    assert a["is_fragmented"] and a["unique_airlines"] == 10 and a["distinct_flight_counts"] == 1


def test_three_of_five_not_fragmented(spark):
    names = ["IndiGo"] * 3 + ["Vistara", "SpiceJet"]
    rows = [(n, "DEL", "BOM", "2024-01-01", f"2024-01-1{i}", f"P{i}") for i, n in enumerate(names)]
    assert not _row(TravelDiagnostics(tables(spark, rows), staged=False).airline_summary)["is_fragmented"]


def test_bucket_edges(spark):
    gaps = [3, 4, 7, 8, 9, 10, 14, 15, 30, 31]
    start = dt.date(2024, 1, 1)
    rows = [("IndiGo", "DEL", "BOM", start.isoformat(), (start + dt.timedelta(days=g)).isoformat(), f"P{g}")
            for g in gaps]
    b = _row(TravelDiagnostics(tables(spark, rows), staged=False).booking_summary)
    assert [g["count"] for g in b["gap_distribution"]] == [1, 2, 4, 2, 1]
    assert (b["last_minute_count"], b["early_booking_count"]) == (1, 5)


def test_times_of_day_and_negative_gaps(spark):
    rows = [("IndiGo", "DEL", "BOM", "2024-01-01 23:00", "2024-01-02 01:00", "A"),
            ("IndiGo", "DEL", "BOM", "2024-01-05 10:00", "2024-01-05", "B")]
    d = TravelDiagnostics(tables(spark, rows), staged=False)
    gaps = sorted(r["booking_gap"] for r in booking_gap(d.ingested).collect())
    assert gaps == [-1, 0]
    assert _row(d.booking_summary)["total_bookings"] == 1


def test_repeats_before_spelling(spark):
    rows = [("6E", "DEL", "BOM", "2024-01-01", "2024-01-05", "A"),
            ("IndiGo", "DEL", "BOM", "2024-01-01", "2024-01-05", "A"),
            ("IndiGo", "DEL", "BOM", "2024-01-01", "2024-01-05", "A")]
    d = TravelDiagnostics(tables(spark, rows), staged=False)
    assert d.trips.count() == 2
    assert _row(d.audit)["duplicates_removed"] == 1


def test_multi_leg_booking_counts_once(spark):
    rows = [("IndiGo", "DEL", "BOM", "2024-01-01", "2024-01-05", "LEG"),
            ("IndiGo", "BOM", "DEL", "2024-01-01", "2024-01-07", "LEG")]
    d = TravelDiagnostics(tables(spark, rows, [("OTHER", 100.0)]))
    lk = _row(d.leakage)
    assert (lk["missing_credits"], lk["missing_credit_pct"]) == (1, 50.0)


def test_questions(spark):
    qs = ["What is my top airline?", "Is my travel fragmented?", "What is my average booking lead time?",
          "How many miles have I lost to loyalty leakage?", "What are the key recommendations?",
          "What is the weather in Mumbai?", "   ", None]
    d = TravelDiagnostics(tables(spark, ten_flights(), questions=qs))
    got = {r["question_id"]: r for r in d.answers.collect()}
    assert [got[i]["intent"] for i in range(8)] == ["top_airline", "fragmentation", "lead_time",
                                                    "missing_credits", "recommendations", None, None, None]
    assert got[0]["available"] and "IndiGo" in got[0]["answer"]
    assert got[5]["answer"] == "This data is not available in the report."
    assert "1." in got[4]["answer"] and "3." in got[4]["answer"]
