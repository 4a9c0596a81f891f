"""Laws every result must satisfy on the real tables (sf0.001 and the odd copy)."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripscope.operators.booking import with_booking_gap
from tripscope.plans import jobs
from tripscope.rules import INSIGHT_RULES

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_cleaning_audit_balances(spark, folder):
    for r in jobs.cleaning_audit(spark, folder).collect():
        assert r["rows_loaded"] == r["rows_incomplete"] + r["duplicates_removed"] + r["clean_rows"]


def test_copies_sum_to_ingested_rows(spark, folder):
    copies = {r[0]: r[1] for r in jobs.dedup_trips(spark, folder).groupBy("traveler_id")
              .agg(F.sum("copies")).collect()}
    rows = {r[0]: r[1] for r in jobs.ingest_uploads(spark, folder).groupBy("traveler_id").count().collect()}
    assert copies == rows


def test_distributions_sum(spark, folder):
    summary = {r["traveler_id"]: r for r in jobs.airline_summary(spark, folder).collect()}
    flights = defaultdict(int)
    for r in jobs.airline_distribution(spark, folder).collect():
        flights[r["traveler_id"]] += r["flights"]
    for t, n in flights.items():
        assert summary[t]["total_flights"] == n


def test_histogram_sums_to_bookings(spark, folder):
    totals = {r["traveler_id"]: r["total_bookings"] for r in jobs.booking_gap_stats(spark, folder).collect()}
    got = defaultdict(int)
    buckets = defaultdict(int)
    for r in jobs.booking_gap_histogram(spark, folder).collect():
        got[r["traveler_id"]] += r["count"]
        buckets[r["traveler_id"]] += 1
    assert all(v == 5 for v in buckets.values())
    assert all(got[t] <= totals[t] for t in totals)


def test_credited_plus_missing_is_distinct_pnrs(spark, folder):
    trips = jobs.normalize_trips(spark, folder)
    leak = {r["traveler_id"]: r for r in jobs.loyalty_leakage(spark, folder).collect()}
    distinct = {r[0]: r[1] for r in trips.where("pnr is not null").groupBy("traveler_id")
                .agg(F.count_distinct("pnr")).collect()}
    for t, r in leak.items():
        if r["mode"] == "pnr":
            assert r["credited_flights"] + r["missing_credits"] == distinct.get(t, 0)


def test_order_trips_is_a_numbering(spark, folder):
    seqs = defaultdict(list)
    for r in jobs.order_trips(spark, folder).collect():
        seqs[r["traveler_id"]].append((r["seq"], r["travel_date"]))
    for rows in seqs.values():
        rows.sort()
        assert [s for s, _ in rows] == list(range(len(rows)))
        assert all(a[1] <= b[1] for a, b in zip(rows, rows[1:]))


def test_insights_padded_and_counted(spark, folder):
    per = defaultdict(list)
    for r in jobs.all_insights(spark, folder).collect():
        per[r["traveler_id"]].append((r["id"], r["rule"]))
    for rows in per.values():
        rules = [rule for _, rule in sorted(rows)]
        assert len(rules) >= 5
        if "filler" in rules:
            first = rules.index("filler")
            assert set(rules[first:]) == {"filler"}
    counts = {r["rule"]: r for r in jobs.insight_rule_counts(spark, folder).collect()}
    assert set(counts) == set(INSIGHT_RULES)


def test_approximations_within_bounds(spark, folder):
    trips = jobs.normalize_trips(spark, folder)
    exact = {r[0]: r[1] for r in trips.groupBy("traveler_id").agg(F.count_distinct("route")).collect()}
    exact[None] = trips.select("route").distinct().count()
    for r in jobs.approx_distinct_routes(spark, folder).collect():
        e = exact[r["traveler_id"]]
        assert abs(r["approx_unique_routes"] - e) <= (1 if e < 20 else 0.05 * e)
    gaps = defaultdict(list)
    for r in with_booking_gap(trips).where("valid").select("traveler_id", "booking_gap").collect():
        gaps[r[0]].append(r[1])
    for r in jobs.approx_booking_gap_quantiles(spark, folder).collect():
        g = sorted(gaps[r["traveler_id"]])
        n = len(g)
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r["approx_median"]), (0.9, r["approx_p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(g) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_segments_cover_population(spark, folder):
    population = jobs.airline_summary(spark, folder).count()
    per = defaultdict(int)
    for r in jobs.traveler_segment_counts(spark, folder).collect():
        per[r["dimension"]] += r["travelers"]
    assert set(per.values()) == {population}
