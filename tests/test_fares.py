"""Fares, reminders and traced credits against plain Python on the same clean rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median, median_low

import pytest
from fixtures import tables

from tripscope.plans import jobs
from tripscope.plans.diagnostics import TravelDiagnostics


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def clean(spark, folder):
    d = jobs.diagnostics(spark, folder)
    return d.trips.collect(), d.ledger.collect()


def rows(df):
    found = df.collect()
    assert found
    return [tuple(r) for r in found]


def test_last_minute_premium(spark, folder, clean):
    priced = [(t, (t.travel_date - t.booking_date).days) for t in clean[0] if (t.amount or 0) > 0 and t.travel_date >= t.booking_date]
    planned = defaultdict(list)
    for t, gap in priced:
        if gap >= 10:
            planned[t.route].append(t.amount)
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for t, gap in priced:
        if gap <= 3 and t.route in planned:
            own = want[t.traveler_id]
            own[0], own[1], own[2] = own[0] + 1, own[1] + t.amount, own[2] + median(planned[t.route])
    got = {r[0]: r[1:] for r in rows(jobs.last_minute_premium(spark, folder))}
    assert got == {k: pytest.approx((n, paid, plan, paid / plan * 100)) for k, (n, paid, plan) in want.items()}


def test_hub_routing(spark, folder, clean):
    visits, fares, counts = defaultdict(Counter), defaultdict(list), Counter()
    for t in clean[0]:
        pair = (t.origin, t.destination)
        counts[pair] += 1
        if t.airline != "Unknown":
            visits[t.airline].update(set(pair))
        if (t.amount or 0) > 0:
            fares[None, pair].append(t.amount)
            fares[t.airline, pair].append(t.amount)
    hubs = {a: min(v, key=lambda x: (-v[x], x)) for a, v in visits.items()}
    want = {}
    for (o, d), n in counts.items():
        options = [(median(fares[a, (o, h)]) + median(fares[a, (h, d)]), a, h) for a, h in hubs.items()
                   if h not in (o, d) and (a, (o, h)) in fares and (a, (h, d)) in fares]
        if o != d and (None, (o, d)) in fares and options:
            direct, (fare, airline, hub) = median(fares[None, (o, d)]), min(options)
            want[f"{o} → {d}"] = (n, direct, airline, hub, fare, fare < direct)
    assert {r[0]: r[1:] for r in rows(jobs.hub_routing(spark, folder))} == want


def test_booking_reminders(spark, folder, clean):
    days = defaultdict(set)
    for t in clean[0]:
        days[t.traveler_id, t.route].add(t.travel_date.date())
    want = {}
    for key, found in days.items():
        if len(found) > 1:
            found = sorted(found)
            usual = median_low((b - a).days for a, b in zip(found, found[1:]))
            after = found[-1] + dt.timedelta(usual)
            want[key] = (len(found), usual, found[-1], after, after - dt.timedelta(10))
    assert {r[:2]: r[2:] for r in rows(jobs.booking_reminders(spark, folder))} == want


def test_trace_credits(spark, folder, clean):
    trips, ledger = clean
    own, credited = defaultdict(list), {(c.traveler_id, c.pnr) for c in ledger}
    for t in trips:
        own[t.traveler_id].append(t)
    want = {}
    for c in ledger:
        booked = [t for t in own[c.traveler_id] if c.pnr is not None and t.pnr == c.pnr]
        flown = [t for t in own[c.traveler_id] if c.flight_date and t.airline == c.airline != "Unknown"
                 and t.travel_date.date() == c.flight_date.date() and (t.pnr is None or (t.traveler_id, t.pnr) not in credited)]
        lacking = c.pnr is None and (c.flight_date is None or c.airline == "Unknown")
        match = "pnr" if booked else "flight" if flown else "untraceable" if lacking else "no_trip"
        found = booked or flown
        want[c.upload_id, c.row_idx] = (c.traveler_id, match, len(found), sorted({t.pnr for t in found} - {None}))
    assert {r[:2]: r[2:] for r in rows(jobs.trace_credits(spark, folder))} == want


def test_program_progress(spark, folder, clean):
    trips, ledger = clean
    first = {}
    for t in trips:
        first[t.traveler_id, t.pnr] = min(first.get((t.traveler_id, t.pnr), t.travel_date), t.travel_date)
    sums = defaultdict(lambda: [0, 0.0])
    for c in ledger:
        day = c.flight_date or (first.get((c.traveler_id, c.pnr)) if c.pnr else None)
        quarter = day and f"{day.year}-Q{(day.month + 2) // 3}"
        own = sums[c.traveler_id, (c.loyalty_program or "").strip() or None, quarter]
        own[0], own[1] = own[0] + 1, own[1] + (c.miles_earned or 0)
    want = {k: (*v, k[2] and pytest.approx(sum(m for (t, p, q), (_, m) in sums.items() if (t, p) == k[:2] and q and q <= k[2])))
            for k, v in sums.items()}
    got = {r[:3]: r[3:] for r in rows(jobs.program_progress(spark, folder))}
    assert got.keys() == want.keys()
    assert all(got[k][0] == n and got[k][1] == pytest.approx(m) and got[k][2] == total for k, (n, m, total) in want.items())


def test_date_order_of_a_file(spark):
    def dates(*cells):
        flights = [("IndiGo", "DEL", "BOM", booked, flown, str(i)) for i, (booked, flown) in enumerate(cells)]
        d = TravelDiagnostics(tables(spark, flights), staged=False)
        found = sorted(jobs.ingest.infer_date_order(d.t.flights, d.status).collect(), key=lambda r: r.row_idx)
        day = lambda x: x and x.strftime("%m-%d")
        return [(day(r.booking_date), day(r.travel_date), r.month_first) for r in found]

    assert dates(("03/27/2024", " 04/05/2024"), ("04.05.2024", "27-03-2024"), ("2024-05-04", "31/02/2024"), ("05/28/2024", None)) == [
        ("03-27", "04-05", True), ("04-05", "03-27", True), ("05-04", None, True), ("05-28", None, True)]
    assert dates(("03/27/2024", "27/03/2024"), ("04/05/2024", "4 May 2024")) == [("03-27", "03-27", False), ("05-04", "05-04", False)]
