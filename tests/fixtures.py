"""Small hand-built input tables in the service's raw layout."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from types import SimpleNamespace

from pyspark.sql import SparkSession

UPLOADS = "upload_id long, traveler_id long, source_file string, uploaded_at timestamp, byte_size long"
SHEETS = "upload_id long, sheet_idx int, sheet_name string, headers array<string>"
FLIGHTS = ("upload_id long, sheet_idx int, row_idx long, traveler_id long, airline string, origin string, "
           "destination string, booking_date string, travel_date string, pnr string, class string, "
           "fare string, amount string, passenger_name string, loaded_at timestamp")
CREDITS = ("upload_id long, sheet_idx int, row_idx long, traveler_id long, pnr string, airline string, "
           "loyalty_program string, miles_earned double, flight_date string, loaded_at timestamp")
QUESTIONS = "question_id long, traveler_id long, question string, asked_at timestamp"
ALIASES = "alias string, airline string"

T0 = dt.datetime(2026, 1, 5, 10, 0)
TRAVEL_HEADERS = ["Airline", "Origin", "Destination", "Booking Date", "Travel Date", "PNR"]


def ten_flights():
    """Ten flights of one traveler: IndiGo x7, Air India x2, SpiceJet x1; DEL to
    BOM on even rows, BLR on odd; travel 2024-06-01 + 10 i days; booked 1 day
    ahead for the first four, else 15; PNRs PNR000..PNR009."""
    airlines = ["IndiGo"] * 7 + ["Air India"] * 2 + ["SpiceJet"]
    rows = []
    for i in range(10):
        travel = dt.date(2024, 6, 1) + dt.timedelta(days=10 * i)
        booked = travel - dt.timedelta(days=1 if i < 4 else 15)
        rows.append((airlines[i], "DEL", "BOM" if i % 2 == 0 else "BLR", booked.isoformat(),
                     travel.isoformat(), f"PNR{i:03d}"))
    return rows


def tables(spark: SparkSession, travel_rows, ledger_rows=None, traveler_id=1, questions=(),
           aliases=()):
    """Raw tables for one traveler: a CSV upload, or a workbook when a ledger is given.

    ``travel_rows`` are (airline, origin, destination, booking_date, travel_date, pnr)
    cells; ``ledger_rows`` are (pnr, miles_earned)."""
    upload = 10
    if ledger_rows is None:
        uploads = [(upload, traveler_id, "uploads/trips.csv", T0, 1000)]
        sheets = [(upload, 0, None, TRAVEL_HEADERS)]
        travel_sheet = 0
    else:
        uploads = [(upload, traveler_id, "uploads/trips.xlsx", T0, 1000)]
        sheets = [(upload, 0, "Travel_Data", TRAVEL_HEADERS),
                  (upload, 1, "Loyalty_Data", ["PNR", "Miles Earned"])]
        travel_sheet = 0
    flights = [(upload, travel_sheet, i, traveler_id, *r, None, None, None, None, T0)
               for i, r in enumerate(travel_rows)]
    credits = [(upload, 1, i, traveler_id, p, None, None, m, None, T0)
               for i, (p, m) in enumerate(ledger_rows or [])]
    frames = {
        "uploads": spark.createDataFrame(uploads, UPLOADS),
        "upload_sheets": spark.createDataFrame(sheets, SHEETS),
        "flights": spark.createDataFrame(flights, FLIGHTS),
        "credits": spark.createDataFrame(credits, CREDITS),
        "questions": spark.createDataFrame(
            [(i, traveler_id, q, T0) for i, q in enumerate(questions)], QUESTIONS),
        "carrier_aliases": spark.createDataFrame(list(aliases), ALIASES),
    }
    # Stored as Parquet and read back, as the service tables are: plans over
    # in-memory rows would be folded on the driver by the optimizer.
    folder = tempfile.mkdtemp(prefix="tripscope-fixture-")
    for name, df in frames.items():
        df.write.parquet(os.path.join(folder, name))
    return SimpleNamespace(**{name: spark.read.parquet(os.path.join(folder, name)) for name in frames})
