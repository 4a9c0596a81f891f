"""Header normalisation and mapping."""

from __future__ import annotations

from tripscope.operators.headers import conform_schema, map_headers, normalize_headers


def _sheet(spark, headers):
    return spark.createDataFrame([(1, 0, headers)], "upload_id long, sheet_idx int, headers array<string>")


def test_normalize_examples(spark):
    heads = ["Booking Date (DD/MM/YYYY)", "AirlineName", "PNRCode", " PNR ", "travel-date", "()", None]
    got = [r["normalized"] for r in normalize_headers(_sheet(spark, heads)).orderBy("col_idx").collect()]
    assert got == ["booking_date", "airline_name", "pnr_code", "pnr", "travel_date", "", None]


def test_map_passes_and_collisions(spark):
    heads = ["Carrier", "airline_iata", "Port of Origin", "Origin", "original_fare", "Flight Date",
             "dep_booking_date_col", "Notes"]
    rows = {r["col_idx"]: r for r in map_headers(_sheet(spark, heads)).collect()}
    assert (rows[0]["canonical"], rows[0]["pass"], rows[0]["target"]) == ("airline", "alias", "airline")
    assert (rows[1]["canonical"], rows[1]["pass"], rows[1]["target"]) == ("airline", "prefix", None)
    assert (rows[2]["pass"], rows[2]["target"]) == ("substring", None)
    assert (rows[3]["pass"], rows[3]["target"]) == ("canonical", "origin")
    assert (rows[4]["canonical"], rows[4]["target"]) == ("origin", None)
    assert (rows[5]["canonical"], rows[5]["pass"]) == ("travel_date", "alias")
    assert (rows[6]["canonical"], rows[6]["pass"]) == ("booking_date", "substring")
    assert rows[7]["canonical"] is None and rows[7]["pass"] is None


def test_conform_pads_missing(spark):
    cols = conform_schema(_sheet(spark, ["From", "To", "Carrier"])).collect()
    padded = sorted(r["column"] for r in cols if r["padded"])
    assert padded == ["booking_date", "travel_date"]
    assert sorted(r["column"] for r in cols if not r["padded"]) == ["airline", "destination", "origin"]
