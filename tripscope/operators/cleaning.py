"""Cleaning: repeat removal, canonical spellings, route labels, ledger rows,
trip ordering and the cleaning audit.

``keys`` (``K``) names the report grain: ``["traveler_id"]`` for one report per
traveler, ``["upload_id", "traveler_id"]`` for one per uploaded file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions import parse_date_text, standardize_airline
from tripscope.functions.text import with_codes
from tripscope.rules import TRAVEL_CELLS

TRIP_COLUMNS = ("airline", "origin", "destination", "route", "booking_date", "travel_date",
                "pnr", "class", "fare", "amount", "passenger_name")
LEDGER_COLUMNS = ("upload_id", "row_idx", "traveler_id", "pnr", "airline", "loyalty_program",
                  "miles_earned", "flight_date")
ARROW = " → "


def dedup_trips(ingested: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """One row per group of repeats: equal keys and equal in all ten cells as
    loaded (null equals null). ``copies`` is the group size.

    The grouping key is the whole row, so no single hot traveler lands in
    one task; partial aggregation collapses repeats before the shuffle.
    """
    return ingested.groupBy(*keys, *TRAVEL_CELLS).agg(F.count("*").alias("copies"))


def route_label(origin, destination):
    """Directed route label ``ORIGIN → DESTINATION``."""
    return F.concat(origin, F.lit(ARROW), destination)


def normalize_trips(groups: DataFrame, aliases: DataFrame | None,
                    keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Clean trips: canonical airline, normalised codes and the route label."""
    coded = with_codes(groups, ("origin", "destination", "pnr")).withColumn(
        "route", route_label(F.col("origin"), F.col("destination")))
    named = standardize_airline(coded, "airline", aliases)
    return named.select(*keys, *TRIP_COLUMNS)


def normalize_loyalty(credits: DataFrame, status: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Ledger rows of the resolved loyalty sheet of ``ok`` uploads: PNR
    normalised, airline canonical, flight date parsed; nothing filtered."""
    sheets = (status.where((F.col("status") == "ok") & F.col("loyalty_sheet_idx").isNotNull())
              .select("upload_id", F.col("loyalty_sheet_idx").alias("sheet_idx")))
    rows = (credits.join(sheets, ["upload_id", "sheet_idx"], "left_semi")
            .dropDuplicates(["upload_id", "row_idx"]))
    cleaned = with_codes(rows, ("pnr",)).withColumn("flight_date", parse_date_text(F.col("flight_date")))
    return standardize_airline(cleaned, "airline", aliases).select(*LEDGER_COLUMNS)


def route_key(trips: DataFrame) -> DataFrame:
    """Distinct directed airport pairs flown, with their route label."""
    return trips.select("origin", "destination", "route").distinct()


def order_trips(trips: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Number each key's trips from 0 in travel-date order.

    A per-key window would put a hot traveler in one task. Trips are numbered
    within each of the key's travel days instead, and a window over the days,
    of which there are few, says how many trips the earlier ones hold.
    """
    keys = list(keys)
    # Trips without a date come first.
    day = F.coalesce(F.to_date("travel_date"), F.lit("0001-01-01").cast("date"))
    in_day = Window.partitionBy(*keys, "_day")
    numbered = trips.select(*keys, "travel_date", day.alias("_day")).select(
        "*", F.row_number().over(in_day.orderBy("travel_date")).alias("_number"), F.count("*").over(in_day).alias("_trips"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = numbered.where("_number = 1").select(*keys, "_day", F.coalesce(F.sum("_trips").over(earlier), F.lit(0)).alias("_before"))
    return numbered.join(days, [*keys, "_day"]).select(
        *keys, (F.col("_before") + F.col("_number") - 1).cast("long").alias("seq"), "travel_date")


def cleaning_audit(coerced: DataFrame, kept: DataFrame, groups: DataFrame,
                   keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Per key: rows loaded, null dates, incomplete rows, repeats removed and
    clean rows. ``rows_loaded = rows_incomplete + duplicates_removed + clean_rows``."""
    loaded = coerced.groupBy(*keys).agg(
        F.count("*").alias("rows_loaded"),
        F.count_if(F.col("booking_date").isNull()).alias("null_booking_dates"),
        F.count_if(F.col("travel_date").isNull()).alias("null_travel_dates"),
    )
    incomplete = kept.groupBy(*keys).agg(F.count_if(~F.col("kept")).alias("rows_incomplete"))
    clean = groups.groupBy(*keys).agg(F.count("*").alias("clean_rows"),
                                      F.sum("copies").alias("_ingested"))
    out = loaded.join(incomplete, list(keys), "left").join(clean, list(keys), "left")
    return out.select(
        *keys, "rows_loaded", "null_booking_dates", "null_travel_dates",
        F.coalesce("rows_incomplete", F.lit(0)).cast("long").alias("rows_incomplete"),
        (F.coalesce("_ingested", F.lit(0)) - F.coalesce("clean_rows", F.lit(0)))
        .cast("long").alias("duplicates_removed"),
        F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
    )


# Independent DuckDB SQL, used by the tests: every distinct raw code with its normal form.
NORMALIZE_CODES_SQL = r"""
WITH raw AS (
  SELECT origin AS raw FROM flights UNION SELECT destination FROM flights
  UNION SELECT pnr FROM flights UNION SELECT pnr FROM credits)
SELECT raw, CASE WHEN raw IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL
                 ELSE nullif(upper(regexp_replace(raw,
                   '^[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{a0}\x{85}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$',
                   '', 'g')), '') END AS code
FROM raw WHERE raw IS NOT NULL"""
