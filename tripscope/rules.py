"""Thresholds, valuation rates and vocabularies used by every analysis.

All numbers that decide an insight, a flag or a bucket live in one frozen
``Rules`` value, so a deployment can tune them without touching the plans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Canonical column names of a travel sheet; the first five are required.
REQUIRED_COLUMNS = ("airline", "origin", "destination", "booking_date", "travel_date")
OPTIONAL_COLUMNS = ("pnr", "class", "fare", "loyalty_program", "miles_earned", "passenger_name")
CANONICAL_COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS

# The ten data cells of a travel row, in output order.
TRAVEL_CELLS = (
    "airline", "origin", "destination", "booking_date", "travel_date",
    "pnr", "class", "fare", "amount", "passenger_name",
)

# Cell texts that mean "no value" in spreadsheet and CSV exports.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Header aliases: normalised header -> canonical column.
HEADER_ALIASES = {
    "date_of_booking": "booking_date",
    "booked_date": "booking_date",
    "reservation_date": "booking_date",
    "flight_date": "travel_date",
    "date_of_travel": "travel_date",
    "departure_date": "travel_date",
    "journey_date": "travel_date",
    "origin_airport": "origin",
    "origin_airport_code": "origin",
    "departure": "origin",
    "departure_airport": "origin",
    "from": "origin",
    "from_airport": "origin",
    "source": "origin",
    "source_airport": "origin",
    "destination_airport": "destination",
    "destination_airport_code": "destination",
    "arrival": "destination",
    "arrival_airport": "destination",
    "to": "destination",
    "to_airport": "destination",
    "carrier": "airline",
    "airline_name": "airline",
    "operating_carrier": "airline",
    "airline_code": "airline",
    "flight_carrier": "airline",
}

# Substring pass of header mapping, tried in this order.
HEADER_SUBSTRINGS = ("booking_date", "travel_date", "destination", "origin", "airline")

# Built-in airline vocabulary: trimmed lower-case spelling or code -> carrier.
# Every carrier name, lower-cased, is added as its own alias below.
AIRLINE_ALIASES = {
    "air india": "Air India",
    "ai": "Air India",
    "indigo": "IndiGo",
    "6e": "IndiGo",
    "go air": "Go Air",
    "go first": "Go First",
    "g8": "Go First",
    "spicejet": "SpiceJet",
    "sg": "SpiceJet",
    "vistara": "Vistara",
    "uk": "Vistara",
    "akasa": "Akasa Air",
    "qp": "Akasa Air",
    "air asia": "AirAsia India",
    "i5": "AirAsia India",
    "emirates": "Emirates",
    "ek": "Emirates",
    "singapore airlines": "Singapore Airlines",
    "sq": "Singapore Airlines",
    "british airways": "British Airways",
    "ba": "British Airways",
    "lufthansa": "Lufthansa",
    "lh": "Lufthansa",
    "qatar airways": "Qatar Airways",
    "qr": "Qatar Airways",
    "united airlines": "United Airlines",
    "ua": "United Airlines",
    "american airlines": "American Airlines",
    "aa": "American Airlines",
    "delta": "Delta Air Lines",
    "dl": "Delta Air Lines",
    "air france": "Air France",
    "af": "Air France",
    "klm": "KLM",
    "kl": "KLM",
    "etihad": "Etihad Airways",
    "ey": "Etihad Airways",
}
AIRLINE_VOCABULARY = {**{v.lower(): v for v in AIRLINE_ALIASES.values()}, **AIRLINE_ALIASES}

# Workbook sheet names tried in order (case-insensitive exact match), and the
# words whose presence in a sheet name is the fallback.
TRAVEL_SHEET_NAMES = ("travel_data", "travel data", "travel")
TRAVEL_SHEET_WORDS = ("travel",)
LOYALTY_SHEET_NAMES = ("loyalty_data", "loyalty data", "loyalty", "miles")
LOYALTY_SHEET_WORDS = ("loyalty", "miles")

# File suffixes the loader accepts (case-sensitive).
SUPPORTED_FORMATS = ("csv", "xlsx", "xls")

# English month abbreviations, in calendar order.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Insight rule names in output order.
INSIGHT_RULES = (
    "fragmented", "consolidated", "many_airlines",
    "short_lead", "good_lead", "last_minute_heavy",
    "top_route", "repeated_routes", "wide_network",
    "no_ledger", "major_leakage", "minor_leakage",
    "filler",
)


@dataclass(frozen=True)
class Bucket:
    order: int
    label: str
    low: int
    high: int


DEFAULT_BUCKETS = (
    Bucket(1, "0-3 days (last minute)", 0, 3),
    Bucket(2, "4-7 days", 4, 7),
    Bucket(3, "8-14 days", 8, 14),
    Bucket(4, "15-30 days", 15, 30),
    Bucket(5, "31+ days (planned)", 31, 99999),
)


@dataclass(frozen=True)
class Rules:
    """Every tunable number of the diagnostics."""

    fragmentation_share: float = 0.60      # top airline share below this is fragmented
    consolidation_share: float = 0.60      # an airline covering this share of trips can carry them all
    claim_months: int = 12                 # missing credit can be claimed this long after travel
    many_airlines: int = 5                 # this many airlines or more
    last_minute_days: int = 3              # gap at most this is last-minute
    early_days: int = 10                   # gap at least this is early
    short_lead_avg: float = 7.0            # average gap below this is short
    good_lead_avg: float = 10.0            # average gap at least this is good
    last_minute_heavy_pct: float = 40.0    # insight threshold
    last_minute_flag_pct: float = 30.0     # executive flag and recoverable value threshold
    repeated_routes_pct: float = 60.0
    wide_network_routes: int = 15
    major_leakage_pct: float = 20.0
    miles_per_flight: int = 1500           # estimated miles of one uncredited flight
    inr_per_mile: float = 0.5
    last_minute_recoverable_inr: float = 30000.0
    min_insights: int = 5
    top_routes: int = 10
    listed_items: int = 1000               # airlines and routes that one report record lists
    missing_pnr_sample: int = 20
    chart_items: int = 8
    chart_label_chars: int = 24
    buckets: tuple = field(default=DEFAULT_BUCKETS)
    report_version: str = "1.0"
