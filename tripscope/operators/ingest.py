"""Loading travel rows: value coercion, completeness filter, per-upload manifest.

Travel cells arrive as text already bound to their canonical column by
header name. The loaded rows are those of uploads whose status is ``ok``,
once per ``(upload_id, row_idx)``: a redelivered row is identical to the
first delivery, so keeping any one copy is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions import is_blank, null_if_token, spread_join, strip_ws, title_case
from tripscope.functions.dates import numeric_date_orders, parse_stripped_date
from tripscope.rules import TRAVEL_CELLS

INGEST_COLUMNS = ("upload_id", "row_idx", "traveler_id") + TRAVEL_CELLS
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def arrived_rows(flights: DataFrame, status: DataFrame) -> DataFrame:
    """Raw rows of ``ok`` uploads, redelivered copies included."""
    ok = status.where(F.col("status") == "ok").select("upload_id")
    return flights.join(ok, "upload_id", "left_semi")


def loaded_rows(flights: DataFrame, status: DataFrame) -> DataFrame:
    """Raw rows of ``ok`` uploads, one per ``(upload_id, row_idx)``."""
    return arrived_rows(flights, status).dropDuplicates(["upload_id", "row_idx"])


def coerce_cells(rows: DataFrame) -> DataFrame:
    """Null tokens to null; airline stripped and title-cased; dates parsed;
    amount read as a decimal number. Other cells are kept verbatim.

    The trimmed texts are computed once in their own projection, so the
    layout tests of the date parser reuse them instead of trimming again."""
    cells = {c: null_if_token(F.col(c)) for c in TRAVEL_CELLS}
    trimmed = rows.withColumns({
        **cells,
        "_airline": strip_ws(cells["airline"]),
        "_booking": strip_ws(cells["booking_date"]),
        "_travel": strip_ws(cells["travel_date"]),
        "_amount": strip_ws(cells["amount"]),
    })
    return trimmed.withColumns({
        "airline": title_case(F.col("_airline")),
        "booking_date": parse_stripped_date(F.col("_booking")),
        "travel_date": parse_stripped_date(F.col("_travel")),
        "amount": F.when(F.col("_amount").rlike(_DECIMAL), F.col("_amount").cast("double")),
    }).drop("_airline", "_booking", "_travel", "_amount")


def coerce_values(flights: DataFrame, status: DataFrame) -> DataFrame:
    """Coerced travel cells of every loaded row (before the completeness filter)."""
    return coerce_cells(loaded_rows(flights, status))


def infer_date_order(flights: DataFrame, status: DataFrame) -> DataFrame:
    """Both dates of every loaded row, with numeric dates in the order that their file shows.

    A file is read month-first if more of its cells are dates only that way
    than only day-first. A cell that is a date in one order alone keeps it.
    """
    rows = loaded_rows(flights, status).select("upload_id", "row_idx", *[
        strip_ws(null_if_token(F.col(c))).alias(c) for c in ("booking_date", "travel_date")])
    orders = {}
    for c in ("booking_date", "travel_date"):
        orders |= dict(zip((f"{c}_day", f"{c}_month"), numeric_date_orders(F.col(c)), strict=True))
        orders[f"{c}_other"] = parse_stripped_date(F.col(c))
    rows = rows.withColumns(orders)

    def only(this: str, that: str) -> Column:
        return sum(F.count_if(F.col(f"{c}_{this}").isNotNull() & F.col(f"{c}_{that}").isNull()) for c in ("booking_date", "travel_date"))

    shown = rows.groupBy("upload_id").agg((only("month", "day") > only("day", "month")).alias("month_first"))

    def read(c: str) -> Column:
        day, month, other = (F.col(f"{c}_{kind}") for kind in ("day", "month", "other"))
        return F.when(F.col("month_first"), F.coalesce(month, day, other)).otherwise(F.coalesce(day, month, other)).alias(c)

    # One file may hold a large share of all rows.
    return spread_join(rows, shown, ["upload_id"], "inner", by=["row_idx"]).select(
        "upload_id", "row_idx", read("booking_date"), read("travel_date"), "month_first")


def incomplete_reason(df: DataFrame) -> DataFrame:
    """Adds ``kept`` and ``reason`` (first failing column) to coerced rows."""
    reason = (F.when(F.col("booking_date").isNull(), F.lit("booking_date"))
              .when(F.col("travel_date").isNull(), F.lit("travel_date"))
              .when(is_blank(F.col("origin")), F.lit("origin"))
              .when(is_blank(F.col("destination")), F.lit("destination")))
    return df.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def drop_incomplete(coerced: DataFrame) -> DataFrame:
    """Keep decision for every coerced row; a missing airline never drops a row."""
    return incomplete_reason(coerced).select("upload_id", "row_idx", "kept", "reason")


def ingest_uploads(coerced: DataFrame) -> DataFrame:
    """The conformed travel table: coerced rows that are complete.

    Spark would move a filter ahead of the coercion and the joins before it, and
    parse the dates of all rows once more there. A generator stays in its place."""
    row = F.struct(*INGEST_COLUMNS)
    return incomplete_reason(coerced).select(F.inline(F.when(F.col("kept"), F.array(row))))


def ingest_manifest(status: DataFrame, ingested: DataFrame) -> DataFrame:
    """Per ``ok`` upload: rows loaded and the rows its own cleaning keeps
    (repeats within the upload counted once)."""
    per_upload = (ingested.groupBy("upload_id", *TRAVEL_CELLS).agg(F.count("*").alias("_n"))
                  .groupBy("upload_id")
                  .agg(F.sum("_n").alias("rows_loaded"), F.count("*").alias("rows_clean")))
    return (status.where(F.col("status") == "ok")
            .select("upload_id", "traveler_id", "source_file", "has_loyalty")
            .join(per_upload, "upload_id", "left")
            .select("upload_id", "traveler_id", "source_file",
                    F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"),
                    F.coalesce("rows_clean", F.lit(0)).cast("long").alias("rows_clean"),
                    "has_loyalty"))
