"""Loyalty leakage: which flown bookings never reached the loyalty ledger.

Per key there are three modes. ``none``: the key has no ledger rows, so every
trip is assumed uncredited. ``pnr``: some travel sheet and some loyalty sheet
of the key carry a PNR column, so booking references are matched (a
match on ``(K, pnr)`` over distinct references). ``count``:
otherwise, ledger rows are simply counted against trips.

Credited and missing count distinct booking references but are divided by
trips, so multi-leg bookings understate the leakage percentage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions import pct, spread_join
from tripscope.operators.headers import normalize_headers
from tripscope.rules import Rules


def pnr_columns(status: DataFrame, sheets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: whether a travel sheet and whether a loyalty sheet it loaded
    have a column named ``pnr``."""
    pnr_sheets = (normalize_headers(sheets).where(F.col("normalized") == "pnr")
                  .select("upload_id", "sheet_idx").distinct().withColumn("_pnr", F.lit(True)))
    ok = status.where(F.col("status") == "ok")
    carried = list(dict.fromkeys([*keys, "upload_id"]))
    travel = ok.join(pnr_sheets.withColumnRenamed("sheet_idx", "travel_sheet_idx"),
                     ["upload_id", "travel_sheet_idx"], "left").select(
        *carried, F.coalesce("_pnr", F.lit(False)).alias("_travel_pnr"), "loyalty_sheet_idx")
    both = travel.join(pnr_sheets.withColumnRenamed("sheet_idx", "loyalty_sheet_idx"),
                       ["upload_id", "loyalty_sheet_idx"], "left")
    return both.groupBy(*keys).agg(
        F.bool_or("_travel_pnr").alias("travel_has_pnr"),
        F.bool_or(F.coalesce("_pnr", F.lit(False))).alias("ledger_has_pnr"))


def ledger_totals(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ledger rows and miles already earned per key (null miles count 0; the
    sum is truncated toward zero)."""
    return ledger.groupBy(*keys).agg(
        F.count("*").alias("ledger_rows"),
        F.sum(F.coalesce(F.col("miles_earned"), F.lit(0.0))).cast("long").alias("miles_already_earned"))


def mode_column() -> Column:
    """``none`` / ``pnr`` / ``count`` from ledger totals and PNR-column flags."""
    return (F.when(F.coalesce("ledger_rows", F.lit(0)) == 0, F.lit("none"))
            .when(F.coalesce("travel_has_pnr", F.lit(False)) & F.coalesce("ledger_has_pnr", F.lit(False)),
                  F.lit("pnr"))
            .otherwise(F.lit("count")))


def pnr_mode_keys(ledger: DataFrame, pnr_flags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose PNRs are matched: a non-empty ledger and PNR columns on both sides."""
    return (ledger_totals(ledger, keys).join(pnr_flags, list(keys))
            .where(mode_column() == "pnr").select(*keys))


def matched_pnrs(trips: DataFrame, ledger: DataFrame, pnr_keys: DataFrame,
                 keys: Sequence[str]) -> DataFrame:
    """Distinct trip PNRs of keys in mode ``pnr`` with a ``credited`` flag.

    Trips and ledger meet in one aggregate on ``(K, pnr)``, which a busy
    traveler doesn't skew. The keys in mode ``pnr`` are then picked by a join
    that spreads each traveler's references."""
    def references(rows: DataFrame, flown: bool) -> DataFrame:
        return rows.where("pnr is not null").select(*keys, "pnr", F.lit(flown).alias("flown"))

    both = (references(trips, True).unionByName(references(ledger, False)).groupBy(*keys, "pnr")
            .agg(F.bool_or("flown").alias("flown"), F.bool_or(~F.col("flown")).alias("credited")))
    return spread_join(both.where("flown").drop("flown"), pnr_keys, keys, "left_semi", by=["pnr"])


def pnr_counts(matched: DataFrame, keys: Sequence[str]) -> DataFrame:
    return matched.groupBy(*keys).agg(F.count_if("credited").alias("_credited_pnrs"),
                                      F.count_if(~F.col("credited")).alias("_missing_pnrs"))


def credited_pnrs(matched: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    return matched.where("credited").select(*keys, "pnr")


def missing_pnrs(matched: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    return matched.where(~F.col("credited")).select(*keys, "pnr")


def missing_pnr_sample(missing: DataFrame, keys: Sequence[str] = ("traveler_id",),
                       rules: Rules = Rules()) -> DataFrame:
    """The smallest missing PNRs per key, ranked (a top-k limited before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy("pnr")
    return (missing.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= rules.missing_pnr_sample)
            .select(*keys, F.col("rank").cast("int").alias("rank"), "pnr"))


def trip_counts(population: DataFrame, trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = trips.groupBy(*keys).agg(F.count("*").alias("total_flights"))
    return population.join(counts, list(keys), "left").select(
        *keys, F.coalesce("total_flights", F.lit(0)).cast("long").alias("total_flights"))


def loyalty_count_fallback(leakage: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Row-count crediting for keys in mode ``count``."""
    return leakage.where(F.col("mode") == "count").select(*keys, "credited_flights", "missing_credits")


def leakage_columns(rules: Rules = Rules()) -> list:
    """Leakage record from ``total_flights``, ledger totals, PNR flags and PNR
    match counts (all left-joined onto the population)."""
    total = F.col("total_flights")
    mode = mode_column()
    rows = F.coalesce("ledger_rows", F.lit(0))
    credited = (F.when(mode == "pnr", F.coalesce("_credited_pnrs", F.lit(0)))
                .when(mode == "count", rows).otherwise(F.lit(0))).cast("long")
    missing = (F.when(mode == "pnr", F.coalesce("_missing_pnrs", F.lit(0)))
               .when(mode == "count", F.greatest(F.lit(0), total - rows))
               .otherwise(total)).cast("long")
    lost = (missing * F.lit(rules.miles_per_flight)).cast("long")
    return [
        mode.alias("mode"), (mode != "none").alias("loyalty_data_available"),
        total.cast("long").alias("total_flights"), credited.alias("credited_flights"),
        missing.alias("missing_credits"),
        F.when(total > 0, pct(missing, total)).otherwise(F.lit(0.0)).alias("missing_credit_pct"),
        F.when(mode != "none", F.coalesce("miles_already_earned", F.lit(0))).cast("long")
        .alias("miles_already_earned"),
        lost.alias("estimated_miles_lost"),
        (lost * F.lit(rules.inr_per_mile)).cast("double").alias("estimated_inr_value"),
    ]


def loyalty_leakage(totals: DataFrame, ledger: DataFrame, pnr_flags: DataFrame, matched: DataFrame,
                    keys: Sequence[str] = ("traveler_id",), rules: Rules = Rules()) -> DataFrame:
    """One leakage record per key of the population (``totals`` carries the
    population with its trip counts)."""
    k = list(keys)
    parts = (totals.join(ledger_totals(ledger, k), k, "left").join(pnr_flags, k, "left")
             .join(pnr_counts(matched, k), k, "left"))
    return parts.select(*k, *leakage_columns(rules))


NO_LEDGER_NOTE = ("No loyalty ledger was supplied, so every flight is assumed uncredited; "
                  "the figures are an upper bound on the miles that could be claimed.")


def loyalty_no_ledger_estimate(leakage: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Keys without a ledger: every trip assumed uncredited."""
    return leakage.where(F.col("mode") == "none").select(
        *keys, "total_flights", "missing_credits", "missing_credit_pct", "estimated_miles_lost",
        "estimated_inr_value", F.lit(NO_LEDGER_NOTE).alias("note"))


def miles_earned(ledger: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Miles already earned over each key's whole ledger."""
    return ledger_totals(ledger, keys).select(*keys, "miles_already_earned")
