"""Airline concentration: distribution, top carrier, fragmentation, carrier count.

Everything is a two-level aggregate: trips are counted per ``(K, airline)``
with map-side partial aggregation, and the per-key metrics read that small
count table, so a hot traveler never reaches one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions import pct
from tripscope.rules import Rules


def airline_distribution(trips: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Flights and share per ``(K, airline)``; ``Unknown`` is an airline."""
    counts = trips.groupBy(*keys, "airline").agg(F.count("*").alias("flights"))
    total = F.sum("flights").over(Window.partitionBy(*keys))
    return counts.withColumn("share_pct", pct(F.col("flights"), total))


def per_key(dist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Second-level aggregate of the distribution: one row per key with trips."""
    order = F.struct((-F.col("flights")).alias("f"), F.col("airline").alias("a"))
    return dist.groupBy(*keys).agg(
        F.sum("flights").alias("total_flights"),
        F.min_by(F.struct("airline", "flights", "share_pct"), order).alias("_top_airline"),
        F.count("*").alias("unique_airlines"),
        F.count_distinct("flights").alias("distinct_flight_counts"),
    )


def top_airline(dist: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Most-flown airline per key; ties go to the name that sorts first."""
    return per_key(dist, keys).select(
        *keys, F.col("_top_airline.airline").alias("top_airline"),
        F.col("_top_airline.flights").alias("top_airline_flights"),
        F.col("_top_airline.share_pct").alias("top_airline_share_pct"))


def _fragmented(rules: Rules):
    # Compared unrounded: exactly 3 of 5 is not fragmented.
    return (F.col("_top_airline.flights") / F.col("total_flights")) < F.lit(rules.fragmentation_share)


def airline_fragmentation(dist: DataFrame, keys: Sequence[str] = ("traveler_id",),
                          rules: Rules = Rules()) -> DataFrame:
    """True when the top airline carries under the fragmentation share."""
    return per_key(dist, keys).select(*keys, _fragmented(rules).alias("is_fragmented"))


def unique_airlines(dist: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Distinct airlines, and the number of distinct per-airline flight counts."""
    return per_key(dist, keys).select(*keys, "unique_airlines", "distinct_flight_counts")


SUMMARY_COLUMNS = ("total_flights", "top_airline", "top_airline_share_pct", "is_fragmented",
                   "unique_airlines", "distinct_flight_counts")


def summary_columns(rules: Rules = Rules()) -> list:
    """Airline record over a population left-joined to :func:`per_key`;
    keys without trips get zeros, a null top airline and not fragmented."""
    return [
        F.coalesce("total_flights", F.lit(0)).cast("long").alias("total_flights"),
        F.col("_top_airline.airline").alias("top_airline"),
        F.coalesce(F.col("_top_airline.share_pct"), F.lit(0.0)).alias("top_airline_share_pct"),
        F.coalesce(_fragmented(rules), F.lit(False)).alias("is_fragmented"),
        F.coalesce("unique_airlines", F.lit(0)).cast("long").alias("unique_airlines"),
        F.coalesce("distinct_flight_counts", F.lit(0)).cast("long").alias("distinct_flight_counts"),
    ]


def airline_summary(population: DataFrame, dist: DataFrame, keys: Sequence[str] = ("traveler_id",),
                    rules: Rules = Rules()) -> DataFrame:
    """One record per key of the population; keys without trips get zeros."""
    return population.join(per_key(dist, keys), list(keys), "left").select(
        *keys, *summary_columns(rules))


def fleet_airline_distribution(trips: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Airline distribution across all keys together: trips, keys flown and share."""
    per_key = trips.groupBy("airline", *keys).agg(F.count("*").alias("_n"))
    fleet = per_key.groupBy("airline").agg(F.sum("_n").alias("flights"),
                                           F.count("*").alias("travelers"))
    total = fleet.agg(F.sum("flights")).scalar()
    return fleet.select("airline", F.col("flights").cast("long").alias("flights"),
                        F.col("travelers").cast("long").alias("travelers"),
                        pct(F.col("flights"), total).alias("share_pct"))
