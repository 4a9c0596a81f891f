"""Route repetition: per-route counts, top routes, repetition share, date span."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions import iso_day, pct
from tripscope.rules import Rules


def route_distribution(trips: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Trips and share per ``(K, route)``; direction matters."""
    counts = trips.groupBy(*keys, "route").agg(F.count("*").alias("count"))
    total = F.sum("count").over(Window.partitionBy(*keys))
    return counts.withColumn("share_pct", pct(F.col("count"), total))


def top_routes(dist: DataFrame, keys: Sequence[str] = ("traveler_id",),
               rules: Rules = Rules()) -> DataFrame:
    """The most-flown routes per key, ranked by count then route name.

    The rank filter becomes a ``WindowGroupLimit`` that keeps only the top
    rows of each key before the window's shuffle."""
    w = Window.partitionBy(*keys).orderBy(F.desc("count"), F.asc("route"))
    return (dist.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= rules.top_routes)
            .select(*keys, F.col("rank").cast("int").alias("rank"), "route", "count", "share_pct"))


def per_key(dist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Second-level aggregate of the distribution: one row per key with trips."""
    order = F.struct((-F.col("count")).alias("c"), F.col("route").alias("r"))
    return dist.groupBy(*keys).agg(
        F.sum("count").alias("total_routes_flown"),
        F.count("*").alias("unique_routes"),
        F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(F.lit(0))).alias("_repeated"),
        F.min_by(F.struct("route", "count", "share_pct"), order).alias("_top_route"),
    )


def most_frequent_route(dist: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Single most-flown route per key; ties go to the route that sorts first."""
    return per_key(dist, keys).select(
        *keys, F.col("_top_route.route").alias("most_frequent_route"),
        F.col("_top_route.count").alias("most_frequent_route_count"),
        F.col("_top_route.share_pct").alias("share_pct"))


def route_repetition(dist: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Distinct routes and the share of trips on routes flown more than once."""
    return per_key(dist, keys).select(
        *keys, F.col("total_routes_flown").cast("long").alias("total_routes_flown"),
        F.col("unique_routes").cast("long").alias("unique_routes"),
        pct(F.col("_repeated"), F.col("total_routes_flown")).alias("repeated_route_pct"))


SUMMARY_COLUMNS = ("total_routes_flown", "unique_routes", "repeated_route_pct", "most_frequent_route",
                   "most_frequent_route_count")


def summary_columns() -> list:
    """Route record over a population left-joined to :func:`per_key`."""
    return [
        F.coalesce("total_routes_flown", F.lit(0)).cast("long").alias("total_routes_flown"),
        F.coalesce("unique_routes", F.lit(0)).cast("long").alias("unique_routes"),
        F.coalesce(pct(F.col("_repeated"), F.col("total_routes_flown")), F.lit(0.0))
        .alias("repeated_route_pct"),
        F.col("_top_route.route").alias("most_frequent_route"),
        F.coalesce(F.col("_top_route.count"), F.lit(0)).cast("long").alias("most_frequent_route_count"),
    ]


def route_summary(population: DataFrame, dist: DataFrame,
                  keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """One record per key of the population; keys without trips get zeros."""
    return population.join(per_key(dist, keys), list(keys), "left").select(*keys, *summary_columns())


def date_span(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    return trips.groupBy(*keys).agg(F.min("travel_date").alias("_first"),
                                    F.max("travel_date").alias("_last"))


def date_range_column() -> Column:
    return F.concat(iso_day(F.col("_first")), F.lit(" to "), iso_day(F.col("_last"))).alias("date_range")


def travel_date_range(population: DataFrame, trips: DataFrame,
                      keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """``yyyy-MM-dd to yyyy-MM-dd`` over each key's travel dates; null without trips."""
    return population.join(date_span(trips, keys), list(keys), "left").select(*keys, date_range_column())


def approx_distinct_routes(trips: DataFrame, key: str = "traveler_id",
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct routes per key plus one all-keys row
    (key null), from a single ``rollup``."""
    return (trips.rollup(key).agg(F.count("*").alias("total_routes_flown"),
                                  F.approx_count_distinct("route", rsd).alias("approx_unique_routes"))
            .select(key, F.col("total_routes_flown").cast("long").alias("total_routes_flown"),
                    F.col("approx_unique_routes").cast("long").alias("approx_unique_routes")))
