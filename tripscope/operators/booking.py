"""Booking lead time: gaps, statistics, timing rates and the gap histogram.

A gap is whole days from booking to travel, rounded down; negative gaps are
kept on the rows but left out of every metric. All per-key metrics are one
aggregate over the trips; the exact median uses Spark's ``median``, whose
buffer holds one counter per distinct gap value (days), not the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions import pct, round1, whole_days_between
from tripscope.rules import Rules


def with_booking_gap(df: DataFrame) -> DataFrame:
    """Adds ``booking_gap`` and ``valid`` (gap >= 0)."""
    gap = whole_days_between(F.col("booking_date"), F.col("travel_date"))
    return df.withColumn("booking_gap", gap).withColumn("valid", F.col("booking_gap") >= 0)


def booking_gap(ingested: DataFrame) -> DataFrame:
    """Gap of every conformed travel row."""
    return with_booking_gap(ingested).select("upload_id", "row_idx", "traveler_id",
                                             "booking_gap", "valid")


def _valid_gaps(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_booking_gap(trips).where("valid").select(*keys, "booking_gap")


def _gap_aggregates(rules: Rules) -> list:
    g = F.col("booking_gap")
    aggs = [
        F.count("*").alias("total_bookings"),
        F.avg(g).alias("_avg"),
        F.median(g).alias("_median"),
        F.min(g).alias("min_booking_gap_days"),
        F.max(g).alias("max_booking_gap_days"),
        F.count_if(g <= rules.last_minute_days).alias("last_minute_count"),
        F.count_if(g >= rules.early_days).alias("early_booking_count"),
    ]
    aggs += [F.count_if(g.between(b.low, b.high)).alias(f"_bucket{b.order}") for b in rules.buckets]
    return aggs


def gap_metrics(trips: DataFrame, keys: Sequence[str] = ("traveler_id",),
                rules: Rules = Rules()) -> DataFrame:
    """Every booking metric per key with at least one valid gap, in one aggregate."""
    agg = _valid_gaps(trips, keys).groupBy(*keys).agg(*_gap_aggregates(rules))
    n = F.col("total_bookings")
    return agg.select(
        *keys, "total_bookings",
        round1(F.col("_avg")).alias("avg_booking_gap_days"),
        round1(F.col("_median").cast("double")).alias("median_booking_gap_days"),
        F.col("min_booking_gap_days").cast("long").alias("min_booking_gap_days"),
        F.col("max_booking_gap_days").cast("long").alias("max_booking_gap_days"),
        F.col("last_minute_count").cast("long").alias("last_minute_count"),
        pct(F.col("last_minute_count"), n).alias("last_minute_pct"),
        F.col("early_booking_count").cast("long").alias("early_booking_count"),
        pct(F.col("early_booking_count"), n).alias("early_booking_pct"),
        F.array(*[
            F.struct(F.lit(b.order).alias("bucket_order"), F.lit(b.label).alias("bucket"),
                     F.col(f"_bucket{b.order}").cast("long").alias("count"),
                     pct(F.col(f"_bucket{b.order}"), n).alias("pct"))
            for b in rules.buckets
        ]).alias("gap_distribution"),
    )


STAT_COLUMNS = ("total_bookings", "avg_booking_gap_days", "median_booking_gap_days",
                "min_booking_gap_days", "max_booking_gap_days")
RATE_COLUMNS = ("last_minute_count", "last_minute_pct", "early_booking_count", "early_booking_pct")


def booking_gap_stats(metrics: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    return metrics.select(*keys, *STAT_COLUMNS)


def booking_timing_rates(metrics: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    return metrics.select(*keys, *RATE_COLUMNS)


def booking_gap_histogram(metrics: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Five bucket rows per key, empty buckets included."""
    return metrics.select(*keys, F.inline("gap_distribution")).withColumn(
        "bucket_order", F.col("bucket_order").cast("int"))


def summary_columns() -> list:
    """Booking record over a population left-joined to :func:`gap_metrics`;
    no valid gap gives null statistics, zero counts and 0.0 percentages."""
    zero_long = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                 for c in ("total_bookings", "last_minute_count", "early_booking_count")]
    zero_pct = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("last_minute_pct", "early_booking_pct")]
    stats = [F.col(c) for c in STAT_COLUMNS[1:]]
    return [zero_long[0], *stats, zero_long[1], zero_pct[0], zero_long[2], zero_pct[1],
            F.col("gap_distribution")]


def booking_summary(population: DataFrame, metrics: DataFrame,
                    keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """One record per key of the population."""
    return population.join(metrics, list(keys), "left").select(*keys, *summary_columns())


def approx_booking_gap_quantiles(trips: DataFrame, keys: Sequence[str] = ("traveler_id",),
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of valid gaps per key
    (Greenwald-Khanna sketch; rank error at most 1/accuracy of the count)."""
    g = F.col("booking_gap")
    return _valid_gaps(trips, keys).groupBy(*keys).agg(
        F.count("*").alias("total_bookings"),
        F.percentile_approx(g, 0.5, accuracy).cast("long").alias("approx_median"),
        F.percentile_approx(g, 0.9, accuracy).cast("long").alias("approx_p90"),
    )

