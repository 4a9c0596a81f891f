"""What trips cost and when to book the next: last-minute premiums, hub connections, reminders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions import spread_join, whole_days_between
from tripscope.rules import Rules

TRAVELER = ("traveler_id",)


def last_minute_premium(trips: DataFrame, keys: Sequence[str] = TRAVELER, rules: Rules = Rules()) -> DataFrame:
    """What each key paid for last-minute trips, beside what planned trips on the same routes cost.

    A route's planned fare is the median over everybody's early bookings.
    Trips without a positive amount, booked after travel, or on routes that
    nobody planned ahead don't count. ``paid_pct`` is 112 for a premium of 12 %.
    """
    gap = whole_days_between(F.col("booking_date"), F.col("travel_date"))
    priced = trips.select(*keys, "route", "amount", gap.alias("gap")).where("amount > 0 and gap >= 0")
    planned = priced.where(F.col("gap") >= rules.early_days).groupBy("route").agg(F.median("amount").alias("fare"))
    late = priced.where(F.col("gap") <= rules.last_minute_days).groupBy(*keys, "route").agg(
        F.count("*").alias("trips"), F.sum("amount").alias("paid"))
    # Many travelers may share one route.
    return (spread_join(late, planned, ["route"], "inner", by=keys).groupBy(*keys)
            .agg(F.sum("trips").alias("trips"), F.sum("paid").alias("paid"), F.sum(F.col("fare") * F.col("trips")).alias("planned"))
            .withColumn("paid_pct", F.col("paid") / F.col("planned") * 100))


def airline_hubs(trips: DataFrame) -> DataFrame:
    """``airline, hub``: the airport where most of an airline's trips start or end."""
    ends = F.array_distinct(F.array("origin", "destination"))
    visits = (trips.where("airline <> 'Unknown'").groupBy("airline", "origin", "destination").agg(F.count("*").alias("trips"))
              .select("airline", "trips", F.explode(ends).alias("airport"))
              .groupBy("airline", "airport").agg(F.sum("trips").alias("trips")))
    return visits.groupBy("airline").agg(F.min_by("airport", F.struct(-F.col("trips"), "airport")).alias("hub"))


def hub_routing(trips: DataFrame) -> DataFrame:
    """The cheapest connection through an airline's hub for each route, beside the direct fare.

    Fares are medians of positive amounts. An airline's connection is priced
    by its own trips to and from its hub. Routes without a direct fare, or that
    no airline connects, are left out. Equal fares go to the airline that sorts first.
    """
    pair = ["origin", "destination"]
    fare = F.median(F.when(F.col("amount") > 0, F.col("amount")))
    direct = trips.where("origin <> destination").groupBy(*pair).agg(
        F.first("route").alias("route"), F.count("*").alias("trips"), fare.alias("direct_fare")).where("direct_fare is not null")
    own = (trips.join(airline_hubs(trips), "airline").where("(origin = hub) <> (destination = hub)")
           .groupBy("airline", "hub", *pair).agg(fare.alias("fare")).where("fare is not null"))
    there = own.where("destination = hub").select("airline", "hub", "origin", F.col("fare").alias("to_hub"))
    onward = own.where("origin = hub").select("airline", "destination", F.col("fare").alias("from_hub"))
    options = (direct.join(there, "origin").where("destination <> hub").join(onward, ["airline", "destination"])
               .withColumn("connecting_fare", F.col("to_hub") + F.col("from_hub")))
    best = options.groupBy("route", "trips", "direct_fare").agg(
        F.min(F.struct("connecting_fare", "airline", "hub")).alias("best"))
    return best.select("route", "trips", "direct_fare", "best.airline", "best.hub", "best.connecting_fare",
                       (F.col("best.connecting_fare") < F.col("direct_fare")).alias("hub_cheaper"))


def booking_reminders(trips: DataFrame, keys: Sequence[str] = TRAVELER, rules: Rules = Rules()) -> DataFrame:
    """When to book the next trip on each route that a key flew on two days or more.

    The next trip is expected after the median number of days between travel
    days, the lower one of two, and should be booked early.
    """
    own = [*keys, "route"]
    days = trips.select(*own, F.to_date("travel_date").alias("day")).where("day is not null").distinct()
    before = F.lag("day").over(Window.partitionBy(*own).orderBy("day"))
    routes = days.withColumn("interval", F.datediff("day", before)).groupBy(*own).agg(
        F.count("*").alias("travel_days"),
        F.expr("percentile_disc(0.5) within group (order by interval)").cast("long").alias("usual_interval"),
        F.max("day").alias("last_travel")).where("travel_days > 1")
    following = F.date_add("last_travel", F.col("usual_interval").cast("int"))
    return routes.select("*", following.alias("next_travel"), F.date_sub(following, rules.early_days).alias("book_by"))
