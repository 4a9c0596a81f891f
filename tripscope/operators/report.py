"""Report figures and documents: flags, labels, headline numbers, chart data,
the nested report record with its JSON, and the Markdown document.

Everything here reads one row per key (the joined summaries) or small
per-key tables, and renders strings with ``format_string`` / ``array_join``
on the executors; no document is assembled on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions import pct, spread_join, thousands
from tripscope.rules import Rules

NO_DATA = "_No data available._"


def executive_flags(summary: DataFrame, keys: Sequence[str] = ("traveler_id",),
                    r: Rules = Rules()) -> DataFrame:
    frag = F.col("is_fragmented")
    lm = F.col("last_minute_pct") > r.last_minute_flag_pct
    miss = F.col("missing_credit_pct") > r.major_leakage_pct
    return summary.select(*keys, frag.alias("fragmented"), lm.alias("last_minute"),
                          miss.alias("missing_credits"), (~(frag | lm | miss)).alias("all_clear"))


def recoverable_value_column(r: Rules = Rules()) -> Column:
    extra = F.when(F.col("last_minute_pct") > r.last_minute_flag_pct,
                   F.lit(r.last_minute_recoverable_inr)).otherwise(F.lit(0.0))
    return F.col("estimated_inr_value") + extra


def recoverable_value(summary: DataFrame, keys: Sequence[str] = ("traveler_id",),
                      r: Rules = Rules()) -> DataFrame:
    return summary.select(*keys, F.col("estimated_inr_value").alias("loyalty_value"),
                          recoverable_value_column(r).alias("recoverable_value"))


def status_labels(summary: DataFrame, keys: Sequence[str] = ("traveler_id",),
                  r: Rules = Rules()) -> DataFrame:
    frag = F.col("is_fragmented")
    miss = F.col("missing_credit_pct")
    avail = F.col("loyalty_data_available")
    loyalty = (F.when(~avail, F.lit("Not available")).when(miss > r.major_leakage_pct, F.lit("Significant"))
               .when(miss > 0, F.lit("Minor")).otherwise(F.lit("Fully credited")))
    color = (F.when(~avail, F.lit("red")).when(miss > r.major_leakage_pct, F.lit("red"))
             .when(miss > 0, F.lit("yellow")).otherwise(F.lit("green")))
    return summary.select(
        *keys,
        F.when(frag, F.lit("Fragmented")).otherwise(F.lit("Consolidated")).alias("airline_status"),
        F.when(frag, F.lit("red")).otherwise(F.lit("green")).alias("airline_color"),
        loyalty.alias("loyalty_status"), color.alias("loyalty_color"))


KPI_COLUMNS = ("total_flights", "unique_airlines", "unique_routes", "period", "avg_booking_gap_days",
               "top_airline", "top_airline_share_pct", "most_frequent_route", "loyalty_value_k",
               "recoverable_value")


def kpi_columns(r: Rules = Rules()) -> list:
    return [
        F.col("total_flights"), F.col("unique_airlines"), F.col("unique_routes"),
        F.col("date_range").alias("period"), F.col("avg_booking_gap_days"), F.col("top_airline"),
        F.col("top_airline_share_pct"), F.col("most_frequent_route"),
        F.rint(F.col("estimated_inr_value") / F.lit(1000.0)).cast("long").alias("loyalty_value_k"),
        recoverable_value_column(r).alias("recoverable_value")]


def kpi_overview(summary: DataFrame, keys: Sequence[str] = ("traveler_id",),
                 r: Rules = Rules()) -> DataFrame:
    return summary.select(*keys, *kpi_columns(r))


def credit_coverage(leakage: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Credited and missing as percentages of trips, one row per status."""
    total = F.col("total_flights")
    rows = F.array(
        F.struct(F.lit("credited").alias("status"), pct(F.col("credited_flights"), total).alias("pct")),
        F.struct(F.lit("missing").alias("status"), pct(F.col("missing_credits"), total).alias("pct")),
    )
    return leakage.where(total > 0).select(*keys, F.inline(rows))


def chart_label(c: Column, r: Rules = Rules()) -> Column:
    """Latin-1 chart label: arrow as ``->``, other non-Latin-1 as ``?``, cut short."""
    text = F.regexp_replace(F.replace(c, F.lit("→"), F.lit("->")), r"[^\x{00}-\x{FF}]", "?")
    return F.substring(text, 1, r.chart_label_chars)


def chart_series(airlines: DataFrame, histogram: DataFrame, routes_top: DataFrame,
                 coverage: DataFrame, keys: Sequence[str] = ("traveler_id",),
                 r: Rules = Rules()) -> DataFrame:
    """Data of the four bar charts per key, each scaled to its largest value."""
    w_air = Window.partitionBy(*keys).orderBy(F.desc("share_pct"), F.asc("airline"))
    air = (airlines.withColumn("position", F.row_number().over(w_air))
           .where(F.col("position") <= r.chart_items)
           .select(*keys, F.lit("airlines").alias("series"), "position",
                   F.col("airline").alias("label"), F.col("share_pct").alias("value")))
    gaps = histogram.select(*keys, F.lit("booking_window").alias("series"),
                            F.col("bucket_order").alias("position"), F.col("bucket").alias("label"),
                            F.col("pct").alias("value"))
    routes = (routes_top.where(F.col("rank") <= r.chart_items)
              .select(*keys, F.lit("routes").alias("series"), F.col("rank").alias("position"),
                      F.col("route").alias("label"), F.col("share_pct").alias("value")))
    credit = coverage.select(
        *keys, F.lit("credit").alias("series"),
        F.when(F.col("status") == "credited", F.lit(1)).otherwise(F.lit(2)).alias("position"),
        F.when(F.col("status") == "credited", F.lit("Credited Flights"))
        .otherwise(F.lit("Missing Credits")).alias("label"),
        F.col("pct").alias("value"))
    series = air.unionByName(gaps).unionByName(routes).unionByName(credit)
    top = F.max("value").over(Window.partitionBy(*keys, "series"))
    return series.select(
        *keys, "series", F.col("position").cast("int").alias("position"),
        chart_label(F.col("label"), r).alias("label"), F.col("value").cast("double").alias("value"),
        (F.col("value") / F.when(top == 0, F.lit(1.0)).otherwise(top)).alias("scaled"))


# ---------------------------------------------------------------- report record

def distribution_maps(airlines: DataFrame, routes: DataFrame, routes_top: DataFrame,
                      missing_sample: DataFrame, keys: Sequence[str], r: Rules = Rules()) -> DataFrame:
    """Per key: the nested collections of the report record (sorted, so the
    JSON is stable).

    A record lists a key's ``r.listed_items`` most-flown airlines and routes,
    so it doesn't grow with the history; :func:`distribution_chunks` has all."""
    def most_flown(rows: DataFrame, name: str, count: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(count), name)
        return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= r.listed_items)

    air = most_flown(airlines, "airline", "flights").groupBy(*keys).agg(F.map_from_entries(F.sort_array(F.collect_list(
        F.struct("airline", F.struct("flights", "share_pct"))))).alias("airline_distribution"))
    rdist = most_flown(routes, "route", "count").groupBy(*keys).agg(F.map_from_entries(F.sort_array(F.collect_list(
        F.struct("route", F.struct("count", "share_pct"))))).alias("route_distribution"))
    top = routes_top.groupBy(*keys).agg(F.transform(F.sort_array(F.collect_list(
        F.struct("rank", "route", "count", "share_pct"))),
        lambda x: F.struct(x["route"].alias("route"), x["count"].alias("count"),
                           x["share_pct"].alias("share_pct"))).alias("top_routes"))
    pnrs = missing_sample.groupBy(*keys).agg(F.transform(F.sort_array(F.collect_list(
        F.struct("rank", "pnr"))), lambda x: x["pnr"]).alias("missing_pnrs"))
    return (air.join(rdist, list(keys), "full").join(top, list(keys), "full")
            .join(pnrs, list(keys), "full"))


def distribution_chunks(airlines: DataFrame, routes: DataFrame, keys: Sequence[str] = ("traveler_id",),
                        r: Rules = Rules()) -> DataFrame:
    """Every airline and route of each key, as numbered chunks: ``K, section, chunk, chunks, items``.

    An item goes to a chunk by its name, about half of ``r.listed_items`` to
    each, so no row grows with a key's history and no task holds all of it.
    """
    def items(rows: DataFrame, section: str, name: str, count: str) -> DataFrame:
        return rows.select(*keys, F.lit(section).alias("section"), F.col(name).alias("name"),
                           F.col(count).alias("trips"), "share_pct")

    both = items(airlines, "airline", "airline", "flights").unionByName(items(routes, "route", "route", "count"))
    sizes = both.groupBy(*keys, "section").agg(F.ceil(2 * F.count("*") / r.listed_items).cast("int").alias("chunks"))
    dealt = spread_join(both, sizes, [*keys, "section"], "inner", by=["name"]).withColumn(
        "chunk", (F.pmod(F.xxhash64("name"), F.col("chunks")) + 1).cast("int"))
    return dealt.groupBy(*keys, "section", "chunk", "chunks").agg(
        F.sort_array(F.collect_list(F.struct("name", "trips", "share_pct"))).alias("items"))


def generated_stamp(generated_at: Column | None) -> Column:
    """The time of the report as ISO text, now unless given."""
    return generated_at if generated_at is not None else F.date_format(
        F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def report_record(generated_at: Column | None = None, r: Rules = Rules()) -> Column:
    """The nested report record of a summary row."""
    empty_map = F.create_map().cast("map<string,struct<count:bigint,share_pct:double>>")
    meta = F.struct(
        generated_stamp(generated_at).alias("generated_at"), F.col("source_file").alias("source_file"),
        F.col("total_flights").alias("total_flights_analyzed"),
        F.col("date_range").alias("date_range"), F.lit(r.report_version).alias("report_version"))
    airline = F.struct(
        "total_flights",
        F.coalesce("airline_distribution", F.create_map().cast(
            "map<string,struct<flights:bigint,share_pct:double>>")).alias("airline_distribution"),
        "top_airline", "top_airline_share_pct", "is_fragmented", "unique_airlines")
    booking = F.struct(
        "total_bookings", "avg_booking_gap_days", "median_booking_gap_days", "min_booking_gap_days",
        "max_booking_gap_days", "last_minute_count", "early_booking_count", "last_minute_pct",
        "early_booking_pct",
        F.coalesce(F.map_from_entries(F.transform(
            "gap_distribution", lambda b: F.struct(b["bucket"], F.struct(b["count"], b["pct"])))),
            F.create_map().cast("map<string,struct<count:bigint,pct:double>>")).alias("gap_distribution"))
    route = F.struct(
        "total_routes_flown", "unique_routes", "most_frequent_route", "most_frequent_route_count",
        "repeated_route_pct",
        F.coalesce("top_routes", F.array().cast(
            "array<struct<route:string,count:bigint,share_pct:double>>")).alias("top_routes"),
        F.coalesce("route_distribution", empty_map).alias("route_distribution"))
    loyalty = F.struct(
        "loyalty_data_available", F.col("total_flights").alias("total_flights"), "credited_flights",
        "missing_credits", "missing_credit_pct", "miles_already_earned", "estimated_miles_lost",
        "estimated_inr_value",
        F.when(F.col("mode") == "pnr", F.coalesce("missing_pnrs", F.array().cast("array<string>")))
        .alias("missing_pnrs"),
        F.when(~F.col("loyalty_data_available"), F.col("note")).alias("note"))
    insights = F.transform("insights", lambda i: F.struct(
        i["observation"].alias("observation"), i["implication"].alias("implication"),
        i["recommendation"].alias("recommendation"), i["impact"].alias("impact")))
    numbered = F.transform(insights, lambda i, idx: F.struct(
        i["observation"], i["implication"], i["recommendation"], i["impact"],
        (idx + 1).cast("int").alias("id")))
    record = F.struct(meta.alias("meta"), airline.alias("airline_analysis"),
                      booking.alias("booking_behavior"), route.alias("route_analysis"),
                      loyalty.alias("loyalty_leakage"), numbered.alias("insights"))
    return record


def report_json(c: Column) -> Column:
    """JSON text of a report record, null fields kept."""
    return F.to_json(c, {"ignoreNullFields": "false"})


def json_report(summary: DataFrame, keys: Sequence[str] = ("traveler_id",),
                generated_at: Column | None = None, r: Rules = Rules()) -> DataFrame:
    """The nested report record per key and its JSON text (nulls kept)."""
    return summary.select(*keys, report_record(generated_at, r).alias("report")).withColumn(
        "report_json", report_json(F.col("report")))


# ---------------------------------------------------------------- markdown

def _table(header: str, rows: Column, line) -> Column:
    body = F.array_join(F.transform(rows, line), "\n")
    return F.when(F.size(rows) > 0, F.concat(F.lit(header), F.lit("\n"), body)).otherwise(F.lit(NO_DATA))


def table_columns() -> list:
    """Airline, route, booking-bucket tables and insight blocks of a summary row."""
    air_rows = F.sort_array(F.transform(F.map_entries(F.coalesce(
        "airline_distribution", F.create_map().cast("map<string,struct<flights:bigint,share_pct:double>>"))),
        lambda e: F.struct((-e["value"]["share_pct"]).alias("s"), e["key"].alias("airline"),
                           e["value"]["flights"].alias("flights"),
                           e["value"]["share_pct"].alias("share_pct"))))
    airline_table = _table(
        "| Airline | Flights | Share |\n|---|---:|---:|", air_rows,
        lambda x: F.format_string("| %s | %s | %s%% |", x["airline"], thousands(x["flights"]),
                                  x["share_pct"].cast("string")))
    routes = F.coalesce("top_routes", F.array().cast(
        "array<struct<route:string,count:bigint,share_pct:double>>"))
    route_table = _table(
        "| # | Route | Flights | Share |\n|---:|---|---:|---:|", routes,
        lambda x, i: F.format_string("| %d | %s | %s | %s%% |", i + 1, x["route"], thousands(x["count"]),
                                     x["share_pct"].cast("string")))
    gaps = F.coalesce("gap_distribution", F.array().cast(
        "array<struct<bucket_order:int,bucket:string,count:bigint,pct:double>>"))
    gap_table = _table(
        "| Booking window | Bookings | Share |\n|---|---:|---:|", gaps,
        lambda x: F.format_string("| %s | %s | %s%% |", x["bucket"], thousands(x["count"]),
                                  x["pct"].cast("string")))
    blocks = F.array_join(F.transform("insights", lambda x, i: F.format_string(
        "### %d. %s\n\n- **Observation:** %s\n- **Implication:** %s\n- **Recommendation:** %s\n"
        "- **Impact:** %s", i + 1, x["rule"], x["observation"], x["implication"], x["recommendation"],
        x["impact"])), "\n\n")
    return [airline_table.alias("airline_table"), route_table.alias("route_table"),
            gap_table.alias("booking_table"), blocks.alias("insight_blocks")]


def markdown_tables(summary: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """Airline, route, booking-bucket tables and insight blocks per key."""
    return summary.select(*keys, *table_columns())


def with_tables(summary: DataFrame) -> DataFrame:
    return summary.select("*", *table_columns())


def markdown_report(summary: DataFrame, keys: Sequence[str] = ("traveler_id",),
                    generated_at: Column | None = None, r: Rules = Rules()) -> DataFrame:
    """The full Markdown document per key."""
    return with_tables(summary).select(*keys, markdown_column(generated_at, r).alias("markdown"))


def _written(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("n/a"))


def _warnings(r: Rules) -> Column:
    """What the summary should warn of, as a list."""
    def line(condition: Column, pattern: str, name: str) -> Column:
        return F.when(condition, F.format_string(pattern, F.col(name).cast("string")))

    found = F.array_compact(F.array(
        line(F.col("is_fragmented"), "- Trips are spread over many airlines; the largest has %s%%.", "top_airline_share_pct"),
        line(F.col("last_minute_pct") > r.last_minute_flag_pct, "- %s%% of bookings are last-minute.", "last_minute_pct"),
        line(F.col("missing_credit_pct") > r.major_leakage_pct, "- %s%% of flights lack loyalty credit.", "missing_credit_pct")))
    return F.when(F.size(found) > 0, F.array_join(found, "\n")).otherwise(F.lit("- No major issues found."))


def _next_steps() -> Column:
    """The advice of the traveler's own insights, the ones with a rule behind them, each with what it is worth."""
    own = F.filter("insights", lambda i: i["rule"] != "filler")
    steps = F.transform(own, lambda i, at: F.format_string("%d. %s %s", at + 1, i["recommendation"], i["impact"]))
    return F.when(F.size(own) > 0, F.array_join(steps, "\n")).otherwise(F.lit("Nothing to change for now."))


def _claims() -> Column:
    """Booking references whose credit is missing, as far as the ledger tells."""
    listed = F.coalesce("missing_pnrs", F.array().cast("array<string>"))
    more = F.col("missing_credits") - F.size(listed)
    rest = F.when(more > 0, F.format_string("\n- and %s more", thousands(more))).otherwise(F.lit(""))
    return (F.when(~F.col("loyalty_data_available"), F.lit("Upload a loyalty ledger to see which bookings lack credit."))
            .when(F.size(listed) > 0, F.concat(F.lit("- "), F.array_join(listed, "\n- "), rest))
            .when(F.col("missing_credits") > 0, F.format_string(
                "%s flights lack credit; without booking references in both files they can't be named.",
                thousands(F.col("missing_credits"))))
            .otherwise(F.lit("No credit is missing.")))


def markdown_column(generated_at: Column | None = None, r: Rules = Rules()) -> Column:
    """The Markdown document of a summary row that carries its tables."""
    v = _written
    fragmented = F.when(F.col("is_fragmented"), F.lit("Fragmented")).otherwise(F.lit("Consolidated"))
    missing = F.col("missing_credit_pct")
    crediting = (F.when(~F.col("loyalty_data_available"), F.lit("Not available"))
                 .when(missing > r.major_leakage_pct, F.lit("Significant"))
                 .when(missing > 0, F.lit("Minor")).otherwise(F.lit("Fully credited")))
    more_files = F.when(F.col("source_files") > 1, F.format_string(" and %s more", thousands(F.col("source_files") - 1)))
    overview = {"Flights": thousands(F.col("total_flights")), "Airlines": thousands(F.col("unique_airlines")),
                "Routes": thousands(F.col("unique_routes")), "Period": v("date_range"),
                "Average booking gap (days)": v("avg_booking_gap_days"), "Top airline": v("top_airline"),
                "Top route": v("most_frequent_route")}
    return F.concat_ws(
        "\n\n",
        F.lit("# Travel Diagnostics Report"),
        F.format_string("_Made on %s from %s · Period: %s · Flights analysed: %s · Version %s_",
                        F.substring(generated_stamp(generated_at), 1, 10),
                        F.concat(v("source_file"), F.coalesce(more_files, F.lit(""))), v("date_range"),
                        thousands(F.col("total_flights")), F.lit(r.report_version)),
        F.lit("## Executive Summary"),
        _warnings(r),
        F.format_string("Estimated recoverable value: ₹%s", thousands(recoverable_value_column(r))),
        F.lit("## Overview"),
        F.concat(F.lit("| Metric | Value |\n|---|---|"),
                 *[F.format_string(f"\n| {name} | %s |", value) for name, value in overview.items()]),
        F.format_string("## Airline Concentration — %s", fragmented),
        F.col("airline_table"),
        F.lit("## Booking Behaviour"),
        F.format_string("Average gap %s days, median %s days. Last-minute bookings: %s (%s%%). Early bookings: %s (%s%%).",
                        v("avg_booking_gap_days"), v("median_booking_gap_days"), thousands(F.col("last_minute_count")),
                        v("last_minute_pct"), thousands(F.col("early_booking_count")), v("early_booking_pct")),
        F.col("booking_table"),
        F.lit("## Routes"),
        F.col("route_table"),
        F.format_string("## Loyalty Crediting — %s", crediting),
        F.format_string("Credited flights: %s · Missing credits: %s (%s%%) · Miles lost: %s (₹%s)",
                        thousands(F.col("credited_flights")), thousands(F.col("missing_credits")),
                        v("missing_credit_pct"), thousands(F.col("estimated_miles_lost")),
                        thousands(F.col("estimated_inr_value"))),
        F.when(~F.col("loyalty_data_available"), F.format_string("_%s_", "note")),
        F.lit("## Next Steps"),
        _next_steps(),
        F.lit("## Credits to Claim"),
        _claims(),
        F.lit("## Insights"),
        F.col("insight_blocks"),
    )


# ---------------------------------------------------------------- portfolio views

SEGMENTS = (
    ("airline", "fragmented"), ("airline", "consolidated"),
    ("lead_time", "under_7"), ("lead_time", "7_to_10"), ("lead_time", "10_plus"), ("lead_time", "none"),
    ("loyalty", "no_ledger"), ("loyalty", "major"), ("loyalty", "minor"), ("loyalty", "fully_credited"),
    ("routes", "wide"), ("routes", "narrow"),
)


def traveler_segment_counts(summary: DataFrame, r: Rules = Rules()) -> DataFrame:
    """Keys per (dimension, segment), zero counts included; one global aggregate."""
    avg = F.col("avg_booking_gap_days")
    miss = F.col("missing_credit_pct")
    avail = F.col("loyalty_data_available")
    conds = {
        ("airline", "fragmented"): F.col("is_fragmented"),
        ("airline", "consolidated"): ~F.col("is_fragmented"),
        ("lead_time", "under_7"): avg < r.short_lead_avg,
        ("lead_time", "7_to_10"): (avg >= r.short_lead_avg) & (avg < r.good_lead_avg),
        ("lead_time", "10_plus"): avg >= r.good_lead_avg,
        ("lead_time", "none"): avg.isNull(),
        ("loyalty", "no_ledger"): ~avail,
        ("loyalty", "major"): avail & (miss > r.major_leakage_pct),
        ("loyalty", "minor"): avail & (miss > 0) & ~(miss > r.major_leakage_pct),
        ("loyalty", "fully_credited"): avail & ~(miss > 0),
        ("routes", "wide"): F.col("unique_routes") > r.wide_network_routes,
        ("routes", "narrow"): ~(F.col("unique_routes") > r.wide_network_routes),
    }
    counts = summary.agg(*[F.count_if(F.coalesce(conds[s], F.lit(False))).alias(f"{s[0]}__{s[1]}")
                           for s in SEGMENTS])
    rows = F.array(*[F.struct(F.lit(d).alias("dimension"), F.lit(g).alias("segment"),
                              F.col(f"{d}__{g}").cast("long").alias("travelers")) for d, g in SEGMENTS])
    return counts.select(F.inline(rows))
