"""The end-to-end travel diagnostics plan, built lazily for one report grain.

``TravelDiagnostics`` wires the operators together once: every intermediate
is a cached property holding a lazy DataFrame, so a query that needs only
the airline summary plans only the scans and aggregates behind it, and a
whole-report query shares one cleaned-trips subplan between its four
analyses (Spark reuses the identical exchanges).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.operators import (
    airline,
    booking,
    cleaning,
    ingest,
    insights,
    loyalty,
    questions,
    report,
    routes,
    sheets,
)
from tripscope.rules import Rules
from tripscope.session import stage
from tripscope.sources.tables import TravelTables

TRAVELER = ("traveler_id",)
UPLOAD = ("upload_id", "traveler_id")


class TravelDiagnostics:
    """All diagnostics of ``tables`` at the grain ``keys``."""

    def __init__(self, tables: TravelTables, keys: Sequence[str] = TRAVELER, rules: Rules = Rules(),
                 generated_at: Column | None = None, staged: bool = True):
        self.t = tables
        self.keys = list(keys)
        self.rules = rules
        self.generated_at = generated_at
        self.staged = staged

    def _stage(self, df: DataFrame) -> DataFrame:
        return stage(df) if self.staged else df

    # ------------------------------------------------------------ loading
    @cached_property
    def status(self) -> DataFrame:
        return self._stage(sheets.load_travel_files(self.t.uploads, self.t.upload_sheets, self.t.credits))

    @cached_property
    def coerced(self) -> DataFrame:
        return ingest.coerce_values(self.t.flights, self.status)

    @cached_property
    def kept(self) -> DataFrame:
        return ingest.incomplete_reason(self.coerced)

    @cached_property
    def ingested(self) -> DataFrame:
        return ingest.ingest_uploads(self.coerced)

    @cached_property
    def population(self) -> DataFrame:
        """Keys with at least one loaded travel row."""
        return ingest.arrived_rows(self.t.flights, self.status).select(*self.keys).distinct()

    @cached_property
    def travel_sheets(self) -> DataFrame:
        ok = self.status.where(F.col("status") == "ok").select(
            "upload_id", F.col("travel_sheet_idx").alias("sheet_idx"))
        return self.t.upload_sheets.join(ok, ["upload_id", "sheet_idx"], "left_semi")

    @cached_property
    def loaded_sheets(self) -> DataFrame:
        """Travel and loyalty sheets the loader reads."""
        ok = self.status.where(F.col("status") == "ok")
        picked = (ok.select("upload_id", F.col("travel_sheet_idx").alias("sheet_idx"))
                  .unionByName(ok.where(F.col("loyalty_sheet_idx").isNotNull())
                               .select("upload_id", F.col("loyalty_sheet_idx").alias("sheet_idx"))))
        return self.t.upload_sheets.join(picked, ["upload_id", "sheet_idx"], "left_semi")

    # ------------------------------------------------------------ cleaning
    @cached_property
    def groups(self) -> DataFrame:
        return cleaning.dedup_trips(self.ingested, self.keys)

    @cached_property
    def trips(self) -> DataFrame:
        """Clean trips. Redelivered rows are equal in every cell, so removing
        repeats removes them too, in the same shuffle."""
        arrived = ingest.coerce_cells(ingest.arrived_rows(self.t.flights, self.status))
        groups = cleaning.dedup_trips(ingest.ingest_uploads(arrived), self.keys)
        return self._stage(cleaning.normalize_trips(groups, self.t.carrier_aliases, self.keys))

    @cached_property
    def ledger(self) -> DataFrame:
        return self._stage(cleaning.normalize_loyalty(self.t.credits, self.status, self.t.carrier_aliases))

    @cached_property
    def audit(self) -> DataFrame:
        return cleaning.cleaning_audit(self.coerced, self.kept, self.groups, self.keys)

    # ------------------------------------------------------------ analyses
    @cached_property
    def airlines(self) -> DataFrame:
        return airline.airline_distribution(self.trips, self.keys)

    @cached_property
    def airline_summary(self) -> DataFrame:
        return airline.airline_summary(self.population, self.airlines, self.keys, self.rules)

    @cached_property
    def gap_metrics(self) -> DataFrame:
        return booking.gap_metrics(self.trips, self.keys, self.rules)

    @cached_property
    def booking_summary(self) -> DataFrame:
        return booking.booking_summary(self.population, self.gap_metrics, self.keys)

    @cached_property
    def routes(self) -> DataFrame:
        return routes.route_distribution(self.trips, self.keys)

    @cached_property
    def top_routes(self) -> DataFrame:
        return routes.top_routes(self.routes, self.keys, self.rules)

    @cached_property
    def route_summary(self) -> DataFrame:
        return routes.route_summary(self.population, self.routes, self.keys)

    @cached_property
    def date_range(self) -> DataFrame:
        return routes.travel_date_range(self.population, self.trips, self.keys)

    @cached_property
    def pnr_flags(self) -> DataFrame:
        return loyalty.pnr_columns(self.status, self.t.upload_sheets, self.keys)

    @cached_property
    def pnr_keys(self) -> DataFrame:
        return loyalty.pnr_mode_keys(self.ledger, self.pnr_flags, self.keys)

    @cached_property
    def matched(self) -> DataFrame:
        return loyalty.matched_pnrs(self.trips, self.ledger, self.pnr_keys, self.keys)

    @cached_property
    def missing(self) -> DataFrame:
        return loyalty.missing_pnrs(self.matched, self.keys)

    @cached_property
    def missing_sample(self) -> DataFrame:
        return loyalty.missing_pnr_sample(self.missing, self.keys, self.rules)

    @cached_property
    def leakage(self) -> DataFrame:
        totals = loyalty.trip_counts(self.population, self.trips, self.keys)
        return loyalty.loyalty_leakage(totals, self.ledger, self.pnr_flags, self.matched, self.keys,
                                       self.rules)

    @cached_property
    def chart_series(self) -> DataFrame:
        k = self.keys
        return report.chart_series(self.airlines, booking.booking_gap_histogram(self.gap_metrics, k), self.top_routes,
                                   report.credit_coverage(self.leakage, k), k, self.rules)

    # ------------------------------------------------------------ report
    @cached_property
    def sources(self) -> DataFrame:
        """Per key: the most recent source file and the number of files."""
        ok = self.status.where(F.col("status") == "ok").join(
            self.t.uploads.select("upload_id", "uploaded_at"), "upload_id")
        return ok.groupBy(*self.keys).agg(
            F.max_by("source_file", F.struct("uploaded_at", "upload_id")).alias("source_file"),
            F.count("*").alias("source_files"))

    @cached_property
    def parts(self) -> DataFrame:
        """The population left-joined once to every per-key aggregate.

        Each aggregate reads the cleaned trips (or the ledger) and is small
        (one row per key); joining them in one chain keeps the plan a tree
        of shared subplans instead of re-deriving summaries per output."""
        k = self.keys
        maps = report.distribution_maps(self.airlines, self.routes, self.top_routes,
                                        self.missing_sample, k, self.rules)
        pieces = [
            airline.per_key(self.airlines, k),
            self.gap_metrics,
            routes.per_key(self.routes, k),
            routes.date_span(self.trips, k),
            loyalty.ledger_totals(self.ledger, k),
            self.pnr_flags,
            loyalty.pnr_counts(self.matched, k),
            maps,
            self.sources,
        ]
        out = self.population
        for piece in pieces:
            out = out.join(piece, k, "left")
        return out

    @cached_property
    def metrics(self) -> DataFrame:
        """One row per key with every scalar metric of the four sections."""
        k = self.keys
        staged = self.parts.withColumn("total_flights",
                                       F.coalesce("total_flights", F.lit(0)).cast("long"))
        leak = loyalty.leakage_columns(self.rules)
        return staged.select(
            *k, *airline.summary_columns(self.rules),
            *booking.summary_columns(), *routes.summary_columns(), routes.date_range_column(),
            *leak[:2], *leak[3:],
            "airline_distribution", "route_distribution", "top_routes", "missing_pnrs",
            "source_file", F.coalesce("source_files", F.lit(0)).alias("source_files"),
        )

    @cached_property
    def summary(self) -> DataFrame:
        """Metrics plus the numbered insight list, one row per key."""
        return (insights.with_insights(self.metrics, self.rules)
                .withColumn("note", F.lit(loyalty.NO_LEDGER_NOTE)))

    @cached_property
    def insight_lists(self) -> DataFrame:
        """The insight arrays, staged: filters on the exploded rows then stay
        cheap to plan (constraint inference never walks the rule expressions)."""
        return self._stage(self.summary.select(*self.keys, "insights"))

    @cached_property
    def insight_rows(self) -> DataFrame:
        return insights.all_insights(self.insight_lists, self.keys)

    def family(self, name: str) -> DataFrame:
        fam = {"airline": (insights.airline_family, self.airline_summary),
               "booking": (insights.booking_family, self.booking_summary),
               "route": (insights.route_family, self.route_summary),
               "loyalty": (insights.loyalty_family, self.leakage)}[name]
        return insights.family_rows(fam[1], fam[0](self.rules), self.keys)

    @cached_property
    def json_reports(self) -> DataFrame:
        return report.json_report(self.summary, self.keys, self.generated_at, self.rules)

    @cached_property
    def markdown_reports(self) -> DataFrame:
        return report.markdown_report(self.summary, self.keys, self.generated_at, self.rules)

    @cached_property
    def distributions(self) -> DataFrame:
        return report.distribution_chunks(self.airlines, self.routes, self.keys, self.rules)

    @cached_property
    def kpis(self) -> DataFrame:
        return report.kpi_overview(self.metrics, self.keys, self.rules)

    @cached_property
    def reports(self) -> DataFrame:
        """The complete per-key output in one projection of the summary:
        headline figures, the report record, its JSON and the Markdown."""
        k = self.keys
        out = report.with_tables(self.summary).select(
            *k, *report.kpi_columns(self.rules),
            report.report_record(self.generated_at, self.rules).alias("report"),
            report.markdown_column(self.generated_at, self.rules).alias("markdown"),
            F.size("insights").alias("insight_count"))
        return out.withColumn("report_json", report.report_json(F.col("report")))

    @cached_property
    def file_reports(self) -> DataFrame:
        """Reports at the grain of uploaded files as flat columns: the file, its
        main figures, the report as JSON and as Markdown."""
        return report.with_tables(self.summary).select(
            *self.keys, "source_file", "total_flights", "unique_airlines", "top_airline", "top_airline_share_pct",
            "is_fragmented", "avg_booking_gap_days", "last_minute_pct", "unique_routes", "most_frequent_route",
            "repeated_route_pct", F.col("date_range").alias("period"), "loyalty_data_available", "credited_flights",
            "missing_credits", "missing_credit_pct", "estimated_inr_value",
            report.recoverable_value_column(self.rules).cast("double").alias("recoverable_value"),
            report.report_json(report.report_record(self.generated_at, self.rules)).alias("report_json"),
            report.markdown_column(self.generated_at, self.rules).alias("report_markdown"))

    # ------------------------------------------------------------ questions
    @cached_property
    def answers(self) -> DataFrame:
        facts = questions.answer_facts(self.summary, self.keys)
        return questions.answer_questions(self.t.questions, facts)
