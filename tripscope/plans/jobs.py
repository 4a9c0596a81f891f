"""Runnable jobs: each takes ``(spark, root)``, reads the service tables under
``root`` and returns the result DataFrame (per traveler unless stated)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions import latin1_text as printable
from tripscope.functions import normalize_code, parse_date_text, standardize_airline
from tripscope.operators import (
    actions,
    airline,
    booking,
    cleaning,
    fares,
    headers,
    ingest,
    insights,
    ledgers,
    loyalty,
    questions,
    report,
    routes,
    sheets,
)
from tripscope.plans.diagnostics import UPLOAD, TravelDiagnostics
from tripscope.session import keep_methods_small, stage
from tripscope.sources import sinks, workbooks
from tripscope.sources.tables import TravelTables
from tripscope.sources.uploaded_files import UploadedFiles


def diagnostics(spark: SparkSession, root: str, keys=("traveler_id",), staged: bool = True
                ) -> TravelDiagnostics:
    """The diagnostics graph over the tables under ``root``.

    ``staged`` materialises the shared intermediates (load status, cleaned
    trips, ledger) once; jobs whose plan reads each of them only once or twice
    skip that and run as a single plan."""
    keep_methods_small(spark)
    return TravelDiagnostics(TravelTables(spark, root), keys, staged=staged)


def single(spark: SparkSession, root: str) -> TravelDiagnostics:
    return diagnostics(spark, root, staged=False)


# ---------------------------------------------------------------- loading and conformance

def load_travel_files(spark: SparkSession, root: str) -> DataFrame:
    """Per-upload format, load status and ledger flag; uploads that can't be loaded are also
    written to the error table."""
    status = single(spark, root).status.select("upload_id", "traveler_id", "file_format", "status", "has_loyalty")
    sinks.replace_table(status.where("status <> 'ok'"), "load_travel_files", "errors")
    return status


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sheet of every workbook in ``folder``; those that can't be decoded go to an error table."""
    rows = stage(workbooks.scan_workbooks(spark, folder))
    sinks.replace_table(rows.where("error is not null").select("source_file", "error"), "scan_workbooks", "errors")
    return rows.where("error is null").drop("error")


def resolve_sheets(spark: SparkSession, root: str) -> DataFrame:
    t = TravelTables(spark, root)
    return sheets.resolve_sheets(t.uploads, t.upload_sheets, t.credits)


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    return headers.normalize_headers(TravelTables(spark, root).upload_sheets)


def map_headers(spark: SparkSession, root: str) -> DataFrame:
    return headers.map_headers(TravelTables(spark, root).upload_sheets)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    return headers.conform_schema(single(spark, root).loaded_sheets)


def validate_required(spark: SparkSession, root: str) -> DataFrame:
    return headers.validate_required(single(spark, root).travel_sheets)


def coerce_values(spark: SparkSession, root: str) -> DataFrame:
    return single(spark, root).coerced.select(
        "upload_id", "row_idx", "airline", "booking_date", "travel_date", "amount")


def infer_date_order(spark: SparkSession, root: str) -> DataFrame:
    """Both dates of every loaded row, in the day or month order that its file shows."""
    d = single(spark, root)
    return ingest.infer_date_order(d.t.flights, d.status)


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return ingest.drop_incomplete(single(spark, root).coerced)


def ingest_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Writes the status, ledger and travel tables, each replacing the last run's; returns the travel table."""
    d = single(spark, root)
    sinks.replace_table(d.status, "ingest_uploads", "status")
    sinks.replace_table(d.ledger, "ingest_uploads", "ledger")
    return sinks.replace_table(d.ingested, "ingest_uploads", "travel")


def ingest_manifest(spark: SparkSession, root: str) -> DataFrame:
    d = single(spark, root)
    return ingest.ingest_manifest(d.status, d.ingested)


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw date text with its parsed timestamp."""
    t = TravelTables(spark, root)
    raw = (t.flights.select(F.col("booking_date").alias("raw"))
           .unionByName(t.flights.select(F.col("travel_date").alias("raw")))
           .unionByName(t.credits.select(F.col("flight_date").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.withColumn("parsed", parse_date_text(F.col("raw")))


def normalize_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw airport code or booking reference with its normal form."""
    t = TravelTables(spark, root)
    raw = (t.flights.select(F.col("origin").alias("raw"))
           .unionByName(t.flights.select(F.col("destination").alias("raw")))
           .unionByName(t.flights.select(F.col("pnr").alias("raw")))
           .unionByName(t.credits.select(F.col("pnr").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.withColumn("code", normalize_code(F.col("raw")))


def standardize_airline_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw airline spelling (null included) with its carrier."""
    t = TravelTables(spark, root)
    raw = (t.flights.select(F.col("airline").alias("raw"))
           .unionByName(t.credits.select(F.col("airline").alias("raw"))).distinct())
    return standardize_airline(raw, "raw", t.carrier_aliases, out="airline").select("raw", "airline")


# ---------------------------------------------------------------- cleaning

def dedup_trips(spark: SparkSession, root: str) -> DataFrame:
    return single(spark, root).groups


def normalize_trips(spark: SparkSession, root: str) -> DataFrame:
    return single(spark, root).trips


def normalize_loyalty(spark: SparkSession, root: str) -> DataFrame:
    return single(spark, root).ledger


def route_key(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.route_key(single(spark, root).trips)


def order_trips(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.order_trips(single(spark, root).trips)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return single(spark, root).audit


# ---------------------------------------------------------------- airline

def airline_distribution(spark: SparkSession, root: str) -> DataFrame:
    return single(spark, root).airlines


def top_airline(spark: SparkSession, root: str) -> DataFrame:
    return airline.top_airline(single(spark, root).airlines)


def airline_fragmentation(spark: SparkSession, root: str) -> DataFrame:
    return airline.airline_fragmentation(single(spark, root).airlines)


def unique_airlines(spark: SparkSession, root: str) -> DataFrame:
    return airline.unique_airlines(single(spark, root).airlines)


def airline_summary(spark: SparkSession, root: str) -> DataFrame:
    return single(spark, root).airline_summary


def fleet_airline_distribution(spark: SparkSession, root: str) -> DataFrame:
    return airline.fleet_airline_distribution(single(spark, root).trips)


# ---------------------------------------------------------------- booking

def booking_gap(spark: SparkSession, root: str) -> DataFrame:
    return booking.booking_gap(single(spark, root).ingested)


def booking_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    return booking.booking_gap_stats(single(spark, root).gap_metrics)


def booking_timing_rates(spark: SparkSession, root: str) -> DataFrame:
    return booking.booking_timing_rates(single(spark, root).gap_metrics)


def booking_gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    return booking.booking_gap_histogram(single(spark, root).gap_metrics)


def booking_summary(spark: SparkSession, root: str) -> DataFrame:
    return single(spark, root).booking_summary.drop("gap_distribution")


def approx_booking_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return booking.approx_booking_gap_quantiles(single(spark, root).trips)


# ---------------------------------------------------------------- routes

def route_distribution(spark: SparkSession, root: str) -> DataFrame:
    return single(spark, root).routes


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    return single(spark, root).top_routes


def most_frequent_route(spark: SparkSession, root: str) -> DataFrame:
    return routes.most_frequent_route(single(spark, root).routes)


def route_repetition(spark: SparkSession, root: str) -> DataFrame:
    return routes.route_repetition(single(spark, root).routes)


def route_summary(spark: SparkSession, root: str) -> DataFrame:
    return single(spark, root).route_summary


def travel_date_range(spark: SparkSession, root: str) -> DataFrame:
    return single(spark, root).date_range


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    return routes.approx_distinct_routes(single(spark, root).trips)


# ---------------------------------------------------------------- loyalty

def credited_pnrs(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.credited_pnrs(diagnostics(spark, root).matched)


def missing_pnrs(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).missing


def missing_pnr_sample(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).missing_sample


def loyalty_count_fallback(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.loyalty_count_fallback(diagnostics(spark, root).leakage)


def loyalty_no_ledger_estimate(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.loyalty_no_ledger_estimate(diagnostics(spark, root).leakage)


def miles_earned(spark: SparkSession, root: str) -> DataFrame:
    return loyalty.miles_earned(single(spark, root).ledger)


def loyalty_leakage(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).leakage


# ---------------------------------------------------------------- what to do next

def retro_claims(spark: SparkSession, root: str) -> DataFrame:
    """Missing credits that can still be claimed on the day of the latest upload."""
    d = diagnostics(spark, root)
    today = d.t.uploads.agg(F.to_date(F.max("uploaded_at"))).scalar()
    return actions.retro_claims(d.trips, d.missing, today)


def quarterly_review(spark: SparkSession, root: str) -> DataFrame:
    d = diagnostics(spark, root)
    return actions.quarterly_review(d.trips, d.matched, d.pnr_keys)


def primary_airline_target(spark: SparkSession, root: str) -> DataFrame:
    return actions.primary_airline_target(diagnostics(spark, root).trips)


def trace_credits(spark: SparkSession, root: str) -> DataFrame:
    d = diagnostics(spark, root)
    return ledgers.trace_credits(d.ledger, d.trips)


def program_progress(spark: SparkSession, root: str) -> DataFrame:
    d = diagnostics(spark, root)
    return ledgers.program_progress(d.ledger, d.trips)


def last_minute_premium(spark: SparkSession, root: str) -> DataFrame:
    return fares.last_minute_premium(diagnostics(spark, root).trips)


def hub_routing(spark: SparkSession, root: str) -> DataFrame:
    return fares.hub_routing(diagnostics(spark, root).trips)


def booking_reminders(spark: SparkSession, root: str) -> DataFrame:
    return fares.booking_reminders(diagnostics(spark, root).trips)


# ---------------------------------------------------------------- insights

def airline_insights(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).family("airline")


def booking_insights(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).family("booking")


def route_insights(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).family("route")


def loyalty_insights(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).family("loyalty")


def all_insights(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).insight_rows


def insight_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return insights.insight_rule_counts(diagnostics(spark, root).insight_rows)


# ---------------------------------------------------------------- report figures

def executive_flags(spark: SparkSession, root: str) -> DataFrame:
    return report.executive_flags(diagnostics(spark, root).metrics)


def recoverable_value(spark: SparkSession, root: str) -> DataFrame:
    return report.recoverable_value(diagnostics(spark, root).metrics)


def status_labels(spark: SparkSession, root: str) -> DataFrame:
    return report.status_labels(diagnostics(spark, root).metrics)


def kpi_overview(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).kpis


def credit_coverage(spark: SparkSession, root: str) -> DataFrame:
    return report.credit_coverage(diagnostics(spark, root).leakage)


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).chart_series


def chart_series_by_upload(spark: SparkSession, root: str) -> DataFrame:
    """The bar charts of each uploaded file, analysed on its own."""
    return diagnostics(spark, root, keys=UPLOAD).chart_series.drop("traveler_id")


def latin1_text(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct free text that reports may print, as Latin-1 fonts can show it."""
    t = TravelTables(spark, root)
    texts = (t.uploads.select(F.col("source_file").alias("text"))
             .unionByName(t.questions.select(F.col("question").alias("text")))
             .unionByName(t.flights.select(F.explode(F.array("airline", "passenger_name")).alias("text"))))
    return texts.where("text is not null").distinct().withColumn("printable", printable(F.col("text")))


def traveler_segment_counts(spark: SparkSession, root: str) -> DataFrame:
    return report.traveler_segment_counts(diagnostics(spark, root).metrics)


def json_report(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).json_reports


def report_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Every airline and route of each traveler, in numbered chunks beside the reports."""
    return diagnostics(spark, root).distributions


def markdown_tables(spark: SparkSession, root: str) -> DataFrame:
    return report.markdown_tables(diagnostics(spark, root).summary)


def markdown_report(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).markdown_reports


def travel_diagnostics_by_traveler(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics(spark, root).reports


def travel_diagnostics_by_upload(spark: SparkSession, root: str) -> DataFrame:
    """One report per uploaded file, each file analysed on its own."""
    return diagnostics(spark, root, keys=UPLOAD).file_reports


def travel_diagnostics_from_files(files: UploadedFiles) -> DataFrame:
    """One report per readable file of a folder of uploads.

    Writes the reports as a table, as JSON and as Markdown, and a table of the
    rejected files with the reason, each in place of the last run's."""
    keep_methods_small(files.spark)
    d, job = TravelDiagnostics(files, UPLOAD), "reports_from_files"
    rejected = d.status.where("status <> 'ok'").select("upload_id", "traveler_id", "source_file", "status")
    sinks.replace_table(rejected.join(files.errors, "upload_id", "left"), job, "errors")
    reports = sinks.replace_table(d.file_reports, job, "reports")
    spark = reports.sparkSession
    documents = reports.withColumnRenamed("report_markdown", "markdown")
    for kind, write in (("json", sinks.write_json_reports), ("markdown", sinks.write_markdown_reports)):
        sinks.replace(spark, sinks.output_dir(spark, f"{job}/{kind}"), lambda path, write=write: write(documents, path, ["upload_id"]))
    return reports


# ---------------------------------------------------------------- questions

def classify_questions(spark: SparkSession, root: str) -> DataFrame:
    return questions.classify_questions(TravelTables(spark, root).questions)


def relevant_sections(spark: SparkSession, root: str) -> DataFrame:
    return questions.relevant_sections(TravelTables(spark, root).questions)


def answer_questions(spark: SparkSession, root: str) -> DataFrame:
    """Answers every question and writes the answers table, replacing the last run's."""
    return sinks.replace_table(diagnostics(spark, root).answers, "answer_questions", "answers")



# ---------------------------------------------------------------- sinks

def write_json_reports(spark: SparkSession, root: str) -> DataFrame:
    """Writes every traveler's JSON report, and the whole distributions beside them; reads the documents back."""
    d = diagnostics(spark, root)
    path = sinks.replace(spark, sinks.output_dir(spark, "json_reports/documents"),
                         lambda folder: sinks.write_json_reports(d.json_reports, folder))
    sinks.replace_table(d.distributions, "json_reports", "distributions")
    return spark.read.json(path).select("traveler_id", "meta.*", "airline_analysis.top_airline",
                                        "loyalty_leakage.missing_credit_pct")


def write_markdown_reports(spark: SparkSession, root: str) -> DataFrame:
    """Writes every traveler's Markdown report and reads the documents back."""
    reports = diagnostics(spark, root).markdown_reports
    path = sinks.replace(spark, sinks.output_dir(spark, "markdown_reports"),
                         lambda folder: sinks.write_markdown_reports(reports, folder))
    return sinks.read_markdown_reports(spark, path).select(
        "traveler_id", F.length("markdown").alias("chars"), "markdown")
