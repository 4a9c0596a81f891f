"""Rule-based question answering over the reports, as a batch join.

A question is classified by the first of twelve ordered keyword patterns,
then answered from its traveler's report row. Nothing leaves the cluster:
answers are templates filled from report columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions import spread_join, strip_ws, thousands

NOT_AVAILABLE = "This data is not available in the report."

# Intents in priority order with their trigger patterns ('.?' is any one
# character or none).
INTENT_PATTERNS = (
    ("top_airline", ("top airline", "primary airline", "most.?used airline", "which airline")),
    ("fragmentation", ("fragment", "consolidat")),
    ("airline_count", ("how many airlines", "how many carriers")),
    ("lead_time", ("average booking", "avg booking", "lead time", "how far in advance", "booking gap")),
    ("last_minute", ("last.?minute", "within 3 days", "3.?day booking")),
    ("top_route", ("most frequent route", "top route", "busiest route")),
    ("route_count", ("how many routes", "unique routes", "total routes")),
    ("miles_lost", ("miles lost", "miles.?miss", "uncredited miles", "estimated miles")),
    ("missing_credits", ("credited", "missing credit", "loyalty leak", "uncredited flights")),
    ("total_flights", ("total flights", "how many flights", "flights analyzed")),
    ("recommendations", ("recommendation", "suggest", "what should", "how can i", "how do i",
                         "improve", "optim")),
    ("findings", ("insight", "finding", "key point")),
)

# Report sections and the keywords that point to them.
SECTION_PATTERNS = (
    ("airline_analysis", ("airline", "carrier", "fragm", "consolidat", "distribution")),
    ("booking_behavior", ("booking", "lead time", "advance", "last.?minute", "gap", "days before")),
    ("route_analysis", ("route", "flight path", "origin", "destination", "frequent route")),
    ("loyalty_leakage", ("loyalty", "miles", "credit", "uncredited", "points", "leak")),
    ("insights", ("insight", "recommendation", "suggest", "action", "strategy", "optim")),
)
OVERVIEW_WORDS = ("total", "overview", "summary")
SECTION_ORDER = ("meta", "airline_analysis", "booking_behavior", "route_analysis", "loyalty_leakage",
                 "insights")


def _pattern(words: Sequence[str]) -> str:
    # (?s): '.' also matches line breaks; a space matches only U+0020.
    return "(?s)" + "|".join(w.replace(" ", "\\x{20}") for w in words)


def question_text(c: Column) -> Column:
    """Question with outer white space stripped, lower-cased."""
    return F.lower(strip_ws(c))


def intent_of(q: Column) -> Column:
    out = None
    for intent, words in INTENT_PATTERNS:
        cond = q.rlike(_pattern(words))
        out = F.when(cond, F.lit(intent)) if out is None else out.when(cond, F.lit(intent))
    return F.when(q.isNotNull() & (q != ""), out)


def classify_questions(questions: DataFrame) -> DataFrame:
    return questions.select("question_id", "traveler_id",
                            intent_of(question_text(F.col("question"))).alias("intent"))


def relevant_sections(questions: DataFrame) -> DataFrame:
    q = question_text(F.col("question"))
    overview = q.rlike(_pattern(OVERVIEW_WORDS))
    chosen = {name: q.rlike(_pattern(words)) for name, words in SECTION_PATTERNS}
    chosen["meta"] = overview
    chosen["airline_analysis"] = chosen["airline_analysis"] | overview
    picked = F.array_compact(F.array(*[F.when(chosen[s], F.lit(s)) for s in SECTION_ORDER]))
    return questions.select("question_id",
                            F.when(F.size(picked) > 0, picked).alias("sections"))


def _numbered(items: Column, n: int) -> Column:
    first = F.slice(items, 1, n)
    return F.array_join(F.transform(first, lambda x, i: F.format_string("%d. %s", i + 1, x)), " ")


def answer_text(intent: Column) -> Column:
    """Template answer for an intent; null where the metric it needs is null."""
    top = F.col("top_airline")
    share = F.col("top_airline_share_pct").cast("string")
    def figures(pattern: str, *values: Column | str) -> Column:
        return F.format_string(pattern, *[F.col(v) if isinstance(v, str) else v for v in values])

    def number(name: str) -> Column:
        return thousands(F.col(name))

    def decimal(name: str) -> Column:
        return F.col(name).cast("string")

    verdict = F.when(F.col("is_fragmented"), F.lit("Fragmented")).otherwise(F.lit("Not fragmented"))
    answers = {
        "top_airline": F.when(top.isNotNull(), figures("%s, on %s%% of trips.", top, share)),
        "fragmentation": F.when(top.isNotNull(), figures("%s: the largest share is %s%%, held by %s.", verdict, share, top)),
        "airline_count": figures("Airlines in the record: %s.", number("unique_airlines")),
        "lead_time": F.when(F.col("avg_booking_gap_days").isNotNull(),
                            figures("Mean time from booking to departure: %s days.", decimal("avg_booking_gap_days"))),
        "last_minute": figures("Booked at most 3 days before departure: %s trips, or %s%%.",
                               number("last_minute_count"), decimal("last_minute_pct")),
        "top_route": F.when(F.col("most_frequent_route").isNotNull(),
                            figures("%s, with %s trips.", "most_frequent_route", number("most_frequent_route_count"))),
        "route_count": figures("Different routes in the record: %s.", number("unique_routes")),
        "miles_lost": figures("Uncredited so far: about %s miles, valued at ₹%s.",
                              number("estimated_miles_lost"), number("estimated_inr_value")),
        "missing_credits": figures("Trips without credit: %s (%s%%). Trips with credit: %s.", number("missing_credits"),
                                   decimal("missing_credit_pct"), number("credited_flights")),
        "total_flights": figures("Trips in the record: %s.", number("total_flights")),
        "recommendations": F.concat(F.lit("Next steps: "), _numbered(F.col("recommendations"), 3)),
        "findings": F.concat(F.lit("What stands out: "), _numbered(F.col("observations"), 5)),
    }
    out = None
    for name, text in answers.items():
        cond = intent == F.lit(name)
        out = F.when(cond, text) if out is None else out.when(cond, text)
    return out


def answer_facts(summary: DataFrame, keys: Sequence[str] = ("traveler_id",)) -> DataFrame:
    """The report columns answers read, one row per key."""
    return summary.select(
        *keys, F.lit(True).alias("_in_report"), "top_airline", "top_airline_share_pct",
        "is_fragmented", "unique_airlines", "avg_booking_gap_days", "last_minute_pct",
        "last_minute_count", "most_frequent_route", "most_frequent_route_count", "unique_routes",
        "estimated_miles_lost", "estimated_inr_value", "missing_credits", "missing_credit_pct",
        "credited_flights", "total_flights",
        F.transform("insights", lambda x: x["recommendation"]).alias("recommendations"),
        F.transform("insights", lambda x: x["observation"]).alias("observations"))


def answer_questions(questions: DataFrame, facts: DataFrame) -> DataFrame:
    """One answer per question; a traveler without a report, an unknown
    intent or a missing metric gives the fixed not-available answer.

    Each traveler's answer to an intent is written once. It then goes to all
    questions that ask for it, by a join that spreads a busy traveler's."""
    classified = classify_questions(questions)
    asked = classified.where("intent is not null").select("traveler_id", "intent").distinct()
    written = asked.join(facts, "traveler_id").select("traveler_id", "intent", answer_text(F.col("intent")).alias("text"))
    return spread_join(classified, written, ["traveler_id", "intent"], "left", by=["question_id"]).select(
        "question_id", "traveler_id", "intent", F.col("text").isNotNull().alias("available"),
        F.coalesce("text", F.lit(NOT_AVAILABLE)).alias("answer"))


# Independent DuckDB SQL, used by the tests: the first matching intent of each question.
_SQL_WS = "[\\s\\x{a0}\\x{85}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x{1c}-\\x{1f}\\x{0b}]"
_SQL_Q = f"lower(regexp_replace(question, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'))"
CLASSIFY_QUESTIONS_SQL = (
    "SELECT question_id, traveler_id, CASE\n"
    + "\n".join(f"  WHEN regexp_matches(q, '(?s){'|'.join(words)}') THEN '{intent}'"
                for intent, words in INTENT_PATTERNS)
    + f"\n  END AS intent\nFROM (SELECT *, {_SQL_Q} AS q FROM questions)"
)
