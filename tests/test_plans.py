"""Physical plans: no Python evaluation in the relational jobs, and scans
that read only the columns a job needs."""

from __future__ import annotations

import pytest

from tripscope.plans import jobs

RELATIONAL = ("airline_summary", "booking_summary", "route_summary", "loyalty_leakage", "all_insights",
              "answer_questions", "travel_diagnostics_by_traveler", "order_trips")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_python_in_plan(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_population_scan_is_pruned(spark, small):
    plan = _plan(jobs.airline_summary(spark, small))
    assert "ReadSchema: struct<upload_id:bigint,traveler_id:bigint>" in plan
    assert "loaded_at" not in plan


def test_top_routes_limit_before_shuffle(spark, small):
    df = jobs.top_routes(spark, small)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_clean_trips_shuffle_their_cells_once(spark, small):
    exchanges = [line for line in _plan(jobs.normalize_trips(spark, small)).splitlines() if "Exchange hashpartitioning" in line]
    assert sum("passenger_name" in line for line in exchanges) == 1


@pytest.mark.parametrize("name, column", [("missing_pnrs", "pnr"), ("loyalty_leakage", "pnr"), ("answer_questions", "question_id")])
def test_busy_travelers_are_spread(spark, small, name, column):
    """No shuffle deals rows that have ``column`` by traveler alone, even where nothing is broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        d = jobs.diagnostics(spark, small)
        df = {"missing_pnrs": lambda: d.missing, "loyalty_leakage": lambda: d.leakage, "answer_questions": lambda: d.answers}[name]()
        plan = df._jdf.queryExecution().executedPlan()
        found = []

        def walk(node):
            if node.nodeName().startswith("Exchange"):
                found.append((node.outputPartitioning().toString(), [a.name() for a in _items(node.output())]))
            for child in _items(node.children()):
                walk(child)

        walk(plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    wide = [(p, columns) for p, columns in found if column in columns]
    assert wide and not [p for p, _ in wide if p.startswith("hashpartitioning(traveler_id") and p.count("#") == 1]


def _items(seq):
    return [seq.apply(i) for i in range(seq.size())]
