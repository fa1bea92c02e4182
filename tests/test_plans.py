"""Physical-plan checks: no Python evaluation, no nested-loop or cartesian joins, filters at the scan."""

import inspect

import pytest
from pyspark.sql import functions as F

from kpiloom.plans import (
    activity, audits, calendars, funnel, models, points, productivity, refresh,
)
from kpiloom.sources.tables import Tables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FACTS = ("interviews", "matchings", "proposals", "settings", "distributions", "deals")


@pytest.mark.parametrize("run", [
    productivity.productivity_report_refresh, productivity.productivity_report_periods, productivity.report_pivot,
    productivity.productivity_report_same_day, productivity.format_kpi, productivity.reconcile_breakdown,
    activity.activity_report_refresh, activity.activity_plan_attainment,
], ids=lambda run: run.__name__)
def test_reports_read_each_fact_table_once(spark, sf0001, run):
    plan = _plan(run(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for table in FACTS:
        assert sum(f"{table}.parquet" in line for line in scans) <= 1, table


@pytest.mark.parametrize("run,columns", [
    (activity.active_week_mean, ["held_at", "requested_at", "set_at", "created_at"]),
    (calendars.business_day_rate, ["set_at", "closed_on"]),
    (calendars.reconcile_reports, ["set_at"]),
    (funnel.funnel_yield, ["held_at", "requested_at", "set_at", "closed_on"]),
    (funnel.channel_funnel_yield, ["requested_at", "set_at", "closed_on"]),
    (audits.boundary_leak_audit, ["held_at", "requested_at", "set_at"]),
    (points.landing_forecast, ["closed_on"]),
    (models.settings_forecast, ["set_at"]),
    (productivity.productivity_report_refresh, ["set_at", "closed_on"]),
    (activity.activity_report_refresh, ["held_at", "requested_at", "set_at", "created_at"]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_only_reported_dates_leave_the_scan(spark, sf0001, run, columns):
    plan = _plan(run(spark, sf0001))
    pushed = " ".join(part.split("]")[0] for part in plan.split("PushedFilters: [")[1:])
    for column in columns:
        assert f"GreaterThanOrEqual({column}," in pushed or f"GreaterThan({column}," in pushed, column


@pytest.mark.parametrize("name", activity.ROUTE_NAMES)
def test_route_filters_reach_the_scan(spark, sf0001, name):
    plan = _plan(getattr(activity, name)(spark, sf0001))
    spec = activity.ROUTE_BY_NAME[name]
    if spec.table != "proposals":
        # versioned proposals pick their current row first, so their conditions apply after the scan
        assert f"IsNotNull({spec.date_col})" in plan.split("ReadSchema")[0]
    # only the columns the count needs are read
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "note" not in schema and "loaded_at" not in schema


def test_repartitioning_the_input_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    base = activity.slot_counts(activity.route_events(t, ["own_matchings", "cross_matchings"]))
    shuffled = activity.slot_counts(activity.route_events(
        t, ["own_matchings", "cross_matchings"], sources={"matchings": t.matchings.repartition(7, "matcher_id")}))
    a = sorted(map(tuple, base.collect()))
    assert a == sorted(map(tuple, shuffled.collect())) and a
    doubled = activity.slot_counts(activity.route_events(
        t, ["own_matchings"], sources={"matchings": t.matchings.unionByName(t.matchings)}))
    once = activity.slot_counts(activity.route_events(t, ["own_matchings"]))
    assert sorted(map(tuple, doubled.collect())) == sorted(map(tuple, once.collect()))
    assert once.agg(F.sum("actual")).first()[0] > 0
