import datetime as dt

from pyspark.sql import functions as F

from kpiloom.plans import activity
from kpiloom.sources.tables import Tables
from kpiloom.operators.lookup import staff_current

import pytest


@pytest.fixture(scope="module")
def report(spark, sf001):
    return activity.activity_report_refresh(spark, sf001).cache()


def test_every_person_has_every_slot_and_kpi(report, spark, sf001):
    slots = report.select("week_start").distinct().count()
    persons = report.filter(F.col("level") == "person").select("entity").distinct().count()
    staff = Tables(spark, sf001).staff_master.filter(F.col("staff_id").isNotNull()).select("staff_id").distinct().count()
    assert slots == 75 and persons >= staff
    assert report.filter(F.col("level") == "person").count() == persons * slots * 17


def test_levels_add_up(report, spark, sf001):
    counts = report.filter(~F.col("kpi").endswith("_rate"))
    person = counts.filter(F.col("level") == "person")
    company = counts.filter(F.col("level") == "company").select("week_start", "kpi", F.col("actual").alias("c"))
    summed = person.groupBy("week_start", "kpi").agg(F.sum("actual").alias("s"))
    assert summed.join(company, ["week_start", "kpi"]).filter(F.col("s") != F.col("c")).count() == 0
    staff = staff_current(Tables(spark, sf001).staff_master).select(
        F.col("staff_id").cast("string").alias("entity"), "team")
    by_team = person.join(staff, "entity").groupBy("team", "week_start", "kpi").agg(F.sum("actual").alias("s"))
    team = counts.filter(F.col("level") == "team").select(
        F.col("entity").alias("team"), "week_start", "kpi", F.col("actual").alias("t"))
    assert by_team.join(team, ["team", "week_start", "kpi"]).filter(F.col("s") != F.col("t")).count() == 0


def test_person_counts_match_route_queries(report, spark, sf001):
    own = activity.own_matchings(spark, sf001).select(
        F.col("staff_id").cast("string").alias("entity"), "week_start", F.col("actual").alias("a"))
    rows = report.filter((F.col("level") == "person") & (F.col("kpi") == "own_matchings"))
    joined = rows.join(own, ["entity", "week_start"], "left")
    assert joined.filter(F.coalesce("a", F.lit(0)) != F.col("actual")).count() == 0


def test_rates_are_recomputed_from_summed_counts(report):
    wide = report.filter(F.col("level") == "company").groupBy("week_start").pivot("kpi").agg(F.first("actual"))
    for r in wide.collect():
        if r.own_matchings:
            assert abs(r.approval_rate - r.own_approvals / r.own_matchings) < 1e-9
        else:
            assert r.approval_rate is None


def test_attainment_rows_follow_the_report(spark, sf001, report):
    att = activity.activity_plan_attainment(spark, sf001)
    assert att.count() == report.filter(~F.col("kpi").endswith("_rate")).count()
    bad = att.filter((F.col("variance") != F.col("actual") - F.col("plan"))
                     | ((F.col("plan") != 0) & (F.abs(F.col("attainment") - F.col("actual") / F.col("plan")) > 1e-12))
                     | ((F.col("plan") == 0) & F.col("attainment").isNotNull()))
    assert bad.count() == 0


def test_role_weeks_add_up_to_role_days(spark, sf001):
    weekly = activity.activity_role_weekly(spark, sf001).groupBy(
        F.trunc("week_start", "month").alias("m"), "role_group", "kpi").agg(F.sum("actual").alias("w"))
    daily = activity.activity_daily_by_role(spark, sf001).groupBy(
        F.trunc("day", "month").alias("m"), "role_group", "kpi").agg(F.sum("actual").alias("d"))
    joined = weekly.join(daily, ["m", "role_group", "kpi"], "full")
    assert joined.filter(F.coalesce("w", F.lit(0)) != F.coalesce("d", F.lit(0))).count() == 0
    assert weekly.count() > 0


def test_last_slot_of_a_six_week_month_is_whole(spark, sf001):
    tables = Tables(spark, sf001)
    first, last = dt.date(2026, 8, 1), dt.date(2026, 8, 31)
    events = activity.route_events(tables).filter(F.to_date("at").between(dt.date(2026, 8, 24), last))
    assert events.filter(F.to_date("at") == last).count() > 0
    report = activity.activity_report_of(tables, first, last).filter(
        (F.col("level") == "company") & (F.col("week_start") == dt.date(2026, 8, 24)) & ~F.col("kpi").endswith("_rate"))
    assert report.agg(F.sum("actual")).first()[0] == events.filter(F.col("staff_id").isNotNull()).count()
