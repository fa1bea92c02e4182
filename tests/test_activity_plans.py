"""The plan column of the weekly reports at every level, on a small organisation."""

import datetime as dt
from decimal import Decimal

import pytest

from kpiloom.plans import activity
from tests.given import Given

WEEK = dt.date(2026, 7, 27)  # slot Jul-5W of fiscal year 2026
STAFF = [(1, "agent", "T", "S"), (2, "agent", "T", "S"), (3, "front", "U", "S"), (1, "front", "U", "R")]
PERSON_PLANS = {1: [2, 1], 2: [4], 3: [5]}


def tables(spark, groups=(), roles=()):
    def plan(level, planned, **more):
        return dict(level=level, fiscal_year=2026, period_label="Jul-5W", kpi="own_matchings", planned=Decimal(planned)) | more

    persons = [plan("person", n, owner_id=i) for i, planned in PERSON_PLANS.items() for n in planned]
    other = [plan("person", 50, owner_id=1, period_label="Jul-4W"), plan("person", 50, owner_id=1, fiscal_year=2025)]
    made = [dict(matching_id=i, matcher_id=owner, requested_at=dt.datetime(2026, 7, 31, 23, 59), ownership="self")
            for i, owner in enumerate([1, 1, 2, 3, 99])]
    return Given(
        spark, matchings=made, plan_rows=persons + other + [plan(level, n, owner_name=name) for level, name, n in groups],
        staff_master=[dict(row_no=n, staff_id=i, role=role, team=team, section=section)
                      for n, (i, role, team, section) in enumerate(STAFF)],
        role_plan_rows=[plan(None, n, role=role) for role, n in roles])


def cells(report, *keys):
    rows = report.filter(f"kpi = 'own_matchings' AND week_start = '{WEEK}'").collect()
    return {tuple(row[key] for key in keys): (row.actual, row.plan) for row in rows}


@pytest.mark.parametrize("groups,team,section", [
    ([], 7, 12),  # without own rows, a group adds up its members
    ([("team", "T", 9), ("team", " T ", 1)], 10, 12),  # own rows come first and add up; the section doesn't use them
    ([("team", "T", 0), ("section", "S", 20)], 0, 20),
])
def test_plans_at_four_levels(spark, groups, team, section):
    found = cells(activity.activity_report_of(tables(spark, groups), WEEK, WEEK), "level", "entity")
    assert found == {
        ("person", "1"): (2, 3), ("person", "2"): (1, 4), ("person", "3"): (1, 5), ("person", "99"): (1, 0),
        ("team", "T"): (3, team), ("team", "U"): (1, 5), ("section", "S"): (4, section), ("company", "all"): (5, 12)}


@pytest.mark.parametrize("roles,company", [([], 7), ([("agent", 30), ("agent", 1)], 31)])
def test_plans_by_role(spark, roles, company):
    groups = [("team", "T", 9), ("section", "S", 20)]  # not by role, so not used
    report = activity.activity_report_by_role_of(tables(spark, groups, roles), WEEK, WEEK)
    assert cells(report, "level", "entity", "role") == {
        ("company", "all", "agent"): (3, company), ("company", "all", "front"): (1, 5),
        ("section", "S", "agent"): (3, 7), ("section", "S", "front"): (1, 5),
        ("team", "T", "agent"): (3, 7), ("team", "U", "front"): (1, 5)}


def test_roles_of_sections_add_up_to_the_company(spark, sf001):
    report = activity.activity_report_by_role(spark, sf001).filter("NOT kpi LIKE '%rate'")
    totals = {}
    for row in report.groupBy("level", "role", "week_start", "kpi").sum("actual").collect():
        totals.setdefault(row.level, {})[row.role, row.week_start, row.kpi] = row["sum(actual)"]
    assert totals["company"] == totals["section"] == totals["team"] and sum(totals["company"].values()) > 0
