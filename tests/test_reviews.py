"""Deal points per channel and plan alerts against plain computations over the same rows."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.plans import activity, productivity
from kpiloom.sources.tables import Tables


def test_deal_points_add_up(spark, sf001):
    rows = {(r.fiscal_quarter, r.block): r for r in productivity.deal_points_by_channel(spark, sf001).collect()}
    assert len(rows) == len(productivity.QUARTERS) * 7
    deals = Tables(spark, sf001).deals.where("hands <> 0 AND NOT (employment <=> 'part_time')")
    expected = defaultdict(list)
    for row in deals.select(cal.fiscal_quarter("closed_on").alias("q"), F.lower(F.trim("channel")).alias("c"), "points").collect():
        for block in {"total", row.c}:
            expected[row.q, block].append(row.points)
    for key, row in rows.items():
        points = expected.get(key, [])
        assert (row.deals, row.points) == (len(points), sum(points, Decimal(0)))
        price = (row.points / row.deals).quantize(Decimal("0.01"), ROUND_HALF_UP) if points else None
        assert row.unit_price == price


def test_alerts_are_the_planned_weeks_that_fall_short(spark, sf001):
    tables = Tables(spark, sf001)
    alerts = {(r.staff_id, r.week_start, r.kpi): r for r in activity.plan_variance_alerts(spark, sf001).collect()}
    assert alerts
    counts = {}
    for kpi in activity.OWN_RATE_INPUTS:
        for row in activity.route_counts(tables, kpi).collect():
            counts[row.staff_id, row.week_start, kpi] = row.actual
    short = {}
    for row in activity.person_plans(tables.plan_rows, activity.OWN_RATE_INPUTS).collect():
        key = row.staff_id, row.week_start, row.kpi
        shortfall = Decimal(row.plan) / 100 - counts.get(key, 0)
        if shortfall > 2:
            short[key] = shortfall
    assert {key: row.shortfall for key, row in alerts.items()} == short
