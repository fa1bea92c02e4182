import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.operators.business_days import business_calendar
from kpiloom.plans import calendars, productivity
from tests.given import Given


def _brute_force(first, last, holidays):
    out, month_n, quarter_n = {}, {}, {}
    d = first
    while d <= last:
        bd = d.weekday() < 5 and d not in holidays
        m, q = (d.year, d.month), cal.fiscal_quarter_label(d)
        month_n[m] = month_n.get(m, 0) + bd
        quarter_n[q] = quarter_n.get(q, 0) + bd
        out[d] = (bd, q, month_n[m], quarter_n[q])
        d += dt.timedelta(days=1)
    return out, month_n, quarter_n


def test_business_calendar_matches_brute_force(spark):
    # made-up holidays: one listed twice, one on a Saturday
    days = [dt.date(2025, 10, 13), dt.date(2025, 10, 13), dt.date(2025, 11, 1), dt.date(2026, 1, 1)]
    holidays = spark.createDataFrame([(d, "h") for d in days], "day date, label string")
    first, last = dt.date(2025, 10, 1), dt.date(2026, 3, 31)
    got = {r.day: r for r in business_calendar(holidays, first, last).collect()}
    want, month_n, quarter_n = _brute_force(first, last, set(days))
    assert len(got) == len(want)
    for d, (bd, q, mo, qo) in want.items():
        r = got[d]
        assert (r.is_business_day, r.fiscal_quarter, r.month_ordinal, r.quarter_ordinal) == (bd, q, mo, qo), d
        assert r.month_business_days == month_n[(d.year, d.month)]
        assert r.quarter_business_days == quarter_n[q]


def test_closing_weeks(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 31, 23, 59),), (dt.datetime(2026, 8, 1, 0, 0),),
                                (dt.datetime(2026, 8, 2, 12, 0),)], "t timestamp_ntz")
    got = df.select(cal.closing_week_end("t", "friday").alias("f"), cal.closing_week_end("t", "sunday").alias("s"))
    assert [(r.f, r.s) for r in got.collect()] == [
        (dt.date(2026, 7, 31), dt.date(2026, 8, 2)), (dt.date(2026, 8, 7), dt.date(2026, 8, 2)),
        (dt.date(2026, 8, 7), dt.date(2026, 8, 2))]


def test_closing_week_totals_agree(spark, sf001):
    weeks = calendars.closing_week(spark, sf001)
    totals = {r.closing_day: r.n for r in weeks.groupBy("closing_day").agg(F.sum("settings").alias("n")).collect()}
    assert totals["friday"] == totals["sunday"] > 0


def test_reconcile_reports_rates(spark, sf001):
    rows = calendars.reconcile_reports(spark, sf001).collect()
    assert len(rows) == 15
    for r in rows:
        assert r.closing_gap == r.friday - r.sunday
        assert 16 <= r.business_days <= 23


def test_quarter_comparison_lags(spark, sf001):
    rows = {(r.fiscal_quarter, r.block, r.kpi): r for r in calendars.quarter_comparison(spark, sf001).collect()}
    assert len(rows) == 5 * 7 * 3
    first = rows[("FY2026-Q1", "total", "deals")]
    assert first.prev_1 is None and first.prev_2 is None
    q3 = rows[("FY2026-Q3", "total", "deals")]
    assert q3.prev_1 == rows[("FY2026-Q2", "total", "deals")].value
    assert q3.prev_2 == rows[("FY2026-Q1", "total", "deals")].value


def test_channel_funnel_total_block_equals_the_funnel(spark, sf001):
    from kpiloom.plans import funnel
    total = {(r.fiscal_quarter, r.stage_no): r.volume for r in funnel.channel_funnel_yield(spark, sf001)
             .filter(F.col("block") == "total").collect()}
    plain = {(r.fiscal_quarter, r.stage_no): r.volume for r in funnel.funnel_yield(spark, sf001).collect()}
    assert total == plain


def test_causes_add_up_to_the_change_in_deals(spark, sf001):
    counts = {}
    for name, query, column in (("i", productivity.kpi_interviews_set, "interviews_set"),
                                ("s", productivity.kpi_setting_cases, "cases"), ("d", productivity.kpi_deals, "deals")):
        for row in query(spark, sf001).collect():
            counts[name, row.fiscal_quarter, row.block] = row[column]
    rows = calendars.deal_change_attribution(spark, sf001).collect()
    assert len(rows) == 4 * 7
    before = dict(zip(productivity.QUARTERS[1:], productivity.QUARTERS))
    for row in rows:
        i1, s1, d1 = (counts[name, row.fiscal_quarter, row.block] for name in "isd")
        i0, s0, d0 = (counts[name, before[row.fiscal_quarter], row.block] for name in "isd")
        assert (row.deals, row.change) == (d1, d1 - d0)
        if i0 and s0:
            # Deals that the new volume, and then the new setting yield, would give at the old yields.
            steps = [d0, d0 * i1 / i0, d0 * s1 / s0, d1]
            effects = [after - start for start, after in zip(steps, steps[1:])]
            assert [row.volume_effect, row.setting_effect, row.closing_effect] == pytest.approx(effects, abs=2e-6)
        else:
            assert row.volume_effect is row.setting_effect is row.closing_effect is None


def test_no_causes_without_a_funnel_before(spark):
    def deal(i, day):
        return dict(deal_id=i, closed_on=day, hands=1)

    tables = Given(spark, deals=[deal(1, dt.date(2026, 1, 5)), deal(2, dt.date(2026, 1, 6))])
    rows = calendars.deal_change_attribution_of(tables, ["FY2026-Q1", "FY2026-Q2"]).filter("block = 'total'").collect()
    assert [tuple(row)[2:] for row in rows] == [(2, 2, None, None, None)]
