import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.plans import activity


def test_slots_of_july_and_august_2026(spark):
    days = [dt.date(2026, 7, d) for d in range(1, 32)] + [dt.date(2026, 8, d) for d in range(1, 32)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select("d", cal.slot_start("d").alias("s")).withColumn("e", cal.slot_end("s")) \
        .withColumn("label", cal.slot_label("s")).collect()
    by_day = {r.d: r for r in rows}
    assert by_day[dt.date(2026, 7, 31)].s == dt.date(2026, 7, 27)
    assert by_day[dt.date(2026, 7, 31)].label == "Jul-5W"
    assert by_day[dt.date(2026, 7, 27)].e == dt.date(2026, 7, 31)
    assert by_day[dt.date(2026, 8, 31)].s == dt.date(2026, 8, 24)
    assert by_day[dt.date(2026, 8, 31)].e == dt.date(2026, 8, 31)
    assert by_day[dt.date(2026, 8, 1)].label == "Aug-1W"
    assert by_day[dt.date(2026, 8, 3)].label == "Aug-2W"
    # the driver-side slot list agrees with the column expression
    starts = sorted({r.s for r in rows})
    assert starts == cal.slot_starts(dt.date(2026, 7, 1), dt.date(2026, 8, 31))
    assert [cal.slot_label_py(s) for s in starts] == [by_day[s].label for s in starts]


def test_half_open_period_end(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 7, 31, 11, 7),), (dt.datetime(2026, 8, 1, 0, 0),)], "t timestamp_ntz")
    got = [r.s for r in df.select(cal.slot_start("t").alias("s")).collect()]
    assert got == [dt.date(2026, 7, 27), dt.date(2026, 8, 1)]


def test_slot_from_plan_label(spark):
    df = spark.createDataFrame(
        [(2026, "Jul-5W"), (2027, "Dec-5W"), (2026, "Oct-1W"), (2027, "Feb-5W"), (2026, "Jul-6W"),
         (2026, "jul-1W"), (2026, " Aug-2W "), (2026, "Aug-2W")], "fy int, label string")
    got = [r.s for r in df.select(cal.slot_start_from_label("fy", "label").alias("s")).collect()]
    # Feb 2027 starts on a Monday and has only four slots
    assert got == [dt.date(2026, 7, 27), dt.date(2026, 12, 28), dt.date(2025, 10, 1), None, None,
                   None, None, dt.date(2026, 8, 3)]


def test_fiscal_quarter_labels(spark):
    df = spark.createDataFrame([(dt.date(2025, 10, 1),), (dt.date(2025, 12, 31),),
                                (dt.date(2026, 1, 1),), (dt.date(2026, 9, 30),)], "d date")
    got = [r.q for r in df.select(cal.fiscal_quarter("d").alias("q")).collect()]
    assert got == ["FY2026-Q1", "FY2026-Q1", "FY2026-Q2", "FY2026-Q4"]
    assert cal.quarter_bounds("FY2026-Q1") == (dt.date(2025, 10, 1), dt.date(2025, 12, 31))
    assert cal.quarter_labels("FY2026-Q1", "FY2027-Q1") == [
        "FY2026-Q1", "FY2026-Q2", "FY2026-Q3", "FY2026-Q4", "FY2027-Q1"]


def test_month_subtotal_equals_sum_of_slots(spark, sf001):
    months = activity.month_subtotal(spark, sf001)
    slots = activity.route_events  # the same events, summed by slot month
    from kpiloom.sources.tables import Tables
    by_slot = (activity.slot_counts(slots(Tables(spark, sf001)))
               .groupBy("staff_id", F.trunc("week_start", "month").alias("month"), "kpi")
               .agg(F.sum("actual").alias("actual")))
    a = sorted(tuple(r) for r in months.collect())
    b = sorted(tuple(r) for r in by_slot.select("staff_id", "month", "kpi",
                                                F.col("actual").cast("long")).collect())
    assert a == b and len(a) > 0
