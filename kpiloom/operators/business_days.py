"""Business-day calendar.

Business days are Monday to Friday and not listed as company holidays.  The
calendar is generated for a span of dates given as parameters, so its size
is bounded by the span (one row per day) whatever the size of the facts; a
fact table meets it through a broadcast equi-join on the calendar date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal


def business_calendar(holidays: DataFrame, first: dt.date, last: dt.date,
                      as_of: dt.date | None = None) -> DataFrame:
    """One row per day of ``[first, last]`` with business-day ordinals.

    Columns: ``day, is_business_day, fiscal_quarter, month, month_ordinal,
    quarter_ordinal, month_business_days, quarter_business_days`` and, when
    ``as_of`` is given, ``cut`` = the quarter ordinal of ``as_of``.  An
    ordinal counts business days from the period's first day through the day,
    so a non-working day takes the previous business day's ordinal (0 before
    the first).
    """
    if as_of is not None:
        first, last = min(first, as_of), max(last, as_of)
    spark = holidays.sparkSession
    days = spark.range(1).select(F.explode(cal.days_between(first, last)).alias("day"))
    off = holidays.select("day").distinct().withColumn("_holiday", F.lit(True))
    base = (
        days.join(off, "day", "left")
        .select(
            "day",
            ((F.dayofweek("day").between(2, 6)) & F.col("_holiday").isNull()).alias("is_business_day"),
            cal.fiscal_quarter("day").alias("fiscal_quarter"),
            F.trunc("day", "month").alias("month"),
        )
    )
    bd = F.col("is_business_day").cast("int")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = base.select(
        "*",
        F.sum(bd).over(running.partitionBy("month")).cast("int").alias("month_ordinal"),
        F.sum(bd).over(running.partitionBy("fiscal_quarter")).cast("int").alias("quarter_ordinal"),
        F.sum(bd).over(Window.partitionBy("month")).cast("int").alias("month_business_days"),
        F.sum(bd).over(Window.partitionBy("fiscal_quarter")).cast("int").alias("quarter_business_days"),
    )
    if as_of is not None:
        # The calendar is a bounded generated table, so one window over all of it is cheap.
        whole = Window.partitionBy(F.lit(0))
        out = out.withColumn(
            "cut", F.max(F.when(F.col("day") == F.lit(as_of), F.col("quarter_ordinal"))).over(whole)
        )
    return out


def cut_at_same_business_day(facts: DataFrame, date_col: str, calendar: DataFrame) -> DataFrame:
    """Keep rows whose date's quarter ordinal is at most the as-of cut.

    ``calendar`` must come from ``business_calendar(..., as_of=...)``; rows
    dated outside the calendar's span are dropped.
    """
    cal_cols = calendar.select(F.col("day").alias("_cut_day"), F.col("quarter_ordinal").alias("_ord"),
                               F.col("cut").alias("_cut"))
    # The calendar has one row per day of a span fixed by parameters, so broadcasting it is
    # safe at any data size, and a day holding a third of all facts never becomes one hot task.
    return (
        facts.join(F.broadcast(cal_cols), cal.day_of(date_col) == F.col("_cut_day"), "inner")
        .filter(F.col("_ord") <= F.col("_cut"))
        .drop("_cut_day", "_ord", "_cut")
    )
