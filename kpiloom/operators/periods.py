"""Counting facts in caller-defined periods.

A periods table ``(period_id, start_date, end_date, ...)`` may hold
overlapping periods (a week, its month, a custom campaign window); a fact
counts in every period that contains its date.  Instead of a range join,
which Spark can only run as a nested loop, each period is exploded into its
days and facts meet it through an equi-join on the calendar date.  The
exploded periods grow with the span the periods cover, not with the facts,
and adaptive execution broadcasts them when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal


def period_days(periods: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """One row per period and day it covers (inclusive bounds)."""
    return periods.withColumn(
        "_day", F.explode(F.sequence(F.col(start), F.col(end), F.expr("interval 1 day"))))


def period_join(facts: DataFrame, ts_col: str, periods: DataFrame, start: str = "start_date",
                end: str = "end_date") -> DataFrame:
    """Facts joined to every period containing their date (half-open on time)."""
    days = period_days(periods, start, end)
    return (facts.withColumn("_day", cal.day_of(ts_col))
            .join(days, "_day", "inner").drop("_day"))


def count_by_period(facts: DataFrame, ts_col: str, periods: DataFrame, keys: Sequence[str] = (),
                    aggs: Sequence[Column] = (), start: str = "start_date", end: str = "end_date",
                    period_key: str = "period_id") -> DataFrame:
    """Aggregate facts per period (and ``keys``); rows count in each overlapping period.

    Facts are first reduced to one row per calendar day and key so that the
    join meets daily partial aggregates rather than raw rows; ``aggs`` must
    therefore be additive (counts, sums) over ``_n`` and the fact columns
    named in ``keys``.
    """
    daily = (facts.filter(F.col(ts_col).isNotNull())
             .groupBy(cal.day_of(ts_col).alias("_day"), *keys)
             .agg(F.count(F.lit(1)).alias("_n")))
    days = period_days(periods, start, end).select(period_key, "_day")
    joined = daily.join(days, "_day", "inner")
    out_aggs = list(aggs) or [F.sum("_n").alias("n")]
    return joined.groupBy(period_key, *keys).agg(*out_aggs)
