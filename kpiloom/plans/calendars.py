"""Period-comparison reports: business days, closing weeks and quarter views.

Reports compare periods in several ways: by business day (months have 16-20
working days), at the same elapsed business day of each quarter, by weeks
that close on Friday or on Sunday, and quarter against the two before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import BLOCKS, blocks_of, eq, ratio
from kpiloom.operators.business_days import business_calendar
from kpiloom.plans.productivity import (
    KEYS, QUARTERS, SAME_DAY_AS_OF, Productivity, counted_deals, in_scope_settings,
    unique_interviews,
)
from kpiloom.sources.tables import Tables

SPAN_FIRST, SPAN_LAST = dt.date(2025, 10, 1), dt.date(2026, 12, 31)


def business_calendar_of(tables: Tables, first: dt.date = SPAN_FIRST, last: dt.date = SPAN_LAST) -> DataFrame:
    return business_calendar(tables.holidays, first, last).select(
        "day", "is_business_day", "fiscal_quarter", "month_ordinal", "quarter_ordinal",
        "month_business_days", "quarter_business_days")


def business_calendar_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's business-day ordinal in its month and fiscal quarter, with period totals."""
    return business_calendar_of(Tables(spark, source_dir))


def same_business_day_of(tables: Tables, as_of: dt.date = SAME_DAY_AS_OF) -> DataFrame:
    """Per quarter and block: arranged interviews, settings and deals up to the as-of cut."""
    prod = Productivity(tables, as_of=as_of)
    cut = prod.calendar.filter(F.col("day") == F.lit(as_of)).select(F.max("cut")).scalar()
    iv = prod.interview_counts.select(*KEYS, "interviews_set")
    st = prod.setting_cases.select(*KEYS, F.col("cases").alias("settings"))
    dl = prod.deals.select(*KEYS, "deals")
    return (
        iv.join(st, KEYS).join(dl, KEYS)
        .select(*KEYS, cut.cast("int").alias("cut"), "interviews_set", "settings", "deals")
    )


def same_business_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Like-for-like quarter counts cut at the same elapsed business day as 2026-11-18."""
    return same_business_day_of(Tables(spark, source_dir))


def _month_grid(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    return spark.createDataFrame([(m,) for m in cal.months(first, last)], "month date")


def business_day_rate_of(tables: Tables, first: dt.date = SPAN_FIRST, last: dt.date = SPAN_LAST) -> DataFrame:
    """Monthly in-scope settings and counted deals per business day of the month."""
    spark = tables.spark
    bdays = (business_calendar(tables.holidays, first, last)
             .groupBy("month").agg(F.sum(F.col("is_business_day").cast("int")).cast("int").alias("business_days")))
    days = cal.month_days(cal.months(first, last))
    st = (in_scope_settings(cal.within(tables.settings, days, "set_at"))
          .groupBy(cal.month_start("set_at").alias("month")).agg(F.count(F.lit(1)).alias("settings")))
    dl = (counted_deals(cal.within(tables.deals, days, "closed_on"))
          .groupBy(cal.month_start("closed_on").alias("month")).agg(F.count(F.lit(1)).alias("deals")))
    return (
        _month_grid(spark, first, last).join(bdays, "month", "left").join(st, "month", "left")
        .join(dl, "month", "left")
        .select("month", "business_days",
                F.coalesce("settings", F.lit(0)).alias("settings"),
                F.coalesce("deals", F.lit(0)).alias("deals"))
        .withColumn("settings_per_day", ratio("settings", "business_days"))
        .withColumn("deals_per_day", ratio("deals", "business_days"))
    )


def business_day_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly settings and deals normalised by the month's business days."""
    return business_day_rate_of(Tables(spark, source_dir))


def valid_settings(settings: DataFrame) -> DataFrame:
    """Valid settings, each once (employment is not tested)."""
    return settings.filter(eq("valid", 1)).dropDuplicates(["setting_id"])


CLOSING_DAYS = ("friday", "sunday")


def closing_week_of(tables: Tables) -> DataFrame:
    """Weekly valid settings under a Friday-closing and a Sunday-closing week."""
    st = valid_settings(tables.settings.select("setting_id", "valid", "set_at")).filter(
        F.col("set_at").isNotNull())
    ends = F.array(*[F.struct(F.lit(d).alias("closing_day"), cal.closing_week_end("set_at", d).alias("week_end"))
                     for d in CLOSING_DAYS])
    return (st.select(F.inline(ends)).groupBy("closing_day", "week_end")
            .agg(F.count(F.lit(1)).alias("settings")))


def closing_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly settings counts under Friday-closing and Sunday-closing weeks."""
    return closing_week_of(Tables(spark, source_dir))


def reconcile_reports_of(tables: Tables, first: dt.date = SPAN_FIRST, last: dt.date = SPAN_LAST) -> DataFrame:
    """Monthly gap between Friday- and Sunday-closing sheets, and day-basis rates."""
    spark = tables.spark
    start, end = cal.month_days(cal.months(first, last))
    # A week can close up to six days after its rows, and so in the next month.
    days = start - dt.timedelta(days=6), end
    st = valid_settings(cal.within(tables.settings.select("setting_id", "valid", "set_at"), days, "set_at"))
    tagged = st.select(F.inline(F.array(
        F.struct(F.lit("calendar").alias("basis"), cal.month_start("set_at").alias("month")),
        F.struct(F.lit("friday").alias("basis"),
                 F.trunc(cal.closing_week_end("set_at", "friday"), "month").alias("month")),
        F.struct(F.lit("sunday").alias("basis"),
                 F.trunc(cal.closing_week_end("set_at", "sunday"), "month").alias("month")),
    )))
    counts = tagged.groupBy("month").agg(
        *[F.count_if(F.col("basis") == b).alias(b) for b in ("calendar", "friday", "sunday")])
    bdays = (business_calendar(tables.holidays, first, last)
             .groupBy("month").agg(F.sum(F.col("is_business_day").cast("int")).cast("int").alias("business_days"),
                                   F.count(F.lit(1)).alias("_days")))
    out = _month_grid(spark, first, last).join(counts, "month", "left").join(bdays, "month", "left")
    for c in ("calendar", "friday", "sunday"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out.select(
        "month", "calendar", "friday", "sunday", (F.col("friday") - F.col("sunday")).alias("closing_gap"),
        "business_days", ratio("calendar", "business_days").alias("per_business_day"),
        ratio("calendar", "_days").alias("per_calendar_day"))


def reconcile_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly settings under both closing days and both day bases."""
    return reconcile_reports_of(Tables(spark, source_dir))


# Main funnel counts shown side by side across quarters: (kpi, frame attribute, column).
COMPARED_KPIS = (
    ("interviews_set", "interview_counts", "interviews_set"),
    ("setting_cases", "setting_cases", "cases"),
    ("deals", "deals", "deals"),
)


def quarter_comparison_of(tables: Tables) -> DataFrame:
    """Each quarter's main counts beside the previous two quarters (null before the span)."""
    prod = Productivity(tables)
    long = None
    for kpi, frame, col in COMPARED_KPIS:
        part = getattr(prod, frame).select(*KEYS, F.lit(kpi).alias("kpi"), F.col(col).cast("long").alias("value"))
        long = part if long is None else long.unionByName(part)
    order = F.array_position(F.array(*[F.lit(q) for q in QUARTERS]), F.col("fiscal_quarter"))
    w = Window.partitionBy("block", "kpi").orderBy(order)
    return long.select(*KEYS, "kpi", "value",
                       F.lag("value", 1).over(w).alias("prev_1"), F.lag("value", 2).over(w).alias("prev_2"))


def quarter_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interviews arranged, setting cases and deals beside the two prior quarters."""
    return quarter_comparison_of(Tables(spark, source_dir))


# What can change a quarter's deals, in funnel order.
CAUSES = {
    "volume_effect": "(i1 - i0) * d0 / i0",
    "setting_effect": "(s1 - i1 * s0 / i0) * d0 / s0",
    "closing_effect": "d1 - s1 * d0 / s0",
}


def deal_change_attribution_of(tables: Tables, quarters: Sequence[str] = QUARTERS) -> DataFrame:
    """The change in deals against the quarter before, split into interview volume, setting yield and closing yield.

    Each cause is measured with the ones before it already applied, so the
    three add up to the change.  They are null where the quarter before has no
    interviews or no settings, as it then has no yields.
    """
    counts = Productivity(tables, quarters).measures(("interviews", "cases", "deals"))
    before = Window.partitionBy("block").orderBy("fiscal_quarter")
    pairs = counts.select(*KEYS, *[
        column for name, source in (("i", "iv_set"), ("s", "sc_cases"), ("d", "dl_deals"))
        for column in (F.col(source).alias(f"{name}1"), F.lag(source).over(before).alias(f"{name}0"))])
    effects = [f"CASE WHEN i0 > 0 AND s0 > 0 THEN round(CAST({cause} AS DOUBLE), 6) END AS {name}"
               for name, cause in CAUSES.items()]
    return pairs.filter(F.col("d0").isNotNull()).selectExpr(*KEYS, "d1 AS deals", "d1 - d0 AS change", *effects)


def deal_change_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why each quarter's deals changed: interview volume, setting yield or closing yield, per channel block."""
    return deal_change_attribution_of(Tables(spark, source_dir))


# Month ends on which the change against the previous quarter is looked into.
TRIAGE_DATES = tuple(month - dt.timedelta(days=1) for month in cal.months(dt.date(2026, 2, 1), dt.date(2027, 1, 1)))
PUBLISHED_AT = dt.time(8)  # the morning after a day, its figures are published


def _published(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), PUBLISHED_AT)


def triage_cuts(tables: Tables, dates: Sequence[dt.date]) -> list[dict]:
    """For each date the spans that it compares, with the times by which their rows had to be known."""
    before = {day: cal.quarter_bounds(cal.fiscal_quarter_label(
        cal.quarter_bounds(cal.fiscal_quarter_label(day))[0] - dt.timedelta(days=1))) for day in dates}
    first = min(start for start, _ in before.values())
    days = business_calendar(tables.holidays, first, max(dates)).select("day", "quarter_ordinal").collect()
    ordinals = {row.day: row.quarter_ordinal for row in days}  # one entry per day of the span
    cuts = []
    for as_of in dates:
        start, (p_first, p_last) = cal.quarter_bounds(cal.fiscal_quarter_label(as_of))[0], before[as_of]
        same_ordinal = [day for day in ordinals if p_first <= day <= p_last and ordinals[day] <= ordinals[as_of]]
        by_business_day = max(same_ordinal, default=p_first - dt.timedelta(days=1))
        cuts.append({
            "as_of": as_of, "known": _published(as_of), "q_first": start, "p_first": p_first,
            "by_calendar": min(p_first + (as_of - start), p_last), "by_business_day": by_business_day,
            "then": _published(by_business_day)})
    return cuts


def kpi_change_triage_of(tables: Tables, dates: Sequence[dt.date] = TRIAGE_DATES) -> DataFrame:
    """The change of each KPI against the previous quarter, split into business days, late rows and what is real.

    The spans of all dates are part of the query, and each row is counted for
    the dates whose spans hold it, so one pass serves all of them.
    """
    cuts = triage_cuts(tables, dates)
    span = min(cut["p_first"] for cut in cuts), max(dates) + dt.timedelta(days=1)
    sources = {
        "interviews_set": (tables.interviews.select("interview_id", "set_at", "channel", "loaded_at"), "set_at",
                           unique_interviews),
        "settings": (tables.settings.select("setting_id", "set_at", "valid", "employment", "channel", "loaded_at"),
                     "set_at", in_scope_settings),
        "deals": (tables.deals.select("deal_id", "closed_on", "employment", "hands", "channel", "loaded_at"),
                  "closed_on", counted_deals),
    }
    rows = None
    for kpi, (table, date, counted) in sources.items():
        part = counted(cal.within(table, span, date)).select(
            F.lit(kpi).alias("kpi"), cal.day_of(date).alias("day"), "channel", "loaded_at")
        rows = part if rows is None else rows.unionByName(part)
    spans = F.array(*[F.struct(*[
        (cal.ntz(value) if isinstance(value, dt.datetime) else F.lit(value)).alias(name)
        for name, value in cut.items()]) for cut in cuts])
    day, loaded = F.col("day"), F.col("loaded_at")
    held = F.filter(spans, lambda cut: (loaded < cut["known"]) & day.between(cut["p_first"], cut["as_of"]))
    counts = (
        rows.select("kpi", "day", "loaded_at", F.explode(blocks_of("channel")).alias("block"), held.alias("held"))
        .select("kpi", "day", "loaded_at", "block", F.inline("held"))
        .groupBy("as_of", "kpi", "block")
        .agg(F.count_if(day >= F.col("q_first")).alias("current"),
             F.count_if(day <= F.col("by_calendar")).alias("by_calendar"),
             F.count_if(day <= F.col("by_business_day")).alias("by_business_day"),
             F.count_if((day <= F.col("by_business_day")) & (loaded < F.col("then"))).alias("known_then"))
    )
    grid = tables.spark.createDataFrame(
        [(as_of, kpi, block) for as_of in dates for kpi in sources for block in BLOCKS],
        "as_of date, kpi string, block string")
    return grid.join(counts, ["as_of", "kpi", "block"], "left").fillna(0).selectExpr(
        "as_of", "kpi", "block", "current", "by_calendar", "current - by_calendar AS change",
        "by_business_day - by_calendar AS calendar_effect", "known_then - by_business_day AS late_row_effect",
        "current - known_then AS real_change")


def kpi_change_triage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month by month in 2026, how much of the change against the previous quarter is real."""
    return kpi_change_triage_of(Tables(spark, source_dir))
