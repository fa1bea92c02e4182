"""Deal points: landing forecast, credit allocation and attainment.

Business parameters (close rate per grade, share of points per role and deal
type, company point targets) live in the ``rate_rules`` table.  A rule holds
from its ``valid_from`` until a later row of the same rule set, code and role;
``rule_intervals`` turns the rows into ``[valid_from, valid_to)`` intervals so
that a lookup "in force on date d" is an equi-join on the rule key plus a
range filter that matches at most one rule - never a nested-loop join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import eq, filled, ratio, setting_in_scope
from kpiloom.plans.productivity import counted_deals, exact_mean_2dp
from kpiloom.sources.tables import Tables

LANDING_AS_OF = dt.date(2026, 11, 18)
ROLE_COLUMNS = {
    "interviewer": "interviewer_id",
    "matcher": "matcher_id",
    "candidate_lead": "candidate_lead_id",
    "sourcer": "sourcer_id",
}
TARGET_QUARTERS = tuple(cal.quarter_labels("FY2026-Q1", "FY2027-Q4"))


def rule_intervals(rules: DataFrame, rule_set: str) -> DataFrame:
    """Rules of one set as ``(code, role, period, value, valid_from, valid_to)``."""
    w = Window.partitionBy("code", "role").orderBy("valid_from")
    return (
        rules.filter(eq("rule_set", rule_set))
        .select("code", "role", "period", "value", "valid_from",
                F.lead("valid_from").over(w).alias("valid_to"))
    )


def _in_force(day_col) -> F.Column:
    day = F.col(day_col) if isinstance(day_col, str) else day_col
    return (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))


# --------------------------------------------------------------------------- landing forecast

def landing_forecast_of(tables: Tables, as_of: dt.date = LANDING_AS_OF) -> DataFrame:
    """Confirmed deals and grade-weighted expected deals per week of the as-of quarter."""
    spark = tables.spark
    q_first, q_last = cal.quarter_bounds(cal.fiscal_quarter_label(as_of))
    week = F.greatest(cal.monday_week_start("_d"), F.lit(q_first))

    confirmed = (
        counted_deals(tables.deals.select("deal_id", "employment", "hands", "closed_on")
                      .filter(F.col("closed_on").between(F.lit(q_first), F.lit(min(as_of, q_last)))))
        .select(F.col("closed_on").alias("_d"))
        .groupBy(week.alias("week_start")).agg(F.count(F.lit(1)).alias("confirmed"))
    )
    closed = (tables.deals.filter(F.col("setting_id").isNotNull() & (F.col("closed_on") <= F.lit(as_of)))
              .select("setting_id").distinct())
    rates = rule_intervals(tables.rate_rules, "grade_close_rate").filter(_in_force(F.lit(as_of))).select(
        F.col("code").alias("grade"), F.col("value").alias("rate"))
    pipeline = (
        tables.settings.select("setting_id", "valid", "employment", "grade", "negotiation_on")
        .filter(setting_in_scope() & filled("grade")
                & (F.col("negotiation_on") > F.lit(as_of)) & (F.col("negotiation_on") <= F.lit(q_last)))
        .dropDuplicates(["setting_id"])
        .join(closed, "setting_id", "left_anti")
        .join(rates, "grade", "inner")
        .select(F.col("negotiation_on").alias("_d"), "rate")
        .groupBy(week.alias("week_start")).agg(F.sum("rate").cast("double").alias("expected"))
    )
    weeks, d = [], q_first
    while d <= q_last:
        end = min(d - dt.timedelta(days=d.weekday()) + dt.timedelta(days=6), q_last)
        weeks.append((d, end))
        d = end + dt.timedelta(days=1)
    grid = spark.createDataFrame(weeks, "week_start date, week_end date")
    running = Window.partitionBy(F.lit(q_first)).orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    out = (grid.join(confirmed, "week_start", "left").join(pipeline, "week_start", "left")
           .withColumn("confirmed", F.coalesce("confirmed", F.lit(0)).cast("long"))
           .withColumn("expected", F.coalesce("expected", F.lit(0.0))))
    return out.withColumn(
        "landing", F.sum(F.col("confirmed") + F.col("expected")).over(running).cast("double")
    ).select("week_start", "week_end", "confirmed", "expected", "landing")


def landing_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarter landing forecast as of 2026-11-18."""
    return landing_forecast_of(Tables(spark, source_dir))


BACKTEST_DATES = tuple(dt.date(2025, 10, 5) + dt.timedelta(weeks=n) for n in range(65))  # to 27 December 2026


def landing_forecast_backtest_of(tables: Tables, dates: Sequence[dt.date] = BACKTEST_DATES) -> DataFrame:
    """The landing forecast of each date's quarter, from the rows known by then, and how far off it was.

    A deal or setting is part of the forecast on a run of dates that its own
    days bound.  Each row is given those dates, at most the weeks of a quarter,
    so all forecasts come from one pass over the tables.
    """
    def on_dates(first: Column, last: Column) -> Column:
        return F.explode(F.filter(F.array(*[F.lit(day) for day in dates]), lambda day: day.between(first, last)))

    deals = tables.deals.select("deal_id", "setting_id", "employment", "hands", "closed_on",
                                F.greatest("closed_on", cal.day_of("loaded_at")).alias("known_on"))
    closed = counted_deals(deals)
    confirmed = closed.select(on_dates(F.col("known_on"), cal.quarter_end("closed_on")).alias("as_of")).groupBy(
        "as_of").agg(F.count(F.lit(1)).alias("confirmed"))
    actual = closed.groupBy(cal.fiscal_quarter("closed_on").alias("quarter")).agg(F.count(F.lit(1)).alias("actual"))

    # Settings and the deals that close them meet by setting; this drops copies too.
    planned = tables.settings.filter(setting_in_scope() & filled("grade") & filled("negotiation_on")).select(
        "setting_id", F.struct("grade", "negotiation_on", cal.day_of("loaded_at").alias("known_on")).alias("setting"))
    closing = deals.filter(filled("setting_id")).select("setting_id", "known_on")
    open_until = F.date_sub(F.least("setting.negotiation_on", "known_on"), 1)
    pipeline = (
        planned.unionByName(closing, allowMissingColumns=True)
        .groupBy("setting_id").agg(F.max("setting").alias("setting"), F.min("known_on").alias("known_on"))
        .filter(filled("setting"))
        .select("setting.grade", on_dates(
            F.greatest("setting.known_on", cal.quarter_start("setting.negotiation_on")), open_until).alias("as_of"))
        .groupBy("as_of", "grade").agg(F.count(F.lit(1)).alias("settings"))
    )
    rates = rule_intervals(tables.rate_rules, "grade_close_rate").withColumnRenamed("code", "grade")
    expected = (pipeline.join(rates, "grade").filter(_in_force("as_of"))
                .groupBy("as_of").agg(F.sum(F.col("settings") * F.col("value")).alias("expected")))

    ends = {day: cal.quarter_bounds(cal.fiscal_quarter_label(day))[1] for day in dates}
    grid = tables.spark.createDataFrame(
        [(day, (ends[day] - day).days // 7, cal.fiscal_quarter_label(day)) for day in dates],
        "as_of date, weeks_ahead int, quarter string")
    amount = "decimal(18,4)"
    return (
        grid.join(confirmed, "as_of", "left").join(expected, "as_of", "left").join(actual, "quarter", "left")
        .withColumns({name: F.coalesce(name, F.lit(0)).cast(kind)
                      for name, kind in (("confirmed", "long"), ("expected", amount), ("actual", "long"))})
        .withColumn("forecast", (F.col("confirmed") + F.col("expected")).cast(amount))
        .select("as_of", "weeks_ahead", "confirmed", "expected", "forecast", "actual",
                (F.col("forecast") - F.col("actual")).cast(amount).alias("error"))
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Mean and mean absolute error of the forecasts by the weeks that were left."""
    return backtest.groupBy("weeks_ahead").agg(
        F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_absolute_error"),
        F.count(F.lit(1)).alias("forecasts"))


def landing_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the quarter landing forecast said each Sunday from October 2025 to December 2026, against the outcome."""
    return landing_forecast_backtest_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- partner repeat credit

def repeat_point_share_of(tables: Tables) -> DataFrame:
    """Partner-repeat points of each shared account credited by our share of filled slots."""
    slots = (
        tables.partner_slots.dropDuplicates(["slot_id"])
        .groupBy("account_id")
        .agg(F.count_if(eq("filled_by", "ours")).alias("ours"),
             F.count("filled_by").alias("filled"))
        .filter(F.col("filled") > 0)
    )
    points = (
        tables.deals.select("deal_id", "company_id", "deal_type", "points")
        .filter(eq("deal_type", "partner_repeat")).dropDuplicates(["deal_id"])
        .groupBy(F.col("company_id").alias("account_id")).agg(F.sum("points").alias("new_points"))
    )
    joined = slots.join(points, "account_id", "left").withColumn(
        "new_points", F.coalesce("new_points", F.lit(0)).cast(T.DecimalType(18, 2)))
    return joined.select(
        "account_id", "ours", "filled", "new_points",
        exact_mean_2dp(F.col("new_points") * F.col("ours"), F.col("filled")).alias("credited"))


def repeat_point_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credited partner-repeat points per shared account."""
    return repeat_point_share_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- role split

def role_credits(tables: Tables) -> DataFrame:
    """One row per deal and role: ``(deal_id, role, staff_id, closed_on, credit)``.

    ``credit = points x share`` with the share in force on the closing day
    (0 when no rule applies), exact in decimals.
    """
    deals = tables.deals.select("deal_id", "deal_type", "closed_on", "points",
                                *ROLE_COLUMNS.values()).dropDuplicates(["deal_id"])
    roles = F.array(*[F.struct(F.lit(r).alias("role"), F.col(c).alias("staff_id"))
                      for r, c in ROLE_COLUMNS.items()])
    per_role = deals.select("deal_id", "deal_type", "closed_on", "points", F.inline(roles))
    shares = rule_intervals(tables.rate_rules, "role_share").select(
        F.col("code").alias("_code"), F.col("role").alias("_role"), F.col("value").alias("share"),
        "valid_from", "valid_to")
    cond = ((per_role["deal_type"] == shares["_code"]) & (per_role["role"] == shares["_role"])
            & _in_force(per_role["closed_on"]))
    return per_role.join(shares, cond, "left").select(
        "deal_id", "role", "staff_id", "closed_on",
        (F.col("points") * F.coalesce(F.col("share"), F.lit(0).cast("decimal(18,4)"))).alias("credit"))


def role_point_split_of(tables: Tables) -> DataFrame:
    """Credited points per staff member and fiscal quarter of the deal's closing."""
    return (
        role_credits(tables)
        .groupBy("staff_id", cal.fiscal_quarter("closed_on").alias("fiscal_quarter"))
        .agg(F.round(F.sum("credit"), 2).cast(T.DecimalType(18, 2)).alias("credited"))
    )


def role_point_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal points split over the four credited roles, per staff and quarter."""
    return role_point_split_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- attainment

def point_attainment_of(tables: Tables, quarters=TARGET_QUARTERS) -> DataFrame:
    """Deal points against quarterly and annual company targets."""
    spark = tables.spark
    actual = (
        tables.deals.select("deal_id", "closed_on", "points").dropDuplicates(["deal_id"])
        .groupBy(cal.fiscal_quarter("closed_on").alias("period")).agg(F.sum("points").alias("actual"))
    )
    target = (
        tables.rate_rules.filter(eq("rule_set", "points_target") & F.col("period").isNotNull())
        .groupBy("period").agg(F.max_by("value", "valid_from").alias("target"))
    )
    grid = spark.createDataFrame([(q, q.split("-")[0]) for q in quarters], "period string, year string")
    per_q = (grid.join(actual, "period", "left").join(target, "period", "left")
             .withColumn("actual", F.coalesce("actual", F.lit(0)).cast(T.DecimalType(18, 2)))
             .withColumn("target", F.col("target").cast(T.DecimalType(18, 2))))
    per_y = per_q.groupBy(F.col("year").alias("period")).agg(
        F.sum("actual").cast(T.DecimalType(18, 2)).alias("actual"),
        F.sum("target").cast(T.DecimalType(18, 2)).alias("target"))
    return per_q.select("period", "actual", "target").unionByName(per_y).withColumn(
        "attainment", ratio("actual", "target"))


def point_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly and annual point attainment against company targets."""
    return point_attainment_of(Tables(spark, source_dir))
