"""Whether there are enough interviewed, unplaced candidates for the company agents to match.

A candidate is in the pool for six months after a held interview, until a deal
closes.  The latest interview gives the section.  Each candidate's interviews
are reduced to one per day and gathered in one row, which then gives the
candidate's section at the end of each week.  Weeks are a fixed list.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import eq, filled, interview_held, ratio
from kpiloom.operators.lookup import staff_current
from kpiloom.sources.tables import Tables

POOL_MONTHS = 6
ALL_SECTIONS = "all"
WEEK_ENDS = tuple(dt.date(2025, 10, 5) + dt.timedelta(weeks=n) for n in range(65))  # Sundays to 27 December 2026


def _section_on(day: Column) -> Column:
    """The section whose pool a candidate is in on a day, from ``interviews`` and ``placed_on``; else null."""
    latest = F.array_max(F.filter("interviews", lambda interview: interview["day"] <= day))
    current = (day < F.add_months(latest["day"], POOL_MONTHS)) & F.coalesce(F.col("placed_on") > day, F.lit(True))
    return F.when(current, latest["section"])


def candidate_weeks(tables: Tables, weeks: Sequence[dt.date]) -> DataFrame:
    """Candidates in a pool at a week's end or a week before: week_end, section, before, matched."""
    held = tables.interviews.filter(interview_held() & filled("held_at")).groupBy(
        "candidate_id", cal.day_of("held_at").alias("day")).agg(
        F.max(F.struct("held_at", "interview_id", "section")).alias("last"))
    interviews = held.select("candidate_id", F.struct("day", F.col("last.section").alias("section")).alias("interview"))
    deals = tables.deals.groupBy("candidate_id").agg(F.min("closed_on").alias("placed_on"))
    matched = tables.matchings.select(
        "candidate_id", cal.closing_week_end("requested_at", "sunday").alias("matched_week"))
    each = (
        interviews.unionByName(deals, allowMissingColumns=True).unionByName(matched, allowMissingColumns=True)
        .groupBy("candidate_id")
        .agg(F.collect_list("interview").alias("interviews"), F.min("placed_on").alias("placed_on"),
             F.collect_set("matched_week").alias("matched_weeks"))
        .filter(F.size("interviews") > 0)
    )
    ends = F.explode(F.array(*[F.lit(week) for week in weeks]))
    week = F.col("week_end")
    return (
        each.select("*", ends.alias("week_end"))
        .select("week_end", _section_on(week).alias("section"), _section_on(F.date_sub(week, 7)).alias("before"),
                F.array_contains("matched_weeks", week).alias("matched"))
        .filter(filled("section") | filled("before"))
    )


def candidate_pool_balance_of(tables: Tables, weeks: Sequence[dt.date] = WEEK_ENDS) -> DataFrame:
    """Per week and section: candidates in the pool, those entered and departed, those matched, and company agents.

    A candidate who moves to another section departs from one pool and enters
    the other, so each pool is last week's pool plus entered minus departed.
    """
    def member(section: Column, now: Column, before: Column) -> Column:
        return F.struct(section.alias("section"), now.alias("now"), before.alias("before"))

    now, before = F.col("section"), F.col("before")
    stayed = now.eqNullSafe(before)
    pools = F.array_compact(F.array(
        member(F.lit(ALL_SECTIONS), filled(now), filled(before)),
        F.when(filled(now), member(now, F.lit(True), stayed)),
        F.when(filled(before) & ~stayed, member(before, F.lit(False), F.lit(True)))))
    counts = (
        candidate_weeks(tables, weeks).select("week_end", "matched", F.explode(pools).alias("in"))
        .groupBy("week_end", "in.section")
        .agg(F.count_if("in.now").alias("pool"), F.count_if(F.col("in.now") & ~F.col("in.before")).alias("entered"),
             F.count_if(~F.col("in.now") & F.col("in.before")).alias("departed"),
             F.count_if(F.col("in.now") & F.col("matched")).alias("matched"))
    )
    ends = F.array(*[F.lit(week) for week in weeks])
    agents = (
        staff_current(tables.staff_master).filter(eq("role", "company_agent"))
        .select("joined_on", "left_on", "section", F.explode(ends).alias("week_end"))
        .filter((F.col("joined_on") <= F.col("week_end"))
                & (F.col("left_on").isNull() | (F.col("left_on") >= F.col("week_end"))))
        .select("week_end", F.explode(F.array_compact(F.array(F.lit(ALL_SECTIONS), F.col("section")))).alias("section"))
        .groupBy("week_end", "section").agg(F.count(F.lit(1)).alias("company_agents"))
    )
    sections = tables.interviews.select("section").distinct().unionByName(
        tables.spark.range(1).select(F.lit(ALL_SECTIONS).alias("section")))
    keys = ["week_end", "section"]
    return (
        sections.select(F.explode(ends).alias("week_end"), "section")
        .join(counts, keys, "left").join(agents, keys, "left")
        .fillna(0, ["pool", "entered", "departed", "matched", "company_agents"])
        .select(*keys, "pool", "entered", "departed", "matched", "company_agents",
                ratio("pool", "company_agents").alias("pool_per_agent"))
    )


def candidate_pool_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly size and flow of each section's pool of unplaced candidates, against its company agents."""
    return candidate_pool_balance_of(Tables(spark, source_dir))
