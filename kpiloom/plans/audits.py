"""Audits: route assignment, period-end leaks, late rows and definition drift.

Each audit returns its findings as a table, so a discrepancy between two
reports can be explained by a query instead of a manual search.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import (
    OTHER, RESPONSE_TAG, SELF, blank, deal_in_scope, eq, filled, setting_in_scope,
)
from kpiloom.operators.dedup import current_proposals
from kpiloom.operators.events import CountSpec, counted_events
from kpiloom.plans.activity import REPORT_FIRST_DAY, REPORT_LAST_DAY, ROUTE_BY_NAME
from kpiloom.sources.tables import Tables


# --------------------------------------------------------------------------- routes

def _by_ownership(col: str = "ownership") -> Column:
    return F.when(eq(col, SELF), "own").when(eq(col, OTHER), "cross").otherwise("none")


def route_classify_of(tables: Tables) -> DataFrame:
    """Exactly one route per matching, proposal and setting: response first."""
    mt = tables.matchings.select("matching_id", "reason", "ownership").dropDuplicates(["matching_id"])
    pr = current_proposals(tables.proposals, ["response_id", "ownership"])
    st = tables.settings.select("setting_id", "response_marker", "ownership").dropDuplicates(["setting_id"])
    matchings = mt.select(F.lit("matchings").alias("source"), F.col("matching_id").alias("id"),
                          F.when(eq("reason", RESPONSE_TAG), "response").otherwise(_by_ownership()).alias("route"))
    proposals = pr.select(F.lit("proposals").alias("source"), F.col("proposal_id").alias("id"),
                          F.when(filled("response_id"), "response").otherwise(_by_ownership()).alias("route"))
    settings = st.select(
        F.lit("settings").alias("source"), F.col("setting_id").alias("id"),
        F.when(eq("response_marker", RESPONSE_TAG), "response")
        .when(eq("ownership", SELF) & blank("response_marker"), "own")
        .when(eq("ownership", OTHER), "cross").otherwise("none").alias("route"))
    return matchings.unionByName(proposals).unionByName(settings)


def route_classify(spark: SparkSession, source_dir: str) -> DataFrame:
    """The single route of every matching, proposal and setting."""
    return route_classify_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- period-end leak

# Dated sources audited for period-boundary effects, named 'table.column'.
LEAK_SOURCES = (
    CountSpec("interviews.held_at", "interviews", "interview_id", "held_at", None),
    CountSpec("matchings.requested_at", "matchings", "matching_id", "requested_at", None),
    CountSpec("proposals.decided_at", "proposals", "proposal_id", "decided_at", None),
    CountSpec("proposals.client_status_at", "proposals", "proposal_id", "client_status_at", None),
    CountSpec("settings.set_at", "settings", "setting_id", "set_at", None),
    CountSpec("distributions.created_at", "distributions", "distribution_id", "created_at", None),
)


def boundary_leak_audit_of(tables: Tables, first: dt.date = REPORT_FIRST_DAY,
                           last: dt.date = REPORT_LAST_DAY) -> DataFrame:
    """Rows per slot that an inclusive '<= end date' rule loses after midnight of the last day."""
    starts = cal.slot_starts(first, last)
    days = starts[0], cal.slot_end_day(starts[-1]) + dt.timedelta(days=1)
    events = counted_events(tables, LEAK_SOURCES, days=days).select(
        F.col("kpi").alias("source"), "at", cal.slot_start("at").alias("week_start"))
    events = events.filter(F.col("week_start").between(F.lit(starts[0]), F.lit(starts[-1])))
    end_midnight = cal.slot_end("week_start").cast("timestamp_ntz")
    counts = events.groupBy("source", "week_start").agg(
        F.count(F.lit(1)).alias("half_open"),
        F.count_if(F.col("at") <= end_midnight).alias("through_end"))
    grid = tables.spark.createDataFrame(
        [(s.name, w) for s in LEAK_SOURCES for w in starts], "source string, week_start date")
    return (
        grid.join(counts, ["source", "week_start"], "left")
        .select("source", "week_start", cal.slot_end("week_start").alias("week_end"),
                F.coalesce("half_open", F.lit(0)).cast("long").alias("half_open"),
                F.coalesce("through_end", F.lit(0)).cast("long").alias("through_end"))
        .withColumn("leaked", F.col("half_open") - F.col("through_end"))
    )


def boundary_leak_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source and week slot: rows lost by an inclusive end-date rule."""
    return boundary_leak_audit_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- late rows

LATE_SOURCES = tuple(s for s in LEAK_SOURCES if s.table != "proposals")
# The morning refresh after a week runs at 08:00 on the day after its last day.
PUBLISH_HOUR = 8


def late_row_restatement_of(tables: Tables) -> DataFrame:
    """Per source and slot: rows the morning refresh could count versus the final count."""
    events = counted_events(tables, LATE_SOURCES, extra=["loaded_at"]).select(
        F.col("kpi").alias("source"), "loaded_at", cal.slot_start("at").alias("week_start"))
    published_at = F.timestamp_add(
        "HOUR", F.lit(24 + PUBLISH_HOUR), cal.slot_end("week_start").cast("timestamp_ntz"))
    return (
        events.groupBy("source", "week_start")
        .agg(F.count_if(F.col("loaded_at") < published_at).alias("published_count"),
             F.count(F.lit(1)).alias("final_count"))
        .select("source", "week_start", cal.slot_end("week_start").alias("week_end"),
                "published_count", "final_count",
                (F.col("final_count") - F.col("published_count")).alias("late_rows"))
    )


def late_row_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-loaded rows per source and slot: final count minus the published count."""
    return late_row_restatement_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- definition drift

def _settings_routed() -> Column:
    return (ROUTE_BY_NAME["own_settings"].cond() | ROUTE_BY_NAME["response_settings"].cond()
            | ROUTE_BY_NAME["cross_settings"].cond())


def definition_drift_of(tables: Tables) -> DataFrame:
    """Rows one KPI definition includes and another omits, for five comparisons."""
    st = tables.settings.select("setting_id", "response_marker", "ownership", "valid",
                                "employment").dropDuplicates(["setting_id"])
    dl = tables.deals.select("deal_id", "employment", "hands").dropDuplicates(["deal_id"])
    comparisons = [
        ("response_vs_cross_settings", st, eq("response_marker", RESPONSE_TAG), eq("ownership", OTHER)),
        ("own_vs_response_settings", st, blank("response_marker") & eq("ownership", SELF),
         eq("response_marker", RESPONSE_TAG)),
        ("all_vs_routed_settings", st, F.lit(True), _settings_routed()),
        ("deal_scope", dl, deal_in_scope(), F.lit(True)),
        ("setting_scope", st, setting_in_scope(), eq("valid", 1)),
    ]
    out = None
    for name, df, a, b in comparisons:
        part = df.agg(F.count_if(a & b).alias("both"), F.count_if(a & ~b).alias("a_only"),
                      F.count_if(b & ~a).alias("b_only")).select(
            F.lit(name).alias("comparison"), F.col("both").cast("long"), F.col("a_only").cast("long"),
            F.col("b_only").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def definition_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlap and gaps between KPI definitions meant to be exclusive or equal."""
    return definition_drift_of(Tables(spark, source_dir))
