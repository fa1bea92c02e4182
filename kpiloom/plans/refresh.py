"""Scheduled daily refreshes of the smaller workbooks.

* ``kpi_update_refresh``: company-wide daily KPI counts (the KPI workbook).
* ``sales_productivity_refresh``: company-side (sales) agents' settings, deals
  and points per fiscal quarter.
* ``deal_unit_price_refresh``: closed-deal counts, points and unit price per
  quarter, block and deal type.
* ``job_site_data_refresh``: weekly funnel counts of the job-site
  (``career_site``) acquisition channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import blocks_of, channel_block, filled, interview_held
from kpiloom.operators.dedup import current_proposals
from kpiloom.operators.lookup import staff_current
from kpiloom.plans.productivity import counted_deals, exact_mean_2dp, in_scope_settings, unique_interviews
from kpiloom.sources.tables import Tables

JOB_SITE_CHANNEL = "career_site"


def _dated(df: DataFrame, col: str, kpi: str) -> DataFrame:
    return df.filter(F.col(col).isNotNull()).select(cal.day_of(col).alias("day"), F.lit(kpi).alias("kpi"))


def kpi_update_refresh_of(tables: Tables, days: cal.Days | None = None) -> DataFrame:
    """Per day and KPI: interviews arranged and held, matchings, proposals, settings, deals."""
    iv = unique_interviews(cal.within(tables.interviews.select("interview_id", "set_at", "held_at", "kind"),
                                      days, "set_at", "held_at"))
    parts = [
        _dated(iv, "set_at", "interviews_set"),
        _dated(iv.filter(interview_held()), "held_at", "interviews_held"),
        _dated(cal.within(tables.matchings.select("matching_id", "requested_at"), days, "requested_at")
               .dropDuplicates(["matching_id"]), "requested_at", "matchings"),
        _dated(current_proposals(tables.proposals, ["client_status", "client_status_at"])
               .filter(filled("client_status")), "client_status_at", "proposals"),
        _dated(in_scope_settings(cal.within(
            tables.settings.select("setting_id", "valid", "employment", "set_at"), days, "set_at")),
               "set_at", "settings"),
        _dated(counted_deals(cal.within(
            tables.deals.select("deal_id", "employment", "hands", "closed_on"), days, "closed_on")),
               "closed_on", "deals"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return cal.within(rows, days, "day").groupBy("day", "kpi").agg(F.count(F.lit(1)).alias("value"))


def kpi_update_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-wide daily KPI counts."""
    return kpi_update_refresh_of(Tables(spark, source_dir))


def sales_productivity_refresh_of(tables: Tables, days: cal.Days | None = None) -> DataFrame:
    """Per fiscal quarter and company-side agent: settings, deals and points of their settings."""
    st = in_scope_settings(cal.within(
        tables.settings.select("setting_id", "valid", "employment", "set_at", "company_agent_id"), days, "set_at"))
    st = st.filter(F.col("company_agent_id").isNotNull() & F.col("set_at").isNotNull())
    deals = (counted_deals(tables.deals.select("deal_id", "setting_id", "employment", "hands", "points"))
             .filter(F.col("setting_id").isNotNull())
             .groupBy("setting_id").agg(F.count(F.lit(1)).alias("_deals"), F.sum("points").alias("_points")))
    per_agent = (
        st.join(deals, "setting_id", "left")
        .groupBy(cal.fiscal_quarter("set_at").alias("fiscal_quarter"), F.col("company_agent_id").alias("staff_id"))
        .agg(F.count(F.lit(1)).alias("settings"),
             F.coalesce(F.sum("_deals"), F.lit(0)).cast("long").alias("deals"),
             F.coalesce(F.sum("_points"), F.lit(0)).cast("decimal(18,2)").alias("points"))
    )
    staff = staff_current(tables.staff_master).select("staff_id", "role", "team", "section")
    return (per_agent.join(staff, "staff_id", "left")
            .withColumn("close_rate", F.try_divide(F.col("deals").cast("double"), F.col("settings").cast("double"))))


def sales_productivity_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-side agents' settings, deals, points and close rate per quarter."""
    return sales_productivity_refresh_of(Tables(spark, source_dir))


def deal_unit_price_refresh_of(tables: Tables, days: cal.Days | None = None) -> DataFrame:
    """Per fiscal quarter, block and deal type: deals, points and points per deal."""
    dl = cal.within(tables.deals.select("deal_id", "closed_on", "channel", "deal_type", "points", "base_salary"),
                    days, "closed_on").dropDuplicates(["deal_id"])
    return (
        dl.select(cal.fiscal_quarter("closed_on").alias("fiscal_quarter"),
                  F.explode(blocks_of("channel")).alias("block"), "deal_type", "points", "base_salary")
        .groupBy("fiscal_quarter", "block", "deal_type")
        .agg(F.count(F.lit(1)).alias("deals"), F.sum("points").cast("decimal(18,2)").alias("points"),
             F.sum("base_salary").alias("_salary"), F.count("base_salary").alias("_salary_n"))
        .select("fiscal_quarter", "block", "deal_type", "deals", "points",
                exact_mean_2dp(F.col("points"), F.col("deals")).alias("unit_price"),
                exact_mean_2dp(F.col("_salary"), F.col("_salary_n")).alias("avg_base_salary"))
    )


def deal_unit_price_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed-deal unit prices per quarter, block and deal type."""
    return deal_unit_price_refresh_of(Tables(spark, source_dir))


def job_site_data_refresh_of(tables: Tables, days: cal.Days | None = None,
                             channel: str = JOB_SITE_CHANNEL) -> DataFrame:
    """Weekly interviews, settings and deals of one acquisition channel, per week slot."""
    on_channel = channel_block("channel") == channel
    iv = unique_interviews(cal.within(
        tables.interviews.select("interview_id", "channel", "set_at", "held_at", "kind"), days, "set_at", "held_at")
        .filter(on_channel))
    parts = [
        iv.select(F.col("set_at").alias("at"), F.lit("interviews_set").alias("kpi")),
        iv.filter(interview_held()).select(F.col("held_at").alias("at"), F.lit("interviews_held").alias("kpi")),
        in_scope_settings(cal.within(
            tables.settings.select("setting_id", "valid", "employment", "set_at", "channel"), days, "set_at"))
        .filter(on_channel).select(F.col("set_at").alias("at"), F.lit("settings").alias("kpi")),
        counted_deals(cal.within(
            tables.deals.select("deal_id", "employment", "hands", "closed_on", "channel"), days, "closed_on"))
        .filter(on_channel).select(F.col("closed_on").cast("timestamp_ntz").alias("at"), F.lit("deals").alias("kpi")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = (cal.within(rows.filter(F.col("at").isNotNull()), days, "at")
              .groupBy(cal.slot_start("at").alias("week_start"), "kpi").agg(F.count(F.lit(1)).alias("value")))
    return cal.with_slot_columns(counts).select("fiscal_year", "week_label", "week_start", "week_end", "kpi",
                                                "value")


def job_site_data_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly funnel counts of the job-site acquisition channel."""
    return job_site_data_refresh_of(Tables(spark, source_dir))
