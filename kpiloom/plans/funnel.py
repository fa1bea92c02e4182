"""Funnel and settings-table reports.

Person- and company-level setting tables, counts at several grains, the
cohort lag between a setting and its originating interview, stage-to-stage
funnel yields, derived new/repeat flags, and approximate sketches for the
largest tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import BLOCKS, blocks_of, eq, filled, interview_held, ratio
from kpiloom.operators.dedup import current_proposals, first_by_order
from kpiloom.plans.productivity import (
    KEYS, Productivity, by_block, counted_deals, in_scope_settings, unique_interviews,
)
from kpiloom.sources.tables import Tables


# --------------------------------------------------------------------------- setting tables

def _scoped_settings_by_quarter(tables: Tables) -> DataFrame:
    return in_scope_settings(tables.settings).filter(F.col("set_at").isNotNull()).withColumn(
        "fiscal_quarter", cal.fiscal_quarter("set_at"))


def setting_persons_of(tables: Tables) -> DataFrame:
    """First in-scope setting of each candidate in each fiscal quarter."""
    carry = ["setting_id", "set_at", "channel", "kind", "hands", "interview_on"]
    return first_by_order(_scoped_settings_by_quarter(tables), ["candidate_id", "fiscal_quarter"],
                          ["set_at", "setting_id"], carry, count_as="settings_in_quarter")


def setting_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person-level settings table per candidate and fiscal quarter."""
    return setting_persons_of(Tables(spark, source_dir))


def setting_companies_of(tables: Tables) -> DataFrame:
    """First in-scope setting at each company in each fiscal quarter."""
    return first_by_order(_scoped_settings_by_quarter(tables), ["company_id", "fiscal_quarter"],
                          ["set_at", "setting_id"], ["setting_id", "set_at", "channel"],
                          count_as="settings_in_quarter")


def setting_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-level settings table per company and fiscal quarter."""
    return setting_companies_of(Tables(spark, source_dir))


def multi_grain_counts_of(tables: Tables) -> DataFrame:
    """In-scope settings per quarter and block as cases, distinct candidates and companies."""
    prod = Productivity(tables)
    agg = by_block(prod.setting_rows, [
        F.count(F.lit(1)).alias("cases"),
        F.count_distinct("candidate_id").alias("candidates"),
        F.count_distinct("company_id").alias("companies"),
    ])
    zeros = prod.grid.select(*KEYS, *[F.lit(0).cast("long").alias(c) for c in ("cases", "candidates", "companies")])
    return (zeros.unionByName(agg).groupBy(*KEYS)
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("cases", "candidates", "companies")]))


def multi_grain_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settings counted as cases, candidates and companies per quarter and block."""
    return multi_grain_counts_of(Tables(spark, source_dir))


# Buckets of the quarter lag between a setting and its originating interview.
LAG_BUCKETS = {0: "same_quarter", 1: "previous_quarter", 2: "two_quarters_back"}
OTHER_BUCKET = "unknown_or_matching"


def cohort_lag_of(tables: Tables) -> DataFrame:
    """In-scope settings per quarter, block, newness and interview-quarter lag bucket."""
    lag = cal.quarter_index("set_at") - cal.quarter_index("interview_on")
    bucket = F.lit(OTHER_BUCKET)
    for n, name in sorted(LAG_BUCKETS.items(), reverse=True):
        bucket = F.when(lag == n, F.lit(name)).otherwise(bucket)
    newness = (F.when(F.col("kind").isin(0, 1), "new").when(F.col("kind") == 2, "repeat")
               .otherwise("other"))
    rows = _scoped_settings_by_quarter(tables).select(
        "fiscal_quarter", F.explode(blocks_of("channel")).alias("block"),
        newness.alias("newness"), F.coalesce(bucket, F.lit(OTHER_BUCKET)).alias("bucket"))
    return rows.groupBy("fiscal_quarter", "block", "newness", "bucket").agg(
        F.count(F.lit(1)).alias("cases"))


def cohort_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settings bucketed by quarters since their originating interview."""
    return cohort_lag_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- funnel

FUNNEL_STAGES = ("interviews_held", "matchings", "proposals", "settings", "deals")


def funnel_yield_of(tables: Tables) -> DataFrame:
    """Volume of each ordered funnel stage per quarter, and its yield from the stage before."""
    prod = Productivity(tables)
    iv = unique_interviews(prod.reported(
        tables.interviews.select("interview_id", "held_at", "kind"), "held_at")).filter(interview_held())
    mt = prod.reported(tables.matchings.select("matching_id", "requested_at"), "requested_at").dropDuplicates(
        ["matching_id"])
    pr = current_proposals(tables.proposals, ["client_status", "client_status_at"]).filter(
        filled("client_status"))
    st = in_scope_settings(prod.reported(
        tables.settings.select("setting_id", "valid", "employment", "set_at"), "set_at"))
    dl = counted_deals(prod.reported(
        tables.deals.select("deal_id", "employment", "hands", "closed_on"), "closed_on"))
    sources = [(iv, "held_at"), (mt, "requested_at"), (pr, "client_status_at"), (st, "set_at"),
               (dl, "closed_on")]
    stacked = None
    for no, ((df, col), name) in enumerate(zip(sources, FUNNEL_STAGES), start=1):
        part = prod.dated(df.select(col), col).select("fiscal_quarter", F.lit(no).alias("stage_no"))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("fiscal_quarter", "stage_no").agg(F.count(F.lit(1)).alias("volume"))
    grid = tables.spark.createDataFrame(
        [(q, i + 1, s) for q in prod.quarters for i, s in enumerate(FUNNEL_STAGES)],
        "fiscal_quarter string, stage_no int, stage string")
    w = Window.partitionBy("fiscal_quarter").orderBy("stage_no")
    return (
        grid.join(counts, ["fiscal_quarter", "stage_no"], "left")
        .withColumn("volume", F.coalesce("volume", F.lit(0)).cast("long"))
        .withColumn("yield", ratio(F.col("volume"), F.lag("volume", 1).over(w)))
        .select("fiscal_quarter", "stage_no", "stage", "volume", "yield")
    )


def funnel_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per quarter: held interviews, matchings, proposals, settings and deals, with yields."""
    return funnel_yield_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- derived flags

REPEAT_GAP_MONTHS = 6


def derive_repeat_of(interviews: DataFrame, gap_months: int = REPEAT_GAP_MONTHS) -> DataFrame:
    """New, repeat or follow-up for each held interview from the candidate's history.

    A supplied kind of 1 or 2 wins.  Otherwise the candidate's first held
    interview is new, and a later one is a repeat when it is at least
    ``gap_months`` calendar months after the first or made by another
    interviewer, else a follow-up.  The first interview per candidate is a
    combinable ``min(struct)`` aggregate joined back on the candidate, so a
    candidate with very many interviews is not sorted in one task.
    """
    held = unique_interviews(interviews.select("interview_id", "candidate_id", "interviewer_id",
                                               "held_at", "kind")).filter(F.col("held_at").isNotNull())
    first = first_by_order(held, ["candidate_id"], ["held_at", "interview_id"],
                           ["interview_id", "held_at", "interviewer_id"]).select(
        "candidate_id", F.col("interview_id").alias("first_interview_id"),
        F.col("held_at").alias("_first_at"), F.col("interviewer_id").alias("_first_by"))
    joined = held.join(first, "candidate_id", "left")
    six_months_on = F.col("_first_at") + F.make_ym_interval(F.lit(0), F.lit(gap_months))
    later_repeat = ((F.col("held_at") >= six_months_on)
                    | ~F.col("interviewer_id").eqNullSafe(F.col("_first_by")))
    derived = (
        F.when(eq("kind", 1), "new").when(eq("kind", 2), "repeat")
        .when(F.col("interview_id") == F.col("first_interview_id"), "new")
        .when(later_repeat, "repeat").otherwise("follow_up")
    )
    return joined.select("interview_id", "candidate_id", "first_interview_id", derived.alias("derived"))


def derive_repeat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derived new / repeat / follow-up flag of every held interview."""
    return derive_repeat_of(Tables(spark, source_dir).interviews)


# --------------------------------------------------------------------------- sketches

# Size of the distinct-count sketch as a power of two.  Its standard error is 0.6%, so an estimate stays within 3%
# of the exact count with a wide margin.  A sketch starts small and grows with its group.
DISTINCT_BITS = 15
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_candidates_of(distributions: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Approximate distinct candidates reached per sender and month (HyperLogLog)."""
    return (
        distributions.filter(F.col("created_at").isNotNull() & F.col("sender_id").isNotNull())
        .groupBy(cal.month_start("created_at").alias("month"), "sender_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("candidate_id", bits)).alias("reached"))
    )


def approx_distinct_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct candidates per sender and month of the distribution table."""
    return approx_distinct_candidates_of(Tables(spark, source_dir).distributions)


def salary_quantiles_approx_of(deals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of base salary of counted deals per quarter and block."""
    rows = counted_deals(deals.select("deal_id", "employment", "hands", "closed_on", "channel", "base_salary"))
    rows = rows.filter(F.col("base_salary").isNotNull()).withColumn(
        "fiscal_quarter", cal.fiscal_quarter("closed_on"))
    q = F.percentile_approx(F.col("base_salary").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return by_block(rows, [F.count(F.lit(1)).alias("n"), q.alias("_q")]).select(
        *KEYS, "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def salary_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate base-salary quartiles of counted deals per quarter and block."""
    return salary_quantiles_approx_of(Tables(spark, source_dir).deals)


def candidate_channels(interviews: DataFrame) -> DataFrame:
    """Acquisition channel of each candidate: that of the candidate's earliest arranged interview.

    Ties on the arranged time go to the smallest interview id; the first row
    per candidate is a combinable ``min(struct)`` aggregate.
    """
    iv = unique_interviews(interviews.select("interview_id", "candidate_id", "channel", "set_at")).filter(
        F.col("set_at").isNotNull())
    return first_by_order(iv, ["candidate_id"], ["set_at", "interview_id"], ["channel"]).select(
        "candidate_id", F.col("channel").alias("candidate_channel"))


def channel_funnel_yield_of(tables: Tables) -> DataFrame:
    """Funnel stages per quarter and acquisition channel block, with stage-to-stage yields.

    Stages and their dates are those of ``funnel_yield``.  Held interviews,
    settings and deals carry their own channel; matchings take the channel
    of their candidate's earliest interview, and proposals that of the
    candidate of their matching.  Rows with no known channel count in the
    'total' block only.
    """
    prod = Productivity(tables)
    cand = candidate_channels(tables.interviews)
    iv = unique_interviews(prod.reported(
        tables.interviews.select("interview_id", "held_at", "kind", "channel"), "held_at")).filter(interview_held())
    mt = tables.matchings.select("matching_id", "candidate_id", "requested_at")
    mt_ch = prod.reported(mt, "requested_at").dropDuplicates(["matching_id"]).join(cand, "candidate_id", "left").select("requested_at", F.col("candidate_channel").alias("channel"))
    pr = current_proposals(tables.proposals, ["matching_id", "client_status", "client_status_at"]).filter(
        filled("client_status"))
    pr_ch = (pr.join(mt.select("matching_id", "candidate_id").dropDuplicates(["matching_id"]), "matching_id", "left")
             .join(cand, "candidate_id", "left")
             .select("client_status_at", F.col("candidate_channel").alias("channel")))
    st = in_scope_settings(prod.reported(
        tables.settings.select("setting_id", "valid", "employment", "set_at", "channel"), "set_at"))
    dl = counted_deals(prod.reported(
        tables.deals.select("deal_id", "employment", "hands", "closed_on", "channel"), "closed_on"))
    sources = [(iv, "held_at"), (mt_ch, "requested_at"), (pr_ch, "client_status_at"), (st, "set_at"),
               (dl, "closed_on")]
    stacked = None
    for no, (df, col) in enumerate(sources, start=1):
        part = prod.dated(df.select(col, "channel"), col).select(
            "fiscal_quarter", F.explode(blocks_of("channel")).alias("block"), F.lit(no).alias("stage_no"))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("fiscal_quarter", "block", "stage_no").agg(F.count(F.lit(1)).alias("volume"))
    grid = tables.spark.createDataFrame(
        [(q, b, i + 1, s) for q in prod.quarters for b in BLOCKS for i, s in enumerate(FUNNEL_STAGES)],
        "fiscal_quarter string, block string, stage_no int, stage string")
    w = Window.partitionBy("fiscal_quarter", "block").orderBy("stage_no")
    return (
        grid.join(counts, ["fiscal_quarter", "block", "stage_no"], "left")
        .withColumn("volume", F.coalesce("volume", F.lit(0)).cast("long"))
        .withColumn("yield", ratio(F.col("volume"), F.lag("volume", 1).over(w)))
        .select("fiscal_quarter", "block", "stage_no", "stage", "volume", "yield")
    )


def channel_funnel_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel stage volumes and yields per fiscal quarter and acquisition channel block."""
    return channel_funnel_yield_of(Tables(spark, source_dir))
