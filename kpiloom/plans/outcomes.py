"""What became of matchings and candidates: single records followed through the funnel.

The funnel reports count each stage by itself.  The reports here follow each
record instead, so they show true conversion.

* ``matching_outcomes``: which matchings led to a proposal and to a setting,
  per matcher and quarter; many matchings without outcome were made for the
  count.
* ``response_route_yield``: which job distributions drew a response, and what
  it led to, per sender and quarter.
* ``interview_cohort_outcomes``: how far the candidates interviewed in a
  quarter came, by acquisition channel.
* ``recontact_candidates``: interviewed candidates whom nobody has contacted
  for months.

Rows are reduced to one per record, or per key and day, before they meet, so
a candidate or company with a third of all rows makes no large group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import BLOCKS, blocks_of, deal_in_scope, filled, interview_held, ratio, setting_in_scope
from kpiloom.operators.dedup import current_proposals
from kpiloom.plans.productivity import QUARTERS
from kpiloom.sources.tables import Tables


def _null(kind: str) -> Column:
    return F.lit(None).cast(kind)


# --------------------------------------------------------------------------- matchings

def credited_matchings(matchings: DataFrame, settings: DataFrame) -> DataFrame:
    """The matchings that in-scope settings are credited to: matching_id, each once.

    A setting belongs to the latest matching of its candidate and company
    requested on or before its day (then the greatest id).  As only the day
    counts, each side is first reduced to one row per candidate, company and
    day; the window then sorts the days of one pair, however many rows it had.
    """
    pair = ["candidate_id", "company_id"]
    requested = matchings.filter(filled("requested_at")).select(
        *pair, cal.day_of("requested_at").alias("day"), F.struct("requested_at", "matching_id").alias("matching"),
        F.lit(False).alias("is_set"))
    kind = requested.schema["matching"].dataType.simpleString()
    was_set = settings.filter(setting_in_scope() & filled("set_at")).select(
        *pair, cal.day_of("set_at").alias("day"), _null(kind).alias("matching"), F.lit(True).alias("is_set"))
    days = (requested.unionByName(was_set).dropna(subset=pair).groupBy(*pair, "day")
            .agg(F.max("matching").alias("matching"), F.max("is_set").alias("is_set")))
    latest = F.last("matching", ignorenulls=True).over(Window.partitionBy(*pair).orderBy("day"))
    return (days.withColumn("matching", latest).filter(F.col("is_set") & filled("matching"))
            .select("matching.matching_id").distinct())


def matching_outcomes_of(tables: Tables) -> DataFrame:
    """Per matcher and fiscal quarter: matchings, those proposed to a client and those that led to a setting.

    Matchings, proposals and credited settings meet in one group-by on the
    matching, which also drops copies.
    """
    matchings = tables.matchings.select("matching_id", "requested_at", "candidate_id", "company_id", "matcher_id")
    proposals = current_proposals(tables.proposals, ["matching_id", "client_status"]).filter(filled("client_status"))
    no, yes = F.lit(False), F.lit(True)
    rows = (
        matchings.select("matching_id", F.struct("matcher_id", "requested_at").alias("made"),
                         no.alias("proposed"), no.alias("set"))
        .unionByName(proposals.select("matching_id", yes.alias("proposed"), no.alias("set")), allowMissingColumns=True)
        .unionByName(credited_matchings(matchings, tables.settings)
                     .select("matching_id", no.alias("proposed"), yes.alias("set")), allowMissingColumns=True)
    )
    each = rows.groupBy("matching_id").agg(F.max("made").alias("made"), F.max("proposed").alias("proposed"),
                                           F.max("set").alias("set")).filter(filled("made"))
    return (
        each.groupBy("made.matcher_id", cal.fiscal_quarter("made.requested_at").alias("fiscal_quarter"))
        .agg(F.count(F.lit(1)).alias("matchings"), F.count_if("proposed").alias("proposed"),
             F.count_if("set").alias("with_setting"))
        .withColumn("proposal_rate", ratio("proposed", "matchings"))
        .withColumn("setting_rate", ratio("with_setting", "matchings"))
    )


def matching_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each matcher's matchings of a quarter led to: proposals and settings, with rates."""
    return matching_outcomes_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- distributions

def response_route_yield_of(tables: Tables) -> DataFrame:
    """Per sender and fiscal quarter: distributions, and those that led to a response, a proposal and a setting.

    A proposal led to a setting if the last in-scope setting of its candidate
    and company is not before the day it went to the client.
    """
    pair = ["candidate_id", "company_id"]
    last_set = tables.settings.filter(setting_in_scope()).groupBy(*pair).agg(
        F.max(cal.day_of("set_at")).alias("last_set_on"))
    pairs = tables.matchings.select("matching_id", *pair).dropDuplicates(["matching_id"])
    proposals = current_proposals(
        tables.proposals, ["matching_id", "response_id", "decision", "client_status", "client_status_at"])
    traced = (
        proposals.filter(filled("response_id")).join(pairs, "matching_id", "left").join(last_set, pair, "left")
        .select(F.col("response_id").alias("distribution_id"), filled("decision").alias("responded"),
                filled("client_status").alias("proposed"),
                (filled("client_status") & (F.col("last_set_on") >= cal.day_of("client_status_at"))).alias("set"))
    )
    sent = tables.distributions.select("distribution_id", F.struct("sender_id", "created_at").alias("sent"))
    each = sent.unionByName(traced, allowMissingColumns=True).groupBy("distribution_id").agg(
        *[F.max(c).alias(c) for c in ("sent", "responded", "proposed", "set")]).filter(filled("sent"))
    return (
        each.groupBy("sent.sender_id", cal.fiscal_quarter("sent.created_at").alias("fiscal_quarter"))
        .agg(F.count(F.lit(1)).alias("distributions"), F.count_if("responded").alias("responded"),
             F.count_if("proposed").alias("proposed"), F.count_if("set").alias("with_setting"))
        .withColumn("response_rate", ratio("responded", "distributions"))
        .withColumn("proposal_rate", ratio("proposed", "responded"))
        .withColumn("setting_rate", ratio("with_setting", "proposed"))
    )


def response_route_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each sender's job distributions of a quarter led to, with the conversion rates of the response route."""
    return response_route_yield_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- candidates

def candidate_histories(tables: Tables) -> DataFrame:
    """One row per candidate with a held interview, with what followed it.

    interviewed_at and channel of the first held interview; last_matched_on,
    last_proposed_on and last_closed_on; setting_days, the different days of
    in-scope settings.  A stage was reached after the interview exactly if its
    last day is not before it, so only the days of settings are kept as a
    list, which the calendar bounds.
    """
    interviews = tables.interviews.filter(interview_held()).select(
        "candidate_id", F.struct("held_at", "interview_id", "channel").alias("first"))
    # A proposal belongs to the candidate of its matching.
    proposed = current_proposals(tables.proposals, ["matching_id", "client_status", "client_status_at"]).filter(
        filled("client_status")).select("matching_id", cal.day_of("client_status_at").alias("proposed_on"))
    matched = (
        tables.matchings.select("matching_id", "candidate_id", cal.day_of("requested_at").alias("matched_on"))
        .unionByName(proposed, allowMissingColumns=True)
        .groupBy("matching_id").agg(F.max("candidate_id").alias("candidate_id"), F.max("matched_on").alias("matched_on"),
                                    F.max("proposed_on").alias("proposed_on")).drop("matching_id")
    )
    settings = tables.settings.filter(setting_in_scope()).select("candidate_id", cal.day_of("set_at").alias("set_on"))
    deals = tables.deals.filter(deal_in_scope()).select("candidate_id", "closed_on")
    rows = interviews
    for part in (matched, settings, deals):
        rows = rows.unionByName(part, allowMissingColumns=True)
    return (
        rows.filter(filled("candidate_id")).groupBy("candidate_id")
        .agg(F.min("first").alias("first"), F.max("matched_on").alias("last_matched_on"),
             F.max("proposed_on").alias("last_proposed_on"), F.max("closed_on").alias("last_closed_on"),
             F.collect_set("set_on").alias("setting_days"))
        .filter(filled("first"))
        .select("candidate_id", F.col("first.held_at").alias("interviewed_at"), "first.channel", "last_matched_on",
                "last_proposed_on", "last_closed_on", "setting_days")
    )


def interview_cohort_outcomes_of(tables: Tables) -> DataFrame:
    """Per quarter of the first held interview and channel block: how many candidates reached each stage.

    The median is exact: it is taken over counts per number of days.
    """
    first_day = cal.day_of("interviewed_at")
    set_on = F.array_min(F.filter("setting_days", lambda day: day >= first_day))
    cohort = candidate_histories(tables).select(
        cal.fiscal_quarter("interviewed_at").alias("fiscal_quarter"), F.explode(blocks_of("channel")).alias("block"),
        (F.col("last_matched_on") >= first_day).alias("matched"),
        (F.col("last_proposed_on") >= first_day).alias("proposed"),
        (F.col("last_closed_on") >= first_day).alias("closed"),
        F.date_diff(set_on, first_day).alias("days"))
    counts = cohort.groupBy("fiscal_quarter", "block").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if("matched").alias("matched"),
        F.count_if("proposed").alias("proposed"), F.count("days").alias("with_setting"),
        F.count_if("closed").alias("closed"), F.median("days").alias("median_days"))
    grid = tables.spark.createDataFrame([(q, b) for q in QUARTERS for b in BLOCKS], "fiscal_quarter string, block string")
    return (
        grid.join(counts, ["fiscal_quarter", "block"], "left")
        .fillna(0, ["candidates", "matched", "proposed", "with_setting", "closed"])
        .select("fiscal_quarter", "block", "candidates", "matched", "proposed", "with_setting", "closed",
                ratio("with_setting", "candidates").alias("setting_rate"),
                ratio("closed", "candidates").alias("close_rate"), "median_days")
    )


def interview_cohort_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the candidates first interviewed in a quarter came, in total and per acquisition channel."""
    return interview_cohort_outcomes_of(Tables(spark, source_dir))


# Day of the registered list, and how many months without contact put a candidate on it.
RECONTACT_AS_OF = dt.date(2026, 12, 15)
RECONTACT_MONTHS = 6


def recontact_candidates_of(tables: Tables, as_of: dt.date = RECONTACT_AS_OF,
                            months: int = RECONTACT_MONTHS) -> DataFrame:
    """Interviewed candidates without a contact in the last months and without a deal, with their last agent.

    Contacts are held interviews, matchings and settings of any kind.  Rows
    dated after ``as_of`` are ignored.
    """
    end = cal.ntz(as_of + dt.timedelta(days=1))
    interviews = tables.interviews.filter(interview_held() & (F.col("held_at") < end)).select(
        "candidate_id", F.col("held_at").alias("at"),
        F.struct("held_at", "interview_id", "interviewer_id", "channel").alias("last"))
    rows = interviews
    for table, date in ((tables.matchings, "requested_at"), (tables.settings, "set_at")):
        contacts = table.filter(F.col(date) < end).select("candidate_id", F.col(date).alias("at"))
        rows = rows.unionByName(contacts, allowMissingColumns=True)
    placed = tables.deals.filter(F.col("closed_on") < end).select("candidate_id", F.lit(True).alias("placed"))
    return (
        rows.unionByName(placed, allowMissingColumns=True).filter(filled("candidate_id")).groupBy("candidate_id")
        .agg(F.max("at").alias("at"), F.max("last").alias("last"), F.max("placed").alias("placed"))
        .filter(filled("last") & F.col("placed").isNull()
                & (cal.day_of("at") <= F.add_months(F.lit(as_of), -months)))
        .select("candidate_id", cal.day_of("at").alias("last_contact_on"),
                cal.day_of("last.held_at").alias("last_interview_on"), F.col("last.interviewer_id").alias("agent_id"),
                F.lower(F.trim("last.channel")).alias("channel"))
    )


def recontact_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidates due for renewed contact on 2026-12-15: interviewed, not placed, not contacted for six months."""
    return recontact_candidates_of(Tables(spark, source_dir))
