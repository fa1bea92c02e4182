"""Weekly activity ("plan-do-check-act") report.

Thirteen activity counts over three routes - own (the agent's own
candidates), response (candidates who answered a job distribution) and
cross (other agents' candidates) - counted per owner and week slot, four
own-route conversion rates, and the plan-versus-actual report at person,
team, section and company level.

Every count is declared once in ``ROUTE_KPIS``; slot, month, day and roll-up
reports all aggregate the same ``counted_events`` long table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import OTHER, RESPONSE_TAG, SELF, eq, ratio
from kpiloom.operators.events import CountSpec, counted_events
from kpiloom.operators.lookup import staff_current
from kpiloom.sources.tables import Tables

# The 13 weekly activity counts, in report order.  Conditions are SQL over the
# source table's columns; ``<=>`` is null-safe equality, so ``NOT (x <=> v)``
# keeps blank cells, as a spreadsheet's "<>" criterion does.
_TAG, _SELF, _OTHER = f"'{RESPONSE_TAG}'", f"'{SELF}'", f"'{OTHER}'"
ROUTE_KPIS: tuple[CountSpec, ...] = (
    CountSpec("own_interviews", "interviews", "interview_id", "held_at", "interviewer_id", "kind <=> 1"),
    CountSpec("own_matchings", "matchings", "matching_id", "requested_at", "matcher_id",
              f"ownership <=> {_SELF} AND NOT (reason <=> {_TAG})"),
    CountSpec("own_approvals", "proposals", "proposal_id", "decided_at", "matcher_id",
              f"decision <=> 1 AND response_id IS NULL AND ownership <=> {_SELF}"),
    CountSpec("own_proposals", "proposals", "proposal_id", "client_status_at", "matcher_id",
              f"client_status IS NOT NULL AND response_id IS NULL AND ownership <=> {_SELF}"),
    CountSpec("own_settings", "settings", "setting_id", "set_at", "candidate_agent_id",
              f"response_marker IS NULL AND ownership <=> {_SELF}"),
    CountSpec("distribution_counts", "distributions", "distribution_id", "created_at", "sender_id"),
    CountSpec("responses", "proposals", "proposal_id", "decided_at", "matcher_id",
              "decision IS NOT NULL AND response_id IS NOT NULL"),
    CountSpec("response_proposals", "proposals", "proposal_id", "client_status_at", "matcher_id",
              "client_status IS NOT NULL AND response_id IS NOT NULL"),
    CountSpec("response_settings", "settings", "setting_id", "set_at", "candidate_agent_id",
              f"response_marker <=> {_TAG}"),
    CountSpec("cross_matchings", "matchings", "matching_id", "requested_at", "matcher_id",
              f"ownership <=> {_OTHER} AND NOT (reason <=> {_TAG})"),
    CountSpec("cross_approvals", "proposals", "proposal_id", "decided_at", "matcher_id",
              f"decision <=> 1 AND response_id IS NULL AND ownership <=> {_OTHER}"),
    CountSpec("cross_proposals", "proposals", "proposal_id", "client_status_at", "matcher_id",
              f"client_status IS NOT NULL AND response_id IS NULL AND ownership <=> {_OTHER}"),
    CountSpec("cross_settings", "settings", "setting_id", "set_at", "candidate_agent_id",
              f"ownership <=> {_OTHER}"),
)
ROUTE_NAMES = tuple(s.name for s in ROUTE_KPIS)

# What each count measures, per owner and week slot.
ROUTE_PURPOSES = {
    "own_interviews": "New first interviews held, per interviewer.",
    "own_matchings": "Matchings of the matcher's own candidates, not drawn by a response.",
    "own_approvals": "Company-agent approvals of the matcher's own proposals.",
    "own_proposals": "Own proposals actually put to the client.",
    "own_settings": "Main-negotiation settings from own proposals, per candidate agent.",
    "distribution_counts": "Job distributions sent, per sender.",
    "responses": "Decided proposals that came from a candidate's response to a distribution.",
    "response_proposals": "Proposals from a candidate response put to the client.",
    "response_settings": "Settings tagged as response-approved, per candidate agent.",
    "cross_matchings": "Matchings of other agents' candidates.",
    "cross_approvals": "Company-agent approvals of proposals for other agents' candidates.",
    "cross_proposals": "Proposals for other agents' candidates put to the client.",
    "cross_settings": "Settings of other agents' candidates, per candidate agent.",
}
ROUTE_BY_NAME = {s.name: s for s in ROUTE_KPIS}

# Own-route conversion rates: name -> (numerator KPI, denominator KPI).
OWN_RATES = {
    "approval_rate": ("own_approvals", "own_matchings"),
    "proposal_rate": ("own_proposals", "own_approvals"),
    "setting_rate": ("own_settings", "own_proposals"),
    "interview_setting_rate": ("own_settings", "own_interviews"),
}
OWN_RATE_INPUTS = ("own_interviews", "own_matchings", "own_approvals", "own_proposals", "own_settings")

# Span of the activity report: October 2025 (start of FY2026) to December 2026.
REPORT_FIRST_DAY = dt.date(2025, 10, 1)
REPORT_LAST_DAY = dt.date(2026, 12, 31)


def _specs(names: Sequence[str] | None) -> list[CountSpec]:
    return [ROUTE_BY_NAME[n] for n in (names or ROUTE_NAMES)]


def route_events(tables: Tables, names: Sequence[str] | None = None, extra: Sequence[str] = (),
                 sources: dict | None = None, days: cal.Days | Sequence[cal.Days] | None = None) -> DataFrame:
    """Counted rows ``(kpi, staff_id, at, id)`` of the named route KPIs."""
    return counted_events(tables, _specs(names), extra, sources, days)


def slot_counts(events: DataFrame) -> DataFrame:
    """``(kpi, staff_id, week_start, actual)`` with a non-zero count."""
    return (
        events.withColumn("week_start", cal.slot_start("at"))
        .groupBy("kpi", "staff_id", "week_start")
        .agg(F.count(F.lit(1)).alias("actual"))
    )


def route_counts(tables: Tables, name: str, days: cal.Days | None = None) -> DataFrame:
    """Counts of one route KPI per owner and week slot."""
    counts = slot_counts(route_events(tables, [name], days=days))
    return cal.with_slot_columns(counts, end=False).select(
        "staff_id", "fiscal_year", "week_label", "week_start", "actual"
    )


def _query(name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return route_counts(Tables(spark, source_dir), name)

    run.__name__ = name
    run.__doc__ = f"{ROUTE_PURPOSES[name]} Counted per owner and week slot."
    return run


own_interviews = _query("own_interviews")
own_matchings = _query("own_matchings")
own_approvals = _query("own_approvals")
own_proposals = _query("own_proposals")
own_settings = _query("own_settings")
distribution_counts = _query("distribution_counts")
responses = _query("responses")
response_proposals = _query("response_proposals")
response_settings = _query("response_settings")
cross_matchings = _query("cross_matchings")
cross_approvals = _query("cross_approvals")
cross_proposals = _query("cross_proposals")
cross_settings = _query("cross_settings")


# --------------------------------------------------------------------------- plans
# Plans are summed as exact integer cents (long) rather than as wide decimals,
# which keeps every aggregation on primitive values.

def _cents(col: str):
    return (F.col(col) * 100).cast("long")


def person_plans(plan_rows: DataFrame, kpis: Sequence[str]) -> DataFrame:
    """Person-level plan (in cents) per ``(kpi, staff_id, week_start)``; repeated rows add."""
    return (
        plan_rows.filter(eq("level", "person") & F.col("owner_id").isNotNull()
                         & F.col("kpi").isin(list(kpis)))
        .withColumn("week_start", cal.slot_start_from_label("fiscal_year", "period_label"))
        .filter(F.col("week_start").isNotNull()
                & (cal.fiscal_year("week_start") == F.col("fiscal_year")))
        .groupBy("kpi", F.col("owner_id").alias("staff_id"), "week_start")
        .agg(F.sum(_cents("planned")).alias("plan"))
    )


def group_plans(plan_rows: DataFrame, kpis: Sequence[str]) -> DataFrame:
    """Team and section plans (in cents) per ``(level, entity, kpi, week_start)``."""
    return (
        plan_rows.filter(F.col("level").isin("team", "section") & F.col("kpi").isin(list(kpis)))
        .withColumn("week_start", cal.slot_start_from_label("fiscal_year", "period_label"))
        .filter(F.col("week_start").isNotNull()
                & (cal.fiscal_year("week_start") == F.col("fiscal_year")))
        .groupBy("level", F.trim("owner_name").alias("entity"), "kpi", "week_start")
        .agg(F.sum(_cents("planned")).alias("own_plan"))
    )


def _rates(counts: DataFrame, keys: Sequence[str], nonzero_only: bool = False) -> DataFrame:
    """Rate rows ``(*keys, kpi, actual, plan)`` from count rows of the same keys.

    A missing count is 0, so a rate is 0 when only its numerator is missing
    and null when its denominator is 0.
    """
    sums = []
    for k in OWN_RATE_INPUTS:
        for side, col in (("a", "actual"), ("p", "plan")):
            total = F.sum(F.when(F.col("kpi") == k, F.col(col)))
            sums.append(F.coalesce(total, F.lit(0)).alias(f"{side}_{k}"))
    wide = counts.filter(F.col("kpi").isin(list(OWN_RATE_INPUTS))).groupBy(*keys).agg(*sums)
    if nonzero_only:
        any_count = F.lit(False)
        for k in OWN_RATE_INPUTS:
            any_count = any_count | (F.col(f"a_{k}") != 0) | (F.col(f"p_{k}") != 0)
        wide = wide.filter(any_count)
    rows = F.array(*[
        F.struct(F.lit(name).alias("kpi"),
                 ratio(F.col(f"a_{num}"), F.col(f"a_{den}")).alias("actual"),
                 ratio(F.col(f"p_{num}"), F.col(f"p_{den}")).alias("plan"))
        for name, (num, den) in OWN_RATES.items()
    ])
    return wide.select(*keys, F.inline(rows))


def own_conversion_rates_of(tables: Tables) -> DataFrame:
    """Own-route conversion rates per person and slot, actual and plan."""
    actual = slot_counts(route_events(tables, OWN_RATE_INPUTS)).select(
        "kpi", "staff_id", "week_start", "actual", F.lit(None).cast("long").alias("plan"))
    plan = person_plans(tables.plan_rows, OWN_RATE_INPUTS).select(
        "kpi", "staff_id", "week_start", F.lit(None).cast("long").alias("actual"), "plan")
    rates = _rates(actual.unionByName(plan), ["staff_id", "week_start"], nonzero_only=True)
    return cal.with_slot_columns(rates, end=False).select(
        "staff_id", "fiscal_year", "week_label", "week_start", "kpi",
        F.col("actual").cast("double"), F.col("plan").cast("double"))


def own_conversion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Own-route conversion rates per person and week slot (actual and plan)."""
    return own_conversion_rates_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- month and day views

def month_subtotal_of(tables: Tables) -> DataFrame:
    """Per owner, calendar month and KPI: the month's count (its slots add up to it)."""
    return (
        route_events(tables)
        .groupBy("staff_id", cal.month_start("at").alias("month"), "kpi")
        .agg(F.count(F.lit(1)).alias("actual"))
    )


def month_subtotal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly per-person totals of the 13 activity counts."""
    return month_subtotal_of(Tables(spark, source_dir))


def active_week_mean_of(tables: Tables, first: dt.date = REPORT_FIRST_DAY,
                        last: dt.date = REPORT_LAST_DAY) -> DataFrame:
    """Mean count per person, month and KPI over only the slots with activity.

    The person x month x KPI grid is generated by ``explode`` from the staff
    rows (months and KPIs are fixed lists), then combined with the slot counts
    by a union and one aggregation - no join and no cross product of tables.
    """
    months = cal.months(first, last)
    persons = tables.staff_master.filter(F.col("staff_id").isNotNull()).select("staff_id").distinct()
    grid = persons.select(
        "staff_id",
        F.explode(F.array(*[F.lit(m) for m in months])).alias("month"),
    ).select("staff_id", "month", F.explode(F.array(*[F.lit(k) for k in ROUTE_NAMES])).alias("kpi"),
             F.lit(None).cast("long").alias("n"), F.lit(True).alias("_grid"))
    slots = slot_counts(route_events(tables, days=cal.month_days(months))).select(
        "staff_id", cal.month_start("week_start").alias("month"), "kpi",
        F.col("actual").alias("n"), F.lit(False).alias("_grid"))
    return (
        grid.unionByName(slots)
        .groupBy("staff_id", "month", "kpi")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
             F.count_if(F.col("n") > 0).cast("int").alias("active_weeks"),
             F.max("_grid").alias("_grid"))
        .filter("_grid")
        .select("staff_id", "month", "kpi", "total", "active_weeks",
                ratio("total", "active_weeks").alias("mean_active"))
    )


def active_week_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person, month and KPI: mean count over the active week slots."""
    return active_week_mean_of(Tables(spark, source_dir))


def activity_daily_by_role_of(tables: Tables) -> DataFrame:
    """Daily counts company-wide ('all') and per staff role of the owner.

    Events are first reduced to ``(day, staff_id, kpi)`` counts, so the
    staff lookup joins an aggregate rather than every fact row.
    """
    daily = (
        route_events(tables)
        .groupBy(cal.day_of("at").alias("day"), "staff_id", "kpi")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    roles = staff_current(tables.staff_master).select("staff_id", "role")
    return (
        daily.join(roles, "staff_id", "left")
        .select("day", "kpi", "n",
                F.explode(F.array_compact(F.array(F.lit("all"), F.col("role")))).alias("role_group"))
        .groupBy("day", "role_group", "kpi")
        .agg(F.sum("n").cast("long").alias("actual"))
    )


def activity_daily_by_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily activity counts company-wide and per staff role."""
    return activity_daily_by_role_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- the report

# One actual (a_) and one plan (m_, in cents) column per count.
WIDE_COLUMNS = tuple(f"{side}_{k}" for side in ("a", "m") for k in ROUTE_NAMES)


def _in_span(starts: Sequence[dt.date]) -> Column:
    return F.col("week_start").between(F.lit(starts[0]), F.lit(starts[-1]))


def person_weeks(tables: Tables, starts: Sequence[dt.date]) -> DataFrame:
    """Every owner with every slot: staff_id, role, team, section, week_start and ``WIDE_COLUMNS``.

    Owners are the staff of the master, described by their first row there,
    and others with activity in the span, whose role is null.  The weeks of an
    owner that have rows, at most one per slot, are gathered in one row, which
    then gives all slots; so no table is read twice.
    """
    # The bound keeps older and later rows out of the dedup.
    events = route_events(tables, days=(starts[0], cal.slot_end_day(starts[-1]) + dt.timedelta(days=1)))
    counts = slot_counts(events).filter(_in_span(starts))
    plans = person_plans(tables.plan_rows, ROUTE_NAMES).filter(_in_span(starts))
    staff = staff_current(tables.staff_master).select("staff_id", "role", "team", "section")

    # The wide aggregate lists are written as SQL expressions: one expression
    # per column instead of a tree of column calls keeps the plan identical
    # and its construction cheap.
    weeks = (
        counts.select("staff_id", "week_start", "kpi", "actual")
        .unionByName(plans, allowMissingColumns=True)
        .groupBy("staff_id", "week_start")
        .agg(F.count("actual").alias("_active"),
             *[F.expr(f"coalesce(sum(CASE WHEN kpi = '{k}' THEN actual END), 0) AS a_{k}") for k in ROUTE_NAMES],
             *[F.expr(f"coalesce(sum(CASE WHEN kpi = '{k}' THEN plan END), 0) AS m_{k}") for k in ROUTE_NAMES])
    )
    owners = (
        weeks.select("staff_id", F.struct("week_start", *WIDE_COLUMNS).alias("week"),
                     (F.col("_active") > 0).alias("_listed"))
        .unionByName(staff.withColumn("_listed", F.lit(True)), allowMissingColumns=True)
        .groupBy("staff_id")
        .agg(*[F.max(c).alias(c) for c in ("role", "team", "section", "_listed")], F.collect_list("week").alias("weeks"))
        .filter("_listed")
    )
    slots = F.array(*[F.lit(s) for s in starts])
    own_week = F.get(F.filter("weeks", lambda week: week["week_start"] == F.col("week_start")), F.lit(0))
    return (
        owners.select("staff_id", "role", "team", "section", "weeks", F.explode(slots).alias("week_start"))
        .withColumn("week", own_week)
        .selectExpr("staff_id", "role", "team", "section", "week_start",
                    *[f"coalesce(week.{c}, 0) AS {c}" for c in WIDE_COLUMNS])
    )


def plan_versus_actual(members: DataFrame, own_plans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report rows per ``keys`` (with week_start) and KPI: the sums of ``members``, rates recomputed from them.

    ``own_plans`` (keys, kpi, own_plan in cents) replace the members' plans
    where a cell has any.
    """
    rolled = members.select(*keys, *WIDE_COLUMNS, F.lit(True).alias("_rolled"))
    cells = (
        rolled.unionByName(own_plans.select(*keys, "kpi", "own_plan"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("_rolled").alias("_rolled"),
             *[F.expr(f"sum({c}) AS {c}") for c in WIDE_COLUMNS],
             *[F.expr(f"sum(CASE WHEN kpi = '{k}' THEN own_plan END) AS o_{k}") for k in ROUTE_NAMES],
             *[F.expr(f"coalesce(max(kpi = '{k}'), false) AS h_{k}") for k in ROUTE_NAMES])
        .filter("_rolled")
    )

    def plan(k: str) -> str:
        return f"CASE WHEN h_{k} THEN o_{k} ELSE m_{k} END"

    def ratio_sql(num: str, den: str) -> str:
        return f"try_divide(CAST({num} AS DOUBLE), CAST({den} AS DOUBLE))"

    rows = [f"named_struct('kpi', '{k}', 'actual', CAST(a_{k} AS DOUBLE), "
            f"'plan', CAST({plan(k)} AS DOUBLE) / 100)" for k in ROUTE_NAMES]
    rows += [f"named_struct('kpi', '{name}', 'actual', {ratio_sql(f'a_{num}', f'a_{den}')}, "
             f"'plan', {ratio_sql(plan(num), plan(den))})" for name, (num, den) in OWN_RATES.items()]
    out = cal.with_slot_columns(cells.selectExpr(*keys, f"inline(array({', '.join(rows)}))"))
    return out.select(*[k for k in keys if k != "week_start"], "fiscal_year", "week_label", "week_start", "week_end",
                      "kpi", "actual", "plan")


def _level(name: str, entity: str | Column) -> Column:
    """An organisation level that a person belongs to; null without an entity."""
    entity = F.col(entity) if isinstance(entity, str) else entity
    return F.when(entity.isNotNull(), F.struct(F.lit(name).alias("level"), entity.alias("entity")))


def activity_report_of(tables: Tables, first: dt.date = REPORT_FIRST_DAY,
                       last: dt.date = REPORT_LAST_DAY) -> DataFrame:
    """Plan-versus-actual report per level, entity, week slot and KPI.

    Levels: person (every staff id of the master and every owner with
    activity, each with every slot and KPI), team and section (persons whose
    first master row names them) and company ('all', every owner).  Counts add
    up the levels; rates are recomputed from the summed counts.  A team or
    section uses its own plan rows for a slot and KPI when it has any, else
    the sum of its members' plans.
    """
    starts = cal.slot_starts(first, last)
    levels = F.array_compact(F.array(
        _level("person", F.col("staff_id").cast("string")), _level("team", "team"), _level("section", "section"),
        _level("company", F.lit("all"))))
    members = person_weeks(tables, starts).select("week_start", *WIDE_COLUMNS, F.inline(levels))
    own = group_plans(tables.plan_rows, ROUTE_NAMES).filter(_in_span(starts))
    return plan_versus_actual(members, own, ["level", "entity", "week_start"])


def role_plans(role_plan_rows: DataFrame) -> DataFrame:
    """Company-wide plans (in cents) per ``(role, kpi, week_start)``; repeated rows add."""
    return (
        role_plan_rows.filter(F.col("kpi").isin(list(ROUTE_NAMES)))
        .withColumn("week_start", cal.slot_start_from_label("fiscal_year", "period_label"))
        .filter(F.col("week_start").isNotNull() & (cal.fiscal_year("week_start") == F.col("fiscal_year")))
        .groupBy("role", "kpi", "week_start").agg(F.sum(_cents("planned")).alias("own_plan"))
    )


def activity_report_by_role_of(tables: Tables, first: dt.date = REPORT_FIRST_DAY,
                               last: dt.date = REPORT_LAST_DAY) -> DataFrame:
    """The report by staff role: company-wide and within each section and team that has the role.

    A person's role, section and team are those of the first master row;
    owners absent there have no role and count nowhere.  Company rows use the
    role's own plan rows for a slot and KPI when it has any; all others add
    their persons' plans.
    """
    starts = cal.slot_starts(first, last)
    levels = F.array_compact(F.array(
        _level("company", F.lit("all")), _level("section", "section"), _level("team", "team")))
    members = person_weeks(tables, starts).filter(F.col("role").isNotNull()).select(
        "role", "week_start", *WIDE_COLUMNS, F.inline(levels))
    own = role_plans(tables.table("role_plan_rows")).filter(_in_span(starts)).select(
        F.lit("company").alias("level"), F.lit("all").alias("entity"), "role", "week_start", "kpi", "own_plan")
    return plan_versus_actual(members, own, ["level", "entity", "role", "week_start"])


def activity_report_by_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly plan-versus-actual activity report by staff role, company-wide and per section and team."""
    return activity_report_by_role_of(Tables(spark, source_dir))


def activity_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly plan-versus-actual activity report at four organisation levels."""
    return activity_report_of(Tables(spark, source_dir))


def activity_plan_attainment_of(tables: Tables) -> DataFrame:
    """Plan attainment of the 13 activity counts per level, entity and week slot.

    ``variance = actual - plan`` and ``attainment = actual / plan`` (null when
    the plan is 0), from the same rows as the activity report.
    """
    counts = activity_report_of(tables).filter(F.col("kpi").isin(list(ROUTE_NAMES)))
    return counts.select(
        "level", "entity", "fiscal_year", "week_label", "week_start", "week_end", "kpi", "actual", "plan",
        (F.col("actual") - F.col("plan")).alias("variance"), ratio("actual", "plan").alias("attainment"))


def activity_plan_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual against plan with variance and attainment, per level, entity, slot and KPI."""
    return activity_plan_attainment_of(Tables(spark, source_dir))


def activity_role_weekly_of(tables: Tables) -> DataFrame:
    """The 13 activity counts per week slot, company-wide ('all') and per staff role of the owner.

    Counts are first reduced per owner and slot, so the role lookup joins an
    aggregate; an owner absent from the staff master counts in 'all' only.
    """
    counts = slot_counts(route_events(tables))
    roles = staff_current(tables.staff_master).select("staff_id", "role")
    rolled = (
        counts.join(roles, "staff_id", "left")
        .select("week_start", "kpi", "actual",
                F.explode(F.array_compact(F.array(F.lit("all"), F.col("role")))).alias("role_group"))
        .groupBy("week_start", "role_group", "kpi")
        .agg(F.sum("actual").cast("long").alias("actual"))
    )
    return cal.with_slot_columns(rolled).select(
        "fiscal_year", "week_label", "week_start", "week_end", "role_group", "kpi", "actual")


def activity_role_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly activity counts company-wide and per staff role, per week slot and KPI."""
    return activity_role_weekly_of(Tables(spark, source_dir))


# Shortfall from which on a person's week is worth a look in the weekly review.
ALERT_SHORTFALL = 2


def plan_variance_alerts_of(tables: Tables, threshold: int = ALERT_SHORTFALL) -> DataFrame:
    """Planned person-weeks whose own-route counts fall short of plan by more than ``threshold``."""
    plans = person_plans(tables.plan_rows, OWN_RATE_INPUTS)
    counts = slot_counts(route_events(tables, OWN_RATE_INPUTS))
    short = (
        plans.join(counts, ["kpi", "staff_id", "week_start"], "left")
        .withColumn("actual", F.coalesce("actual", F.lit(0)).cast("long"))
        .withColumn("plan", (F.col("plan").cast("decimal(20,0)") / 100).cast("decimal(18,2)"))
        .withColumn("shortfall", (F.col("plan") - F.col("actual")).cast("decimal(18,2)"))
        .filter(F.col("shortfall") > threshold)
    )
    return cal.with_slot_columns(short, end=False).select(
        "staff_id", "fiscal_year", "week_label", "week_start", "kpi", "actual", "plan", "shortfall")


def plan_variance_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person-weeks more than 2 short of plan on an own-route count, for the weekly review."""
    return plan_variance_alerts_of(Tables(spark, source_dir))
