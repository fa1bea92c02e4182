"""Productivity report: 42 KPIs per fiscal quarter, as a total and per channel.

The report has a 'total' block and one block per acquisition channel
(``criteria.CHANNELS``).  A row whose channel is null or unknown counts in
the total only, so channel blocks need not add up to the total.

Evaluation plan
    Each source table is aggregated once per ``(fiscal_quarter, block)``:
    interviews (arranged and held in one pass), in-scope settings (as cases,
    and the first one per candidate and per company in each quarter, from the
    same pass), and counted deals.  Blocks come from exploding each
    row into ``['total', channel]`` before a partially aggregated group-by,
    so a channel holding a third of all rows is combined map-side.  The
    small aggregates are stacked with a zero row per ``quarter x block`` cell
    and combined by one group-by (no joins); all 42 KPIs are then column
    expressions over that one row per cell.

Same business day
    With ``as_of`` set, every dated row is kept only when its business-day
    ordinal within its fiscal quarter is at most that of ``as_of`` in its
    own quarter; person and company rows are chosen after the cut and
    headcount is not cut.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import (
    AGENT_ROLES, BLOCKS, TOTAL_BLOCK, block_no, blocks_of, deal_in_scope, interview_held, is_in,
    setting_in_scope,
)
from kpiloom.operators.business_days import business_calendar, cut_at_same_business_day
from kpiloom.operators.dedup import first_by_order
from kpiloom.operators.lookup import staff_current
from kpiloom.sources.tables import Tables

# Quarters of the report: FY2026-Q1 (October-December 2025) to FY2027-Q1.
FIRST_QUARTER, LAST_QUARTER = "FY2026-Q1", "FY2027-Q1"
QUARTERS = tuple(cal.quarter_labels(FIRST_QUARTER, LAST_QUARTER))

# The 42 KPIs as (query, column), in report order.
REPORT_KPIS: tuple[tuple[str, str], ...] = (
    ("kpi_headcount", "headcount"),
    ("kpi_interviews_set", "interviews_set"), ("kpi_interviews_set", "per_agent"),
    ("kpi_interviews_held", "held"), ("kpi_interviews_held", "per_agent"),
    ("kpi_interviews_held", "new"), ("kpi_interviews_held", "repeat"),
    ("kpi_setting_cases", "cases"), ("kpi_setting_cases", "per_agent"),
    ("kpi_setting_cases", "new"), ("kpi_setting_cases", "repeat"), ("kpi_setting_cases", "single"),
    ("kpi_setting_cases", "dual"), ("kpi_setting_cases", "from_quarter_interviews"),
    ("kpi_setting_persons", "persons"), ("kpi_setting_persons", "per_agent"),
    ("kpi_setting_persons", "new"), ("kpi_setting_persons", "repeat"),
    ("kpi_setting_persons", "single"), ("kpi_setting_persons", "from_quarter_interviews"),
    ("kpi_same_quarter_share", "share"),
    ("kpi_setting_companies", "companies"), ("kpi_setting_companies", "per_agent"),
    ("kpi_setting_rates", "case_rate"), ("kpi_setting_rates", "new_case_rate"),
    ("kpi_setting_rates", "person_rate"), ("kpi_setting_rates", "new_person_rate"),
    ("kpi_cases_per_person", "all"), ("kpi_cases_per_person", "new"),
    ("kpi_cases_per_person", "repeat"),
    ("kpi_deals", "deals"), ("kpi_deals", "per_agent"), ("kpi_deals", "new"),
    ("kpi_deals", "repeat"), ("kpi_deals", "single"), ("kpi_deals", "dual"),
    ("kpi_close_rates", "all"), ("kpi_close_rates", "new"), ("kpi_close_rates", "repeat"),
    ("kpi_close_rates", "single"), ("kpi_close_rates", "dual"),
    ("kpi_avg_base_salary", "avg_base_salary"),
)
KPI_NAMES = tuple(f"{q}.{c}" for q, c in REPORT_KPIS)

# Count columns that add up across channel blocks (per-agent ratios excluded).
ADDITIVE_KPIS = tuple(
    f"{q}.{c}" for q, c in REPORT_KPIS
    if q in ("kpi_interviews_set", "kpi_interviews_held", "kpi_setting_cases", "kpi_setting_persons",
             "kpi_setting_companies", "kpi_deals") and c != "per_agent"
)

KEYS = ["fiscal_quarter", "block"]


# --------------------------------------------------------------------------- scoped sources

def unique_interviews(interviews: DataFrame) -> DataFrame:
    return interviews.dropDuplicates(["interview_id"])


def in_scope_settings(settings: DataFrame) -> DataFrame:
    """Counted settings, each once: valid and not part-time (null employment passes)."""
    return settings.filter(setting_in_scope()).dropDuplicates(["setting_id"])


def counted_deals(deals: DataFrame) -> DataFrame:
    """Counted deals, each once: not part-time (null passes) and hands not 0."""
    return deals.filter(deal_in_scope()).dropDuplicates(["deal_id"])


def by_block(df: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per ``(fiscal_quarter, block)``; each row counts in 'total' and its channel."""
    return df.withColumn("block", F.explode(blocks_of("channel"))).groupBy(*KEYS).agg(*aggs)


def _sql_aggs(*exprs: str) -> list[Column]:
    return [F.expr(e) for e in exprs]


def exact_mean_2dp(total: Column, n: Column) -> Column:
    """``total / n`` rounded half up to 2 decimals, exactly, for totals in cents.

    Integer arithmetic on cents avoids rounding twice; null when ``n`` is 0.
    """
    cents = (total * 100).cast("long")
    q = F.floor(cents / n).cast("long")
    r = cents - q * n
    rounded = q + F.when(r * 2 >= n, 1).otherwise(0)
    return F.when(n > 0, (rounded.cast("decimal(20,0)") / 100).cast(T.DecimalType(18, 2)))


class Productivity:
    """The productivity KPIs of one set of tables, quarters and as-of date."""

    def __init__(self, tables: Tables, quarters: Sequence[str] = QUARTERS, as_of: dt.date | None = None):
        self.tables = tables
        self.spark = tables.spark
        self.quarters = list(quarters)
        self.bounds = [cal.quarter_bounds(q) for q in self.quarters]
        self.first = min(first for first, _ in self.bounds)
        self.last = max(last for _, last in self.bounds)
        self.as_of = as_of

    # ------------------------------------------------------------------ helpers

    @cached_property
    def calendar(self) -> DataFrame:
        return business_calendar(self.tables.holidays, self.first, self.last, self.as_of)

    def reported(self, df: DataFrame, *date_cols: str) -> DataFrame:
        """Rows with any of the dates inside the report quarters.

        Copies of a row are identical, so this comes before they are dropped and reaches the scan.
        """
        return cal.within(df, (self.first, self.last + dt.timedelta(days=1)), *date_cols)

    def dated(self, df: DataFrame, date_col: str) -> DataFrame:
        """Rows dated inside the report quarters (and the as-of cut), with their quarter."""
        df = self.reported(df.filter(F.col(date_col).isNotNull()), date_col)
        if self.as_of is not None:
            df = cut_at_same_business_day(df, date_col, self.calendar)
        return self.in_periods(df, date_col)

    def in_periods(self, df: DataFrame, date_col: str) -> DataFrame:
        """Rows with the quarter of their date."""
        return df.withColumn("fiscal_quarter", cal.fiscal_quarter(date_col))

    def same_period(self, date_col: str) -> Column:
        """Whether another date of a row lies in the row's quarter (false when unknown)."""
        return F.coalesce(cal.fiscal_quarter(date_col) == F.col("fiscal_quarter"), F.lit(False))

    @cached_property
    def grid(self) -> DataFrame:
        """Every report quarter with every block (a bounded constant table)."""
        rows = [(q, b) for q in self.quarters for b in BLOCKS]
        return self.spark.createDataFrame(rows, "fiscal_quarter string, block string")

    # ------------------------------------------------------------------ base aggregates
    # Each base is a partial aggregate per (fiscal_quarter, block) with its own
    # measure columns; ``measures`` combines any subset of them in one group-by.

    def headcount_rows(self) -> DataFrame:
        """Distinct agents in the counted roles employed during each quarter (per quarter)."""
        staff = staff_current(self.tables.staff_master).filter(is_in("role", AGENT_ROLES))
        periods = F.array(*[
            F.struct(F.lit(q).alias("fiscal_quarter"), F.lit(a).alias("q_first"), F.lit(b).alias("q_last"))
            for q, (a, b) in zip(self.quarters, self.bounds)
        ])
        return (
            staff.select("staff_id", "joined_on", "left_on", F.inline(periods))
            .filter((F.col("joined_on") <= F.col("q_last"))
                    & (F.col("left_on").isNull() | (F.col("left_on") >= F.col("q_first"))))
            .groupBy("fiscal_quarter").agg(F.count_distinct("staff_id").alias("hc"))
        )

    def base_headcount(self) -> DataFrame:
        """Headcount repeated on every block: it divides channel blocks too."""
        return self.headcount_rows().select(
            "fiscal_quarter", F.explode(F.array(*[F.lit(b) for b in BLOCKS])).alias("block"), "hc")

    # Each count of the report: the rows of its source that it counts.
    COUNTS = {
        "interviews": {"iv_set": "NOT held", "iv_held": "held", "iv_new": "held AND kind <=> 1",
                       "iv_repeat": "held AND kind <=> 2"},
        "cases": {"sc_cases": "true", "sc_new": "kind IN (0, 1)", "sc_repeat": "kind <=> 2",
                  "sc_single": "hands <=> 1", "sc_dual": "hands <=> 2", "sc_fromq": "_same_q"},
        "persons": {"sp_persons": "true", "sp_new": "NOT (kind <=> 2)", "sp_repeat": "kind <=> 2",
                    "sp_single": "hands <=> 1", "sp_fromq": "_same_q"},
        "companies": {"co_companies": "true"},
        "deals": {"dl_deals": "true", "dl_new": "NOT (kind <=> 2)", "dl_repeat": "kind <=> 2",
                  "dl_single": "hands <=> 1", "dl_dual": "hands <=> 2"},
    }

    def interview_rows(self) -> DataFrame:
        """Interviews as arranged (by set_at) and as held (by held_at), in one pass."""
        iv = unique_interviews(self.reported(self.tables.interviews.select(
            "interview_id", "channel", "set_at", "held_at", "kind"), "set_at", "held_at"))
        dates = F.array_compact(F.array(
            F.struct(F.col("set_at").alias("at"), F.lit(False).alias("held")),
            F.when(interview_held(), F.struct(F.col("held_at").alias("at"), F.lit(True).alias("held")))))
        return self.dated(iv.select("interview_id", "channel", "kind", F.inline(dates)), "at")

    def base_interviews(self) -> DataFrame:
        return by_block(self.interview_rows(), self._counts("interviews"))

    def _counts(self, source: str, *more: str) -> list[Column]:
        return _sql_aggs(*[f"count_if({rows}) AS {name}" for name, rows in self.COUNTS[source].items()], *more)

    @cached_property
    def setting_rows(self) -> DataFrame:
        """In-scope settings dated in the report (and cut), with their quarter."""
        cols = ["setting_id", "candidate_id", "company_id", "channel", "kind", "hands",
                "interview_on", "set_at", "valid", "employment"]
        return self.dated(in_scope_settings(self.reported(self.tables.settings.select(*cols), "set_at")), "set_at")

    # What a setting counts as, and the key that counts once per quarter.
    SETTING_GRAINS = {"cases": "setting_id", "persons": "candidate_id", "companies": "company_id"}

    def setting_firsts(self, grains: Sequence[str]) -> DataFrame:
        """Settings as cases, once per candidate and once per company, from one scan and one reduction.

        Per key and quarter the earliest setting counts (then the smallest id), which drops copies too.
        """
        cols = ["setting_id", "candidate_id", "company_id", "channel", "kind", "hands",
                "interview_on", "set_at", "valid", "employment"]
        rows = self.dated(self.reported(self.tables.settings.select(*cols), "set_at").filter(setting_in_scope()),
                          "set_at")
        keys = F.array(*[F.struct(F.lit(grain).alias("grain"), F.col(self.SETTING_GRAINS[grain]).alias("_key"))
                         for grain in grains])
        return first_by_order(
            rows.withColumn("_same_q", self.same_period("interview_on")).select("*", F.inline(keys)),
            ["grain", "_key", "fiscal_quarter"], ["set_at", "setting_id"],
            ["setting_id", "channel", "kind", "hands", "_same_q"])

    def base_settings(self, grains: Sequence[str]) -> DataFrame:
        return by_block(self.setting_firsts(grains), _sql_aggs(*[
            f"count_if(grain = '{grain}' AND {rows}) AS {name}"
            for grain in grains for name, rows in self.COUNTS[grain].items()]))

    @cached_property
    def deal_rows(self) -> DataFrame:
        cols = ["deal_id", "channel", "kind", "hands", "employment", "closed_on", "base_salary"]
        return self.dated(counted_deals(self.reported(self.tables.deals.select(*cols), "closed_on")), "closed_on")

    def base_deals(self) -> DataFrame:
        return by_block(self.deal_rows, self._counts(
            "deals", "sum(base_salary) AS dl_salary_total", "count(base_salary) AS dl_salary_n"))

    BASES = ("headcount", "interviews", "cases", "persons", "companies", "deals")

    def measures(self, bases) -> DataFrame:
        """The named bases on the full quarter x block grid, in one row per cell.

        The bases and a zero row per grid cell are stacked with ``unionByName``
        and combined by a single group-by - no joins.  Missing counts are 0.
        """
        grains = [b for b in bases if b in self.SETTING_GRAINS]
        frames = [getattr(self, f"base_{b}")() for b in bases if b not in grains]
        frames += [self.base_settings(grains)] if grains else []
        stacked = self.grid.select(*KEYS, F.lit(True).alias("_grid"))
        for f in frames:
            stacked = stacked.unionByName(f, allowMissingColumns=True)
        cols = [c for f in frames for c in f.columns if c not in KEYS]
        aggs = [F.expr(f"sum({c}) AS {c}" if c == "dl_salary_total" else f"coalesce(sum({c}), 0) AS {c}")
                for c in cols]
        out = (stacked.groupBy(*KEYS).agg(F.max("_grid").alias("_grid"), *aggs)
               .filter(F.col("_grid")).drop("_grid"))
        if "deals" in bases:
            out = out.withColumn("dl_avg_salary",
                                 exact_mean_2dp(F.col("dl_salary_total"), F.col("dl_salary_n")))
        return out

    # ------------------------------------------------------------------ KPI definitions

    # Every KPI as a SQL expression over the measure columns (``dl_avg_salary`` is
    # added by ``measures`` with the exact half-up mean); rates are null on a 0 denominator.
    KPI_EXPRESSIONS = {
        ("kpi_headcount", "headcount"): "hc",
        ("kpi_interviews_set", "interviews_set"): "iv_set",
        ("kpi_interviews_set", "per_agent"): "try_divide(CAST(iv_set AS DOUBLE), CAST(hc AS DOUBLE))",
        ("kpi_interviews_held", "held"): "iv_held",
        ("kpi_interviews_held", "per_agent"): "try_divide(CAST(iv_held AS DOUBLE), CAST(hc AS DOUBLE))",
        ("kpi_interviews_held", "new"): "iv_new",
        ("kpi_interviews_held", "repeat"): "iv_repeat",
        ("kpi_setting_cases", "cases"): "sc_cases",
        ("kpi_setting_cases", "per_agent"): "try_divide(CAST(sc_cases AS DOUBLE), CAST(hc AS DOUBLE))",
        ("kpi_setting_cases", "new"): "sc_new",
        ("kpi_setting_cases", "repeat"): "sc_repeat",
        ("kpi_setting_cases", "single"): "sc_single",
        ("kpi_setting_cases", "dual"): "sc_dual",
        ("kpi_setting_cases", "from_quarter_interviews"): "sc_fromq",
        ("kpi_setting_persons", "persons"): "sp_persons",
        ("kpi_setting_persons", "per_agent"): "try_divide(CAST(sp_persons AS DOUBLE), CAST(hc AS DOUBLE))",
        ("kpi_setting_persons", "new"): "sp_new",
        ("kpi_setting_persons", "repeat"): "sp_repeat",
        ("kpi_setting_persons", "single"): "sp_single",
        ("kpi_setting_persons", "from_quarter_interviews"): "sp_fromq",
        ("kpi_same_quarter_share", "share"): "try_divide(CAST(sp_fromq AS DOUBLE), CAST(iv_new AS DOUBLE))",
        ("kpi_setting_companies", "companies"): "co_companies",
        ("kpi_setting_companies", "per_agent"): "try_divide(CAST(co_companies AS DOUBLE), CAST(hc AS DOUBLE))",
        ("kpi_setting_rates", "case_rate"): "try_divide(CAST(sc_cases AS DOUBLE), CAST(iv_set AS DOUBLE))",
        ("kpi_setting_rates", "new_case_rate"): "try_divide(CAST(sc_new AS DOUBLE), CAST(iv_set AS DOUBLE))",
        ("kpi_setting_rates", "person_rate"): "try_divide(CAST(sp_persons AS DOUBLE), CAST(iv_set AS DOUBLE))",
        ("kpi_setting_rates", "new_person_rate"): "try_divide(CAST(sp_new AS DOUBLE), CAST(iv_set AS DOUBLE))",
        ("kpi_cases_per_person", "all"): "try_divide(CAST(sc_cases AS DOUBLE), CAST(sp_persons AS DOUBLE))",
        ("kpi_cases_per_person", "new"): "try_divide(CAST(sc_new AS DOUBLE), CAST(sp_new AS DOUBLE))",
        ("kpi_cases_per_person", "repeat"): "try_divide(CAST(sc_repeat AS DOUBLE), CAST(sp_repeat AS DOUBLE))",
        ("kpi_deals", "deals"): "dl_deals",
        ("kpi_deals", "per_agent"): "try_divide(CAST(dl_deals AS DOUBLE), CAST(hc AS DOUBLE))",
        ("kpi_deals", "new"): "dl_new",
        ("kpi_deals", "repeat"): "dl_repeat",
        ("kpi_deals", "single"): "dl_single",
        ("kpi_deals", "dual"): "dl_dual",
        ("kpi_close_rates", "all"): "try_divide(CAST(dl_deals AS DOUBLE), CAST(sc_cases AS DOUBLE))",
        ("kpi_close_rates", "new"): "try_divide(CAST(dl_new AS DOUBLE), CAST(sc_new AS DOUBLE))",
        ("kpi_close_rates", "repeat"): "try_divide(CAST(dl_repeat AS DOUBLE), CAST(sc_repeat AS DOUBLE))",
        ("kpi_close_rates", "single"): "try_divide(CAST(dl_single AS DOUBLE), CAST(sc_single AS DOUBLE))",
        ("kpi_close_rates", "dual"): "try_divide(CAST(dl_dual AS DOUBLE), CAST(sc_dual AS DOUBLE))",
        ("kpi_avg_base_salary", "avg_base_salary"): "dl_avg_salary",
    }

    # Bases each KPI query reads.
    QUERY_BASES = {
        "kpi_headcount": ("headcount",),
        "kpi_interviews_set": ("interviews", "headcount"),
        "kpi_interviews_held": ("interviews", "headcount"),
        "kpi_setting_cases": ("cases", "headcount"),
        "kpi_setting_persons": ("persons", "headcount"),
        "kpi_same_quarter_share": ("persons", "interviews"),
        "kpi_setting_companies": ("companies", "headcount"),
        "kpi_setting_rates": ("cases", "persons", "interviews"),
        "kpi_cases_per_person": ("cases", "persons"),
        "kpi_deals": ("deals", "headcount"),
        "kpi_close_rates": ("deals", "cases"),
        "kpi_avg_base_salary": ("deals",),
    }

    def kpi_query(self, name: str) -> DataFrame:
        """One KPI query: its columns per quarter and block (headcount: total block only)."""
        cols = [f"{self.KPI_EXPRESSIONS[(q, col)]} AS `{col}`" for q, col in REPORT_KPIS if q == name]
        out = self.measures(self.QUERY_BASES[name])
        if name == "kpi_headcount":
            out = out.filter(F.col("block") == TOTAL_BLOCK)
        return out.selectExpr(*KEYS, *cols)

    def report(self) -> DataFrame:
        """Long form: one row per quarter, block and KPI (headcount in 'total' only)."""
        entries = ", ".join(
            f"named_struct('kpi', '{q}.{c}', 'kpi_no', {i + 1}, "
            f"'value', CAST({self.KPI_EXPRESSIONS[(q, c)]} AS DOUBLE))"
            for i, (q, c) in enumerate(REPORT_KPIS))
        return (
            self.measures(self.BASES).selectExpr(*KEYS, f"inline(array({entries}))")
            .filter((F.col("block") == TOTAL_BLOCK) | (F.col("kpi") != KPI_NAMES[0]))
            .select("fiscal_quarter", "block", block_no("block").alias("block_no"), "kpi",
                    F.col("kpi_no").cast("int"), "value")
        )

    def counted_rows(self) -> DataFrame:
        """The rows behind the report's counts: source, id, fiscal_quarter, and the blocks and kpis they count in."""
        names = {measure: f"{query}.{column}" for (query, column), measure in self.KPI_EXPRESSIONS.items()}
        settings = self.setting_firsts([*self.SETTING_GRAINS])
        sources = {"interviews": (self.interview_rows(), "interview_id"), "deals": (self.deal_rows, "deal_id")}
        sources |= {grain: (settings, "setting_id") for grain in self.SETTING_GRAINS}
        parts = {}
        for source, (rows, key) in sources.items():
            kpis = ", ".join(f"CASE WHEN {'grain = %r AND ' % source if rows is settings else ''}{counted} "
                             f"THEN '{names[measure]}' END" for measure, counted in self.COUNTS[source].items())
            parts.setdefault(key, (rows, []))[1].append(kpis)
        out = None
        for key, (rows, kpis) in parts.items():
            part = rows.select(F.lit(key).alias("source"), F.col(key).alias("id"), "fiscal_quarter",
                               blocks_of("channel").alias("blocks"),
                               F.expr(f"array_compact(array({', '.join(kpis)}))").alias("kpis"))
            out = part if out is None else out.unionByName(part)
        return out

    # Convenience views used by other reports.
    @property
    def interview_counts(self) -> DataFrame:
        return self.measures(("interviews",)).select(
            *KEYS, F.col("iv_set").alias("interviews_set"), F.col("iv_held").alias("held"),
            F.col("iv_new").alias("new"), F.col("iv_repeat").alias("repeat"))

    @property
    def setting_cases(self) -> DataFrame:
        return self.measures(("cases",)).select(*KEYS, F.col("sc_cases").alias("cases"))

    @property
    def deals(self) -> DataFrame:
        return self.measures(("deals",)).select(*KEYS, F.col("dl_deals").alias("deals"))


@dataclass(frozen=True)
class Period:
    """A named reporting period; both days are included."""

    name: str
    first: dt.date
    last: dt.date


class PeriodProductivity(Productivity):
    """The productivity KPIs of any periods, which may overlap, in place of fiscal quarters.

    A row counts in every period that contains its date; the one setting
    counted per candidate or company is chosen within each period.  The list
    of periods is part of the query, and each source table is still read once.
    """

    def __init__(self, tables: Tables, periods: Sequence[Period]):
        names = [p.name for p in periods]
        if not names or len({*names}) < len(names) or not all(name[:1].isalpha() for name in names):
            raise ValueError(f"periods need different names that start with a letter: {names}")
        self.tables, self.spark, self.as_of = tables, tables.spark, None
        self.periods, self.quarters = list(periods), names
        self.bounds = [(p.first, p.last) for p in periods]
        self.first, self.last = min(p.first for p in periods), max(p.last for p in periods)

    def in_periods(self, df: DataFrame, date_col: str) -> DataFrame:
        day = cal.day_of(date_col)
        periods = F.array(*[F.struct(F.lit(p.name).alias("fiscal_quarter"), F.lit(p.first).alias("_first"),
                                     F.lit(p.last).alias("_last")) for p in self.periods])
        return df.select("*", F.inline(F.filter(periods, lambda p: day.between(p["_first"], p["_last"]))))

    def same_period(self, date_col: str) -> Column:
        return F.coalesce(F.col(date_col).between(F.col("_first"), F.col("_last")), F.lit(False))

    def report(self) -> DataFrame:
        """Long form: one row per period, block and KPI."""
        dates = self.spark.createDataFrame(
            [(p.name, p.first, p.last) for p in self.periods], "period string, start_date date, end_date date")
        return super().report().withColumnRenamed("fiscal_quarter", "period").join(dates, "period").select(
            "period", "start_date", "end_date", "block", "block_no", "kpi", "kpi_no", "value")


# --------------------------------------------------------------------------- queries

# What each KPI block reports per fiscal quarter and block.
KPI_PURPOSES = {
    "kpi_headcount": "Agents in the counted roles employed during the quarter (total block only).",
    "kpi_interviews_set": "Interviews arranged, in total and per agent.",
    "kpi_interviews_held": "Interviews held: count, per agent, new and repeat.",
    "kpi_setting_cases": "Settings as cases: count, per agent, new, repeat, single, dual, same-quarter origin.",
    "kpi_setting_persons": "Settings once per candidate: count, per agent, new, repeat, single, same-quarter origin.",
    "kpi_same_quarter_share": "Share of new held interviews that led to a setting in the same quarter.",
    "kpi_setting_companies": "Settings once per company: count and per agent.",
    "kpi_setting_rates": "Setting cases and persons, all and new, over interviews arranged.",
    "kpi_cases_per_person": "Setting cases per setting person: all, new and repeat.",
    "kpi_deals": "Closed deals: count, per agent, new, repeat, single and dual.",
    "kpi_close_rates": "Deals over setting cases: all, new, repeat, single and dual.",
    "kpi_avg_base_salary": "Mean base salary of counted deals.",
}


def _kpi_query(name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return Productivity(Tables(spark, source_dir)).kpi_query(name)

    run.__name__ = name
    run.__doc__ = f"{KPI_PURPOSES[name]} Per fiscal quarter, total block and channel blocks."
    return run


kpi_headcount = _kpi_query("kpi_headcount")
kpi_interviews_set = _kpi_query("kpi_interviews_set")
kpi_interviews_held = _kpi_query("kpi_interviews_held")
kpi_setting_cases = _kpi_query("kpi_setting_cases")
kpi_setting_persons = _kpi_query("kpi_setting_persons")
kpi_same_quarter_share = _kpi_query("kpi_same_quarter_share")
kpi_setting_companies = _kpi_query("kpi_setting_companies")
kpi_setting_rates = _kpi_query("kpi_setting_rates")
kpi_cases_per_person = _kpi_query("kpi_cases_per_person")
kpi_deals = _kpi_query("kpi_deals")
kpi_close_rates = _kpi_query("kpi_close_rates")
kpi_avg_base_salary = _kpi_query("kpi_avg_base_salary")

# As-of date of the like-for-like report registered with the other queries.
SAME_DAY_AS_OF = dt.date(2026, 11, 18)


def productivity_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 42-KPI productivity report per quarter, total block and channel blocks."""
    return Productivity(Tables(spark, source_dir)).report()


def productivity_report_same_day(spark: SparkSession, source_dir: str,
                                 as_of: dt.date = SAME_DAY_AS_OF) -> DataFrame:
    """The productivity report with every quarter cut at the as-of business day."""
    return Productivity(Tables(spark, source_dir), as_of=as_of).report()


REPORT_PERIODS = (
    Period("FY2026", dt.date(2025, 10, 1), dt.date(2026, 9, 30)),
    Period("FY2026-H2", dt.date(2026, 4, 1), dt.date(2026, 9, 30)),
    Period("FY2027-Q1", dt.date(2026, 10, 1), dt.date(2026, 12, 31)),
    Period("Jul-5W", dt.date(2026, 7, 27), dt.date(2026, 7, 31)),
    Period("FY2027-Q2", dt.date(2027, 1, 1), dt.date(2027, 3, 31)),
)


def productivity_report_periods(spark: SparkSession, source_dir: str,
                                periods: Sequence[Period] = REPORT_PERIODS) -> DataFrame:
    """The productivity report for a list of periods, given by their first and last day."""
    return PeriodProductivity(Tables(spark, source_dir), periods).report()


def report_pivot_of(report: DataFrame, quarters: Sequence[str] = QUARTERS) -> DataFrame:
    """Workbook grid: one row per block and KPI, one column per quarter.

    The pivot values are given explicitly, so no extra pass over the data is
    needed to discover them.
    """
    cols = {q: q.replace("-", "_") for q in quarters}
    wide = (report.groupBy("block", "block_no", "kpi", "kpi_no")
            .pivot("fiscal_quarter", list(quarters)).agg(F.first("value")))
    return wide.select("block", "block_no", "kpi", "kpi_no",
                       *[F.col(f"`{q}`").alias(c) for q, c in cols.items()])


def report_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The productivity report laid out as a block x KPI by quarter grid."""
    return report_pivot_of(productivity_report_refresh(spark, source_dir))


def unpivot_report(grid: DataFrame, quarters: Sequence[str] = QUARTERS) -> DataFrame:
    """Inverse of ``report_pivot_of``: back to one row per quarter, block and KPI."""
    cols = [q.replace("-", "_") for q in quarters]
    long = grid.unpivot(["block", "block_no", "kpi", "kpi_no"], cols, "fiscal_quarter", "value")
    return long.withColumn("fiscal_quarter", F.regexp_replace("fiscal_quarter", "_", "-"))


def reconcile_breakdown_of(report: DataFrame) -> DataFrame:
    """Additive KPIs whose six channel blocks do not add up to the total block."""
    return (
        report.filter(F.col("kpi").isin(list(ADDITIVE_KPIS)))
        .groupBy("fiscal_quarter", "kpi")
        .agg(F.sum(F.when(F.col("block") == TOTAL_BLOCK, F.col("value"))).alias("total_value"),
             F.coalesce(F.sum(F.when(F.col("block") != TOTAL_BLOCK, F.col("value"))), F.lit(0.0))
             .alias("channel_sum"))
        .withColumn("gap", F.col("total_value") - F.col("channel_sum"))
        .filter(F.col("gap") != 0)
    )


def reconcile_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarters and additive KPIs where the channel blocks miss part of the total."""
    return reconcile_breakdown_of(productivity_report_refresh(spark, source_dir))


def format_kpi_of(report: DataFrame) -> DataFrame:
    """Display text of report values: counts, percentages, ratios, '-' for undefined."""
    kpi = F.col("kpi")
    is_rate = (kpi.startswith("kpi_setting_rates.") | kpi.startswith("kpi_same_quarter_share.")
               | kpi.startswith("kpi_close_rates."))
    is_ratio = (kpi.endswith(".per_agent") | kpi.startswith("kpi_cases_per_person.")
                | kpi.startswith("kpi_avg_base_salary."))
    v = F.col("value").cast("decimal(38,10)")
    shown = (
        F.when(F.col("value").isNull(), F.lit("-"))
        .when(is_rate, F.concat(F.format_number(F.round(v * 100, 1), 1), F.lit("%")))
        .when(is_ratio, F.format_number(F.round(v, 2), 2))
        .otherwise(F.format_number(F.round(v, 0), 0))
    )
    return report.select("fiscal_quarter", "block", "kpi", shown.alias("shown"))


def format_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """The productivity report rendered for display."""
    return format_kpi_of(productivity_report_refresh(spark, source_dir))


def deal_points_of(prod: Productivity) -> DataFrame:
    """Deals, their points and points per deal, per fiscal quarter and block, zero rows included."""
    cols = ["deal_id", "channel", "hands", "employment", "closed_on", "points"]
    deals = prod.dated(counted_deals(prod.reported(prod.tables.deals.select(*cols), "closed_on")), "closed_on")
    sums = by_block(deals, _sql_aggs("count(1) AS deals", "sum(points) AS points"))
    cells = prod.grid.join(sums, KEYS, "left").fillna(0, ["deals"])
    return cells.select(
        *KEYS, "deals", F.coalesce("points", F.lit(0)).cast("decimal(18,2)").alias("points"),
        exact_mean_2dp(F.col("points"), F.col("deals")).alias("unit_price"))


def deal_points_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals, their points and points per deal, per fiscal quarter and block."""
    return deal_points_of(Productivity(Tables(spark, source_dir)))
