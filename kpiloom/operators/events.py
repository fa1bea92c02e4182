"""Counted events: the long form every count KPI starts from.

A count KPI is declared once as a ``CountSpec`` - source table, identity
column, date column, owner column and a row condition.  ``counted_events``
turns a list of specs into one long DataFrame ``(kpi, staff_id, at, id,
...)`` with each id at most once per KPI.  Every report (week slots, months,
days, quarters, roll-ups) aggregates this one shape, so all of them share
the same definition of each KPI.

Specs are grouped by source table and each table is scanned once; a query
that needs one KPI gets a plain filtered scan with a literal ``kpi``, and the
conditions reach the Parquet reader.  Copies of a row are identical, so filtering before
the id dedup is exact; versioned tables (proposals) are reduced to their
current rows first, since an old version must never satisfy a condition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.calendar import Days
from kpiloom.operators.dedup import current_proposals
from kpiloom.sources.tables import Tables

VERSIONED = {"proposals"}


@dataclass(frozen=True)
class CountSpec:
    """One count KPI.  ``condition`` is a SQL boolean over the source table's columns."""

    name: str
    table: str
    id_col: str
    date_col: str
    owner_col: str | None
    condition: str | None = None

    def keep_sql(self, days: Days | Sequence[Days] | None = None) -> str:
        """The full row filter: condition, a date, and an owner when the KPI has one.

        ``days`` keeps only dates from a first day up to, but not including, a second; there can be several such spans.
        """
        parts = [f"{self.date_col} IS NOT NULL"]
        if days:
            spans = [days] if isinstance(days[0], dt.date) else days
            inside = [f"{self.date_col} >= TIMESTAMP_NTZ '{first}' AND {self.date_col} < TIMESTAMP_NTZ '{end}'"
                      for first, end in spans]
            parts.append(f"({' OR '.join(inside)})")
        if self.owner_col:
            parts.append(f"{self.owner_col} IS NOT NULL")
        if self.condition:
            parts.append(f"({self.condition})")
        return " AND ".join(parts)

    def cond(self) -> Column:
        return F.expr(self.condition) if self.condition else F.lit(True)


def _source(tables: Tables, table: str, cache: dict) -> DataFrame:
    if table not in cache:
        df = tables.table(table)
        if table in VERSIONED:
            df = current_proposals(df)
        cache[table] = df
    return cache[table]


def counted_events(tables: Tables, specs: Sequence[CountSpec], extra: Sequence[str] = (),
                   sources: dict | None = None, days: Days | Sequence[Days] | None = None) -> DataFrame:
    """Long events ``(kpi, staff_id, at, id, *extra)``, each id at most once per KPI.

    Rows with a null owner or a null date are skipped.  Each source table is
    scanned once: a row is exploded into the KPIs it qualifies for, and the
    scan's filter is the OR of those KPIs' conditions, so it still reaches
    the Parquet reader.  ``sources`` may map a table name to a DataFrame to
    count instead of the stored table (for example rows loaded before a
    cutoff).  ``days`` bounds the dates (last days excluded) before any copies
    are dropped.
    """
    cache = {name: current_proposals(df) if name in VERSIONED else df
             for name, df in (sources or {}).items()}
    by_table: dict[str, list[CountSpec]] = {}
    for spec in specs:
        by_table.setdefault(spec.table, []).append(spec)
    plain, versioned = [], []
    for table, table_specs in by_table.items():
        src = _source(tables, table, cache)
        any_keep = " OR ".join(f"({spec.keep_sql(days)})" for spec in table_specs)
        id_cols = [f"CAST({table_specs[0].id_col} AS BIGINT) AS id", *extra]

        def owner(spec: CountSpec) -> str:
            return f"CAST({spec.owner_col} AS BIGINT)" if spec.owner_col else "CAST(NULL AS BIGINT)"

        if len(table_specs) == 1:
            spec = table_specs[0]
            branch = src.filter(any_keep).selectExpr(
                f"'{spec.name}' AS kpi", f"{owner(spec)} AS staff_id", f"{spec.date_col} AS at", *id_cols)
        else:
            entries = ", ".join(
                f"CASE WHEN {spec.keep_sql(days)} THEN named_struct('kpi', '{spec.name}', "
                f"'staff_id', {owner(spec)}, 'at', {spec.date_col}) END" for spec in table_specs)
            branch = (src.filter(any_keep)
                      .selectExpr(*id_cols, f"explode(array_compact(array({entries}))) AS _e")
                      .select("_e.kpi", "_e.staff_id", "_e.at", "id", *extra))
        (versioned if table in VERSIONED else plain).append(branch)
    parts = []
    if plain:
        parts.append(_union(plain).dropDuplicates(["kpi", "id"]))
    if versioned:
        parts.append(_union(versioned))
    return _union(parts)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
