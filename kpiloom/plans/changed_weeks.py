"""Weekly activity counts that are kept up to date by recounting only the weeks that new rows touch.

Rows can arrive months after the activity they record.  Each run therefore
looks at the rows that have arrived since the previous run, finds the week
slots of their activity dates, and recounts those slots only.  All other slots
stay as they were written, with the time of the run that wrote them.

A run reads the rows that had arrived before its start.  It replaces the
changed slots in one commit and then records its start.  If it is stopped
before that, the next start of the same run finds the same slots and writes
the same counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import filled
from kpiloom.plans.activity import ROUTE_KPIS, route_events, slot_counts
from kpiloom.session import run_dir
from kpiloom.sources import sinks
from kpiloom.sources.tables import Tables, TablesBefore

COLUMNS = ("staff_id", "fiscal_year", "week_label", "week_start", "kpi", "actual", "refreshed_at")


def touched_slots(tables: Tables, since: dt.datetime | None) -> list[dt.date]:
    """Starts of the slots with an activity date of a row that arrived at ``since`` or later; all without it.

    For a proposal with a new version, its older versions' dates count too,
    since their slots may lose it.  The list is bounded by the calendar.
    """
    dates: dict[str, set[str]] = {}
    for spec in ROUTE_KPIS:
        dates.setdefault(spec.table, set()).add(spec.date_col)
    found = None
    for name, columns in dates.items():
        rows = tables.table(name)
        slots = F.array(*[cal.slot_start(column) for column in sorted(columns)])
        if name == "proposals":
            versions = rows.select("proposal_id", "updated_at", F.explode(slots).alias("week_start"))
            rows = versions.groupBy("proposal_id").agg(
                F.max("updated_at").alias("arrived"), F.collect_set("week_start").alias("slots"))
            slots = F.col("slots")
        else:
            rows = rows.withColumnRenamed("loaded_at", "arrived")
        if since is not None:
            rows = rows.filter(F.col("arrived") >= cal.ntz(since))
        part = rows.select(F.explode(slots).alias("week_start"))
        found = part if found is None else found.unionByName(part)
    return sorted(row[0] for row in found.filter(filled("week_start")).distinct().collect())


def slot_days(slots: Sequence[dt.date]) -> list[cal.Days]:
    """The days of sorted slots, adjacent slots joined."""
    spans: list[cal.Days] = []
    for start in slots:
        end = cal.slot_end_day(start) + dt.timedelta(days=1)
        if spans and spans[-1][1] == start:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


class ChangedWeeks:
    """The report table and the record of its runs, under one folder."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.report = sinks.PartitionedTable(spark, f"{out_dir}/weeks", ["week_start"])
        self.runs = sinks.PartitionedTable(spark, f"{out_dir}/runs", ["started"])
        self.spark = spark

    def previous_run(self, at: dt.datetime) -> dt.datetime | None:
        """Start of the last finished run before ``at``."""
        runs = self.runs.read()
        return runs and runs.filter(F.col("read_before") < cal.ntz(at)).agg(F.max("read_before")).first()[0]

    def refresh(self, source_dir: str, at: dt.datetime) -> list[dt.date]:
        """Recount the slots that rows have touched since the previous run; returns their starts."""
        tables = TablesBefore(self.spark, source_dir, at)
        slots = touched_slots(tables, self.previous_run(at))
        if slots:
            counts = slot_counts(route_events(tables, days=slot_days(slots)))
            rows = cal.with_slot_columns(counts, end=False).withColumn("refreshed_at", cal.ntz(at))
            self.report.replace(rows.select(*COLUMNS), [(slot.isoformat(),) for slot in slots])
        label = f"{at:%Y%m%d-%H%M%S}"
        run = self.spark.range(1).select(F.lit(label).alias("started"), cal.ntz(at).alias("read_before"))
        self.runs.replace(run, [(label,)])
        return slots

    def read(self) -> DataFrame:
        return self.report.read().select(*COLUMNS)


# The runs registered with the other queries.
RUNS = (dt.datetime(2026, 7, 1, 8), dt.datetime(2026, 10, 1, 8), dt.datetime(2026, 11, 18, 8))


def changed_weeks_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly activity counts after three runs, each of which recounted only the weeks that new rows touched."""
    weeks = ChangedWeeks(spark, run_dir(spark, "changed_weeks"))
    for at in RUNS:
        weeks.refresh(source_dir, at)
    return weeks.read()
