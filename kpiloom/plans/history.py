"""Re-runs and history of written reports.

* ``rerun_weeks`` recomputes the recent week slots of the per-person
  own-matching report and replaces exactly those weeks in the table already
  written (rows of other weeks are untouched; rerunning changes nothing).
* ``quarter_snapshots`` counts own matchings per fiscal quarter as they were
  loaded at each cutoff; ``append_quarter_snapshot`` appends one cutoff to a
  history table, so the history shows how late rows restate quarters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.plans.activity import ROUTE_BY_NAME, route_events, slot_counts
from kpiloom.session import run_dir
from kpiloom.sources import sinks
from kpiloom.sources.tables import Tables

OWN_MATCHING_COLUMNS = ("staff_id", "week_start", "week_label", "own_matchings")


def own_matching_weeks(tables: Tables, loaded_before: dt.datetime | None = None) -> DataFrame:
    """Per-person own-matching counts per week slot, from rows loaded before a time."""
    sources = None
    if loaded_before is not None:
        sources = {"matchings": tables.matchings.filter(F.col("loaded_at") < cal.ntz(loaded_before))}
    counts = slot_counts(route_events(tables, ["own_matchings"], sources=sources))
    return cal.with_slot_columns(counts, fiscal=False, end=False).select(
        "staff_id", "week_start", "week_label", F.col("actual").alias("own_matchings"))


def rerun_weeks(table: sinks.PartitionedTable, counts: DataFrame, window_start: dt.date,
                window_end: dt.date) -> str:
    """Replace the slots starting in ``[window_start, window_end]`` with ``counts``.

    Every slot of the window is replaced, including slots that no longer
    have rows, so stale rows inside the window disappear.
    """
    rows = counts.filter(F.col("week_start").between(F.lit(window_start), F.lit(window_end)))
    slots = [(s.isoformat(),) for s in cal.slot_starts(window_start, window_end) if s >= window_start]
    return table.replace(rows, slots)


# The scenario registered as a query: a report written from rows loaded before
# July 2026, then re-run from all rows for the slots from June 2026 on.
EARLIER_LOADED_BEFORE = dt.datetime(2026, 7, 1)
EARLIER_SLOTS_BEFORE = dt.date(2026, 7, 1)
RERUN_FROM = dt.date(2026, 6, 1)


def report_period_upsert_of(tables: Tables, path: str, rerun_from: dt.date = RERUN_FROM,
                            rerun_to: dt.date | None = None) -> DataFrame:
    """Write the earlier report to ``path``, re-run the recent weeks into it, return the table.

    The re-run goes to the last week with a count unless ``rerun_to`` ends it earlier.
    """
    table = sinks.PartitionedTable(tables.spark, path, ["week_start"])
    earlier = own_matching_weeks(tables, loaded_before=EARLIER_LOADED_BEFORE).filter(
        F.col("week_start") < F.lit(EARLIER_SLOTS_BEFORE))
    first_slot = earlier.agg(F.min("week_start")).first()[0]
    if first_slot is not None:
        rerun_weeks(table, earlier, first_slot, EARLIER_SLOTS_BEFORE - dt.timedelta(days=1))
    recent = own_matching_weeks(tables)
    last_slot = rerun_to or recent.agg(F.max("week_start")).first()[0] or rerun_from
    rerun_weeks(table, recent, rerun_from, max(last_slot, rerun_from))
    return table.read().select(*OWN_MATCHING_COLUMNS)


def report_period_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Own-matching report after re-running the weeks from June 2026 into it."""
    return report_period_upsert_of(Tables(spark, source_dir), run_dir(spark, "report_period_upsert"))


# --------------------------------------------------------------------------- snapshots

CUTOFFS = (dt.date(2026, 1, 15), dt.date(2026, 4, 15), dt.date(2026, 7, 15), dt.date(2026, 10, 15),
           dt.date(2027, 1, 15))
FIRST_QUARTER = "FY2026-Q1"


def quarter_snapshots(tables: Tables, cutoffs: Sequence[dt.date | dt.datetime] = CUTOFFS,
                      first_quarter: str = FIRST_QUARTER) -> DataFrame:
    """Own matchings per fiscal quarter as loaded before each cutoff, zeros included.

    A cutoff is the start of a day or a time; there is one of each day at most.

    All cutoffs are computed in one pass: each counted row is exploded into
    the cutoffs it was already loaded by, then grouped once.
    """
    spec = ROUTE_BY_NAME["own_matchings"]
    events = route_events(tables, [spec.name], extra=["loaded_at"])
    marks = F.array(*[cal.ntz(c) for c in cutoffs])
    counted = events.select(
        cal.fiscal_quarter("at").alias("fiscal_quarter"),
        F.explode(F.filter(marks, lambda c: F.col("loaded_at") < c)).alias("_cut"))
    counts = counted.groupBy(F.to_date("_cut").alias("cutoff"), "fiscal_quarter").agg(
        F.count(F.lit(1)).alias("own_matchings"))
    grid_rows = []
    for c in cutoffs:
        last = dt.datetime.fromisoformat(c.isoformat()) - dt.timedelta(microseconds=1)
        day = c.date() if isinstance(c, dt.datetime) else c
        grid_rows += [(day, q) for q in cal.quarter_labels(first_quarter, cal.fiscal_quarter_label(last.date()))]
    grid = tables.spark.createDataFrame(grid_rows, "cutoff date, fiscal_quarter string")
    return grid.join(counts, ["cutoff", "fiscal_quarter"], "left").select(
        "cutoff", "fiscal_quarter", F.coalesce("own_matchings", F.lit(0)).cast("long").alias("own_matchings"))


def append_quarter_snapshot(tables: Tables, history_path: str, cutoff: dt.date) -> None:
    """Append the snapshot of one cutoff to the history table; earlier rows stay as they are."""
    sinks.append_rows(quarter_snapshots(tables, [cutoff]), history_path)


def quarter_snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of quarterly own-matching totals at five quarterly cutoffs."""
    return quarter_snapshots(Tables(spark, source_dir))
