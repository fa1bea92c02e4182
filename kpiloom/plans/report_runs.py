"""Why published figures moved: the productivity report of each run, compared with the run before.

Late rows restate quarters that were already reported.  Each run writes the
report as of its start, for the fiscal quarters that had ended by then, and
keeps it readable.  It then lists every cell whose value differs from the
previous run, with the number of rows that only one of the two runs counts.
The ids of those rows are written too.

A row that both runs count alike cancels out before it is spread over blocks
and KPIs, so the comparison grows with the late rows, not with the report's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.plans.productivity import FIRST_QUARTER, Productivity
from kpiloom.session import run_dir
from kpiloom.sources import sinks
from kpiloom.sources.tables import TablesBefore

CELL = ["fiscal_quarter", "block", "kpi"]
LEAST_DIFFERENCE = 1e-6


def ended_quarters(at: dt.datetime) -> list[str]:
    """Fiscal quarters from FIRST_QUARTER on that had ended at a time."""
    current = cal.quarter_bounds(cal.fiscal_quarter_label(at.date()))[0]
    return cal.quarter_labels(FIRST_QUARTER, cal.fiscal_quarter_label(current - dt.timedelta(days=1)))


def changed_rows(previous: Productivity, current: Productivity) -> DataFrame:
    """Rows that only one of two reports counts: fiscal_quarter, block, kpi, source, id and gained (else lost)."""
    sides = [report.counted_rows().withColumn("side", F.lit(side)) for report, side in ((previous, -1), (current, 1))]
    row = ["source", "id", "fiscal_quarter", "blocks", "kpis"]
    moved = sides[0].unionByName(sides[1]).groupBy(*row).agg(F.sum("side").alias("side")).filter("side <> 0")
    spread = moved.select("source", "id", "fiscal_quarter", "side", F.explode("blocks").alias("block"), "kpis").select(
        "source", "id", "fiscal_quarter", "side", "block", F.explode("kpis").alias("kpi"))
    # A row can change in some of its KPIs only.
    kept = spread.groupBy(*CELL, "source", "id").agg(F.sum("side").alias("side")).filter("side <> 0")
    return kept.select(*CELL, "source", "id", (F.col("side") > 0).alias("gained"))


class ReportRuns:
    """The reports of all runs, the cells that changed and the rows behind them, under one folder."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.reports, self.changes, self.rows = (
            sinks.PartitionedTable(spark, f"{out_dir}/{name}", ["run_on"]) for name in ("reports", "changes", "rows"))

    def report(self, run_on: dt.date) -> DataFrame:
        """The report as a run published it."""
        return self.reports.read().filter(F.col("run_on") == F.lit(run_on)).drop("run_on")

    def run(self, source_dir: str, at: dt.datetime, previous: dt.datetime | None = None) -> None:
        """Write the report as of ``at`` and compare it with that of the previous run."""
        run_on, key = F.lit(at.date()).alias("run_on"), [(at.date().isoformat(),)]
        tables = TablesBefore(self.spark, source_dir, at)
        self.reports.replace(Productivity(tables, ended_quarters(at)).report().select(run_on, "*"), key)
        if previous is None:
            return
        quarters = ended_quarters(previous)
        before = TablesBefore(self.spark, source_dir, previous)
        rows = changed_rows(Productivity(before, quarters), Productivity(tables, quarters))
        self.rows.replace(rows.select(run_on, "*"), key)
        self.changes.replace(self._changes(previous.date(), at.date()).select(run_on, "*"), key)

    def _changes(self, previous: dt.date, current: dt.date) -> DataFrame:
        """Cells that differ between two runs, with the rows gained and lost of those that count rows."""
        old, new = (self.report(day).select(*CELL, F.col("value").alias(name))
                    for day, name in ((previous, "previous"), (current, "current")))
        rows = self.rows.read().filter(F.col("run_on") == F.lit(current)).groupBy(*CELL).agg(
            F.count_if("gained").alias("gained"), F.count_if(~F.col("gained")).alias("lost"))
        counts = [f"{query}.{column}" for (query, column), measure in Productivity.KPI_EXPRESSIONS.items()
                  if any(measure in measures for measures in Productivity.COUNTS.values())]
        differs = (F.col("previous").isNull() != F.col("current").isNull()) | (
            F.abs(F.col("previous") - F.col("current")) > LEAST_DIFFERENCE)
        return old.join(new, CELL).filter(differs).join(rows, CELL, "left").select(
            *CELL, "previous", "current",
            *[F.when(F.col("kpi").isin(counts), F.coalesce(name, F.lit(0))).alias(name) for name in ("gained", "lost")])


# The runs registered with the other queries.
RUNS = tuple(dt.datetime(year, month, 1, 8) for year, month in ((2026, 1), (2026, 4), (2026, 7), (2026, 10), (2027, 1)))


def report_run_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells of the productivity report that changed from one quarterly run to the next, with the rows behind them."""
    runs = ReportRuns(spark, run_dir(spark, "report_runs"))
    for previous, at in zip((None, *RUNS), RUNS):
        runs.run(source_dir, at, previous)
    return runs.changes.read().select("run_on", *CELL, "previous", "current", "gained", "lost")
