"""The morning run: refresh every daily report from the rows that have arrived, and log what was written.

The run first stages the source tables as they were at its time, each record
once, so that all reports read the same copies.  It then recomputes the
current fiscal quarter of each report and replaces only that quarter in the
report's table, and adds a snapshot of the quarterly totals.

Each report is logged once it is committed.  A run that is started again after
a stop reads the copies it had staged and writes the reports that aren't
logged yet.  So it ends with the same tables and log as a run without a stop,
and repeating a finished run changes nothing.

Reports don't depend on each other and are written side by side.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.plans import history, refresh, staging
from kpiloom.plans.activity import activity_report_of, route_counts
from kpiloom.plans.productivity import Productivity, deal_points_of
from kpiloom.session import run_dir
from kpiloom.sources import sinks
from kpiloom.sources.tables import Tables, open_tables

log = logging.getLogger(__name__)

SIDE_BY_SIDE = 4  # reports written at a time


@dataclass(frozen=True)
class Morning:
    """A run's time and the fiscal quarter that it recomputes."""

    at: dt.datetime

    @property
    def label(self) -> str:
        return f"{self.at:%Y%m%d-%H%M%S}"

    @property
    def quarter(self) -> str:
        return cal.fiscal_quarter_label(self.at.date())

    @cached_property
    def span(self) -> tuple[dt.date, dt.date]:
        """First and last day of the quarter."""
        return cal.quarter_bounds(self.quarter)

    @property
    def days(self) -> cal.Days:
        return self.span[0], self.span[1] + dt.timedelta(days=1)

    def partitions(self, column: str) -> list[tuple[str]]:
        """The values of a partition column that the run replaces."""
        if column == "week_start":
            return [(start.isoformat(),) for start in cal.slot_starts(*self.span)]
        return [(self.quarter if column == "fiscal_quarter" else self.label,)]


@dataclass(frozen=True)
class DailyReport:
    """A report of the morning run: its rows, its partition column and the column that the log adds up."""

    name: str
    rows: Callable[[Tables, Morning], DataFrame]
    partition: str
    total: str

    def table(self, spark: SparkSession, out_dir: str) -> sinks.PartitionedTable:
        return sinks.PartitionedTable(spark, f"{out_dir}/{self.name}", [self.partition])


def _snapshot(tables: Tables, morning: Morning) -> DataFrame:
    return history.quarter_snapshots(tables, [morning.at]).withColumn("snapshot", F.lit(morning.label))


def _kpi_update(tables: Tables, morning: Morning) -> DataFrame:
    return refresh.kpi_update_refresh_of(tables, morning.days).withColumn("fiscal_quarter", cal.fiscal_quarter("day"))


REPORTS = (
    DailyReport("productivity_report_refresh", lambda tables, morning: Productivity(tables, [morning.quarter]).report(),
                "fiscal_quarter", "value"),
    DailyReport("activity_report_refresh", lambda tables, morning: activity_report_of(tables, *morning.span),
                "week_start", "actual"),
    DailyReport("deal_points_by_channel",
                lambda tables, morning: deal_points_of(Productivity(tables, [morning.quarter])),
                "fiscal_quarter", "points"),
    DailyReport("own_matchings", lambda tables, morning: route_counts(tables, "own_matchings", morning.days),
                "week_start", "actual"),
    DailyReport("quarter_snapshot_history", _snapshot, "snapshot", "own_matchings"),
)
# Smaller workbooks that are refreshed by the same run.
WORKBOOKS = (
    DailyReport("kpi_update_refresh", _kpi_update, "fiscal_quarter", "value"),
    DailyReport("sales_productivity_refresh",
                lambda tables, morning: refresh.sales_productivity_refresh_of(tables, morning.days),
                "fiscal_quarter", "points"),
    DailyReport("deal_unit_price_refresh",
                lambda tables, morning: refresh.deal_unit_price_refresh_of(tables, morning.days),
                "fiscal_quarter", "points"),
    DailyReport("job_site_data_refresh",
                lambda tables, morning: refresh.job_site_data_refresh_of(tables, morning.days), "week_start", "value"),
)


def run_log(spark: SparkSession, out_dir: str) -> sinks.PartitionedTable:
    """One row per run (by its time) and report: rows_written, and control_total, the sum of the report's main column."""
    return sinks.PartitionedTable(spark, f"{out_dir}/run_log", ["morning", "report"])


def logged(spark: SparkSession, out_dir: str, morning: Morning) -> DataFrame | None:
    """The log of one run, or None if it has written nothing."""
    rows = run_log(spark, out_dir).read()
    return rows and rows.filter(F.col("morning") == morning.label).select("report", "rows_written", "control_total")


def staged_tables(spark: SparkSession, source_dir: str, out_dir: str, morning: Morning) -> Tables:
    """The source tables as they were at the run's time, staged by this run or by an earlier start of it."""
    staging_dir = f"{out_dir}/staged"
    if staging.latest_staged_run(spark, staging_dir, morning.label) is None:
        run_id = f"{morning.label}-{sinks.new_run_id()}"
        staging.load_fact_snapshot(spark, source_dir, staging_dir, run_id, morning.at)
    return open_tables(spark, staging.latest_staged_run(spark, staging_dir, morning.label))


def write_report(tables: Tables, report: DailyReport, out_dir: str, morning: Morning) -> None:
    """Replace the run's partitions of a report, then log the rows written."""
    rows, table = report.rows(tables, morning), report.table(tables.spark, out_dir)
    run = table.replace(rows, morning.partitions(report.partition))
    written = tables.spark.read.schema(rows.schema).parquet(table.run_path(run))
    entry = written.agg(
        F.lit(morning.label).alias("morning"), F.lit(report.name).alias("report"),
        F.count(F.lit(1)).alias("rows_written"),
        F.coalesce(F.sum(report.total).cast("double"), F.lit(0.0)).alias("control_total"))
    run_log(tables.spark, out_dir).replace(entry, [(morning.label, report.name)])
    log.info("refreshed %s for %s", report.name, morning.label)


def refresh_all(spark: SparkSession, source_dir: str, out_dir: str, at: dt.datetime,
                reports: Sequence[DailyReport] = REPORTS + WORKBOOKS) -> DataFrame:
    """Write all reports under ``out_dir`` as of a time, and return the run's log.

    If a report fails, the others are still written, and starting the run again writes the rest.
    """
    morning = Morning(at)
    before = logged(spark, out_dir, morning)
    done = {row.report for row in before.select("report").collect()} if before else set()
    todo = [report for report in reports if report.name not in done]
    if todo:
        tables = staged_tables(spark, source_dir, out_dir, morning)
        with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
            written = [pool.submit(write_report, tables, report, out_dir, morning) for report in todo]
        for report in written:
            report.result()
    return logged(spark, out_dir, morning)


# The run registered with the other queries.
RUN_AT = dt.datetime(2026, 11, 18, 8, 0)


def daily_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the morning run of 2026-11-18 wrote of each report: rows and control total."""
    rows = refresh_all(spark, source_dir, run_dir(spark, "daily_refresh"), RUN_AT)
    return rows.filter(F.col("report").isin([report.name for report in REPORTS]))
