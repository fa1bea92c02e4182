"""Scheduled entry points: compute a report and write it.

Every job replaces only the partitions it recomputed (quarters or week
slots), commits, and logs rows read and written.  A job stopped part-way
leaves no committed partial output, so rerunning it yields the same table.

    python -m kpiloom.cli <job> --source <folder of tables> --out <table folder> [--as-of YYYY-MM-DD]
        [--first YYYY-MM-DD] [--last YYYY-MM-DD] [--at YYYY-MM-DDTHH:MM] [--only <report> ...]
        [--period NAME:FIRST:LAST ...]

``--first`` and ``--last`` are days in the first and the last period that a report covers; by default it goes
from the start of fiscal year 2026 to today.  ``productivity-periods`` takes its periods from ``--period``.

``daily-refresh`` writes all daily reports, or those named with ``--only``, as of ``--at``, by default now.  After a
stop, start it again with the same ``--at``.  ``changed-weeks`` takes ``--at`` too, and so does
``report-diff``, which compares its report with that of the run at ``--previous``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.plans import activity, changed_weeks, daily, points, productivity, report_runs, sheets, staging
from kpiloom.session import get_session
from kpiloom.sources import sinks
from kpiloom.sources.tables import Tables, open_tables
from kpiloom.streaming import counts

log = logging.getLogger("kpiloom")

PROPOSAL_BUCKETS = 64


def _log_read(tables: Tables, names) -> None:
    for name in names:
        log.info("read %s: %d rows", name, tables.table(name).count())


def _write(table: sinks.PartitionedTable, df: DataFrame, partitions) -> None:
    run = table.replace(df, partitions)
    written = table.spark.read.schema(df.schema).parquet(table.run_path(run)).count()
    log.info("wrote %d rows to %s (run %s, %d partitions)", written, table.path, run, len(partitions))


def productivity_report(spark: SparkSession, source: str, out: str, as_of: dt.date | None = None,
                        first: dt.date = activity.REPORT_FIRST_DAY,
                        last: dt.date = activity.REPORT_LAST_DAY) -> None:
    """Daily: the 42-KPI report, replacing the quarters from that of ``first`` to that of ``last``."""
    tables = open_tables(spark, source)
    _log_read(tables, ("interviews", "settings", "deals", "staff_master"))
    quarters = cal.quarter_labels(cal.fiscal_quarter_label(first), cal.fiscal_quarter_label(last))
    prod = productivity.Productivity(tables, quarters, as_of=as_of)
    path = out if as_of is None else f"{out}/as_of={as_of.isoformat()}"
    _write(sinks.PartitionedTable(spark, path, ["fiscal_quarter"]), prod.report(),
           [(q,) for q in prod.quarters])


def productivity_periods(spark: SparkSession, source: str, out: str, periods: list[productivity.Period]) -> None:
    """On demand: the 42-KPI report of any periods, replacing those of the same names."""
    report = productivity.PeriodProductivity(open_tables(spark, source), periods).report()
    _write(sinks.PartitionedTable(spark, out, ["period"]), report, [(period.name,) for period in periods])


def period(text: str) -> productivity.Period:
    """A period written as NAME:FIRST:LAST."""
    name, first, last = text.rsplit(":", 2)
    return productivity.Period(name, dt.date.fromisoformat(first), dt.date.fromisoformat(last))


def activity_report(spark: SparkSession, source: str, out: str, first: dt.date = activity.REPORT_FIRST_DAY,
                    last: dt.date = activity.REPORT_LAST_DAY) -> None:
    """Weekly: the plan-versus-actual report, partitioned by week slot, replacing the span's slots."""
    tables = open_tables(spark, source)
    _log_read(tables, ("interviews", "matchings", "proposals", "settings", "distributions", "plan_rows",
                       "staff_master"))
    starts = cal.slot_starts(first, last)
    _write(sinks.PartitionedTable(spark, out, ["week_start"]), activity.activity_report_of(tables, first, last),
           [(s.isoformat(),) for s in starts])


def daily_refresh(spark: SparkSession, source: str, out: str, at: dt.datetime, only: list[str] | None = None) -> None:
    """Daily: every daily report, each in its own table under ``out``, and the log of the run."""
    reports = [report for report in daily.REPORTS + daily.WORKBOOKS if not only or report.name in only]
    for row in daily.refresh_all(spark, source, out, at, reports).collect():
        log.info("%s: %d rows, total %s", row.report, row.rows_written, row.control_total)


def activity_report_by_role(spark: SparkSession, source: str, out: str, first: dt.date = activity.REPORT_FIRST_DAY,
                            last: dt.date = activity.REPORT_LAST_DAY) -> None:
    """Weekly: the plan-versus-actual report by staff role, replacing the span's slots."""
    _write(sinks.PartitionedTable(spark, out, ["week_start"]),
           activity.activity_report_by_role_of(open_tables(spark, source), first, last),
           [(s.isoformat(),) for s in cal.slot_starts(first, last)])


def forecast_backtest(spark: SparkSession, source: str, out: str) -> None:
    """On demand: the landing forecast replayed for past weeks, and its errors by weeks ahead, in a new run folder."""
    run = f"{out}/run={sinks.new_run_id()}"
    backtest = sinks.stage(points.landing_forecast_backtest_of(open_tables(spark, source)), f"{run}/forecasts")
    for row in sinks.stage(points.forecast_errors(backtest), f"{run}/errors").orderBy("weeks_ahead").collect():
        log.info("%d weeks ahead: mean error %.2f, absolute %.2f", row.weeks_ahead, row.mean_error,
                 row.mean_absolute_error)


def report_diff(spark: SparkSession, source: str, out: str, at: dt.datetime, previous: dt.datetime | None = None) -> None:
    """Quarterly: the productivity report as of ``at``, and what has changed since the run at ``previous``."""
    runs = report_runs.ReportRuns(spark, out)
    runs.run(source, at, previous)
    log.info("wrote the report of %s%s", at, f" and its changes since {previous}" if previous else "")


def refresh_changed_weeks(spark: SparkSession, source: str, out: str, at: dt.datetime) -> None:
    """Daily: the weekly activity counts, of which only the weeks touched since the last run are recounted."""
    slots = changed_weeks.ChangedWeeks(spark, out).refresh(source, at)
    log.info("recounted %d weeks: %s", len(slots), ", ".join(map(str, slots)))


def stage_facts(spark: SparkSession, source: str, out: str, run_id: str | None = None) -> None:
    """Daily: cleaned copies of the six fact tables, with a quarantine side table, in a new run folder."""
    staging.load_fact_snapshot(spark, source, out, run_id)


def ingest_matchings(spark: SparkSession, source: str, out: str) -> None:
    """Typed matching table from exported sheets; untypable rows quarantined with sheet and row."""
    typed = sheets.typed_matching_rows(Tables(spark, source).sheet_cells).persist()
    run = sinks.new_run_id()
    sheets.matching_table(typed).write.mode("errorifexists").parquet(f"{out}/run={run}/matchings")
    quarantine = sheets.quarantined_matching_rows(typed)
    quarantine.write.mode("errorifexists").parquet(f"{out}/run={run}/quarantine")
    log.info("matching ingest %s: %d rows read, %d quarantined", run,
             typed.count(), spark.read.parquet(f"{out}/run={run}/quarantine").count())
    typed.unpersist()


def merge_proposals(spark: SparkSession, source: str, out: str) -> None:
    """Upsert the latest proposal export into the current-state table (greatest updated_at wins)."""
    table = sinks.PartitionedTable(spark, out, ["id_bucket"])
    current = table.read()
    export = Tables(spark, source).proposals
    if current is not None:
        current = current.drop("id_bucket")
    merged = staging.merge_proposal_export(current, export).withColumn(
        "id_bucket", F.pmod(F.col("proposal_id"), F.lit(PROPOSAL_BUCKETS)).cast("int"))
    _write(table, merged, [(str(b),) for b in range(PROPOSAL_BUCKETS)])


def count_distributions(spark: SparkSession, source: str, out: str) -> None:
    """Streaming: process landed distribution files (``source``) into per-day counts under ``out``."""
    counts.run_distribution_counts(spark, source, f"{out}/checkpoint", f"{out}/log")


def count_own_matchings(spark: SparkSession, source: str, out: str) -> None:
    """Streaming: process landed matching files (``source``) into per-week own-matching counts."""
    counts.run_own_matching_counts(spark, source, f"{out}/checkpoint", f"{out}/log")


JOBS = {
    "productivity-report": productivity_report,
    "activity-report": activity_report,
    "activity-by-role": activity_report_by_role,
    "stage-facts": stage_facts,
    "forecast-backtest": forecast_backtest,
    "ingest-matchings": ingest_matchings,
    "merge-proposals": merge_proposals,
    "count-distributions": count_distributions,
    "count-own-matchings": count_own_matchings,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="kpiloom")
    parser.add_argument("job", choices=sorted([*JOBS, "productivity-same-day", "productivity-periods", "daily-refresh",
                                         "changed-weeks", "report-diff"]))
    parser.add_argument("--source", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--first", type=dt.date.fromisoformat, default=activity.REPORT_FIRST_DAY)
    parser.add_argument("--last", type=dt.date.fromisoformat, default=dt.date.today())
    parser.add_argument("--period", type=period, nargs="+", default=[], metavar="NAME:FIRST:LAST")
    parser.add_argument("--at", type=dt.datetime.fromisoformat, default=dt.datetime.now())
    parser.add_argument("--previous", type=dt.datetime.fromisoformat)
    parser.add_argument("--only", nargs="+", choices=[report.name for report in daily.REPORTS + daily.WORKBOOKS])
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = get_session()
    if args.job == "productivity-same-day":
        if args.as_of is None:
            parser.error("productivity-same-day needs --as-of")
        productivity_report(spark, args.source, args.out, args.as_of, args.first, args.last)
    elif args.job == "productivity-periods":
        productivity_periods(spark, args.source, args.out, args.period)
    elif args.job == "report-diff":
        report_diff(spark, args.source, args.out, args.at, args.previous)
    elif args.job == "changed-weeks":
        refresh_changed_weeks(spark, args.source, args.out, args.at)
    elif args.job == "daily-refresh":
        daily_refresh(spark, args.source, args.out, args.at, args.only)
    elif args.job == "productivity-report":
        productivity_report(spark, args.source, args.out, first=args.first, last=args.last)
    elif args.job in ("activity-report", "activity-by-role"):
        JOBS[args.job](spark, args.source, args.out, args.first, args.last)
    else:
        JOBS[args.job](spark, args.source, args.out)


if __name__ == "__main__":
    main()
