"""The morning run writes what the reports give on the rows that had arrived, also when it is stopped and repeated."""

import dataclasses
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kpiloom import cli
from kpiloom.plans import daily, history
from kpiloom.sources.tables import Tables, TablesBefore

ALL = daily.REPORTS + daily.WORKBOOKS
MORNING = daily.Morning(daily.RUN_AT)


@pytest.fixture(scope="module")
def source(sf0001):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return odd if os.path.isdir(odd) else sf0001


@pytest.fixture(scope="module")
def whole_run(spark, source):
    out = tempfile.mkdtemp(prefix="daily-")
    return out, rows(daily.refresh_all(spark, source, out, daily.RUN_AT))


def rows(df, digits=6):
    """All rows in order of their columns' names, numbers rounded."""
    def plain(value):
        return round(value, digits) if isinstance(value, float) else value

    return sorted((tuple(map(plain, row)) for row in df.select(*sorted(df.columns)).collect()), key=str)


def tables_of(spark, out):
    return {report.name: rows(report.table(spark, out).read()) for report in ALL}


@pytest.mark.parametrize("report", ALL, ids=lambda report: report.name)
def test_reports_equal_those_on_the_raw_tables(spark, source, whole_run, report):
    out, log = whole_run
    expected = rows(report.rows(TablesBefore(spark, source, daily.RUN_AT), MORNING))
    assert expected and rows(report.table(spark, out).read()) == expected
    logged = {name: (count, total) for total, name, count in log}[report.name]
    total = report.rows(TablesBefore(spark, source, daily.RUN_AT), MORNING).agg(F.sum(report.total)).first()[0]
    assert logged == (len(expected), pytest.approx(float(total)))


def test_a_stopped_run_ends_like_a_whole_one(spark, source, whole_run):
    whole, log = whole_run
    out = tempfile.mkdtemp(prefix="daily-")

    def stop(*_):
        raise RuntimeError("stopped")

    broken = [dataclasses.replace(report, rows=stop) if report.name == "own_matchings" else report for report in ALL]
    with pytest.raises(RuntimeError, match="stopped"):
        daily.refresh_all(spark, source, out, daily.RUN_AT, broken)
    assert len(rows(daily.logged(spark, out, MORNING))) == len(ALL) - 1
    for _ in range(2):  # the rest, then nothing more
        assert rows(daily.refresh_all(spark, source, out, daily.RUN_AT)) == log
    assert tables_of(spark, out) == tables_of(spark, whole)
    assert len(os.listdir(os.path.join(out, "staged"))) == 1


def test_later_runs_keep_earlier_quarters_and_snapshots(spark, source):
    out = tempfile.mkdtemp(prefix="daily-")
    names = ["quarter_snapshot_history", "deal_points_by_channel"]
    chosen = [report for report in ALL if report.name in names]
    first, later = dt.datetime(2026, 9, 30, 8), dt.datetime(2026, 10, 1, 8)
    daily.refresh_all(spark, source, out, first, chosen)
    cli.daily_refresh(spark, source, out, later, names)
    points = next(report for report in chosen if report.name == names[1]).table(spark, out).read()
    assert {row[0] for row in points.select("fiscal_quarter").distinct().collect()} == {"FY2026-Q4", "FY2027-Q1"}
    snapshots = next(report for report in chosen if report.name == names[0]).table(spark, out).read()
    expected = [row for at in (first, later) for row in rows(history.quarter_snapshots(Tables(spark, source), [at]))]
    assert rows(snapshots.drop("snapshot")) == sorted(expected, key=str)
    assert snapshots.filter("snapshot LIKE '20261001%'").count() == 5
