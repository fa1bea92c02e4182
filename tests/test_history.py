import os
import tempfile

from kpiloom.plans import history
from kpiloom.plans.activity import REPORT_LAST_DAY
from kpiloom.sources.tables import Tables


def test_appended_snapshots_equal_the_one_pass_history(spark, sf001):
    tables = Tables(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "snapshots")
    for cutoff in history.CUTOFFS:
        history.append_quarter_snapshot(tables, path, cutoff)
    appended = sorted(map(tuple, spark.read.parquet(path).collect()))
    assert appended == sorted(map(tuple, history.quarter_snapshots(tables).collect()))
    # a later cutoff never shows a smaller count for a quarter
    by_quarter: dict = {}
    for cutoff, quarter, n in appended:
        by_quarter.setdefault(quarter, []).append((cutoff, n))
    for points in by_quarter.values():
        counts = [n for _, n in sorted(points)]
        assert counts == sorted(counts)


def test_period_rerun_replaces_only_the_window(spark, sf001):
    tables = Tables(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "report")
    first = history.report_period_upsert_of(tables, path)
    rows = sorted(map(tuple, first.collect()))
    full = history.own_matching_weeks(tables)
    earlier = history.own_matching_weeks(tables, loaded_before=history.EARLIER_LOADED_BEFORE)
    want = sorted([tuple(r) for r in earlier.collect() if r.week_start < history.RERUN_FROM]
                  + [tuple(r) for r in full.collect() if r.week_start >= history.RERUN_FROM])
    assert rows == want
    # applying the same re-run again leaves the table as it is
    table = history.sinks.PartitionedTable(spark, path, ["week_start"])
    history.rerun_weeks(table, full, history.RERUN_FROM, REPORT_LAST_DAY)
    assert sorted(map(tuple, table.read().select(*history.OWN_MATCHING_COLUMNS).collect())) == rows
