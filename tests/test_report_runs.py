"""Changes between published reports, and the rows behind them."""

import datetime as dt

from kpiloom.plans import report_runs
from kpiloom.plans.productivity import Productivity
from kpiloom.sources.tables import TablesBefore
from tests.given import Given

FIRST, SECOND = dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 4, 1, 8)


def test_changes_are_the_differences_of_the_reports(spark, sf001):
    rows = report_runs.report_run_diff(spark, sf001).collect()
    found = {(row.run_on, row.fiscal_quarter, row.block, row.kpi): (row.previous, row.current) for row in rows}
    assert len(found) == len(rows) > 0
    expected = {}
    for previous, at in zip(report_runs.RUNS, report_runs.RUNS[1:]):
        old, new = ({tuple(row)[:2] + (row.kpi,): row.value for row in Productivity(
            TablesBefore(spark, sf001, time), report_runs.ended_quarters(previous)).report().collect()} for time in (previous, at))
        for cell, value in old.items():
            after = new[cell]
            if (value is None) != (after is None) or value is not None and abs(value - after) > 1e-6:
                expected[at.date(), *cell] = value, after
    assert found == expected
    counted = [row for row in rows if row.gained is not None]
    assert all(row.current == row.previous + row.gained - row.lost for row in counted)
    assert {row.kpi.split(".")[1] for row in rows} - {row.kpi.split(".")[1] for row in counted} >= {"per_agent", "share"}


def test_a_late_setting_replaces_the_first_of_its_candidate(spark):
    def setting(i, day, loaded, **more):
        return dict(setting_id=i, set_at=dt.datetime(2025, 11, day), candidate_id=1, company_id=i, valid=1, hands=1,
                    channel="other", loaded_at=loaded) | more

    settings = [setting(1, 20, FIRST - dt.timedelta(days=9), kind=2), setting(2, 10, FIRST, kind=1)]
    early, late = (Given(spark, settings=[row for row in settings if row["loaded_at"] < at]) for at in (FIRST, SECOND))
    changed = report_runs.changed_rows(*(Productivity(tables, ["FY2026-Q1"]) for tables in (early, late)))
    found = {(row.kpi, row.id, row.gained) for row in changed.filter("block = 'other'").collect()}
    assert found == {
        ("kpi_setting_cases.cases", 2, True), ("kpi_setting_cases.new", 2, True), ("kpi_setting_cases.single", 2, True),
        ("kpi_setting_companies.companies", 2, True), ("kpi_setting_persons.repeat", 1, False),
        ("kpi_setting_persons.new", 2, True), *((f"kpi_setting_persons.{kpi}", i, i == 2)
                                               for kpi in ("persons", "single") for i in (1, 2))}


def test_quarters_count_once_they_have_ended():
    assert report_runs.ended_quarters(FIRST) == ["FY2026-Q1"]
    assert report_runs.ended_quarters(dt.datetime(2026, 3, 31, 23)) == ["FY2026-Q1"]
    assert report_runs.ended_quarters(SECOND) == ["FY2026-Q1", "FY2026-Q2"]
