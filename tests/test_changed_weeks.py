"""Recounting only touched weeks gives a full recount, and leaves untouched weeks as they were written."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kpiloom import cli
from kpiloom.functions import calendar as cal
from kpiloom.plans import activity, changed_weeks
from kpiloom.sources.tables import Tables, TablesBefore

ARRIVALS = {"interviews": ["held_at"], "matchings": ["requested_at"], "settings": ["set_at"], "distributions": ["created_at"]}


@pytest.fixture(scope="module")
def source(sf001):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return odd if os.path.isdir(odd) else sf001


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def touched(spark, source, since, until):
    """Slots of the rows that arrived between two runs, counted in plain Python."""
    days = set()
    for name, columns in ARRIVALS.items():
        table = Tables(spark, source).table(name)
        days |= {row[0] for row in table.filter(f"loaded_at >= '{since}' AND loaded_at < '{until}'").select(*columns).collect()}
    versions = {}
    for row in Tables(spark, source).proposals.filter(f"updated_at < '{until}'").collect():
        versions.setdefault(row.proposal_id, []).append(row)
    for changes in versions.values():
        if max(row.updated_at for row in changes) >= since:
            days |= {day for row in changes for day in (row.decided_at, row.client_status_at)}
    return {max(s for s in cal.slot_starts(day.date(), day.date())) for day in days if day}


def test_counts_equal_a_full_recount(spark, source):
    found = changed_weeks.changed_weeks_refresh(spark, source)
    full = cal.with_slot_columns(activity.slot_counts(activity.route_events(
        TablesBefore(spark, source, changed_weeks.RUNS[-1]))), end=False)
    columns = [name for name in found.columns if name != "refreshed_at"]
    assert rows(found.select(*columns)) == rows(full.select(*columns))
    written = {row.week_start: row.refreshed_at for row in found.select("week_start", "refreshed_at").distinct().collect()}
    assert len(written) == found.select("week_start").distinct().count()
    first, second, third = changed_weeks.RUNS
    late, latest = touched(spark, source, first, second), touched(spark, source, second, third)
    assert {*written.values()} == {first, second, third}
    for slot, run in written.items():
        assert run == (third if slot in latest else second if slot in late else first), slot


def test_a_stopped_run_is_made_good(spark, source, tmp_path, monkeypatch):
    first, second = dt.datetime(2026, 9, 1), dt.datetime(2026, 9, 15)
    whole, broken = (changed_weeks.ChangedWeeks(spark, str(tmp_path / name)) for name in ("whole", "broken"))
    for weeks in (whole, broken):
        weeks.refresh(source, first)
    cli.refresh_changed_weeks(spark, source, str(tmp_path / "whole"), second)
    with monkeypatch.context() as patch:
        patch.setattr(broken.runs, "replace", lambda *_: 1 / 0)  # stops after the counts, before the record
        with pytest.raises(ZeroDivisionError):
            broken.refresh(source, second)
    assert broken.previous_run(second) == first
    for _ in range(2):
        slots = broken.refresh(source, second)
        assert slots and rows(broken.read()) == rows(whole.read())
    assert broken.read().filter(F.col("refreshed_at") == second).count() > 0


def test_adjacent_slots_are_one_span():
    slots = cal.slot_starts(dt.date(2026, 7, 1), dt.date(2026, 8, 10))
    assert changed_weeks.slot_days(slots) == [(dt.date(2026, 7, 1), dt.date(2026, 8, 17))]
    assert len(changed_weeks.slot_days(slots[::2])) == len(slots[::2])
