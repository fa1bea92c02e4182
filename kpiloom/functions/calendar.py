"""Calendar columns: week slots, fiscal quarters, closing weeks, spans.

All of these are plain column expressions, so assigning a fact row to its
period never needs a range join: the period key is computed from the row's
own date inside whole-stage code generation, and the aggregation that
follows groups on it.

Week slots
    Each calendar month is cut at Mondays into slots clipped to the month.
    The first slot starts on the 1st; each later Monday starts a new slot.
    A month can touch six Monday weeks; the sixth joins the fifth, so slot 5
    always ends on the month's last day.  A row belongs to the slot with
    ``start <= time < end + 1 day``, which is the slot of its calendar date.
    Labels are the English month abbreviation, slot number and ``W``
    (``Jul-5W``); labels carry no year, so reports key slots by start date.

Fiscal year
    Starts on 1 October and is named by the calendar year in which it ends
    (October-December 2025 is FY2026-Q1).
"""

from __future__ import annotations

import calendar as _pycal
import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FISCAL_START_MONTH = 10
MAX_SLOTS = 5

_MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz(value: _dt.datetime | _dt.date) -> Column:
    """A zone-less timestamp literal, built from text so no time zone is applied."""
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


Days = tuple[_dt.date, _dt.date]  # a first day and the day after the last


def within(df: DataFrame, days: Days | None, *date_cols: str) -> DataFrame:
    """Rows with any of the dates in ``days``; all rows without them.

    Copies of a row are identical, so this comes before they are dropped and reaches the scan.
    """
    if days is None:
        return df
    first, end = map(ntz, days)
    return df.filter(reduce(or_, [(F.col(c) >= first) & (F.col(c) < end) for c in date_cols]))


def day_of(col) -> Column:
    """Calendar date of a timestamp or date column."""
    return F.to_date(_c(col))


# --------------------------------------------------------------------------- fiscal periods

def _fiscal_shift(first_month: int = FISCAL_START_MONTH) -> int:
    return (13 - first_month) % 12


def fiscal_year(col, first_month: int = FISCAL_START_MONTH) -> Column:
    """Fiscal year named by its ending calendar year."""
    return F.year(F.add_months(day_of(col), _fiscal_shift(first_month)))


def fiscal_quarter_no(col, first_month: int = FISCAL_START_MONTH) -> Column:
    return F.quarter(F.add_months(day_of(col), _fiscal_shift(first_month)))


def fiscal_quarter(col, first_month: int = FISCAL_START_MONTH) -> Column:
    """Fiscal quarter label such as ``FY2026-Q1``."""
    return F.concat(
        F.lit("FY"), fiscal_year(col, first_month).cast("string"),
        F.lit("-Q"), fiscal_quarter_no(col, first_month).cast("string"),
    )


def quarter_index(col, first_month: int = FISCAL_START_MONTH) -> Column:
    """``fiscal year * 4 + quarter number``; consecutive quarters differ by 1."""
    return fiscal_year(col, first_month) * 4 + fiscal_quarter_no(col, first_month)


def quarter_start(col, first_month: int = FISCAL_START_MONTH) -> Column:
    d = day_of(col)
    shifted = F.add_months(d, _fiscal_shift(first_month))
    return F.add_months(F.trunc(shifted, "quarter"), -_fiscal_shift(first_month))


def quarter_end(col, first_month: int = FISCAL_START_MONTH) -> Column:
    return F.date_sub(F.add_months(quarter_start(col, first_month), 3), 1)


def fiscal_quarter_label(day: _dt.date, first_month: int = FISCAL_START_MONTH) -> str:
    shift = _fiscal_shift(first_month)
    month0 = day.month - 1 + shift
    year = day.year + month0 // 12
    return f"FY{year}-Q{(month0 % 12) // 3 + 1}"


def quarter_bounds(label: str, first_month: int = FISCAL_START_MONTH) -> tuple[_dt.date, _dt.date]:
    """First and last day of a fiscal quarter label such as ``FY2026-Q1``."""
    fy, q = label[2:].split("-Q")
    shift = _fiscal_shift(first_month)
    month0 = int(fy) * 12 + (int(q) - 1) * 3 - shift
    start = _dt.date(month0 // 12, month0 % 12 + 1, 1)
    end_month0 = month0 + 2
    y, m = end_month0 // 12, end_month0 % 12 + 1
    return start, _dt.date(y, m, _pycal.monthrange(y, m)[1])


def quarter_labels(first: str, last: str, first_month: int = FISCAL_START_MONTH) -> list[str]:
    """Consecutive fiscal quarter labels from ``first`` through ``last``."""
    out, (start, _) = [], quarter_bounds(first, first_month)
    _, stop = quarter_bounds(last, first_month)
    day = start
    while day <= stop:
        out.append(fiscal_quarter_label(day, first_month))
        month0 = day.year * 12 + day.month - 1 + 3
        day = _dt.date(month0 // 12, month0 % 12 + 1, 1)
    return out


# --------------------------------------------------------------------------- week slots

def _slot_index_sql(day: str) -> str:
    week0 = f"trunc(trunc({day}, 'month'), 'week')"
    return f"CAST(least(floor(datediff(trunc({day}, 'week'), {week0}) / 7), {MAX_SLOTS - 1}) AS INT)"


def slot_start(col) -> Column:
    """Start date of the week slot holding the row's calendar date."""
    if isinstance(col, str):
        # the same rule as below, as one SQL expression: cheaper to build for a named column
        d = f"to_date(`{col}`)"
        n = _slot_index_sql(d)
        return F.expr(f"CASE WHEN {n} = 0 THEN trunc({d}, 'month') "
                      f"ELSE date_add(trunc(trunc({d}, 'month'), 'week'), {n} * 7) END")
    d = day_of(col)
    month_first = F.trunc(d, "month")
    week0 = F.trunc(month_first, "week")
    n = F.least(F.floor(F.datediff(F.trunc(d, "week"), week0) / 7), F.lit(MAX_SLOTS - 1)).cast("int")
    return F.when(n == 0, month_first).otherwise(F.date_add(week0, n * 7))


def _slot_index(start_col) -> Column:
    s = _c(start_col)
    week0 = F.trunc(F.trunc(s, "month"), "week")
    return F.least(F.floor(F.datediff(F.trunc(s, "week"), week0) / 7), F.lit(MAX_SLOTS - 1)).cast("int")


def slot_end(start_col) -> Column:
    """Last day of the slot starting at ``start_col``."""
    if isinstance(start_col, str):
        s = f"`{start_col}`"
        n = _slot_index_sql(s)
        return F.expr(f"CASE WHEN {n} >= {MAX_SLOTS - 1} THEN last_day({s}) "
                      f"ELSE least(last_day({s}), date_add(trunc(trunc({s}, 'month'), 'week'), {n} * 7 + 6)) END")
    s = _c(start_col)
    n = _slot_index(s)
    week0 = F.trunc(F.trunc(s, "month"), "week")
    return F.when(n >= MAX_SLOTS - 1, F.last_day(s)).otherwise(
        F.least(F.last_day(s), F.date_add(week0, n * 7 + 6))
    )


def slot_label(start_col) -> Column:
    """Label such as ``Jul-5W`` of the slot starting at ``start_col``."""
    if isinstance(start_col, str):
        s = f"`{start_col}`"
        return F.expr(f"concat(date_format({s}, 'MMM'), '-', CAST({_slot_index_sql(s)} + 1 AS STRING), 'W')")
    s = _c(start_col)
    return F.concat(F.date_format(s, "MMM"), F.lit("-"), (_slot_index(s) + 1).cast("string"), F.lit("W"))


def slot_start_from_label(fiscal_year_col, label_col, first_month: int = FISCAL_START_MONTH) -> Column:
    """Start date of the slot a plan row names by fiscal year and label.

    Labels carry no year, so the calendar year follows from the fiscal year:
    months from the fiscal start month on belong to the previous calendar
    year.  Labels must match exactly (no trimming); malformed labels and
    slots a month does not have give null.
    """
    label = _c(label_col)
    parts = F.regexp_extract(label, r"^([A-Z][a-z]{2})-([1-5])W$", 1)
    slot = F.regexp_extract(label, r"^([A-Z][a-z]{2})-([1-5])W$", 2)
    months = F.create_map(*[x for i, m in enumerate(_MONTH_ABBR) for x in (F.lit(m), F.lit(i + 1))])
    month = F.element_at(months, parts)
    fy = _c(fiscal_year_col).cast("int")
    year = F.when(month >= first_month, fy - 1).otherwise(fy) if first_month > 1 else fy
    month_first = F.make_date(year, month, F.lit(1))
    week0 = F.trunc(month_first, "week")
    n = slot.try_cast("int") - 1
    start = F.when(n == 0, month_first).otherwise(F.date_add(week0, n * 7))
    valid = (parts != "") & (start <= F.last_day(month_first))
    return F.when(valid, start)


def with_slot_columns(df, start_col: str = "week_start", fiscal: bool = True, end: bool = True,
                      label: bool = True):
    """Add fiscal_year, week_label and week_end derived from a slot start."""
    cols = {}
    if fiscal:
        cols["fiscal_year"] = fiscal_year(start_col)
    if label:
        cols["week_label"] = slot_label(start_col)
    if end:
        cols["week_end"] = slot_end(start_col)
    return df.withColumns(cols) if cols else df


def slot_starts(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """Start dates of every slot that meets ``[first, last]`` (a driver-side list).

    The list depends only on the two dates, never on data, so it is a proven
    small constant: at most five slots per month.
    """
    out: list[_dt.date] = []
    month = _dt.date(first.year, first.month, 1)
    while month <= last:
        week0 = month - _dt.timedelta(days=month.weekday())
        days = _pycal.monthrange(month.year, month.month)[1]
        starts = [month]
        monday = week0 + _dt.timedelta(days=7)
        while len(starts) < MAX_SLOTS and monday.month == month.month and monday.day <= days:
            starts.append(monday)
            monday += _dt.timedelta(days=7)
        out.extend(s for s in starts if s <= last)
        month = _dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return [s for s in out if slot_end_day(s) >= first]


def _slot_index_py(start: _dt.date) -> int:
    month = _dt.date(start.year, start.month, 1)
    week0 = month - _dt.timedelta(days=month.weekday())
    monday = start - _dt.timedelta(days=start.weekday())
    return min((monday - week0).days // 7, MAX_SLOTS - 1)


def slot_end_day(start: _dt.date) -> _dt.date:
    """Last day of the slot that starts at ``start``."""
    last_day = _dt.date(start.year, start.month, _pycal.monthrange(start.year, start.month)[1])
    n = _slot_index_py(start)
    if n >= MAX_SLOTS - 1:
        return last_day
    week0 = _dt.date(start.year, start.month, 1)
    week0 -= _dt.timedelta(days=week0.weekday())
    return min(last_day, week0 + _dt.timedelta(days=n * 7 + 6))


def slot_label_py(start: _dt.date) -> str:
    return f"{_MONTH_ABBR[start.month - 1]}-{_slot_index_py(start) + 1}W"


# --------------------------------------------------------------------------- other weeks

# Spark's dayofweek numbers days Sunday=1 through Saturday=7.
DAY_NUMBERS = {"sunday": 1, "monday": 2, "tuesday": 3, "wednesday": 4, "thursday": 5,
               "friday": 6, "saturday": 7}


def closing_week_end(col, closing_day: str) -> Column:
    """First ``closing_day`` on or after the row's calendar date."""
    d = day_of(col)
    target = DAY_NUMBERS[closing_day]
    return F.date_add(d, F.pmod(F.lit(target) - F.dayofweek(d), F.lit(7)).cast("int"))


def monday_week_start(col) -> Column:
    return F.trunc(day_of(col), "week")


def month_start(col) -> Column:
    return F.trunc(day_of(col), "month")


def months(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    """First days of the months that meet ``[first, last]``."""
    out = [first.replace(day=1)]
    while (following := (out[-1] + _dt.timedelta(days=31)).replace(day=1)) <= last:
        out.append(following)
    return out


def month_days(starts: list[_dt.date]) -> Days:
    """The days of consecutive months, given by their first days."""
    return starts[0], (starts[-1] + _dt.timedelta(days=31)).replace(day=1)


def days_between(first: _dt.date, last: _dt.date) -> Column:
    """Array column of every date in ``[first, last]``."""
    return F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))
