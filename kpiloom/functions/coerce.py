"""Typing text cells the way a spreadsheet user would read them.

* ``parse_datetime``: every accepted format is tried on every row, so the
  order of rows never changes the result (unlike inferring one format from
  the first value).
* ``serial_to_datetime``: raw spreadsheet day serials (days since
  1899-12-30, the fraction being the time of day).
* ``entered_number``: formatted numbers such as ``1,234``, ``0.25`` and
  ``9.6%``; anything else is null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from kpiloom.functions.calendar import ntz

# Accepted request-date formats, tried in this order on each row.
DATETIME_FORMATS = ("yyyy/MM/dd HH:mm", "yyyy-MM-dd", "yyyy/MM/dd", "M/d/yyyy")

# Day 0 of spreadsheet serial dates, and the serials of the first and the last day that a timestamp can have.
SERIAL_EPOCH = dt.datetime(1899, 12, 30)
FIRST_SERIAL = (dt.datetime.min - SERIAL_EPOCH).days
LAST_SERIAL = (dt.datetime.max - SERIAL_EPOCH).days

_NUMBER = r"^(\d+|\d{1,3}(,\d{3})+)(\.\d+)?$"
_PERCENT = r"^(\d+|\d{1,3}(,\d{3})+)(\.\d+)?%$"
_SERIAL = r"^-?\d+(\.\d+)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_datetime(col, formats=DATETIME_FORMATS) -> Column:
    """First format that parses the whole trimmed text; null if none does."""
    text = F.trim(_c(col))
    tries = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*tries).cast("timestamp_ntz")


def serial_to_datetime(col) -> Column:
    """Day serial to a zone-less timestamp rounded to the second; null for non-numbers and days out of range."""
    text = F.trim(_c(col))
    days = F.when(text.rlike(_SERIAL), text.try_cast("decimal(38,12)"))
    days = F.when(days.between(FIRST_SERIAL, LAST_SERIAL), days)
    seconds = F.round(days * 86400, 0).cast("long")
    return F.timestamp_add("SECOND", seconds, ntz(SERIAL_EPOCH))


def entered_number(col) -> Column:
    """Number typed from formatted text, percentages divided by 100; else null."""
    text = F.trim(_c(col))
    plain = F.regexp_replace(text, "[,%]", "").try_cast("double")
    return (F.when(text.rlike(_NUMBER), plain)
            .when(text.rlike(_PERCENT), plain / 100))


def empty_to_null(col) -> Column:
    c = _c(col)
    return F.when(c != "", c)


def cell(array_col, position: int) -> Column:
    """Cell at 1-based ``position``; missing trailing cells and empty strings are null."""
    return empty_to_null(F.try_element_at(_c(array_col), F.lit(position)))


def long_id(col) -> Column:
    """Cell text read as a 64-bit integer, else null."""
    return _c(col).try_cast("long")
