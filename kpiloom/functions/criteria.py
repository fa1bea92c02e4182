"""Row conditions shared by every KPI.

Spreadsheet criteria treat a blank cell as "not equal" to any value, while SQL
``<>`` drops NULL rows.  The helpers here follow the spreadsheet meaning:
``ne`` keeps nulls, ``eq`` never matches a null, and text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag written into reasons and setting markers when a candidate's response was approved.
RESPONSE_TAG = "#response_approved#"
SELF, OTHER = "self", "other"

# Acquisition channels, in report block order (block_no 1-6; 'total' is block 0).
CHANNELS = ("partner_referral", "own_scouting", "career_site", "hr_referral", "advisor_list", "other")
TOTAL_BLOCK = "total"
BLOCKS = (TOTAL_BLOCK,) + CHANNELS

# Staff roles counted in headcount, the divisor of every per-agent KPI.
AGENT_ROLES = ("candidate_agent_a", "candidate_agent_b", "company_agent")

# Spreadsheet error values; tags that merely start with '#' are not errors.
ERROR_VALUES = ("#REF!", "#N/A", "#VALUE!", "#DIV/0!", "#NAME?", "#NUM!", "#NULL!", "#ERROR!")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def eq(col, value) -> Column:
    """True only when the column holds ``value`` (null never matches, never null)."""
    return _c(col).eqNullSafe(F.lit(value))


def ne(col, value) -> Column:
    """Null-safe inequality: a null cell is 'not value'."""
    return ~_c(col).eqNullSafe(F.lit(value))


def is_in(col, values) -> Column:
    return F.coalesce(_c(col).isin(list(values)), F.lit(False))


def blank(col) -> Column:
    return _c(col).isNull()


def filled(col) -> Column:
    return _c(col).isNotNull()


def all_of(*conds: Column) -> Column:
    out = F.lit(True)
    for cond in conds:
        out = out & cond
    return out


# --------------------------------------------------------------------------- new / repeat

def interview_new(kind="kind") -> Column:
    return eq(kind, 1)


def interview_repeat(kind="kind") -> Column:
    return eq(kind, 2)


def interview_held(held_at="held_at", kind="kind") -> Column:
    """Held interviews: a held date and a kind other than 0 (null kind passes)."""
    return filled(held_at) & ne(kind, 0)


def setting_new(kind="kind") -> Column:
    """Settings are new under kind 0 or 1; null and other codes are neither."""
    return is_in(kind, (0, 1))


def not_repeat(kind="kind") -> Column:
    """Persons and deals are new unless kind is 2 (null passes)."""
    return ne(kind, 2)


# --------------------------------------------------------------------------- scopes

def not_part_time(employment="employment") -> Column:
    return ne(employment, "part_time")


def setting_in_scope(valid="valid", employment="employment") -> Column:
    """Counted settings: valid, and not part-time (null employment passes)."""
    return eq(valid, 1) & not_part_time(employment)


def deal_in_scope(employment="employment", hands="hands") -> Column:
    """Counted deals: not part-time (null passes) and a single/dual flag set."""
    return not_part_time(employment) & ne(hands, 0)


# --------------------------------------------------------------------------- channels

def channel_block(col="channel") -> Column:
    """Report block of a channel: one of the six channels, or null if unknown."""
    norm = F.lower(F.trim(_c(col)))
    return F.when(norm.isin(list(CHANNELS)), norm)


def blocks_of(col="channel") -> Column:
    """Array of the blocks a row counts in: 'total', plus its channel if known."""
    return F.array_compact(F.array(F.lit(TOTAL_BLOCK), channel_block(col)))


def block_no(col="block") -> Column:
    out = F.lit(None).cast("int")
    for i, name in enumerate(BLOCKS):
        out = F.when(_c(col) == name, F.lit(i)).otherwise(out)
    return out


# --------------------------------------------------------------------------- ratios

def ratio(num, den) -> Column:
    """``num / den`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


# --------------------------------------------------------------------------- generic criteria

_OPERATORS = {
    "=": lambda c, v: eq(c, v),
    "<>": lambda c, v: ne(c, v),
    "<": lambda c, v: F.coalesce(c < F.lit(v), F.lit(False)),
    "<=": lambda c, v: F.coalesce(c <= F.lit(v), F.lit(False)),
    ">": lambda c, v: F.coalesce(c > F.lit(v), F.lit(False)),
    ">=": lambda c, v: F.coalesce(c >= F.lit(v), F.lit(False)),
    "blank": lambda c, v: c.isNull(),
    "filled": lambda c, v: c.isNotNull(),
}


def criterion(col, op: str, value=None) -> Column:
    """One counting criterion: ``=``, ``<>`` (keeps blanks), ``<``, ``<=``, ``>``, ``>=``,
    ``blank`` or ``filled``.  Comparisons never match a blank cell."""
    return _OPERATORS[op](_c(col), value)


def criteria(*pairs) -> Column:
    """AND of criteria given as ``(column, op)`` or ``(column, op, value)`` tuples."""
    return all_of(*[criterion(*p) for p in pairs])


def in_period(ts, start, end) -> Column:
    """``start <= ts < end + 1 day``: the whole last day counts, midnight of the next does not."""
    t = _c(ts)
    first = F.to_timestamp(F.lit(start)) if not isinstance(start, Column) else start
    last = F.lit(end) if not isinstance(end, Column) else end
    return (t >= first.cast("timestamp_ntz")) & (t < F.date_add(last, 1).cast("timestamp_ntz"))
