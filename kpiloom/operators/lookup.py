"""First-row-wins lookups against exported masters.

A spreadsheet lookup returns the first matching row, so a key repeated on a
later row never changes the answer and a lookup never multiplies fact rows.
The master is reduced to one row per key with a combinable
``min(struct(row_no, ...))`` aggregate before it is joined.  The join itself
is left to adaptive execution: a small master is broadcast at runtime, a
large one is shuffle-joined, and no size is assumed up front.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.operators.dedup import first_by_order

STAFF_COLUMNS = ("short_name", "role", "team", "section", "employment", "joined_on", "left_on")


def first_rows(master: DataFrame, key: str, order: str, carry: Sequence[str],
               count_as: str | None = None) -> DataFrame:
    """One row per non-null ``key``: the row with the lowest ``order``."""
    return first_by_order(master.filter(F.col(key).isNotNull()), [key], [order], carry, count_as)


def staff_current(staff_master: DataFrame, count_as: str | None = None) -> DataFrame:
    """Staff dimension: one row per ``staff_id`` from its first master row."""
    return first_rows(staff_master, "staff_id", "row_no", STAFF_COLUMNS, count_as)


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: Sequence[str]) -> DataFrame:
    """Left lookup of ``columns`` from a one-row-per-key dimension."""
    right = dim.select(F.col(dim_key).alias("_lk"), *columns)
    return facts.join(right, facts[fact_key] == right["_lk"], "left").drop("_lk")
