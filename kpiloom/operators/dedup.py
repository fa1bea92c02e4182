"""Identity resolution of fact rows.

* Exact copies: rows sharing an id are identical, so keeping one row per id is
  an aggregate with map-side combine, without skew, since ids are unique per
  logical record.  Rows with text columns are sorted within their partition.
* Versioned rows: the current state of a record is its row with the greatest
  version column.  ``max(struct(version, ...))`` is an ordinary aggregate
  that Spark combines map-side, unlike a ``row_number`` window which sorts
  every row of a key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def each_id_once(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id; valid because rows that share the id are copies."""
    return df.dropDuplicates([id_col])


def latest_version(df: DataFrame, key: str, version: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Row with the greatest ``version`` per ``key`` (other columns break ties)."""
    cols = [c for c in (columns or df.columns) if c not in (key, version)]
    packed = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in cols])).alias("_v")
    return (
        df.groupBy(key)
        .agg(packed)
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in (version, *cols)])
    )


def current_proposals(proposals: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of each proposal: its row with the greatest ``updated_at``."""
    return latest_version(proposals, "proposal_id", "updated_at", columns)


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str], count_as: str | None = None) -> DataFrame:
    """Per ``keys``, the row that sorts first by ``order``, carrying ``carry``.

    Implemented as ``min(struct(order..., carry...))``, a combinable aggregate,
    so a hot key (one company with a third of all rows) is reduced map-side
    before the shuffle.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    aggs = [F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    select = [*keys, *[F.col(f"_first.{c}").alias(c) for c in carry]]
    if count_as:
        select.append(count_as)
    return out.select(*select)
