"""Writing reports: partition replacement, keyed upserts, appends and staging.

Report tables are written append-only.  Each run writes its rows under a new
``data/run=<id>`` folder and then records, in ``_commits``, which partitions
(weeks, quarters, ...) it replaced.  A reader takes every partition from the
latest committed run that replaced it.  This gives three properties without
ever deleting or overwriting a file:

* replacing only the recomputed partitions leaves all others as they were;
* a run that stops before its commit record is written is simply not seen,
  so rerunning it yields the same table;
* rerunning a committed run again replaces the same partitions with the same
  rows, so the table does not change.

The commit records are a handful of small JSON rows per run; only they are
read on the driver.  Data files are read by Spark, restricted to the live
``(run, partition)`` pairs by a filter on partition columns, so files of
replaced partitions are not listed for the scan.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """Sortable, unique run id: nanosecond time then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class PartitionedTable:
    """A report table at ``path`` partitioned by ``partition_cols``."""

    def __init__(self, spark: SparkSession, path: str, partition_cols: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_cols = list(partition_cols)

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def run_path(self, run_id: str) -> str:
        return f"{self._data}/run={run_id}"

    def replace(self, df: DataFrame, partitions: Iterable[Sequence], run_id: str | None = None) -> str:
        """Write ``df`` as the new content of ``partitions`` and commit.

        ``partitions`` lists every partition value tuple the run recomputed,
        including those that now have no rows (they become empty).  A row of
        ``df`` outside ``partitions`` stops the run before its commit.
        """
        run_id = run_id or new_run_id()
        parts = [tuple(str(v) for v in p) for p in partitions]
        keyed = df.withColumn("_part", _part(self.partition_cols))
        wanted = [_part_key(p) for p in parts]
        outside = F.raise_error(F.concat(F.lit("row outside the replaced partitions: "), F.col("_part")))
        (keyed.filter(F.when(F.col("_part").isin(wanted), True).otherwise(outside.cast("boolean"))).drop("_part")
         .hint("rebalance", *self.partition_cols)
         .write.mode("errorifexists").partitionBy(*self.partition_cols)
         .parquet(self.run_path(run_id)))
        record = [(run_id, json.dumps(list(p))) for p in parts]
        (self.spark.createDataFrame(record, "run string, part string")
         .coalesce(1).write.mode("errorifexists").json(f"{self._commits}/run={run_id}"))
        return run_id

    def _live(self) -> list[tuple[str, list[str]]]:
        try:
            rows = self.spark.read.schema("run string, part string").json(self._commits).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        latest: dict[str, str] = {}
        for row in rows:
            if row.part not in latest or row.run > latest[row.part]:
                latest[row.part] = row.run
        return [(run, json.loads(part)) for part, run in latest.items()]

    def read(self) -> DataFrame | None:
        """The current table, or None when nothing has been committed."""
        live = self._live()
        if not live:
            return None
        data = self.spark.read.option("basePath", self._data).parquet(self._data)
        by_run: dict[str, list[str]] = {}
        for run, values in live:
            by_run.setdefault(run, []).append(_part_key(values))
        part = _part(self.partition_cols)
        kept = [(F.col("run") == run) & part.isin(parts) for run, parts in by_run.items()]
        return data.filter(reduce(or_, kept)).drop("run")


def _part(partition_cols: Sequence[str]) -> Column:
    """A partition's values as one text."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in partition_cols]))


def _part_key(values: Sequence[str]) -> str:
    return json.dumps(list(values), separators=(",", ":"), ensure_ascii=False)


def upsert(current: DataFrame | None, updates: DataFrame, key: Sequence[str],
           version: str | None = None) -> DataFrame:
    """Merge ``updates`` into ``current`` by ``key``.

    Without ``version`` an update replaces the current row wholesale (a keyed
    patch: left-anti join plus union).  With ``version`` the row with the
    greatest version wins whichever side it comes from, so merging in any
    order or split gives the same table.
    """
    if current is None:
        merged = updates
    elif version is None:
        return current.join(updates.select(*key), list(key), "left_anti").unionByName(updates)
    else:
        merged = current.unionByName(updates)
    if version is None:
        return merged
    others = [c for c in merged.columns if c not in (*key, version)]
    packed = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_v")
    return merged.groupBy(*key).agg(packed).select(
        *key, *[F.col(f"_v.{c}").alias(c) for c in (version, *others)]).select(*merged.columns)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows after the existing ones, without deduplication."""
    df.write.mode("append").parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (a new folder) and return it read back.

    Later jobs of the day reuse the staged copy instead of recomputing it,
    and the write cuts the lineage, so a lost executor never forces a rerun
    of the upstream plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
