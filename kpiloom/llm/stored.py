"""Intermediate tables in the shared folder, which cut lineage and whose size is known to the planner."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kpiloom.session import run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the cluster's shared folder and read it from there."""
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
