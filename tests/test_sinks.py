import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kpiloom.sources import sinks


def _rows(table):
    df = table.read()
    return sorted(tuple(r) for r in df.select("week", "staff", "n").collect()) if df is not None else []


def test_replace_only_recomputed_partitions_and_rerun_is_stable(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "report")
    table = sinks.PartitionedTable(spark, path, ["week"])
    assert table.read() is None
    first = spark.createDataFrame([("w1", 1, 5), ("w2", 1, 3), ("w2", 2, 4)], "week string, staff int, n int")
    table.replace(first, [("w1",), ("w2",)])
    assert _rows(table) == [("w1", 1, 5), ("w2", 1, 3), ("w2", 2, 4)]
    # re-run of w2 and w3: staff 2 no longer has rows in w2, so that row disappears
    rerun = spark.createDataFrame([("w2", 1, 6), ("w3", 1, 1)], "week string, staff int, n int")
    table.replace(rerun, [("w2",), ("w3",)])
    after = _rows(table)
    assert after == [("w1", 1, 5), ("w2", 1, 6), ("w3", 1, 1)]
    table.replace(rerun, [("w2",), ("w3",)])
    assert _rows(table) == after


def test_a_row_outside_the_replaced_partitions_stops_the_run(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "report")
    table = sinks.PartitionedTable(spark, path, ["week"])
    rows = spark.createDataFrame([("w1", 1, 5), ("w2", 1, 3)], "week string, staff int, n int")
    with pytest.raises(Exception, match="outside the replaced partitions"):
        table.replace(rows, [("w1",)])
    assert table.read() is None


def test_reads_list_only_live_files(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "report")
    table = sinks.PartitionedTable(spark, path, ["week"])
    rows = spark.createDataFrame([("w1", 1, 5), ("w2", 1, 3)], "week string, staff int, n int")
    first = table.replace(rows, [("w1",), ("w2",)])
    table.replace(rows.where("week = 'w2'"), [("w2",)])
    files = {row[0] for row in table.read().select(F.input_file_name()).collect()}
    assert sorted((first in name, "week=w1" in name) for name in files) == [(False, False), (True, True)]
    scan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in scan and "PartitionFilters: []" not in scan


def test_uncommitted_run_is_invisible(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "report")
    table = sinks.PartitionedTable(spark, path, ["week"])
    table.replace(spark.createDataFrame([("w1", 1, 5)], "week string, staff int, n int"), [("w1",)])
    # a run that wrote data but stopped before its commit record
    spark.createDataFrame([(1, 99)], "staff int, n int").withColumn("week", F.lit("w1")) \
        .write.partitionBy("week").parquet(f"{path}/data/run=99999999999999999999-stopped")
    assert _rows(table) == [("w1", 1, 5)]


def test_versioned_upsert_is_order_independent(spark):
    schema = "id long, v int, payload string"
    a = spark.createDataFrame([(1, 1, "a1"), (2, 5, "b5")], schema)
    b = spark.createDataFrame([(1, 3, None), (2, 2, "b2"), (3, 1, "c1")], schema)
    ab = sorted(tuple(r) for r in sinks.upsert(a, b, ["id"], "v").collect())
    ba = sorted(tuple(r) for r in sinks.upsert(b, a, ["id"], "v").collect())
    assert ab == ba == [(1, 3, None), (2, 5, "b5"), (3, 1, "c1")]
    # merging with a subset of what is already merged changes nothing
    merged = sinks.upsert(a, b, ["id"], "v")
    again = sorted(tuple(r) for r in sinks.upsert(merged, b.limit(1), ["id"], "v").collect())
    assert again == ab


def test_keyed_patch_replaces_addressed_rows_only(spark):
    schema = "id long, payload string"
    current = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    patch = spark.createDataFrame([(2, "B"), (3, "C")], schema)
    got = sorted(tuple(r) for r in sinks.upsert(current, patch, ["id"]).collect())
    assert got == [(1, "a"), (2, "B"), (3, "C")]
