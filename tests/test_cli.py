"""The scheduled jobs write their reports, replace only recomputed partitions and rerun cleanly."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from kpiloom import cli
from kpiloom.plans import productivity
from kpiloom.sources import sinks


def test_productivity_job_writes_and_reruns_to_the_same_table(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "productivity")
    cli.productivity_report(spark, sf001, out)
    table = sinks.PartitionedTable(spark, out, ["fiscal_quarter"])
    first = sorted(map(tuple, table.read().select("fiscal_quarter", "block", "kpi", "value").collect()))
    expected = sorted(map(tuple, productivity.productivity_report_refresh(spark, sf001).select(
        "fiscal_quarter", "block", "kpi", "value").collect()))
    assert first == expected
    cli.productivity_report(spark, sf001, out)
    again = sorted(map(tuple, table.read().select("fiscal_quarter", "block", "kpi", "value").collect()))
    assert again == first


def test_proposal_merge_keeps_latest_versions(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "proposals")
    cli.merge_proposals(spark, sf001, out)
    cli.merge_proposals(spark, sf001, out)
    table = sinks.PartitionedTable(spark, out, ["id_bucket"]).read()
    assert table.count() == table.select("proposal_id").distinct().count()
    source = spark.read.parquet(os.path.join(sf001, "proposals.parquet"))
    latest = source.groupBy("proposal_id").agg(F.max("updated_at").alias("u"))
    assert table.join(latest, "proposal_id").filter(F.col("u") != F.col("updated_at")).count() == 0


def test_fact_staging_writes_clean_tables(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "staged")
    cli.stage_facts(spark, sf001, out, run_id="1")
    cli.stage_facts(spark, sf001, out, run_id="2")
    run = os.path.join(out, "run=2")
    summary = {r.table_name: r for r in spark.read.parquet(os.path.join(run, "_summary")).collect()}
    for name, row in summary.items():
        staged = spark.read.parquet(os.path.join(run, f"{name}.parquet"))
        assert staged.count() == row.rows_kept
        assert staged.select(staged.columns[0]).distinct().count() == row.rows_kept
        quarantined = spark.read.parquet(os.path.join(run, "_quarantine", name))
        assert quarantined.count() == row.quarantined
