"""Approximate queries stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import blocks_of
from kpiloom.plans import funnel
from kpiloom.plans.productivity import counted_deals
from kpiloom.sources.tables import Tables


def test_distinct_candidates_within_bound(spark, sf001):
    got = funnel.approx_distinct_candidates(spark, sf001)
    d = Tables(spark, sf001).distributions
    exact = (d.filter(F.col("created_at").isNotNull() & F.col("sender_id").isNotNull())
             .groupBy(cal.month_start("created_at").alias("month"), "sender_id")
             .agg(F.count_distinct("candidate_id").alias("exact")))
    joined = exact.join(got, ["month", "sender_id"], "full")
    assert joined.filter(F.col("reached").isNull() | F.col("exact").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("reached") - F.col("exact"))
                                - F.greatest(F.lit(2.0), 0.03 * F.col("exact"))).alias("w")).first().w
    assert worst <= 0


def test_salary_quartiles_rank_bound(spark, sf001):
    got = {(r.fiscal_quarter, r.block): r for r in funnel.salary_quantiles_approx(spark, sf001).collect()}
    rows = (counted_deals(Tables(spark, sf001).deals).filter(F.col("base_salary").isNotNull())
            .select(cal.fiscal_quarter("closed_on").alias("q"), F.explode(blocks_of("channel")).alias("b"),
                    F.col("base_salary").cast("double").alias("s")).collect())
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.q, r.b), []).append(r.s)
    assert set(groups) == set(got)
    for key, values in groups.items():
        n = len(values)
        assert got[key].n == n
        for q, v in ((0.25, got[key].p25), (0.5, got[key].p50), (0.75, got[key].p75)):
            assert v in values
            rank = sum(1 for x in values if x <= v)
            target = math.ceil(q * n)
            # a tie can put every candidate value's rank beyond the target; then the nearest is accepted
            best = min(abs(sum(1 for x in values if x <= c) - target) for c in values)
            assert abs(rank - target) <= max(0.01 * n, best), (key, q, rank, target)
