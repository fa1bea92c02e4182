import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kpiloom.plans import points
from kpiloom.sources.tables import SCHEMAS, Tables


def _tables(spark, **frames):
    class Made(Tables):
        pass

    for name, df in frames.items():
        setattr(Made, name, df)
    return Made(spark, "unused")


def _deals(spark, rows):
    cols = [f.name for f in SCHEMAS["deals"].fields]
    full = [{c: None for c in cols} | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], SCHEMAS["deals"])


def test_three_of_five_slots_credit_sixty_points(spark):
    slots = spark.createDataFrame(
        [(1, 7, "ours", None), (2, 7, "ours", None), (3, 7, "ours", None), (4, 7, "partner", None),
         (5, 7, "partner", None), (6, 7, None, None), (7, 8, None, None)],
        "slot_id long, account_id long, filled_by string, filled_on date")
    deals = _deals(spark, [dict(deal_id=1, company_id=7, deal_type="partner_repeat", points=Decimal("100.00")),
                           dict(deal_id=2, company_id=7, deal_type="in_division", points=Decimal("50.00"))])
    got = [tuple(r) for r in points.repeat_point_share_of(_tables(spark, partner_slots=slots, deals=deals)).collect()]
    assert got == [(7, 3, 5, Decimal("100.00"), Decimal("60.00"))]


def test_role_split_adds_up_to_points_times_shares(spark, sf001):
    t = Tables(spark, sf001)
    credits = points.role_credits(t)
    per_deal = credits.groupBy("deal_id").agg(F.sum("credit").alias("c"))
    shares = (points.rule_intervals(t.rate_rules, "role_share")
              .groupBy("code", "valid_from", "valid_to").agg(F.sum("value").alias("total")))
    deals = t.deals.select("deal_id", "deal_type", "closed_on", "points")
    expected = deals.join(shares, (deals.deal_type == shares.code) & (deals.closed_on >= shares.valid_from)
                          & (shares.valid_to.isNull() | (deals.closed_on < shares.valid_to)), "left") \
        .select("deal_id", (F.col("points") * F.coalesce("total", F.lit(0))).alias("e"))
    bad = per_deal.join(expected, "deal_id").filter(F.col("c") != F.col("e"))
    assert bad.count() == 0
    split = points.role_point_split(spark, sf001)
    assert split.select("staff_id", "fiscal_quarter").distinct().count() == split.count()


def test_landing_is_running_total(spark, sf001):
    rows = points.landing_forecast(spark, sf001).orderBy("week_start").collect()
    assert rows[0].week_start == dt.date(2026, 10, 1) and rows[-1].week_end == dt.date(2026, 12, 31)
    running = 0.0
    for r in rows:
        running += r.confirmed + r.expected
        assert abs(r.landing - running) < 1e-9
        if r.week_end <= dt.date(2026, 11, 15):
            assert r.expected == 0


def test_attainment_years_sum_quarters(spark, sf001):
    rows = {r.period: r for r in points.point_attainment(spark, sf001).collect()}
    assert len(rows) == 10
    fy = sum(rows[f"FY2026-Q{i}"].actual for i in range(1, 5))
    assert rows["FY2026"].actual == fy
