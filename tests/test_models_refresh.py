import datetime as dt

from pyspark.sql import functions as F

from kpiloom.plans import models, productivity, refresh
from kpiloom.sources.tables import Tables


def test_close_model_beats_or_matches_the_base_rate(spark, sf001):
    t = Tables(spark, sf001)
    rows = models.labelled_settings(t)
    scored = models.deal_close_model(spark, sf001).join(rows, "setting_id")
    assert scored.count() == rows.filter(F.col("set_at") >= F.lit(models.TRAIN_BEFORE)).count()
    base = rows.filter(F.col("set_at") < F.lit(models.TRAIN_BEFORE)).select(F.avg("label")).first()[0]
    r = scored.agg(F.avg((F.col("close_probability") - F.col("label")) ** 2).alias("m"),
                   F.avg((F.lit(base) - F.col("label")) ** 2).alias("b"),
                   F.min("close_probability").alias("lo"), F.max("close_probability").alias("hi")).first()
    assert 0 <= r.lo <= r.hi <= 1
    assert r.m <= r.b + 0.005


def test_forecast_is_the_trailing_weekly_mean(spark, sf001):
    fc = models.settings_forecast(spark, sf001)
    weeks = fc.filter(F.col("block") == "total").orderBy("week_start").collect()
    assert weeks[0].week_start == dt.date(2027, 1, 1) and weeks[-1].week_end == dt.date(2027, 3, 31)
    as_of = models.FORECAST_AS_OF
    this_week = as_of - dt.timedelta(days=as_of.weekday())
    start = this_week - dt.timedelta(weeks=models.TRAILING_WEEKS)
    n = productivity.in_scope_settings(Tables(spark, sf001).settings).filter(
        (F.col("set_at") >= F.lit(start)) & (F.col("set_at") < F.lit(this_week))).count()
    full = [w for w in weeks if (w.week_end - w.week_start).days == 6]
    assert all(abs(w.forecast - n / models.TRAILING_WEEKS) < 1e-9 for w in full)


def test_daily_kpi_totals_match_the_quarter_counts(spark, sf001):
    daily = refresh.kpi_update_refresh(spark, sf001)
    totals = {r.kpi: r.n for r in daily.filter(
        (F.col("day") >= F.lit(dt.date(2025, 10, 1))) & (F.col("day") <= F.lit(dt.date(2026, 12, 31))))
        .groupBy("kpi").agg(F.sum("value").alias("n")).collect()}
    report = {r.kpi: r.v for r in productivity.productivity_report_refresh(spark, sf001)
              .filter(F.col("block") == "total").groupBy("kpi").agg(F.sum("value").alias("v")).collect()}
    assert totals["interviews_set"] == report["kpi_interviews_set.interviews_set"]
    assert totals["interviews_held"] == report["kpi_interviews_held.held"]
    assert totals["settings"] == report["kpi_setting_cases.cases"]
    assert totals["deals"] == report["kpi_deals.deals"]


def test_unit_prices_and_job_site_counts(spark, sf001):
    prices = refresh.deal_unit_price_refresh(spark, sf001).filter(F.col("block") == "total")
    deals = Tables(spark, sf001).deals
    assert prices.agg(F.sum("deals")).first()[0] == deals.select("deal_id").distinct().count()
    for r in prices.collect():
        assert abs(float(r.unit_price) - float(r.points) / r.deals) <= 0.005 + 1e-6
    site = refresh.job_site_data_refresh(spark, sf001)
    report = productivity.productivity_report_refresh(spark, sf001).filter(F.col("block") == "career_site")
    deals_site = site.filter((F.col("kpi") == "deals") & F.col("week_start").between(
        F.lit(dt.date(2025, 10, 1)), F.lit(dt.date(2026, 12, 31)))).agg(F.sum("value")).first()[0]
    deals_report = report.filter(F.col("kpi") == "kpi_deals.deals").agg(F.sum("value")).first()[0]
    assert deals_site == deals_report


def test_sales_productivity_counts_settings_once(spark, sf001):
    sales = refresh.sales_productivity_refresh(spark, sf001)
    assert sales.select("fiscal_quarter", "staff_id").distinct().count() == sales.count()
    scoped = productivity.in_scope_settings(Tables(spark, sf001).settings).filter(
        F.col("company_agent_id").isNotNull() & F.col("set_at").isNotNull())
    assert sales.agg(F.sum("settings")).first()[0] == scoped.count()
