import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiloom.plans import productivity as p
from kpiloom.plans import reference_sql
from kpiloom.sources.tables import Tables
from tests.compare import assert_same_rows, duck_rows


@pytest.fixture(scope="module")
def report(spark, sf001):
    return p.productivity_report_refresh(spark, sf001).cache()


def test_report_matches_reference_sql(report, sf001):
    expected = duck_rows(sf001, reference_sql("productivity_report_refresh"))
    assert_same_rows(report, expected, ["fiscal_quarter", "block", "kpi"])


def test_report_shape(report):
    counts = {(r.block, r.n) for r in report.groupBy("fiscal_quarter", "block").agg(F.count("*").alias("n")).collect()}
    assert {n for b, n in counts if b == "total"} == {42}
    assert {n for b, n in counts if b != "total"} == {41}
    assert report.count() == 5 * (42 + 6 * 41)


@pytest.mark.parametrize("name", sorted(p.Productivity.QUERY_BASES))
def test_kpi_queries_agree_with_report(spark, sf001, report, name):
    got = getattr(p, name)(spark, sf001)
    cols = [c for q, c in p.REPORT_KPIS if q == name]
    assert got.columns == ["fiscal_quarter", "block", *cols]
    long = got.select("fiscal_quarter", "block", F.inline(F.array(*[
        F.struct(F.lit(f"{name}.{c}").alias("kpi"), F.col(c).cast("double").alias("value")) for c in cols])))
    a = {(r.fiscal_quarter, r.block, r.kpi): r.value for r in long.collect()}
    b = {(r.fiscal_quarter, r.block, r.kpi): r.value
         for r in report.filter(F.col("kpi").startswith(name + ".")).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9, k


def test_pivot_round_trip(spark, sf001, report):
    grid = p.report_pivot_of(report)
    assert grid.count() == 42 + 6 * 41
    back = p.unpivot_report(grid).filter(
        (F.col("block") == "total") | (F.col("kpi") != "kpi_headcount.headcount"))
    a = sorted((r.fiscal_quarter, r.block, r.kpi, r.value) for r in back.select(
        "fiscal_quarter", "block", "kpi", "value").collect())
    b = sorted((r.fiscal_quarter, r.block, r.kpi, r.value) for r in report.select(
        "fiscal_quarter", "block", "kpi", "value").collect())
    assert a == b


def test_channel_gaps_come_only_from_unknown_channels(spark, sf001, report):
    gaps = p.reconcile_breakdown_of(report).collect()
    assert gaps and all(g.gap > 0 for g in gaps)


def test_same_day_cut_never_exceeds_full_counts(spark, sf001, report):
    cut = p.productivity_report_same_day(spark, sf001)
    joined = cut.alias("c").join(report.alias("r"), ["fiscal_quarter", "block", "kpi"]).filter(
        F.col("kpi").isin(list(p.ADDITIVE_KPIS)))
    assert joined.filter(F.col("c.value") > F.col("r.value")).count() == 0
    assert joined.filter(F.col("c.value") < F.col("r.value")).count() > 0


def test_format_kpi_examples(spark):
    rows = [("FY2026-Q1", "total", "kpi_setting_rates.case_rate", 0.4),
            ("FY2026-Q1", "total", "kpi_deals.per_agent", 1234.5),
            ("FY2026-Q1", "total", "kpi_deals.deals", 1234.0),
            ("FY2026-Q1", "total", "kpi_close_rates.all", None),
            ("FY2026-Q1", "total", "kpi_interviews_held.per_agent", 4.375)]
    df = spark.createDataFrame(rows, "fiscal_quarter string, block string, kpi string, value double")
    shown = [r.shown for r in p.format_kpi_of(df).collect()]
    assert shown == ["40.0%", "1,234.50", "1,234", "-", "4.38"]


def test_exact_mean_rounds_half_up(spark):
    df = spark.createDataFrame([("0.05", 2), ("1.00", 3), ("2.00", 3), ("1.00", 0)], "t string, n long") \
        .select(F.col("t").cast("decimal(18,2)").alias("t"), "n")
    got = [r.m for r in df.select(p.exact_mean_2dp(F.col("t"), F.col("n")).alias("m")).collect()]
    assert [str(g) if g is not None else None for g in got] == ["0.03", "0.33", "0.67", None]


def test_headcount_counts_first_master_row_only(spark):
    # made-up staff master: staff 7 moves to a non-counted role on a later row
    rows = [(1, 7, "candidate_agent_a", dt.date(2020, 1, 1), None),
            (2, 7, "front", dt.date(2020, 1, 1), None),
            (3, 8, "company_agent", dt.date(2026, 2, 1), None),
            (4, None, "company_agent", dt.date(2020, 1, 1), None)]
    staff = spark.createDataFrame(rows, "row_no long, staff_id long, role string, joined_on date, left_on date") \
        .selectExpr("*", "'x' short_name", "'t' team", "'s' section", "'full_time' employment")

    class T(Tables):
        staff_master = staff

    got = {r.fiscal_quarter: r.headcount for r in p.Productivity(T(spark, "unused")).kpi_query(
        "kpi_headcount").collect()}
    assert got["FY2026-Q1"] == 1 and got["FY2026-Q2"] == 2


def test_periods_equal_to_quarters_have_their_values(spark, sf001, report):
    quarters = [p.Period(q, *p.cal.quarter_bounds(q)) for q in p.QUARTERS]
    periods = p.productivity_report_periods(spark, sf001, [*quarters, p.Period("all", quarters[0].first, quarters[-1].last)])
    found = periods.filter("period <> 'all'").withColumnRenamed("period", "fiscal_quarter").drop("start_date", "end_date")
    assert_same_rows(found, report.toPandas(), ["fiscal_quarter", "block", "kpi"])


PERIOD_COUNTS = """
    WITH periods(period, a, b) AS (VALUES
        ('FY2026', DATE '2025-10-01', DATE '2026-09-30'), ('FY2026-H2', DATE '2026-04-01', DATE '2026-09-30'),
        ('FY2027-Q1', DATE '2026-10-01', DATE '2026-12-31'), ('Jul-5W', DATE '2026-07-27', DATE '2026-07-31'),
        ('FY2027-Q2', DATE '2027-01-01', DATE '2027-03-31')),
    held AS (SELECT period, count(DISTINCT interview_id) AS n FROM interviews, periods
             WHERE held_at::DATE BETWEEN a AND b AND kind IS DISTINCT FROM 0 GROUP BY period),
    scope AS (SELECT DISTINCT period, setting_id, candidate_id, company_id, set_at, kind,
                     coalesce(interview_on BETWEEN a AND b, FALSE) AS near
              FROM settings, periods
              WHERE set_at::DATE BETWEEN a AND b AND valid = 1 AND employment IS DISTINCT FROM 'part_time'),
    cases AS (SELECT period, count(*) AS n, count_if(near) AS near FROM scope GROUP BY period),
    persons AS (SELECT period, count(*) AS n, count_if(kind = 2) AS again, count_if(near) AS near FROM (
                    SELECT * FROM scope QUALIFY row_number() OVER (
                        PARTITION BY period, candidate_id ORDER BY set_at, setting_id) = 1) GROUP BY period),
    companies AS (SELECT period, count(DISTINCT company_id) AS n FROM scope GROUP BY period)
    SELECT period, coalesce(held.n, 0), coalesce(cases.n, 0), coalesce(cases.near, 0), coalesce(persons.n, 0),
           coalesce(persons.again, 0), coalesce(persons.near, 0), coalesce(companies.n, 0)
    FROM periods LEFT JOIN held USING (period) LEFT JOIN cases USING (period) LEFT JOIN persons USING (period)
         LEFT JOIN companies USING (period)
"""


def test_overlapping_periods_count_rows_and_firsts_of_their_own(spark, sf001):
    names = ["kpi_interviews_held.held", "kpi_setting_cases.cases", "kpi_setting_cases.from_quarter_interviews",
             "kpi_setting_persons.persons", "kpi_setting_persons.repeat", "kpi_setting_persons.from_quarter_interviews",
             "kpi_setting_companies.companies"]
    rows = p.productivity_report_periods(spark, sf001).collect()
    assert len(rows) == 5 * (42 + 6 * 41)
    values = {(row.period, row.kpi): row.value for row in rows if row.block == "total"}
    for period, *counts in duck_rows(sf001, PERIOD_COUNTS).itertuples(index=False):
        assert [values[period, name] for name in names] == counts, period


def test_period_job_replaces_only_the_periods_given(spark, sf0001, tmp_path):
    from kpiloom import cli
    from kpiloom.sources.sinks import PartitionedTable

    june = cli.period("Jun:2026-06-01:2026-06-30")
    cli.productivity_periods(spark, sf0001, str(tmp_path), [june, cli.period("H2:2026-04-01:2026-09-30")])
    cli.productivity_periods(spark, sf0001, str(tmp_path), [cli.period("Jun:2026-06-01:2026-06-07")])
    table = PartitionedTable(spark, str(tmp_path), ["period"]).read()
    ends = {(row.period, row.end_date) for row in table.select("period", "end_date").distinct().collect()}
    assert ends == {("Jun", dt.date(2026, 6, 7)), ("H2", dt.date(2026, 9, 30))}
    with pytest.raises(ValueError):
        cli.productivity_periods(spark, sf0001, str(tmp_path), [june, june])
