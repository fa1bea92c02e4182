import datetime as dt

from kpiloom.functions.criteria import criteria, in_period
from kpiloom.operators.periods import count_by_period


def test_overlapping_periods_each_count_a_row(spark):
    facts = spark.createDataFrame(
        [(dt.datetime(2026, 7, 31, 11, 7), "a"), (dt.datetime(2026, 8, 1, 0, 0), "a"),
         (dt.datetime(2026, 7, 27, 0, 0), "b"), (None, "a")], "ts timestamp_ntz, owner string")
    periods = spark.createDataFrame(
        [("Jul-5W", dt.date(2026, 7, 27), dt.date(2026, 7, 31)), ("Jul", dt.date(2026, 7, 1), dt.date(2026, 7, 31)),
         ("Aug-1W", dt.date(2026, 8, 1), dt.date(2026, 8, 2))],
        "period_id string, start_date date, end_date date")
    got = {(r.period_id, r.owner): r.n for r in count_by_period(facts, "ts", periods, ["owner"]).collect()}
    assert got == {("Jul-5W", "a"): 1, ("Jul-5W", "b"): 1, ("Jul", "a"): 1, ("Jul", "b"): 1, ("Aug-1W", "a"): 1}


def test_criteria_follow_blank_rules(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (None, "y"), (5, "#response_approved#")], "n int, tag string")
    rows = df.select(
        criteria(("tag", "<>", "#response_approved#")).alias("ne"),
        criteria(("n", ">=", 2), ("tag", "filled")).alias("ge_filled"),
        criteria(("n", "blank")).alias("blank"),
    ).collect()
    assert [r.ne for r in rows] == [True, True, True, False]
    assert [r.ge_filled for r in rows] == [False, False, False, True]
    assert [r.blank for r in rows] == [False, False, True, False]


def test_half_open_period(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 31, 23, 59, 59),), (dt.datetime(2026, 8, 1),),
                                (dt.datetime(2026, 7, 27),)], "t timestamp_ntz")
    got = [r.x for r in df.select(in_period("t", dt.date(2026, 7, 27), dt.date(2026, 7, 31)).alias("x")).collect()]
    assert got == [True, False, True]
