"""Close-probability scoring and a weekly settings forecast.

``deal_close_model`` learns, from past in-scope settings, the share that
closed (a deal carries their setting id), by grade and by grade x hands x
newness.  Each cell's rate is shrunk towards its parent (grade, then the
overall rate) with a prior weight, so sparse cells cannot move far from the
base rate: the model is never worse calibrated than the base rate by more
than the shrinkage allows, and improves on it where a cell has real signal.
Training and scoring are group-bys and equi-joins on the small rate tables.

``settings_forecast`` projects each week of the coming quarter from the mean
weekly count of the trailing weeks before the as-of date, per block.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions import calendar as cal
from kpiloom.functions.criteria import BLOCKS, blocks_of
from kpiloom.plans.productivity import in_scope_settings
from kpiloom.sources.tables import Tables

TRAIN_BEFORE = dt.datetime(2026, 7, 1)
PRIOR_WEIGHT = 200.0


def labelled_settings(tables: Tables) -> DataFrame:
    """In-scope settings with ``label`` 1 when some deal carries the setting id."""
    closed = (tables.deals.filter(F.col("setting_id").isNotNull()).select("setting_id").distinct()
              .withColumn("label", F.lit(1)))
    cols = ["setting_id", "valid", "employment", "set_at", "grade", "hands", "kind"]
    return (in_scope_settings(tables.settings.select(*cols))
            .join(closed, "setting_id", "left")
            .select("setting_id", "set_at", F.coalesce("grade", F.lit("none")).alias("g"),
                    F.coalesce(F.col("hands").cast("string"), F.lit("none")).alias("h"),
                    F.when(F.col("kind") == 2, "repeat").otherwise("new").alias("k"),
                    F.coalesce("label", F.lit(0)).alias("label")))


def fit_close_rates(train: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> dict:
    """Shrunk close rates: overall (a scalar column), per grade, per grade x hands x newness."""
    overall = train.select(F.avg("label")).scalar()
    by_grade = (train.groupBy("g").agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"))
                .select("g", ((F.col("pos") + prior_weight * overall) / (F.col("n") + prior_weight))
                        .alias("p1")))
    by_cell = (train.groupBy("g", "h", "k").agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"))
               .join(by_grade, "g")
               .select("g", "h", "k", ((F.col("pos") + prior_weight * F.col("p1")) / (F.col("n") + prior_weight))
                       .alias("p2")))
    return {"overall": overall, "grade": by_grade, "cell": by_cell}


def score(rows: DataFrame, model: dict) -> DataFrame:
    """``close_probability`` of each row from its most specific known cell."""
    scored = (rows.join(model["cell"], ["g", "h", "k"], "left")
              .join(model["grade"].select("g", "p1"), "g", "left")
              .withColumn("close_probability", F.coalesce("p2", "p1", model["overall"]).cast("double")))
    return scored


def deal_close_model_of(tables: Tables, train_before: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    rows = labelled_settings(tables)
    train = rows.filter(F.col("set_at") < cal.ntz(train_before))
    recent = rows.filter(F.col("set_at") >= cal.ntz(train_before))
    return score(recent, fit_close_rates(train)).select("setting_id", "close_probability")


def deal_close_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close probability of every in-scope setting made from July 2026 on."""
    return deal_close_model_of(Tables(spark, source_dir))


# --------------------------------------------------------------------------- forecast

FORECAST_AS_OF = dt.date(2026, 11, 18)
TRAILING_WEEKS = 13


def settings_forecast_of(tables: Tables, as_of: dt.date = FORECAST_AS_OF,
                         trailing_weeks: int = TRAILING_WEEKS) -> DataFrame:
    """Weekly in-scope settings forecast for the fiscal quarter after ``as_of``, per block.

    Basis: the mean count of the ``trailing_weeks`` full Monday weeks before
    the week of ``as_of``.  Weeks clipped to the quarter are scaled by their
    number of days.
    """
    this_week = as_of - dt.timedelta(days=as_of.weekday())
    basis_start = this_week - dt.timedelta(weeks=trailing_weeks)
    rows = tables.settings.select("setting_id", "valid", "employment", "set_at", "channel")
    basis = (in_scope_settings(cal.within(rows, (basis_start, this_week), "set_at"))
             .select(F.explode(blocks_of("channel")).alias("block"))
             .groupBy("block").agg((F.count(F.lit(1)) / trailing_weeks).alias("weekly_mean")))
    _, q_last = cal.quarter_bounds(cal.fiscal_quarter_label(as_of))
    n_first, n_last = cal.quarter_bounds(cal.fiscal_quarter_label(q_last + dt.timedelta(days=1)))
    weeks, d = [], n_first
    while d <= n_last:
        end = min(d - dt.timedelta(days=d.weekday()) + dt.timedelta(days=6), n_last)
        weeks.append([(b, d, end, (end - d).days + 1) for b in BLOCKS])
        d = end + dt.timedelta(days=1)
    grid = tables.spark.createDataFrame([r for w in weeks for r in w],
                                        "block string, week_start date, week_end date, days int")
    return grid.join(basis, "block", "left").select(
        "block", "week_start", "week_end",
        (F.coalesce("weekly_mean", F.lit(0.0)) * F.col("days") / 7).cast("double").alias("forecast"),
        F.lit(trailing_weeks).alias("basis_weeks"))


def settings_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly settings forecast for the quarter after 2026-11-18."""
    return settings_forecast_of(Tables(spark, source_dir))
