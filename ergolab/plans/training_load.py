"""Training load of each athlete per week, against the four weeks before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ergolab.functions.exprs import nan_null
from ergolab.operators.cleaning import latest_workouts
from ergolab.plans.learning import fitted_pipeline
from ergolab.session import read_table

WEEKS_BEFORE = 4


def weekly_load(workouts: DataFrame, estimate: Column) -> DataFrame:
    """One row per athlete and week, Monday to Sunday, from the first workout week to the last.

    The load of a workout is its calories if they are positive, else ``estimate``, else 0. Workouts
    without a date and synthetic ones do not count. ``prior_load`` is the mean load of the four
    weeks before, null as long as there are not that many. Workouts are summed up per week before
    any window sees them, so an athlete with very many of them is no burden.
    """
    calories = nan_null("calories")
    load = F.coalesce(F.when(calories > 0, calories), nan_null(estimate), F.lit(0.0))
    real = workouts.where("date IS NOT NULL AND source <> 'SYNTHETIC'")
    real = real.select("athlete_id", F.date_trunc("week", "date").cast("date").alias("week_start"), nan_null("duration_hours").alias("h"), load.alias("l"))
    sums = real.groupBy("athlete_id", "week_start").agg(
        F.count(F.lit(1)).alias("n_workouts"), F.coalesce(F.sum("h"), F.lit(0.0)).alias("hours"), F.sum("l").alias("load")
    )
    in_order = Window.partitionBy("athlete_id").orderBy("week_start")
    # Each week also stands for the empty weeks up to the next one with workouts.
    until = F.coalesce(F.date_sub(F.lead("week_start").over(in_order), 7), F.col("week_start"))
    weeks = sums.withColumn("until", until).withColumn("week", F.explode(F.expr("sequence(week_start, until, interval 7 days)")))
    own = F.col("week") == F.col("week_start")
    filled = weeks.select(
        "athlete_id",
        F.col("week").alias("week_start"),
        *[F.when(own, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("n_workouts", "hours", "load")],
    )
    before = in_order.rowsBetween(-WEEKS_BEFORE, -1)
    prior = F.when(F.count(F.lit(1)).over(before) == WEEKS_BEFORE, F.avg("load").over(before))
    return filled.withColumn("prior_load", prior).withColumn("load_ratio", F.when(F.col("prior_load") != 0, F.try_divide("load", "prior_load")))


def weekly_training_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly load from the newest version of every workout; missing calories come from the calorie pipeline."""
    workouts = latest_workouts(read_table(spark, base_dir, "workouts"))
    return weekly_load(workouts, fitted_pipeline(spark, base_dir).prediction_expr())
