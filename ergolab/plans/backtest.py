"""How the calorie model does on each year when it has only seen the years before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.functions.exprs import nan_null
from ergolab.ml.additive import union_pipeline_stats
from ergolab.ml.linear import fit_linear
from ergolab.ml.pipeline import CaloriePipeline
from ergolab.ml.prep import SCALED_FEATURES
from ergolab.operators import evaluation as E
from ergolab.operators.cleaning import activity_aware_clean, latest_workouts
from ergolab.session import cut_lineage, read_table

RESULT = "year int, n_train bigint, n_test bigint, mae double, rmse double, r2 double, baseline_mae double"


def _by_year(values: dict[int, Column]) -> Column:
    return reduce(lambda case, item: case.when(F.col("year") == item[0], item[1]), values.items(), F.when(F.lit(False), F.lit(0.0)))


def backtest(workouts: DataFrame) -> DataFrame:
    """Error of the calorie pipeline on each year but the first, fitted on all rows of earlier years.

    ``workouts`` have calories; rows without a date do not count. ``baseline_mae`` is the error of
    predicting the mean calories of the training rows. Every year is summed up once, and the models
    of all years are solved from running totals.
    """
    rows = cut_lineage(workouts.where("date IS NOT NULL").withColumn("year", F.year("date")))
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())
    if len(years) < 2:
        return rows.sparkSession.createDataFrame([], RESULT)
    stats = union_pipeline_stats(rows, "year", {year: years[:i] for i, year in enumerate(years) if i})
    models = {year: CaloriePipeline(fills, scaler, fit_linear(None, SCALED_FEATURES, stats=gram), {}, int(gram.n)) for year, (fills, scaler, gram) in stats.items()}
    scored = rows.where(F.col("year") > years[0]).select(
        "year",
        nan_null("calories").alias("actual"),
        _by_year({year: m.prediction_expr() for year, m in models.items()}).alias("predicted"),
        _by_year({year: F.lit(float(gram.mean_y)) for year, (_, _, gram) in stats.items()}).alias("mean"),
    )
    errors = scored.groupBy("year").agg(*E.metric_aggregates(), F.avg(F.abs(F.col("actual") - F.col("mean"))).alias("baseline_mae"))
    n_train = _by_year({year: F.lit(m.n_train) for year, m in models.items()}).cast("bigint")
    return errors.select("year", n_train.alias("n_train"), F.col("n").alias("n_test"), "mae", F.sqrt("mse").alias("rmse"), E.r2_expr().alias("r2"), "baseline_mae")


def yearly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backtest on the newest version of every workout, cleaned with the distance rule for distance sports."""
    return backtest(activity_aware_clean(latest_workouts(read_table(spark, base_dir, "workouts"))))
