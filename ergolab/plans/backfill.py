"""Calories for activities whose documents report none, learned from those that report them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.functions.exprs import nan_null, seeded_hash, sex_encoded
from ergolab.ml.histogram_trees import TreeModel
from ergolab.ml.trees import booster, fit_tree
from ergolab.operators.cleaning import latest_versions
from ergolab.operators.features import latest_profiles
from ergolab.operators.sampling import mark_first
from ergolab.session import cut_lineage, read_table, run_folder
from ergolab.sources.activities import estimated_calories
from ergolab.sources.sinks import write_table

FEATURES = ["by_type", "hours", "elapsed_hours", "distance", "hr_avg", "hr_max", "climb", "sex", "age", "weight"]
BOOSTER = booster(rounds=100, depth=5, rate=0.1)
#: Hours at the overall rate that every activity type starts with, so that a rare type has a sound rate too.
PRIOR_HOURS = 5.0


def activity_features(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Newest document of every activity that moved, with the features of its calories.

    ``calories`` is null unless the document reports a positive value. Gaps stay null.
    """
    newest = latest_versions(docs, "id", "fetched_at").where("moving_time > 0")
    reported = nan_null("calories")
    x = newest.select(
        "id",
        "fetched_at",
        F.when(reported > 0, reported).alias("calories"),
        F.lower(F.trim(F.coalesce("type", F.lit("")))).alias("type"),
        (F.col("moving_time") / 3600.0).alias("hours"),
        (F.col("elapsed_time") / 3600.0).alias("elapsed_hours"),
        nan_null("distance").alias("distance"),
        nan_null("average_heartrate").alias("hr_avg"),
        nan_null("max_heartrate").alias("hr_max"),
        nan_null("total_elevation_gain").alias("climb"),
        F.col("athlete.id").cast("string").alias("athlete"),
    )
    p = latest_profiles(profiles)
    sex = F.when(F.col("_p_sex").isNotNull(), sex_encoded("_p_sex"))
    j = x.join(p, x["athlete"] == p["_pid"], "left")
    return j.select(*x.columns, sex.alias("sex"), F.col("_p_age").alias("age"), F.col("_p_weight").alias("weight"))


def with_type_rate(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``by_type``: the hours of a row at the calories per hour of its type in ``train``."""
    known = train.where("calories IS NOT NULL")
    overall = known.agg((F.sum("calories") / F.sum("hours")).alias("overall"))
    sums = known.groupBy("type").agg(F.sum("calories").alias("_c"), F.sum("hours").alias("_h"))
    x = rows.join(sums, "type", "left").crossJoin(F.broadcast(overall))
    none = F.lit(0.0)
    rate = (F.coalesce("_c", none) + PRIOR_HOURS * F.col("overall")) / (F.coalesce("_h", none) + PRIOR_HOURS)
    return x.withColumn("by_type", rate * F.col("hours")).drop("_c", "_h", "overall")


def fit_backfill(train: DataFrame) -> TreeModel:
    """Booster on the rows with reported calories; the rates per type must be there."""
    return fit_tree(BOOSTER, train, FEATURES)


def heldout_error(known: DataFrame, share: float = 0.2) -> DataFrame:
    """Mean absolute error on a hash-drawn share of the reported activities that no fit has seen: of the
    model, of the estimate by heart rate and duration, and of the training mean."""
    drawn = mark_first(known, seeded_hash("backfill:42:", "id"), F.ceil(F.lit(share) * F.col("_total")), ("id", "fetched_at"))
    drawn = cut_lineage(drawn)
    train = drawn.where("NOT _first")
    rows = with_type_rate(drawn, train)
    test = fit_backfill(rows.where("NOT _first")).transform(rows.where("_first"), "predicted")
    mean = F.broadcast(train.agg(F.avg("calories").alias("mean")))
    fallback = estimated_calories(F.lit(None).cast("double"), F.col("hr_avg"), F.col("hours"))
    error = lambda guess: F.avg(F.abs(F.col("calories") - guess))
    return test.crossJoin(mean).agg(
        F.count(F.lit(1)).alias("n"),
        error(F.greatest("predicted", F.lit(0.0))).alias("mae"),
        error(fallback).alias("fallback_mae"),
        error(F.col("mean")).alias("mean_mae"),
    )


def backfill(docs: DataFrame, profiles: DataFrame, report_path: str | None = None) -> DataFrame:
    """One row per activity: reported calories unchanged, missing ones predicted and marked.

    With ``report_path``, the error on held-out activities is written there as a table. Without any
    reported calories there is nothing to learn from, and the estimate by heart rate and duration is used.
    """
    rows = cut_lineage(activity_features(docs, profiles))
    known = rows.where("calories IS NOT NULL")
    if known.isEmpty():
        guess: Column = estimated_calories(F.lit(None).cast("double"), F.col("hr_avg"), F.col("hours"))
        scored = rows.withColumn("predicted", guess)
    else:
        if report_path:
            write_table(heldout_error(known), report_path)
        rated = with_type_rate(rows, known)
        scored = fit_backfill(rated.where("calories IS NOT NULL")).transform(rated, "predicted")
    calories = F.coalesce("calories", F.greatest("predicted", F.lit(0.0)))
    return scored.select(F.col("id").alias("activity_id"), "fetched_at", calories.alias("calories"), F.col("calories").isNull().alias("predicted"))


def backfill_calories(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Fill in missing calories of all activities; the held-out error goes to ``<out>/error``."""
    out = out or run_folder(spark, "calorie-backfill")
    return backfill(read_table(spark, base_dir, "activities"), read_table(spark, base_dir, "profiles"), f"{out}/error")
