"""Reports over the table of stored-model manifests.

The manifest table is metadata (one row per stored model run), so the small
ranking windows here run over a table whose size is bounded by the number of
stored models, not by the workout data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREE_FAMILIES = ["random_forest", "gradient_boosting", "xgboost", "lightgbm"]
LINEAR_FAMILIES = ["linear_regression", "ridge", "lasso"]
BOOSTER_LIBRARIES = ["xgboost", "lightgbm"]


def folded_name(c: str = "name"):
    return F.lower(F.trim(F.col(c)))


def model_catalog(runs: DataFrame) -> DataFrame:
    """Newest readable run per (folded name, segment); one preferred row:
    the newest segmented model if any, else the newest model."""
    ok = runs.filter(F.col("status") == "ok").withColumn("name", folded_name())
    w = Window.partitionBy("name", "segment").orderBy(F.col("created_at").desc(), F.col("model_id").asc())
    kept = ok.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    pref = Window.orderBy(
        (F.col("kind") == "segmented").desc(), F.col("created_at").desc(), F.col("model_id").asc()
    )
    return kept.withColumn("preferred", F.row_number().over(pref) == 1).select(
        "name", "segment", "model_id", "kind", "created_at", "path", "r2", "mae", "preferred"
    )


def leaderboard(catalog: DataFrame, top: int = 5, gap: float = 0.02) -> DataFrame:
    """Per segment: top models by MAE, R² rank, winner, R² gap, competitive trees."""
    m = catalog.filter(F.col("mae").isNotNull())
    by_mae = Window.partitionBy("segment").orderBy(F.col("mae").asc(), F.col("r2").desc_nulls_last(), F.col("name").asc())
    by_r2 = Window.partitionBy("segment").orderBy(F.col("r2").desc_nulls_last(), F.col("name").asc())
    r = m.withColumn("rank", F.row_number().over(by_mae)).withColumn("r2_rank", F.row_number().over(by_r2))
    win = r.filter(F.col("rank") == 1).select("segment", F.col("r2").alias("_wr2"))
    r = r.join(win, "segment", "left").filter(F.col("rank") <= top)
    r2_gap = F.col("_wr2") - F.col("r2")
    return r.select(
        "segment",
        "name",
        F.col("rank").cast("int").alias("rank"),
        F.col("r2_rank").cast("int").alias("r2_rank"),
        "mae",
        "r2",
        (F.col("rank") == 1).alias("winner"),
        r2_gap.alias("r2_gap"),
        F.coalesce(F.col("name").isin(*TREE_FAMILIES) & (r2_gap <= gap), F.lit(False)).alias("competitive"),
    )


def model_grades(runs: DataFrame) -> DataFrame:
    name = folded_name()
    r2 = F.col("r2")
    grade = (
        F.when(r2.isNull(), F.lit(None).cast("string"))
        .when(r2 >= 0.90, "excellent")
        .when(r2 >= 0.85, "very_good")
        .when(r2 >= 0.80, "good")
        .when(r2 >= 0.70, "acceptable")
        .otherwise("poor")
    )
    codes = F.array(
        F.when(r2 < 0.80, F.lit("more_data")),
        F.when((r2 < 0.80) & name.isin(*LINEAR_FAMILIES), F.lit("try_trees")),
        F.when(F.col("cv_std") > 0.05, F.lit("unstable")),
        F.when(name.isin(*BOOSTER_LIBRARIES) & (F.col("n_rows") < 500), F.lit("overfit_risk")),
    )
    return runs.select(
        "model_id", name.alias("name"), grade.alias("grade"), F.filter(codes, lambda c: c.isNotNull()).alias("advice")
    )


def overfit_flags(runs: DataFrame) -> DataFrame:
    per_row = F.try_divide(F.size(F.col("features")).cast("double"), F.col("n_rows"))
    per_row = F.when(F.col("features").isNull(), F.lit(None).cast("double")).otherwise(per_row)
    x = runs.select(
        "model_id",
        (F.col("cv_mean") > 0.95).alias("cv_r2_high"),
        (F.col("mae") < 5).alias("mae_low"),
        (F.col("cv_std") > 0.1).alias("cv_unstable"),
        (per_row > 0.1).alias("too_many_features"),
    )
    return x.withColumn(
        "suspicious", F.col("cv_r2_high") | F.col("mae_low") | F.col("cv_unstable") | F.col("too_many_features")
    )
