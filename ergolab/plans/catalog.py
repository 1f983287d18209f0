"""Jobs over the stored-model manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ergolab.operators import catalog as K
from ergolab.session import read_table


def model_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.model_catalog(read_table(spark, base_dir, "model_runs"))


MODEL_CATALOG_SQL = (
    "WITH k AS (SELECT * REPLACE (lower(trim(name)) AS name) FROM model_runs WHERE status = 'ok' "
    "QUALIFY row_number() OVER (PARTITION BY lower(trim(name)), segment ORDER BY created_at DESC, model_id ASC) = 1) "
    "SELECT name, segment, model_id, kind, created_at, path, r2, mae, "
    "row_number() OVER (ORDER BY kind = 'segmented' DESC, created_at DESC, model_id ASC) = 1 AS preferred FROM k"
)


def leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.leaderboard(model_catalog(spark, base_dir))


LEADERBOARD_SQL = (
    f"WITH c AS ({MODEL_CATALOG_SQL}), m AS (SELECT * FROM c WHERE mae IS NOT NULL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY mae ASC, r2 DESC NULLS LAST, name ASC) AS rk, "
    "row_number() OVER (PARTITION BY segment ORDER BY r2 DESC NULLS LAST, name ASC) AS r2k FROM m), "
    "w AS (SELECT segment, r2 AS wr2 FROM r WHERE rk = 1) "
    "SELECT r.segment, name, CAST(rk AS INTEGER) AS rank, CAST(r2k AS INTEGER) AS r2_rank, mae, r2, rk = 1 AS winner, "
    "wr2 - r2 AS r2_gap, coalesce(name IN ('random_forest', 'gradient_boosting', 'xgboost', 'lightgbm') AND wr2 - r2 <= 0.02, false) AS competitive "
    "FROM r LEFT JOIN w ON r.segment = w.segment WHERE rk <= 5"
)


def model_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.model_grades(read_table(spark, base_dir, "model_runs"))


MODEL_GRADES_SQL = (
    "SELECT model_id, lower(trim(name)) AS name, CASE WHEN r2 IS NULL THEN NULL WHEN r2 >= 0.90 THEN 'excellent' "
    "WHEN r2 >= 0.85 THEN 'very_good' WHEN r2 >= 0.80 THEN 'good' WHEN r2 >= 0.70 THEN 'acceptable' ELSE 'poor' END AS grade, "
    "list_filter([CASE WHEN r2 < 0.80 THEN 'more_data' END, "
    "CASE WHEN r2 < 0.80 AND lower(trim(name)) IN ('linear_regression', 'ridge', 'lasso') THEN 'try_trees' END, "
    "CASE WHEN cv_std > 0.05 THEN 'unstable' END, "
    "CASE WHEN lower(trim(name)) IN ('xgboost', 'lightgbm') AND n_rows < 500 THEN 'overfit_risk' END], lambda x: x IS NOT NULL) AS advice "
    "FROM model_runs"
)


def overfit_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.overfit_flags(read_table(spark, base_dir, "model_runs"))


OVERFIT_FLAGS_SQL = (
    "WITH f AS (SELECT model_id, cv_mean > 0.95 AS cv_r2_high, mae < 5 AS mae_low, cv_std > 0.1 AS cv_unstable, "
    "CASE WHEN features IS NULL OR n_rows = 0 THEN NULL ELSE len(features) / n_rows END > 0.1 AS too_many_features FROM model_runs) "
    "SELECT *, cv_r2_high OR mae_low OR cv_unstable OR too_many_features AS suspicious FROM f"
)
