"""Accuracy and sensitivity jobs.

Predictions stand in as the model-free formula estimate over the
activity-aware cleaned workouts, so the reports can be checked against plain
SQL; the operators accept any table of actual and predicted values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.operators import cleaning as C
from ergolab.operators import evaluation as E
from ergolab.plans.sqlparts import AWARE, STRICT, formula, fuzzy_category, nn
from ergolab.session import read_table, run_folder


def scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned workouts with ``actual`` and ``predicted`` (formula estimate), non-null."""
    w = C.activity_aware_clean(read_table(spark, base_dir, "workouts"))
    return E.formula_predictions(w).filter(F.col("predicted").isNotNull())


SCORED_SQL = f"SELECT *, {nn('calories')} AS actual, {formula()} AS predicted FROM workouts WHERE {AWARE} AND {formula()} IS NOT NULL"


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.regression_metrics(scored_rows(spark, base_dir))


REGRESSION_METRICS_SQL = (
    f"WITH s AS ({SCORED_SQL}), a AS (SELECT count(*) AS n, avg(abs(actual - predicted)) AS mae, "
    "avg((actual - predicted) * (actual - predicted)) AS mse, sum((actual - predicted) * (actual - predicted)) AS sse, "
    "var_pop(actual) * count(*) AS sst, avg(actual) AS mean_actual FROM s) "
    "SELECT n, mae, sqrt(mse) AS rmse, CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1e0 ELSE 0e0 END ELSE 1 - sse / sst END AS r2, "
    "mean_actual, 100e0 * mae / mean_actual AS mae_pct FROM a"
)


def residual_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.residual_stats(scored_rows(spark, base_dir))


RESIDUAL_STATS_SQL = (
    f"WITH s AS (SELECT actual - predicted AS r FROM ({SCORED_SQL})) "
    "SELECT count(*) AS n, avg(r) AS mean, stddev_samp(r) AS stddev, quantile_cont(r, 0.5) AS median, "
    "quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.75) AS q3 FROM s"
)


def approx_residual_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.residual_stats(scored_rows(spark, base_dir), approximate=True).select("n", "mean", "median", "q1", "q3")


def error_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.error_by_band(scored_rows(spark, base_dir))


ERROR_BY_BAND_SQL = (
    f"WITH s AS ({SCORED_SQL}), b AS (SELECT *, CASE WHEN actual >= 0 AND actual < 300 THEN 'Easy' "
    "WHEN actual >= 300 AND actual < 600 THEN 'Moderate' WHEN actual >= 600 AND actual < 1000 THEN 'Intense' "
    "WHEN actual >= 1000 AND actual < 1500 THEN 'Very Intense' WHEN actual >= 1500 AND actual < 2000 THEN 'Extreme' END AS band FROM s) "
    "SELECT band, count(*) AS n, avg(abs(actual - predicted)) AS mae, sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse, "
    "avg(actual) AS mean_actual, 100e0 * avg(abs(actual - predicted)) / avg(actual) AS mae_pct FROM b WHERE band IS NOT NULL GROUP BY band"
)


def error_by_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.error_by_bin(scored_rows(spark, base_dir))


ERROR_BY_BIN_SQL = (
    f"WITH s AS ({SCORED_SQL}), st AS (SELECT min(actual) AS lo, max(actual) AS hi, (max(actual) - min(actual)) / 5 AS width FROM s), "
    "b AS (SELECT CASE WHEN width = 0 THEN 1 ELSE least(greatest(CAST(ceil((actual - lo) / width) AS INTEGER), 1), 5) END AS bin, "
    "abs(actual - predicted) AS e FROM s, st), g AS (SELECT bin, count(*) AS n, avg(e) AS mae FROM b GROUP BY bin), "
    "grid AS (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS bin) "
    "SELECT grid.bin, lo + (grid.bin - 1) * width AS bin_lo, lo + grid.bin * width AS bin_hi, "
    "CAST(coalesce(g.n, 0) AS BIGINT) AS n, coalesce(g.mae, 0e0) AS mae FROM grid CROSS JOIN st LEFT JOIN g ON grid.bin = g.bin"
)


def error_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.error_by_activity(scored_rows(spark, base_dir))


_R2_SQL = (
    "CASE WHEN var_pop(actual) * count(*) = 0 THEN CASE WHEN sum((actual - predicted) * (actual - predicted)) = 0 "
    "THEN 1e0 ELSE 0e0 END ELSE 1 - sum((actual - predicted) * (actual - predicted)) / (var_pop(actual) * count(*)) END"
)

ERROR_BY_ACTIVITY_SQL = (
    f"WITH s AS ({SCORED_SQL}) "
    f"SELECT 'all' AS level, CAST(NULL AS VARCHAR) AS activity_type, count(*) AS n, {_R2_SQL} AS r2, "
    "avg(abs(actual - predicted)) AS mae, CAST(NULL AS VARCHAR) AS fuzzy_category FROM s "
    f"UNION ALL SELECT 'activity', activity_type, count(*), {_R2_SQL}, avg(abs(actual - predicted)), "
    f"{fuzzy_category()} FROM s WHERE activity_type IS NOT NULL GROUP BY activity_type HAVING count(*) > 5"
)


def weight_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.weight_sensitivity(C.strict_clean(read_table(spark, base_dir, "workouts")))


def _sensitivity_sql() -> str:
    ests = ", ".join(formula(f"{t!r}e0".replace(".0e0", "e0")) for t in E.TRIAL_WEIGHTS)
    return (
        f"WITH e AS (SELECT workout_id, activity_type, least({ests}) AS mn, greatest({ests}) AS mx FROM workouts WHERE {STRICT}) "
        "SELECT workout_id, activity_type, mn AS min_estimate, mx AS max_estimate, mx - mn AS impact, "
        "CASE WHEN mn = 0 THEN NULL ELSE 100e0 * (mx - mn) / mn END AS impact_pct FROM e"
    )


WEIGHT_SENSITIVITY_SQL = _sensitivity_sql()


def sensitivity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.sensitivity_summary(weight_sensitivity(spark, base_dir))


SENSITIVITY_SUMMARY_SQL = (
    f"WITH s AS ({WEIGHT_SENSITIVITY_SQL}) "
    "SELECT CAST(NULL AS VARCHAR) AS activity_type, count(*) AS n, avg(impact) AS mean_impact, avg(impact_pct) AS mean_impact_pct FROM s "
    "UNION ALL SELECT activity_type, count(*), avg(impact), avg(impact_pct) FROM s WHERE activity_type IS NOT NULL GROUP BY activity_type"
)


def weight_impact_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight summary, yearly weight, weight-calorie correlations and weight
    sensitivity over strictly cleaned workouts, as one long report table."""
    from ergolab.operators import profiling as P

    rows = C.strict_clean(read_table(spark, base_dir, "workouts"))
    summary = P.column_summary(rows, "weight_kg")
    parts = [
        summary.select(
            F.lit("summary").alias("section"),
            F.lit("all").alias("subject"),
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                        for m in ("n", "min", "max", "range", "mean", "stddev", "n_distinct")
                    ]
                )
            ),
        ),
        P.yearly_weight(rows).select(
            F.lit("yearly").alias("section"),
            F.col("year").cast("string").alias("subject"),
            F.inline(
                F.array(
                    *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("n", "mean", "min", "max", "stddev")]
                )
            ),
        ),
        P.weight_calorie_correlation(rows).select(
            F.lit("correlation").alias("section"),
            F.col("group_name").alias("subject"),
            F.inline(
                F.array(
                    F.struct(F.lit("r").alias("metric"), F.col("r").alias("value")),
                    F.struct(F.lit("n").alias("metric"), F.col("n").cast("double").alias("value")),
                )
            ),
        ),
        E.sensitivity_summary(E.weight_sensitivity(rows)).select(
            F.lit("sensitivity").alias("section"),
            F.coalesce(F.col("activity_type"), F.lit("all")).alias("subject"),
            F.inline(
                F.array(
                    F.struct(F.lit("mean_impact").alias("metric"), F.col("mean_impact").alias("value")),
                    F.struct(F.lit("mean_impact_pct").alias("metric"), F.col("mean_impact_pct").alias("value")),
                )
            ),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    path = run_folder(spark, "weight-impact")
    write_report(out, path)
    return spark.read.parquet(path)


def write_report(report: DataFrame, path: str) -> None:
    """Store a long-form report table."""
    report.write.mode("overwrite").parquet(path)
