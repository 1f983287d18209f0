"""Feature, enrichment and formula-estimate jobs over the stored workout table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.functions.exprs import effort_tier, formula_estimate_of, fuel_tier, nan_null
from ergolab.operators.features import dynamic_age as dynamic_age_op
from ergolab.operators.features import profile_enrich as profile_enrich_op
from ergolab.operators.features import workout_features as workout_features_op
from ergolab.operators.features import FEATURE_COLUMNS
from ergolab.plans.sqlparts import div, formula, nn
from ergolab.session import read_table


def workout_features(spark: SparkSession, base_dir: str) -> DataFrame:
    df = workout_features_op(read_table(spark, base_dir, "workouts"))
    return df.select("workout_id", *FEATURE_COLUMNS)


WORKOUT_FEATURES_SQL = (
    f"WITH b AS (SELECT workout_id, sex, {nn('duration_hours')} AS h, {nn('distance_m')} AS d, {nn('hr_avg')} AS hr, "
    f"{nn('hr_max')} AS hm, {nn('elev_gain_m')} AS eg, {nn('weight_kg')} AS w FROM workouts), "
    "v AS (SELECT coalesce(min(w) < max(w), false) AS varies FROM b), "
    "c AS (SELECT *, d / 1000e0 AS km, hr * h * 60e0 AS tb, coalesce(d > 0, false) AS hd FROM b) "
    "SELECT workout_id, "
    f"CASE WHEN hd THEN {div('h', 'km')} ELSE 0e0 END AS pace, "
    f"CASE WHEN hd THEN {div('km', 'h')} ELSE 0e0 END AS speed, "
    f"CASE WHEN hd THEN {div('eg', 'km')} ELSE 0e0 END AS climb_per_km, "
    f"{div('hr', 'hm')} AS intensity_ratio, 100e0 * {div('hr', 'hm')} AS pct_max_hr, hm - 70e0 AS hr_reserve, "
    f"{div('hr - 70e0', 'hm - 70e0')} AS hr_zone, {div('hr', 'hm')} * h AS intensity_duration, tb AS total_beats, "
    f"{div('d', 'tb')} AS m_per_beat, CAST(CASE WHEN coalesce(lower(trim(sex)) = 'm', false) THEN 1 ELSE 0 END AS INTEGER) AS sex_encoded, "
    "CASE WHEN varies THEN h * w END AS weight_x_hours, CASE WHEN varies THEN km * w END AS weight_x_km, "
    "CASE WHEN varies THEN hr * w / 100e0 END AS weight_x_hr FROM c CROSS JOIN v"
)


def dynamic_age(spark: SparkSession, base_dir: str) -> DataFrame:
    return dynamic_age_op(read_table(spark, base_dir, "workouts"), read_table(spark, base_dir, "profiles"))


DYNAMIC_AGE_SQL_TEMPLATE = (
    "WITH lp AS (SELECT pid, p_birth AS birth FROM (LATEST_PROFILES)), "
    f"st AS (SELECT athlete_id, min({nn('age')}) AS amin, max({nn('age')}) AS amax, min(date) AS dmin, max(date) AS dmax FROM workouts GROUP BY athlete_id), "
    "dyn AS (SELECT st.athlete_id, lp.birth FROM st JOIN lp ON st.athlete_id = lp.pid "
    "WHERE st.amin = st.amax AND (st.dmax - st.dmin) > 365.25 AND lp.birth IS NOT NULL) "
    "SELECT w.workout_id, w.athlete_id, w.date, w.age AS age_before, "
    "CASE WHEN dyn.birth IS NOT NULL AND w.date IS NOT NULL THEN (w.date - dyn.birth) / 365.25 ELSE w.age END AS age "
    "FROM workouts w LEFT JOIN dyn ON w.athlete_id = dyn.athlete_id"
)


def formula_calories(spark: SparkSession, base_dir: str) -> DataFrame:
    w = read_table(spark, base_dir, "workouts")
    return w.select("workout_id", nan_null("calories").alias("calories"), formula_estimate_of().alias("estimate"))


FORMULA_CALORIES_SQL = f"SELECT workout_id, {nn('calories')} AS calories, {formula()} AS estimate FROM workouts"


def effort_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    w = read_table(spark, base_dir, "workouts")
    est = formula_estimate_of()
    km = F.coalesce(nan_null("distance_m"), F.lit(0.0)) / F.lit(1000.0)
    h = nan_null("duration_hours")
    x = w.select("workout_id", est.alias("estimate"), km.alias("_km"), h.alias("_h"), nan_null("distance_m").alias("_d"))
    conf = (
        F.when((F.col("_km") < 3) | (F.col("_km") > 42), F.lit("Medium (unusual distance)"))
        .when((F.col("_h") < 0.5) | (F.col("_h") > 4), F.lit("Medium (unusual duration)"))
        .otherwise(F.lit("High"))
    )
    return x.select(
        "workout_id",
        "estimate",
        effort_tier(F.col("estimate")).alias("effort"),
        fuel_tier(F.col("estimate")).alias("fuel"),
        F.when(F.coalesce(F.col("_d") > 0, F.lit(False)), F.try_divide(F.col("estimate"), F.col("_km"))).alias("cal_per_km"),
        F.try_divide(F.col("estimate"), F.col("_h")).alias("cal_per_hour"),
        conf.alias("confidence"),
    )


EFFORT_LABELS_SQL = (
    f"WITH e AS (SELECT workout_id, {formula()} AS estimate, coalesce({nn('distance_m')}, 0e0) / 1000e0 AS km, "
    f"{nn('duration_hours')} AS h, {nn('distance_m')} AS d FROM workouts) "
    "SELECT workout_id, estimate, "
    "CASE WHEN estimate IS NULL THEN NULL WHEN estimate < 300 THEN 'Easy' WHEN estimate < 600 THEN 'Moderate' "
    "WHEN estimate < 1000 THEN 'Intense' ELSE 'Very Intense' END AS effort, "
    "CASE WHEN estimate IS NULL THEN NULL WHEN estimate < 300 THEN 'light' WHEN estimate < 600 THEN 'moderate' "
    "WHEN estimate < 1000 THEN 'long' ELSE 'ultra' END AS fuel, "
    f"CASE WHEN coalesce(d > 0, false) THEN {div('estimate', 'km')} END AS cal_per_km, {div('estimate', 'h')} AS cal_per_hour, "
    "CASE WHEN km < 3 OR km > 42 THEN 'Medium (unusual distance)' WHEN h < 0.5 OR h > 4 THEN 'Medium (unusual duration)' "
    "ELSE 'High' END AS confidence FROM e"
)


def profile_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_enrich_op(read_table(spark, base_dir, "workouts"), read_table(spark, base_dir, "profiles"))


LATEST_PROFILE_SQL = (
    "SELECT CAST(athlete_id AS VARCHAR) AS pid, sex AS p_sex, "
    f"{nn('weight')} AS p_weight, {nn('age')} AS p_age, birth_date AS p_birth FROM profiles "
    "QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY updated_at DESC) = 1"
)

PROFILE_ENRICH_SQL = (
    f"WITH lp AS ({LATEST_PROFILE_SQL}) "
    "SELECT w.workout_id, w.source, w.athlete_id, w.activity_type, w.date, w.duration_hours, w.distance_m, w.calories, "
    "w.hr_avg, w.hr_max, w.elev_gain_m, w.elev_avg_m, w.training_stress, coalesce(lp.p_sex, 'f') AS sex, "
    "coalesce(lp.p_age, 33e0) AS age, coalesce(lp.p_weight, 57.6e0) AS weight_kg, w.loaded_at "
    "FROM workouts w LEFT JOIN lp ON w.athlete_id = lp.pid"
)


DYNAMIC_AGE_SQL = DYNAMIC_AGE_SQL_TEMPLATE.replace("LATEST_PROFILES", LATEST_PROFILE_SQL)
