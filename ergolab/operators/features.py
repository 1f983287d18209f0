"""Feature columns, naming normalisation and profile enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ergolab import schema as S
from ergolab.functions.exprs import nan_null, null_double, sex_encoded


def canonical_columns(df: DataFrame) -> DataFrame:
    """Fold header case and training aliases onto the canonical names.

    Header case is ignored; the activity column is the first present of the
    activity aliases; unmapped columns are kept as they are.
    """
    canon = {c.upper(): c for c in S.CANONICAL_COLUMNS + ["loaded_at"]}
    aliases = {**{k.upper(): v for k, v in S.TRAINING_ALIASES.items()}, **canon}
    upper = [c.upper() for c in df.columns]
    activity_src = next((a for a in S.ACTIVITY_ALIASES if a in upper), None)
    out, taken = [], set()
    for c, u in zip(df.columns, upper):
        if u == activity_src:
            target = "activity_type"
        elif u in S.ACTIVITY_ALIASES:
            target = c
        else:
            target = aliases.get(u, c)
        if target in taken:
            target = c
        taken.add(target)
        out.append(F.col(f"`{c}`").alias(target))
    return df.select(*out)


def workout_features(df: DataFrame, keep_all: bool = True) -> DataFrame:
    """Add pace, speed, heart-rate, terrain, sex and weight-interaction features.

    Divisions are ``try_divide`` so a zero or NULL divisor gives NULL. The
    weight interactions are NULL unless weight varies in the input, which is a
    single global min/max aggregate joined back as a one-row side.
    """
    h = nan_null("duration_hours")
    dist = nan_null("distance_m")
    km = dist / F.lit(1000.0)
    hr = nan_null("hr_avg")
    hrmax = nan_null("hr_max")
    has_dist = F.coalesce(dist > 0, F.lit(False))
    intensity = F.try_divide(hr, hrmax)
    total_beats = hr * h * F.lit(60.0)
    reserve = hrmax - F.lit(70.0)

    spread = df.agg(
        (F.min(nan_null("weight_kg")) < F.max(nan_null("weight_kg"))).alias("_weight_varies")
    )
    w = nan_null("weight_kg")
    varies = F.coalesce(F.col("_weight_varies"), F.lit(False))
    feats = {
        "pace": F.when(has_dist, F.try_divide(h, km)).otherwise(F.lit(0.0)),
        "speed": F.when(has_dist, F.try_divide(km, h)).otherwise(F.lit(0.0)),
        "climb_per_km": F.when(has_dist, F.try_divide(nan_null("elev_gain_m"), km)).otherwise(F.lit(0.0)),
        "intensity_ratio": intensity,
        "pct_max_hr": F.lit(100.0) * intensity,
        "hr_reserve": reserve,
        "hr_zone": F.try_divide(hr - F.lit(70.0), reserve),
        "intensity_duration": intensity * h,
        "total_beats": total_beats,
        "m_per_beat": F.try_divide(dist, total_beats),
        "sex_encoded": sex_encoded("sex"),
        "weight_x_hours": F.when(varies, h * w).otherwise(null_double()),
        "weight_x_km": F.when(varies, km * w).otherwise(null_double()),
        "weight_x_hr": F.when(varies, hr * w / F.lit(100.0)).otherwise(null_double()),
    }
    out = df.crossJoin(F.broadcast(spread)).withColumns(feats).drop("_weight_varies")
    return out


FEATURE_COLUMNS = [
    "pace",
    "speed",
    "climb_per_km",
    "intensity_ratio",
    "pct_max_hr",
    "hr_reserve",
    "hr_zone",
    "intensity_duration",
    "total_beats",
    "m_per_beat",
    "sex_encoded",
    "weight_x_hours",
    "weight_x_km",
    "weight_x_hr",
]


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Latest version per athlete, with the athlete id as decimal text.

    Versions equal in (athlete_id, updated_at) are identical, so ``max_by``
    is deterministic; the aggregate combines map-side.
    """
    p = profiles.groupBy("athlete_id").agg(
        F.max_by(F.struct("sex", "weight", "age", "birth_date"), F.col("updated_at")).alias("p")
    )
    return p.select(
        F.col("athlete_id").cast("string").alias("_pid"),
        F.col("p.sex").alias("_p_sex"),
        nan_null("p.weight").alias("_p_weight"),
        nan_null("p.age").alias("_p_age"),
        F.col("p.birth_date").alias("_p_birth"),
    )


def profile_enrich(
    workouts: DataFrame,
    profiles: DataFrame,
    default_sex: str = S.DEFAULT_SEX,
    default_age: float = S.DEFAULT_AGE,
    default_weight: float = S.DEFAULT_WEIGHT_KG,
) -> DataFrame:
    """Take sex, age and weight from the athlete's latest profile, else defaults.

    A left equi-join on the athlete id. The profile side is one row per athlete
    and may be large, so the join strategy is left to AQE, which switches to a
    broadcast only when the measured side is under the broadcast threshold and
    splits skewed athlete partitions otherwise.
    """
    lp = latest_profiles(profiles)
    j = workouts.join(lp, workouts["athlete_id"] == lp["_pid"], "left")
    repl = {
        "sex": F.coalesce(F.col("_p_sex"), F.lit(default_sex)),
        "age": F.coalesce(F.col("_p_age"), F.lit(float(default_age))),
        "weight_kg": F.coalesce(F.col("_p_weight"), F.lit(float(default_weight))),
    }
    return j.withColumns(repl).select(*workouts.columns)


def dynamic_age(workouts: DataFrame, profiles: DataFrame) -> DataFrame:
    """(workout_id, athlete_id, date, age_before, age) with age as in apply_dynamic_age."""
    w = workouts.withColumn("age_before", F.col("age"))
    return apply_dynamic_age(w, profiles).select("workout_id", "athlete_id", "date", "age_before", "age")


def apply_dynamic_age(workouts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Age on the workout date, from the birth date, for athletes whose age is
    frozen (one distinct value) and whose dates span more than a year.

    Per-athlete statistics are a grouped aggregate joined back on the athlete
    key, so a heavy athlete is combined map-side rather than sorted in one
    window partition. Other columns are kept.
    """
    stats = workouts.groupBy("athlete_id").agg(
        F.min(nan_null("age")).alias("_amin"),
        F.max(nan_null("age")).alias("_amax"),
        F.min("date").alias("_dmin"),
        F.max("date").alias("_dmax"),
    )
    frozen = stats.filter(
        (F.col("_amin") == F.col("_amax")) & (F.datediff(F.col("_dmax"), F.col("_dmin")) > F.lit(365.25))
    ).select(F.col("athlete_id").alias("_aid"))
    births = latest_profiles(profiles).select("_pid", "_p_birth").filter(F.col("_p_birth").isNotNull())
    dyn = frozen.join(births, frozen["_aid"] == births["_pid"], "inner").select("_aid", "_p_birth")
    j = workouts.join(dyn, workouts["athlete_id"] == dyn["_aid"], "left")
    new_age = F.when(
        F.col("_p_birth").isNotNull() & F.col("date").isNotNull(),
        F.datediff(F.col("date"), F.col("_p_birth")) / F.lit(365.25),
    ).otherwise(F.col("age"))
    return j.withColumn("age", new_age.cast("double")).select(*workouts.columns)
