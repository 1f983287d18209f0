"""Row filters that clean a canonical workout table.

Every rule is a built-in boolean expression, so Catalyst merges them into a
single filter next to the scan and pushes what it can into Parquet. A NULL
(NaN included) never breaks a range rule: each violation flag is wrapped in
``coalesce(flag, false)``, otherwise SQL's three-valued logic would drop rows
that merely have a gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergolab import schema as S
from ergolab.functions.exprs import nan_null


def range_violation(column: str, lo: float, hi: float) -> Column:
    """True when the non-null value lies outside the inclusive range [lo, hi]."""
    v = nan_null(column)
    return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))


def rule_flags(distance_types: Sequence[str] | None = S.CLEANING_DISTANCE_TYPES) -> dict[str, Column]:
    """Violation flag per cleaning rule.

    ``distance_types`` restricts the distance rule to those exact activity types;
    ``None`` applies it to every row.
    """
    flags: dict[str, Column] = {"calories_missing": nan_null("calories").isNull()}
    for rule, column, lo, hi in S.RANGE_RULES:
        flag = range_violation(column, lo, hi)
        if rule == "distance_range" and distance_types is not None:
            flag = flag & F.coalesce(F.col("activity_type").isin(*distance_types), F.lit(False))
        flags[rule] = flag
    return flags


def _any(flags: Sequence[Column]) -> Column:
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def keep_condition(distance_types: Sequence[str] | None) -> Column:
    return ~_any(list(rule_flags(distance_types).values()))


def range_clean(df: DataFrame) -> DataFrame:
    """Drop rows with no calories or any value outside the plausible ranges."""
    return df.filter(keep_condition(None))


def activity_aware_clean(
    df: DataFrame, distance_types: Sequence[str] = S.CLEANING_DISTANCE_TYPES
) -> DataFrame:
    """As range_clean, with the distance rule limited to distance sports."""
    if "activity_type" not in df.columns:
        return range_clean(df)
    return df.filter(keep_condition(distance_types))


def strict_clean(df: DataFrame) -> DataFrame:
    """Require calories, duration and both heart rates; exclusive bounds."""
    cal, h = nan_null("calories"), nan_null("duration_hours")
    cond = (
        cal.isNotNull()
        & h.isNotNull()
        & nan_null("hr_avg").isNotNull()
        & nan_null("hr_max").isNotNull()
        & (cal > 5)
        & (cal < 2000)
        & (h > 0.0167)
        & (h < 5)
    )
    return df.filter(cond)


DEFAULT_COMPLETE_FEATURES = ["duration_hours", "hr_avg", "hr_max", "age", "weight_kg", "sex"]


def complete_case_clean(
    df: DataFrame,
    features: Sequence[str] = DEFAULT_COMPLETE_FEATURES,
    label: str = "calories",
    distance_types: Sequence[str] = S.EXACT_DISTANCE_TYPES,
) -> DataFrame:
    """Label and every feature present, label strictly in bounds, and a valid
    distance on distance sports. Bad rows are removed, never blanked."""
    dtypes = dict(df.dtypes)

    def present(c: str) -> Column:
        return nan_null(c).isNotNull() if dtypes.get(c) in ("double", "float") else F.col(c).isNotNull()

    cal = nan_null(label)
    cond = cal.isNotNull() & (cal > 5) & (cal < 2000)
    for f in features:
        cond = cond & present(f)
    dist = nan_null("distance_m")
    on_distance = F.coalesce(F.col("activity_type").isin(*distance_types), F.lit(False))
    dist_ok = F.coalesce((dist > 0) & (dist < 100000), F.lit(False))
    return df.filter(cond & (~on_distance | dist_ok))


AUDIT_ITEMS = [
    "calories_missing",
    "calories_range",
    "duration_range",
    "distance_range",
    "hr_avg_range",
    "hr_max_range",
    "age_range",
    "weight_range",
    "rows_in",
    "rows_removed",
    "rows_kept",
    "retention_pct",
]


def audit_aggregates(distance_types: Sequence[str] | None = S.CLEANING_DISTANCE_TYPES) -> list[Column]:
    """Aggregate expressions counting rule violations, rows in and rows kept.

    They can be evaluated in one ``agg`` or attached to a write with
    ``DataFrame.observe`` so the audit costs no extra pass.
    """
    flags = rule_flags(distance_types)
    aggs = [F.count_if(f).alias(name) for name, f in flags.items()]
    aggs.append(F.count(F.lit(1)).alias("rows_in"))
    aggs.append(F.count_if(~_any(list(flags.values()))).alias("rows_kept"))
    return aggs


def cleaning_audit(df: DataFrame, distance_types: Sequence[str] | None = S.CLEANING_DISTANCE_TYPES) -> DataFrame:
    """One row per rule and count: (item string, value double)."""
    wide = df.agg(*audit_aggregates(distance_types))
    wide = wide.withColumn("rows_removed", F.col("rows_in") - F.col("rows_kept")).withColumn(
        "retention_pct", F.try_divide(F.lit(100.0) * F.col("rows_kept"), F.col("rows_in"))
    )
    stack = ", ".join(f"'{i}', CAST(`{i}` AS DOUBLE)" for i in AUDIT_ITEMS)
    return wide.selectExpr(f"stack({len(AUDIT_ITEMS)}, {stack}) AS (item, value)")


def clean_with_audit(df: DataFrame, name: str = "cleaning_audit"):
    """Return (cleaned, observation): the audit counts are filled in by the
    first action on ``cleaned`` (typically its write), with no second scan."""
    from pyspark.sql import Observation

    obs = Observation(name)
    observed = df.observe(obs, *audit_aggregates())
    return observed.filter(keep_condition(S.CLEANING_DISTANCE_TYPES)), obs


def conform_columns(df: DataFrame) -> DataFrame:
    """Fixed 16-column shape: absent columns added as NULL, measures coerced to
    double with NaN as NULL, sex normalised to m or f."""
    from ergolab.functions.exprs import normalized_sex

    dtypes = dict(df.dtypes)
    out = []
    for c in S.CANONICAL_COLUMNS:
        if c not in dtypes:
            typ = "date" if c == "date" else ("double" if c in S.MEASURE_COLUMNS else "string")
            e = F.lit(None).cast(typ)
            if c == "sex":
                e = normalized_sex(e)
        elif c in S.MEASURE_COLUMNS:
            e = nan_null(F.col(c)) if dtypes[c] in ("double", "float") else nan_null(F.col(c).try_cast("double"))
        elif c == "date":
            e = F.col(c) if dtypes[c] == "date" else F.try_to_date(F.col(c).cast("string"))
        elif c == "sex":
            e = normalized_sex(c)
        else:
            e = F.col(c).cast("string")
        out.append(e.alias(c))
    return df.select(*out)


def positive_condition() -> Column:
    return F.coalesce((F.col("duration_hours") > 0) & (F.col("calories") > 0), F.lit(False))


def conform_workouts(df: DataFrame) -> DataFrame:
    """Conform to the canonical schema and keep rows with positive duration
    and calories (a NULL in either drops the row)."""
    return conform_columns(df).filter(positive_condition())


def conform_workouts_reported(df: DataFrame, name: str = "conform"):
    """As conform_workouts, plus an Observation with rows_in and
    rows_dropped_positivity, filled by the first action on the result."""
    from pyspark.sql import Observation

    obs = Observation(name)
    conformed = conform_columns(df)
    keep = positive_condition()
    observed = conformed.observe(
        obs, F.count(F.lit(1)).alias("rows_in"), F.count_if(~keep).alias("rows_dropped_positivity")
    )
    return observed.filter(keep), obs


def latest_versions(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    A hash aggregate with ``max_by`` combines map-side, so a key that holds a
    large share of the rows is reduced before the shuffle instead of landing
    whole in one window partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_best")
    agg = df.groupBy(*keys).agg(best)
    return agg.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)


def latest_workouts(df: DataFrame) -> DataFrame:
    return latest_versions(df, "workout_id", "loaded_at")
