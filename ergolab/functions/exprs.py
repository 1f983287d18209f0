"""Column-expression helpers shared by every operator.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation and works with ANSI mode on.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ergolab import schema as S


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_null(c: str | Column) -> Column:
    """Read NaN as SQL NULL; a double column is returned, NULL stays NULL."""
    return F.nanvl(col(c).cast("double"), null_double())


def hash32(text: Column) -> Column:
    """Integer value of the first 8 hex digits of MD5 of ``text`` (0 .. 2^32-1)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_hash(prefix: str, *parts: str | Column) -> Column:
    """hash32(prefix + parts...), the seeded draw used for sampling and splits."""
    return hash32(F.concat(F.lit(prefix), *[col(p).cast("string") for p in parts]))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r over rows where both are present.

    NULL when fewer than two pairs or either side is constant, never an error;
    clamped to [-1, 1] against rounding.
    """
    xs, ys = col(x), col(y)
    both = xs.isNotNull() & ys.isNotNull()
    xp, yp = F.when(both, xs), F.when(both, ys)
    # A constant side is tested exactly (min = max): the sum of squares of a
    # constant column can come out as a tiny non-zero from rounding.
    varies = (F.min(xp) < F.max(xp)) & (F.min(yp) < F.max(yp))
    r = F.try_divide(F.regr_sxy(ys, xs), F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs)))
    return F.when(varies, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pair_count(x: str | Column, y: str | Column) -> Column:
    return F.count(F.when(col(x).isNotNull() & col(y).isNotNull(), F.lit(1)))


def sex_is_male(sex: str | Column) -> Column:
    """True when the text, trimmed and lower-cased, is ``m``; false for NULL."""
    return F.coalesce(F.lower(F.trim(col(sex))) == F.lit("m"), F.lit(False))


def sex_encoded(sex: str | Column) -> Column:
    return F.when(sex_is_male(sex), F.lit(1)).otherwise(F.lit(0))


def normalized_sex(sex: str | Column) -> Column:
    """Trimmed, lower-cased sex; anything but m or f (NULL too) becomes f."""
    s = F.lower(F.trim(col(sex)))
    return F.when(s.isin("m", "f"), s).otherwise(F.lit(S.DEFAULT_SEX))


def _contains_any(text: Column, terms: Iterable[str]) -> Column:
    out = None
    for t in terms:
        c = text.contains(t)
        out = c if out is None else (out | c)
    return F.coalesce(out, F.lit(False))


def _contained_in_any(text: Column, terms: Iterable[str]) -> Column:
    out = None
    for t in terms:
        c = F.lit(t).contains(text)
        out = c if out is None else (out | c)
    return F.coalesce(out, F.lit(False))


def exact_category(activity: str | Column) -> Column:
    """Distance / Stationary / Other by exact, case-sensitive type lists."""
    a = col(activity)
    return (
        F.when(a.isin(*S.EXACT_DISTANCE_TYPES), F.lit("Distance"))
        .when(a.isin(*S.EXACT_STATIONARY_TYPES), F.lit("Stationary"))
        .otherwise(F.lit("Other"))
    )


def substring_category(activity: str | Column) -> Column:
    """Non-Distance wins over Distance; NULL when neither term list matches."""
    a = F.lower(col(activity))
    return F.when(_contains_any(a, S.SUBSTRING_NON_DISTANCE_TERMS), F.lit("Non-Distance")).when(
        _contains_any(a, S.SUBSTRING_DISTANCE_TERMS), F.lit("Distance")
    )


def fuzzy_category(activity: str | Column) -> Column:
    """First-hit fuzzy rule; NULL when only the distance value can decide."""
    a = F.lower(col(activity))
    both_ways_dist = _contains_any(a, S.SUBSTRING_DISTANCE_TERMS) | _contained_in_any(
        a, S.SUBSTRING_DISTANCE_TERMS
    )
    both_ways_non = _contains_any(a, S.SUBSTRING_NON_DISTANCE_TERMS) | _contained_in_any(
        a, S.SUBSTRING_NON_DISTANCE_TERMS
    )
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(both_ways_dist, F.lit("distance"))
        .when(both_ways_non, F.lit("non_distance"))
        .when(_contains_any(a, S.FUZZY_DISTANCE_KEYWORDS), F.lit("distance"))
        .when(_contains_any(a, S.FUZZY_NON_DISTANCE_KEYWORDS), F.lit("non_distance"))
    )


def routed_category(activity: str | Column, distance: str | Column) -> Column:
    """Fuzzy category, falling back to distance when the distance is positive."""
    return F.coalesce(
        fuzzy_category(activity),
        F.when(F.coalesce(nan_null(distance) > 0, F.lit(False)), F.lit("distance")).otherwise(
            F.lit("non_distance")
        ),
    )


def formula_estimate(
    duration_hours: Column,
    distance_m: Column,
    weight_kg: Column,
    hr_avg: Column,
    elev_gain_m: Column,
) -> Column:
    """Model-free calorie estimate used as fallback and baseline.

    base = weight*km*1.036 + (hr-70)*h*60*0.15 + gain*0.05*weight/100, times an
    intensity factor from hr/165, floored at 0; NULL when weight, heart rate or
    duration is missing. A missing distance or climb counts as 0.
    """
    h = nan_null(duration_hours)
    km = F.coalesce(nan_null(distance_m), F.lit(0.0)) / F.lit(1000.0)
    w = nan_null(weight_kg)
    hr = nan_null(hr_avg)
    gain = F.coalesce(nan_null(elev_gain_m), F.lit(0.0))
    base = (
        w * km * F.lit(1.036)
        + (hr - F.lit(70.0)) * h * F.lit(60.0) * F.lit(0.15)
        + gain * F.lit(0.05) * w / F.lit(100.0)
    )
    ratio = hr / F.lit(165.0)
    factor = F.when(ratio > 0.85, F.lit(1.1)).when(ratio > 0.75, F.lit(1.0)).otherwise(F.lit(0.95))
    est = base * factor
    return F.when(w.isNull() | hr.isNull() | h.isNull(), null_double()).otherwise(
        F.when(est < 0, F.lit(0.0)).otherwise(est)
    )


def formula_estimate_of(df_cols: dict[str, Column] | None = None) -> Column:
    """formula_estimate over the canonical column names (or overrides)."""
    c = {k: F.col(k) for k in ("duration_hours", "distance_m", "weight_kg", "hr_avg", "elev_gain_m")}
    if df_cols:
        c.update(df_cols)
    return formula_estimate(c["duration_hours"], c["distance_m"], c["weight_kg"], c["hr_avg"], c["elev_gain_m"])


# Features the formula estimate reads.
FORMULA_FEATURES = ("duration_hours", "distance_m", "weight_kg", "hr_avg", "elev_gain_m")


def effort_tier(calories: Column) -> Column:
    return (
        F.when(calories.isNull(), F.lit(None).cast("string"))
        .when(calories < 300, F.lit("Easy"))
        .when(calories < 600, F.lit("Moderate"))
        .when(calories < 1000, F.lit("Intense"))
        .otherwise(F.lit("Very Intense"))
    )


def fuel_tier(calories: Column) -> Column:
    return (
        F.when(calories.isNull(), F.lit(None).cast("string"))
        .when(calories < 300, F.lit("light"))
        .when(calories < 600, F.lit("moderate"))
        .when(calories < 1000, F.lit("long"))
        .otherwise(F.lit("ultra"))
    )


def round2(x: Column) -> Column:
    """Round half up to two decimals with explicit arithmetic,
    floor(x * 100 + 0.5) / 100, so every engine gives the same double."""
    return F.floor(x * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)
