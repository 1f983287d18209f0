"""SQL text fragments for the SQL statements that state what the jobs return.

They spell the same rules as the DataFrame operators in plain SQL (runnable in
Spark SQL and DuckDB), so each job can be compared with an independent
statement of what it returns.
"""

from __future__ import annotations

from ergolab import schema as S


def nn(x: str) -> str:
    """NaN read as NULL."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def in_list(x: str, values) -> str:
    return f"coalesce({x} IN ({', '.join(repr(v) for v in values)}), false)"


def violation(column: str, lo: float, hi: float) -> str:
    v = nn(column)
    return f"coalesce({v} < {lo!r} OR {v} > {hi!r}, false)"


def keep_condition(distance_types=S.CLEANING_DISTANCE_TYPES) -> str:
    flags = [f"{nn('calories')} IS NULL"]
    for rule, column, lo, hi in S.RANGE_RULES:
        f = violation(column, lo, hi)
        if rule == "distance_range" and distance_types is not None:
            f = f"({f} AND {in_list('activity_type', distance_types)})"
        flags.append(f)
    return "NOT (" + " OR ".join(flags) + ")"


AWARE = keep_condition()
RANGE = keep_condition(None)
STRICT = (
    f"{nn('calories')} IS NOT NULL AND {nn('duration_hours')} IS NOT NULL AND {nn('hr_avg')} IS NOT NULL "
    f"AND {nn('hr_max')} IS NOT NULL AND {nn('calories')} > 5 AND {nn('calories')} < 2000 "
    f"AND {nn('duration_hours')} > 0.0167 AND {nn('duration_hours')} < 5"
)


def exact_category(a: str = "activity_type") -> str:
    return (
        f"CASE WHEN {in_list(a, S.EXACT_DISTANCE_TYPES)} THEN 'Distance' "
        f"WHEN {in_list(a, S.EXACT_STATIONARY_TYPES)} THEN 'Stationary' ELSE 'Other' END"
    )


def _any_contains(text: str, terms) -> str:
    return "(" + " OR ".join(f"coalesce(contains({text}, '{t}'), false)" for t in terms) + ")"


def _any_contained(text: str, terms) -> str:
    return "(" + " OR ".join(f"coalesce(contains('{t}', {text}), false)" for t in terms) + ")"


def substring_category(a: str = "activity_type") -> str:
    low = f"lower({a})"
    return (
        f"CASE WHEN {_any_contains(low, S.SUBSTRING_NON_DISTANCE_TERMS)} THEN 'Non-Distance' "
        f"WHEN {_any_contains(low, S.SUBSTRING_DISTANCE_TERMS)} THEN 'Distance' END"
    )


def fuzzy_category(a: str = "activity_type") -> str:
    low = f"lower({a})"
    return (
        f"CASE WHEN {a} IS NULL THEN NULL "
        f"WHEN {_any_contains(low, S.SUBSTRING_DISTANCE_TERMS)} OR {_any_contained(low, S.SUBSTRING_DISTANCE_TERMS)} THEN 'distance' "
        f"WHEN {_any_contains(low, S.SUBSTRING_NON_DISTANCE_TERMS)} OR {_any_contained(low, S.SUBSTRING_NON_DISTANCE_TERMS)} THEN 'non_distance' "
        f"WHEN {_any_contains(low, S.FUZZY_DISTANCE_KEYWORDS)} THEN 'distance' "
        f"WHEN {_any_contains(low, S.FUZZY_NON_DISTANCE_KEYWORDS)} THEN 'non_distance' END"
    )


def formula(weight: str | None = None) -> str:
    """The model-free calorie estimate; ``weight`` overrides the weight column."""
    h = nn("duration_hours")
    km = f"(coalesce({nn('distance_m')}, 0.0) / 1000.0)"
    w = weight if weight is not None else nn("weight_kg")
    hr = nn("hr_avg")
    gain = f"coalesce({nn('elev_gain_m')}, 0.0)"
    base = f"({w} * {km} * 1.036 + ({hr} - 70.0) * {h} * 60.0 * 0.15 + {gain} * 0.05 * {w} / 100.0)"
    ratio = f"({hr} / 165.0)"
    factor = f"(CASE WHEN {ratio} > 0.85 THEN 1.1 WHEN {ratio} > 0.75 THEN 1.0 ELSE 0.95 END)"
    est = f"({base} * {factor})"
    return (
        f"(CASE WHEN {w} IS NULL OR {hr} IS NULL OR {h} IS NULL THEN NULL "
        f"WHEN {est} < 0 THEN 0.0 ELSE {est} END)"
    )


def pearson(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (
        f"(CASE WHEN min(CASE WHEN {both} THEN {x} END) < max(CASE WHEN {both} THEN {x} END) "
        f"AND min(CASE WHEN {both} THEN {y} END) < max(CASE WHEN {both} THEN {y} END) "
        f"AND regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN "
        f"least(greatest(regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), -1.0), 1.0) END)"
    )


def pair_count(x: str, y: str) -> str:
    return f"count(CASE WHEN {x} IS NOT NULL AND {y} IS NOT NULL THEN 1 END)"


def hash32(text: str) -> str:
    """Integer value of the first 8 hex digits of MD5 (DuckDB spelling)."""
    return f"CAST(('0x' || substr(md5({text}), 1, 8)) AS BIGINT)"


def div(a: str, b: str) -> str:
    """Division that is NULL for a zero or NULL divisor."""
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE ({a}) / ({b}) END)"
