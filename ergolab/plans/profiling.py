"""Profiling and feature-screening jobs over the stored workout table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ergolab.operators import cleaning as C
from ergolab.operators import profiling as P
from ergolab.operators.features import workout_features
from ergolab.plans.sqlparts import AWARE, STRICT, exact_category, fuzzy_category, in_list, nn, pair_count, pearson, substring_category
from ergolab import schema as S
from ergolab.session import read_table


def _workouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workouts")


def activity_category_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.activity_category_map(_workouts(spark, base_dir))


ACTIVITY_CATEGORY_MAP_SQL = (
    f"SELECT activity_type, count(*) AS n_rows, {exact_category()} AS exact_category, "
    f"{substring_category()} AS substring_category, {fuzzy_category()} AS fuzzy_category "
    "FROM workouts GROUP BY activity_type"
)


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.missing_profile(_workouts(spark, base_dir))


MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {('sex' if c == 'sex' else nn(c))} IS NULL) AS n_null, "
    f"100e0 * count(*) FILTER (WHERE {('sex' if c == 'sex' else nn(c))} IS NULL) / count(*) AS pct_null FROM workouts"
    for c in P.PROFILED_COLUMNS
)


def category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.category_counts(_workouts(spark, base_dir))


CATEGORY_COUNTS_SQL = (
    "SELECT 'source' AS dimension, source AS value, count(*) AS n FROM workouts WHERE source IS NOT NULL GROUP BY source "
    "UNION ALL SELECT 'activity_type', activity_type, count(*) FROM workouts WHERE activity_type IS NOT NULL GROUP BY activity_type "
    f"UNION ALL SELECT 'category', {exact_category()}, count(*) FROM workouts GROUP BY 2"
)


def top_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.top_activities(_workouts(spark, base_dir))


TOP_ACTIVITIES_SQL = (
    "WITH c AS (SELECT activity_type, count(*) AS n FROM workouts WHERE activity_type IS NOT NULL GROUP BY activity_type), "
    "r AS (SELECT *, row_number() OVER (ORDER BY n DESC, activity_type ASC) AS rk FROM c) "
    "SELECT CAST(rk AS INTEGER) AS rank, activity_type, n, "
    "CAST(greatest((SELECT count(*) FROM c) - 10, 0) AS BIGINT) AS other_types FROM r WHERE rk <= 10"
)


def athlete_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.athlete_distribution(_workouts(spark, base_dir))


ATHLETE_DISTRIBUTION_SQL = (
    "WITH per AS (SELECT athlete_id, count(*) AS w FROM workouts GROUP BY athlete_id), "
    "b AS (SELECT CASE WHEN w <= 5 THEN '1-5' WHEN w <= 15 THEN '6-15' WHEN w <= 30 THEN '16-30' "
    "WHEN w <= 50 THEN '31-50' ELSE '50+' END AS bucket, w FROM per), "
    "labels AS (SELECT * FROM (VALUES ('1-5'), ('6-15'), ('16-30'), ('31-50'), ('50+')) AS t(bucket)), "
    "t AS (SELECT count(*) AS ta, CAST(sum(w) AS BIGINT) AS tw FROM per) "
    "SELECT l.bucket, count(b.w) AS n_athletes, 100e0 * count(b.w) / t.ta AS pct_athletes, "
    "t.ta AS total_athletes, t.tw AS total_workouts, CAST(t.tw AS DOUBLE) / t.ta AS workouts_per_athlete "
    "FROM labels l LEFT JOIN b ON l.bucket = b.bucket CROSS JOIN t GROUP BY l.bucket, t.ta, t.tw"
)


def weight_summary(spark: SparkSession, base_dir: str, column: str = "weight_kg") -> DataFrame:
    return P.column_summary(_workouts(spark, base_dir), column)


WEIGHT_SUMMARY_SQL = (
    f"WITH v AS (SELECT {nn('weight_kg')} AS x FROM workouts) "
    "SELECT 'weight_kg' AS column_name, count(x) AS n, min(x) AS min, max(x) AS max, max(x) - min(x) AS range, "
    "avg(x) AS mean, stddev_samp(x) AS stddev, count(DISTINCT x) AS n_distinct FROM v"
)


def yearly_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.yearly_weight(_workouts(spark, base_dir))


YEARLY_WEIGHT_SQL = (
    f"SELECT CAST(year(date) AS INTEGER) AS year, count(x) AS n, avg(x) AS mean, min(x) AS min, max(x) AS max, "
    f"stddev_samp(x) AS stddev FROM (SELECT date, {nn('weight_kg')} AS x FROM workouts WHERE date IS NOT NULL) "
    "GROUP BY 1"
)


def histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.histograms(_workouts(spark, base_dir))


def _histogram_sql() -> str:
    rows = []
    for c, b in P.HISTOGRAM_BINS.items():
        rows.append(f"SELECT 'raw' AS stage, '{c}' AS column_name, {b} AS bins, {nn(c)} AS value FROM workouts")
        rows.append(f"SELECT 'clean', '{c}', {b}, {nn(c)} FROM workouts WHERE {AWARE}")
    long = " UNION ALL ".join(rows)
    return (
        f"WITH v AS (SELECT * FROM ({long}) WHERE value IS NOT NULL), "
        "st AS (SELECT stage, column_name, bins, min(value) AS lo, max(value) AS hi, "
        "(max(value) - min(value)) / bins AS width FROM v GROUP BY stage, column_name, bins), "
        "cnt AS (SELECT v.stage, v.column_name, CASE WHEN st.hi = st.lo THEN 1 ELSE "
        "least(CAST(floor((v.value - st.lo) / st.width) AS INTEGER) + 1, st.bins) END AS bin, count(*) AS n "
        "FROM v JOIN st ON v.stage = st.stage AND v.column_name = st.column_name GROUP BY 1, 2, 3), "
        "grid AS (SELECT stage, column_name, lo, hi, width, "
        "unnest(range(1, CASE WHEN hi = lo THEN 1 ELSE bins END + 1)) AS bin FROM st) "
        "SELECT g.stage, g.column_name, CAST(g.bin AS INTEGER) AS bin, "
        "CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * width END AS bin_lo, "
        "CASE WHEN hi = lo THEN hi ELSE lo + g.bin * width END AS bin_hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n "
        "FROM grid g LEFT JOIN cnt c ON g.stage = c.stage AND g.column_name = c.column_name AND g.bin = c.bin"
    )


HISTOGRAMS_SQL = _histogram_sql()


def weight_calorie_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.weight_calorie_correlation(C.strict_clean(_workouts(spark, base_dir)))


WEIGHT_CALORIE_CORRELATION_SQL = (
    f"WITH s AS (SELECT {nn('weight_kg')} AS x, {nn('calories')} AS y, activity_type FROM workouts WHERE {STRICT}), "
    "g AS (SELECT 'all' AS group_kind, 'all' AS group_name, x, y FROM s "
    "UNION ALL SELECT 'activity_type', activity_type, x, y FROM s WHERE activity_type IS NOT NULL "
    f"UNION ALL SELECT 'segment', CASE WHEN {in_list('activity_type', S.CLEANING_DISTANCE_TYPES)} THEN 'distance' ELSE 'rest' END, x, y FROM s), "
    f"a AS (SELECT group_kind, group_name, {pair_count('x', 'y')} AS n, {pearson('x', 'y')} AS r FROM g GROUP BY 1, 2) "
    "SELECT group_kind, group_name, n, r, CASE WHEN r IS NULL THEN NULL WHEN r > 0.3 THEN 'strong' "
    "WHEN r > 0.1 THEN 'moderate' ELSE 'weak' END AS strength FROM a "
    "WHERE group_kind <> 'activity_type' OR n > 10"
)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.correlation_matrix(C.activity_aware_clean(_workouts(spark, base_dir)))


def _corr_sql() -> str:
    feats = P.CORRELATION_FEATURES
    sel = ", ".join(f"{nn(c)} AS {c}" for c in feats)
    parts = []
    for i, a in enumerate(feats):
        for b in feats[i + 1 :]:
            parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {pair_count(a, b)} AS n, {pearson(a, b)} AS r FROM c")
    return f"WITH c AS (SELECT {sel} FROM workouts WHERE {AWARE}) " + " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def constant_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.constant_features(workout_features(C.activity_aware_clean(_workouts(spark, base_dir))))


def leakage_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.leakage_audit(C.activity_aware_clean(_workouts(spark, base_dir)))


def feature_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.feature_selection(C.activity_aware_clean(_workouts(spark, base_dir)))


def _screen_sql() -> str:
    cols = P.AUDITED_COLUMNS
    sel = ", ".join([f"{nn('calories')} AS y"] + [f"{nn(c)} AS {c}" for c in cols])
    per = " UNION ALL ".join(
        f"SELECT {i} AS pos, '{c}' AS column_name, count({c}) AS nn, count(*) AS rows_, {pearson(c, 'y')} AS r_label, "
        f"{pair_count(c, 'y')} AS np, stddev_samp({c}) AS sd FROM c"
        for i, c in enumerate(cols)
    )
    pairs = " UNION ALL ".join(
        f"SELECT {i} AS i, {j} AS j, {pearson(a, cols[j])} AS r FROM c"
        for i, a in enumerate(cols)
        for j in range(i + 1, len(cols))
    )
    return f"c AS (SELECT {sel} FROM workouts WHERE {AWARE}), per AS ({per}), pairs AS ({pairs})"


LEAKAGE_AUDIT_SQL = (
    f"WITH {_screen_sql()}, hi AS (SELECT i, j FROM pairs WHERE abs(r) > 0.95), "
    "inv AS (SELECT i AS pos FROM hi UNION SELECT j FROM hi) "
    "SELECT column_name, r_label, nn = 0 AS all_null, contains(upper(column_name), 'CALORIE') AS name_calorie, "
    "coalesce(abs(r_label) > 0.95, false) AS label_corr, pos IN (SELECT pos FROM inv) AS pair_corr, "
    "coalesce(sd < 1e-6, false) AS low_variance, "
    "coalesce(abs(r_label) > 0.99 AND np > 10 AND nn = rows_, false) AS near_perfect, "
    "(nn = 0 OR coalesce(abs(r_label) > 0.95, false)) AS auto_drop FROM per"
)

FEATURE_SELECTION_SQL = (
    f"WITH {_screen_sql()}, hi AS (SELECT p.i, p.j, abs(a.r_label) AS ai, abs(b.r_label) AS aj FROM pairs p "
    "JOIN per a ON a.pos = p.i JOIN per b ON b.pos = p.j WHERE abs(p.r) > 0.95), "
    "red AS (SELECT DISTINCT CASE WHEN coalesce(ai < aj, false) THEN i ELSE j END AS pos FROM hi), "
    "rs AS (SELECT column_name, pos, CASE WHEN nn = 0 THEN 'all_null' WHEN coalesce(sd < 1e-6, false) THEN 'low_variance' "
    "WHEN coalesce(abs(r_label) > 0.95, false) THEN 'label_leak' WHEN pos IN (SELECT pos FROM red) THEN 'redundant' END AS reason FROM per) "
    "SELECT column_name AS feature, CAST(pos + 1 AS INTEGER) AS position, reason IS NULL AS kept, reason FROM rs"
)


def approx_athlete_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.approx_athlete_counts(_workouts(spark, base_dir))
