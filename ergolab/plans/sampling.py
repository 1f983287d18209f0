"""Sampling, splitting and augmentation jobs over the stored workout table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ergolab.operators import cleaning as C
from ergolab.operators import sampling as R
from ergolab.plans.sqlparts import AWARE, exact_category, hash32, nn
from ergolab.session import read_table


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.activity_aware_clean(read_table(spark, base_dir, "workouts"))


def sample_workouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.sample_n(read_table(spark, base_dir, "workouts"), n=1000, seed=42)


SAMPLE_WORKOUTS_SQL = f"SELECT * FROM workouts ORDER BY {hash32(chr(39) + '42:' + chr(39) + ' || workout_id')}, workout_id, loaded_at LIMIT 1000"


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.holdout_split(_clean(spark, base_dir))


_SPLIT_HASH = hash32("'split:42:' || workout_id")

HOLDOUT_SPLIT_SQL = (
    f"WITH c AS (SELECT * FROM workouts WHERE {AWARE}), "
    f"r AS (SELECT workout_id, loaded_at, row_number() OVER (ORDER BY {_SPLIT_HASH}, workout_id, loaded_at) AS rk, "
    "count(*) OVER () AS total FROM c) "
    "SELECT workout_id, loaded_at, CASE WHEN rk <= ceil(0.2 * total) THEN 'test' ELSE 'train' END AS split FROM r"
)


SPLIT_ROWS_SQL = (
    f"SELECT * EXCLUDE (rk, total), CASE WHEN rk <= ceil(0.2 * total) THEN 'test' ELSE 'train' END AS split FROM "
    f"(SELECT *, row_number() OVER (ORDER BY {_SPLIT_HASH}, workout_id, loaded_at) AS rk, count(*) OVER () AS total "
    f"FROM workouts WHERE {AWARE})"
)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.stratified_split(_clean(spark, base_dir))


STRATIFIED_SPLIT_SQL = (
    f"WITH c AS (SELECT *, CASE WHEN {exact_category()} = 'Distance' THEN 'distance' ELSE 'other' END AS stratum "
    f"FROM workouts WHERE {AWARE}), "
    f"r AS (SELECT workout_id, loaded_at, stratum, row_number() OVER (PARTITION BY stratum ORDER BY {_SPLIT_HASH}, workout_id, loaded_at) AS rk, "
    "count(*) OVER (PARTITION BY stratum) AS total FROM c) "
    "SELECT workout_id, loaded_at, stratum, CASE WHEN rk <= ceil(0.2 * total) THEN 'test' ELSE 'train' END AS split FROM r"
)


def fold_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    train = R.with_holdout_split(_clean(spark, base_dir)).filter("split = 'train'").drop("split")
    return R.fold_assign(train, k=5)


FOLD_ASSIGN_SQL = (
    f"WITH s AS ({HOLDOUT_SPLIT_SQL}), t AS (SELECT * FROM s WHERE split = 'train') "
    f"SELECT workout_id, loaded_at, CAST((row_number() OVER (ORDER BY {hash32(chr(39) + 'fold:42:' + chr(39) + ' || workout_id')}, "
    "workout_id, loaded_at) - 1) % 5 AS INTEGER) AS fold FROM t"
)


def binned_cap_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.binned_cap_sample(_clean(spark, base_dir))


BINNED_CAP_SAMPLE_SQL = (
    f"WITH c AS (SELECT * FROM workouts WHERE {AWARE}), "
    "p AS (SELECT CASE WHEN count(*) > 200000 THEN 10 WHEN count(*) > 100000 THEN 8 END AS bins, "
    "CASE WHEN count(*) > 200000 THEN 10000 WHEN count(*) > 100000 THEN 9375 END AS cap, "
    "min(calories) AS lo, max(calories) AS hi FROM c), "
    "b AS (SELECT c.workout_id, c.loaded_at, c.calories, p.cap, CASE WHEN p.bins IS NULL THEN NULL WHEN hi = lo THEN 1 "
    "ELSE least(greatest(CAST(ceil((c.calories - lo) / ((hi - lo) / bins)) AS INTEGER), 1), bins) END AS bin FROM c, p), "
    f"r AS (SELECT *, row_number() OVER (PARTITION BY bin ORDER BY {hash32(chr(39) + 'cap:42:' + chr(39) + ' || workout_id')}, workout_id, loaded_at) AS rk FROM b) "
    "SELECT workout_id, loaded_at, calories, CAST(bin AS INTEGER) AS bin FROM r WHERE cap IS NULL OR rk <= cap"
)


def bootstrap_expand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Double the stored workout table with jittered synthetic copies."""
    w = read_table(spark, base_dir, "workouts")
    return R.bootstrap_expand(w, target=2 * w.count())


def _bootstrap_sql() -> str:
    def jit(c):
        return f"{c} * (0.95e0 + 0.1e0 * {hash32(chr(39) + 'jitter:42:' + c + ':' + chr(39) + ' || CAST(dr.j AS VARCHAR)')} / 4294967296e0)"

    return (
        "WITH n AS (SELECT count(*) AS rows FROM workouts), "
        f"d AS (SELECT *, row_number() OVER (ORDER BY {hash32(chr(39) + 'boot:42:' + chr(39) + ' || workout_id')}, workout_id, loaded_at) AS rk FROM workouts), "
        "js AS (SELECT unnest(range(1, rows + 1)) AS j FROM n), "
        f"dr AS (SELECT j, 1 + {hash32(chr(39) + 'draw:42:' + chr(39) + ' || CAST(j AS VARCHAR)')} % rows AS rk FROM js, n) "
        "SELECT * FROM workouts UNION ALL "
        "SELECT 'syn_' || substr(md5(d.workout_id || ':' || CAST(dr.j AS VARCHAR)), 1, 16) AS workout_id, 'SYNTHETIC' AS source, "
        f"athlete_id, activity_type, date, {jit('duration_hours')}, {jit('distance_m')}, {jit('calories')}, "
        f"{jit('hr_avg')}, {jit('hr_max')}, elev_gain_m, elev_avg_m, training_stress, sex, age, weight_kg, loaded_at "
        "FROM dr JOIN d ON dr.rk = d.rk"
    )


BOOTSTRAP_EXPAND_SQL = _bootstrap_sql()
