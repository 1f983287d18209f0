"""Cleaning jobs over the stored workout table.

Each job takes the session and the folder holding the tables, and returns a
lazy DataFrame; the ``*_SQL`` constants state the same result in plain SQL
over the tables as views.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ergolab import schema as S
from ergolab.operators import cleaning as C
from ergolab.plans.sqlparts import AWARE, RANGE, STRICT, in_list, nn
from ergolab.session import read_table

log = logging.getLogger(__name__)


def range_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.range_clean(read_table(spark, base_dir, "workouts"))


RANGE_CLEAN_SQL = f"SELECT * FROM workouts WHERE {RANGE}"


def activity_aware_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.activity_aware_clean(read_table(spark, base_dir, "workouts"))


ACTIVITY_AWARE_CLEAN_SQL = f"SELECT * FROM workouts WHERE {AWARE}"


def strict_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.strict_clean(read_table(spark, base_dir, "workouts"))


STRICT_CLEAN_SQL = f"SELECT * FROM workouts WHERE {STRICT}"


def complete_case_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.complete_case_clean(read_table(spark, base_dir, "workouts"))


COMPLETE_CASE_CLEAN_SQL = (
    "SELECT * FROM workouts WHERE "
    + " AND ".join(f"{nn(c)} IS NOT NULL" for c in ["calories", "duration_hours", "hr_avg", "hr_max", "age", "weight_kg"])
    + f" AND sex IS NOT NULL AND {nn('calories')} > 5 AND {nn('calories')} < 2000"
    + f" AND (NOT {in_list('activity_type', S.EXACT_DISTANCE_TYPES)}"
    + f" OR coalesce({nn('distance_m')} > 0 AND {nn('distance_m')} < 100000, false))"
)


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.cleaning_audit(read_table(spark, base_dir, "workouts"))


def _audit_sql() -> str:
    from ergolab.plans.sqlparts import violation

    parts = [f"count(*) FILTER (WHERE {nn('calories')} IS NULL) AS calories_missing"]
    for rule, column, lo, hi in S.RANGE_RULES:
        f = violation(column, lo, hi)
        if rule == "distance_range":
            f = f"({f} AND {in_list('activity_type', S.CLEANING_DISTANCE_TYPES)})"
        parts.append(f"count(*) FILTER (WHERE {f}) AS {rule}")
    parts.append("count(*) AS rows_in")
    parts.append(f"count(*) FILTER (WHERE {AWARE}) AS rows_kept")
    wide = "SELECT " + ", ".join(parts) + " FROM workouts"
    items = [
        (i, i) for i in C.AUDIT_ITEMS if i not in ("rows_removed", "retention_pct")
    ] + [("rows_removed", "rows_in - rows_kept"), ("retention_pct", "100e0 * rows_kept / rows_in")]
    union = " UNION ALL ".join(f"SELECT '{name}' AS item, CAST({expr} AS DOUBLE) AS value FROM w" for name, expr in items)
    return f"WITH w AS ({wide}) {union}"


CLEANING_AUDIT_SQL = _audit_sql()


def conform_workouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workouts in the canonical schema; logs how many rows the positivity check drops."""
    rows, dropped = C.conform_workouts_reported(read_table(spark, base_dir, "workouts"))
    rows.agg({"*": "count"}).collect()
    log.info("conform_workouts: %s", dropped.get)
    return C.conform_workouts(read_table(spark, base_dir, "workouts"))


def _conform_select(table: str = "workouts") -> str:
    cols = []
    for c in S.CANONICAL_COLUMNS:
        if c in S.MEASURE_COLUMNS:
            cols.append(f"{nn(f'CAST({c} AS DOUBLE)')} AS {c}")
        elif c == "sex":
            cols.append("CASE WHEN lower(trim(sex)) IN ('m', 'f') THEN lower(trim(sex)) ELSE 'f' END AS sex")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {table}"


CONFORM_WORKOUTS_SQL = (
    f"SELECT * FROM ({_conform_select()}) WHERE coalesce(duration_hours > 0 AND calories > 0, false)"
)


def latest_workouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.latest_workouts(read_table(spark, base_dir, "workouts"))


LATEST_WORKOUTS_SQL = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY workout_id ORDER BY loaded_at DESC) AS _rn FROM workouts) WHERE _rn = 1"
)
