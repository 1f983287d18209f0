"""Hand-built rows for the rules whose corner cases matter."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ergolab import schema as S
from ergolab.functions.exprs import formula_estimate_of, fuzzy_category, substring_category, exact_category
from ergolab.ml.linear import fit_linear
from ergolab.operators import cleaning as C
from ergolab.operators import evaluation as E
from ergolab.operators import profiling
from ergolab.operators.quantiles import exact_quantiles
from ergolab.operators.sampling import holdout_split, with_folds

CANON = ", ".join(
    f"{c} {'date' if c == 'date' else ('double' if c in S.MEASURE_COLUMNS else 'string')}" for c in S.CANONICAL_COLUMNS
)


def workouts(spark, rows):
    """Canonical rows from dicts; absent columns are NULL."""
    data = [tuple(r.get(c) for c in S.CANONICAL_COLUMNS) for r in rows]
    return spark.createDataFrame(data, CANON)


def test_sex_normalisation(spark):
    df = workouts(spark, [{"sex": "M", "duration_hours": 1.0, "calories": 10.0}, {"sex": "male", "duration_hours": 1.0, "calories": 10.0}, {"duration_hours": 1.0, "calories": 10.0}])
    assert [r["sex"] for r in C.conform_workouts(df).collect()] == ["m", "f", "f"]


def test_boundaries_and_nulls(spark):
    rows = [
        {"calories": 5.0, "duration_hours": 1.0, "hr_avg": 100.0, "hr_max": 120.0},
        {"calories": 2000.0, "duration_hours": 1.0, "hr_avg": 100.0, "hr_max": 120.0},
        {"calories": 300.0, "duration_hours": 1.0, "hr_avg": None, "hr_max": 120.0},
        {"calories": 300.0, "duration_hours": 1.0, "activity_type": "Yoga", "distance_m": 0.0},
        {"calories": float("nan"), "duration_hours": 1.0},
    ]
    df = workouts(spark, rows)
    assert C.range_clean(df).count() == 3  # Yoga distance 0 and NaN calories dropped
    assert C.activity_aware_clean(df).count() == 4  # Yoga kept
    assert C.strict_clean(df).count() == 0  # bounds exclusive, null heart rate or missing hr dropped


def test_categories_disagree(spark):
    df = spark.createDataFrame([("TrailRun",), ("RunWorkout",), ("",), (None,)], "a string")
    got = df.select(exact_category("a"), substring_category("a"), fuzzy_category("a")).collect()
    assert tuple(got[0]) == ("Other", "Distance", "distance")
    assert tuple(got[1]) == ("Other", "Non-Distance", "distance")
    assert got[2][2] == "distance"
    assert got[3][2] is None


def test_formula_example(spark):
    df = workouts(spark, [{"duration_hours": 1.0, "distance_m": 10000.0, "weight_kg": 70.0, "hr_avg": 140.0, "elev_gain_m": 100.0}])
    assert df.select(formula_estimate_of()).first()[0] == pytest.approx(1358.7)


def test_band_edges(spark):
    df = spark.createDataFrame([(300.0, 300.0), (2000.0, 1990.0)], "actual double, predicted double")
    got = {r["band"] for r in E.error_by_band(df).collect()}
    assert got == {"Moderate"}


def test_bins_left_and_right_closed(spark):
    df = spark.createDataFrame([(0.0, 0.0), (2.0, 2.0), (10.0, 10.0)], "actual double, predicted double")
    bins = {r["bin"]: r["n"] for r in E.error_by_bin(df).collect()}
    assert bins[1] == 2 and bins[5] == 1


def test_constant_weight_correlation_is_null(spark):
    from ergolab.operators.profiling import weight_calorie_correlation

    df = workouts(spark, [{"weight_kg": 70.0, "calories": float(c), "activity_type": "Run"} for c in range(20)])
    assert weight_calorie_correlation(df).filter("group_kind = 'all'").first()["r"] is None


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    assert exact_quantiles(df, "v", [0.5])[()][0.5] == 2.5


def test_exact_quantiles_by_histogram_narrowing(spark):
    vals = [float(x) for x in np.random.RandomState(3).normal(size=5000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = exact_quantiles(df, "v", [0.25, 0.5, 0.75], final_rows=100, buckets=16)[()]
    for p in (0.25, 0.5, 0.75):
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


def test_split_ignores_partitioning(spark):
    rows = [{"workout_id": f"w{i}"} for i in range(503)]
    df = workouts(spark, rows).withColumn("loaded_at", F.lit(dt.datetime(2024, 1, 1)))
    a = {r["workout_id"]: r["split"] for r in holdout_split(df).collect()}
    b = {r["workout_id"]: r["split"] for r in holdout_split(df.repartition(7)).collect()}
    assert a == b and sum(v == "test" for v in a.values()) == math.ceil(0.2 * 503)
    folds = [r["fold"] for r in with_folds(df, 5).collect()]
    sizes = [folds.count(k) for k in range(5)]
    assert max(sizes) - min(sizes) <= 1


def test_folds_of_repeated_keys_are_stable(spark):
    """Rows sharing (workout_id, loaded_at) but differing in value get the
    same folds however the input is partitioned."""
    rows = [{"workout_id": f"w{i % 40}", "calories": float(i)} for i in range(400)]
    df = workouts(spark, rows).withColumn("loaded_at", F.lit(dt.datetime(2024, 1, 1)))

    def folds(d):
        return sorted((r["calories"], r["fold"]) for r in with_folds(d, 5).select("calories", "fold").collect())

    assert folds(df) == folds(df.repartition(7)) == folds(df.repartition(3, "calories"))


def test_linear_fit_residuals_orthogonal(spark):
    rs = np.random.RandomState(0)
    x = rs.normal(size=(400, 3))
    y = 3 + x @ np.array([1.0, -2.0, 0.5]) + rs.normal(scale=0.1, size=400)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)], "a double, b double, c double, calories double")
    m = fit_linear(df, ["a", "b", "c"])
    assert m.coefficients == pytest.approx([1.0, -2.0, 0.5], abs=0.05)
    res = df.select((F.col("calories") - m.expr()).alias("r"), "a")
    assert res.agg(F.sum("r")).first()[0] == pytest.approx(0.0, abs=1e-6)
    assert res.agg(F.sum(F.col("r") * F.col("a"))).first()[0] == pytest.approx(0.0, abs=1e-6)


def test_lasso_zeroes_noise(spark):
    rs = np.random.RandomState(1)
    x = rs.normal(size=(500, 2))
    y = 5 * x[:, 0] + rs.normal(scale=0.5, size=500)
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "sig double, noise double, calories double")
    m = fit_linear(df, ["sig", "noise"], family="lasso", alpha=10.0)
    assert m.coefficients[1] == 0.0


def _lines(spark, files):
    # Made-up tracker exports for the test.
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_varying_features_are_counted_in_narrow_rows(spark):
    """Distinct values of many columns must not copy whole rows once per column."""
    rows = [("Run", 1.0, 5.0), ("Run", float("nan"), 5.0), ("Yoga", -0.0, None), ("Yoga", 0.0, 5.0)]
    df = spark.createDataFrame(rows, "activity_type string, pace double, age double")
    found = profiling.constant_features(df, ["pace", "age"])
    assert [(r["feature"], r["n_distinct"], r["keep_ensemble"]) for r in found.collect()] == [("pace", 2, False), ("age", 1, False)]
    assert [r["n_distinct"] for r in profiling.constant_features(df.limit(0), ["pace", "age"]).collect()] == [0, 0]
    assert "Expand" not in found._jdf.queryExecution().sparkPlan().toString()
