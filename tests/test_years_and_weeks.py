"""Jobs over years and weeks, and the sums and splits that they rest on; all rows are made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from ergolab.operators.quantiles import union_medians, union_modes
from ergolab.operators.sampling import hash_rank, mark_first, sample_n, with_holdout_split
from ergolab.functions.exprs import seeded_hash
from ergolab.plans.training_load import weekly_load

WORKOUT = (
    "workout_id string, loaded_at timestamp_ntz, source string, athlete_id string, activity_type string, date date, duration_hours double, "
    "distance_m double, calories double, hr_avg double, hr_max double, elev_gain_m double, sex string, age double, weight_kg double"
)
PROFILES = "athlete_id long, sex string, weight double, age double, birth_date date, updated_at timestamp_ntz"


def made_up_workouts(n=400, years=(2021, 2022, 2023, 2024)):
    r = random.Random(4)
    gap = lambda v, share=0.2: None if r.random() < share else r.choice([v, v, v, float("nan")]) if share > 0.15 else v
    rows = []
    for i in range(n):
        hours, hr = r.uniform(0.2, 3), r.uniform(100, 170)
        day = dt.date(r.choice(years), r.randint(1, 12), r.randint(1, 28))
        calories = hours * hr * 4 + r.gauss(0, 30)
        rows.append((f"w{i}", dt.datetime(2025, 1, 1), "STRAVA", f"a{i % 3}", "Run", day, hours, gap(r.uniform(0, 9e3)), calories, gap(hr), gap(hr + 9), gap(50.0), gap(r.choice("mf"), 0.1), 30.0 + i % 9, gap(70.0)))
    return rows


@pytest.fixture(scope="module")
def workouts(spark):
    return spark.createDataFrame(made_up_workouts(), WORKOUT).withColumn("year", F.year("date")).cache()


def test_medians_of_unions_are_exact(spark):
    r = np.random.default_rng(1)
    values = [*r.normal(size=3_000), *[0.0] * 900, *(5 + r.random(300) * 1e-9), math.inf, -math.inf, 1e300, math.nan, None]
    rows = [(i % 4, None if v is None else float(v), None) for i, v in enumerate(values)]
    unions = {"all": [0, 1, 2, 3], "one": [2], "pair": [0, 3], "none": [9]}
    found = union_medians(spark.createDataFrame(rows, "part int, x double, empty double"), "part", ["x", "empty"], unions)
    expected = {(name, "x"): float(np.median([v for p, v, _ in rows if p in parts and v is not None and v == v])) for name, parts in unions.items() if parts != [9]}
    assert found == expected


def test_modes_of_unions_break_ties_by_text(spark):
    rows = [(0, "b"), (0, "b"), (1, "a"), (1, "a"), (2, None), (1, "c")]
    found = union_modes(spark.createDataFrame(rows, "part int, t string"), "part", "t", {"x": [0, 1], "y": [0], "z": [2]})
    assert found == {"x": "a", "y": "b"}


def test_weekly_load_equals_a_plain_count(spark):
    rows = made_up_workouts(60, (2023, 2024))
    rows = [(*r[:8], [r[8], None, float("nan"), 0.0, -5.0][i % 5], *r[9:]) for i, r in enumerate(rows)]
    more = [(*rows[0][:2], "SYNTHETIC", *rows[0][3:]), (*rows[0][:5], None, *rows[0][6:])]
    found = weekly_load(spark.createDataFrame(rows + more, WORKOUT), F.lit(100.0)).collect()
    loads, counts = defaultdict(float), defaultdict(int)
    for r in rows:
        monday = r[5] - dt.timedelta(days=r[5].weekday())
        loads[r[3], monday] += r[8] if r[8] and r[8] > 0 else 100.0
        counts[r[3], monday] += 1
    expected = {}
    for athlete in {a for a, _ in loads}:
        weeks = [w for a, w in loads if a == athlete]
        week, before = min(weeks), []
        while week <= max(weeks):
            load = loads.get((athlete, week), 0.0)
            prior = sum(before[-4:]) / 4 if len(before) >= 4 else None
            expected[athlete, week] = (counts.get((athlete, week), 0), load, prior, load / prior if prior else None)
            before.append(load)
            week += dt.timedelta(days=7)
    got = {(r["athlete_id"], r["week_start"]): (r["n_workouts"], r["load"], r["prior_load"], r["load_ratio"]) for r in found}
    assert len(found) == len(expected) and got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row)


def test_marked_rows_are_the_first_by_rank(spark):
    rows = spark.createDataFrame([(f"w{i % 70}", i % 3, "ab"[i % 2], i) for i in range(200)], "workout_id string, loaded_at int, part string, n int")
    for parts, quota in ((["part"], 17), ([], 150), ([], 1), ([], 500)):
        h = seeded_hash("x:", "workout_id")
        for bits in (2, 16):
            first = mark_first(rows, h, F.lit(quota), partition_cols=parts, bucket_bits=bits).where("_first")
            ranked = hash_rank(rows, h, partition_cols=parts).where(F.col("_rank") <= quota)
            assert sorted(r["n"] for r in first.collect()) == sorted(r["n"] for r in ranked.collect())
    assert sorted(sample_n(rows, 50).collect()) == sorted(sample_n(rows, 50, take_ordered_limit=0).collect())


def test_a_split_leaves_rows_where_they_are(spark, workouts, tmp_path):
    workouts.write.parquet(f"{tmp_path}/w")
    plan = with_holdout_split(spark.read.parquet(f"{tmp_path}/w"))._jdf.queryExecution().executedPlan().toString()
    rows = plan[: plan.index("BroadcastExchange")]
    assert "FileScan parquet" in rows and "Exchange" not in rows and "Sort" not in rows
