"""Jobs that store tables: what they write can be read back and is complete."""

import datetime as dt
import os
import re

from ergolab.operators.profiling import approx_athlete_counts
from ergolab.plans import evaluation


def test_study_names_its_subjects(spark, data_dir):
    study = evaluation.weight_impact_study(spark, os.path.join(data_dir, "sf0.001"))
    assert not study.where("subject LIKE 'activity_type:%'").count()


def test_athletes_are_counted_exactly_below_the_sketch_size(spark):
    rows = spark.range(300).selectExpr("if(id < 200, 'A', 'B') AS source", "cast(id % 150 AS string) AS athlete_id")
    found = {r["source"]: (r["n_workouts"], r["n_athletes"]) for r in approx_athlete_counts(rows).collect()}
    assert found == {"A": (200, 150), "B": (100, 100), None: (300, 150)}
