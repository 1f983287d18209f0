import os

import pytest
from pyspark.sql import functions as F

from ergolab.ml import histogram_trees, trees
from ergolab.plans import models


@pytest.fixture
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_segment_families_have_full_settings(spark):
    families = models.segment_families()
    assert len(families) == 7
    assert (families["random_forest"].trees, families["random_forest"].depth) == (100, None)
    assert families["gradient_boosting"].trees == families["boosted_preset"].trees == 100


def test_workouts_are_scored_by_the_chosen_models(spark, tables):
    families = {"random_forest": trees.forest(5, 4), "kernel": "kernel"}
    chosen = {r["segment"]: r for r in models.train_segment_models(spark, tables, families).where("chosen").collect()}
    scored = models.routed_score(spark, tables, spark.conf.get("ergolab.last_segment_models"))
    used = {r["category"]: r for r in scored.select("category", "model_family", "features_used", "model_r2").distinct().collect()}
    assert set(used) == {"distance", "non_distance"}
    for route, r in used.items():
        segment = models.SEGMENT_ROUTES[route]
        assert (r["model_family"], r["model_r2"]) == (chosen[segment]["family"], chosen[segment]["test_r2"])
        assert r["features_used"] == models.segment_features(segment)
    assert scored.count() == spark.read.parquet(f"{tables}/workouts.parquet").count()
    assert scored.where("prediction IS NULL").count() == 0


def test_large_forests_never_reach_the_driver(spark, tables, monkeypatch):
    """They are chosen, stored and scored with the same figures as small ones."""
    families = {"ridge": ("ridge", 1.0), "random_forest": trees.forest(12, None, 3)}
    workouts = spark.read.parquet(f"{tables}/workouts.parquet")
    expected, small = models.fit_segment_models(workouts, families)
    monkeypatch.setattr(histogram_trees, "DRIVER_NODES", 0)
    monkeypatch.setattr(histogram_trees, "_grown_in_tasks", lambda *_: pytest.fail("the driver would hold these trees"))
    found, large = models.fit_segment_models(workouts, families)
    for a, b in zip(found, expected, strict=True):
        assert a[:3] + a[7:] == b[:3] + b[7:]
        assert a[3:7] == pytest.approx(b[3:7])
    assert "random_forest" in {m.family for m in large.values()}
    stored = models.load_segment_models(spark, models.save_segment_models(spark, large, "test"))
    for segment, model in stored.items():
        rows = models.segment_rows(workouts).where(F.col("segment") == segment)
        both = small[segment].transform(model.transform(rows, "stored"), "held").select("stored", "held").toPandas()
        assert len(both) == rows.count()
        assert both["stored"].to_numpy() == pytest.approx(both["held"].to_numpy())
