"""Out-of-fold predictions from grouped Gram sums equal a separate fit per fold."""

import os

import pytest
from pyspark.sql import functions as F

from ergolab.ml.linear import fit_linear
from ergolab.ml.prep import SCALED_FEATURES
from ergolab.operators.sampling import with_folds
from ergolab.plans import learning


def test_oof_linear_equals_fit_without_the_fold(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    oof = learning.oof_predictions(spark, base).filter("member = 'linear'")
    x, _, _ = learning.standardized(spark, base)
    train = with_folds(x.filter("split = 'train'").drop("split"), 5).cache()
    cases = None
    for f in range(5):
        m = fit_linear(train.filter(F.col("fold") != f), SCALED_FEATURES)
        hit = F.col("fold") == f
        cases = F.when(hit, m.expr()) if cases is None else cases.when(hit, m.expr())
    direct = train.select("workout_id", "loaded_at", "fold", cases.alias("direct"))
    got = oof.groupBy("fold").agg(F.sum("prediction").alias("a"), F.count(F.lit(1)).alias("n"))
    want = direct.groupBy("fold").agg(F.sum("direct").alias("b"), F.count(F.lit(1)).alias("m"))
    rows = got.join(want, "fold").collect()
    assert len(rows) == 5
    for r in rows:
        assert r["n"] == r["m"]
        assert r["a"] == pytest.approx(r["b"], rel=1e-9)
    train.unpersist()
