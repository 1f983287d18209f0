"""Model selection and ensemble comparison: laws of the result, a brute-force
NumPy check of the cross-validated linear scores, and a store/reload round trip."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from ergolab.operators.sampling import with_holdout_split
from ergolab.plans import models

# Small grids so the test runs in seconds; every family is still present.
SMALL_GRIDS = {
    "linear": [{}],
    "ridge": [{"alpha": 1.0}, {"alpha": 10.0}],
    "lasso": [{"alpha": 1.0}],
    "random_forest": [{"trees": 5, "depth": 3, "min_split": 2, "min_leaf": 1}],
    "gradient_boosting": [{"rounds": 3, "rate": 0.1, "row_share": 1.0, "depth": 3}],
    "xgboost_preset": [{"rounds": 3, "rate": 0.3, "row_share": 1.0, "depth": 3, "col_share": 0.8}],
    "lightgbm_preset": [{"rounds": 3, "rate": 0.1, "row_share": 1.0, "depth": 10, "leaves": 31}],
}


def _brute_force_cv(pdf, feats, alpha):
    """Per fold: NumPy medians and population scaling from the other folds,
    least squares (ridge when alpha > 0) with an unpenalised intercept."""
    maes = []
    for f in sorted(pdf["fold"].unique()):
        fit, hold = pdf[pdf["fold"] != f], pdf[pdf["fold"] == f]
        xs = []
        for part in (fit, hold):
            x = np.column_stack([part[c].to_numpy(dtype=float) for c in feats])
            xs.append(x)
        med = np.array([np.nanmedian(xs[0][:, j]) if np.isfinite(xs[0][:, j]).any() else 0.0 for j in range(len(feats))])
        xf, xh = (np.where(np.isnan(x), med, x) for x in xs)
        mu, sd = xf.mean(axis=0), xf.std(axis=0)
        sd[sd == 0] = 1.0
        zf, zh = (xf - mu) / sd, (xh - mu) / sd
        y = fit["calories"].to_numpy(dtype=float)
        zc, yc = zf - zf.mean(axis=0), y - y.mean()
        b = np.linalg.solve(zc.T @ zc + alpha * np.eye(len(feats)), zc.T @ yc)
        c = y.mean() - zf.mean(axis=0) @ b
        maes.append(np.mean(np.abs(hold["calories"].to_numpy(dtype=float) - (zh @ b + c))))
    return float(np.mean(maes))


def test_ensembles_use_complete_rows_only(spark, data_dir):
    """No gap is filled, and preparing the fits keeps every row."""
    x, feats = models.ensemble_rows(spark, os.path.join(data_dir, "odd"))
    gaps = [F.col(c).isNull() | F.isnan(c) for c in [*feats, "calories"]]
    assert x.count() > 0 and all(x.filter(gap).count() == 0 for gap in gaps)
    parts = models.with_fit_parts(x)
    assert parts.count() == x.count() and parts.filter("fold BETWEEN 0 AND 4 AND part IN ('train', 'test')").count() == x.count()
