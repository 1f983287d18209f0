"""Linear calorie models from distributed sufficient statistics.

Least squares, ridge and lasso depend on the data only through the Gram
matrix of the features and their cross-products with the label. Spark
computes those sums in one aggregation pass (combined map-side, so the
shuffle carries one small row per partition); the driver then solves a
p x p problem. The fitted model scores with a single column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class GramStats:
    n: float
    mean_x: np.ndarray
    mean_y: float
    cxx: np.ndarray  # centred sums of squares and cross-products
    cxy: np.ndarray
    cyy: float


def _gram_aggregates(f: list[str], label: str) -> list[Column]:
    p = len(f)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).alias("sy"), F.sum(F.col(label) * F.col(label)).alias("syy")]
    for i, a in enumerate(f):
        aggs.append(F.sum(F.col(a)).alias(f"s{i}"))
        aggs.append(F.sum(F.col(a) * F.col(label)).alias(f"sy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(F.col(a) * F.col(f[j])).alias(f"s{i}_{j}"))
    return aggs


def _centred(r, p: int) -> GramStats:
    n = float(r["n"])
    if n == 0:
        raise ValueError("no training rows")
    sx = np.array([r[f"s{i}"] for i in range(p)], dtype=float)
    sxy = np.array([r[f"sy{i}"] for i in range(p)], dtype=float)
    sxx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            sxx[i, j] = sxx[j, i] = r[f"s{i}_{j}"]
    mx, my = sx / n, r["sy"] / n
    return GramStats(
        n=n,
        mean_x=mx,
        mean_y=my,
        cxx=sxx - n * np.outer(mx, mx),
        cxy=sxy - n * mx * my,
        cyy=r["syy"] - n * my * my,
    )


def gram_stats(df: DataFrame, features: Sequence[str], label: str = "calories") -> GramStats:
    """Raw sums in one aggregate, centred on the driver."""
    f = list(features)
    return _centred(df.agg(*_gram_aggregates(f, label)).first(), len(f))


def gram_stats_by(df: DataFrame, features: Sequence[str], by: str, label: str = "calories") -> dict:
    """Gram statistics of every group of ``by`` in one grouped aggregate
    (one small row per group reaches the driver)."""
    f = list(features)
    rows = df.groupBy(by).agg(*_gram_aggregates(f, label)).collect()
    return {r[by]: _centred(r, len(f)) for r in rows}


@dataclass
class LinearModel:
    features: list[str]
    coefficients: list[float]
    intercept: float
    family: str = "linear"
    alpha: float = 0.0

    def expr(self, cols: dict[str, Column] | None = None) -> Column:
        cols = cols or {}
        out = F.lit(float(self.intercept))
        for c, b in zip(self.features, self.coefficients):
            out = out + F.lit(float(b)) * cols.get(c, F.col(c))
        return out

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.expr())

    def to_json(self) -> dict:
        return {
            "family": self.family,
            "alpha": self.alpha,
            "features": self.features,
            "coefficients": self.coefficients,
            "intercept": self.intercept,
        }

    @staticmethod
    def from_json(d: dict) -> "LinearModel":
        return LinearModel(list(d["features"]), list(d["coefficients"]), d["intercept"], d["family"], d["alpha"])


def solve_least_squares(g: GramStats, alpha: float = 0.0) -> tuple[np.ndarray, float]:
    """Minimum-norm minimiser of sum of squared residuals + alpha * ||b||^2."""
    a = g.cxx + alpha * np.eye(len(g.cxy))
    b = np.linalg.pinv(a, rcond=1e-12, hermitian=True) @ g.cxy
    return b, float(g.mean_y - g.mean_x @ b)


def solve_lasso(g: GramStats, alpha: float, max_iter: int = 5000, tol: float = 1e-10) -> tuple[np.ndarray, float]:
    """Coordinate descent on (1/2n)||y - Xb||^2 + alpha * ||b||_1 in Gram form."""
    p = len(g.cxy)
    b = np.zeros(p)
    lam = alpha * g.n
    diag = np.diag(g.cxx)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            rho = g.cxy[j] - g.cxx[j] @ b + diag[j] * b[j]
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / diag[j]
            delta = max(delta, abs(new - b[j]) * np.sqrt(diag[j]))
            b[j] = new
        if delta <= tol * max(1.0, np.sqrt(max(g.cyy, 0.0))):
            break
    return b, float(g.mean_y - g.mean_x @ b)


def fit_linear(
    df: DataFrame, features: Sequence[str], label: str = "calories", family: str = "linear", alpha: float = 0.0,
    stats: GramStats | None = None,
) -> LinearModel:
    """Fit ``linear`` (OLS), ``ridge`` or ``lasso`` with an unpenalised intercept."""
    g = stats or gram_stats(df, features, label)
    if family == "lasso":
        b, c = solve_lasso(g, alpha)
    else:
        b, c = solve_least_squares(g, alpha if family == "ridge" else 0.0)
    return LinearModel(list(features), [float(x) for x in b], c, family, float(alpha))


RIDGE_ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0]
LASSO_ALPHAS = [0.01, 0.1, 1.0, 10.0, 50.0, 100.0]
