"""Settings of forests and boosters, and a random-feature kernel regressor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ergolab.ml.histogram_trees import TreeModel, TreeSpec, fit_trees

# (trees, depth, minimum rows per leaf, row share, features per split)
FOREST_PRESETS = {
    "default": (100, 10, 1, 1.0, "all"),
    "archived": (50, 8, 50, 0.8, "sqrt"),
    "over_100k": (40, 7, 75, 0.7, "sqrt"),
    "over_200k": (30, 6, 100, 0.6, "sqrt"),
}

# (rounds, depth, learning rate, leaves); 31 leaves are at most 30 levels deep
BOOST_PRESETS = {
    "plain": (100, 3, 0.1, None),
    "xgboost_like": (100, 6, 0.3, None),
    "lightgbm_like": (100, 30, 0.1, 31),
}


def forest(
    trees: int,
    depth: int | None,
    min_leaf: int = 1,
    row_share: float = 1.0,
    per_split: str = "all",
    seed: int = 42,
    label: str = "calories",
    min_split: int = 2,
) -> TreeSpec:
    """A forest; ``per_split`` is "all" or "sqrt" of the features."""
    share = 1.0 if per_split == "all" else per_split
    return TreeSpec(trees, depth, None, None, min_leaf, min_split, row_share, share, seed, label)


def booster(
    rounds: int,
    depth: int | None,
    rate: float,
    row_share: float = 1.0,
    seed: int = 42,
    label: str = "calories",
    col_share: float = 1.0,
    leaves: int | None = None,
) -> TreeSpec:
    """Squared-loss boosting; ``col_share`` below 1 draws that share of the features for
    every split, and ``leaves`` limits the leaves of a tree."""
    return TreeSpec(rounds, depth, rate, leaves, row_share=row_share, feature_share=col_share, seed=seed, label=label)


def fit_tree(spec: TreeSpec, train: DataFrame, features: Sequence[str]) -> TreeModel:
    return fit_trees(train, features, [(spec, None)])[0]


# Random-feature kernel regression --------------------------------------------------------------


@dataclass
class KernelModel:
    """Ridge regression on random Fourier features of a Gaussian kernel
    (Rahimi and Recht, 2007): z(x) = sqrt(2/D) cos(Wx + b)."""

    features: list[str]
    w: np.ndarray
    b: np.ndarray
    coef: np.ndarray
    intercept: float

    def _z(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(2.0 / len(self.b)) * np.cos(x @ self.w + self.b)

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        feats, w, b, coef, c = self.features, self.w, self.b, self.coef, self.intercept
        scale = np.sqrt(2.0 / len(b))

        @F.pandas_udf(T.DoubleType())
        def predict(*cols: pd.Series) -> pd.Series:
            x = np.column_stack([s.to_numpy(dtype=float) for s in cols])
            return pd.Series((scale * np.cos(x @ w + b)) @ coef + c)

        return df.withColumn(output, predict(*[F.col(f) for f in feats]))


def fit_kernel(
    train: DataFrame,
    features: Sequence[str],
    label: str = "calories",
    n_components: int = 300,
    gamma: float | None = None,
    alpha: float = 1.0,
    seed: int = 42,
) -> KernelModel:
    """The Gram matrix of the random features is summed per partition with NumPy
    (Arrow batches), and the sums are added up on the executors; the
    driver solves one (D+1) x (D+1) system."""
    feats = list(features)
    p = len(feats)
    g = gamma if gamma is not None else 1.0 / p
    rng = np.random.RandomState(seed)
    w = rng.normal(scale=np.sqrt(2.0 * g), size=(p, n_components))
    b = rng.uniform(0, 2 * np.pi, size=n_components)
    d = n_components + 1
    scale = np.sqrt(2.0 / n_components)

    def partial(batches):
        sums = np.zeros((d, d + 1))
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            z = np.hstack([scale * np.cos(x @ w + b), np.ones((len(x), 1))])
            sums += z.T @ np.column_stack([z, pdf[label].to_numpy(dtype=float)])
        yield pd.DataFrame({"sums": [sums.tobytes()]})

    parts = train.select(*feats, label).mapInPandas(partial, "sums binary").rdd
    sums = parts.map(lambda r: np.frombuffer(r["sums"])).treeReduce(np.add).reshape(d, d + 1)
    zz, zy = sums[:, :d], sums[:, d]
    pen = alpha * np.eye(d)
    pen[-1, -1] = 0.0
    sol = np.linalg.solve(zz + pen, zy)
    return KernelModel(feats, w, b, sol[:-1], float(sol[-1]))
