"""Feature preparation, linear learners, cross-validation and scoring jobs.

Training rows are the activity-aware cleaned workouts with the seeded 80/20
hash split; everything that learns is fitted on the training split only.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.functions.exprs import formula_estimate_of, nan_null
from ergolab.ml import selection as SEL
from ergolab.ml.histogram_trees import fit_trees
from ergolab.ml.linear import LASSO_ALPHAS, RIDGE_ALPHAS, fit_linear, gram_stats
from ergolab.ml.parallel import run_all
from ergolab.ml.pipeline import fit_calorie_pipeline, fit_fold_pipelines
from ergolab.ml.prep import NUMERIC_FEATURES, SCALED_FEATURES, add_sex_encoded, approx_fill_values, fit_fill_values, fit_scaler
from ergolab.ml.prep import group_impute as group_impute_op
from ergolab.operators import cleaning as C
from ergolab.operators import evaluation as E
from ergolab.operators.sampling import with_folds, with_holdout_split
from ergolab.plans.sampling import SPLIT_ROWS_SQL
from ergolab.plans.sqlparts import nn
from ergolab.session import read_table

KEY = ["workout_id", "loaded_at"]


def split_workouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned workouts with their train/test split."""
    return with_holdout_split(C.activity_aware_clean(read_table(spark, base_dir, "workouts")))


def _impute_output(df: DataFrame) -> DataFrame:
    return df.select(*KEY, "split", *NUMERIC_FEATURES, "sex", nan_null("calories").alias("calories"))


def median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    s = split_workouts(spark, base_dir)
    fills = fit_fill_values(s.filter("split = 'train'"))
    return _impute_output(fills.apply(s))


def approx_median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    s = split_workouts(spark, base_dir)
    fills = approx_fill_values(s.filter("split = 'train'"))
    return _impute_output(fills.apply(s))


_MEDIANS = ", ".join(
    f"coalesce((SELECT median({nn(c)}) FROM t WHERE split = 'train'), 0e0) AS m_{c}" for c in NUMERIC_FEATURES
)

MEDIAN_IMPUTE_SQL = (
    f"WITH t AS ({SPLIT_ROWS_SQL}), "
    f"m AS (SELECT {_MEDIANS}, coalesce((SELECT sex FROM t WHERE split = 'train' AND sex IS NOT NULL "
    "GROUP BY sex ORDER BY count(*) DESC, sex ASC LIMIT 1), 'Unknown') AS m_sex) "
    "SELECT workout_id, loaded_at, split, "
    + ", ".join(f"coalesce({nn(c)}, m_{c}) AS {c}" for c in NUMERIC_FEATURES)
    + f", coalesce(sex, m_sex) AS sex, {nn('calories')} AS calories FROM t CROSS JOIN m"
)


def group_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    s = split_workouts(spark, base_dir)
    return group_impute_op(s).select(*KEY, "split", "sex_group", "weight_kg", "hr_avg", "hr_max")


def _group_impute_sql() -> str:
    cols = ["weight_kg", "hr_avg", "hr_max"]
    gm = ", ".join(f"median({nn(c)}) FILTER (WHERE split = 'train') AS g_{c}" for c in cols)
    filled = ", ".join(f"coalesce({nn(c)}, g.g_{c}) AS f_{c}" for c in cols)
    overall = ", ".join(f"(SELECT median(f_{c}) FROM gf WHERE split = 'train') AS o_{c}" for c in cols)
    return (
        f"WITH t AS (SELECT *, CASE WHEN coalesce(lower(trim(sex)) = 'm', false) "
        f"THEN 'm' ELSE 'f' END AS sex_group FROM ({SPLIT_ROWS_SQL})), "
        "grp AS (SELECT * FROM (VALUES ('m'), ('f')) AS v(sex_group)), "
        f"g AS (SELECT grp.sex_group, {gm} FROM grp LEFT JOIN t ON grp.sex_group = t.sex_group GROUP BY grp.sex_group), "
        f"gf AS (SELECT t.*, {filled} FROM t JOIN g ON t.sex_group = g.sex_group), o AS (SELECT {overall}) "
        "SELECT workout_id, loaded_at, split, sex_group, "
        + ", ".join(f"coalesce(f_{c}, o_{c}) AS {c}" for c in cols)
        + " FROM gf CROSS JOIN o"
    )


GROUP_IMPUTE_SQL = _group_impute_sql()


def standardized(spark: SparkSession, base_dir: str):
    """(rows with split and scaled features, fill values, scaler)."""
    s = split_workouts(spark, base_dir)
    fills = fit_fill_values(s.filter("split = 'train'"))
    x = add_sex_encoded(fills.apply(s))
    sc = fit_scaler(x.filter("split = 'train'"))
    return sc.apply(x), fills, sc


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    x, _, _ = standardized(spark, base_dir)
    return x.select(*KEY, "split", *SCALED_FEATURES)


STANDARDIZE_SQL = (
    f"WITH i AS (SELECT *, CAST(CASE WHEN coalesce(lower(trim(sex)) = 'm', false) THEN 1 ELSE 0 END AS DOUBLE) AS sex_encoded "
    f"FROM ({MEDIAN_IMPUTE_SQL})), st AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in SCALED_FEATURES)
    + " FROM i WHERE split = 'train') SELECT workout_id, loaded_at, split, "
    + ", ".join(f"({c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1e0 ELSE s_{c} END AS {c}" for c in SCALED_FEATURES)
    + " FROM i CROSS JOIN st"
)


def _coef_table(spark: SparkSession, model, alpha: float | None = None) -> list[tuple]:
    rows = [("intercept", float(model.intercept))] + [(f, float(b)) for f, b in zip(model.features, model.coefficients)]
    return rows if alpha is None else [(float(alpha), t, c) for t, c in rows]


def linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    x, _, _ = standardized(spark, base_dir)
    m = fit_linear(x.filter("split = 'train'"), SCALED_FEATURES)
    return spark.createDataFrame(_coef_table(spark, m), "term string, coefficient double")


def _penalised(spark: SparkSession, base_dir: str, family: str, alphas) -> DataFrame:
    x, _, _ = standardized(spark, base_dir)
    g = gram_stats(x.filter("split = 'train'"), SCALED_FEATURES)
    rows = []
    for a in alphas:
        rows += _coef_table(spark, fit_linear(None, SCALED_FEATURES, family=family, alpha=a, stats=g), a)
    return spark.createDataFrame(rows, "alpha double, term string, coefficient double")


def ridge_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _penalised(spark, base_dir, "ridge", RIDGE_ALPHAS)


def lasso_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _penalised(spark, base_dir, "lasso", LASSO_ALPHAS)


def cross_validate_linear(train: DataFrame, k: int = 5, family: str = "linear", alpha: float = 0.0) -> dict:
    """Per fold: fill values, scaler and learner fitted on the other folds,
    then R², MAE and MSE on the fold. Returns fold metrics and summaries.

    All k pipelines are fitted in grouped passes, and every fold is scored by
    its own pipeline in one grouped aggregate."""
    folded = with_folds(train, k).persist()
    try:
        pipes = fit_fold_pipelines(folded, k, family=family, alpha=alpha)
        pred = None
        for f, p in enumerate(pipes):
            hit = F.col("fold") == f
            pred = F.when(hit, p.raw_prediction()) if pred is None else pred.when(hit, p.raw_prediction())
        scored = folded.select("fold", nan_null("calories").alias("actual"), pred.alias("predicted"))
        rows = {
            r["fold"]: r
            for r in scored.groupBy("fold").agg(*E.metric_aggregates()).select("fold", "mae", "mse", E.r2_expr().alias("r2")).collect()
        }
        per = [(rows[f]["r2"], rows[f]["mae"], rows[f]["mse"]) for f in range(k)]
    finally:
        folded.unpersist()
    r2, mae, mse = (np.array(v, dtype=float) for v in zip(*per))
    return {
        "folds": per,
        "r2_mean": float(r2.mean()),
        "r2_std": float(r2.std()),
        "mae_mean": float(mae.mean()),
        "mae_std": float(mae.std()),
        "cv_rmse": float(math.sqrt(mse.mean())),
        "rmse_spread": float(math.sqrt(mse.std())),
    }


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    train = split_workouts(spark, base_dir).filter("split = 'train'").drop("split")
    cv = cross_validate_linear(train)
    row = ("linear", 5, cv["r2_mean"], cv["r2_std"], cv["mae_mean"], cv["mae_std"], cv["cv_rmse"], cv["rmse_spread"])
    return spark.createDataFrame(
        [row],
        "learner string, folds int, r2_mean double, r2_std double, mae_mean double, mae_std double, cv_rmse double, rmse_spread double",
    )


def fitted_pipeline(spark: SparkSession, base_dir: str):
    s = split_workouts(spark, base_dir)
    return fit_calorie_pipeline(s.filter("split = 'train'"))


def batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    p = fitted_pipeline(spark, base_dir)
    return p.score(read_table(spark, base_dir, "workouts")).select(*KEY, "prediction", "used_fallback")


def coverage_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    s = split_workouts(spark, base_dir)
    p = fit_calorie_pipeline(s.filter("split = 'train'"))
    test = s.filter("split = 'test'").select(
        nan_null("calories").alias("actual"),
        p.raw_prediction().alias("candidate"),
        formula_estimate_of().alias("baseline"),
    )
    return E.coverage_lift(test)


def oof_predictions(spark: SparkSession, base_dir: str, members=(("linear", "linear", 0.0), ("ridge_1", "ridge", 1.0))) -> DataFrame:
    """Out-of-fold predictions of linear members from one pass of per-fold
    Gram sums: the statistics without fold f are the total minus fold f."""
    x, _, _ = standardized(spark, base_dir)
    train = with_folds(x.filter("split = 'train'").drop("split"), 5)
    feats = SCALED_FEATURES
    from ergolab.ml.linear import GramStats

    raw = _raw_sums_by_fold(train, feats)
    total = {k: sum(raw[f][k] for f in raw) for k in raw[0]}
    preds = []
    for name, family, alpha in members:
        cases = None
        for f in range(5):
            r = {k: total[k] - raw[f][k] for k in total}
            n = r["n"]
            mx, my = r["sx"] / n, r["sy"] / n
            g = GramStats(n, mx, my, r["sxx"] - n * np.outer(mx, mx), r["sxy"] - n * mx * my, r["syy"] - n * my * my)
            m = fit_linear(None, feats, family=family, alpha=alpha, stats=g)
            cond = F.col("fold") == f
            cases = F.when(cond, m.expr()) if cases is None else cases.when(cond, m.expr())
        preds.append(F.struct(F.lit(name).alias("member"), cases.alias("prediction")))
    out = train.select(*KEY, "fold", F.inline(F.array(*preds)))
    return out.select(*KEY, F.col("fold").cast("int").alias("fold"), "member", "prediction")


def _raw_sums_by_fold(df: DataFrame, feats) -> dict:
    """Uncentred Gram sums of every fold in one grouped aggregate."""
    p = len(feats)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("calories").alias("sy"), F.sum(F.col("calories") ** 2).alias("syy")]
    for i, a in enumerate(feats):
        aggs += [F.sum(a).alias(f"s{i}"), F.sum(F.col(a) * F.col("calories")).alias(f"y{i}")]
        for j in range(i, p):
            aggs.append(F.sum(F.col(a) * F.col(feats[j])).alias(f"x{i}_{j}"))
    out = {}
    for r in df.groupBy("fold").agg(*aggs).collect():
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = r[f"x{i}_{j}"] or 0.0
        out[r["fold"]] = {
            "n": float(r["n"]),
            "sy": float(r["sy"] or 0.0),
            "syy": float(r["syy"] or 0.0),
            "sx": np.array([r[f"s{i}"] or 0.0 for i in range(p)]),
            "sxy": np.array([r[f"y{i}"] or 0.0 for i in range(p)]),
            "sxx": sxx,
        }
    return out


def model_error_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far off the fitted calorie pipeline is per effort band: clean,
    split, fill and scale from training rows, fit least squares, score the
    held-out rows, break the error down by band of actual calories."""
    s = split_workouts(spark, base_dir)
    p = fit_calorie_pipeline(s.filter("split = 'train'"))
    test = s.filter("split = 'test'").select(nan_null("calories").alias("actual"), p.prediction_expr().alias("predicted"))
    return E.error_by_band(test)


# Grids per family; linear families are cheap at any size, since the fill values, scaler and
# Gram sums of a fold do not depend on the penalty.
GRID_FAMILIES = {
    "ridge": "ridge",
    "lasso": "lasso",
    "random_forest": "random_forest",
    "gradient_boosting": "gradient_boosting",
    "xgboost_like": "xgboost_preset",
    "lightgbm_like": "lightgbm_preset",
}
FULL_GRIDS = {name: SEL.FULL_GRIDS[family] for name, family in GRID_FAMILIES.items()}
COMPACT_GRIDS = {name: SEL.COMPACT_GRIDS[family] for name, family in GRID_FAMILIES.items()}


def grid_search_table(train: DataFrame, grids: dict, k: int = 5, parallelism: int = 8) -> list[tuple]:
    """(family, params, cv_mae, best) for every combination, by k-fold CV with
    preparation fitted inside each fold.

    The fills, scalers and Gram sums of all k training sets come from grouped
    passes; every penalty of every fold is solved from them and all linear
    candidates score all folds in one grouped aggregate. All tree candidates of a
    fold are fitted together, and the fold is scored by them in one aggregate."""
    from ergolab.ml.pipeline import CaloriePipeline, fold_pipeline_stats

    folded = with_folds(train, k).persist()
    maes: dict[tuple, dict] = {}
    y = nan_null("calories")
    try:
        fills, scalers, grams = fold_pipeline_stats(folded, k)
        linear = [(fam, p) for fam in ("ridge", "lasso") for p in grids.get(fam, [])]
        if linear:
            preds = []
            for fam, p in linear:
                e = None
                for f in range(k):
                    m = fit_linear(None, SCALED_FEATURES, family=fam, alpha=p["alpha"], stats=grams[f])
                    pe = CaloriePipeline(fills[f], scalers[f], m, {}, 0).raw_prediction()
                    e = F.when(F.col("fold") == f, pe) if e is None else e.when(F.col("fold") == f, pe)
                preds.append(e)
            agg = folded.groupBy("fold").agg(*[F.avg(F.abs(y - e)).alias(f"m{i}") for i, e in enumerate(preds)])
            for r in agg.collect():
                for i, (fam, p) in enumerate(linear):
                    maes.setdefault((fam, SEL.params_text(p)), {})[r["fold"]] = r[f"m{i}"]
        trees = [(fam, p) for fam, combos in grids.items() if fam not in ("ridge", "lasso") for p in combos]

        def tree_errors(f: int) -> list[float]:
            """Mean absolute error on fold f of every tree candidate fitted on the other folds."""
            rows = add_sex_encoded(fills[f].apply(folded))
            specs = [(SEL.tree_spec(GRID_FAMILIES[fam], p), None) for fam, p in trees]
            held = rows.filter(F.col("fold") == f)
            for i, model in enumerate(fit_trees(rows.filter(F.col("fold") != f), SCALED_FEATURES, specs)):
                held = model.transform(held, f"_t{i}")
            return list(held.agg(*[F.avg(F.abs(y - F.col(f"_t{i}"))) for i in range(len(trees))]).first())

        if trees:
            for f, errors in enumerate(run_all([lambda f=f: tree_errors(f) for f in range(k)], parallelism)):
                for (fam, p), error in zip(trees, errors):
                    maes.setdefault((fam, SEL.params_text(p)), {})[f] = error
    finally:
        folded.unpersist()
    rows = []
    for fam, combos in grids.items():
        scores = [(SEL.params_text(p), float(np.mean(list(maes[(fam, SEL.params_text(p))].values())))) for p in combos]
        best = min(range(len(scores)), key=lambda i: (scores[i][1], i))
        rows += [(fam, t, v, i == best) for i, (t, v) in enumerate(scores)]
    return rows


def grid_search(spark: SparkSession, base_dir: str, grids: dict | None = None) -> DataFrame:
    """Five-fold grid search on the training split (compact grid by default)."""
    train = split_workouts(spark, base_dir).filter("split = 'train'").drop("split")
    rows = grid_search_table(train, grids or COMPACT_GRIDS)
    return spark.createDataFrame(rows, "family string, params string, cv_mae double, best boolean")
