"""Tree, kernel and ensemble training jobs, model selection and routed scoring."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.functions.exprs import nan_null, routed_category, seeded_hash, substring_category
from ergolab.ml import ensembles as EN
from ergolab.ml import histogram_trees as HT
from ergolab.ml import trees as TR
from ergolab.ml.linear import LinearModel, fit_linear, gram_stats
from ergolab.ml.parallel import run_all
from ergolab.ml.pipeline import CaloriePipeline, fit_calorie_pipeline
from ergolab.ml.selection import score_candidates
from ergolab.ml.prep import SCALED_FEATURES, FillValues, add_sex_encoded, fit_fill_values, fit_scaler
from ergolab.operators import cleaning as C
from ergolab.operators import evaluation as E
from ergolab.operators.features import workout_features
from ergolab.operators.profiling import CONSTANT_CANDIDATES, constant_features
from ergolab.operators.sampling import hash_rank, split_column, with_folds, with_holdout_split
from ergolab.plans.learning import KEY, split_workouts, standardized
from ergolab.session import cut_lineage, read_table, run_folder

log = logging.getLogger(__name__)


def _metrics(df: DataFrame, pred: str = "prediction", label: str = "calories"):
    return E.regression_metrics(df.select(F.col(label).alias("actual"), F.col(pred).alias("predicted"))).first()


def filled_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """median_impute splits (unscaled) with sex_encoded, as tree inputs."""
    s = split_workouts(spark, base_dir)
    fills = fit_fill_values(s.filter("split = 'train'"))
    return add_sex_encoded(fills.apply(s)).withColumn("calories", nan_null("calories"))


def _preset_metrics(spark: SparkSession, base_dir: str, specs: list[TR.TreeSpec]) -> list[tuple]:
    """Holdout R², MAE and RMSE of each setting; all are fitted together."""
    x = filled_splits(spark, base_dir).persist()
    fitted = TR.fit_trees(x.filter("split = 'train'"), SCALED_FEATURES, [(spec, None) for spec in specs])
    test = x.filter("split = 'test'")
    found = run_all([lambda m=m: _metrics(m.transform(test)) for m in fitted])
    x.unpersist()
    return [(r["r2"], r["mae"], r["rmse"]) for r in found]


def forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout accuracy of the forest presets."""
    presets = [(name, trees, depth, leaf, float(share)) for name, (trees, depth, leaf, share, _) in TR.FOREST_PRESETS.items()]
    found = _preset_metrics(spark, base_dir, [TR.forest(*p) for p in TR.FOREST_PRESETS.values()])
    return spark.createDataFrame(
        [p + r for p, r in zip(presets, found)],
        "preset string, n_trees int, max_depth int, min_leaf int, row_share double, test_r2 double, test_mae double, test_rmse double",
    )


def boosted_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout accuracy of the booster presets."""
    presets = [(name, rounds, depth, float(rate)) for name, (rounds, depth, rate, _) in TR.BOOST_PRESETS.items()]
    specs = [TR.booster(rounds, depth, rate, leaves=leaves) for rounds, depth, rate, leaves in TR.BOOST_PRESETS.values()]
    return spark.createDataFrame(
        [p + r for p, r in zip(presets, _preset_metrics(spark, base_dir, specs))],
        "preset string, rounds int, max_depth int, learning_rate double, test_r2 double, test_mae double, test_rmse double",
    )


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest (default preset) importances and absolute linear coefficients, ranked."""
    x = filled_splits(spark, base_dir)
    train = x.filter("split = 'train'")
    trees, depth, leaf, share, per = TR.FOREST_PRESETS["default"]
    fm = TR.fit_tree(TR.forest(trees, depth, leaf, share, per), train, SCALED_FEATURES)
    imp = fm.importances()
    rows = [("random_forest", f, float(v)) for f, v in zip(SCALED_FEATURES, imp)]
    z, _, _ = standardized(spark, base_dir)
    lm = fit_linear(z.filter("split = 'train'"), SCALED_FEATURES)
    rows += [("linear_regression", f, abs(float(b))) for f, b in zip(lm.features, lm.coefficients)]
    ranked = []
    for model in ("random_forest", "linear_regression"):
        items = sorted([r for r in rows if r[0] == model], key=lambda r: (-r[2], r[1]))
        ranked += [(m, f, v, i + 1) for i, (m, f, v) in enumerate(items)]
    return spark.createDataFrame(ranked, "model string, feature string, importance double, rank int")


def kernel_fit(spark: SparkSession, base_dir: str, n_components: int = 300) -> DataFrame:
    z, _, _ = standardized(spark, base_dir)
    km = TR.fit_kernel(z.filter("split = 'train'"), SCALED_FEATURES, n_components=n_components, seed=42)
    r = _metrics(km.transform(z.filter("split = 'test'")))
    return spark.createDataFrame(
        [(n_components, r["r2"], r["mae"], r["rmse"])], "n_components int, test_r2 double, test_mae double, test_rmse double"
    )


# Ensembles -------------------------------------------------------------------------------------


ROWS_PER_TASK = 50_000


def ensemble_rows(spark: SparkSession, base_dir: str):
    """(rows with split and segment, varying features): complete cases over the
    derived features that vary, so no gap is ever filled. The rows are stored
    once, in as many parts as their number calls for, since many fits read them."""
    x, feats = complete_rows(read_table(spark, base_dir, "workouts"))
    return _stored_rows(with_holdout_split(x).select(*KEY, "split", "segment", *feats, "calories")), feats


def complete_rows(workouts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Complete cases over the derived features that vary, with their segment, and these features."""
    x = workout_features(workouts).withColumn("calories", nan_null("calories"))
    keep = {r["feature"] for r in constant_features(x).collect() if r["keep_ensemble"]}
    feats = [c for c in CONSTANT_CANDIDATES if c in keep]
    x = C.complete_case_clean(x.withColumns({c: F.col(c).cast("double") for c in feats}), feats)
    return x.withColumn("segment", EN.distance_segment()), feats


def _stored_rows(rows: DataFrame) -> DataFrame:
    rows = cut_lineage(rows)
    return rows.coalesce(-(-rows.count() // ROWS_PER_TASK) or 1)


def with_fit_parts(rows: DataFrame) -> DataFrame:
    """Training rows with their ``fold`` of five and, for blend weights, ``part``: a hash-drawn
    fifth is test. Both are stored, so that no fit has to rank the rows again."""
    ranked = hash_rank(with_folds(rows, 5), seeded_hash("val:42:", "workout_id"))
    return _stored_rows(ranked.withColumn("part", split_column(0.2)).drop("_h", "_rank", "_total"))


def _segment_rows(spark, scored: DataFrame, train: DataFrame, with_all: bool) -> list:
    out = []
    for seg in ("distance", "other"):
        t = scored.filter(F.col("segment") == seg)
        r = _metrics(t) if t.limit(1).count() else None
        out.append(
            (seg, train.filter(F.col("segment") == seg).count(), t.count(), r["r2"] if r else None, r["mae"] if r else None)
        )
    if with_all:
        r = _metrics(scored)
        out.append(("all", train.count(), scored.count(), r["r2"], r["mae"]))
    return out


SEGMENT_SCHEMA = "segment string, n_train bigint, n_test bigint, test_r2 double, test_mae double"


def fit_single(rows: DataFrame, feats: list[str]):
    """One booster: 100 rounds, depth 5, rate 0.1."""
    return TR.fit_tree(TR.booster(100, 5, 0.1), rows, feats)


def fit_routed(rows: DataFrame, feats: list[str]):
    """A booster per segment: distance 100 rounds, depth 5, rate 0.1; other 80, 4, 0.15."""
    return EN.fit_router(rows, feats, {"distance": TR.booster(100, 5, 0.1), "other": TR.booster(80, 4, 0.15)})


def fit_weighted_blend(rows: DataFrame, feats: list[str]):
    """Weights fitted on the fifth of the rows that ``part`` sets aside; then every member is
    fitted again on all rows."""
    blend = EN.fit_blend(rows.filter("part = 'train'"), feats, validation=rows.filter("part = 'test'"))
    return EN.refit_members(blend, rows, feats)


def fit_stacked(rows: DataFrame, feats: list[str]):
    return EN.fit_stack(rows, feats)


def fit_hybrid(rows: DataFrame, feats: list[str]):
    """Weighted blend for distance sports, stacking for the rest."""
    return EN.fit_router(
        rows, feats, {"distance": lambda r: fit_weighted_blend(r, feats), "other": lambda r: fit_stacked(r, feats)}
    )


# Approaches compared by train_ensembles, in tie-break order.
ENSEMBLE_APPROACHES = {
    "single": fit_single,
    "router": fit_routed,
    "blend": fit_weighted_blend,
    "stacking": fit_stacked,
    "hybrid": fit_hybrid,
}


def router_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    x, feats = ensemble_rows(spark, base_dir)
    train, test = x.filter("split = 'train'"), x.filter("split = 'test'")
    scored = fit_routed(train, feats).transform(test)
    rows = _segment_rows(spark, scored, train, with_all=False)
    return spark.createDataFrame(rows, SEGMENT_SCHEMA)


def weighted_blend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blend weights fitted on a 20% validation part of the training split."""
    x, feats = ensemble_rows(spark, base_dir)
    train = with_fit_parts(x.filter("split = 'train'"))
    bm = fit_weighted_blend(train, feats)
    rows = [(n, float(bm.weights[n]), bm.member_mse[n]) for n in bm.members] + [("blend", None, bm.blend_mse)]
    return spark.createDataFrame(rows, "member string, weight double, mse double")


def stacking_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    x, feats = ensemble_rows(spark, base_dir)
    train = with_fit_parts(x.filter("split = 'train'"))
    sm = fit_stacked(train, feats)
    r = _metrics(sm.transform(x.filter("split = 'test'")))
    rows = [(n, v, None, None) for n, v in sm.oof_r2.items()] + [("stack", None, r["r2"], r["mae"])]
    return spark.createDataFrame(rows, "model string, oof_r2 double, test_r2 double, test_mae double")


def hybrid_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted blend for distance sports, stacking for the rest."""
    x, feats = ensemble_rows(spark, base_dir)
    train = with_fit_parts(x.filter("split = 'train'"))
    scored = fit_hybrid(train, feats).transform(x.filter("split = 'test'"))
    rows = _segment_rows(spark, scored, train, with_all=True)
    return spark.createDataFrame(rows, SEGMENT_SCHEMA)


def train_ensembles(spark: SparkSession, base_dir: str, approaches: dict | None = None) -> DataFrame:
    """Single booster vs router, weighted blend, stacking and hybrid on one
    holdout: R², MAE, RMSE and rows scored per approach; the highest R² (the
    earlier approach on a tie) is refitted on all rows and stored with its
    members and a manifest in a new folder under the shared folder (recorded
    in the session setting ``ergolab.last_ensemble``).

    The prepared rows, with folds and validation part, are stored once; the
    approaches submit their member fits together."""
    approaches = approaches or ENSEMBLE_APPROACHES
    x, feats = ensemble_rows(spark, base_dir)
    train, test = with_fit_parts(x.filter("split = 'train'")), x.filter("split = 'test'")
    names = list(approaches)
    fitted = run_all([lambda n=n: approaches[n](train, feats) for n in names], parallelism=len(names))
    rows = []
    for n, m in zip(names, fitted):
        r = _metrics(m.transform(test))
        rows.append([n, int(r["n"]), r["r2"], r["mae"], r["rmse"], False])
    best = max(range(len(rows)), key=lambda i: (rows[i][2] if rows[i][2] is not None else float("-inf"), -i))
    rows[best][5] = True
    winner = names[best]
    final = approaches[winner](with_fit_parts(x), feats)
    folder = run_folder(spark, "ensemble")
    manifest = {
        "approach": winner,
        "features": feats,
        "label": "calories",
        "segment_rule": "distance for the exact distance-sport list, other for the rest",
        "n_rows": x.count(),
        "holdout": {r[0]: {"n_scored": r[1], "r2": r[2], "mae": r[3], "rmse": r[4]} for r in rows},
        "model": EN.save_model(final, f"{folder}/members"),
    }
    spark.createDataFrame([(json.dumps(manifest, default=str),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{folder}/manifest")
    spark.conf.set("ergolab.last_ensemble", folder)
    return spark.createDataFrame(
        [tuple(r) for r in rows], "approach string, n_scored bigint, r2 double, mae double, rmse double, best boolean"
    )


# Segment models and routed scoring ----------------------------------------------------------------

SEGMENT_BASE = ["duration_hours", "hr_avg", "hr_max", "age", "sex_encoded"]
SEGMENT_DISTANCE_EXTRA = ["distance_m", "climb_per_km"]


def segment_features(segment: str) -> list[str]:
    return SEGMENT_BASE + (SEGMENT_DISTANCE_EXTRA if segment == "Distance" else [])


def segment_families(label: str = "calories") -> dict:
    """The seven candidate families per segment."""
    return {
        "linear": ("linear", 0.0),
        "ridge": ("ridge", 1.0),
        "lasso": ("lasso", 1.0),
        "random_forest": TR.forest(100, None, label=label),
        "gradient_boosting": TR.booster(100, 3, 0.1, label=label),
        "boosted_preset": TR.booster(100, 5, 0.1, label=label),
        "kernel": "kernel",
    }


def _fit_scaled(families: dict, train: DataFrame, feats: list[str]) -> dict:
    """Fit the linear and kernel families among ``families`` on prepared (filled) rows. They learn from
    scaled features, the linear ones all from the same sums; the scaling is then worked into
    the weights, so every model takes features as they are. A family without a solution is left out."""
    sc = fit_scaler(train, feats)
    scaled = sc.apply(train)
    mean, std = np.array([sc.mean[f] for f in feats]), np.array([sc.std[f] or 1.0 for f in feats])
    linear, out = [n for n, spec in families.items() if isinstance(spec, tuple)], {}
    stats = gram_stats(scaled, feats) if linear else None
    for name, spec in families.items():
        try:
            if name in linear:
                m = fit_linear(None, feats, family=spec[0], alpha=spec[1], stats=stats)
                slopes = np.array(m.coefficients) / std
                out[name] = LinearModel(feats, slopes.tolist(), float(m.intercept - slopes @ mean), m.family, m.alpha)
            elif spec == "kernel":
                m = TR.fit_kernel(scaled, feats, seed=42)
                out[name] = TR.KernelModel(feats, m.w / std[:, None], m.b - (mean / std) @ m.w, m.coef, m.intercept)
        except (ArithmeticError, ValueError) as e:  # such as a system of equations without a solution
            log.warning("%s could not be fitted: %s", name, e)
    return out


def _filled(df: DataFrame, fills: FillValues, feats: list[str]) -> DataFrame:
    return fills.apply(df).withColumns({f: F.coalesce(nan_null(f), F.lit(0.0)) for f in feats})


@dataclass
class SegmentModel:
    """The chosen model of a segment with the fill values of its training rows."""

    family: str
    features: list[str]
    fills: FillValues
    model: object
    metrics: dict
    n_train: int

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the prediction; gaps are filled for it alone."""
        filled = _filled(df.withColumn("_own", F.struct(*self.features)), self.fills, self.features)
        scored = self.model.transform(filled, output)
        return scored.withColumns({f: F.col("_own")[f] for f in self.features}).drop("_own")


def segment_rows(workouts: DataFrame) -> DataFrame:
    w = C.strict_clean(workouts)
    w = w.withColumn("segment", substring_category("activity_type")).filter(F.col("segment").isNotNull())
    return workout_features(w).withColumn("calories", nan_null("calories"))


def fit_segment_models(workouts: DataFrame, families: dict | None = None) -> tuple[list[tuple], dict[str, SegmentModel]]:
    """(a result row per segment and family, the chosen model per segment)."""
    x, families = segment_rows(workouts), families or segment_families()
    segments = ["Distance", "Non-Distance"]
    found = run_all([lambda s=s: _fit_segment(x.filter(F.col("segment") == s), s, families) for s in segments])
    return [row for rows, _ in found for row in rows], {s: model for s, (_, model) in zip(segments, found) if model}


def _large_forests(specs: dict[str, TR.TreeSpec], rows: int, sets: int) -> list[str]:
    """Forests whose trees the driver may be unable to hold for all training sets."""
    return [name for name, s in specs.items() if s.rate is None and s.most_nodes(rows) * sets > HT.DRIVER_NODES and rows <= HT.TASK_ROWS * 3 // 4]


def _fit_segment(rows: DataFrame, segment: str, families: dict) -> tuple[list[tuple], SegmentModel | None]:
    """Result rows and the chosen model of one segment, or nothing for 10 rows or fewer.

    Every family is fitted on five training sets without a fold and on the whole one. All trees
    share one pass over the rows, the linear families of a training set share its sums, and
    all models of a set are scored in one aggregate. Forests that may outgrow the driver are scored
    where they grow; if one is chosen, it is fitted once more and its trees are stored. A family that fails on any set is
    reported as failed. The prepared rows are stored once with their folds."""
    s = with_holdout_split(rows)
    n = s.count()
    if n <= 10:
        return [], None
    feats = segment_features(segment)
    fills = fit_fill_values(s.filter("split = 'train'"), numeric=[f for f in feats if f != "sex_encoded"], text=())
    s = _stored_rows(_filled(s, fills, feats).select(*KEY, "split", *feats, "calories"))
    train = _stored_rows(with_folds(s.filter("split = 'train'"), 5))
    # Rows to fit on and rows to score, the whole training split last.
    sets = [(F.col("fold") != f, train.filter(F.col("fold") == f)) for f in range(5)] + [(F.lit(True), s.filter("split = 'test'"))]
    specs = {name: spec for name, spec in families.items() if isinstance(spec, TR.TreeSpec)}
    large = _large_forests(specs, train.count(), len(sets))
    grown = [(name, i) for name in specs if name not in large for i in range(len(sets))]
    trees = dict(zip(grown, TR.fit_trees(train, feats, [(families[name], sets[i][0]) for name, i in grown]))) if grown else {}

    def fit_and_score(i: int) -> dict:
        """(model, its metrics) of every family on one of the sets."""
        models = _fit_scaled(families, train.filter(sets[i][0]), feats)
        models |= {name: trees[name, i] for name in families if (name, i) in trees}
        return dict(zip(models, zip(models.values(), score_candidates(sets[i][1], list(models.values())))))

    results = run_all([lambda i=i: fit_and_score(i) for i in range(len(sets))])
    if large:
        rows = train.unionByName(s.filter("split = 'test'"), allowMissingColumns=True)  # test rows have no fold
        parts = [(F.col("fold") != f, F.col("fold") == f) for f in range(5)] + [(F.col("fold").isNotNull(), F.col("fold").isNull())]
        errors = iter(HT.held_out_errors(rows, feats, [(specs[name], *part) for name in large for part in parts]))
        for name in large:
            for r in results:
                r[name] = None, next(errors)
    out, best = [], None
    for name in families:
        if any(name not in r for r in results):
            out.append([segment, name, n, None, None, None, None, True])
            continue
        cv, test = [r[name][1]["r2"] for r in results[:5]], results[5][name][1]
        out.append([segment, name, n, float(np.mean(cv)), test["r2"], test["mae"], float(np.sqrt(test["mse"])), False])
        if best is None or out[-1][3] > best[3]:
            best = out[-1]
    model = None
    if best:
        metrics = dict(zip(("cv_r2", "r2", "mae", "rmse"), best[3:7]))
        chosen = results[5][best[1]][0]
        if best[1] in large:
            chosen = HT.fit_stored_forest(train, feats, specs[best[1]], run_folder(train.sparkSession, "forest"))
        model = SegmentModel(best[1], feats, fills, chosen, metrics, train.count())
    return [(*r, r is best) for r in out], model


# Segment of each routed category.
SEGMENT_ROUTES = {"distance": "Distance", "non_distance": "Non-Distance"}


def write_manifest(spark: SparkSession, manifest: dict, folder: str) -> None:
    rows = spark.createDataFrame([(json.dumps(manifest),)], "value string")
    rows.coalesce(1).write.text(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> dict:
    return json.loads(spark.read.text(f"{folder}/manifest").first()["value"])


def save_segment_models(spark: SparkSession, models: dict[str, SegmentModel], source: str) -> str:
    """Store the models with a routing manifest in a new folder under the shared folder; returns it."""
    folder = run_folder(spark, "segment-models")
    segments = {
        seg: {
            "family": m.family,
            "features": m.features,
            "fill_values": m.fills.to_json(),
            "metrics": m.metrics,
            "n_train": m.n_train,
            "model": EN.save_model(m.model, f"{folder}/{seg}"),
        }
        for seg, m in models.items()
    }
    manifest = {"name": "segment_models", "kind": "segmented", "source": source, "routes": SEGMENT_ROUTES, "segments": segments}
    write_manifest(spark, manifest, folder)
    return folder


def load_segment_models(spark: SparkSession, folder: str) -> dict[str, SegmentModel]:
    return {
        seg: SegmentModel(
            e["family"], e["features"], FillValues.from_json(e["fill_values"]), EN.load_model(e["model"]), e["metrics"], e["n_train"]
        )
        for seg, e in read_manifest(spark, folder)["segments"].items()
    }


def train_segment_models(spark: SparkSession, base_dir: str, families: dict | None = None) -> DataFrame:
    """Per substring category: seven families, 5-fold CV R² on the training
    split, holdout metrics; the highest CV R² is chosen (earlier family on a tie).
    The chosen models are stored with a routing manifest (folder recorded in the
    session setting ``ergolab.last_segment_models``)."""
    rows, chosen = fit_segment_models(read_table(spark, base_dir, "workouts"), families)
    spark.conf.set("ergolab.last_segment_models", save_segment_models(spark, chosen, base_dir))
    return spark.createDataFrame(
        rows,
        "segment string, family string, n_rows bigint, cv_r2 double, test_r2 double, test_mae double, test_rmse double, failed boolean, chosen boolean",
    )


def routed_score(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Route every workout by fuzzy category (else distance) to the chosen model of
    its segment. ``folder`` holds stored segment models; without it they are trained first."""
    if folder is None:
        train_segment_models(spark, base_dir)
        folder = spark.conf.get("ergolab.last_segment_models")
    models = load_segment_models(spark, folder)
    w = workout_features(read_table(spark, base_dir, "workouts"))
    w = w.withColumn("category", routed_category("activity_type", "distance_m"))
    parts = []
    for route, seg in SEGMENT_ROUTES.items():
        rows = w.filter(F.col("category") == route)
        if seg not in models:
            if rows.limit(1).count():
                raise ValueError(f"no model for the {seg} segment")
            continue
        m = models[seg]
        parts.append(
            m.transform(rows).select(
                *KEY,
                "category",
                F.lit(m.family).alias("model_family"),
                F.array(*[F.lit(f) for f in m.features]).alias("features_used"),
                F.lit(m.metrics["r2"]).cast("double").alias("model_r2"),
                "prediction",
            )
        )
    if not parts:
        raise ValueError("no segment has a model")
    return reduce(DataFrame.unionByName, parts)


# Model storage --------------------------------------------------------------------------------------


def _reloaded(before, after, test: DataFrame, kind: str) -> DataFrame:
    scored = after.transform(before.transform(test, "prediction_before"), "prediction_after")
    return scored.select(F.lit(kind).alias("kind"), "workout_id", "prediction_before", "prediction_after")


def _plain_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    s = split_workouts(spark, base_dir)
    p = fit_calorie_pipeline(s.filter("split = 'train'"))
    test = s.filter("split = 'test'")
    r = _metrics(test.withColumn("calories", nan_null("calories")).withColumn("prediction", p.prediction_expr()))
    p.metrics = {"r2": r["r2"], "mae": r["mae"], "rmse": r["rmse"]}
    path = run_folder(spark, "model-store") + "/calorie_pipeline"
    p.save(spark, path)
    q = CaloriePipeline.load(spark.newSession(), path)
    return test.select(
        F.lit("plain").alias("kind"),
        "workout_id",
        p.prediction_expr().alias("prediction_before"),
        q.prediction_expr().alias("prediction_after"),
    )


def _ensemble_roundtrip(spark: SparkSession, base_dir: str, fit_blend) -> DataFrame:
    x, feats = ensemble_rows(spark, base_dir)
    train, test = with_fit_parts(x.filter("split = 'train'")), x.filter("split = 'test'")
    blend = fit_blend(train, feats)
    r = _metrics(blend.transform(test))
    folder = run_folder(spark, "model-store")
    manifest = {
        "name": "weighted_blend",
        "kind": "ensemble",
        "features": feats,
        "fill_values": {},  # complete cases only
        "metrics": {"r2": r["r2"], "mae": r["mae"], "rmse": r["rmse"]},
        "n_train": train.count(),
        "model": EN.save_model(blend, f"{folder}/members"),
    }
    write_manifest(spark, manifest, folder)
    return _reloaded(blend, EN.load_model(read_manifest(spark.newSession(), folder)["model"]), test, "ensemble")


def _segmented_roundtrip(spark: SparkSession, base_dir: str, families: dict | None) -> DataFrame:
    workouts = read_table(spark, base_dir, "workouts")
    _, before = fit_segment_models(workouts, families)
    after = load_segment_models(spark.newSession(), save_segment_models(spark, before, base_dir))
    x = segment_rows(workouts)
    tests = {seg: with_holdout_split(x.filter(F.col("segment") == seg)).filter("split = 'test'") for seg in before}
    return reduce(DataFrame.unionByName, [_reloaded(before[seg], after[seg], test, "segmented") for seg, test in tests.items()])


def model_roundtrip(spark: SparkSession, base_dir: str, fit_blend=fit_weighted_blend, families: dict | None = None) -> DataFrame:
    """Save the calorie pipeline, the weighted blend and the segment models with their
    manifests, reload each in a new session and compare predictions on its test rows."""
    plain = _plain_roundtrip(spark, base_dir)
    ensemble = _ensemble_roundtrip(spark, base_dir, fit_blend)
    return plain.unionByName(ensemble).unionByName(_segmented_roundtrip(spark, base_dir, families))
