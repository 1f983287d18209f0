"""Accuracy reports over any table of actual and predicted values.

Each report is a single aggregate (grouped where asked), so it scales with the
scored table; R² is 1 - SSE/SST with SST from the population variance, which
is not the squared correlation that ``regr_r2`` gives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergolab.functions.exprs import FORMULA_FEATURES, formula_estimate_of, fuzzy_category, nan_null
from ergolab.operators.quantiles import approx_quantiles, exact_quantiles


def _err(actual: str, predicted: str) -> Column:
    return F.col(actual) - F.col(predicted)


def metric_aggregates(actual: str = "actual", predicted: str = "predicted") -> list[Column]:
    e = _err(actual, predicted)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("sse"),
        (F.var_pop(F.col(actual)) * F.count(F.lit(1))).alias("sst"),
        F.avg(F.col(actual)).alias("mean_actual"),
    ]


def r2_expr() -> Column:
    return (
        F.when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst")))
    )


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: n, mae, rmse, r2, mean_actual, mae_pct."""
    a = df.agg(*metric_aggregates(actual, predicted))
    return a.select(
        "n",
        "mae",
        F.sqrt("mse").alias("rmse"),
        r2_expr().alias("r2"),
        "mean_actual",
        F.try_divide(F.lit(100.0) * F.col("mae"), F.col("mean_actual")).alias("mae_pct"),
    )


def residual_stats(
    df: DataFrame, actual: str = "actual", predicted: str = "predicted", approximate: bool = False
) -> DataFrame:
    """n, mean, sample deviation, median and quartiles of actual - predicted.

    Exact quantiles use the distributed histogram narrowing of
    ``exact_quantiles``; ``approximate`` uses a percentile sketch instead.
    """
    spark = df.sparkSession
    r = df.select((F.col(actual) - F.col(predicted)).alias("residual"))
    base = r.agg(F.count(F.lit(1)).alias("n"), F.avg("residual").alias("mean"), F.stddev_samp("residual").alias("stddev"))
    probs = [0.5, 0.25, 0.75]
    if approximate:
        q = approx_quantiles(r, "residual", probs)
    else:
        res = exact_quantiles(r, "residual", probs).get((), {})
        q = [res.get(p) for p in probs]
    qdf = spark.createDataFrame([tuple(q)], "median double, q1 double, q3 double")
    return base.crossJoin(qdf)


BANDS = [
    ("Easy", 0.0, 300.0),
    ("Moderate", 300.0, 600.0),
    ("Intense", 600.0, 1000.0),
    ("Very Intense", 1000.0, 1500.0),
    ("Extreme", 1500.0, 2000.0),
]


def band_expr(actual: Column, merged: bool = False) -> Column:
    bands = BANDS[:3] + [("Very Intense", 1000.0, 2000.0)] if merged else BANDS
    out = None
    for name, lo, hi in bands:
        cond = (actual >= lo) & (actual < hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def error_by_band(
    df: DataFrame, actual: str = "actual", predicted: str = "predicted", merged: bool = False
) -> DataFrame:
    """Accuracy per half-open effort band of actual calories; empty bands left out."""
    e = _err(actual, predicted)
    g = (
        df.withColumn("band", band_expr(F.col(actual), merged))
        .filter(F.col("band").isNotNull())
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(e)).alias("mae"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            F.avg(F.col(actual)).alias("mean_actual"),
        )
    )
    return g.withColumn("mae_pct", F.try_divide(F.lit(100.0) * F.col("mae"), F.col("mean_actual")))


def error_by_bin(df: DataFrame, actual: str = "actual", predicted: str = "predicted", bins: int = 5) -> DataFrame:
    """MAE in equal-width, right-closed bins of actual values; all bins listed."""
    spark = df.sparkSession
    stats = df.agg(F.min(actual).alias("lo"), F.max(actual).alias("hi")).withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.lit(bins)
    )
    x = df.crossJoin(F.broadcast(stats))
    b = F.when(F.col("width") == 0, F.lit(1)).otherwise(
        F.least(F.greatest(F.ceil((F.col(actual) - F.col("lo")) / F.col("width")), F.lit(1)), F.lit(bins))
    )
    g = x.groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(_err(actual, predicted))).alias("mae")
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(stats)
    out = grid.join(g, "bin", "left")
    return out.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("mae"), F.lit(0.0)).alias("mae"),
    )


def error_by_activity(
    df: DataFrame, actual: str = "actual", predicted: str = "predicted", min_rows: int = 5
) -> DataFrame:
    """Overall accuracy plus accuracy per activity type with more than
    ``min_rows`` rows, in one rollup."""
    g = df.rollup("activity_type").agg(*metric_aggregates(actual, predicted), F.grouping("activity_type").alias("_g"))
    g = g.filter((F.col("_g") == 1) | (F.col("activity_type").isNotNull() & (F.col("n") > min_rows)))
    is_all = F.col("_g") == 1
    return g.select(
        F.when(is_all, F.lit("all")).otherwise(F.lit("activity")).alias("level"),
        F.when(is_all, F.lit(None).cast("string")).otherwise(F.col("activity_type")).alias("activity_type"),
        "n",
        r2_expr().alias("r2"),
        "mae",
        F.when(is_all, F.lit(None).cast("string")).otherwise(fuzzy_category("activity_type")).alias("fuzzy_category"),
    )


def coverage_lift(
    df: DataFrame, actual: str = "actual", candidate: str = "candidate", baseline: str = "baseline"
) -> DataFrame:
    """Share of rows the candidate predicts above 0, its R² over those rows,
    the baseline's R² over all rows, and the relative lift."""
    x = df.filter(F.col(baseline).isNotNull())
    cov = F.col(candidate) > 0
    a = F.col(actual)
    ec = a - F.col(candidate)
    eb = a - F.col(baseline)
    agg = x.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(cov).alias("n_covered"),
        F.sum(F.when(cov, ec * ec)).alias("sse_c"),
        (F.var_pop(F.when(cov, a)) * F.count_if(cov)).alias("sst_c"),
        F.sum(eb * eb).alias("sse_b"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("sst_b"),
    )

    def r2(sse, sst):
        return F.when(F.col(sst) == 0, F.when(F.col(sse) == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
            F.lit(1.0) - F.try_divide(F.col(sse), F.col(sst))
        )

    out = agg.select(
        "n",
        "n_covered",
        F.try_divide(F.lit(100.0) * F.col("n_covered"), F.col("n")).alias("coverage_pct"),
        r2("sse_c", "sst_c").alias("candidate_r2"),
        r2("sse_b", "sst_b").alias("baseline_r2"),
    )
    return out.withColumn(
        "lift_pct",
        F.when(
            F.col("baseline_r2") == 0, F.lit(None).cast("double")
        ).otherwise(F.try_divide(F.lit(100.0) * (F.col("candidate_r2") - F.col("baseline_r2")), F.col("baseline_r2"))),
    )


TRIAL_WEIGHTS = (55.0, 60.0, 65.0, 70.0, 75.0)


def weight_sensitivity(
    df: DataFrame,
    trials: Sequence[float] = TRIAL_WEIGHTS,
    feature: str = "weight_kg",
    scorer: Callable[[dict[str, Column]], Column] | None = None,
    scorer_features: Sequence[str] = FORMULA_FEATURES,
) -> DataFrame:
    """Re-score every row with ``feature`` set to each trial value.

    The scorer is a column-expression function, so the trials are an array of
    expressions evaluated in the same projection: no cross join, no shuffle.
    A feature the scorer does not read is rejected.
    """
    if feature not in scorer_features:
        raise ValueError(f"the scorer does not use feature {feature!r}")
    score = scorer or (lambda cols: formula_estimate_of(cols))
    ests = F.array(*[score({feature: F.lit(float(t))}) for t in trials])
    x = df.withColumn("_est", ests)
    mn = F.array_min(F.filter("_est", lambda v: v.isNotNull()))
    mx = F.array_max(F.filter("_est", lambda v: v.isNotNull()))
    x = x.withColumn("min_estimate", mn).withColumn("max_estimate", mx)
    impact = F.col("max_estimate") - F.col("min_estimate")
    return x.select(
        "workout_id",
        "activity_type",
        "min_estimate",
        "max_estimate",
        impact.alias("impact"),
        F.when(F.col("min_estimate") == 0, F.lit(None).cast("double"))
        .otherwise(F.try_divide(F.lit(100.0) * impact, F.col("min_estimate")))
        .alias("impact_pct"),
    )


def sensitivity_summary(sens: DataFrame) -> DataFrame:
    """Overall and per-activity mean impact, from one rollup."""
    g = sens.rollup("activity_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("impact").alias("mean_impact"),
        F.avg("impact_pct").alias("mean_impact_pct"),
        F.grouping("activity_type").alias("_g"),
    )
    g = g.filter((F.col("_g") == 1) | F.col("activity_type").isNotNull())
    return g.select(
        F.when(F.col("_g") == 1, F.lit(None).cast("string")).otherwise(F.col("activity_type")).alias("activity_type"),
        "n",
        "mean_impact",
        "mean_impact_pct",
    )


def formula_predictions(df: DataFrame) -> DataFrame:
    """Rows with ``actual`` (calories, NaN as null) and ``predicted`` (formula estimate)."""
    return df.withColumn("actual", nan_null("calories")).withColumn("predicted", formula_estimate_of())


def report_section(df: DataFrame, section: str, subject: str | Column | None, metrics: Sequence[str]) -> DataFrame:
    """One section of a run report in long form: (section, subject, metric, value).

    Booleans become 1/0 and numbers double, so sections of any shape stack
    with ``unionByName`` into one table that a plain table sink can write.
    """
    subj = F.lit("all") if subject is None else (F.col(subject) if isinstance(subject, str) else subject)
    wide = df.select(
        F.lit(section).alias("section"),
        subj.cast("string").alias("subject"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return wide.unpivot(["section", "subject"], list(metrics), "metric", "value")


def report_table(sections: Sequence[DataFrame]) -> DataFrame:
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out
