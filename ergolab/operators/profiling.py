"""Profiling, counting and feature-screening aggregates.

Each report is one (or two) scans with hash aggregation, which Spark combines
partially on the map side; results are small tidy tables. Wide statistics
(all correlation pairs, all null counts) are computed in a single ``agg`` and
then unpivoted, so the table is read once per report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ergolab import schema as S
from ergolab.functions.exprs import exact_category, fuzzy_category, nan_null, pair_count, pearson, substring_category

PROFILED_COLUMNS = [
    "calories",
    "duration_hours",
    "distance_m",
    "hr_avg",
    "hr_max",
    "elev_gain_m",
    "elev_avg_m",
    "training_stress",
    "sex",
    "age",
    "weight_kg",
]


def _is_missing(df: DataFrame, c: str):
    dt = dict(df.dtypes)[c]
    return nan_null(c).isNull() if dt in ("double", "float") else F.col(c).isNull()


def missing_profile(df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS) -> DataFrame:
    """Null count and percentage per present column; NaN counts as null."""
    cols = [c for c in columns if c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_is_missing(df, c)).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = wide.selectExpr("_rows", f"stack({len(cols)}, {stack}) AS (column_name, n_null)")
    return long.select(
        "column_name",
        F.col("n_null").cast("bigint").alias("n_null"),
        F.try_divide(F.lit(100.0) * F.col("n_null"), F.col("_rows")).alias("pct_null"),
    )


def activity_category_map(df: DataFrame) -> DataFrame:
    """One row per distinct activity type (NULL included) with its three categories."""
    g = df.groupBy("activity_type").agg(F.count(F.lit(1)).alias("n_rows"))
    return g.select(
        "activity_type",
        "n_rows",
        exact_category("activity_type").alias("exact_category"),
        substring_category("activity_type").alias("substring_category"),
        fuzzy_category("activity_type").alias("fuzzy_category"),
    )


def category_counts(df: DataFrame) -> DataFrame:
    """Rows per source, activity type and exact category, in one scan.

    Each row is expanded into its three (dimension, value) pairs by a
    generator, then one hash aggregate counts them.
    """
    pairs = F.array(
        F.struct(F.lit("source").alias("dimension"), F.col("source").alias("value")),
        F.struct(F.lit("activity_type").alias("dimension"), F.col("activity_type").alias("value")),
        F.struct(F.lit("category").alias("dimension"), exact_category("activity_type").alias("value")),
    )
    x = df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
    return x.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))


def top_activities(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent activity types and the number of other types."""
    counts = df.filter(F.col("activity_type").isNotNull()).groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = counts.orderBy(F.col("n").desc(), F.col("activity_type").asc()).limit(k)
    n_types = counts.agg(F.count(F.lit(1)).alias("_types"))
    from pyspark.sql import Window

    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("activity_type").asc()))
    )
    j = ranked.crossJoin(n_types)
    return j.select(
        F.col("rank").cast("int").alias("rank"),
        "activity_type",
        "n",
        F.greatest(F.col("_types") - F.lit(k), F.lit(0)).cast("bigint").alias("other_types"),
    )


ATHLETE_BUCKETS = [("1-5", 1, 5), ("6-15", 6, 15), ("16-30", 16, 30), ("31-50", 31, 50), ("50+", 51, None)]


def athlete_distribution(df: DataFrame) -> DataFrame:
    """Athletes per workload bucket, with totals; every bucket is shown."""
    spark = df.sparkSession
    per = df.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("w"))
    bucket = None
    for name, lo, hi in ATHLETE_BUCKETS:
        cond = (F.col("w") >= lo) if hi is None else F.col("w").between(lo, hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    counted = per.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_athletes"), F.sum("w").alias("n_workouts")
    )
    labels = spark.createDataFrame([(b[0], i) for i, b in enumerate(ATHLETE_BUCKETS)], "bucket string, _ord int")
    j = labels.join(counted, "bucket", "left").select(
        "bucket", "_ord", F.coalesce(F.col("n_athletes"), F.lit(0)).alias("n_athletes"),
        F.coalesce(F.col("n_workouts"), F.lit(0)).alias("n_workouts"),
    )
    totals = j.agg(F.sum("n_athletes").alias("total_athletes"), F.sum("n_workouts").alias("total_workouts"))
    return (
        j.crossJoin(totals)
        .select(
            "bucket",
            F.col("n_athletes").cast("bigint").alias("n_athletes"),
            F.try_divide(F.lit(100.0) * F.col("n_athletes"), F.col("total_athletes")).alias("pct_athletes"),
            F.col("total_athletes").cast("bigint").alias("total_athletes"),
            F.col("total_workouts").cast("bigint").alias("total_workouts"),
            F.try_divide(F.col("total_workouts").cast("double"), F.col("total_athletes")).alias(
                "workouts_per_athlete"
            ),
            "_ord",
        )
        .orderBy("_ord")
        .drop("_ord")
    )


def column_summary(df: DataFrame, column: str = "weight_kg") -> DataFrame:
    """min, max, range, mean, sample deviation and exact distinct count.

    ``count_distinct`` is planned by Spark as a two-level aggregate (dedupe by
    value, then count), so it does not buffer values in one task.
    """
    v = nan_null(column)
    agg = df.agg(
        F.count(v).alias("n"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.count_distinct(v).alias("n_distinct"),
    )
    return agg.select(
        F.lit(column).alias("column_name"),
        "n",
        "min",
        "max",
        (F.col("max") - F.col("min")).alias("range"),
        "mean",
        "stddev",
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
    )


def yearly_weight(df: DataFrame, column: str = "weight_kg") -> DataFrame:
    v = nan_null(column)
    return (
        df.filter(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"))
        .agg(
            F.count(v).alias("n"),
            F.avg(v).alias("mean"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            F.stddev_samp(v).alias("stddev"),
        )
        .select(F.col("year").cast("int").alias("year"), "n", "mean", "min", "max", "stddev")
    )


def equal_width_histogram(long: DataFrame, group_cols: Sequence[str], bins_col: str = "bins") -> DataFrame:
    """Equal-width bin counts of ``value`` per group, every bin listed.

    ``long`` has the group columns, an integer ``bins`` column (bins per group)
    and a non-null double ``value``. Bin i covers [lo+(i-1)w, lo+iw); the last
    bin also holds the maximum. A constant group gives one bin.
    Min and max per group are one small aggregate (one row per group) joined
    back by broadcast; its size is bounded by the number of groups.
    """
    g = list(group_cols)
    stats = long.groupBy(*g, bins_col).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.col(bins_col)
    ).withColumn("nb", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.col(bins_col)))
    j = long.join(F.broadcast(stats), g + [bins_col])
    b = F.when(
        F.col("hi") == F.col("lo"), F.lit(1)
    ).otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int") + 1, F.col("nb")))
    counts = j.groupBy(*g, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(*g, "lo", "hi", "width", "nb", F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"))
    out = grid.join(counts, g + ["bin"], "left")
    is_const = F.col("hi") == F.col("lo")
    return out.select(
        *g,
        F.col("bin").cast("int").alias("bin"),
        F.when(is_const, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_lo"),
        F.when(is_const, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("width")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


HISTOGRAM_BINS = {
    "calories": 50,
    "duration_hours": 50,
    "distance_m": 50,
    "weight_kg": 30,
    "age": 30,
    "hr_avg": 30,
    "hr_max": 30,
}


def histograms(df: DataFrame, bins: dict[str, int] = HISTOGRAM_BINS) -> DataFrame:
    """Bin tables of key columns, raw and after activity-aware cleaning, from one scan."""
    from ergolab.operators.cleaning import keep_condition

    stages = F.array(
        F.lit("raw"), F.when(keep_condition(S.CLEANING_DISTANCE_TYPES), F.lit("clean"))
    )
    cols = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("bins"), nan_null(c).alias("value"))
            for c, n in bins.items()
        ]
    )
    long = (
        df.select(F.explode(stages).alias("stage"), cols.alias("_c"))
        .filter(F.col("stage").isNotNull())
        .select("stage", F.inline("_c"))
        .filter(F.col("value").isNotNull())
    )
    return equal_width_histogram(long, ["stage", "column_name"])


CORRELATION_FEATURES = [
    "duration_hours",
    "distance_m",
    "calories",
    "hr_avg",
    "hr_max",
    "elev_gain_m",
    "elev_avg_m",
    "training_stress",
    "age",
    "weight_kg",
]


def pairwise_pearson(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(pair index, n, r) for every column pair, over pairwise-complete rows.

    Each row is unfolded into one (index, x, y) triple per pair inside the
    scan, and one grouped aggregate with a few buffers per group computes the
    pair counts and correlations. The map-side partial aggregate leaves one
    row per pair and partition, so the shuffle stays tiny, and the narrow
    aggregate stays in generated code, which a single aggregate with hundreds
    of buffers would not. Every pair is present, even over no rows.
    """
    triples = F.array(
        *[F.struct(F.lit(k).alias("_k"), F.col(a).alias("_x"), F.col(b).alias("_y")) for k, (a, b) in enumerate(pairs)]
    )
    agg = (
        df.select(F.inline(triples))
        .groupBy("_k")
        .agg(pair_count("_x", "_y").alias("n"), pearson("_x", "_y").alias("r"))
    )
    keys = df.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("_k"))
    return keys.join(F.broadcast(agg), "_k", "left").select(
        "_k", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "r"
    )


def correlation_matrix(df: DataFrame, features: Sequence[str] = CORRELATION_FEATURES) -> DataFrame:
    """Pearson r for every feature pair over pairwise-complete rows, one scan."""
    feats = list(features)
    sel = df.select(*[nan_null(c).alias(c) for c in feats])
    pairs = [(a, b) for i, a in enumerate(feats) for b in feats[i + 1 :]]
    names = df.sparkSession.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(pairs)], "_k int, feature_a string, feature_b string"
    )
    out = names.join(F.broadcast(pairwise_pearson(sel, pairs)), "_k")
    return out.orderBy("_k").select("feature_a", "feature_b", "n", "r")


def _strength(r):
    return F.when(r.isNull(), F.lit(None).cast("string")).when(r > 0.3, "strong").when(r > 0.1, "moderate").otherwise(
        "weak"
    )


def weight_calorie_correlation(
    df: DataFrame,
    x: str = "weight_kg",
    y: str = "calories",
    min_pairs: int = 10,
    distance_types: Sequence[str] = S.CLEANING_DISTANCE_TYPES,
) -> DataFrame:
    """Pearson r of weight and calories: all rows, per activity type with more
    than ``min_pairs`` pairs, and distance sports against the rest."""
    seg = F.when(F.coalesce(F.col("activity_type").isin(*distance_types), F.lit(False)), "distance").otherwise("rest")
    groups = F.array(
        F.struct(F.lit("all").alias("group_kind"), F.lit("all").alias("group_name")),
        F.struct(F.lit("activity_type").alias("group_kind"), F.col("activity_type").alias("group_name")),
        F.struct(F.lit("segment").alias("group_kind"), seg.alias("group_name")),
    )
    long = df.select(nan_null(x).alias("_x"), nan_null(y).alias("_y"), F.inline(groups)).filter(
        (F.col("group_kind") != "activity_type") | F.col("group_name").isNotNull()
    )
    agg = long.groupBy("group_kind", "group_name").agg(
        pair_count("_x", "_y").alias("n"), pearson("_x", "_y").alias("r")
    )
    agg = agg.filter((F.col("group_kind") != "activity_type") | (F.col("n") > min_pairs))
    return agg.select("group_kind", "group_name", "n", "r", _strength(F.col("r")).alias("strength"))


CONSTANT_CANDIDATES = [
    "duration_hours",
    "distance_m",
    "hr_avg",
    "hr_max",
    "elev_gain_m",
    "age",
    "weight_kg",
    "sex_encoded",
    "pace",
    "speed",
    "climb_per_km",
    "intensity_ratio",
    "total_beats",
]
DISTANCE_FEATURES = ["distance_m", "pace", "speed", "climb_per_km"]


def constant_features(df: DataFrame, candidates: Sequence[str] = CONSTANT_CANDIDATES) -> DataFrame:
    """Which candidate features vary, for plain and ensemble training.

    Input: rows with workout_features added. One wide aggregate computes the
    deviations; distinct values are counted in narrow rows of a column's number and a
    value. Distance features also need spread within rows of exact category Distance.
    """
    values = [nan_null(F.col(c).cast("double")) for c in candidates]
    is_dist = exact_category("activity_type") == "Distance"
    aggs = []
    for i, v in enumerate(values):
        aggs += [F.stddev_samp(v).alias(f"s{i}"), F.stddev_samp(F.when(is_dist, v)).alias(f"t{i}")]
    stack = ", ".join(f"{i}, '{c}', s{i}, t{i}" for i, c in enumerate(candidates))
    spread = df.agg(*aggs).selectExpr(f"stack({len(candidates)}, {stack}) AS (place, feature, stddev, stddev_distance)")
    distinct = df.select(F.posexplode(F.array(*values)).alias("place", "value")).distinct()
    counts = distinct.groupBy("place").agg(F.count("value").alias("n_distinct"))
    long = spread.join(F.broadcast(counts), "place", "left").withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0)))
    pos = F.coalesce(F.col("stddev") > 0, F.lit(False))
    pos_d = F.coalesce(F.col("stddev_distance") > 0, F.lit(False))
    return long.select(
        "feature",
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        "stddev",
        "stddev_distance",
        (~(F.col("feature").isin("weight_kg", "sex_encoded") & (F.col("n_distinct") <= 1))).alias("keep_plain"),
        F.when(F.col("feature").isin(*DISTANCE_FEATURES), pos & pos_d).otherwise(pos).alias("keep_ensemble"),
    )


AUDITED_COLUMNS = [
    "duration_hours",
    "distance_m",
    "hr_avg",
    "hr_max",
    "elev_gain_m",
    "elev_avg_m",
    "training_stress",
    "age",
    "weight_kg",
]


def _screening_stats(df: DataFrame, columns: Sequence[str], label: str):
    """Label correlations, pair correlations, deviations and null counts;
    returns (per-column long table, pair long table)."""
    cols = list(columns)
    sel = df.select(nan_null(label).alias("_y"), *[nan_null(c).alias(c) for c in cols])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"nn{i}"), F.stddev_samp(F.col(c)).alias(f"sd{i}")]
    wide = sel.agg(*aggs)
    per = ", ".join(f"{i}, '{c}', nn{i}, sd{i}" for i, c in enumerate(cols))
    per_col = wide.selectExpr("_rows", f"stack({len(cols)}, {per}) AS (position, column_name, n_nonnull, stddev)")
    col_pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    pairs = [(c, "_y") for c in cols] + [(cols[i], cols[j]) for i, j in col_pairs]
    r = pairwise_pearson(sel, pairs)
    lab = r.filter(F.col("_k") < len(cols)).select(
        F.col("_k").alias("position"), F.col("r").alias("r_label"), F.col("n").alias("n_pairs")
    )
    per_col = per_col.join(F.broadcast(lab), "position")
    index = df.sparkSession.createDataFrame(
        [(len(cols) + k, i, j) for k, (i, j) in enumerate(col_pairs)], "_k int, i int, j int"
    )
    pair_tab = index.join(F.broadcast(r), "_k").select("i", "j", "r")
    return per_col, pair_tab


def leakage_audit(df: DataFrame, columns: Sequence[str] = AUDITED_COLUMNS, label: str = "calories") -> DataFrame:
    """Flag empty, label-leaking, constant and redundant columns."""
    per, pairs = _screening_stats(df, columns, label)
    hi = pairs.filter(F.abs(F.col("r")) > 0.95)
    involved = hi.select(F.col("i").alias("position")).union(hi.select(F.col("j").alias("position"))).distinct()
    involved = involved.withColumn("_pair", F.lit(True))
    j = per.join(F.broadcast(involved), "position", "left")
    abs_r = F.abs(F.col("r_label"))
    all_null = F.col("n_nonnull") == 0
    label_corr = F.coalesce(abs_r > 0.95, F.lit(False))
    return j.select(
        "column_name",
        "r_label",
        all_null.alias("all_null"),
        F.upper(F.col("column_name")).contains("CALORIE").alias("name_calorie"),
        label_corr.alias("label_corr"),
        F.coalesce(F.col("_pair"), F.lit(False)).alias("pair_corr"),
        F.coalesce(F.col("stddev") < 1e-6, F.lit(False)).alias("low_variance"),
        F.coalesce(
            (abs_r > 0.99) & (F.col("n_pairs") > 10) & (F.col("n_nonnull") == F.col("_rows")), F.lit(False)
        ).alias("near_perfect"),
        (all_null | label_corr).alias("auto_drop"),
        "position",
    ).orderBy("position").drop("position")


def feature_selection(df: DataFrame, candidates: Sequence[str] = AUDITED_COLUMNS, label: str = "calories") -> DataFrame:
    """Drop constant, label-leaking and redundant candidates, keeping order.

    Redundancy: in each pair with |r| > 0.95 the one less correlated with the
    label is dropped, the later one on a tie or undefined r. Pairs are judged
    independently over all candidates.
    """
    per, pairs = _screening_stats(df, candidates, label)
    lab = per.select(F.col("position").alias("p"), F.abs(F.col("r_label")).alias("a"))
    hi = pairs.filter(F.abs(F.col("r")) > 0.95)
    hi = hi.join(F.broadcast(lab.withColumnsRenamed({"p": "i", "a": "ai"})), "i").join(
        F.broadcast(lab.withColumnsRenamed({"p": "j", "a": "aj"})), "j"
    )
    # i < j: drop i when it is strictly less correlated with the label, else j.
    loser = F.when(F.coalesce(F.col("ai") < F.col("aj"), F.lit(False)), F.col("i")).otherwise(F.col("j"))
    redundant = hi.select(loser.alias("position")).distinct().withColumn("_red", F.lit(True))
    j = per.join(F.broadcast(redundant), "position", "left")
    reason = (
        F.when(F.col("n_nonnull") == 0, F.lit("all_null"))
        .when(F.coalesce(F.col("stddev") < 1e-6, F.lit(False)), F.lit("low_variance"))
        .when(F.coalesce(F.abs(F.col("r_label")) > 0.95, F.lit(False)), F.lit("label_leak"))
        .when(F.coalesce(F.col("_red"), F.lit(False)), F.lit("redundant"))
    )
    return (
        j.select(
            F.col("column_name").alias("feature"),
            (F.col("position") + 1).cast("int").alias("position"),
            reason.isNull().alias("kept"),
            reason.alias("reason"),
        )
        .orderBy("position")
    )


def approx_athlete_counts(df: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Workouts and approximate distinct athletes per source and overall, in one pass.

    A theta sketch per group keeps at most ``2 ** lg_entries`` hashes: counts below
    that are exact, larger ones are within a few percent, and the sketch does not grow.
    """
    groups = df.rollup("source").agg(
        F.count(F.lit(1)).alias("n_workouts"),
        F.theta_sketch_estimate(F.theta_sketch_agg("athlete_id", lg_entries)).cast("bigint").alias("n_athletes"),
        F.grouping("source").alias("overall"),
    )
    return groups.where("overall = 1 OR source IS NOT NULL").drop("overall")
