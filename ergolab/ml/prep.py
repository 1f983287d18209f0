"""Feature preparation fitted on training rows only: gap filling and scaling.

Fitted state is a handful of numbers per feature (fill values, mean and
deviation), computed by distributed aggregates; applying it is a projection
of built-in expressions, so a fitted preparation scores batches and streams
alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ergolab.functions.exprs import nan_null, sex_encoded
from ergolab.operators.quantiles import exact_quantiles, most_frequent, union_medians, union_modes

NUMERIC_FEATURES = ["duration_hours", "distance_m", "hr_avg", "hr_max", "elev_gain_m", "age", "weight_kg"]
SCALED_FEATURES = NUMERIC_FEATURES + ["sex_encoded"]


@dataclass
class FillValues:
    """Per-column fill values; numeric from training medians, text from the mode."""

    numeric: dict[str, float] = field(default_factory=dict)
    text: dict[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        cols = {c: F.coalesce(nan_null(c), F.lit(float(v))) for c, v in self.numeric.items()}
        cols.update({c: F.coalesce(F.col(c), F.lit(v)) for c, v in self.text.items()})
        return df.withColumns(cols)

    def to_json(self) -> dict:
        return {"numeric": self.numeric, "text": self.text}

    @staticmethod
    def from_json(d: dict) -> "FillValues":
        return FillValues(dict(d.get("numeric", {})), dict(d.get("text", {})))


def fit_fill_values(
    train: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    text: Sequence[str] = ("sex",),
    approximate: bool = False,
    accuracy: int = 10_000,
) -> FillValues:
    """Exact (or sketch-approximate) training medians; the most frequent text,
    ties to the smallest. A column null on every training row gets 0 or 'Unknown'."""
    long = train.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("_col"), nan_null(c).alias("_v")) for c in numeric])
        )
    )
    if approximate:
        med = {}
        agg = long.groupBy("_col").agg(F.percentile_approx("_v", 0.5, accuracy).alias("m")).collect()
        med = {r["_col"]: r["m"] for r in agg}
    else:
        q = exact_quantiles(long, "_v", [0.5], ["_col"])
        med = {k[0]: v[0.5] for k, v in q.items()}
    fills = FillValues()
    for c in numeric:
        v = med.get(c)
        fills.numeric[c] = float(v) if v is not None else 0.0
    for c in text:
        v = most_frequent(train, c)
        fills.text[c] = v if v is not None else "Unknown"
    return fills


def approx_fill_values(train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES, accuracy: int = 10_000) -> FillValues:
    return fit_fill_values(train, numeric, approximate=True, accuracy=accuracy)


@dataclass
class Scaler:
    """(x - mean) / population deviation; a constant column is divided by 1."""

    mean: dict[str, float] = field(default_factory=dict)
    std: dict[str, float] = field(default_factory=dict)

    def expr(self, c: str, source: Column | None = None) -> Column:
        src = F.col(c) if source is None else source
        s = self.std[c] if self.std[c] not in (0.0, None) else 1.0
        return (src.cast("double") - F.lit(self.mean[c])) / F.lit(s)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.expr(c) for c in self.mean})

    def to_json(self) -> dict:
        return {"mean": self.mean, "std": self.std}

    @staticmethod
    def from_json(d: dict) -> "Scaler":
        return Scaler(dict(d["mean"]), dict(d["std"]))


def fit_scaler(train: DataFrame, cols: Sequence[str] = SCALED_FEATURES) -> Scaler:
    """One aggregate of mean and population deviation per column."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")]
    r = train.agg(*aggs).first()
    sc = Scaler()
    for i, c in enumerate(cols):
        sc.mean[c] = float(r[f"m{i}"]) if r[f"m{i}"] is not None else 0.0
        sc.std[c] = float(r[f"s{i}"]) if r[f"s{i}"] is not None else 0.0
    return sc


# Fitting on every cross-validation training set at once -------------------------------------


def training_copies(folded: DataFrame, k: int, fold_col: str = "fold") -> DataFrame:
    """Each row once for every fold it helps train: ``_out`` names the held-out
    fold (every fold but the row's own). Grouping by ``_out`` then computes a
    statistic of all k training sets in one pass, with no training set
    materialised."""
    outs = F.filter(F.array(*[F.lit(f) for f in range(k)]), lambda o: o != F.col(fold_col))
    return folded.withColumn("_out", F.explode(outs))


def per_fold(values: Sequence) -> Column:
    """The value belonging to the row's held-out fold ``_out``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("_out") + 1)


def fold_fill_values(
    folded: DataFrame, numeric: Sequence[str], text: Sequence[str], k: int
) -> list[FillValues]:
    """``fit_fill_values`` of all k training sets, from counts per fold that are added up."""
    others = {f: [g for g in range(k) if g != f] for f in range(k)}
    medians = union_medians(folded, "fold", numeric, others) if numeric else {}
    modes = {c: union_modes(folded, "fold", c, others) for c in text}
    return [
        FillValues({c: medians.get((f, c), 0.0) for c in numeric}, {c: modes[c].get(f, "Unknown") for c in text})
        for f in range(k)
    ]


def fold_scalers(copies: DataFrame, cols: Sequence[str], k: int) -> list[Scaler]:
    """``fit_scaler`` of all k training sets from prepared ``training_copies``."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")]
    rows = {r["_out"]: r for r in copies.groupBy("_out").agg(*aggs).collect()}
    out = []
    for f in range(k):
        r = rows.get(f)
        sc = Scaler()
        for i, c in enumerate(cols):
            sc.mean[c] = float(r[f"m{i}"]) if r is not None and r[f"m{i}"] is not None else 0.0
            sc.std[c] = float(r[f"s{i}"]) if r is not None and r[f"s{i}"] is not None else 0.0
        out.append(sc)
    return out


def add_sex_encoded(df: DataFrame) -> DataFrame:
    return df.withColumn("sex_encoded", sex_encoded("sex").cast("double"))


def group_impute(
    df: DataFrame, columns: Sequence[str] = ("weight_kg", "hr_avg", "hr_max"), split_col: str = "split"
) -> DataFrame:
    """Fill from the training median of the row's sex group, then from the
    training median of the column after the group fill.

    Group medians are exact order statistics per (column, sex group), found by
    the distributed quantile search; two small lookups result.
    """
    g = F.when(F.coalesce(F.lower(F.trim(F.col("sex"))) == "m", F.lit(False)), F.lit("m")).otherwise(F.lit("f"))
    x = df.withColumn("sex_group", g)
    train = x.filter(F.col(split_col) == "train")
    long = train.select(
        "sex_group",
        F.inline(F.array(*[F.struct(F.lit(c).alias("_col"), nan_null(c).alias("_v")) for c in columns])),
    )
    gm = {k: v[0.5] for k, v in exact_quantiles(long, "_v", [0.5], ["_col", "sex_group"]).items()}

    def group_fill(c: str) -> Column:
        m, f = gm.get((c, "m")), gm.get((c, "f"))
        return F.coalesce(
            nan_null(c),
            F.when(F.col("sex_group") == "m", F.lit(m).cast("double")).otherwise(F.lit(f).cast("double")),
        )

    filled_train = train.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("_col"), group_fill(c).alias("_v")) for c in columns]))
    )
    overall = {k[0]: v[0.5] for k, v in exact_quantiles(filled_train, "_v", [0.5], ["_col"]).items()}
    out = x.withColumns({c: F.coalesce(group_fill(c), F.lit(overall.get(c)).cast("double")) for c in columns})
    return out
