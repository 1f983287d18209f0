"""Exact and approximate quantiles that scale to very large groups.

Spark's exact ``percentile``/``median`` aggregates buffer every value of a
group inside one task, which fails for a group holding a large share of a
big table. ``exact_quantiles`` instead narrows each wanted order statistic
with distributed histogram passes: every pass is one scan with a hash
aggregate of (target, bucket) -> count, min, max; only those small
histograms reach the driver. Once the bracket around an order statistic holds
at most ``final_rows`` values, a ranked window over just that bracket picks it.
Typically two or three scans, independent of the data size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Hashable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergolab.functions.exprs import nan_null


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    buckets: int = 4096,
    final_rows: int = 200_000,
) -> dict[tuple, dict[float, float | None]]:
    """Quantiles by linear interpolation between order statistics at (n-1)p.

    Returns {group tuple: {p: value}}; NULL values are ignored, a group with
    no value maps every p to None. Group keys must be few (they are collected).
    """
    g = list(group_cols)
    data = df.select(*g, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = data.groupBy(*g).agg(
            F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
        ).collect()
        # target: (group, k) -> [lo, hi, below, count_in_bracket]
        targets: dict[tuple, list] = {}
        per_group = {}
        for r in stats:
            key = tuple(r[c] for c in g)
            per_group[key] = r["n"]
            for p in probs:
                pos = (r["n"] - 1) * p
                for k in {math.floor(pos), math.ceil(pos)}:
                    targets[(key, k)] = [r["lo"], r["hi"], 0, r["n"]]
        answers: dict[tuple, float] = {}
        spark = df.sparkSession
        tschema = ", ".join([f"`{c}` {dict(df.dtypes)[c]}" for c in g] + ["_tid int", "_lo double", "_hi double"])
        while True:
            active = {}
            for t, (lo, hi, below, cnt) in targets.items():
                if t in answers:
                    continue
                if lo == hi:
                    answers[t] = lo
                elif cnt > final_rows:
                    active[t] = (lo, hi, below)
            if not active:
                break
            tids = list(active)
            tdf = spark.createDataFrame(
                [(*t[0], i, active[t][0], active[t][1]) for i, t in enumerate(tids)], tschema
            )
            j = data.join(F.broadcast(tdf), g) if g else data.crossJoin(F.broadcast(tdf))
            j = j.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
            bucket = F.least(
                F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(buckets)).cast("int"),
                F.lit(buckets - 1),
            )
            hist = (
                j.groupBy("_tid", bucket.alias("_bk"))
                .agg(F.count(F.lit(1)).alias("c"), F.min("_v").alias("mn"), F.max("_v").alias("mx"))
                .collect()
            )
            by_t: dict[int, list] = {}
            for r in hist:
                by_t.setdefault(r["_tid"], []).append((r["_bk"], r["c"], r["mn"], r["mx"]))
            for i, t in enumerate(tids):
                lo, hi, below = active[t]
                need = t[1] - below  # 0-based rank inside the bracket
                run = 0
                for bk, c, mn, mx in sorted(by_t.get(i, [])):
                    if run + c > need:
                        targets[t] = [mn, mx, below + run, c]
                        break
                    run += c
        # Final: rank inside each small bracket.
        pending = [t for t in targets if t not in answers]
        if pending:
            tdf = spark.createDataFrame(
                [(*t[0], i, targets[t][0], targets[t][1]) for i, t in enumerate(pending)],
                tschema,
            ).withColumn("_need", F.lit(0))
            needs = spark.createDataFrame(
                [(i, int(t[1] - targets[t][2] + 1)) for i, t in enumerate(pending)], "_tid int, _k int"
            )
            j = data.join(F.broadcast(tdf.drop("_need")), g) if g else data.crossJoin(F.broadcast(tdf.drop("_need")))
            j = j.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
            ranked = j.withColumn("_rk", F.row_number().over(Window.partitionBy("_tid").orderBy("_v")))
            picked = ranked.join(F.broadcast(needs), (ranked["_tid"] == needs["_tid"]) & (ranked["_rk"] == needs["_k"]))
            for r in picked.select(ranked["_tid"], "_v").collect():
                answers[pending[r["_tid"]]] = r["_v"]
    finally:
        data.unpersist()
    out: dict[tuple, dict[float, float | None]] = {}
    for key, n in per_group.items():
        res = {}
        for p in probs:
            pos = (n - 1) * p
            k0, k1 = math.floor(pos), math.ceil(pos)
            v0, v1 = answers[(key, k0)], answers[(key, k1)]
            res[p] = v0 if k0 == k1 else v0 + (pos - k0) * (v1 - v0)
        out[key] = res
    return out


def exact_median(df: DataFrame, value: str, group_cols: Sequence[str] = ()) -> dict[tuple, float | None]:
    q = exact_quantiles(df, value, [0.5], group_cols)
    return {k: v[0.5] for k, v in q.items()}


def approx_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], accuracy: int = 10_000
) -> list[float | None]:
    """``percentile_approx`` (a mergeable sketch, relative rank error 1/accuracy)."""
    r = df.agg(F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("q")).collect()[0]["q"]
    return list(r) if r is not None else [None] * len(probs)


def most_frequent(df: DataFrame, column: str) -> str | None:
    """Most frequent non-null value, ties to the smallest in code-point order.

    A grouped count followed by a top-1; only one row reaches the driver.
    """
    top = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(column).asc())
        .limit(1)
        .collect()
    )
    return top[0][column] if top else None


# Overlapping groups: every part is counted once, and a union adds up its parts ----------------

#: The groups that each named union is made of.
Unions = Mapping[Hashable, Collection[int]]
BUCKETS = 1024


def _bucket() -> Column:
    """Bucket of ``v`` between ``lo`` and ``hi``. Both ends have a bucket of their own, so
    every pass narrows the range, whatever the values are."""
    share = F.nanvl(F.try_divide(F.col("v") - F.col("lo"), F.col("hi") - F.col("lo")), F.lit(0.0))
    inner = F.least(F.floor(F.coalesce(share, F.lit(0.0)) * (BUCKETS - 2)), F.lit(BUCKETS - 3)) + 1
    return F.when(F.col("v") <= F.col("lo"), 0).when(F.col("v") >= F.col("hi"), BUCKETS - 1).otherwise(inner).cast("int")


def union_medians(rows: DataFrame, part: str, columns: Sequence[str], unions: Unions) -> dict[tuple, float]:
    """Exact median of every column over every union of groups: {(union, column): median}.

    Each pass counts the values per group and bucket. The counts of a union's groups, added up,
    show which bucket holds its median, and the next pass looks only into these buckets. A
    column without values in a union has no entry. NaN counts as null.
    """
    each = F.array(*[F.struct(F.lit(c).alias("col"), nan_null(c).cast("double").alias("v")) for c in columns])
    long = rows.select(F.col(part).cast("int").alias("part"), F.inline(each)).where("v IS NOT NULL")
    long = long.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = long.groupBy("col", "part").agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
        # Ranks still looked for: {(column, least, greatest value): [((union, column, rank), rank within)]}.
        asked, found = defaultdict(list), {}
        middle = {}
        for c in columns:
            own = [r for r in sizes if r["col"] == c]
            for name, parts in unions.items():
                n = sum(r["n"] for r in own if r["part"] in parts)
                if n:
                    middle[name, c] = ((n - 1) // 2, n // 2)
                    whole = (c, min(r["lo"] for r in own), max(r["hi"] for r in own))
                    asked[whole] += [((name, c, k), k) for k in set(middle[name, c])]
        while True:
            for (_, lo, _), wanted in [a for a in asked.items() if a[0][1] == a[0][2]]:
                found.update((target, lo) for target, _ in wanted)
            ranges = [a for a in asked if a[1] != a[2]]
            if not ranges:
                break
            table = rows.sparkSession.createDataFrame([(i, *a) for i, a in enumerate(ranges)], "range int, col string, lo double, hi double")
            inside = long.join(F.broadcast(table), "col").where("v >= lo AND v <= hi")
            sums = inside.groupBy("range", _bucket().alias("bucket"), "part").agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            buckets = defaultdict(lambda: defaultdict(list))
            for r in sums.collect():
                buckets[r["range"]][r["bucket"]].append(r)
            narrower = defaultdict(list)
            for i, a in enumerate(ranges):
                for target, rank in asked[a]:
                    parts = unions[target[0]]
                    for _, held in sorted(buckets[i].items()):
                        n = sum(r["n"] for r in held if r["part"] in parts)
                        if rank < n:
                            narrower[a[0], min(r["lo"] for r in held), max(r["hi"] for r in held)].append((target, rank))
                            break
                        rank -= n
            asked = narrower
    finally:
        long.unpersist()
    pairs = {key: [found[(*key, k)] for k in ranks] for key, ranks in middle.items()}
    return {key: a + 0.5 * (b - a) for key, (a, b) in pairs.items()}


def union_modes(rows: DataFrame, part: str, column: str, unions: Unions) -> dict[Hashable, str]:
    """Most frequent text of every union of groups; of equally frequent ones the smallest."""
    names = list(unions)
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(part).cast("int").alias("part"), F.col(column).alias("text")).count()
    member = [(int(p), i) for i, name in enumerate(names) for p in unions[name]]
    table = rows.sparkSession.createDataFrame(member, "part int, union int")
    sums = counts.join(F.broadcast(table), "part").groupBy("union", "text").agg(F.sum("count").alias("n"))
    top = sums.groupBy("union").agg(F.min(F.struct((-F.col("n")).alias("n"), "text")).alias("top"))
    return {names[r["union"]]: r["top"]["text"] for r in top.collect()}
