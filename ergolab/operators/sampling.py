"""Reproducible sampling, splitting and fold assignment.

All randomness is a seeded MD5 hash of the row key, so results do not depend
on partitioning, row order or retries. Exact-size selections take the first rows by
(hash, key, version): the last row that belongs to them is found by counting, and
every row is compared with it. Folds and draws need the rank itself, which is computed without a single-partition
window: rows are bucketed by the leading bits of their 32-bit hash, counted
per bucket, the (small, bounded) bucket-count table is turned into running
offsets, and each row's rank is its bucket offset plus its ``row_number``
inside the bucket. Hashes are uniform, so buckets are balanced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergolab.functions.exprs import exact_category, seeded_hash

HASH_BITS = 32


def hash_rank(
    df: DataFrame,
    hash_col: Column,
    tie_cols: Sequence[str] = ("workout_id", "loaded_at"),
    partition_cols: Sequence[str] = (),
    bucket_bits: int = 20,
) -> DataFrame:
    """Add ``_rank`` (1-based, per partition group) and ``_total`` (rows in the
    group) ordered by (hash, tie columns).

    The offset table has at most groups x 2^bucket_bits rows (about 16 MB per
    group at 20 bits), so its broadcast is bounded regardless of the data
    size; partition groups must be few (strata, bins). A bucket holds about
    rows / 2^bucket_bits rows, so at a trillion rows each ranked window sorts
    about a million rows.
    """
    parts = list(partition_cols)
    # Rows that share the tie columns but differ elsewhere are ordered by a
    # hash of the whole row, so every evaluation ranks them alike; fully
    # identical rows are interchangeable.
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    x = df.withColumn("_h", hash_col).withColumn("_row", row_hash)
    x = x.withColumn("_b", F.shiftright(F.col("_h"), HASH_BITS - bucket_bits))
    counts = x.groupBy(*parts, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w_run = Window.partitionBy(*parts).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*parts)
    offsets = counts.select(
        *parts,
        "_b",
        F.coalesce(F.sum("_cnt").over(w_run), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(w_all).alias("_total"),
    )
    w_in = Window.partitionBy(*parts, "_b").orderBy("_h", *tie_cols, "_row")
    ranked = x.withColumn("_rn", F.row_number().over(w_in))
    j = ranked.join(F.broadcast(offsets), parts + ["_b"])
    return j.withColumn("_rank", F.col("_off") + F.col("_rn")).drop("_off", "_rn", "_b", "_row")


def mark_first(
    df: DataFrame,
    hash_col: Column,
    quota: Column,
    tie_cols: Sequence[str] = ("workout_id", "loaded_at"),
    partition_cols: Sequence[str] = (),
    bucket_bits: int = 16,
) -> DataFrame:
    """Add ``_first``: whether a row is among the first ``quota`` rows of its partition group,
    in the order of ``hash_rank``. ``quota`` may use ``_total``, the rows of the group.

    Counts per leading hash bits show which bucket holds the last row of the quota. Only
    that bucket, one of 2^bucket_bits, is sorted; then each row is compared with that last
    row where it lies, so the rows themselves are neither shuffled nor sorted.
    """
    parts = list(partition_cols)
    place = F.struct(hash_col.alias("h"), *tie_cols, F.xxhash64(*df.columns).alias("row"))
    x = df.withColumn("_place", place).withColumn("_b", F.shiftright(F.col("_place.h"), HASH_BITS - bucket_bits))
    running = Window.partitionBy(*parts).orderBy("_b")
    counts = x.groupBy(*parts, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    counts = counts.withColumns({"_sum": F.sum("_cnt").over(running), "_total": F.sum("_cnt").over(Window.partitionBy(*parts))})
    counts = counts.withColumn("_quota", F.least(quota, F.col("_total"))).where("_sum >= _quota AND _sum - _cnt < _quota")
    held = x.join(F.broadcast(counts), [*parts, "_b"]).select(*parts, "_place", (F.col("_quota") - F.col("_sum") + F.col("_cnt")).alias("_nth"))
    nth = F.row_number().over(Window.partitionBy(*parts).orderBy("_place"))
    last = F.broadcast(held.withColumn("_n", nth).where("_n = _nth").select(*parts, F.col("_place").alias("_last")))
    x = x.drop("_b")
    x = x.join(last, parts) if parts else x.crossJoin(last)
    return x.withColumn("_first", F.col("_place") <= F.col("_last")).select(*df.columns, "_first")


def sample_n(
    df: DataFrame, n: int = 1000, seed: int = 42, key: str = "workout_id", version: str = "loaded_at",
    take_ordered_limit: int = 100_000,
) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, by seeded hash rank.

    For modest n, a top-n (``TakeOrderedAndProject``) keeps n rows per task;
    beyond ``take_ordered_limit`` the rows are compared with the last one of the
    sample instead. Both draw the same rows.
    """
    h = seeded_hash(f"{seed}:", key)
    if n <= take_ordered_limit:
        row = F.xxhash64(*df.columns)
        return df.withColumns({"_h": h, "_row": row}).orderBy("_h", key, version, "_row").limit(n).drop("_h", "_row")
    return mark_first(df, h, F.lit(n), (key, version)).where("_first").drop("_first")


def split_column(test_fraction: float = 0.2) -> Column:
    return F.when(F.col("_rank") <= F.ceil(F.lit(test_fraction) * F.col("_total")), F.lit("test")).otherwise(
        F.lit("train")
    )


def _split(df: DataFrame, test_fraction: float, seed: int, partition_cols: Sequence[str] = ()) -> DataFrame:
    quota = F.ceil(F.lit(test_fraction) * F.col("_total"))
    x = mark_first(df, seeded_hash(f"split:{seed}:", "workout_id"), quota, partition_cols=partition_cols)
    return x.withColumn("split", F.when(F.col("_first"), F.lit("test")).otherwise(F.lit("train"))).drop("_first")


def with_holdout_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """All columns plus ``split``: the first ceil(fraction x rows) by
    H('split:seed:' + workout_id), workout_id, loaded_at are test."""
    return _split(df, test_fraction, seed)


def holdout_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return with_holdout_split(df, test_fraction, seed).select("workout_id", "loaded_at", "split")


def with_stratified_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Per stratum (exact category Distance or other), the same hash-ranked quota."""
    distance = exact_category("activity_type") == "Distance"
    s = df.withColumn("stratum", F.when(distance, F.lit("distance")).otherwise(F.lit("other")))
    return _split(s, test_fraction, seed, ["stratum"])


def stratified_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return with_stratified_split(df, test_fraction, seed).select("workout_id", "loaded_at", "stratum", "split")


def with_folds(df: DataFrame, k: int | None = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` = (rank - 1) mod k with rank by H('fold:seed:' + workout_id).

    ``k=None`` takes the scaled fold count min(5, max(3, rows div 10000)).
    """
    h = seeded_hash(f"fold:{seed}:", "workout_id")
    r = hash_rank(df, h)
    kk = (
        F.least(F.lit(5), F.greatest(F.lit(3), (F.col("_total") / 10000).cast("bigint")))
        if k is None
        else F.lit(k)
    )
    return r.withColumn("fold", F.pmod(F.col("_rank") - 1, kk).cast("int")).drop("_h", "_rank", "_total")


def fold_assign(df: DataFrame, k: int | None = 5, seed: int = 42) -> DataFrame:
    return with_folds(df, k, seed).select("workout_id", "loaded_at", "fold")


def cap_plan(rows: int) -> tuple[int, int] | None:
    """(bins, cap per bin) for large inputs, None when every row is kept."""
    if rows > 200_000:
        return 10, 10_000
    if rows > 100_000:
        return 8, 9_375
    return None


def binned_cap_sample(df: DataFrame, seed: int = 42, label: str = "calories") -> DataFrame:
    """Cap rows per equal-width, right-closed label bin on large inputs.

    The row count decides the plan, so it is one small action; bins and the
    per-bin hash rank are then computed without a per-bin window over whole
    bins (a bin can hold a large share of rows).
    """
    rows = df.count()
    plan = cap_plan(rows)
    if plan is None:
        return df.select("workout_id", "loaded_at", label, F.lit(None).cast("int").alias("bin"))
    bins, cap = plan
    stats = df.agg(F.min(label).alias("_lo"), F.max(label).alias("_hi"))
    x = df.crossJoin(F.broadcast(stats))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    b = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.greatest(F.ceil((F.col(label) - F.col("_lo")) / width), F.lit(1)), F.lit(bins))
    )
    x = x.withColumn("bin", b.cast("int")).drop("_lo", "_hi")
    r = mark_first(x, seeded_hash(f"cap:{seed}:", "workout_id"), F.lit(cap), partition_cols=["bin"])
    return r.filter("_first").select("workout_id", "loaded_at", label, "bin")


JITTER_COLUMNS = ["calories", "distance_m", "duration_hours", "hr_avg", "hr_max"]


def bootstrap_expand(df: DataFrame, target: int, seed: int = 42) -> DataFrame:
    """Append target - rows jittered copies of hash-drawn donor rows.

    Draw j picks donor 1 + (H('draw:seed:j') mod rows) from the donors ranked
    by H('boot:seed:' + workout_id); draws are generated with ``range`` and
    equi-joined to the ranked donors, so nothing passes through the driver.
    """
    spark = df.sparkSession
    rows = df.count()
    if target <= rows:
        return df
    extra = target - rows
    ranked = hash_rank(df, seeded_hash(f"boot:{seed}:", "workout_id")).drop("_h", "_total")
    draws = spark.range(1, extra + 1).select(F.col("id").alias("_j"))
    draws = draws.withColumn(
        "_rank", F.lit(1) + F.pmod(seeded_hash(f"draw:{seed}:", F.col("_j")), F.lit(rows))
    )
    j = draws.join(ranked, "_rank")
    jitter = {
        c: F.col(c)
        * (
            F.lit(0.95)
            + F.lit(0.1) * seeded_hash(f"jitter:{seed}:{c}:", F.col("_j")).cast("double") / F.lit(float(2**32))
        )
        for c in JITTER_COLUMNS
        if c in df.columns
    }
    jitter["source"] = F.lit("SYNTHETIC")
    jitter["workout_id"] = F.concat(
        F.lit("syn_"), F.substring(F.md5(F.concat(F.col("workout_id"), F.lit(":"), F.col("_j").cast("string"))), 1, 16)
    )
    synth = j.withColumns(jitter).select(*df.columns)
    return df.unionByName(synth)
