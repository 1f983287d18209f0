"""Find and remove benchmark passages in training texts.

Everything runs as built-in column expressions. A window of words can only match
if its first words do, so a first pass looks up short runs of words and finds the
few texts that may hold a passage. For these, the hashes of all windows meet the
broadcast table of benchmark windows, and one aggregation per text merges overlapping hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.llm.text import BROADCAST_ROWS, join_by_text, lower_ascii, read, small_side, stored

#: So many words of a window are looked up first.
FIRST_WORDS = 4
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _windows(words: Column, length: int) -> Column:
    """Start (from 0), length and two independent hashes of every run of ``length`` words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))

    def window(i):
        run = F.slice(words, i + 1, length)
        return F.struct(i.alias("start"), F.lit(length).alias("length"), F.xxhash64(run).alias("key"), F.hash(run).alias("check"))

    return F.transform(starts, window)


def _run_hashes(words: Column, length: int) -> Column:
    """Hash of every run of a few words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k - 1) for k in range(length)]))


def benchmark_windows(benchmark: DataFrame, length: int = 13) -> DataFrame:
    """Distinct windows of the items (item_id, text) with the items that hold them.

    An item of fewer words is one window of its own length; items without words have none.
    """
    words = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(length))
    run = F.expr("slice(words, i + 1, size)")
    starts = F.xxhash64(*[F.get("words", F.col("i") + k) for k in range(FIRST_WORDS)])
    return (
        words.withColumn("size", size)
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))))
        .select("item_id", F.col("size").alias("length"), F.xxhash64(run).alias("key"), F.hash(run).alias("check"), starts.alias("begin"))
        .groupBy("length", "key", "check")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"), F.first("begin").alias("begin"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """Hits of benchmark windows in every row of ``docs`` (doc_id, text).

    Returns ``doc_id, text_hash, n_words, n_hit, items, spans`` with one row per
    row of ``docs``: the words inside any hit, the sorted ids of the items found and the
    merged word spans (from, to; counted from 0, end excluded). Two hashes of
    96 bits in all confirm a hit. Null and empty texts have no words. Repeated
    rows give repeated results. Without benchmark rows nothing is hit.
    """
    windows = stored(benchmark_windows(benchmark, length), "benchmark_windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most ``length`` values
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts, suspects = _suspects(docs, windows, lengths)
    suspects = small_side(suspects.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct())
    words = docs.join(suspects, docs["doc_id"].eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left_semi")
    words = words.dropDuplicates(["doc_id", "text_hash"]).select("doc_id", "text_hash", _words(F.col("text")).alias("words"))
    found = (
        words.select("doc_id", "text_hash", F.explode(F.concat(*[_windows(F.col("words"), n) for n in lengths or [length]])).alias("w"))
        .select("doc_id", "text_hash", "w.*")
        .join(small_side(windows), ["length", "key", "check"])
    )
    hit = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    merged = F.expr(
        """aggregate(array_sort(hits), cast(array() as array<struct<start:int,end:int>>), (done, x) ->
           if(size(done) > 0 and x.start <= element_at(done, -1).end,
              if(x.end <= element_at(done, -1).end, done,
                 concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start, 'end', x.end)))),
              concat(done, array(x))))"""
    )
    hits = (
        found.groupBy("doc_id", "text_hash")
        .agg(F.collect_set(hit).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "items", merged.alias("spans"))
    )
    hits = small_side(stored(hits, "benchmark_hits"))
    none = F.array()
    return texts.join(hits, texts["doc_id"].eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce(F.expr("aggregate(spans, 0L, (n, x) -> n + x.end - x.start)"), F.lit(0)).alias("n_hit"),
        F.coalesce("items", none.cast("array<string>")).alias("items"),
        F.coalesce("spans", none.cast("array<struct<start:int,end:int>>")).alias("spans"),
    )


def _suspects(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> tuple[DataFrame, DataFrame]:
    """Number of words of each row, and the rows in which a window may begin.

    The runs of a row are counted in the row's own entry of the lookup, so one
    pass over the texts gives both. An item with fewer words than the first runs is looked
    up by its own length. More starts than a broadcast may hold take further passes.
    """
    words = docs.select("doc_id", "text_hash", _words(F.col("text")).alias("words"))
    size = F.size("words").cast("long")
    if not lengths:
        return words.select("doc_id", "text_hash", size.alias("n_words")), words.select("doc_id", "text_hash").limit(0)
    begins = windows.select("begin", F.lit(True).alias("known")).distinct()
    passes = -(-begins.count() // BROADCAST_ROWS)
    part = lambda i: F.broadcast(begins.where(F.pmod(F.xxhash64("begin"), F.lit(passes)) == i))
    hashes = F.concat(*[_run_hashes(F.col("words"), n) for n in sorted({min(n, FIRST_WORDS) for n in lengths})])
    numbered = words.withColumn("row", F.monotonically_increasing_id()).withColumn("n_words", size)
    runs = numbered.select("row", "doc_id", "text_hash", "n_words", F.explode_outer(hashes).alias("begin"))
    found = runs.join(part(0), "begin", "left").groupBy("row", "doc_id", "text_hash", "n_words").agg(F.max("known").alias("suspect"))
    texts = stored(found.drop("row"), "suspects")
    suspects = texts.where("suspect").select("doc_id", "text_hash")
    for i in range(1, passes):
        more = runs.join(part(i), "begin", "left_semi").select("doc_id", "text_hash").distinct()
        suspects = suspects.union(stored(more, "suspects"))
    return texts, suspects


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A twentieth of the words or more lies inside benchmark passages."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def decontaminate(docs: DataFrame, benchmark: DataFrame, length: int = 13) -> DataFrame:
    """Rows of ``docs`` that are not contaminated, with all their columns as they were."""
    found = find_contamination(docs, benchmark, length).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    return join_by_text(docs, found.select("doc_id", "text_hash").distinct(), "left_anti")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    found = find_contamination(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
