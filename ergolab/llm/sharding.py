"""Deal documents into shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard. It starts with
one shard for all; only a shard that is too large is split, by one more bit.
Everything is built-in column expressions over (id, hash, bytes) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ergolab.llm.text import read, small_side, stored

SHARD_BYTES = 32 << 20


def _prefix(depth: Column | int) -> Column:
    """The leading ``depth`` bits of ``hash`` as a number."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    bits = F.call_function("shiftrightunsigned", F.col("hash"), (64 - depth).cast("int"))
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(bits)


def _directory(rows: DataFrame, limit: int, top: int, bottom: int) -> DataFrame:
    """For each prefix of ``bottom`` bits the depth, from ``top``, at which its shard fits.

    ``depth`` is null where even ``bottom`` bits are not enough. A shard of which all
    rows have the same hash cannot be split by bits and counts as final.
    """
    cells = rows.groupBy(_prefix(bottom).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.min("hash").alias("hash"), F.max("hash").alias("last"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(top), F.lit(bottom))))
    shards = levels.groupBy("depth", _prefix(F.col("depth")).alias("prefix")).agg(
        F.sum("bytes").alias("shard_bytes"), (F.min("hash") == F.max("last")).alias("single")
    )
    final = shards.where((F.col("shard_bytes") <= limit) | F.col("single"))
    fits = levels.select("cell", "depth", _prefix(F.col("depth")).alias("prefix")).join(final, ["depth", "prefix"])
    best = fits.groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("shard"))
    return cells.select("cell").join(best, "cell", "left").select("cell", "shard.*")


def _pages(rows: DataFrame, limit: int) -> DataFrame:
    """Split shards of equal hashes that are over the limit into pages.

    Rows are laid end to end and cut every half limit, so a page of rows of up to
    half the limit fits; a larger row has a page of its own. The sums run within blocks of
    rows and over the blocks, so no task sees a whole shard.
    """
    rows = rows.withColumn("block", F.shiftright("row", 12))
    small = F.when(F.col("bytes") * 2 <= limit, F.col("bytes")).otherwise(0)
    blocks = rows.groupBy("prefix", "depth", "block").agg(F.sum(small).alias("block_bytes"))
    by_shard = Window.partitionBy("prefix", "depth").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("block_bytes").over(by_shard), F.lit(0))).drop("block_bytes")
    by_block = Window.partitionBy("prefix", "depth", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum(small).over(by_block), F.lit(0))
    page = F.when(F.col("bytes") * 2 <= limit, F.concat(F.lit("p"), F.floor(start * 2 / limit))).otherwise(F.concat(F.lit("r"), "row"))
    paged = rows.join(blocks, ["prefix", "depth", "block"]).withColumn("page", page).drop("block", "before", "shard_bytes")
    sums = paged.groupBy("prefix", "depth", "page").agg(F.sum("bytes").alias("shard_bytes"))
    return paged.join(sums, ["prefix", "depth", "page"])


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """A shard of at most ``limit`` bytes of text for every row of ``docs`` (doc_id, text).

    Returns ``doc_id, bytes, shard, depth, shard_bytes``. ``shard`` holds the bits that
    its documents share. Rows with equal ids, or none, share a hash; if they exceed the limit
    together, their shard is cut into pages, marked after a dot. Only a text that is
    larger than the limit by itself makes a larger shard, alone.
    """
    rows = docs.select("doc_id", F.xxhash64("doc_id").alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    left = stored(rows, "sizes").withColumn("row", F.monotonically_increasing_id())
    total = left.agg(F.sum("bytes")).first()[0] or 0
    step = min(24, max(total // limit, 1).bit_length() + 4)
    done, top = [], 0
    while True:
        bottom = min(top + step, 64)
        directory = stored(_directory(left, limit, top, bottom), "directory")
        placed = left.withColumn("cell", _prefix(bottom)).join(small_side(directory), "cell").drop("cell")
        done.append(placed.where("depth IS NOT NULL"))
        if bottom == 64 or directory.where("depth IS NULL").isEmpty():
            break
        left = stored(placed.where("depth IS NULL").select(*left.columns), "too_large")
        top = bottom
    placed = done[0]
    for more in done[1:]:
        placed = placed.union(more)
    columns = ["doc_id", "hash", "bytes", "row", "depth", "prefix", "shard_bytes"]
    fine = placed.where(F.col("shard_bytes") <= limit).select(*columns, F.lit(None).cast("string").alias("page"))
    paged = _pages(placed.where(F.col("shard_bytes") > limit), limit).select(*columns, "page")
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("right(lpad(bin(prefix), 64, '0'), depth)"))
    return fine.union(paged).select("doc_id", "bytes", F.concat_ws(".", bits, "page").alias("shard"), "depth", "shard_bytes")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shards of up to 32 MiB of text over all documents."""
    return assign_shards(read(spark, base_dir, "documents"))
