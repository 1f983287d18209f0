"""Near-duplicate texts by MinHash signatures, exact confirmation and components.

Texts with the same set of shingles form one class; only classes are compared.
Bands of the signature of a class give its buckets. Comparing all pairs of a
bucket would take the square of its size, so each class is first compared with
one pivot per bucket. That joins nearly all near copies. The few classes that share
a bucket with a component but no link to its pivot are then compared with all of
the component, block by block, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.llm.components import connected_components, star_links
from ergolab.llm.text import BY_SPACE, hash_words, join_by_text, mix, read, small_batches, small_side, stored, text_chunks

ROWS, BANDS = 6, 25
BLOCK_CLASSES = 1_024
SHINGLES_AT_ONCE = 1_024

_random = np.random.default_rng(20240229)
_FACTOR = _random.integers(0, 1 << 32, (ROWS * BANDS, 1), dtype=np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, (ROWS * BANDS, 1), dtype=np.uint32)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of ``words`` words of each text; a
    shorter text is one shingle, and a text without words has none."""
    for _, _, data, offsets in text_chunks(column):
        hashes, at = hash_words(data, offsets, BY_SPACE)
        runs = hashes[: max(len(hashes) - words + 1, 0)].copy()
        for k in range(1, words):
            runs = mix(runs * np.uint64(3) + hashes[k : k + len(runs)])
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            else:
                places = np.arange(b - a, dtype=np.uint64)
                yield mix(mix(hashes[a:b] + places).sum(dtype=np.uint64, keepdims=True))[: b - a]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each universal hash function over a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_FACTOR), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), 2048):
        np.minimum(low, (_FACTOR * values[k : k + 2048] + _SHIFT).min(axis=1), out=low)
    return low


def _class_id(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signatures(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, classes, low, bands = [], [], [], []
            for s in shingle_sets(batch["text"], words):
                sizes.append(len(s))
                if not len(s):
                    classes.append(None), low.append(None), bands.append(None)
                    continue
                minima = signature(s)
                keys = np.full(BANDS, 1, np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
                for column in minima.reshape(BANDS, ROWS).T.astype(np.uint64):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
                classes.append(_class_id(s)), low.append(minima.astype(np.uint8).tobytes()), bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(low, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "class", "low", "bands"],
            )

    return run


def _sets(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [s for s in shingle_sets(batch["text"], words) if len(s)]
            classes = pa.array([_class_id(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([classes, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["class", "shingles"])

    return run


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similarity of each pair as its signatures estimate it (equal low bytes, less chance hits)."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch[x].to_pylist()), np.uint8).reshape(-1, ROWS * BANDS) for x in ("low_a", "low_b"))
        similar = ((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(similar)], ["a", "b", "similar"])


def _attach(pairs: DataFrame, values: DataFrame, column: str, name: str) -> DataFrame:
    """Join a value of both classes of each pair."""
    for side in "ab":
        pairs = pairs.join(values.select(F.col("class").alias(side), F.col(column).alias(f"{name}_{side}")), side)
    return pairs


def _compare_rest(percent: int) -> Callable:
    def run(block: pd.DataFrame) -> pd.DataFrame:
        """Links between the classes left apart and all classes of a block, as stars.

        Overlaps are products of 0/1 matrices over the shingles that occur more than once.
        """
        classes, asks = block["class"].to_numpy(), block["asks"].to_numpy()
        sets = block["shingles"].tolist()
        sizes = np.array([len(s) for s in sets])
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, column = np.repeat(np.arange(len(sets)), sizes)[times[column] > 1], column[times[column] > 1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], np.unique(column[order], return_inverse=True)[1]
        shared = np.zeros((asks.sum(), (~asks).sum()), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLES_AT_ONCE):
            a, b = np.searchsorted(column, [low, low + SHINGLES_AT_ONCE])
            part = np.zeros((len(sets), SHINGLES_AT_ONCE), np.float32)
            part[row[a:b], column[a:b] - low] = 1
            shared += part[asks] @ part[~asks].T
        total = sizes[asks][:, None] + sizes[~asks][None] - shared
        found = star_links((shared * 100 >= total * percent) & (classes[asks][:, None] != classes[~asks][None]), classes[asks], classes[~asks])
        return pd.DataFrame(found, columns=["src", "dst"])

    return run


def _links_of_rest(apart: DataFrame, members: DataFrame, compared: DataFrame, read_sets: Callable, percent: int) -> DataFrame:
    """Compare each class of ``apart`` (main, class), which shares a bucket with component ``main``
    but no link, with all ``members`` (main, class) of it and with the others left apart from it.
    A class alone beside a lone pivot is left out if the full sets of both were ``compared`` (main, class) before.

    Large components are compared in blocks, so that no task sees a whole one.
    """
    waiting = apart.groupBy("main").agg(F.count("*").alias("asking"))
    inside = members.join(waiting, "main").groupBy("main").agg(F.first("asking").alias("asking"), F.count("*").alias("inside"))
    alone = inside.where("asking + inside = 2").join(apart, "main").join(compared, ["main", "class"], "left_anti")
    sizes = inside.where("asking + inside > 2").union(alone.select(*inside.columns)).select(
        "main", F.ceil(F.col("asking") / BLOCK_CLASSES).cast("int").alias("rows"), F.ceil((F.col("asking") + F.col("inside")) / BLOCK_CLASSES).cast("int").alias("columns")
    )
    sizes = small_side(stored(sizes, "sizes"))
    own = lambda n: F.array(F.pmod(F.xxhash64("class"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    asking = apart.join(sizes, "main").select("main", "class", F.lit(True).alias("asks"), own("rows").alias("a"), every("columns").alias("b"))
    stored_side = apart.union(members.select("main", "class")).join(sizes, "main")
    stored_side = stored_side.select("main", "class", F.lit(False).alias("asks"), every("rows").alias("a"), own("columns").alias("b"))
    both = stored(asking.union(stored_side).withColumn("a", F.explode("a")).withColumn("b", F.explode("b")), "blocks")
    sets = read_sets(both.select("class").distinct())
    return both.join(sets, "class").groupBy("main", "a", "b").applyInPandas(_compare_rest(percent), "src long, dst long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of near copies of every row of ``docs`` (doc_id, text).

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; every reported link is confirmed on the
    full sets. A pair at the threshold shares no band, and is then missed,
    with a chance of (1 - s^6)^25: 6e-4 at 0.8, 7e-6 at 0.85.

    Returns ``doc_id, n_shingles, component_id, kept, text_hash`` with one row per row of
    ``docs``. ``component_id`` is the smallest id that links lead to and ``kept``
    marks the row that has it. Texts that are null or without words are linked
    with nothing. Rows that share an id are judged each by its own text. A
    row without an id takes part, but is kept only if no row of its component has an id.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = stored(docs.mapInArrow(_signatures(words), "doc_id long, text_hash long, n_shingles long, class long, low binary, bands array<long>"), "signatures")
    classes = rows.where("class IS NOT NULL").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("low").alias("low"), F.first("bands").alias("bands"), F.count("*").alias("copies")
    )
    classes = stored(classes, "classes")
    lows = classes.select("class", "low")

    # A class that has many exact copies is more likely the origin of the near ones.
    members = classes.select("class", "size", F.struct(-F.col("copies"), "class").alias("rank"), F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("rank")["class"].alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(members.drop("rank").join(buckets, "bucket"), "members")

    limit = percent / 100
    slack = 4 * (limit * (1 - limit) / (ROWS * BANDS)) ** 0.5

    def estimate(pairs: DataFrame) -> DataFrame:
        return _attach(pairs, lows, "low", "low").mapInArrow(_agreement, "a long, b long, similar double")

    def read_sets(wanted: DataFrame) -> DataFrame:
        """Shingle sets of classes, from the whole text of one document of each."""
        ids = small_side(stored(classes.join(wanted, "class").select(F.col("doc_id").alias("id")).distinct(), "wanted"))
        texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), "left_semi").select("text")
        sets = texts.mapInArrow(_sets(words), "class long, shingles array<long>").dropDuplicates(["class"])
        return stored(sets, "sets")

    def confirm(pairs: DataFrame) -> DataFrame:
        """Exact overlap of the pairs."""
        sets = read_sets(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct())
        shared = _attach(pairs, sets, "shingles", "set").select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("shared"))
        shared = _attach(shared, classes, "size", "size")
        union = F.col("size_a") + F.col("size_b") - F.col("shared")
        return shared.withColumn("linked", F.col("shared") * 100 >= union * percent)

    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))

    pairs = members.where("class <> pivot").select(F.col("pivot").alias("a"), F.col("class").alias("b")).distinct()
    pairs = stored(estimate(pairs), "pivot_pairs")
    near = stored(confirm(pairs.where(F.col("similar") >= limit - slack)), "pivot_links")
    groups = stored(connected_components(linked(near)), "groups")

    in_group = lambda df, column, name: df.join(
        groups.select(F.col("node").alias(column), F.col("component").alias(name)), column, "left"
    ).withColumn(name, F.coalesce(name, column))
    placed = in_group(in_group(members.select("class", "pivot").distinct(), "class", "group"), "pivot", "main")
    apart = stored(placed.where("group <> main").select("main", "class").distinct(), "apart")
    compared = near.select(F.col("a").alias("main"), F.col("b").alias("class"))
    late = _links_of_rest(apart, in_group(classes.select("class"), "class", "main"), compared, read_sets, percent)
    groups = stored(connected_components(linked(near).union(late)), "groups")

    placed = in_group(rows.select("doc_id", "text_hash", "n_shingles", "class"), "class", "group")
    # Only groups of several rows are joined, which a broadcast can mostly hold: a large group then stays spread out.
    smallest = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return placed.join(small_side(stored(smallest.drop("n"), "first_ids")), "group", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("first_id", "doc_id"), F.col("first_id").isNull()).alias("kept"),
        "text_hash",
    )


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each component of near copies, with all its columns.

    Of rows that share both id and text, any one stays. Texts that are null or without words all stay.
    """
    found = near_duplicates(docs, words, percent)
    rows = found.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"), ((F.max("n_shingles") > 0) & (F.count("*") > 1)).alias("repeated"))
    rows = stored(rows, "decisions")
    stay = join_by_text(docs, rows.where("NOT kept OR repeated"), "left_anti")
    repeated = join_by_text(docs, rows.where("kept AND repeated"), "left_semi")
    return stay.union(repeated.dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all documents, by runs of three words and a similarity of 0.85."""
    return near_duplicates(read(spark, base_dir, "documents"), words=3, percent=85).drop("text_hash")
