"""Toxicity scores by FTRL-proximal logistic regression over hashed n-grams.

A text is the set of its hashed words, word pairs and pairs that skip one word.
Each weight has its own learning rate, and an L1 penalty keeps most of them at
zero, so the fitted model is a short list that is sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ergolab.llm.text import BY_SYMBOL, hash_words, mix, read, remainder, small_batches, text_chunks

BITS = 20


def _features(hashes: np.ndarray) -> np.ndarray:
    """Weight numbers of the words, pairs and skip pairs of a run of words."""
    pair = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    skip = mix(hashes[:-2] * np.uint64(5) + hashes[2:])
    return (np.concatenate([hashes, pair, skip]) >> np.uint64(64 - BITS)).astype(np.int32)


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch["text"]):
            hashes, at = hash_words(data, offsets, BY_SYMBOL)
            lists = [np.unique(_features(hashes[a:b])).tobytes() for a, b in zip(at[:-1], at[1:])]
            part = batch.slice(first, end - first)
            yield pa.RecordBatch.from_arrays(
                [part["pick"], part["label"], pa.array(lists, pa.binary())], ["pick", "label", "features"]
            )


def fit_ftrl(
    rows: list[tuple[np.ndarray, int]], epochs: int = 5, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0
) -> np.ndarray:
    """Weights after some passes over (feature numbers, label) rows; the last one is the bias."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for features, label in rows:
            i = np.append(features, 1 << BITS)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(np.arange(len(z)))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights other than zero; the feature lists stay in the buffers that they came in."""
    rows = [(np.frombuffer(f.as_buffer(), np.int32), y) for batch in batches for f, y in zip(batch["features"], batch["label"].to_pylist())]
    weights = fit_ftrl(rows)
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int32()), pa.array(weights[kept])], ["feature", "weight"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> dict[int, float]:
    """Learn weights from ``labels`` (doc_id, label 0 or 1) over ``docs`` (doc_id, text).

    At most ``max_rows`` labelled documents are used, drawn by a hash of their
    id, since the model stops improving long before that; one task fits them.
    Rows with a null id or label are not used; an id with several labels counts
    as toxic if one of them says so. Without labels every weight is zero.
    """
    picked = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("pick", F.xxhash64(F.lit("pick"), "doc_id"))
        .orderBy("pick", "doc_id")
        .limit(max_rows)
    )
    lists = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("pick", "label", "text")
        .mapInArrow(_feature_lists, "pick long, label int, features binary")
        .groupBy("pick")
        .agg(F.first("label").alias("label"), F.min("features").alias("features"))  # one text for an id with several
    )
    fitted = lists.repartition(1).sortWithinPartitions("pick").select("label", "features").mapInArrow(_fit, "feature int, weight double")
    return {r["feature"]: r["weight"] for r in fitted.collect()}


def _scorer(weights: dict[int, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray]]]:
    """Function that returns the rows in small batches, each with the scores of its texts."""
    active, values = np.array(list(weights), np.int64), np.array(list(weights.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        table = np.zeros((1 << BITS) + 1)
        table[active] = values
        for batch in small_batches(batches):
            scores = np.full(batch.num_rows, table[-1])
            for first, end, data, offsets in text_chunks(batch["text"]):
                hashes, at = hash_words(data, offsets, BY_SYMBOL)
                owner = np.repeat(np.arange(first, end), np.diff(at))
                numbers = _features(hashes)
                within = np.concatenate([np.ones(len(owner), bool), owner[:-1] == owner[1:], owner[:-2] == owner[2:]])
                valid = within & (table[numbers] != 0)
                owners = np.concatenate([owner, owner[:-1], owner[:-2]])[valid]
                found = np.unique(owners.astype(np.int64) << BITS | numbers[valid])
                scores += np.bincount(found >> BITS, table[found & ((1 << BITS) - 1)], batch.num_rows)
            yield batch, 1 / (1 + np.exp(-np.clip(scores, -35, 35)))

    return run


def score(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``docs``.

    Null and empty texts get the score of the bias alone. All other columns and
    repeated rows stay as they are; an existing ``toxicity`` column is replaced.
    """
    docs, judge = docs.drop("toxicity"), _scorer(weights)
    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in judge(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, schema)


def keep_clean(docs: DataFrame, weights: dict[int, float], limit: float = 0.5) -> DataFrame:
    """Rows of ``docs`` that score below ``limit``, with all their columns as they were.
    Without weights, as after learning from no labels, nothing speaks against any row and all stay."""
    if not weights:
        return docs
    judge = _scorer(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in judge(batches):
            yield batch.filter(pa.array(scores < limit))

    return docs.mapInArrow(run, docs.schema)


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity labels of the documents that may be learned from."""
    labels = read(spark, base_dir, "labels")
    return labels.where(remainder(F.col("doc_id"), 5) != 0).select("doc_id", F.col("toxic").alias("label"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document; a fifth of the ids is held out from learning."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, labelled(spark, base_dir)))
    return scored.select(
        "doc_id",
        F.coalesce(remainder(F.col("doc_id"), 5) == 0, F.lit(True)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
