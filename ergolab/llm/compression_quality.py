"""Quality scores by compression with two dictionaries.

One zstandard dictionary is built from good texts and one from bad texts. A text
like the good ones shrinks more with the first, a text like the bad ones with the
second. The difference of both sizes, set against their sum, is the signal; a
logistic curve fitted on further labelled texts turns it into a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ergolab.llm.text import read, remainder, small_batches

#: Texts are compressed in pieces of so many bytes, so that the dictionary counts everywhere in a long text.
PIECE_BYTES = 1024
DICTIONARY_BYTES = 1 << 18


@dataclass
class QualityModel:
    """Dictionaries of the bad and the good texts, and the curve over the measured sizes:
    an intercept, the weight of the difference and the weight of the logarithm of the
    compressed share. Without dictionaries every text gets ``prior``."""

    dictionaries: list[bytes]
    weights: list[float]
    prior: float = 1.0


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[a : a + PIECE_BYTES] for a in range(0, len(data), PIECE_BYTES)]


def _text_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        pieces = [p for text in batch["text"].to_pylist() for p in _pieces(text)]
        yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary())], ["piece"])


def _dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One dictionary of at most half the size of the pieces; too few pieces are the dictionary themselves."""
    pieces = [p for batch in batches for p in batch["piece"].to_pylist()]
    if not pieces:
        return
    try:
        built = zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, pieces)) // 2), pieces).as_bytes()
    except zstandard.ZstdError:
        built = b"".join(pieces)[-DICTIONARY_BYTES:]
    yield pa.RecordBatch.from_arrays([pa.array([built], pa.binary())], ["dictionary"])


def _measure(dictionaries: list[bytes]) -> Callable[[str | None], tuple[float, float]]:
    """Function that gives a text's size difference and the logarithm of its compressed share; 0 and 0 for an empty text."""
    coders = []
    for data in dictionaries:
        built = zstandard.ZstdCompressionDict(data)
        built.precompute_compress(level=3)
        coders.append(zstandard.ZstdCompressor(dict_data=built, write_content_size=False, write_dict_id=False))

    def measure(text: str | None) -> tuple[float, float]:
        pieces = _pieces(text)
        if not pieces:
            return 0.0, 0.0
        bad, good = (sum(len(c.compress(p)) for p in pieces) for c in coders)
        return (bad - good) / (bad + good), float(np.log((bad + good) / 2 / sum(map(len, pieces))))

    return measure


def fit_curve(measured: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> list[float]:
    """Weights (intercept first) of a logistic regression with a small penalty, by Newton steps."""
    mean, spread = measured.mean(0), measured.std(0) + 1e-9
    x = np.column_stack([np.ones(len(measured)), (measured - mean) / spread])
    w, ridge = np.zeros(x.shape[1]), penalty * len(x) * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - labels) + ridge @ w)
    slopes = w[1:] / spread
    return [float(w[0] - slopes @ mean), *slopes.tolist()]


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_pieces: int = 8192) -> QualityModel:
    """Learn from ``labels`` (doc_id, label 0 or 1) over ``docs`` (doc_id, text).

    At most ``max_rows`` labelled ids are used, drawn by a hash. Half of them give
    the dictionaries, at most ``max_pieces`` pieces of a kilobyte for each; the other
    half give the curve. Rows with a null id or label are not used; an id with
    several labels counts as bad if one of them says so. If either label is missing,
    nothing tells texts apart: all get the mean label, or 1 without any label.
    """
    picked = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .withColumn("pick", F.xxhash64(F.lit("quality"), "doc_id"))
        .orderBy("pick", "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label", (F.col("pick") % 2 == 0).alias("first"))
    prior = picked.agg(F.avg("label")).first()[0]
    dictionaries = []
    for label in (0, 1):
        pieces = texts.where(F.col("first") & (F.col("label") == label)).select("text").mapInArrow(_text_pieces, "piece binary")
        drawn = pieces.orderBy(F.xxhash64("piece"), "piece").limit(max_pieces)
        dictionaries += [bytes(r["dictionary"]) for r in drawn.repartition(1).mapInArrow(_dictionary, "dictionary binary").collect()]
    if len(dictionaries) < 2:
        return QualityModel([], [], 1.0 if prior is None else float(prior))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = _measure(dictionaries)
        for batch in small_batches(batches):
            sizes = np.array([measure(t) for t in batch["text"].to_pylist()]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(sizes[:, 0]), pa.array(sizes[:, 1])], ["label", "difference", "share"])

    rest = texts.where(~F.col("first")).select("text", "label").mapInArrow(measured, "label int, difference double, share double")
    points = rest.orderBy(F.xxhash64("difference", "share"), "difference", "share", "label").limit(max_rows).toPandas()
    if points["label"].nunique() < 2:
        return QualityModel([], [], float(prior))
    return QualityModel(dictionaries, fit_curve(points[["difference", "share"]].to_numpy(), points["label"].to_numpy()))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1, higher is better) to every row of ``docs``, from its whole text.

    Null and empty texts are measured as having no difference. All other columns
    and repeated rows stay as they are; an existing ``quality`` column is replaced.
    """
    docs = docs.drop("quality")
    if not model.dictionaries:
        return docs.withColumn("quality", F.lit(model.prior))
    schema = StructType([*docs.schema.fields, StructField("quality", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure, weights = _measure(model.dictionaries), np.array(model.weights)
        for batch in small_batches(batches):
            sizes = np.array([measure(t) for t in batch["text"].to_pylist()]).reshape(-1, 2)
            scores = 1 / (1 + np.exp(-np.clip(weights[0] + sizes @ weights[1:], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "quality"])

    return docs.mapInArrow(run, schema)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from learning.
    Texts that score 0.7 or more are predicted to be good."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    part = remainder(F.col("doc_id"), 4)
    labels = read(spark, base_dir, "labels").where(part != 2).select("doc_id", F.col("quality").alias("label"))
    return score(docs, train(docs, labels)).select(
        "doc_id",
        F.coalesce(part == 2, F.lit(False)).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"),
    )
