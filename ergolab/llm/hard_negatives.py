"""Hard negatives for contrastive training, by segment summary filtering.

A vector is cut into segments, and each segment is summed up by its mean and its
deviation. Within a segment the inner product of two vectors is the product of
the means, plus or minus at most the product of the deviations (times the length),
so a few numbers bound a score. Rows whose bounds cannot reach a query's range are
left out; the others are bounded again by shorter segments and then scored exactly.

Queries are compared with all rows in blocks. A first pass over a share of the
blocks gives every query a score that its answers must reach, so the pass over all
blocks returns few rows for each query, however many blocks there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergolab.llm.text import stored

ROW_BLOCK, QUERY_BLOCK, TILE = 4096, 1024, 64
#: Numbers of segments, coarse to fine, by which rows are bounded before they are scored.
SEGMENTS = (4, 16)
#: One of so many blocks is searched first.
FIRST_SHARE = 16

BLOCK = "block long, size int, ids binary, labels binary, vectors binary"


def usable_points(rows: DataFrame) -> DataFrame:
    """(id, label, vector) of the rows that have an id, a label and a vector of finite components.
    Rows with the same id count once, as the smallest label and vector among them."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite)
    best = F.min(F.struct("label", "vector")).alias("best")
    return whole.groupBy("id").agg(best).select("id", "best.label", "best.vector")


def _packed(extra: Sequence[str], most: int):
    """Pack rows that come in the order of their vectors' length into blocks of at most ``most`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(sizes)]
            for first, end in zip(cuts[:-1], cuts[1:]):
                for a in range(first, end, most):
                    part = batch.slice(a, min(most, end - a))
                    ids = part["id"].to_numpy()
                    columns = [part["vector"].flatten(), *[part[c].flatten() for c in extra]]
                    blobs = [ids, part["label"].to_numpy(), *[c.to_numpy(zero_copy_only=False) for c in columns]]
                    values = [int(ids[0]), int(sizes[a]), *[b.tobytes() for b in blobs]]
                    names = ["block", "size", "ids", "labels", "vectors", *extra]
                    types = [pa.int64(), pa.int32(), *[pa.binary()] * len(blobs)]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    return run


def _summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, times the root of its length; zeros fill up the last segment."""
    length = max(-(-vectors.shape[1] // segments), 1)
    cut = np.zeros((len(vectors), segments * length))
    cut[:, : vectors.shape[1]] = vectors
    cut = cut.reshape(len(vectors), segments, length)
    return cut.mean(2) * np.sqrt(length), cut.std(2) * np.sqrt(length)


def _search(same: bool, most: int):
    """For pairs of a query block and a row block: the best ``most`` rows of every query and range."""

    def tile(query: dict, row: dict, at: slice) -> Iterator[tuple[np.ndarray, ...]]:
        floors, caps = query["floors"][at], query["caps"][at]
        fits = (query["labels"][at][:, None] == row["labels"]) == same
        fits &= query["ids"][at][:, None] != row["ids"]
        left = np.flatnonzero(fits.any(0))
        for (query_mean, query_dev), (row_mean, row_dev) in zip(query["summaries"], row["summaries"]):
            middle, reach = query_mean[at] @ row_mean[left].T, query_dev[at] @ row_dev[left].T
            reach += 1e-9 * (np.abs(middle) + reach) + 1e-6
            within = (middle + reach >= floors.min(1)[:, None]) & (middle - reach <= caps.max(1)[:, None])
            left = left[(within & fits[:, left]).any(0)]
        scores = query["vectors"][at] @ row["vectors"][left].T
        for band in range(floors.shape[1]):
            open_ = fits[:, left] & (scores >= floors[:, band, None]) & (scores <= caps[:, band, None])
            for _ in range(most if len(left) else 0):
                best = np.where(open_, scores, -np.inf).argmax(1)
                found = np.flatnonzero(open_[np.arange(len(best)), best])
                if not len(found):
                    break
                hits = best[found]
                yield query["ids"][at][found], np.full(len(found), band), row["ids"][left[hits]], scores[found, hits]
                open_[found, hits] = False

    def unpacked(batch: pa.RecordBatch, side: str, i: int, names: Sequence[str]) -> dict:
        ids = np.frombuffer(batch[f"{side}_ids"][i].as_buffer(), np.int64)
        out = {"ids": ids, "labels": np.frombuffer(batch[f"{side}_labels"][i].as_buffer(), np.int64)}
        out |= {n: np.frombuffer(batch[f"{side}_{n}"][i].as_buffer(), np.float64).reshape(len(ids), -1) for n in names}
        return out | {"summaries": [_summaries(out["vectors"], n) for n in SEGMENTS]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["query_size"][i] != batch["row_size"][i]:
                    continue
                query = unpacked(batch, "query", i, ("vectors", "floors", "caps"))
                row = unpacked(batch, "row", i, ("vectors",))
                for a in range(0, len(query["ids"]), TILE):
                    for found in tile(query, row, slice(a, a + TILE)):
                        columns = [pa.array(c.astype(np.int64)) for c in found]
                        yield pa.RecordBatch.from_arrays(columns, ["query_id", "band", "id", "score"])

    return run


def packed(points: DataFrame, most: int, *extra: str) -> DataFrame:
    """Blocks of at most ``most`` rows, stored. Rows come into a block by a hash of their id and
    lie there by length and id, so that the first of equal scores has the smallest id."""
    spread = points.repartition(-(-points.count() // most) or 1, "id").select("id", F.col("label").cast("long"), "vector", *extra)
    ordered = spread.sortWithinPartitions(F.size("vector"), "id")
    schema = ", ".join([BLOCK, *[f"{c} binary" for c in extra]])
    return stored(ordered.mapInArrow(_packed(extra, most), schema), "negatives-blocks")


def best_matches(blocks: DataFrame, queries: DataFrame, same_label: bool, most: int) -> DataFrame:
    """(query_id, band, id, score): for each query and each of its score ranges the ``most`` rows
    with the highest scores in the range, ties by smaller id, among rows whose label is the same
    (or another), the query itself left out.

    ``queries`` has id, label, vector, floors and caps; both lists have one entry per range, and
    all queries have the same number of ranges. Both ends count as inside.
    """

    def compared(rows: DataFrame, asked: DataFrame) -> DataFrame:
        asking = packed(asked, QUERY_BLOCK, "floors", "caps")
        pairs = rows.select(*[F.col(c).alias(f"row_{c}") for c in rows.columns]).crossJoin(
            asking.select(*[F.col(c).alias(f"query_{c}") for c in asking.columns])
        )
        found = pairs.mapInArrow(_search(same_label, most), "query_id long, band long, id long, score long")
        order = Window.partitionBy("query_id", "band").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= most)

    first = compared(blocks.where(F.pmod(F.xxhash64("block"), F.lit(FIRST_SHARE)) == 0), queries)
    reached = first.where(F.col("rank") == most).groupBy("query_id").agg(F.map_from_entries(F.collect_list(F.struct("band", "score"))).alias("reached"))
    joined = queries.join(reached, queries["id"] == reached["query_id"], "left")
    raised = F.transform("floors", lambda x, i: F.greatest(x, F.coalesce(F.col("reached")[i.cast("long")].cast("double"), x)))
    return compared(blocks, stored(joined.withColumn("floors", raised).drop("query_id", "reached"), "negatives-queries"))


def mine(points: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives of the rows of ``points`` (id, label, vector) for which ``anchor`` holds.

    Scores are inner products, exact for whole components (sums below 2**53). The positives of an
    anchor are its best rows with the same label. For each of them the result has the best
    rows of other labels that score from ``low`` to ``high`` percent of the positive's score:
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). Anchors without
    positives, or positives without such negatives, give no rows, and so does an empty table.
    Vectors are only compared with vectors of the same length.
    """
    points = stored(points, "negatives-points")
    blocks, anchors = packed(points, ROW_BLOCK), points.where(anchor)
    anywhere = anchors.withColumns({"floors": F.array(F.lit(float("-inf"))), "caps": F.array(F.lit(float("inf")))})
    best = stored(best_matches(blocks, anywhere, True, positives), "negatives-positives")
    # An anchor asks for one range per positive; missing and negative scores give ranges that nothing meets.
    scores = F.map_from_entries(F.collect_list(F.struct("rank", "score")))
    asked = anchors.join(best.where("score >= 0").groupBy("query_id").agg(scores.alias("scores")), F.col("id") == F.col("query_id"))
    ranks = F.sequence(F.lit(1), F.lit(positives))
    floors = F.transform(ranks, lambda r: F.coalesce(F.ceil(F.col("scores")[r] * low / 100).cast("double"), F.lit(float("inf"))))
    caps = F.transform(ranks, lambda r: F.coalesce(F.floor(F.col("scores")[r] * high / 100).cast("double"), F.lit(float("-inf"))))
    found = best_matches(blocks, asked.select("id", "label", "vector", floors.alias("floors"), caps.alias("caps")), False, negatives)
    pairs = best.select("query_id", (F.col("rank") - 1).cast("long").alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["query_id", "band"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
