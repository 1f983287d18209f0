"""Near-duplicate vectors found through an inverted multi-index.

Each half of a vector has its own codebook, and the pairs of codes form a grid of
cells. A vector is stored in one cell and looks for partners in the cells around it,
nearest first, until nearly every partner at the least cosine would have been met.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.llm.components import connected_components, star_links
from ergolab.llm.text import read, small_side, stored

SAMPLE_ROWS = 10_000
ROWS_PER_CELL = 200
BLOCK_ROWS = 2_048
#: Share of the partners at the least cosine that a search must meet; closer ones are met more often.
RECALL = 0.999
TRIAL_ROWS = 4_000


def fit_codebook(points: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``points`` by k-means, started from evenly spread rows."""
    centres = points[np.linspace(0, len(points) - 1, codes).astype(int)]
    for _ in range(rounds):
        near = ((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)).argmin(axis=1)
        centres = np.array([points[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(codes)])
    return np.unique(centres, axis=0)


def reach(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Least squared distance from each point to the cell of each centre.

    A cell lies behind the plane midway between its centre and that of the point, so no
    vector in it is nearer than this plane.
    """
    squares = ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)
    own = squares.argmin(axis=1)
    apart = np.sqrt(((centres[own][:, None, :] - centres[None]) ** 2).sum(axis=2))
    behind = squares - squares[np.arange(len(points)), own][:, None]
    return np.where(apart > 0, behind / (2 * np.maximum(apart, 1e-300)), 0) ** 2


def nearest_cells(first: np.ndarray, second: np.ndarray, limit: float) -> list[tuple[int, int]]:
    """Multi-sequence traversal: grid cells by rising sum of two distances, up to ``limit``."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, out = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, []
    while heap:
        cost, i, j = heapq.heappop(heap)
        if cost > limit:
            break
        out.append((int(a[i]), int(b[j])))
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return out


def search_limit(points: np.ndarray, books: tuple[np.ndarray, np.ndarray], least: float, recall: float) -> float:
    """How far a traversal must go to meet the share ``recall`` of partners at the cosine ``least``.

    Each unit vector of ``points`` is turned by that angle in a random direction, which gives a
    partner whose cell is known; the answer is a quantile of the distances to these cells.
    """
    turn = np.random.default_rng(7).normal(size=points.shape)
    turn -= (turn * points).sum(axis=1)[:, None] * points
    turn /= np.maximum(np.linalg.norm(turn, axis=1), 1e-300)[:, None]
    partners, half = least * points + (1 - least**2) ** 0.5 * turn, points.shape[1] // 2
    far = np.zeros(len(points))
    for side, book in zip((slice(None, half), slice(half, None)), books):
        for at in range(0, len(points), 200):
            rows = slice(at, at + 200)
            home = ((partners[rows, side][:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
            far[rows] += reach(points[rows, side], book)[np.arange(len(home)), home]
    return float(np.quantile(far, recall, method="higher"))


def _compare(least: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        """Links between the searching and the stored vectors of a cell: a count for each
        searching one, and a star for each set of linked vectors."""
        asks = group["asks"].to_numpy()
        ids, vectors = group["vec_id"].to_numpy(), np.stack(group["unit"].to_numpy())
        ask, have = ids[asks], ids[~asks]
        linked = (vectors[asks] @ vectors[~asks].T >= least) & (ask[:, None] != have[None])
        stars = pd.DataFrame(star_links(linked, ask, have), columns=["vec_id", "other"]).assign(links=0)
        counts = pd.DataFrame({"vec_id": ask, "other": ask, "links": linked.sum(axis=1)})
        return pd.concat([stars, counts[counts["links"] > 0]])

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, recall: float = RECALL) -> DataFrame:
    """Links of every row of ``vectors`` (vec_id, embedding, label) with a cosine of ``least`` or more.

    Returns ``vec_id, n_links, component_id, kept``, one row per row of ``vectors``. Only
    vectors with the same label are compared. Null or zero vectors, vectors with a null or
    non-finite part, and rows without a label or id have no links. Repeated rows of one id count as one vector.
    The codebooks are fitted on at most 10,000 vectors; all vectors are stored and searched for.
    A link at the least cosine is met with probability ``recall`` from either side, and with 1 always.
    ``n_links`` counts the links that a vector met itself, and one if only others met it.
    """
    part = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(part, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select("vec_id", "label", part.alias("embedding"), norm.alias("norm"), F.size("embedding").alias("width"))
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND norm > 0 AND norm < double('inf')")
    units = usable.select("vec_id", "label", "width", F.transform("embedding", lambda x: x / F.col("norm")).alias("unit"))
    units = stored(units.dropDuplicates(["vec_id", "label", "unit"]), "units")
    empty = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = units.orderBy(F.xxhash64("vec_id"), "vec_id").select("unit").limit(SAMPLE_ROWS).collect()
    if not sample:
        return empty
    width = max(len(r[0]) for r in sample)
    points = np.array([r[0] for r in sample if len(r[0]) == width])
    codes = int(min(256, len(points), max(2, round((units.count() / ROWS_PER_CELL) ** 0.5))))
    books = fit_codebook(points[:, : width // 2], codes), fit_codebook(points[:, width // 2 :], codes)
    limit = 2 - 2 * least + 1e-9  # squared distance of two unit vectors at the least cosine
    if recall < 1:
        limit = min(limit, search_limit(points[:TRIAL_ROWS], books, least, recall))

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for unit in batch["unit"]:
                if len(unit) != width:  # a width that is rare has one cell for itself
                    found.append([-len(unit)])
                    continue
                near = [reach(half[None], book)[0] for half, book in zip((unit[: width // 2], unit[width // 2 :]), books)]
                found.append([i * 256 + j for i, j in nearest_cells(*near, limit)])
            yield batch.assign(cells=found)

    placed = stored(units.mapInPandas(cells, "vec_id long, label int, width int, unit array<double>, cells array<int>"), "cells")
    home = placed.select("vec_id", "label", "unit", F.col("cells")[0].alias("cell"), F.lit(False).alias("asks"))
    asking = placed.select("vec_id", "label", "unit", F.explode("cells").alias("cell"), F.lit(True).alias("asks"))
    both = home.union(asking)
    # A full cell is compared block by block: each stored block meets each searching block once.
    blocks = both.groupBy("label", "cell").agg(
        F.ceil(F.sum(F.when(F.col("asks"), 0).otherwise(1)) / BLOCK_ROWS).cast("int").alias("stored_blocks"),
        F.ceil(F.sum(F.when(F.col("asks"), 1).otherwise(0)) / BLOCK_ROWS).cast("int").alias("asking_blocks"),
    ).where("stored_blocks > 0")
    both = both.join(small_side(stored(blocks, "blocks")), ["label", "cell"])
    own = lambda n: F.array(F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    both = both.withColumn("a", F.explode(F.when(F.col("asks"), own("asking_blocks")).otherwise(every("asking_blocks"))))
    both = both.withColumn("b", F.explode(F.when(F.col("asks"), every("stored_blocks")).otherwise(own("stored_blocks"))))
    found = both.groupBy("label", "cell", "a", "b").applyInPandas(_compare(least), "vec_id long, other long, links long")
    found = stored(found, "vector_links")
    counts = found.groupBy(F.col("vec_id").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("src"), F.col("other").alias("dst")))
    linked = groups.join(counts, F.col("id") == F.col("node"), "left").select("node", "component", F.coalesce("links", F.lit(1)).alias("links"))
    result = vectors.select("vec_id").join(linked, F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all embeddings of the same label, at a cosine of 0.98."""
    return near_duplicate_vectors(read(spark, base_dir, "embeddings"))
