"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ergolab.llm.text import stored


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Add ``low``, the smallest of ``u`` and all its neighbours ``v``, to each pair."""
    lows = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(lows, "u").select("u", "v", F.least("u", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (src, dst) with the smallest node it can reach.

    Returns ``node, component``. A large-star step ties the larger neighbours of
    each node to its smallest one, a small-star step does so with the others;
    in turn they end in one star per component after a few rounds. Each step
    is a join with a pre-aggregated minimum, so no neighbour list is ever
    gathered. Pairs with a null, loops and repeated pairs have no effect on others:
    a node that is only linked with itself is its own component.
    """
    nodes = links.where("src IS NOT NULL AND dst IS NOT NULL")
    alone = nodes.where("src = dst").select(F.col("src").alias("u"), F.col("src").alias("v"))
    edges = nodes.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    edges = stored(edges.distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        down = _with_smallest(large.where("u <> v").distinct())
        small = down.select(F.col("v").alias("u"), F.col("low").alias("v")).union(down.select("u", F.col("low").alias("v")))
        edges = stored(small.where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("u"), "v")
    return edges.union(roots).union(alone).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))


def star_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Stars (node, centre) that join the same nodes as a matrix of links between two lists of ids.

    The centre is the smallest id of each set of nodes that the links join, so
    there is one pair per linked node however many links there are.
    """
    top = np.iinfo(np.int64).max
    left = np.where(linked.any(axis=1), rows, top)
    right = np.where(linked.any(axis=0), columns, top)
    while True:
        right = np.minimum(right, np.where(linked, left[:, None], top).min(axis=0, initial=top))
        lower = np.minimum(left, np.where(linked, right[None], top).min(axis=1, initial=top))
        if (lower == left).all():
            break
        left = lower
    pairs = np.stack([np.concatenate([rows, columns]), np.concatenate([left, right])], axis=1)
    return pairs[pairs[:, 1] < top]
