"""Forests and boosters grown from histograms.

Features are sorted into at most 64 bins once. A tree grows from the sums of
weights and targets per node, feature and bin, so rows are only ever read to add
up such histograms. Without a leaf limit a tree grows level by level; with one,
the leaf with the largest gain is split first.

Training rows are packed into blocks. Up to ``TASK_ROWS`` rows, every task takes the
blocks of a training set and grows some of the trees, or one whole booster. Beyond
that the blocks stay where they are: all fits grow in step, and each pass over
the blocks adds up the histograms that they ask for. The histograms of a tree are
joined in a task, which finds the best splits; only these reach the driver. Both ways
call the same code on the same rows, so the size does not change the trees.

Trees without a depth limit have about as many leaves as rows, and a forest of them may
outgrow any one process. :func:`held_out_errors` scores such forests where their trees
grow, and :func:`fit_stored_forest` writes the trees to a table, which also scores from there.
"""

from __future__ import annotations

import copy
import heapq
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ergolab.session import shared_root

BINS = 64
#: The borders of the bins come from all rows, or from so many drawn by a hash.
BORDER_ROWS = 1 << 16
#: Leading bits of a hash by which rows are counted.
HASH_BITS = 12
#: A task holds at most so many rows, about 100 bytes each while it grows trees.
TASK_ROWS = 1 << 20
#: Trees of a forest that one task grows, and nodes whose histograms one pass adds up for a fit.
TASK_TREES, PASS_NODES = 10, 1024
#: Rows of a block in passes, and how often stored predictions change before they are checkpointed.
BLOCK_ROWS, CHECKPOINT_EVERY = 1 << 18, 20
#: Nodes of all trees that the driver may hold, of the trees that one task scores with, and of a row in a table of trees.
DRIVER_NODES, SCORED_NODES, STORED_NODES = 1 << 22, 1 << 22, 1 << 15


@dataclass(frozen=True)
class TreeSpec:
    """Settings of a forest, or of a booster if it has a ``rate``.

    ``depth`` and ``leaves`` may be None for no limit. A node is split if it has at least
    ``min_split`` rows and both sides keep ``min_leaf``. ``feature_share`` is the
    share of the features that each split may choose from, or "sqrt". A forest
    draws ``row_share`` of the rows for each tree with replacement, a booster without.
    """

    trees: int
    depth: int | None = None
    rate: float | None = None
    leaves: int | None = None
    min_leaf: int = 1
    min_split: int = 2
    row_share: float = 1.0
    feature_share: float | str = 1.0
    seed: int = 42
    label: str = "calories"

    def drawn_features(self, n: int) -> int:
        share = n**0.5 / n if self.feature_share == "sqrt" else float(self.feature_share)
        return min(max(round(share * n), 1), n)

    def most_nodes(self, rows: int) -> int:
        """Nodes that all trees together may have if they grow from so many rows."""
        leaves = min(rows // self.min_leaf + 1, self.leaves or rows + 1, 2 ** min(self.depth or 60, 60))
        return 2 * leaves * self.trees

    def row_weights(self, keys: np.ndarray, tree: int) -> np.ndarray:
        """How often each row counts in a tree; it depends on the values of the row and the tree alone."""
        if self.rate is not None and self.row_share >= 1:
            return np.ones(len(keys))
        x = keys ^ np.uint64(((self.seed << 20) + tree) * 0x9E3779B97F4A7C15 % (1 << 64))
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
        drawn = (x >> np.uint64(11)) / float(1 << 53)
        if self.rate is not None:
            return (drawn < self.row_share).astype(float)
        steps = np.cumsum([np.exp(-self.row_share), *np.exp(-self.row_share) * np.cumprod(self.row_share / np.arange(1, 16))])
        return np.searchsorted(steps, drawn, side="right").astype(float)


@dataclass
class Tree:
    """Nodes as arrays: a row goes to ``left`` if its bin of ``feature`` is at most ``cut``, else to the node after."""

    number: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def descend(self, x: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Node that each row of bins ends in, from the root or from the nodes ``at``."""
        at = np.zeros(len(x), np.int32) if at is None else at
        cells, features = x.ravel(), x.shape[1]
        moving = np.flatnonzero(self.left.take(at) >= 0)
        while len(moving):
            node = at.take(moving)
            value = cells.take(moving * features + self.feature.take(node))
            node = self.left.take(node) + (value > self.cut.take(node))
            at[moving] = node
            moving = moving[self.left.take(node) >= 0]
        return at


class GrowingTree(Tree):
    """A tree that asks for the histograms of its ``open`` nodes until none is left."""

    def __init__(self, spec: TreeSpec, number: int):
        super().__init__(number, *[np.full(1, v, t) for v, t in ((-1, np.int16), (0, np.uint8), (-1, np.int32), (0, float), (0, float))])
        #: Nodes whose histograms are still needed, and the level that they belong to.
        self.spec, self.open, self.level = spec, np.zeros(1, np.int32), np.zeros(1, np.int32)
        self.depth, self.weight = np.zeros(1, np.int32), np.zeros(1)
        #: Weight and value of the left side of the best split of each node.
        self.part = np.zeros((1, 2))

    def asked(self) -> np.ndarray:
        """Open nodes whose histograms come next."""
        return self.open[:PASS_NODES]

    def best_splits(self, sums: np.ndarray) -> np.ndarray:
        """From the sums (weight or target, asked node, feature, bin), a row for each asked node: its weight,
        value, gain, feature and cut, and the weight and value of the left side."""
        nodes = self.asked()
        _, n, features, bins = sums.shape
        known_weight, known_value = self.weight[nodes], self.value[nodes]
        if not self.weight[0]:
            whole, total = sums[:, 0, 0].sum(1)
            known_weight, known_value = np.array([whole]), np.array([total / whole if whole else 0.0])
        whole_weight = known_weight[:, None, None]
        whole_sum = whole_weight * known_value[:, None, None]
        weight, total = sums.cumsum(3)
        rest = whole_weight - weight
        fits = (weight >= self.spec.min_leaf) & (rest >= self.spec.min_leaf)
        drawn = self.spec.drawn_features(features)
        if drawn < features:
            order = np.random.RandomState([self.spec.seed, self.number, int(nodes[0])]).random_sample((n, features)).argsort(1)
            fits &= (order.argsort(1) < drawn)[:, :, None]
        other = whole_sum - total
        gain = total * total
        gain /= np.maximum(weight, 1e-9)
        other *= other
        other /= np.maximum(rest, 1e-9, out=rest)
        gain += other
        gain[~fits] = 0
        gain = gain.reshape(n, -1)
        best, rows = gain.argmax(1), np.arange(n)
        before = (whole_sum**2 / np.maximum(whole_weight, 1)).ravel()
        gained = gain[rows, best] - before
        gained = np.where(gained > 1e-10 * before, gained, 0.0)
        left = weight.reshape(n, -1)[rows, best]
        left_value = total.reshape(n, -1)[rows, best] / np.maximum(left, 1e-9)
        return np.column_stack([known_weight, known_value, gained, best // bins, best % bins, left, left_value])

    def take(self, splits: np.ndarray) -> None:
        """Take the best splits of the first open nodes; once a level is complete, split it."""
        nodes = self.open[: len(splits)]
        self.weight[nodes], self.value[nodes], self.gain[nodes], self.feature[nodes], self.cut[nodes] = splits.T[:5]
        self.part[nodes] = splits[:, 5:]
        self.open = self.open[len(splits) :]
        while not len(self.open):
            picked = self._picked()
            new = picked[self.left[picked] < 0]
            if not len(new):
                break
            self._split(new)
        if len(self.open):
            return
        if self.spec.leaves:  # splits that were tried but not picked are undone
            self.left[np.setdiff1d(np.flatnonzero(self.left >= 0), picked)] = -1

    def _picked(self) -> np.ndarray:
        """Nodes to split: all that gain, or with a leaf limit those with the largest gain first."""
        if not self.spec.leaves:
            return self.level[self.gain[self.level] > 0]
        picked, ready = [], [(-self.gain[0], 0)]
        while ready and len(picked) < self.spec.leaves - 1:
            gain, node = heapq.heappop(ready)
            if not gain:
                break
            picked.append(node)
            if self.left[node] >= 0:
                for child in (self.left[node], self.left[node] + 1):
                    heapq.heappush(ready, (-self.gain[child], int(child)))
        return np.array(picked, np.int32)

    def _split(self, nodes: np.ndarray) -> None:
        first = len(self.left)
        self.left[nodes] = first + 2 * np.arange(len(nodes))
        weight, value = self.part[nodes].T
        rest = self.weight[nodes] - weight
        other = (self.weight[nodes] * self.value[nodes] - weight * value) / rest
        n = 2 * len(nodes)
        self.weight = np.append(self.weight, np.column_stack([weight, rest]))
        self.value = np.append(self.value, np.column_stack([value, other]))
        self.depth = np.append(self.depth, np.repeat(self.depth[nodes] + 1, 2))
        self.feature, self.cut = np.append(self.feature, np.full(n, -1, np.int16)), np.append(self.cut, np.zeros(n, np.uint8))
        self.left, self.gain = np.append(self.left, np.full(n, -1, np.int32)), np.append(self.gain, np.zeros(n))
        self.part = np.append(self.part, np.zeros((n, 2)), axis=0)
        added = np.arange(first, first + n, dtype=np.int32)
        large = self.weight[added] >= max(self.spec.min_split, 2 * self.spec.min_leaf)
        self.open = self.level = added[large & (self.depth[added] < (self.spec.depth or 1 << 20))]

    def finished(self, base: float) -> Tree:
        inner = self.left >= 0
        return Tree(self.number, self.feature, self.cut, self.left, self.value - base, np.where(inner, self.gain, 0.0))


class Fit:
    """A forest or booster while it grows. A booster starts from the mean that its first tree finds."""

    def __init__(self, spec: TreeSpec, numbers: Sequence[int] | None = None):
        self.spec, self.trees, self.base = spec, [], 0.0
        numbers = range(spec.trees) if numbers is None else numbers
        self.growing = [GrowingTree(spec, n) for n in (numbers if spec.rate is None else [0])]

    def asking(self) -> list[GrowingTree]:
        """Trees whose open nodes are added up next; at least one, then as many as a pass may hold."""
        nodes = np.cumsum([len(g.asked()) for g in self.growing])
        return self.growing[: max(int(np.searchsorted(nodes, PASS_NODES, side="right")), 1)]

    def take(self, splits: Sequence[np.ndarray]) -> None:
        """Take the best splits of every tree that was asking."""
        for tree, s in zip(self.asking(), splits):
            tree.take(s)
        done, self.growing = [g for g in self.growing if not len(g.open)], [g for g in self.growing if len(g.open)]
        if self.spec.rate is not None and done and not self.trees:
            self.base = float(done[0].value[0])
        self.trees += [g.finished(self.base if self.spec.rate is not None and not self.trees else 0.0) for g in done]
        if self.spec.rate is not None and done and len(self.trees) < self.spec.trees:
            self.growing = [GrowingTree(self.spec, len(self.trees))]

    def unsettled(self, done: int) -> Fit:
        """What a pass needs: the trees that ask, and of a booster the trees after the first ``done``."""
        out = copy.copy(self)
        out.growing = self.asking()
        out.trees = [None] * done + self.trees[done:] if self.spec.rate is not None else []
        return out


@dataclass
class Block:
    """Some training rows: bins, labels, hashes of the rows and which fits use them."""

    x: np.ndarray
    y: np.ndarray
    keys: np.ndarray
    used: np.ndarray
    #: Per fit the number of trees in its stored predictions, and these.
    predicted: dict[int, tuple[int, np.ndarray]] = field(default_factory=dict)
    places: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    #: Weights of the rows in the trees that still grow, drawn once.
    weights: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def forget(self) -> None:
        """Drop all that belongs to the fits so far."""
        for known in (self.predicted, self.places, self.weights):
            known.clear()

    @cached_property
    def columns(self) -> np.ndarray:
        return np.ascontiguousarray(self.x.T)

    def weight(self, i: int, fit: Fit, tree: GrowingTree) -> np.ndarray:
        if (i, tree.number) not in self.weights:
            if fit.spec.rate is not None:
                self.weights.clear()  # the tree before is finished
            self.weights[i, tree.number] = (fit.spec.row_weights(self.keys, tree.number) * self.used[:, i]).astype(np.uint8)
        return self.weights[i, tree.number]

    def predictions(self, i: int, fit: Fit) -> np.ndarray:
        done, out = self.predicted.get(i, (0, np.zeros(len(self.y))))
        for n, tree in enumerate(fit.trees[done:], done):
            at = self.places.pop((i, n), None)  # with a leaf limit it may lie below a leaf of the finished tree
            out = out + (0.0 if n else fit.base) + fit.spec.rate * tree.value[tree.descend(self.x, None if fit.spec.leaves else at)]
        self.predicted[i] = len(fit.trees), out
        return out

    def sums(self, i: int, fit: Fit) -> list[np.ndarray]:
        """Histograms for the trees that ``fit`` asks for."""
        target = self.y if fit.spec.rate is None else self.y - self.predictions(i, fit)
        features, out = self.x.shape[1], []
        for tree in fit.asking():
            at = self.places[i, tree.number] = tree.descend(self.x, self.places.get((i, tree.number)))
            slots = np.full(len(tree.left), -1, np.int64)
            slots[tree.asked()] = np.arange(len(tree.asked()))
            weight, slot = self.weight(i, fit, tree), slots[at]
            rows = np.flatnonzero((slot >= 0) & (weight > 0))
            first, weight = slot[rows] * BINS, weight[rows].astype(float)
            total, size = weight * target[rows], len(tree.asked()) * BINS
            both, step = np.zeros((2, features, size)), max(1 << 13, 4 * size)
            for start in range(0, len(rows), step):  # few enough rows for the processor's cache
                part = slice(start, start + step)
                for f, column in enumerate(self.columns):
                    cells = first[part] + column[rows[part]]
                    both[0, f] += np.bincount(cells, weight[part], size)
                    both[1, f] += np.bincount(cells, total[part], size)
            out.append(np.ascontiguousarray(both.reshape(2, features, -1, BINS).swapaxes(1, 2)))
        return out

    def splits_of_small_nodes(self, i: int, fit: Fit, tree: GrowingTree) -> np.ndarray:
        """What :meth:`GrowingTree.best_splits` finds, for all open nodes. Only bins that hold rows are
        looked at, which is much less work once most nodes have fewer rows than bins."""
        at = self.places[i, tree.number] = tree.descend(self.x, self.places.get((i, tree.number)))
        nodes, slots = tree.open, np.full(len(tree.left), -1, np.int64)
        slots[nodes] = np.arange(len(nodes))
        weight, slot = self.weight(i, fit, tree), slots[at]
        rows = np.flatnonzero((slot >= 0) & (weight > 0))
        weight, slot = weight[rows].astype(float), slot[rows]
        total, first, bits = weight * self.y[rows], slot * BINS, len(rows).bit_length()
        whole, value = tree.weight[nodes], tree.value[nodes]
        whole_sum, best, found = whole * value, np.zeros(len(nodes)), np.zeros((4, len(nodes)))
        for f, column in enumerate(self.columns):
            key = np.sort(((first + column[rows]) << bits) | np.arange(len(rows)))
            order, cell = key & ((1 << bits) - 1), key >> bits
            new = np.append(True, cell[1:] != cell[:-1])
            cells, cell = np.cumsum(new) - 1, cell[new]
            left, part = np.bincount(cells, weight[order]), np.bincount(cells, total[order])
            node = cell // BINS
            start = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            length = np.diff(np.append(start, len(node)))
            last, more = start, length - 1
            while len(last := last[more > 0] + 1):  # sums over the bins of each node so far
                more = more[more > 0] - 1
                left[last] += left[last - 1]
                part[last] += part[last - 1]
            rest, other = whole[node] - left, whole_sum[node] - part
            gain = part * part / np.maximum(left, 1e-9) + other * other / np.maximum(rest, 1e-9)
            gain[(left < fit.spec.min_leaf) | (rest < fit.spec.min_leaf)] = 0
            top = np.maximum.reduceat(gain, start)
            equal = np.flatnonzero(gain == np.repeat(top, length))
            better = np.flatnonzero(top > best)
            pick = equal[np.searchsorted(equal, start[better])]
            best[better] = top[better]
            found[:, better] = np.full(len(pick), f), cell[pick] % BINS, left[pick], part[pick] / np.maximum(left[pick], 1e-9)
        before = whole_sum**2 / np.maximum(whole, 1)
        gained = best - before
        return np.column_stack([whole, value, np.where(gained > 1e-10 * before, gained, 0.0), *found])

    def packed(self) -> bytes:
        return pickle.dumps(Block(self.x, self.y, self.keys, self.used, self.predicted))


def joined_blocks(blocks: Sequence[Block]) -> Block:
    """One block with all rows, in an order that does not depend on how they were spread."""
    x, y, keys, used = (np.concatenate([getattr(b, n) for b in blocks]) for n in ("x", "y", "keys", "used"))
    order = np.lexsort((y, keys))
    return Block(x[order], y[order], keys[order], used[order])


@dataclass
class TreeModel:
    """Fitted trees over named feature columns."""

    features: list[str]
    borders: list[np.ndarray]
    spec: TreeSpec
    base: float
    trees: list[Tree]

    def predict(self, values: np.ndarray) -> np.ndarray:
        x, total = binned(values, self.borders), np.zeros(len(values))
        for tree in self.trees:
            total += tree.value[tree.descend(x)]
        return total / max(len(self.trees), 1) if self.spec.rate is None else self.base + self.spec.rate * total

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        @F.pandas_udf(T.DoubleType())
        def predict(*columns: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.column_stack([c.to_numpy(dtype=float) for c in columns])))

        return df.withColumn(output, predict(*[F.col(f).cast("double") for f in self.features]))

    def importances(self) -> np.ndarray:
        """Share of each feature in the gain of a tree, on average over the trees."""
        shares = np.zeros(len(self.features))
        for tree in self.trees:
            inner = tree.left >= 0
            if inner.any():
                shares += np.bincount(tree.feature[inner], tree.gain[inner], len(shares)) / tree.gain[inner].sum()
        return shares / max(shares.sum(), 1e-300)


NODES = "number int, feature array<int>, cut array<int>, left array<int>, value array<double>, gain array<double>"


def save_trees(model: TreeModel, path: str) -> dict:
    """Write the trees as a table, one row each, to a new folder; returns all else that the model needs."""
    rows = [(t.number, *[getattr(t, c).tolist() for c in ("feature", "cut", "left", "value", "gain")]) for t in model.trees]
    SparkSession.active().createDataFrame(rows, NODES).coalesce(1).write.parquet(path)
    return {"features": model.features, "borders": [b.tolist() for b in model.borders], "spec": asdict(model.spec), "base": model.base}


def load_trees(entry: dict, path: str) -> TreeModel:
    """The model that :func:`save_trees` wrote to ``path``."""
    rows = SparkSession.active().read.schema(NODES).parquet(path).orderBy("number").collect()
    types = {"feature": np.int16, "cut": np.uint8, "left": np.int32, "value": float, "gain": float}
    trees = [Tree(r["number"], **{c: np.array(r[c], t) for c, t in types.items()}) for r in rows]
    borders = [np.array(b, float) for b in entry["borders"]]
    return TreeModel(list(entry["features"]), borders, TreeSpec(**entry["spec"]), entry["base"], trees)


def binned(values: np.ndarray, borders: Sequence[np.ndarray]) -> np.ndarray:
    """Bin of each value; a missing one belongs to the last bin."""
    return np.column_stack([np.searchsorted(b, values[:, i]) for i, b in enumerate(borders)]).astype(np.uint8)


def _first_by_hash(rows: DataFrame, features: Sequence[str]) -> pd.DataFrame:
    """The ``BORDER_ROWS`` rows with the smallest hashes, equal ones as one row with their number in ``copies``.

    Rows are counted by ranges of the hash first, so that only those of the first ranges leave their tasks.
    """
    hashed = rows.select(*features, F.xxhash64(*features).alias("hash"))
    place = F.shiftright("hash", 64 - HASH_BITS)
    counts = hashed.groupBy(place.alias("place")).count().toPandas().sort_values("place")
    if counts.empty:
        return pd.DataFrame(columns=[*features, "hash", "copies"])
    last = min(int(np.searchsorted(counts["count"].cumsum(), BORDER_ROWS)), len(counts) - 1)
    first = hashed.where(place <= int(counts["place"].iloc[last])).groupBy("hash", *features).agg(F.count(F.lit(1)).alias("copies"))
    drawn = first.toPandas().sort_values(["hash", *features], na_position="first")
    before = drawn["copies"].cumsum() - drawn["copies"]
    drawn["copies"] = np.minimum(drawn["copies"], BORDER_ROWS - before)
    return drawn[drawn["copies"] > 0]


def find_borders(rows: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Upper borders of all bins but the last: midway between values, spread evenly over the rows.
    If values are missing, the last bin is theirs alone."""
    drawn = _first_by_hash(rows, features)
    borders = []
    for f in features:
        filled = drawn[drawn[f].notna()]
        values, at = np.unique(filled[f].to_numpy(dtype=float), return_inverse=True)
        counts = np.bincount(at, filled["copies"], len(values))
        middles = (values[:-1] + values[1:]) / 2
        bins = BINS - bool(drawn[f].isna().any() and len(values))
        if len(middles) >= bins:
            even = np.arange(1, bins) * counts.sum() / bins
            middles = middles[np.unique(np.minimum(np.searchsorted(np.cumsum(counts), even), len(middles) - 1))]
        borders.append(middles if bins == BINS else np.append(middles, values[-1]))
    return borders


@contextmanager
def _packed_rows(rows: DataFrame, features: Sequence[str], label: str, wanted: Sequence[Column], learned: Column | None = None):
    """(borders of the bins, blocks with all rows that have a label, number of these rows). The columns ``wanted`` say
    which rows a fit uses; the borders come from the rows for which ``learned`` holds (None: from all)."""
    rows = rows.where(F.col(label).isNotNull() & ~F.isnan(F.col(label).cast("double")))
    values = [F.col(c).cast("double") for c in [*features, label]]
    rows = rows.select(
        *[v.alias(f"x{i}") for i, v in enumerate(values[:-1])],
        values[-1].alias("y"),
        F.xxhash64(*values).alias("key"),
        F.array(*[F.coalesce(w, F.lit(False)) for w in wanted]).alias("used"),
        F.coalesce(F.lit(True) if learned is None else learned, F.lit(False)).alias("learned"),
    )
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)  # read for the borders and for the blocks
    names = [f"x{i}" for i in range(len(features))]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch[n].to_numpy(zero_copy_only=False) for n in names])
            used = batch["used"].flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
            keys = batch["key"].to_numpy().astype(np.uint64)
            block = Block(binned(values, borders), batch["y"].to_numpy(), keys, used)
            yield pa.RecordBatch.from_arrays([pa.array([len(values)]), pa.array([block.packed()], pa.binary())], ["n", "block"])

    blocks = None
    try:
        borders = find_borders(rows.where("learned"), names)
        blocks = rows.drop("learned").mapInArrow(pack, "n long, block binary").persist(StorageLevel.MEMORY_AND_DISK)
        n = blocks.agg(F.sum("n")).first()[0] or 0
        rows.unpersist()
        yield borders, blocks, n
    finally:
        for stored in (rows, blocks):
            if stored is not None:
                stored.unpersist()


def fit_trees(rows: DataFrame, features: Sequence[str], fits: Sequence[tuple[TreeSpec, Column | None]]) -> list[TreeModel]:
    """Fit all settings at once, each on the rows for which its condition holds (None: on all).

    All fits share one label column and one set of bins. Rows without a label are not used.
    """
    specs, wanted = [spec for spec, _ in fits], [F.lit(True) if condition is None else condition for _, condition in fits]
    with _packed_rows(rows, features, specs[0].label, wanted) as (borders, blocks, n):
        grown = _grown_in_tasks(blocks, specs) if n <= TASK_ROWS else _grown_in_passes(blocks, specs)
    return [TreeModel(list(features), borders, spec, base, trees) for spec, (base, trees) in zip(specs, grown)]


def held_out_errors(rows: DataFrame, features: Sequence[str], fits: Sequence[tuple[TreeSpec, Column, Column]]) -> list[dict]:
    """r2, mae and mse of forests, each as (settings, condition of the rows that it learns from, of those that it is scored on).

    The tasks that grow the trees also score with them and send on only the predictions. A task
    holds all rows, so there may be at most ``TASK_ROWS``.
    """
    specs, learned = [spec for spec, _, _ in fits], [F.coalesce(condition, F.lit(False)) for _, condition, _ in fits]

    def score(block: Block, i: int, trees: Iterator[Tree]) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        held = block.used[:, len(specs) + i]
        x, total = block.x[held], np.zeros(held.sum())
        for tree in trees:
            total += tree.value[tree.descend(x)]
        yield i, (total, block.y[held])

    def errors(i: int, total: np.ndarray, y: np.ndarray) -> dict:
        error, spread = y - total / specs[i].trees, ((y - y.mean()) ** 2).sum() if len(y) else 0.0
        unexplained = (error**2).sum()
        r2 = 1 - unexplained / spread if spread else float(not unexplained)
        return {"n": len(y), "r2": float(r2), "mae": float(np.abs(error).mean()), "mse": float((error**2).mean())}

    wanted = [*learned, *[condition for _, _, condition in fits]]
    with _packed_rows(rows, features, specs[0].label, wanted, F.greatest(*learned, F.lit(False))) as (_, blocks, _):
        # Every task has the rows in the same order, so predictions of different trees can be added up.
        sums = _forests_in_tasks(blocks, specs, score).reduceByKey(lambda a, b: (a[0] + b[0], a[1]), len(specs))
        found = dict(sums.map(lambda s: (s[0], errors(s[0], *s[1]))).collect())
    return [found[i] for i in range(len(specs))]


@dataclass
class StoredForest:
    """A forest whose trees are a table, as no process may be able to hold them all."""

    features: list[str]
    borders: list[np.ndarray]
    trees: int
    #: Nodes of all trees.
    nodes: int
    path: str

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the prediction. Each task scores with some of the trees, every combination of bins once."""
        borders, groups = self.borders, min(-(-self.nodes // SCORED_NODES), self.trees)

        @F.pandas_udf(T.BinaryType())
        def bins(*columns: pd.Series) -> pd.Series:
            return pd.Series([x.tobytes() for x in binned(np.column_stack([c.to_numpy(dtype=float) for c in columns]), borders)])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """The trees of a group come first, then the rows to score."""
            group, parts, trees = None, {}, []
            for batch in batches:
                own, numbers = batch["group"].to_numpy(), batch["number"].to_numpy(zero_copy_only=False)
                for g in np.unique(own):
                    if g != group:
                        group, parts, trees = g, {}, []
                    here = np.flatnonzero(own == g)
                    is_row = np.isnan(numbers[here].astype(float))
                    for at in here[~is_row]:
                        parts.setdefault(int(numbers[at]), []).append(batch["data"][int(at)].as_py())
                    rows = here[is_row]
                    if not len(rows):
                        continue
                    if parts:
                        trees, parts = [unpacked_tree(n, p) for n, p in parts.items()], {}
                    data = batch["data"].take(pa.array(rows))
                    x = np.frombuffer(b"".join(data.to_pylist()), np.uint8).reshape(len(rows), -1)
                    total = sum((tree.value[tree.descend(x)] for tree in trees), np.zeros(len(x)))
                    yield pa.RecordBatch.from_arrays([data, pa.array(total)], ["_bins", "part"])

        keyed = df.withColumn("_bins", bins(*[F.col(f).cast("double") for f in self.features]))
        rows = keyed.select("_bins").distinct().select(
            F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(None).cast("int").alias("number"), F.lit(0).alias("place"), F.col("_bins").alias("data")
        )
        trees = df.sparkSession.read.schema(STORED).parquet(self.path).select((F.col("number") % groups).alias("group"), "number", "place", "data")
        dealt = trees.unionByName(rows).repartition(4 * groups, "group").sortWithinPartitions("group", F.col("number").asc_nulls_last(), "place")
        scored = dealt.mapInArrow(score, "_bins binary, part double").groupBy("_bins").agg((F.sum("part") / self.trees).alias(output))
        return keyed.drop(output).join(scored, "_bins", "left").drop("_bins")

    def save(self, path: str) -> dict:
        """Copy the trees to a new folder; returns all that :meth:`load` needs."""
        SparkSession.active().read.schema(STORED).parquet(self.path).write.parquet(path)
        return {"features": self.features, "borders": [b.tolist() for b in self.borders], "trees": self.trees, "nodes": self.nodes, "path": path}

    @classmethod
    def load(cls, entry: dict) -> StoredForest:
        borders = [np.array(b, float) for b in entry["borders"]]
        return cls(list(entry["features"]), borders, entry["trees"], entry["nodes"], entry["path"])


STORED = "number int, place int, nodes int, data binary"
NODE = np.dtype([("feature", "<i2"), ("cut", "u1"), ("left", "<i4"), ("value", "<f8")])


def packed_tree(tree: Tree) -> Iterator[tuple[int, int, int, bytes]]:
    """Rows of ``STORED``, each with some of the nodes."""
    nodes = np.empty(len(tree.left), NODE)
    for name in NODE.names:
        nodes[name] = getattr(tree, name)
    for place, first in enumerate(range(0, len(nodes), STORED_NODES)):
        part = nodes[first : first + STORED_NODES]
        yield tree.number, place, len(part), part.tobytes()


def unpacked_tree(number: int, parts: Sequence[bytes]) -> Tree:
    nodes = np.frombuffer(b"".join(parts), NODE)
    return Tree(number, *[np.ascontiguousarray(nodes[name]) for name in NODE.names], np.zeros(0))


def fit_stored_forest(rows: DataFrame, features: Sequence[str], spec: TreeSpec, path: str) -> StoredForest:
    """Fit a forest on at most ``TASK_ROWS`` rows and write its trees to a new folder, from the tasks that grow them."""
    with _packed_rows(rows, features, spec.label, [F.lit(True)]) as (borders, blocks, _):
        trees = _forests_in_tasks(blocks, [spec], lambda block, i, trees: (row for tree in trees for row in packed_tree(tree)))
        rows.sparkSession.createDataFrame(trees, STORED).write.parquet(path)
    nodes = rows.sparkSession.read.schema(STORED).parquet(path).agg(F.sum("nodes")).first()[0]
    return StoredForest(list(features), borders, spec.trees, nodes, path)


def _dealt_blocks(blocks: DataFrame, specs: Sequence[TreeSpec], work: Callable[[Block, int, range | None], Iterator]) -> RDD:
    """Send the blocks once to each of a few tasks, which share out the work: boosters, and a few trees of a forest at a time."""
    units = [(i, range(a, min(a + TASK_TREES, s.trees)) if s.rate is None else None) for i, s in enumerate(specs) for a in range(0, s.trees if s.rate is None else 1, TASK_TREES)]
    levels = lambda i, numbers: (specs[i].trees if numbers is None else len(numbers)) * min(specs[i].depth or 30, specs[i].leaves or 30, 30)
    loads = [(0, n, []) for n in range(min(len(units), blocks.sparkSession.sparkContext.defaultParallelism))]
    for unit in sorted(units, key=lambda u: -levels(*u)):  # the longest first, each to the task with the least work
        load, n, own = heapq.heappop(loads)
        heapq.heappush(loads, (load + levels(*unit), n, [*own, unit]))
    shares = {n: own for _, n, own in loads}

    def run(dealt: Iterator[tuple[int, bytes]]) -> Iterator:
        held: dict[int, list[Block]] = {}
        for n, block in dealt:
            held.setdefault(n, []).append(pickle.loads(block))
        for n in list(held):
            block = joined_blocks(held.pop(n))
            for i, numbers in shares[n]:
                yield from work(block, i, numbers)
                block.forget()

    dealt = blocks.select("block").rdd.flatMap(lambda r: [(n, bytes(r["block"])) for n in shares])
    return dealt.partitionBy(len(shares), int).mapPartitions(run)


def _grow(block: Block, i: int, fit: Fit) -> Fit:
    while fit.growing:
        tree = fit.growing[0]
        plain = fit.spec.rate is None and not fit.spec.leaves and fit.spec.feature_share == 1
        if plain and 0 < tree.weight[tree.open].sum() < len(tree.open) * BINS:
            fit.take([block.splits_of_small_nodes(i, fit, tree)])
        else:
            fit.take([tree.best_splits(s) for tree, s in zip(fit.asking(), block.sums(i, fit))])
    return fit


def _grown_trees(block: Block, i: int, spec: TreeSpec, numbers: range) -> Iterator[Tree]:
    """Some trees of a forest, one after the other."""
    for number in numbers:
        yield from _grow(block, i, Fit(spec, [number])).trees
        block.forget()


def _grown_in_tasks(blocks: DataFrame, specs: Sequence[TreeSpec]) -> list[tuple[float, list[Tree]]]:
    def work(block: Block, i: int, numbers: range | None) -> Iterator[tuple[int, int, float, list[Tree]]]:
        if numbers:
            yield i, numbers[0], 0.0, list(_grown_trees(block, i, specs[i], numbers))
        else:
            fit = _grow(block, i, Fit(specs[i]))
            yield i, 0, fit.base, fit.trees

    out: list[tuple[float, list[Tree]]] = [(0.0, []) for _ in specs]
    for i, _, base, trees in sorted(_dealt_blocks(blocks, specs, work).collect(), key=lambda found: found[:2]):
        out[i] = base, out[i][1] + trees
    return out


def _forests_in_tasks(blocks: DataFrame, specs: Sequence[TreeSpec], use: Callable[[Block, int, Iterator[Tree]], Iterator]) -> RDD:
    """What ``use`` makes of the trees of each forest, in the tasks that grow them."""
    return _dealt_blocks(blocks, specs, lambda block, i, numbers: use(block, i, _grown_trees(block, i, specs[i], numbers)))


def _grown_in_passes(blocks: DataFrame, specs: Sequence[TreeSpec]) -> list[tuple[float, list[Tree]]]:
    """Grow all fits in step: each pass adds up the histograms that they ask for."""
    shared_root(blocks.sparkSession)
    fits, settled, changes = [Fit(s) for s in specs], [0] * len(specs), 0
    slots, count = blocks.sparkSession.sparkContext.defaultParallelism, blocks.count()
    # The same work for every core in each of the many passes, and at most 100 small blocks to a part.
    dealt = blocks.select("block").repartition(max(min(count, slots), -(-count // 100))).rdd
    data = dealt.map(lambda r: bytes(r["block"])).mapPartitions(_large_blocks).persist(StorageLevel.MEMORY_AND_DISK)
    while any(f.growing for f in fits):
        live, old = {i: fits[i].unsettled(settled[i]) for i in _served(fits)}, None
        boosters = {i: f for i, f in live.items() if f.spec.rate is not None}
        if boosters and sum(len(f.trees) - settled[i] for i, f in boosters.items()) >= len(boosters):
            # The next pass stores the predictions of the new trees with the rows.
            data, old = data.map(lambda b, fits=boosters: _settled(b, fits)).persist(StorageLevel.MEMORY_AND_DISK), data
            changes += 1
            if changes % CHECKPOINT_EVERY == 0:
                data.checkpoint()
            for i, f in boosters.items():
                settled[i] = len(f.trees)
                live[i] = fits[i].unsettled(settled[i])
        asking = [(i, tree) for i, f in live.items() for tree in f.growing]
        sums = data.flatMap(lambda b, live=live: _sums(b, live)).reduceByKey(np.add, min(len(asking), slots), int)
        found = dict(sums.map(lambda s, asking=asking: (s[0], asking[s[0]][1].best_splits(s[1]))).collect())
        if old is not None:
            old.unpersist()
        splits: dict[int, list[np.ndarray]] = {}
        for n, (i, _) in enumerate(asking):
            splits.setdefault(i, []).append(found[n])
        for i, s in splits.items():
            fits[i].take(s)
    data.unpersist()
    return [(f.base, sorted(f.trees, key=lambda t: t.number)) for f in fits]


def _served(fits: Sequence[Fit]) -> list[int]:
    """Fits that take part in the next pass: all boosters, whose trees wait for each other, and as many
    forests as ask for ``PASS_NODES`` nodes together, at least one."""
    growing = [i for i, f in enumerate(fits) if f.growing]
    forests = [i for i in growing if fits[i].spec.rate is None]
    nodes = np.cumsum([sum(len(tree.asked()) for tree in fits[i].asking()) for i in forests])
    return [i for i in growing if i not in forests] + forests[: max(int(np.searchsorted(nodes, PASS_NODES, side="right")), 1)]


def _large_blocks(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """The same rows in blocks of about ``BLOCK_ROWS``, so that few histograms are made for many rows."""
    held: list[Block] = []
    for b in blocks:
        held.append(pickle.loads(b))
        if sum(len(h.y) for h in held) >= BLOCK_ROWS:
            yield joined_blocks(held).packed()
            held = []
    if held:
        yield joined_blocks(held).packed()


def _sums(block: bytes, live: dict[int, Fit]) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the asking tree, its histograms)"""
    rows = pickle.loads(block)
    return enumerate(s for i, fit in live.items() for s in rows.sums(i, fit))


def _settled(block: bytes, boosters: dict[int, Fit]) -> bytes:
    """The block with the predictions of all finished trees of the boosters that still grow."""
    rows = pickle.loads(block)
    rows.predicted = {i: p for i, p in rows.predicted.items() if i in boosters}
    for i, fit in boosters.items():
        rows.predictions(i, fit)
    return rows.packed()
