"""Merkle manifest of a dataset with proofs for every row.

Each row is a leaf: the hash of its fields. The leaves of a source form a tree in
which up to 16 neighbours become one node; the roots of all sources form the top
tree, whose root stands for the whole dataset. To prove rows, a run of
neighbouring leaves works out which nodes it lacks (those that none of its own
leaves lead to), fetches each of them once, derives the shared nodes above its
leaves and writes the proof of every leaf from them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ergolab.llm.text import small_side, stored

FAN_BITS = 4
FAN = 1 << FAN_BITS
#: Leaves that are proved together: 1 << CHUNK_BITS neighbours.
CHUNK_BITS = 12
#: Name of the tree over the roots of the sources.
TOP = ""


def row_hash(*fields: Column) -> Column:
    """Hash of the fields, each with its length in bytes before it; null is ``-``."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place`` (ascending in the order tree, ``order``), ``position`` in the tree and
    ``width``, the number of rows of the tree. Rows are dealt out by ranges, so a tree
    of any size is spread over tasks; only counts per task and tree are summed up."""
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(spread.withColumn("place", F.monotonically_increasing_id()), "manifest-order")
    task = F.shiftright("place", 33).alias("task")
    counts = placed.groupBy("tree", task).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("start"), F.sum("n").over(whole).alias("width"))
    joined = placed.withColumn("task", task).join(small_side(starts), ["tree", "task"])
    return joined.withColumn("position", F.col("place") + F.col("start")).drop("task", "start")


def grown(leaves: DataFrame) -> DataFrame:
    """All nodes (tree, level, position, digest, width) above and with ``leaves`` (tree, position,
    digest, width), where width is the number of nodes on that level; a root has width 1."""
    current = leaves.select("tree", "position", "digest", "width")
    largest = current.agg(F.max("width")).first()[0] or 0
    levels = [current]
    while largest > 1:
        largest = -(-largest // FAN)
        run = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"]
        above = (
            current.where("width > 1")
            .groupBy("tree", F.shiftright("position", FAN_BITS).alias("above"), (F.shiftright(F.col("width") - 1, FAN_BITS) + 1).alias("wide"))
            .agg(F.sha2(F.concat_ws("", run), 256).alias("digest"))
        )
        current = stored(above.select("tree", F.col("above").alias("position"), "digest", F.col("wide").alias("width")), "manifest-level")
        levels.append(current)
    return reduce(DataFrame.unionByName, [level.withColumn("level", F.lit(i)) for i, level in enumerate(levels)])


def missing_nodes(ranges: DataFrame) -> DataFrame:
    """Nodes (chunk, tree, level, position) that a range of neighbouring leaves needs for its
    proofs and cannot derive: on each level the rest of the first and of the last run."""
    per_level = ranges.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(60 // FAN_BITS)))).selectExpr(
        "chunk",
        "tree",
        "level",
        f"shiftright(first, {FAN_BITS} * level) AS first",
        f"shiftright(last, {FAN_BITS} * level) AS last",
        f"shiftright(width - 1, {FAN_BITS} * level) AS end",
    )
    run = f"sequence(first - first % {FAN}, least(last - last % {FAN} + {FAN - 1}, end))"
    lacking = F.explode(F.expr(f"filter({run}, p -> p < first OR p > last)")).alias("position")
    return per_level.where("end > 0").select("chunk", "tree", "level", lacking)


def _digest(texts: Sequence[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


class _Proofs:
    """Nodes known to one chunk, and the paths that lead from its leaves to the root."""

    def __init__(self, fetched: pa.Table):
        columns = [fetched[c].to_pylist() for c in ("tree", "level", "position", "digest")]
        self.nodes = {(t, level, p): d for t, level, p, d in zip(*columns)}

    def derive(self, tree: str, width: int, leaves: dict[int, str]) -> str:
        """Add all nodes above ``leaves`` (position to digest) and return the root of the tree."""
        level = 0
        while True:
            self.nodes.update({(tree, level, p): d for p, d in leaves.items()})
            if width == 1:
                return leaves[0]
            leaves = {p: _digest(self.run(tree, level, p, width)) for p in {p >> FAN_BITS for p in leaves}}
            width, level = -(-width // FAN), level + 1

    def run(self, tree: str, level: int, parent: int, width: int) -> list[str]:
        return [self.nodes[tree, level, p] for p in range(parent * FAN, min(parent * FAN + FAN, width))]

    def steps(self, tree: str, position: int, width: int) -> list[tuple[str, str]]:
        """The siblings before and after the path on each level up to the root of the tree."""
        out, level = [], 0
        while width > 1:
            run, at = self.run(tree, level, position >> FAN_BITS, width), position % FAN
            out.append(("".join(run[:at]), "".join(run[at + 1 :])))
            position, width, level = position >> FAN_BITS, -(-width // FAN), level + 1
        return out


def _prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    known = _Proofs(fetched)
    names = ("tree", "position", "width", "leaf", "claimed", "source_position", "sources")
    rows = list(zip(*[leaves[c].to_pylist() for c in names]))
    trees: dict[str, tuple] = {}
    for tree, position, width, leaf, _, source_position, sources in rows:
        trees.setdefault(tree, (width, source_position, sources, {}))[3][position] = leaf
    subroots = {tree: known.derive(tree, width, own) for tree, (width, _, _, own) in trees.items()}
    root = known.derive(TOP, rows[0][6], {trees[tree][1]: d for tree, d in subroots.items()}) if rows else ""
    top = {tree: known.steps(TOP, at, sources) for tree, (_, at, sources, _) in trees.items()}
    proofs, folded = [], []
    for tree, position, width, _, claimed, _, _ in rows:
        steps = known.steps(tree, position, width) + top[tree]
        proofs.append(_digest([part for step in steps for part in step]))
        for before, after in steps:
            claimed = _digest([before, claimed, after])
        folded.append(claimed)
    result = {
        "doc_id": leaves["doc_id"],
        "leaf": leaves["leaf"],
        "subroot": pa.array([subroots[r[0]] for r in rows], pa.string()),
        "root": pa.array([root] * len(rows), pa.string()),
        "proof_sha256": pa.array(proofs, pa.string()),
        "folded_root": pa.array(folded, pa.string()),
        "verified": pa.array([f == root for f in folded], pa.bool_()),
    }
    return pa.table(result)


def verify(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` (doc_id, source, leaf, claimed) and check every claimed hash
    against it: per row the root of its source, the root of all, a hash of its proof, the root
    that follows from the claimed hash and that proof, and whether both roots agree.

    Leaves ascend by doc_id, null first, then by their hash; sources ascend by their bytes, null
    first. Repeated rows are leaves of their own. Other columns are not used. No rows give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))
    kept = stored(rows.select("doc_id", tree.alias("tree"), "leaf", "claimed", F.monotonically_increasing_id().alias("row")), "manifest-leaves")
    leaves = numbered(kept, ["doc_id", "leaf", "row"]).drop("row")
    nodes = grown(leaves.withColumnRenamed("leaf", "digest"))
    roots = nodes.where("width = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("source"), "digest")
    tops = numbered(roots, ["source"])
    nodes = nodes.unionByName(grown(tops))
    sources = tops.select(F.col("source").alias("tree"), F.col("position").alias("source_position"), F.col("width").alias("sources"))
    leaves = leaves.join(small_side(sources), "tree").withColumn("chunk", F.shiftright("place", CHUNK_BITS))

    def ranges(tree: Column, position: str, width: str) -> DataFrame:
        bounds = F.min(position).alias("first"), F.max(position).alias("last"), F.max(width).alias("width")
        return leaves.groupBy("chunk", tree.alias("tree")).agg(*bounds)

    wanted = missing_nodes(ranges(F.col("tree"), "position", "width").unionByName(ranges(F.lit(TOP), "source_position", "sources")))
    fetched = stored(wanted.join(nodes.drop("width"), ["tree", "level", "position"]), "manifest-fetched")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return leaves.groupBy("chunk").cogroup(fetched.groupBy("chunk")).applyInArrow(_prove, schema)
