"""Token counts of documents that are kept up to date under edits.

A text is cut into segments at places where the tokenizer splits in any case: a
single space between two other characters. A binary tree holds the token counts of the
segments and their sums. An edit re-encodes only the segments it touches
and their neighbours, cuts them again, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ergolab.llm.packing import tokenizer

SEGMENT_CHARS = 256
_SAFE = re.compile(r"(?<=\S) (?=\S)")


class SegmentTree:
    """Text lengths and token counts of the segments of one text, with sums over both."""

    def __init__(self, lengths: list[int], counts: list[int]):
        self.build(np.column_stack([lengths, counts]))

    def build(self, leaves: np.ndarray) -> None:
        self.leaves = 1 << max(len(leaves) - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.leaves, 2), np.int64)
        self.sums[self.leaves : self.leaves + len(leaves)] = leaves
        level = self.leaves
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @classmethod
    def load(cls, flat: np.ndarray) -> SegmentTree:
        tree = cls.__new__(cls)
        tree.sums = np.array(flat, np.int64).reshape(-1, 2)
        tree.leaves = len(tree.sums) // 2
        return tree

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character ``at``, or the last one, and its start."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at >= start + self.sums[node, 0] and self.sums[node + 1, 0] > 0:
                start += int(self.sums[node, 0])
                node += 1
        return node, start

    def put(self, node: int, length: int, count: int) -> None:
        change = np.array([length, count]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


    def replace(self, first: int, last: int, segments: np.ndarray) -> None:
        """Put (length, count) rows in place of the leaves ``first`` to ``last``. If there are more
        rows than leaves, the tree is built anew from its sums per segment, so it stays balanced."""
        if len(segments) > last - first + 1:
            leaves = self.sums[self.leaves :]
            leaves = np.concatenate([leaves[: first - self.leaves], segments, leaves[last + 1 - self.leaves :]])
            self.build(leaves[leaves.any(axis=1)])
            return
        for node in range(first, last + 1):
            row = segments[node - first] if node - first < len(segments) else (0, 0)
            if self.sums[node].any() or row[0]:
                self.put(node, *row)


def segment_counts(text: str, encode) -> np.ndarray:
    """Lengths and token counts of the segments of a text, each of about SEGMENT_CHARS characters."""
    cuts = [0]
    while match := _SAFE.search(text, cuts[-1] + SEGMENT_CHARS):
        cuts.append(match.start())
    parts = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
    return np.array([(len(p), len(encode(p))) for p in parts], np.int64)


def build_tree(text: str, encode) -> SegmentTree:
    """Tree of the segments of a text."""
    return SegmentTree(*segment_counts(text, encode).T)


def edit_text(text: str, tree: SegmentTree, at: int, remove: int, insert: str, encode) -> tuple[str, int]:
    """Replace ``remove`` characters from ``at`` on; returns the new text and how many characters were encoded again."""
    at = min(max(at, 0), len(text))
    end = min(at + max(remove, 0), len(text))
    # A cut depends on the characters on both sides of it, hence the margin.
    first, start = tree.find(max(at - 2, 0))
    last, last_start = tree.find(end + 1)
    stop = last_start + int(tree.sums[last, 0])
    text = text[:at] + insert + text[end:]
    region = text[start : stop + len(insert) - (end - at)]
    tree.replace(first, last, segment_counts(region, encode))
    return text, len(region)


def _with(schema: StructType, *fields: StructField) -> StructType:
    names = {f.name for f in fields}
    return StructType([*(f for f in schema.fields if f.name not in names), *fields])


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``n_tokens`` and its ``tree`` to every row of ``docs`` (with ``text``).

    A null or empty text has no tokens. Other columns and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = _with(docs.schema, StructField("n_tokens", LongType()), StructField("tree", ArrayType(LongType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(shared.value).encode_ordinary
        for batch in batches:
            trees = [build_tree(t.as_py() or "", encode).sums for t in batch["text"]]
            new = {"n_tokens": pa.array([int(s[1, 1]) for s in trees], pa.int64()), "tree": pa.array([s.ravel() for s in trees], pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_arrays([new[f] if f in new else batch[f] for f in schema.names], schema.names)

    return docs.mapInArrow(run, schema)


def apply_edits(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Apply ``edits`` to rows of ``count_tokens`` and bring their counts up to date.

    ``edits`` is an array of (at, remove, insert), applied in order; each position counts
    characters of the text as the edits before it left it, and one past the end means the end.
    ``text``, ``n_tokens`` and ``tree`` are replaced, ``encoded_chars`` tells how many characters were
    encoded again. Null edits, or null parts of one, change nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = _with(docs.schema, StructField("encoded_chars", LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(shared.value).encode_ordinary
        for batch in batches:
            new = {"text": [], "n_tokens": [], "tree": [], "encoded_chars": []}
            for text, flat, edits in zip(batch["text"], batch["tree"], batch["edits"]):
                text, tree, encoded = text.as_py(), SegmentTree.load(flat.values.to_numpy()), 0
                for edit in edits.as_py() or []:
                    if edit:
                        text, n = edit_text(text or "", tree, edit["at"] or 0, edit["remove"] or 0, edit["insert"] or "", encode)
                        encoded += n
                new["text"].append(text), new["n_tokens"].append(int(tree.sums[1, 1]))
                new["tree"].append(tree.sums.ravel()), new["encoded_chars"].append(encoded)
            kinds = {"text": pa.string(), "tree": pa.list_(pa.int64())}
            new = {k: pa.array(v, kinds.get(k, pa.int64())) for k, v in new.items()}
            yield pa.RecordBatch.from_arrays([new[f] if f in new else batch[f] for f in schema.names], schema.names)

    return docs.mapInArrow(run, schema)
