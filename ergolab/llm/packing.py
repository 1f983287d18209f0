"""Pack tokenised documents into training sequences of a fixed length.

Every document is cut into full sequences and a rest. The rests are dealt at
random into groups, and each group is packed on its own by first-fit decreasing:
the largest piece goes first, into the first bin that has room for it. A
tournament tree over the room of the bins finds that bin in logarithmic time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.llm.text import read, stored

#: The split pattern of the byte-level vocabularies, with possessive runs for speed.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
PIECES_PER_GROUP = 20_000


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """Encoder from the content of a ranks file (base64 token and id a line). The end-of-text mark
    comes after all ranks and is one token wherever a text holds it."""
    table = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def first_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place in it for each size, given in decreasing order."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    tree = [room] * (2 * leaves)  # the most room below each node; leaves are bins
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for k, size in enumerate(sizes.tolist()):
        node = 1
        while node < leaves:
            node *= 2
            node += tree[node] < size
        bins[k], places[k] = node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, places


def _pack(length: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row"], ascending=[False, True])
        bins, places = first_fit(group["length"].to_numpy(), length)
        return group.assign(sequence_id=(group["pack"].to_numpy() << 32) + bins, offset=places).drop(columns=["pack", "row"])

    return run


def cut_documents(docs: DataFrame, ranks: bytes, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Token pieces of every row of ``docs`` (doc_id, text): full sequences and one rest.

    ``end_id`` closes each document, so that a null or empty text is one piece of one token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(tokenizer(shared.value).encode, allowed_special="all")
        for batch in batches:
            rows, starts, lengths, sums, totals = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start : start + length]
                    rows.append(row), starts.append(start), lengths.append(len(piece))
                    sums.append(crc32(piece.tobytes())), totals.append(len(ids))
            columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack(docs: DataFrame, ranks: bytes, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in sequences of ``length`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. Pieces of a sequence follow each other without gaps from
    offset 0. Repeated rows are packed as often as they occur, an empty table gives no piece.
    """
    pieces = stored(cut_documents(docs, ranks, length, end_id), "pieces")
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1
    dealt = pieces.withColumn("row", F.monotonically_increasing_id()).withColumn("pack", F.pmod(F.xxhash64("row"), F.lit(groups)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.groupBy("pack").applyInPandas(_pack(length), f"{schema}, sequence_id long, offset long")


def read_ranks(folder: str | None = None) -> bytes:
    """The 50,000-token byte-level vocabulary in the tokenizer folder (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    return pack(read(spark, base_dir, "documents"), read_ranks())
