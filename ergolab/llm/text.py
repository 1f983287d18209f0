"""Words, hashes and row identity shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ergolab.session import run_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CHUNK_BYTES = 1 << 18
BROADCAST_ROWS = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, UPPER, UPPER.lower())


def byte_table(separators: bytes) -> np.ndarray:
    """For each byte its value in a word, with A-Z lower-cased, or 0 for a separator. The zero
    byte, where it belongs to words, takes the value of a byte that UTF-8 never uses."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[ord("A") : ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


#: Words parted by white space.
BY_SPACE = byte_table(bytes([32, *range(9, 14)]))
#: Words of letters, digits and non-ASCII characters.
BY_SYMBOL = byte_table(bytes([*range(48), *range(58, 97 - 32), *range(91, 97), *range(123, 128)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, CHUNK_BYTES), _powers(_INVERSE, CHUNK_BYTES)


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets in them) for runs of rows of
    about CHUNK_BYTES; a longer text comes alone. Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about CHUNK_BYTES of ``text``, so that a task holds
    the values derived from few texts at a time."""
    for batch in batches:
        for first, end, _, _ in text_chunks(batch["text"]):
            yield batch.slice(first, end - first)


def hash_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = BY_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of several texts and the offsets of each text in them.

    The hash of a word is a polynomial over its bytes, taken from running sums,
    so the work is a few array operations whatever the number of words.
    """
    global _UP, _DOWN
    if len(data) > len(_UP):
        _UP, _DOWN = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    values = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = values != 0
    start, end = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    edges = edges[inside[edges] & inside[edges + 1]]  # words that touch across two texts
    start[edges], end[edges - 1] = True, True
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * _UP[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _DOWN[start] + (end - start).astype(np.uint64))
    return hashes, np.searchsorted(start, offsets)


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text modulo ``divisor``: a split that no row order can change."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new table in the shared folder and read them back, so
    that later steps start from files that outlive any executor."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table of a few short columns for broadcast if its counted rows are
    within the limit; beyond it the join shuffles both sides."""
    return F.broadcast(df) if df.count() <= limit else df


def join_by_text(docs: DataFrame, rows: DataFrame, how: str, *more: str) -> DataFrame:
    """Join ``docs`` with a table of (doc_id, text_hash) rows and keep the columns of ``docs``,
    whatever their names, followed by the columns ``more`` of the table."""
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    rows = rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("row.doc_id")) & F.xxhash64("doc.text").eqNullSafe(F.col("row.text_hash"))
    return packed.join(small_side(rows), same, how).select("doc.*", *[f"row.`{c}`" for c in more])


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; a missing column of the documents is an error of the caller."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
