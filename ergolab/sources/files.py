"""Readers of landed files: CSV exports of workouts and folder trees of sensor CSV files."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ergolab import schema as S
from ergolab.functions.exprs import nan_null
from ergolab.session import cut_lineage, path_exists

#: What a CSV file needs so that quotes, padding and line breaks in values survive.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

WORKOUT_SCHEMA = T.StructType([*S.CANONICAL_SCHEMA, T.StructField("loaded_at", T.TimestampNTZType())])

#: Columns of a sensor file by the name they have in its header.
SENSOR_HEADER = {"heart_rate": "heart_rate", "EE": "ee", "activity_id": "activity_id", "subject_id": "subject_id"}
#: The places of the columns are sent to all tasks for up to so many files.
BROADCAST_FILES = 1_000_000
SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in ("line_no", "subject_id", "activity_id")],
        *[T.StructField(c, T.DoubleType()) for c in ("heart_rate", "ee")],
    ]
)


def read_csv_by_name(spark: SparkSession, path: str) -> DataFrame:
    """All columns of CSV files with the same header, as text; empty fields are null.

    Values may hold line breaks, so a file is read by one task."""
    df = spark.read.options(**CSV_TEXT, multiLine=True, lineSep="\n").csv(path)
    return df.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in df.columns])


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` in its types, taken by name from text columns; NaN is null."""
    values = {f.name: F.col(f"`{f.name}`").cast(f.dataType) for f in schema}
    return df.select(*[(nan_null(v) if schema[n].dataType == T.DoubleType() else v).alias(n) for n, v in values.items()])


def read_workout_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """The workout table from the first of the CSV exports that exists, say one with weights
    filled in before the plain one. Repeated rows stay; fails if none exists."""
    for path in paths:
        if path_exists(spark, path):
            return typed(read_csv_by_name(spark, path), WORKOUT_SCHEMA)
    raise FileNotFoundError(f"no workout export at {', '.join(paths)}")


@dataclass
class SensorTree:
    """Samples of all complete files, and the other files with the columns that they lack."""

    samples: DataFrame
    skipped: DataFrame


def _sensor_layouts(headers: Sequence[str]) -> list[tuple]:
    """For each header the required columns that it lacks, and from 1 the place of every sensor column in it."""
    found = []
    for header in headers:
        names = next(csv.reader([header]), [])
        lacking = [own for c, own in SENSOR_HEADER.items() if c not in names]
        found.append((header, lacking, *[names.index(c) + 1 if c in names else None for c in ("line_no", *SENSOR_HEADER)]))
    return found


def read_sensor_tree(spark: SparkSession, root: str) -> SensorTree:
    """Read all CSV files in and below ``root``, whose headers may differ.

    A job finds the header of every file; one scan then reads all files, and takes each value from
    the place that the header of its file gives. A file without one of the required columns
    is left out whole. File names are relative to ``root``. Without any file both tables are empty.
    """
    below = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    lines = spark.read.options(**below).text(root)
    place = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block")
    # Rows of a file keep their order, so the first of its first block is the header.
    lines = lines.select("value", *place, F.monotonically_increasing_id().alias("row")).where("block = 0")
    headers = cut_lineage(lines.groupBy("path").agg(F.min_by("value", "row").alias("header")))
    layouts = _sensor_layouts([r["header"] for r in headers.select("header").distinct().collect()])
    places = {own: f"at_{own}" for own in ("line_no", *SENSOR_HEADER.values())}
    known = spark.createDataFrame(layouts, f"header string, missing array<string>, {', '.join(f'{at} int' for at in places.values())}")
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/") + "/"
    decoded = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    files = headers.join(F.broadcast(known), "header").withColumn("file_name", F.substring_index(decoded, top, -1)).drop("header")
    skipped = files.where(F.size("missing") > 0).select("file_name", "missing")

    # The last column is in no file and never read; rows may then have fewer values than others without being taken for damaged.
    # Columns have no names here, so Spark warns in its log of each file that the header differs.
    columns = [f"c{i}" for i in range(max([0, *[at or 0 for layout in layouts for at in layout[2:]]]) + 1)]
    rows = spark.read.options(**CSV_TEXT, **below).schema(", ".join(f"{c} string" for c in columns)).csv(root)
    complete = files.where(F.size("missing") == 0).drop("missing")
    if headers.count() <= BROADCAST_FILES:
        complete = F.broadcast(complete)
    rows = rows.select("*", F.col("_metadata.file_path").alias("path")).join(complete, "path")
    values = {own: F.elt(F.col(at), *columns[:-1]) for own, at in places.items()} if len(columns) > 1 else dict.fromkeys(places, F.lit(None))
    samples = rows.select("file_name", *[F.when(v != "", v).alias(own) for own, v in values.items()])
    return SensorTree(typed(samples, SENSOR_SCHEMA), skipped)
