"""Structured Streaming jobs: scoring, activity ingest and sensor rollup.

Each job reads a folder of Parquet files as a stream, keeps its progress in a
checkpoint folder, and writes a stored table, so a restart from the
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ergolab import schema as S
from ergolab.functions.exprs import effort_tier, nan_null
from ergolab.ml.pipeline import CaloriePipeline
from ergolab.session import path_exists
from ergolab.sources.activities import activity_workouts
from ergolab.sources.sensors import workouts_from_partials


def scored_stream(stream: DataFrame, pipeline: CaloriePipeline) -> DataFrame:
    """Stateless scoring: batch_score's prediction and flag plus an effort tier."""
    s = pipeline.score(stream)
    return s.select(
        "workout_id", "loaded_at", "prediction", "used_fallback", effort_tier(F.col("prediction")).alias("effort")
    )


def run_stream_scoring(
    spark: SparkSession, source_dir: str, schema: T.StructType, pipeline: CaloriePipeline, out_path: str, checkpoint: str
) -> DataFrame:
    """Score every file in ``source_dir`` into ``out_path`` (append), then
    return the stored scores. The pipeline is fitted beforehand, never refitted."""
    stream = spark.readStream.schema(schema).parquet(source_dir)
    q = (
        scored_stream(stream, pipeline)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out_path)


ACTIVITY_OUTPUT = ["activity_id", "fetched_at"] + S.CANONICAL_COLUMNS


def run_activity_ingest(
    spark: SparkSession, source_dir: str, schema: T.StructType, profiles: DataFrame, out_path: str, checkpoint: str
) -> DataFrame:
    """Append normalised workouts once per distinct (id, fetched_at) document.

    Each micro-batch is de-duplicated and anti-joined against the stored
    table before appending, so the stored table itself is the dedupe state:
    no unbounded in-memory state, late documents are never dropped, and a
    replayed batch appends nothing twice.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        docs = batch.dropDuplicates(["id", "fetched_at"])
        rows = activity_workouts(docs, profiles, keep=("id", "fetched_at")).withColumnRenamed("id", "activity_id")
        rows = rows.select(*ACTIVITY_OUTPUT)
        if path_exists(spark, out_path):
            # A first write that was cut off leaves a folder without files, hence the given schema.
            seen = spark.read.schema(rows.schema).parquet(out_path).select("activity_id", "fetched_at")
            rows = rows.join(seen, ["activity_id", "fetched_at"], "left_anti")
        rows.write.mode("append").parquet(out_path)

    stream = spark.readStream.schema(schema).parquet(source_dir)
    q = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out_path)


#: Rows of the first input for each part of the rollup's state.
STATE_ROWS = 2_000_000


def run_sensor_rollup(
    spark: SparkSession, source_dir: str, schema: T.StructType, state_path: str, checkpoint: str
) -> DataFrame:
    """Group partials (file, activity, subject) kept as streaming state.

    The aggregation state is bounded by the number of groups; each trigger
    stores the complete partials table, from which workouts are numbered per
    file exactly as in the batch rollup, so late rows of a group still count.

    Any file may hold rows of every group, so a trigger can shuffle nearly as many
    partials as there are rows. The state therefore gets more parts than the session's
    setting if the rows that wait at the first start call for them; a restart keeps their number.
    """
    stream = spark.readStream.schema(schema).parquet(source_dir)
    partials = (
        stream.filter(F.col("subject_id").isNotNull() & F.col("activity_id").isNotNull())
        .groupBy("file_name", "activity_id", "subject_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("ee").alias("ee_sum"),
            F.count("ee").alias("ee_n"),
            F.sum("heart_rate").alias("hr_sum"),
            F.count("heart_rate").alias("hr_n"),
            F.max("heart_rate").alias("hr_max"),
        )
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_path}/batch={batch_id:012d}")

    setting = "spark.sql.shuffle.partitions"
    usual, waiting = spark.conf.get(setting), spark.read.schema(schema).parquet(source_dir).count()
    spark.conf.set(setting, max(int(usual), -(-waiting // STATE_ROWS)))
    try:
        q = (
            partials.writeStream.outputMode("complete")
            .foreachBatch(store)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(setting, usual)
    q.awaitTermination()
    latest = spark.read.parquet(state_path).agg(F.max("batch")).first()[0]
    current = spark.read.parquet(state_path).filter(F.col("batch") == latest).drop("batch")
    return workouts_from_partials(current)
