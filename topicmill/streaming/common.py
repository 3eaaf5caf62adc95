"""Shared helpers: reading a folder as a stream, running to completion."""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_stream(spark: SparkSession, source_dir: str, schema: StructType,
                max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files of ``source_dir`` as a stream, oldest files first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to consume its input, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Pass every micro-batch now available to ``process``, read from the source only once."""
    def cached(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    run_available(stream.writeStream.foreachBatch(cached).option("checkpointLocation", checkpoint_dir)
                  .trigger(availableNow=True).start())


def save_batch(output: DataFrame, root: str, batch_id: int) -> None:
    """Write what a micro-batch gave; a replay after a restart adds a newer attempt and removes nothing."""
    output.write.parquet(os.path.join(root, f"batch_id={batch_id}", f"attempt={time.time_ns()}"))


def saved_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest attempt of every micro-batch with its ``batch_id``, or None before the first."""
    try:
        table = spark.read.parquet(root)
    except AnalysisException:
        return None
    newest = table.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return table.join(newest, ["batch_id", "attempt"]).drop("attempt")


def version_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest version written by a batch before ``batch_id``, if any."""
    table = saved_batches(spark, root)
    if table is None:
        return None
    latest = table.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if latest is None:
        return None
    return table.where(F.col("batch_id") == latest).drop("batch_id")
