"""Streaming request answers and the hourly prediction monitor."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions import requests as R
from topicmill.functions.text import normalize_name
from topicmill.functions.timeparts import utc_hour_start
from topicmill.operators import serving as S
from topicmill.operators.model import TopicModel
from topicmill.sources.tables import REQUESTS_SCHEMA
from topicmill.streaming.common import read_stream, run_batches, save_batch, saved_batches, version_before


def _requests(spark, source_dir, name, max_files):
    stream = read_stream(spark, source_dir, REQUESTS_SCHEMA, max_files)
    mine = S.for_model(stream.withColumn("model_key", normalize_name(F.col("model_name"))), name)
    # The state keeps every request_id seen so far, so a re-delivered copy is
    # never answered twice however late it arrives (no watermark drops rows).
    return mine.dropDuplicates(["request_id"])


def answer_requests_stream(spark: SparkSession, source_dir: str, model: TopicModel, out_dir: str,
                           checkpoint_dir: str, name: str = "topics-prod",
                           max_files_per_trigger: int = 1) -> DataFrame:
    """Answer requests as they arrive; returns every answer written so far."""
    stream = _requests(spark, source_dir, name, max_files_per_trigger)
    answers_dir = os.path.join(out_dir, "answers")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        save_batch(S.answer_text_requests(batch, model), answers_dir, batch_id)

    run_batches(stream, write_batch, checkpoint_dir)
    answers = saved_batches(spark, answers_dir)
    if answers is None:
        return spark.createDataFrame([], "request_id long, predictions array<int>, error string")
    return answers.drop("batch_id")


def predictions_per_hour_stream(spark: SparkSession, source_dir: str, model: TopicModel, out_dir: str,
                                checkpoint_dir: str, name: str = "topics-prod",
                                max_files_per_trigger: int = 1) -> DataFrame:
    """Instance predictions counted per sent_at hour and cluster, kept up to date.

    The totals table is versioned by batch id: version b is version b-1 plus
    the counts of batch b, so late rows update the windows they belong to and
    a replayed batch rebuilds the same version instead of counting twice.
    """
    stream = _requests(spark, source_dir, name, max_files_per_trigger)
    totals_dir = os.path.join(out_dir, "totals")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(R.text_outcome(F.col("body")) == R.OK)
        inst = S.predict_instances(valid, model).join(valid.select("request_id", "sent_at"), "request_id")
        counts = (inst.groupBy(utc_hour_start(F.col("sent_at")).alias("window_start"), "cluster")
                  .agg(F.count(F.lit(1)).alias("n_predictions")))
        prev = version_before(spark, totals_dir, batch_id)
        if prev is not None:
            counts = (prev.unionByName(counts).groupBy("window_start", "cluster")
                      .agg(F.sum("n_predictions").alias("n_predictions")))
        save_batch(counts.select("window_start", "cluster", F.col("n_predictions").cast("long")), totals_dir, batch_id)

    run_batches(stream, write_batch, checkpoint_dir)
    latest = version_before(spark, totals_dir, 1 << 62)
    if latest is None:
        return spark.createDataFrame([], "window_start timestamp, cluster int, n_predictions long")
    return latest
