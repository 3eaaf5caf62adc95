"""Streaming post ingest: validate, quarantine and de-duplicate by doc_id.

The stream joins the static group dictionary (broadcast), keeps one row
per doc_id in the streaming state, however late a copy arrives, and
appends the corpus and quarantine rows, as two partitions of one table,
through the file sink, whose commit log makes each file visible exactly once.  No watermark drops late
rows: lateness never changes whether a post belongs to the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.corpus import corpus_part, validate_posts, with_status
from topicmill.sources.tables import POSTS_SCHEMA
from topicmill.streaming.common import read_stream, run_available


def start_post_ingest(spark: SparkSession, source_dir: str, newsgroups: DataFrame, table_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int = 1):
    """Start the append query of the checked-posts table with an availableNow trigger.

    One query keeps one de-duplication state and writes the corpus and the
    quarantine as the ``status`` partitions of ``<table_dir>/posts_checked``.
    """
    posts = read_stream(spark, source_dir, POSTS_SCHEMA, max_files_per_trigger)
    checked = with_status(validate_posts(posts.dropDuplicates(["doc_id"]), newsgroups))
    return (checked.writeStream.format("parquet").outputMode("append").partitionBy("status")
            .option("checkpointLocation", os.path.join(checkpoint_dir, "posts_checked"))
            .trigger(availableNow=True).start(checked_table_path(table_dir)))


def checked_table_path(table_dir: str) -> str:
    return os.path.join(table_dir, "posts_checked")


def ingest_posts_stream(spark: SparkSession, source_dir: str, newsgroups: DataFrame, table_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Consume every file now in ``source_dir``; return the corpus table so far.

    The table is read through its root, so the file sink's commit log decides
    which files are visible.
    """
    run_available(start_post_ingest(spark, source_dir, newsgroups, table_dir, checkpoint_dir,
                                    max_files_per_trigger))
    return corpus_part(spark.read.parquet(checked_table_path(table_dir)))
