"""Corpus jobs: ingest, splits, labels, orders, duplicates, feed lateness."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators import corpus as C
from topicmill.operators.stopwords import clean_stop_lists
from topicmill.plans.common import corpus
from topicmill.session import scratch_path
from topicmill.sources.post_files import RAW, read_post_files
from topicmill.sources.tables import read_table


def ingest_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw feed, write the corpus and quarantine tables, return the corpus.

    Both tables are the two ``status`` partitions of one Parquet table,
    ``<out_dir>/posts_checked``: ``status=corpus`` holds the corpus rows and
    ``status=quarantine`` the failed rows with their ``reason``.  One scan of
    the feed and one de-duplication shuffle produce both.
    """
    out_dir = out_dir or scratch_path(spark, "ingest")
    checked = write_checked(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "newsgroups"),
                            os.path.join(out_dir, "posts_checked"))
    return C.corpus_part(checked)


def write_checked(posts: DataFrame, newsgroups: DataFrame, path: str) -> DataFrame:
    """Write one delivery, validated and de-duplicated, as a status-partitioned table."""
    checked = C.validate_posts(posts.dropDuplicates(["doc_id"]), newsgroups)
    C.with_status(checked).write.partitionBy("status").parquet(path)
    return posts.sparkSession.read.parquet(path)


def ingest_post_files(spark: SparkSession, path: str, file_format: str, newsgroups: DataFrame,
                      out_dir: str | None = None) -> DataFrame:
    """``ingest_posts`` for a feed of ``json`` or ``csv`` files.

    Records that can't be parsed are quarantined with their raw content, whatever post they were meant to be.
    """
    out_dir = out_dir or scratch_path(spark, "ingest-files")
    records = read_post_files(spark, path, file_format).dropDuplicates(["doc_id", RAW])
    checked = C.validate_posts(records, newsgroups).withColumn(
        "reason", F.when(F.col(RAW).isNotNull(), C.MALFORMED).otherwise(F.col("reason")))
    table = os.path.join(out_dir, "posts_checked")
    C.with_status(checked).write.partitionBy("status").parquet(table)
    return C.corpus_part(spark.read.parquet(table))


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.union_splits(corpus(spark, data_dir))


def filter_categories(spark: SparkSession, data_dir: str, categories=None) -> DataFrame:
    return C.filter_categories(corpus(spark, data_dir), categories).select("doc_id", "label")


def encode_labels(spark: SparkSession, data_dir: str, categories=None) -> DataFrame:
    return C.encode_labels(C.filter_categories(corpus(spark, data_dir), categories))


def hash_shuffle(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return C.hash_positions(corpus(spark, data_dir), seed)


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.corpus_profile(corpus(spark, data_dir))


def duplicate_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_text_groups(corpus(spark, data_dir))


def cross_posted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cross_posted_messages(corpus(spark, data_dir))


def late_post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.late_post_report(read_table(spark, data_dir, "posts"))


def stop_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_stop_lists(read_table(spark, data_dir, "stop_terms"))


def upsert_posts(spark: SparkSession, data_dir: str, cutoff: str = "2026-04-01 00:00:00",
                 table_dir: str | None = None) -> DataFrame:
    """Build the corpus table from rows ingested before ``cutoff``, then merge the rest.

    Each delivery is validated in one pass into a status-partitioned table
    (``checked_initial/``, ``checked_delivery/``; failures under
    ``status=quarantine``) and merged by doc_id into ``corpus/``.
    """
    table_dir = table_dir or scratch_path(spark, "upsert-posts")
    posts = read_table(spark, data_dir, "posts")
    groups = read_table(spark, data_dir, "newsgroups")
    ts = F.to_timestamp(F.lit(cutoff))
    table = os.path.join(table_dir, "corpus")
    for number, (name, rows) in enumerate([("initial", F.col("ingested_at") < ts), ("delivery", F.col("ingested_at") >= ts)]):
        checked = write_checked(posts.where(rows), groups, os.path.join(table_dir, f"checked_{name}"))
        merge_delivery(C.corpus_part(checked), table, number, "doc_id")
    return spark.read.parquet(table).drop("delivery")


def merge_delivery(rows: DataFrame, table: str, number: int, key: str) -> None:
    """Add the rows whose key is new to a table that keeps each delivery in a folder of its own.

    Only new rows are written, however large the table is; rows already there stay as they
    are, so merging a delivery again adds nothing.  Deliveries count from 0.
    """
    if number:
        rows = rows.join(rows.sparkSession.read.parquet(table).select(key), key, "left_anti").select(rows.columns)
    rows.write.parquet(os.path.join(table, f"delivery={number}"))
