"""Declared schemas and readers for the input tables.

Reading with a declared schema keeps jobs independent of file metadata and
lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("newsgroup", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

NEWSGROUPS_SCHEMA = T.StructType([
    T.StructField("newsgroup", T.StringType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("hierarchy", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("moderated", T.BooleanType()),
])

STOP_TERMS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("n_components", T.IntegerType()),
    T.StructField("minibatch", T.BooleanType()),
    T.StructField("n_clusters", T.IntegerType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("seed", T.LongType()),
    T.StructField("max_features", T.IntegerType()),
    T.StructField("min_df", T.IntegerType()),
    T.StructField("max_df", T.DoubleType()),
    T.StructField("requested_at", T.TimestampType()),
])

DEPLOYMENTS_SCHEMA = T.StructType([
    T.StructField("deployment_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("predictor_only", T.BooleanType()),
    T.StructField("deployed_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

VECTOR_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FLOWERS_SCHEMA = T.StructType([
    T.StructField("flower_id", T.LongType()),
    T.StructField("sepal_length", T.DoubleType()),
    T.StructField("sepal_width", T.DoubleType()),
    T.StructField("petal_length", T.DoubleType()),
    T.StructField("petal_width", T.DoubleType()),
    T.StructField("species", T.StringType()),
])

SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "newsgroups": NEWSGROUPS_SCHEMA,
    "stop_terms": STOP_TERMS_SCHEMA,
    "runs": RUNS_SCHEMA,
    "deployments": DEPLOYMENTS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "vector_requests": VECTOR_REQUESTS_SCHEMA,
    "flowers": FLOWERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
