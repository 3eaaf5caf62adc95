"""Scoring requests: text and feature requests, routing, request health.

One logged request is one row.  Requests are de-duplicated by request_id
(a hash shuffle), and every later step - exploding instances, featurizing,
nearest-centre search, regrouping answers in order - keeps that
partitioning, so answering adds no shuffle beyond the de-duplication.
A malformed request yields an error value, never a failed job.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from topicmill.functions import requests as R
from topicmill.functions.text import normalize_name
from topicmill.functions.timeparts import seconds_between, utc_date
from topicmill.functions.vectors import assign_nearest
from topicmill.operators.model import TopicModel
from topicmill.session import small_side

INSTANCE_KEY = ("request_id", "position")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (re-delivered copies are exact) with a canonical name."""
    return (requests.dropDuplicates(["request_id"])
            .withColumn("model_key", normalize_name(F.col("model_name"))))


def for_model(requests: DataFrame, name: str) -> DataFrame:
    """Requests whose model name, trimmed and case-insensitive, equals ``name``."""
    return requests.where(F.col("model_key") == name.strip().lower())


def _ordered(values_col: str, pos_col: str = "position") -> F.Column:
    pairs = F.array_sort(F.collect_list(F.struct(F.col(pos_col).alias("p"), F.col(values_col).alias("x"))))
    return F.transform(pairs, lambda e: e["x"])


def predict_instances(requests: DataFrame, model: TopicModel,
                      normalize: bool | None = None) -> DataFrame:
    """(request_id, position, cluster) for every instance of every valid request."""
    texts = requests.select("request_id", F.posexplode(R.instance_texts(F.col("body"))).alias("position", "text"))
    return model.score(texts, keys=INSTANCE_KEY, normalize=normalize).select(*INSTANCE_KEY, "cluster")


def instances_with_day(requests: DataFrame) -> DataFrame:
    """(request_id, position, day, text) for every instance of every valid request; the UTC day it was sent."""
    valid = requests.where(R.text_outcome(F.col("body")).isin(R.OK, R.EMPTY))
    return valid.select("request_id", utc_date(F.col("sent_at")).alias("day"),
                        F.posexplode(R.instance_texts(F.col("body"))).alias("position", "text"))


def answer_text_requests(requests: DataFrame, model: TopicModel) -> DataFrame:
    """(request_id, predictions array<int>, error string) for de-duplicated requests."""
    checked = requests.withColumn("outcome", R.text_outcome(F.col("body")))
    valid = checked.where(F.col("outcome").isin(R.OK, R.EMPTY))
    answers = (predict_instances(valid, model)
               .groupBy("request_id").agg(_ordered("cluster").alias("answer")))
    is_valid = F.col("outcome").isin(R.OK, R.EMPTY)
    return (checked.join(answers, "request_id", "left")
            .select("request_id",
                    F.when(is_valid, F.coalesce("answer", F.array().cast("array<int>"))).alias("predictions"),
                    F.when(~is_valid, F.concat(F.lit("invalid request: "), F.col("outcome"))).alias("error")))


def feature_vectors(model: TopicModel, docs: DataFrame, keys) -> DataFrame:
    """(keys..., vec): each document's features as a Spark ML vector, which stores only what isn't zero.

    Width n_features (tf-idf weights by vocabulary index), or r with a
    projection (latent values, not re-normalized).
    """
    if model.projection is not None:
        return model.features(docs, keys=keys, normalize=False).select(*keys, array_to_vector("val").alias("vec"))
    return model.featurizer.unit_vectors(docs, keys=keys).select(*keys, F.col("unit").alias("vec"))


def featurize_text_requests(requests: DataFrame, model: TopicModel) -> DataFrame:
    """(request_id, instances array<array<double>>, error): the transformer step alone.

    An instance of m documents becomes their vectors concatenated in order.  Vectors are regrouped
    as they are stored and written out at full width only in the finished answer.
    """
    checked = requests.withColumn("valid", R.documents_valid(F.col("body")))
    valid = checked.where("valid")
    inst = valid.select("request_id", F.posexplode(R.instance_documents(F.col("body"))).alias("position", "docs"))
    docs = inst.select("request_id", "position", F.posexplode("docs").alias("dpos", "text"))
    vecs = feature_vectors(model, docs, ("request_id", "position", "dpos"))
    per_instance = vecs.groupBy("request_id", "position").agg(_ordered("vec", "dpos").alias("vecs"))
    empty = inst.where(F.size("docs") == 0).select(
        "request_id", "position", F.array().cast(per_instance.schema["vecs"].dataType).alias("vecs"))
    per_request = (per_instance.unionByName(empty)
                   .groupBy("request_id").agg(_ordered("vecs").alias("answer")))
    flat = F.transform("answer", lambda instance: F.flatten(F.transform(instance, lambda v: vector_to_array(v))))
    return (checked.join(per_request, "request_id", "left")
            .select("request_id",
                    F.when(F.col("valid"), F.coalesce(flat, F.array().cast("array<array<double>>")))
                    .alias("instances"),
                    F.when(~F.col("valid"), F.lit("invalid request body")).alias("error")))


def answer_feature_requests(requests: DataFrame, centres: np.ndarray) -> DataFrame:
    """Predictor-only answers: nearest centre of each numeric row, as given."""
    width = int(centres.shape[1])
    return answer_rows(requests, width, lambda rows: assign_nearest(
        rows.withColumn("idx", F.sequence(F.lit(0), F.lit(width - 1))), centres))


def answer_with_pipeline(requests: DataFrame, model: PipelineModel, width: int) -> DataFrame:
    """Answers of a Spark ML pipeline that predicts from a ``features`` vector of ``width`` numbers."""
    return answer_rows(requests, width, lambda rows: model.transform(rows.withColumn("features", array_to_vector("val")))
                       .withColumn("cluster", F.col("prediction").cast("int")))


def answer_rows(requests: DataFrame, width: int, predict: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(request_id, predictions, error): ``predict`` adds ``cluster`` to the valid rows, whose numbers are in ``val``."""
    checked = requests.withColumn("valid", R.numbers_valid(F.col("body"), width))
    rows = (checked.where("valid")
            .select("request_id", F.posexplode(R.number_rows(F.col("body"))).alias("position", "val")))
    answers = predict(rows).groupBy("request_id").agg(_ordered("cluster").alias("answer"))
    return (checked.join(answers, "request_id", "left")
            .select("request_id",
                    F.when(F.col("valid"), F.coalesce("answer", F.array().cast("array<int>"))).alias("predictions"),
                    F.when(~F.col("valid"), F.lit(f"invalid feature request (expected rows of {width} numbers)"))
                    .alias("error")))


def route(requests: DataFrame, deployments: DataFrame) -> DataFrame:
    """Each request with the deployment serving its name at receipt time (or nulls).

    Deployments are a small dimension table, broadcast after a size check; the
    join is an equi-join on the name with the validity interval as condition.
    """
    dep = small_side(deployments.select(
        normalize_name(F.col("model_name")).alias("dep_key"), "deployment_id", "run_id",
        "predictor_only", "deployed_at", "retired_at"))
    cond = ((F.col("model_key") == F.col("dep_key"))
            & (F.col("deployed_at") <= F.col("received_at"))
            & (F.col("retired_at").isNull() | (F.col("received_at") < F.col("retired_at"))))
    return requests.join(dep, cond, "left").drop("dep_key", "deployed_at", "retired_at")


def live_deployment(deployments: DataFrame, name: str) -> Row | None:
    """The deployment that serves a model name now: of those not retired the latest."""
    live = deployments.where((normalize_name(F.col("model_name")) == name.strip().lower()) & F.col("retired_at").isNull())
    return live.orderBy(F.desc("deployed_at"), F.desc("deployment_id")).first()


def refused(requests: DataFrame, reason: str) -> DataFrame:
    """(request_id, predictions, error) of requests that no model can answer."""
    return requests.select("request_id", F.lit(None).cast("array<int>").alias("predictions"), F.lit(reason).alias("error"))


def outcomes(requests: DataFrame) -> DataFrame:
    """Requests with their outcome kind and number of instances."""
    return (requests.withColumn("outcome", R.text_outcome(F.col("body")))
            .withColumn("n_inst", F.when(F.col("outcome") == R.OK, F.size(R.instances(R.parsed(F.col("body")))))
                        .otherwise(F.lit(0))))


def outcome_counts(requests: DataFrame) -> DataFrame:
    return (outcomes(requests).groupBy(F.col("model_key").alias("model_name"), "outcome")
            .agg(F.count(F.lit(1)).alias("n_requests")))


def traffic(scored: DataFrame, keys) -> DataFrame:
    failed = F.col("outcome").isin(*R.FAILED_OUTCOMES)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("n_inst").cast("long").alias("n_instances"),
        F.count(F.when(failed, 1)).alias("n_failed"))


def daily_traffic(requests: DataFrame) -> DataFrame:
    o = outcomes(requests).withColumn("day", utc_date(F.col("received_at"))) \
        .withColumn("model_name", F.col("model_key"))
    return traffic(o, ["model_name", "day"])


def deployment_traffic(requests: DataFrame, deployments: DataFrame) -> DataFrame:
    routed = route(outcomes(requests), deployments).where(F.col("deployment_id").isNotNull())
    per = traffic(routed, ["deployment_id"])
    return (deployments.select("deployment_id", "model_name", "run_id").join(per, "deployment_id", "left")
            .select("deployment_id", "model_name", "run_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_requests", "n_instances", "n_failed")]))


def delays(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", F.col("model_key").alias("model_name"), utc_date(F.col("received_at")).alias("day"),
        seconds_between(F.col("received_at"), F.col("sent_at")).alias("delay"))
