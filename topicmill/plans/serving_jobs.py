"""Scoring jobs: posts and logged requests against saved models.

Requests are answered with the saved model of the deployment that serves their model
name (``plans/served_models.py``); ``models`` is the folder of saved runs to take it from.
Posts are scored with the reproducible model (hash-order start, five Lloyd iterations) of the whole
corpus unless a saved model's location is passed.  Each job loads its model once and
writes its result table.
"""

from __future__ import annotations

import os
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions import requests as R
from topicmill.functions.text import cluster_name
from topicmill.functions.vectors import assign_nearest
from topicmill.operators import serving as S
from topicmill.operators.approx import delay_quantiles
from topicmill.operators.explain import daily_drift, explained
from topicmill.operators.metrics import cluster_purity
from topicmill.operators.model import TopicModel, unit_rows
from topicmill.plans.common import corpus
from topicmill.plans.corpus_jobs import merge_delivery
from topicmill.plans.served_models import DEFAULT_NAME, served_model, trained_models
from topicmill.plans.training import reproducible_model
from topicmill.session import scratch_path
from topicmill.sources import model_store
from topicmill.sources.tables import read_table

VECTOR_NAME = "topics-lsa-vectors"


def _model(spark, data_dir, location=None, n_components=None) -> TopicModel:
    if location is None:
        location, _ = reproducible_model(spark, data_dir, n_components=n_components)
    return model_store.load_model(spark, location)


def _write(df: DataFrame, spark: SparkSession, purpose: str, out: str | None) -> DataFrame:
    out = out or scratch_path(spark, purpose)
    df.write.parquet(out)
    return spark.read.parquet(out)


def score_documents(model: TopicModel, docs: DataFrame, normalize: bool | None = None) -> DataFrame:
    """(doc_id, cluster, cluster_name, top_terms) for documents (doc_id, text)."""
    scored = model.score(docs.select("doc_id", "text"), normalize=normalize)
    spark = docs.sparkSession
    names = F.broadcast(model_store.descriptions_table(spark, model.top_terms or [""] * model.k))
    return scored.join(names, "cluster", "left").select("doc_id", "cluster", "cluster_name", "top_terms")


def score_posts_batch(spark: SparkSession, data_dir: str, model_location: str | None = None,
                      out: str | None = None) -> DataFrame:
    model = _model(spark, data_dir, model_location)
    return _write(score_documents(model, corpus(spark, data_dir)), spark, "scored-posts", out)


def predict_text_lsa_unnormalized(spark: SparkSession, data_dir: str,
                                  model_location: str | None = None) -> DataFrame:
    """Latent-space scoring without re-normalizing, flagged where it changes the cluster."""
    model = _model(spark, data_dir, model_location, n_components=100)
    latent = model.features(corpus(spark, data_dir).select("doc_id", "text"), normalize=False)
    raw = assign_nearest(latent, model.centres).select(
        "doc_id", "idx", unit_rows("val").alias("val"), F.col("cluster").alias("unscaled"))
    return assign_nearest(raw, model.centres).select(
        "doc_id", F.col("unscaled").alias("cluster"), (F.col("unscaled") != F.col("cluster")).alias("changed"))


def model_roundtrip(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Save featurizer and predictor separately, read each back alone, score both ways."""
    location = location or scratch_path(spark, "roundtrip")
    _, run = reproducible_model(spark, data_dir, location=os.path.join(location, "staging"))
    model = run.model
    model_store.save_predictor(spark, model.centres, location, model.top_terms)
    model_store.save_featurizer(spark, model.featurizer, location, model.projection, model.singular_values)
    centres, terms = model_store.load_predictor(spark, location)
    featurizer, projection, singular = model_store.load_featurizer(spark, location)
    if not np.array_equal(centres, model.centres):
        raise AssertionError("loaded centres differ from the saved ones")
    if not model_store.vocabulary_equal(featurizer.vocab, model.featurizer.vocab):
        raise AssertionError("loaded vocabulary or idf differs from the saved one")
    if (projection is None) != (model.projection is None) or (
            projection is not None and not np.array_equal(projection, model.projection)):
        raise AssertionError("loaded projection differs from the saved one")
    loaded = TopicModel(featurizer=featurizer, centres=centres, projection=projection,
                        singular_values=singular, top_terms=terms)
    docs = corpus(spark, data_dir).select("doc_id", "text")
    saved = model.score(docs).select("doc_id", F.col("cluster").alias("cluster_saved"))
    back = loaded.score(docs).select("doc_id", F.col("cluster").alias("cluster_loaded"))
    return saved.join(back, "doc_id")


def upsert_post_assignments(spark: SparkSession, data_dir: str, cutoff: str = "2026-04-01 00:00:00",
                            model_location: str | None = None, table_dir: str | None = None) -> DataFrame:
    """Score posts ingested before ``cutoff``, then merge in the later ones by doc_id."""
    table_dir = table_dir or scratch_path(spark, "assignments")
    model = _model(spark, data_dir, model_location)
    docs = corpus(spark, data_dir)
    ts = F.to_timestamp(F.lit(cutoff))
    for number, rows in enumerate([F.col("ingested_at") < ts, F.col("ingested_at") >= ts]):
        merge_delivery(model.score(docs.where(rows)).select("doc_id", "cluster"), table_dir, number, "doc_id")
    return spark.read.parquet(table_dir).drop("delivery")


def _requests(spark, data_dir):
    return S.distinct_requests(read_table(spark, data_dir, "requests"))


def answer_requests_default_model(spark: SparkSession, data_dir: str, name: str = DEFAULT_NAME,
                                  models: str | None = None, out: str | None = None) -> DataFrame:
    """Answers of the model that serves ``name`` now, with its run_id; without one every request gets an error."""
    served = served_model(spark, data_dir, name, models)
    requests = S.for_model(_requests(spark, data_dir), name)
    if served.problem or not served.takes_text:
        answers = S.refused(requests, served.problem or "the deployment takes feature rows, not text")
    else:
        answers = S.answer_text_requests(requests, served.load(spark))
    run_id = F.lit(served.run_id).cast("long").alias("run_id")
    return _write(answers.select("request_id", run_id, "predictions", "error"), spark, "responses", out)


def answer_requests(spark: SparkSession, data_dir: str, name: str = DEFAULT_NAME, models: str | None = None,
                    out: str | None = None) -> DataFrame:
    return answer_requests_default_model(spark, data_dir, name, models, out).drop("run_id")


def explain_predictions(spark: SparkSession, data_dir: str, name: str = DEFAULT_NAME, models: str | None = None) -> DataFrame:
    """For each answered text its cluster, the runner-up and the words that decided between them."""
    served = served_model(spark, data_dir, name, models)
    if served.problem or not served.takes_text:
        return spark.createDataFrame([], "request_id long, position int, cluster int, runner_up int, margin double, terms array<string>")
    texts = S.instances_with_day(S.for_model(_requests(spark, data_dir), name))
    return explained(texts, served.load(spark), S.INSTANCE_KEY)


def serving_drift_daily(spark: SparkSession, data_dir: str, name: str = DEFAULT_NAME, models: str | None = None) -> DataFrame:
    """Per day, how far answered texts lie from the served model's clusters and how their topic mix differs."""
    served = served_model(spark, data_dir, name, models)
    if served.problem or not served.takes_text:
        return spark.createDataFrame([], "day date, n_instances long, n_unknown long, mean_sq_distance double, mix_shift double")
    texts = S.instances_with_day(S.for_model(_requests(spark, data_dir), name))
    return daily_drift(texts, served.load(spark), served.assignments(spark), S.INSTANCE_KEY)


def featurize_requests(spark: SparkSession, data_dir: str, name: str = DEFAULT_NAME, models: str | None = None) -> DataFrame:
    """Feature requests from all text requests, with the featurizer of the model that serves ``name``."""
    model = served_model(spark, data_dir, name, models).load(spark)
    return S.featurize_text_requests(_requests(spark, data_dir), model)


def answer_vector_requests(spark: SparkSession, data_dir: str, name: str = VECTOR_NAME,
                           models: str | None = None, out: str | None = None) -> DataFrame:
    """Predictor-only answers with the centres of the model that serves ``name``."""
    centres, _ = model_store.load_predictor(spark, served_model(spark, data_dir, name, models).location)
    reqs = read_table(spark, data_dir, "vector_requests").dropDuplicates(["request_id"]) \
        .where(F.col("model_name") == name)
    return _write(S.answer_feature_requests(reqs, centres), spark, "vector-responses", out)


def route_requests_to_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = S.route(_requests(spark, data_dir), read_table(spark, data_dir, "deployments"))
    return routed.select("request_id", "deployment_id", "run_id", "predictor_only")


def answer_requests_routed(spark: SparkSession, data_dir: str, models: str | None = None,
                           out: str | None = None) -> DataFrame:
    """Every request answered by the model deployed for its name when it arrived; each model is loaded once."""
    routed = S.route(_requests(spark, data_dir), read_table(spark, data_dir, "deployments")).persist()
    served = routed.where(F.col("deployment_id").isNotNull() & ~F.col("predictor_only")) \
        .select("deployment_id", "run_id").distinct().orderBy("deployment_id").collect()
    run_ids = {d["run_id"] for d in served}
    saved = model_store.saved_runs(spark, models or trained_models(spark, data_dir, run_ids))
    loaded = {i: model_store.load_model(spark, saved[i]) for i in run_ids if i in saved}
    parts = [S.refused(routed.where(F.col("deployment_id").isNull()), "no deployment serves this model name at receipt time"),
             S.refused(routed.where("predictor_only"), "the deployment takes feature rows, not text")]
    for dep in served:
        mine = routed.where((F.col("deployment_id") == dep["deployment_id"]) & ~F.col("predictor_only"))
        parts.append(S.answer_text_requests(mine, loaded[dep["run_id"]]) if dep["run_id"] in loaded
                     else S.refused(mine, "the deployment's training run is unknown"))
    answers = reduce(DataFrame.unionByName, parts).join(routed.select("request_id", "deployment_id"), "request_id")
    return _write(answers.select("request_id", "deployment_id", "predictions", "error"), spark, "routed-responses", out)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.outcome_counts(_requests(spark, data_dir))


def requests_per_model_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_traffic(_requests(spark, data_dir))


def deployment_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.deployment_traffic(_requests(spark, data_dir), read_table(spark, data_dir, "deployments"))


def request_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_quantiles(S.delays(_requests(spark, data_dir)))


def request_topics(spark: SparkSession, data_dir: str, name: str = DEFAULT_NAME, models: str | None = None) -> DataFrame:
    """Each instance's cluster and the dominant group of that cluster in training."""
    served = served_model(spark, data_dir, name, models)
    topics = cluster_purity(served.assignments(spark)).select("cluster", F.col("majority_label").alias("topic"))
    reqs = S.for_model(_requests(spark, data_dir), name).where(R.text_outcome(F.col("body")) == R.OK)
    return (S.predict_instances(reqs, served.load(spark)).join(topics, "cluster", "left")
            .select("request_id", F.col("position").cast("int").alias("position"), "cluster",
                    cluster_name(F.col("cluster")).alias("cluster_name"), "topic"))
