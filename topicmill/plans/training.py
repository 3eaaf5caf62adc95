"""Training runs: corpus to features, optional LSA, k-means, metrics, saved model.

A run writes, under its location: the model (``predictor/`` and
``featurizer/`` parts), ``assignments/`` (doc_id, label, cluster),
``scorecard/`` (the logged quality figures), ``top_terms/`` and
``smoke/`` (the prediction for a fixed smoke-test document); mini-batch runs
also write ``progress/``.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators import describe as D
from topicmill.operators import kmeans as km
from topicmill.operators import lsa as L
from topicmill.operators.corpus import filter_categories
from topicmill.operators.model import TopicModel
from topicmill.plans.cluster_jobs import scorecard, silhouette_points
from topicmill.plans.common import (CorpusFeatures, corpus, corpus_features, fixed_start_kmeans,
                                    n_labels)
from topicmill.plans.lsa_jobs import latent_space, variance_ratio
from topicmill.session import scratch_path
from topicmill.sources import model_store
from topicmill.sources.tables import read_table

SMOKE_DOCUMENT = "mac apple rom scsi disk windows pc"


@dataclass
class TrainedRun:
    model: TopicModel
    assignment: DataFrame      # doc_id, cluster, sq_distance
    features: CorpusFeatures   # term space
    space: CorpusFeatures      # the space clustered in (term or latent)
    explained_variance_pct: int | None
    progress: list[tuple]      # of mini-batches, see PROGRESS_SCHEMA


def train(cf: CorpusFeatures, k: int | None = None, n_components: int | None = None,
          minibatch: bool = True, seed: int = 42, fixed_start: bool = False,
          iterations: int | None = 5) -> TrainedRun:
    """Fit the exact latent basis if asked, then k-means.

    ``fixed_start`` selects the reproducible full k-means (hash-order start and
    ``iterations`` Lloyd iterations, or as many as it takes up to 100 if None)
    instead of k-means++ seeding.
    """
    k = n_labels(cf.corpus) if k is None else int(k)
    v = s = None
    pct = None
    progress = []
    space = cf
    if n_components and n_components > 0:
        s, v = cf.exact_basis(int(n_components))
        pct = L.percent(variance_ratio(cf, v))
        space = latent_space(cf, v)
    if minibatch and not fixed_start:
        fitted = km.minibatch(space.features, k, int(seed), space.dim)
        centres, progress = fitted.centres, fitted.trace
    elif fixed_start:
        centres = fixed_start_kmeans(space, k, iterations, seed).centres
    else:
        init, _ = km.kmeanspp_start(space.features, k, int(seed), space.dim)
        centres = km.lloyd(space.features, init, max_iter=100).centres
    assignment = km.assign(space.features, centres).select("doc_id", "cluster", "sq_distance")
    term_centres = centres if v is None else centres @ v.T
    terms = D.top_terms(term_centres, D.vocabulary_terms(cf.vocab))
    model = TopicModel(featurizer=cf.fitted.model, centres=centres, projection=v,
                       singular_values=s, top_terms=terms)
    return TrainedRun(model=model, assignment=assignment, features=cf, space=space,
                      explained_variance_pct=pct, progress=progress)


PROGRESS_SCHEMA = "pass int, batch int, n_docs long, mean_sq_distance double, n_redrawn int"


def write_progress(spark: SparkSession, run: TrainedRun, location: str) -> DataFrame:
    """Save how each mini-batch fitted beside the run's model."""
    path = os.path.join(location, "progress")
    spark.createDataFrame([(p, b, n, float(d), r) for p, b, n, d, r in run.progress], PROGRESS_SCHEMA) \
        .write.parquet(path)
    return spark.read.parquet(path)


def save_fitted(run: TrainedRun, location: str) -> None:
    """Save the model parts and which cluster each training document is in."""
    model_store.save_model(run.features.corpus.sparkSession, run.model, location)
    labelled = run.features.corpus.select("doc_id", "label").join(run.assignment, "doc_id")
    labelled.select("doc_id", "label", "cluster").write.parquet(
        os.path.join(location, "assignments"))


def write_run(run: TrainedRun, location: str) -> DataFrame:
    """Save the model parts and the run's tables; return the written assignments."""
    spark = run.features.corpus.sparkSession
    save_fitted(run, location)
    points = silhouette_points(run.space, run.assignment, 1000)
    scorecard(run.features, run.assignment, run.space.dim, points).withColumn(
        "explained_variance_pct", F.lit(run.explained_variance_pct).cast("int")) \
        .write.parquet(os.path.join(location, "scorecard"))
    spark.createDataFrame([(i, f"Cluster {i:02d}", t) for i, t in enumerate(run.model.top_terms)],
                          "cluster int, name string, top_terms string") \
        .write.parquet(os.path.join(location, "top_terms"))
    smoke = spark.createDataFrame([(0, SMOKE_DOCUMENT)], "doc_id long, text string")
    run.model.score(smoke).select(F.lit(SMOKE_DOCUMENT).alias("text"), "cluster") \
        .write.parquet(os.path.join(location, "smoke"))
    if run.progress:
        write_progress(spark, run, location)
    return spark.read.parquet(os.path.join(location, "assignments"))


def train_topic_model(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Default run: TF-IDF, mini-batch k-means, k = number of labels."""
    location = location or scratch_path(spark, "model-default")
    run = train(corpus_features(spark, data_dir, checkpoint=True), minibatch=True, seed=42)
    return write_run(run, location)


def kmeans_minibatch_progress(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """How well each mini-batch of the default run fitted, saved beside its model."""
    location = location or scratch_path(spark, "model-progress")
    run = train(corpus_features(spark, data_dir, checkpoint=True), minibatch=True, seed=42)
    model_store.save_model(spark, run.model, location)
    return write_progress(spark, run, location)


def train_topic_model_lsa(spark: SparkSession, data_dir: str, location: str | None = None,
                          n_components: int = 100) -> DataFrame:
    """LSA run: 100 latent dimensions, unit rows, full Lloyd from k-means++."""
    location = location or scratch_path(spark, "model-lsa")
    run = train(corpus_features(spark, data_dir, checkpoint=True), n_components=n_components, minibatch=False, seed=42)
    return write_run(run, location)


def reproducible_model(spark: SparkSession, data_dir: str, location: str | None = None,
                       n_components: int | None = None) -> tuple[str, TrainedRun]:
    """Train and save the reproducible model (hash-order start, five iterations)."""
    location = location or scratch_path(spark, "model-reproducible")
    run = train(corpus_features(spark, data_dir, checkpoint=True), n_components=n_components, fixed_start=True)
    model_store.save_model(spark, run.model, location)
    return location, run


RUN_SCHEMA = ("run_id long, n_docs long, n_features int, n_clusters int, homogeneity double, "
              "completeness double, v_measure double, adjusted_rand double, silhouette double, "
              "explained_variance_pct int")


def train_run(spark: SparkSession, data_dir: str, run_row, cache: dict | None = None) -> TrainedRun:
    """Train the run described by one row of the runs table, with reproducible clusters."""
    docs = filter_categories(corpus(spark, data_dir), run_row["categories"])
    key = (tuple(sorted(run_row["categories"] or [])) if run_row["categories"] is not None else None,
           int(run_row["min_df"]), float(run_row["max_df"]), int(run_row["max_features"]))
    cache = {} if cache is None else cache
    if key not in cache:
        cache[key] = corpus_features(spark, data_dir, docs=docs, min_df=int(run_row["min_df"]),
                                     max_df=float(run_row["max_df"]),
                                     max_features=int(run_row["max_features"]), checkpoint=True)
    cf = cache[key]
    return train(cf, k=run_row["n_clusters"], n_components=run_row["n_components"],
                 minibatch=bool(run_row["minibatch"]), seed=int(run_row["seed"]),
                 fixed_start=not run_row["minibatch"], iterations=None)


def save_runs(spark: SparkSession, data_dir: str, run_ids, models: str) -> dict[int, str]:
    """Train the runs not yet in the catalogue of ``models`` and save them there; return where each run is.

    Ids that the runs table doesn't hold are left out.
    """
    saved, cache = model_store.saved_runs(spark, models), {}
    missing = [int(i) for i in set(run_ids) - saved.keys() if i is not None]
    for row in read_table(spark, data_dir, "runs").where(F.col("run_id").isin(missing)).orderBy("run_id").collect():
        location = os.path.join(models, f"run-{row['run_id']}-{uuid.uuid4().hex[:12]}")
        save_fitted(train_run(spark, data_dir, row, cache), location)
        model_store.register_run(spark, models, row["run_id"], location)
        saved[row["run_id"]] = location
    return saved


def train_runs_grid(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One model per row of the runs table, with size and quality figures per run."""
    root = root or scratch_path(spark, "runs")
    runs = read_table(spark, data_dir, "runs").orderBy("run_id").collect()
    cache: dict = {}
    rows = []
    for r in runs:
        location = os.path.join(root, str(r["run_id"]))
        write_run(train_run(spark, data_dir, r, cache), location)
        model_store.register_run(spark, root, r["run_id"], location)
        card = spark.read.parquet(os.path.join(root, str(r["run_id"]), "scorecard")).first()
        cf_dim = spark.read.parquet(os.path.join(root, str(r["run_id"]), "featurizer", "meta")).first()
        k = spark.read.parquet(os.path.join(root, str(r["run_id"]), "predictor", "centres")).count()
        rows.append((int(r["run_id"]), int(card["n_docs"]), int(cf_dim["n_features"]), int(k),
                     card["homogeneity"], card["completeness"], card["v_measure"],
                     card["adjusted_rand"], card["silhouette"], card["explained_variance_pct"]))
    return spark.createDataFrame(rows, RUN_SCHEMA)
