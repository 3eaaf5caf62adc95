"""Model sink and source: a model is a folder of small Parquet tables.

Layout under a location (any Hadoop URI Spark can write)::

    predictor/centres       cluster int, center array<double>
    predictor/descriptions  cluster int, name string, top_terms string
    featurizer/vocabulary   term, term_idx, df, cf, idf
    featurizer/stop_words   term
    featurizer/meta         n_docs, n_features, n_components, word_pairs
    featurizer/projection   component, singular_value, loadings array<double>

The predictor and the featurizer are separate parts: either can be written,
copied or read alone (a predictor-only service needs no featurizer).  In place of centres the
predictor may be any fitted Spark ML pipeline, kept in ``predictor/pipeline``.

A folder of models has a ``catalogue`` of the training runs saved in it::

    catalogue               run_id long, location string, saved_at timestamp

A run is entered once its model is complete, so that readers never meet half a model.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from topicmill.operators.model import TopicModel
from topicmill.operators.tfidf import TfidfModel


def save_predictor(spark: SparkSession, centres: np.ndarray, location: str,
                   top_terms: list[str] | None = None) -> str:
    path = os.path.join(location, "predictor")
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(np.asarray(centres, dtype=np.float64))]
    spark.createDataFrame(rows, "cluster int, center array<double>") \
        .coalesce(1).write.parquet(os.path.join(path, "centres"))
    described = [] if top_terms is None else [(i, f"Cluster {i:02d}", t) for i, t in enumerate(top_terms)]
    spark.createDataFrame(described, "cluster int, name string, top_terms string") \
        .coalesce(1).write.parquet(os.path.join(path, "descriptions"))
    return path


def save_featurizer(spark: SparkSession, featurizer: TfidfModel, location: str,
                    projection: np.ndarray | None = None,
                    singular_values: np.ndarray | None = None) -> str:
    path = os.path.join(location, "featurizer")
    featurizer.vocab.select("term", "term_idx", "df", "cf", "idf") \
        .coalesce(1).write.parquet(os.path.join(path, "vocabulary"))
    spark.createDataFrame([(w,) for w in featurizer.stop_words], "term string") \
        .coalesce(1).write.parquet(os.path.join(path, "stop_words"))
    r = 0 if projection is None else int(projection.shape[1])
    spark.createDataFrame([(int(featurizer.n_docs), int(featurizer.n_features), r, featurizer.word_pairs)],
                          "n_docs long, n_features int, n_components int, word_pairs boolean") \
        .coalesce(1).write.parquet(os.path.join(path, "meta"))
    if projection is not None:
        sv = np.zeros(r) if singular_values is None else singular_values
        rows = [(c, float(sv[c]), [float(x) for x in projection[:, c]]) for c in range(r)]
        spark.createDataFrame(rows, "component int, singular_value double, loadings array<double>") \
            .coalesce(1).write.parquet(os.path.join(path, "projection"))
    return path


def save_model(spark: SparkSession, model: TopicModel, location: str, with_featurizer: bool = True) -> str:
    save_predictor(spark, model.centres, location, model.top_terms)
    if with_featurizer:
        save_featurizer(spark, model.featurizer, location, model.projection, model.singular_values)
    return location


def save_pipeline(model: PipelineModel, location: str) -> None:
    """Save any fitted Spark ML pipeline as the predictor of a model."""
    model.save(os.path.join(location, "predictor", "pipeline"))


def load_pipeline(location: str) -> PipelineModel:
    return PipelineModel.load(os.path.join(location, "predictor", "pipeline"))


def register_run(spark: SparkSession, models: str, run_id: int, location: str) -> None:
    """Enter a completely saved run into the catalogue of the folder ``models``."""
    entry = spark.createDataFrame([(int(run_id), location)], "run_id long, location string")
    entry.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(os.path.join(models, "catalogue"))


def saved_runs(spark: SparkSession, models: str) -> dict[int, str]:
    """Where each run of the catalogue is saved, by run_id; of one saved again the latest place."""
    try:
        entries = spark.read.schema("run_id long, location string, saved_at timestamp").parquet(os.path.join(models, "catalogue"))
    except AnalysisException:
        return {}
    return {r["run_id"]: r["location"] for r in entries.orderBy("saved_at").collect()}


def load_predictor(spark: SparkSession, location: str) -> tuple[np.ndarray, list[str] | None]:
    """Centres (k x width) and the cluster descriptions if saved."""
    path = os.path.join(location, "predictor")
    rows = spark.read.parquet(os.path.join(path, "centres")).orderBy("cluster").collect()
    centres = np.array([r["center"] for r in rows], dtype=np.float64)
    described = spark.read.parquet(os.path.join(path, "descriptions")).orderBy("cluster").collect()
    terms = [r["top_terms"] for r in described] if described else None
    return centres, terms


def load_featurizer(spark: SparkSession, location: str):
    """(TfidfModel, projection or None, singular values or None)."""
    path = os.path.join(location, "featurizer")
    vocab = spark.read.parquet(os.path.join(path, "vocabulary")).cache()
    words = sorted(r["term"] for r in spark.read.parquet(os.path.join(path, "stop_words")).collect())
    meta = spark.read.parquet(os.path.join(path, "meta")).first()
    featurizer = TfidfModel(vocab=vocab, stop_words=words, n_docs=int(meta["n_docs"]),
                            n_features=int(meta["n_features"]), word_pairs=meta["word_pairs"])
    projection = singular = None
    if int(meta["n_components"]) > 0:
        rows = spark.read.parquet(os.path.join(path, "projection")).orderBy("component").collect()
        projection = np.array([r["loadings"] for r in rows], dtype=np.float64).T
        singular = np.array([r["singular_value"] for r in rows], dtype=np.float64)
    return featurizer, projection, singular


def load_model(spark: SparkSession, location: str) -> TopicModel:
    centres, terms = load_predictor(spark, location)
    featurizer, projection, singular = load_featurizer(spark, location)
    return TopicModel(featurizer=featurizer, centres=centres, projection=projection,
                      singular_values=singular, top_terms=terms)


def vocabulary_equal(a, b) -> bool:
    """Exact equality of two vocabulary tables (term, term_idx, idf)."""
    cols = ["term", "term_idx", "idf"]
    x, y = a.select(*cols), b.select(*cols)
    return x.exceptAll(y).limit(1).count() == 0 and y.exceptAll(x).limit(1).count() == 0


def descriptions_table(spark: SparkSession, top_terms: list[str]):
    return spark.createDataFrame([(i, t) for i, t in enumerate(top_terms)], "cluster int, top_terms string") \
        .select("cluster", F.format_string("Cluster %02d", "cluster").alias("cluster_name"), "top_terms")
