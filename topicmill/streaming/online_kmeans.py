"""Online mini-batch k-means over the post stream.

Each micro-batch is featurized with a frozen featurizer, assigned to the
current centres, and every centre moves by c = (v c + sum x) / (v + m),
v += m (Sculley 2010), m the batch rows it won.  Centres and weights are
written as one version per batch id; a batch starts from the newest version
before it, so a replay after a restart recomputes the same version.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators.describe import top_terms, vocabulary_terms
from topicmill.operators.corpus import CORPUS_COLUMNS, validate_posts
from topicmill.operators.kmeans import pass_statistics
from topicmill.operators.model import TopicModel
from topicmill.sources.tables import POSTS_SCHEMA
from topicmill.streaming.common import read_stream, run_batches, save_batch, version_before


def _save(spark, centres, weights, versions, batch_id):
    rows = [(i, float(weights[i]), [float(x) for x in c]) for i, c in enumerate(centres)]
    save_batch(spark.createDataFrame(rows, "cluster int, weight double, center array<double>").coalesce(1),
               versions, batch_id)


def _load(table: DataFrame):
    rows = table.orderBy("cluster").collect()
    return (np.array([r["center"] for r in rows], dtype=np.float64),
            np.array([r["weight"] for r in rows], dtype=np.float64))


def stream_minibatch_kmeans(spark: SparkSession, source_dir: str, newsgroups: DataFrame,
                            model: TopicModel, out_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int = 1) -> DataFrame:
    """Keep centres current as posts arrive; returns the newest centres table.

    ``model`` supplies the frozen featurizer and the starting centres (with
    weight 0, so the first batch decides their position).
    """
    posts = read_stream(spark, source_dir, POSTS_SCHEMA, max_files_per_trigger)
    valid = (validate_posts(posts, newsgroups).where(F.col("reason").isNull())
             .select(*CORPUS_COLUMNS).dropDuplicates(["doc_id"]))
    versions = os.path.join(out_dir, "centres")
    k = model.k

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prev = version_before(spark, versions, batch_id)
        centres, weights = (model.centres.copy(), np.zeros(k)) if prev is None else _load(prev)
        feats = model.features(batch.select("doc_id", "text"))
        sums, counts, _, _ = pass_statistics(feats, centres)
        won = counts > 0
        centres[won] = (weights[won, None] * centres[won] + sums[won]) / (weights[won] + counts[won])[:, None]
        weights = weights + counts
        _save(spark, centres, weights, versions, batch_id)

    run_batches(valid, write_batch, checkpoint_dir)
    latest = version_before(spark, versions, 1 << 62)
    centres, weights = (model.centres, np.zeros(k)) if latest is None else _load(latest)
    return describe_centres(spark, centres, weights, model)


def describe_centres(spark: SparkSession, centres: np.ndarray, weights: np.ndarray,
                     model: TopicModel) -> DataFrame:
    """(cluster, name, n_points, top_terms) of the current centres."""
    term_centres = centres if model.projection is None else centres @ model.projection.T
    terms = top_terms(term_centres, vocabulary_terms(model.featurizer.vocab))
    rows = [(i, f"Cluster {i:02d}", int(round(weights[i])), t) for i, t in enumerate(terms)]
    return spark.createDataFrame(rows, "cluster int, name string, n_points long, top_terms string")
