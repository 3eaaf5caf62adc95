"""Latent semantic analysis jobs: bases, projections, variance, back-projection."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from topicmill.functions.vectors import project_rows
from topicmill.operators import lsa as L
from topicmill.operators.describe import centres_to_long
from topicmill.operators.metrics import silhouette
from topicmill.operators.model import unit_rows
from topicmill.plans.cluster_jobs import SILHOUETTE_SAMPLE, silhouette_points
from topicmill.plans.common import CorpusFeatures, corpus_features, fixed_start_kmeans

DEFAULT_RANK = 100


def lsa_fit(spark: SparkSession, data_dir: str, r: int = DEFAULT_RANK) -> DataFrame:
    """Exact top-r basis of the TF-IDF matrix."""
    cf = corpus_features(spark, data_dir, checkpoint=True)
    s, v = L.exact_svd(cf.features, cf.dim, r)
    return L.basis_table(spark, s, v, cf.vocab)


def lsa_fit_randomized(spark: SparkSession, data_dir: str, r: int = DEFAULT_RANK,
                       seed: int = 0) -> DataFrame:
    """Approximate top-r basis by randomized subspace iteration."""
    cf = corpus_features(spark, data_dir, checkpoint=True)
    s, v = L.randomized_svd(cf.features, cf.dim, r, seed=seed)
    return L.basis_table(spark, s, v, cf.vocab)


def _basis(cf: CorpusFeatures, r: int, exact: bool):
    solver = L.exact_svd if exact else L.randomized_svd
    return solver(cf.features, cf.dim, r)


def latent(cf: CorpusFeatures, v: np.ndarray) -> DataFrame:
    """(doc_id, latent): every document's projection, r zeros for a zero vector."""
    return project_rows(cf.features, v).select("doc_id", "latent")


def lsa_project(spark: SparkSession, data_dir: str, r: int = DEFAULT_RANK, exact: bool = True) -> DataFrame:
    cf = corpus_features(spark, data_dir, checkpoint=True)
    _, v = _basis(cf, r, exact)
    return latent(cf, v)


def normalize_rows(spark: SparkSession, data_dir: str, r: int = DEFAULT_RANK, exact: bool = True) -> DataFrame:
    cf = corpus_features(spark, data_dir, checkpoint=True)
    _, v = _basis(cf, r, exact)
    return latent(cf, v).select("doc_id", unit_rows("latent").alias("latent"))


def variance_ratio(cf: CorpusFeatures, v: np.ndarray, x_stats=None) -> float:
    x_stats = x_stats or L.column_sums(cf.features, cf.dim)
    return L.explained_variance(x_stats, L.latent_column_stats(latent(cf, v)))


def lsa_explained_variance(spark: SparkSession, data_dir: str, r: int = DEFAULT_RANK,
                           exact: bool = True) -> DataFrame:
    cf = corpus_features(spark, data_dir, checkpoint=True)
    _, v = _basis(cf, r, exact)
    ratio = variance_ratio(cf, v)
    return spark.createDataFrame([(float(ratio), L.percent(ratio))], "ratio double, pct int")


def lsa_rank_sweep(spark: SparkSession, data_dir: str, ranks=(10, 50, 100, 200)) -> DataFrame:
    """Explained variance for several ranks from one exact basis of the largest rank."""
    cf = corpus_features(spark, data_dir, checkpoint=True)
    top = max(ranks)
    s, v = L.exact_svd(cf.features, cf.dim, top)
    x_stats = L.column_sums(cf.features, cf.dim)
    rows = []
    for r in sorted(ranks):
        ratio = variance_ratio(cf, v[:, :r], x_stats)
        rows.append((int(r), float(ratio), L.percent(ratio), float(s[r - 1])))
    return spark.createDataFrame(rows, "r int, ratio double, pct int, sigma_r double")


def back_project(spark: SparkSession, centres: np.ndarray, v: np.ndarray, vocab: DataFrame) -> DataFrame:
    """Term-space weights C V^T of latent centres: (cluster, term_idx, term, weight)."""
    return centres_to_long(spark, centres @ v.T, vocab)


def lsa_back_project(spark: SparkSession, data_dir: str, r: int = DEFAULT_RANK,
                     exact: bool = True) -> DataFrame:
    """Latent centres of the reproducible k-means on unit latent rows, mapped back."""
    cf = corpus_features(spark, data_dir, checkpoint=True)
    _, v = _basis(cf, r, exact)
    cl = fixed_start_kmeans(latent_space(cf, v))
    return back_project(spark, cl.centres, v, cf.vocab)


def silhouette_latent(spark: SparkSession, data_dir: str, r: int = DEFAULT_RANK) -> DataFrame:
    """Silhouette of the reproducible k-means on unit latent rows, measured between these rows within the usual sample."""
    cf = corpus_features(spark, data_dir, checkpoint=True)
    _, v = _basis(cf, r, exact=True)
    space = latent_space(cf, v)
    return silhouette(silhouette_points(space, fixed_start_kmeans(space).assignment, SILHOUETTE_SAMPLE), space.dim)


def latent_features(cf: CorpusFeatures, v: np.ndarray, normalize: bool = True) -> DataFrame:
    """Unit-length latent rows in packed form (idx = 0..r-1), checkpointed."""
    from topicmill.operators.model import latent_rows
    from topicmill.session import cut_lineage
    rows = latent_rows(project_rows(cf.features, v), normalize=normalize)
    return cut_lineage(rows.select("doc_id", "idx", "val"))


def _with_features(cf, feats):
    import copy
    fitted = copy.copy(cf.fitted)
    fitted.features = feats
    return fitted


class _Latent(CorpusFeatures):
    """CorpusFeatures whose feature rows live in the latent space."""

    def __init__(self, cf: CorpusFeatures, feats: DataFrame, r: int):
        super().__init__(corpus=cf.corpus, fitted=_with_features(cf, feats), labels=cf.labels)
        self._r = r

    @property
    def dim(self) -> int:
        return self._r


def latent_space(cf: CorpusFeatures, v: np.ndarray, normalize: bool = True) -> CorpusFeatures:
    """The corpus features replaced by (normalized) latent rows."""
    return _Latent(cf, latent_features(cf, v, normalize), v.shape[1])

