"""Shared steps of the jobs: corpus, features and the reproducible clustering."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import kmeans as km
from topicmill.operators.lsa import exact_svd
from topicmill.operators.corpus import clean_corpus, encode_labels, label_index
from topicmill.operators.stopwords import ENGLISH, stop_words
from topicmill.operators.tfidf import (DEFAULT_MAX_DF, DEFAULT_MAX_FEATURES, DEFAULT_MIN_DF,
                                       FittedFeatures, fit_tfidf)
from topicmill.sources.tables import read_table


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, de-duplicated labelled corpus (see ``clean_corpus``)."""
    docs, _ = clean_corpus(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "newsgroups"))
    return docs


def english_stop_words(spark: SparkSession, data_dir: str, lists=(ENGLISH,)) -> list[str]:
    return stop_words(read_table(spark, data_dir, "stop_terms"), lists)


@dataclass
class CorpusFeatures:
    corpus: DataFrame
    fitted: FittedFeatures
    labels: DataFrame  # doc_id, label, label_id
    bases: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)  # exact latent bases found so far, by rank

    @property
    def features(self) -> DataFrame:
        return self.fitted.features

    @property
    def dim(self) -> int:
        return self.fitted.model.n_features

    @property
    def vocab(self) -> DataFrame:
        return self.fitted.model.vocab

    def exact_basis(self, r: int) -> tuple[np.ndarray, np.ndarray]:
        """Singular values and vectors of ``exact_svd``, found once for all runs on these features."""
        if r not in self.bases:
            self.bases[r] = exact_svd(self.features, self.dim, r)
        return self.bases[r]


def corpus_features(spark: SparkSession, data_dir: str, docs: DataFrame | None = None,
                    min_df: float = DEFAULT_MIN_DF, max_df: float = DEFAULT_MAX_DF,
                    max_features: int = DEFAULT_MAX_FEATURES, checkpoint: bool = False) -> CorpusFeatures:
    """TF-IDF features of the corpus (or of ``docs``).

    ``checkpoint`` writes the feature rows to a table in the checkpoint folder
    first; iterative algorithms ask for it, one-pass reports do not.
    """
    docs = corpus(spark, data_dir) if docs is None else docs
    fitted = fit_tfidf(docs, english_stop_words(spark, data_dir), min_df, max_df, max_features,
                       checkpoint=checkpoint)
    return CorpusFeatures(corpus=docs, fitted=fitted, labels=encode_labels(docs))


def n_labels(docs: DataFrame) -> int:
    return label_index(docs).count()


@dataclass
class Clustering:
    """A fitted k-means: final centres, per-document assignment, progress."""

    centres: np.ndarray
    assignment: DataFrame  # doc_id, cluster, sq_distance
    result: km.KMeansResult
    start_doc_ids: list[int]


def fixed_start_kmeans(cf: CorpusFeatures, k: int | None = None, iterations: int | None = 5,
                       seed: int = 42) -> Clustering:
    """Hash-order start and exactly ``iterations`` Lloyd iterations; None: until no row moves, at most 100."""
    k = n_labels(cf.corpus) if k is None else k
    init, ids = km.hash_walk_start(cf.features, k, seed, cf.dim)
    res = km.lloyd(cf.features, init, fixed_iterations=iterations)
    assignment = km.assign(cf.features, res.centres).select("doc_id", "cluster", "sq_distance")
    return Clustering(centres=res.centres, assignment=assignment, result=res, start_doc_ids=ids)


def partition_table(cf: CorpusFeatures, assignment: DataFrame) -> DataFrame:
    """(doc_id, label, cluster) for the label metrics."""
    return cf.corpus.select("doc_id", "label").join(assignment.select("doc_id", "cluster"), "doc_id")


def label_centres(cf: CorpusFeatures) -> tuple[np.ndarray, DataFrame]:
    """Dense label centroids (k x dim) and their long table."""
    from topicmill.operators.describe import centres_from_long, label_centroids
    long_c = label_centroids(cf.features, cf.labels, cf.vocab)
    k = cf.labels.select("label_id").distinct().count()
    return centres_from_long(long_c, k, cf.dim), long_c
