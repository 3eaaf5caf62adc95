"""Clustering jobs: k-means variants, descriptions and quality reports.

Unless told otherwise they cluster the TF-IDF features of the whole corpus
with the reproducible k-means (hash-order start, five Lloyd iterations,
seed 42, k = number of labels), so their results can be recomputed exactly.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import cluster_name, own_words
from topicmill.operators import describe as D
from topicmill.operators import kmeans as km
from topicmill.operators import metrics as M
from topicmill.operators.corpus import first_in_hash_order, label_index, without_group
from topicmill.plans.common import (Clustering, CorpusFeatures, corpus, corpus_features,
                                    fixed_start_kmeans, label_centres, n_labels, partition_table)
from topicmill.sources.tables import read_table

DEFAULT_SEED = 42
DEFAULT_ITERATIONS = 5


def _fixed(spark, data_dir, k=None, iterations=DEFAULT_ITERATIONS, seed=DEFAULT_SEED):
    cf = corpus_features(spark, data_dir, checkpoint=True)
    return cf, fixed_start_kmeans(cf, k, iterations, seed)


def kmeans_lloyd_fixed_start(spark: SparkSession, data_dir: str, k: int | None = None,
                             iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    _, cl = _fixed(spark, data_dir, k, iterations, seed)
    return cl.assignment


def kmeans_inertia_trace(spark: SparkSession, data_dir: str, k: int | None = None,
                         iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    _, cl = _fixed(spark, data_dir, k, iterations, seed)
    return spark.createDataFrame(cl.result.trace, "iteration int, inertia double, n_moved long")


def _scores(cf: CorpusFeatures, assignment: DataFrame) -> dict:
    return M.label_scores(partition_table(cf, assignment)).first().asDict()


def kmeans_k_sweep(spark: SparkSession, data_dir: str, ks=(5, 10, 15, 20, 25, 30),
                   iterations: int = DEFAULT_ITERATIONS, seed: int = DEFAULT_SEED) -> DataFrame:
    cf = corpus_features(spark, data_dir, checkpoint=True)
    rows = []
    for k in ks:
        cl = fixed_start_kmeans(cf, k, iterations, seed)
        assigned = cl.assignment.persist()
        inertia = assigned.agg(F.sum("sq_distance")).first()[0]
        s = _scores(cf, assigned)
        rows.append((int(k), float(inertia), float(s["v_measure"]), float(s["adjusted_rand"])))
        assigned.unpersist()
    return spark.createDataFrame(rows, "k int, inertia double, v_measure double, adjusted_rand double")


def seed_stability(spark: SparkSession, data_dir: str, seeds=(42, 7, 11, 3),
                   iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    cf = corpus_features(spark, data_dir, checkpoint=True)
    runs = {}
    for s in seeds:
        cl = fixed_start_kmeans(cf, None, iterations, s)
        a = cl.assignment.persist()
        runs[s] = (a, float(a.agg(F.sum("sq_distance")).first()[0]))
    rows = []
    for sa, sb in combinations(sorted(set(seeds)), 2):
        pair = (runs[sa][0].select("doc_id", F.col("cluster").alias("ca"))
                .join(runs[sb][0].select("doc_id", F.col("cluster").alias("cb")), "doc_id"))
        ari = M.label_scores(pair, "ca", "cb").first()["adjusted_rand"]
        rows.append((int(sa), int(sb), float(ari), runs[sa][1], runs[sb][1]))
    return spark.createDataFrame(
        rows, "seed_a long, seed_b long, adjusted_rand double, inertia_a double, inertia_b double")


def kmeanspp_seed(spark: SparkSession, data_dir: str, k: int | None = None,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    cf = corpus_features(spark, data_dir, checkpoint=True)
    k = n_labels(cf.corpus) if k is None else k
    _, ids = km.kmeanspp_start(cf.features, k, seed, cf.dim)
    return spark.createDataFrame(list(enumerate(ids)), "round int, doc_id long")


def kmeans_lloyd(spark: SparkSession, data_dir: str, k: int | None = None,
                 seed: int = DEFAULT_SEED, max_iter: int = 100) -> DataFrame:
    """Full-batch k-means from a k-means++ start, until no row moves (at most 100)."""
    cf = corpus_features(spark, data_dir, checkpoint=True)
    k = n_labels(cf.corpus) if k is None else k
    init, _ = km.kmeanspp_start(cf.features, k, seed, cf.dim)
    res = km.lloyd(cf.features, init, max_iter=max_iter)
    return km.assign(cf.features, res.centres).select("doc_id", "cluster", "sq_distance")


def kmeans_minibatch(spark: SparkSession, data_dir: str, k: int | None = None,
                     seed: int = DEFAULT_SEED, batch_size: int = 1000) -> DataFrame:
    """Mini-batch k-means (the default clustering): each post's nearest final centre; repeatable."""
    cf = corpus_features(spark, data_dir, checkpoint=True)
    k = n_labels(cf.corpus) if k is None else k
    res = km.minibatch(cf.features, k, seed, cf.dim, batch_size=batch_size)
    return km.assign(cf.features, res.centres).select("doc_id", "cluster", "sq_distance")


def label_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    cf = corpus_features(spark, data_dir)
    return D.label_centroids(cf.features, cf.labels, cf.vocab)


def nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post at its nearest label centroid (cluster = label_id)."""
    cf = corpus_features(spark, data_dir)
    centres, _ = label_centres(cf)
    return km.assign(cf.features, centres).select("doc_id", "cluster", "sq_distance")


def label_quarantined_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each post without a usable group, the group whose centroid its text is nearest to."""
    cf = corpus_features(spark, data_dir)
    centres, _ = label_centres(cf)
    lost = without_group(read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "newsgroups"))
    placed = km.assign(cf.fitted.model.transform(lost, keys=("doc_id", "reason")), centres)
    known = F.size("idx") > 0
    return (placed.join(F.broadcast(label_index(cf.corpus)), F.col("cluster") == F.col("label_id"), "left")
            .select("doc_id", "reason", F.when(known, F.col("label")).alias("proposed_label"),
                    F.when(known, F.col("sq_distance")).alias("sq_distance")))


def clustering_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well clusters fit the groups with whole texts and with the authors' own words only."""
    docs = corpus(spark, data_dir)
    k, found = n_labels(docs), []
    for variant, text in (("full", F.col("text")), ("body", own_words(F.col("text")))):
        cf = corpus_features(spark, data_dir, docs.withColumn("text", text), checkpoint=True)
        worded = replace(cf, fitted=replace(cf.fitted, features=cf.features.where(F.size("idx") > 0)))
        scores = M.label_scores(partition_table(cf, fixed_start_kmeans(worded, k, DEFAULT_ITERATIONS, DEFAULT_SEED).assignment))
        found.append(scores.select(F.lit(variant).alias("variant"), F.col("n").alias("n_docs"), F.lit(cf.dim).alias("n_features"),
                                   "v_measure", "adjusted_rand"))
    return found[0].unionByName(found[1])


def cluster_top_terms(spark: SparkSession, data_dir: str, n_terms: int = D.DEFAULT_TOP_TERMS) -> DataFrame:
    """Top terms of the label centroids (the default term-space centres)."""
    cf = corpus_features(spark, data_dir)
    centres, _ = label_centres(cf)
    return D.top_terms_table(spark, centres, D.vocabulary_terms(cf.vocab), n_terms)


def newsgroup_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    cf = corpus_features(spark, data_dir)
    centres, _ = label_centres(cf)
    tt = D.top_terms_table(spark, centres, D.vocabulary_terms(cf.vocab))
    sizes = cf.labels.groupBy("label", "label_id").agg(F.count(F.lit(1)).alias("n_docs"))
    return (sizes.join(tt, sizes["label_id"] == tt["cluster"])
            .select("label", "n_docs", "top_terms"))


def cluster_size_report(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Clusters of the reproducible k-means with sizes and top terms."""
    cf, cl = _fixed(spark, data_dir, k)
    k = cl.centres.shape[0]
    tt = D.top_terms_table(spark, cl.centres, D.vocabulary_terms(cf.vocab))
    return (D.cluster_sizes(cl.assignment, k).join(tt, "cluster")
            .select("cluster", "name", "n_docs", "top_terms"))


def cluster_representatives(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    _, cl = _fixed(spark, data_dir)
    return D.ranked_members(cl.assignment, n).select("cluster", "rank", "doc_id", "sq_distance")


def cluster_outliers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    cf, cl = _fixed(spark, data_dir)
    ranked = D.ranked_members(cl.assignment, n, farthest=True)
    return (ranked.join(cf.corpus.select("doc_id", "label"), "doc_id")
            .select("cluster", "rank", "doc_id", "sq_distance", "label"))


def cluster_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    cf, cl = _fixed(spark, data_dir)
    return D.weekly_trend(cf.corpus, cl.assignment)


def agreement(first: DataFrame, second: DataFrame) -> DataFrame:
    """n_docs, adjusted_rand and v_measure between two assignments (first = labels)."""
    pair = (first.select("doc_id", F.col("cluster").alias("ca"))
            .join(second.select("doc_id", F.col("cluster").alias("cb")), "doc_id"))
    return M.label_scores(pair, "ca", "cb").select(
        F.col("n").alias("n_docs"), "adjusted_rand", "v_measure")


def clustering_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible k-means against nearest label centroid."""
    cf, cl = _fixed(spark, data_dir)
    centres, _ = label_centres(cf)
    nearest = km.assign(cf.features, centres).select("doc_id", "cluster")
    return agreement(cl.assignment, nearest)


def _partition(spark, data_dir):
    cf, cl = _fixed(spark, data_dir)
    return cf, cl, partition_table(cf, cl.assignment)


def homogeneity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.label_scores(_partition(spark, data_dir)[2]).select("homogeneity")


def completeness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.label_scores(_partition(spark, data_dir)[2]).select("completeness")


def v_measure_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.label_scores(_partition(spark, data_dir)[2]).select("v_measure")


def adjusted_rand_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.label_scores(_partition(spark, data_dir)[2]).select("adjusted_rand")


def label_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.crosstab(_partition(spark, data_dir)[2])


def cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cluster_purity(_partition(spark, data_dir)[2])


def misplaced_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    part = _partition(spark, data_dir)[2].persist()
    return M.misplaced_posts(part, M.cluster_purity(part))


SILHOUETTE_SAMPLE = 1000


def silhouette_points(cf: CorpusFeatures, assignment: DataFrame, sample_size: int | None,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Feature rows with clusters; the first ``sample_size`` in hash order if given."""
    clusters = assignment.select("doc_id", "cluster")
    if sample_size is not None:
        # the ids are drawn first, so that no other feature row is moved
        clusters = clusters.join(first_in_hash_order(cf.features.select("doc_id"), seed, sample_size).select("doc_id"), "doc_id")
    return cf.features.join(clusters, "doc_id")


def silhouette_sample(spark: SparkSession, data_dir: str, sample_size: int = SILHOUETTE_SAMPLE) -> DataFrame:
    cf, cl = _fixed(spark, data_dir)
    return M.silhouette(silhouette_points(cf, cl.assignment, sample_size), cf.dim).select("silhouette")


def silhouette_full(spark: SparkSession, data_dir: str) -> DataFrame:
    cf, cl = _fixed(spark, data_dir)
    return M.silhouette(silhouette_points(cf, cl.assignment, None), cf.dim)


def scorecard(cf: CorpusFeatures, assignment: DataFrame, points_dim: int | None = None,
              points: DataFrame | None = None) -> DataFrame:
    """The five logged quality figures plus sizes, in one row."""
    assignment = assignment.persist()
    part = partition_table(cf, assignment).persist()
    s = M.label_scores(part).first()
    sizes = part.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("nl"),
                     F.count_distinct("cluster").alias("nc")).first()
    pts = points if points is not None else silhouette_points(cf, assignment, SILHOUETTE_SAMPLE)
    sil = M.silhouette(pts, points_dim or cf.dim).first()["silhouette"]
    part.unpersist()
    assignment.unpersist()
    spark = cf.corpus.sparkSession
    return spark.createDataFrame(
        [(int(sizes["n"]), int(sizes["nl"]), int(sizes["nc"]), float(s["homogeneity"]),
          float(s["completeness"]), float(s["v_measure"]), float(s["adjusted_rand"]), float(sil))],
        "n_docs long, n_labels int, n_clusters int, homogeneity double, completeness double, "
        "v_measure double, adjusted_rand double, silhouette double")


def clustering_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    cf, cl = _fixed(spark, data_dir)
    return scorecard(cf, cl.assignment)


def centroid_classifier_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-centroid classification of test posts with train-split centroids."""
    docs = corpus(spark, data_dir)
    train = docs.where(F.col("split") == "train")
    test = docs.where(F.col("split") == "test")
    cf = corpus_features(spark, data_dir, docs=train)
    centres, _ = label_centres(cf)
    index = cf.labels.select("label", "label_id").distinct()
    test_features = cf.fitted.model.transform(test)
    predicted = km.assign(test_features, centres).select("doc_id", F.col("cluster").alias("label_id"))
    names = F.broadcast(index.select(F.col("label_id"), F.col("label").alias("predicted")))
    scored = (test.select("doc_id", "label").join(predicted, "doc_id").join(names, "label_id"))
    return (scored.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.count(F.when(F.col("predicted") == F.col("label"), 1)).alias("n_correct"))
            .withColumn("recall", F.col("n_correct") / F.col("n_test")))
