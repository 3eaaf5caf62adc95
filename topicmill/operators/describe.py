"""Describing clusters: label centroids, top terms, sizes, members, trends."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmill.functions.text import cluster_name
from topicmill.functions.timeparts import utc_week_start

DEFAULT_TOP_TERMS = 10

# Weights are rounded to this many decimals before ranking, so that sums
# taken in a different order cannot swap two terms of equal weight.
RANK_DECIMALS = 12


def group_sums(features: DataFrame, key: str) -> DataFrame:
    """(key, term_idx, total weight, n_rows) summed over each group's rows."""
    sizes = features.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    entries = features.select(key, F.explode(F.zip_with(
        "idx", "val", lambda i, v: F.struct(i.alias("term_idx"), v.alias("w")))).alias("e"))
    sums = entries.groupBy(key, F.col("e.term_idx").alias("term_idx")).agg(F.sum("e.w").alias("total"))
    return sums.join(F.broadcast(sizes), key)


def label_centroids(features: DataFrame, labelled: DataFrame, vocab: DataFrame) -> DataFrame:
    """Mean TF-IDF vector per label id: (cluster, term_idx, term, weight), non-zero only.

    ``labelled`` maps doc_id to label_id; the mean divides by all the group's
    documents, zero vectors included.
    """
    rows = features.join(labelled.select("doc_id", F.col("label_id").alias("cluster")), "doc_id")
    sums = group_sums(rows, "cluster")
    names = vocab.select("term_idx", "term")
    return (sums.join(names, "term_idx")
            .select("cluster", "term_idx", "term", (F.col("total") / F.col("n_rows")).alias("weight"))
            .where(F.col("weight") != 0))


def centres_from_long(long_centres: DataFrame, k: int, dim: int) -> np.ndarray:
    """Dense (k x dim) matrix from (cluster, term_idx, weight) rows (model-sized)."""
    t = long_centres.select("cluster", "term_idx", "weight").toArrow()
    out = np.zeros((k, dim))
    out[t.column("cluster").to_numpy(), t.column("term_idx").to_numpy()] = t.column("weight").to_numpy()
    return out


def centres_to_long(spark: SparkSession, centres: np.ndarray, vocab: DataFrame | None = None) -> DataFrame:
    """(cluster, term_idx[, term], weight) rows of the non-zero centre entries."""
    c, t = np.nonzero(centres)
    df = spark.createDataFrame(
        [(int(a), int(b), float(centres[a, b])) for a, b in zip(c, t)],
        "cluster int, term_idx int, weight double")
    if vocab is not None:
        df = df.join(vocab.select("term_idx", "term"), "term_idx") \
            .select("cluster", "term_idx", "term", "weight")
    return df


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """Terms by term_idx (the vocabulary is model-sized)."""
    rows = vocab.select("term_idx", "term").orderBy("term_idx").collect()
    return [r["term"] for r in rows]


def top_terms(centres: np.ndarray, terms: list[str], n_terms: int = DEFAULT_TOP_TERMS) -> list[str]:
    """Per centre, its ``n_terms`` heaviest terms space-joined; ties by term.

    Terms are indexed in code-point order, so ordering ties by index orders
    them by term.  Absent terms weigh 0 and take part in the ranking.
    """
    out = []
    index = np.arange(centres.shape[1])
    for row in np.round(centres, RANK_DECIMALS):
        order = np.lexsort((index, -row))[:n_terms]
        out.append(" ".join(terms[i] for i in order))
    return out


def top_terms_table(spark: SparkSession, centres: np.ndarray, terms: list[str],
                    n_terms: int = DEFAULT_TOP_TERMS) -> DataFrame:
    """(cluster, name, top_terms) for every centre."""
    rows = [(i, t) for i, t in enumerate(top_terms(centres, terms, n_terms))]
    df = spark.createDataFrame(rows, "cluster int, top_terms string")
    return df.select("cluster", cluster_name(F.col("cluster")).alias("name"), "top_terms")


def cluster_sizes(assignment: DataFrame, k: int) -> DataFrame:
    """(cluster, n_docs) for clusters 0..k-1, zero for empty ones."""
    spark = assignment.sparkSession
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    counts = assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_docs"))
    return (ids.join(F.broadcast(counts), "cluster", "left")
            .select("cluster", F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs")))


def ranked_members(assignment: DataFrame, n: int, farthest: bool = False) -> DataFrame:
    """Per cluster, the ``n`` members nearest (or farthest) from the centre.

    The filter on ``row_number`` lets Spark plan a partial window group limit
    before the shuffle: each map task sends at most ``n`` rows per cluster,
    so a cluster holding most of the corpus costs no more to shuffle than a
    small one.
    """
    order = F.desc("sq_distance") if farthest else F.asc("sq_distance")
    w = Window.partitionBy("cluster").orderBy(order, F.asc("doc_id"))
    return (assignment.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def weekly_trend(corpus: DataFrame, assignment: DataFrame) -> DataFrame:
    """Posts per ISO week (Monday, UTC) and cluster, with their share of the week."""
    dated = (corpus.where(F.col("posted_at").isNotNull())
             .select("doc_id", utc_week_start(F.col("posted_at")).alias("week")))
    rows = dated.join(assignment.select("doc_id", "cluster"), "doc_id")
    counts = rows.groupBy("week", "cluster").agg(F.count(F.lit(1)).alias("n_docs"))
    week_total = F.sum("n_docs").over(Window.partitionBy("week"))
    return counts.withColumn("share", F.col("n_docs") / week_total)
