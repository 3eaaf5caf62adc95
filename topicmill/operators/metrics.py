"""Clustering quality: label metrics from one contingency table, silhouettes.

Label metrics (homogeneity, completeness, V-measure, adjusted Rand) read only
the contingency table ``groupBy(label, cluster).count()``, whose size is
bounded by (labels x clusters), so they cost one aggregation over the data.
Every per-label or per-cluster sum is rewritten as a sum over cells, which
keeps the whole computation in a single aggregate.

The silhouette needs all pairwise distances of the measured points.  Points
are dealt into blocks and every pair of blocks meets in one group of a
grouped-map kernel, which measures each distance once and returns per-point,
per-cluster distance sums only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.vectors import PackedRows, flatten_rows, row_products


def crosstab(partition: DataFrame, a: str = "label", b: str = "cluster") -> DataFrame:
    """Contingency table: (a, b, n_docs) for every non-empty cell."""
    return partition.groupBy(a, b).agg(F.count(F.lit(1)).alias("n_docs"))


def _pairs(x: F.Column) -> F.Column:
    return x * (x - F.lit(1.0)) / F.lit(2.0)


def label_scores(partition: DataFrame, a: str = "label", b: str = "cluster") -> DataFrame:
    """One row: n, homogeneity, completeness, v_measure, adjusted_rand.

    ``a`` plays the role of the true labels, ``b`` that of the clusters.
    """
    cells = crosstab(partition, a, b).withColumn("nij", F.col("n_docs").cast("double"))
    cells = (cells
             .withColumn("ai", F.sum("nij").over(Window.partitionBy(a)))
             .withColumn("bj", F.sum("nij").over(Window.partitionBy(b)))
             .withColumn("n", F.sum("nij").over(Window.partitionBy(F.lit(1)))))
    p = F.col("nij") / F.col("n")
    sums = cells.agg(
        F.first("n").alias("n"),
        F.sum(p * F.log(F.col("n") * F.col("nij") / (F.col("ai") * F.col("bj")))).alias("mi"),
        (-F.sum(p * F.log(F.col("ai") / F.col("n")))).alias("h_a"),
        (-F.sum(p * F.log(F.col("bj") / F.col("n")))).alias("h_b"),
        F.sum(_pairs(F.col("nij"))).alias("s"),
        F.sum(F.col("nij") * (F.col("ai") - 1.0) / 2.0).alias("pa"),
        F.sum(F.col("nij") * (F.col("bj") - 1.0) / 2.0).alias("pb"),
    )
    mi = F.greatest(F.col("mi"), F.lit(0.0))
    h = F.when(F.col("h_a") <= 0, F.lit(1.0)).otherwise(mi / F.col("h_a"))
    c = F.when(F.col("h_b") <= 0, F.lit(1.0)).otherwise(mi / F.col("h_b"))
    scored = sums.withColumn("homogeneity", h).withColumn("completeness", c)
    v = F.when(F.col("homogeneity") + F.col("completeness") == 0, F.lit(0.0)).otherwise(
        2.0 * F.col("homogeneity") * F.col("completeness") / (F.col("homogeneity") + F.col("completeness")))
    pn = _pairs(F.col("n"))
    expected = F.when(pn > 0, F.col("pa") * F.col("pb") / pn).otherwise(F.lit(0.0))
    denom = (F.col("pa") + F.col("pb")) / 2.0 - expected
    ari = F.when((pn <= 0) | (denom == 0), F.lit(1.0)).otherwise((F.col("s") - expected) / denom)
    return scored.select(F.col("n").cast("long").alias("n"), "homogeneity", "completeness",
                         v.alias("v_measure"), ari.alias("adjusted_rand"))


def cluster_purity(partition: DataFrame) -> DataFrame:
    """Per cluster: size, majority label (ties to the code-point-first), its share."""
    cells = crosstab(partition)
    best = cells.groupBy("cluster").agg(
        F.sum("n_docs").alias("n_docs"),
        F.min(F.struct((-F.col("n_docs")).alias("neg"), F.col("label").alias("label"))).alias("top"))
    return best.select("cluster", F.col("n_docs").cast("long").alias("n_docs"),
                       F.col("top.label").alias("majority_label"),
                       (-F.col("top.neg") / F.col("n_docs")).alias("majority_share"))


def misplaced_posts(partition: DataFrame, purity: DataFrame) -> DataFrame:
    """Documents whose label differs from their cluster's majority label."""
    majority = F.broadcast(purity.select("cluster", "majority_label"))
    return (partition.join(majority, "cluster")
            .where(F.col("label") != F.col("majority_label"))
            .select("doc_id", "label", "cluster", "majority_label"))


# Bounds of the rows per block: small inputs still make enough pairs of blocks for many tasks,
# and a task holds two blocks.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 1000, 30_000
BLOCKS = 16
# Rows of either side whose distances are held at once.
TILE_ROWS = 1000


def _tiles(rows: pa.Table, clusters: np.ndarray) -> list[tuple]:
    """Slices of a block: ids, packed rows, squared lengths and a 0/1 matrix of cluster membership."""
    tiles = []
    for start in range(0, rows.num_rows, TILE_ROWS):
        part = rows.slice(start, TILE_ROWS).combine_chunks().to_batches()[0]
        row, idx, val = flatten_rows(part, "idx", "val")
        own = np.searchsorted(clusters, part.column("cluster").to_numpy(zero_copy_only=False))
        tiles.append((part.column("doc_id").to_numpy(zero_copy_only=False), PackedRows(part.num_rows, row, idx, val),
                      np.bincount(row, weights=val * val, minlength=part.num_rows), np.eye(len(clusters))[own]))
    return tiles


def _tile_distances(left: tuple, right: tuple, dim: int) -> np.ndarray:
    d2 = left[2][:, None] + right[2] - 2.0 * row_products(left[1], right[1], dim)
    d2[d2 < 1e-14] = 0.0
    return np.sqrt(d2, out=d2)


def _distance_sums(pair: pa.Table, clusters: np.ndarray, dim: int) -> pa.Table:
    """Distance sums from each row of two blocks to each cluster of the other block (or of its own, if both are one)."""
    one_block = pair["low"][0] == pair["high"][0]
    left = _tiles(pair.filter(pc.equal(pair["block"], pair["low"])), clusters)
    right = left if one_block else _tiles(pair.filter(pc.equal(pair["block"], pair["high"])), clusters)
    left_sums = [np.zeros_like(members) for *_, members in left]
    right_sums = left_sums if one_block else [np.zeros_like(members) for *_, members in right]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            if one_block and j < i:
                continue
            dist = _tile_distances(a, b, dim)
            if a is b:
                np.fill_diagonal(dist, 0.0)
            else:
                right_sums[j] += dist.T @ a[3]
            left_sums[i] += dist @ b[3]
    tiles, sums = (left, left_sums) if one_block else (left + right, left_sums + right_sums)
    flat = np.concatenate(sums).reshape(-1)
    return pa.table({"doc_id": np.concatenate([ids for ids, *_ in tiles]),
                     "own": np.concatenate([members.argmax(axis=1) for *_, members in tiles]).astype(np.int32),
                     "sums": pa.ListArray.from_arrays(np.arange(0, flat.size + 1, len(clusters), dtype=np.int32), flat)})


def silhouette(points: DataFrame, dim: int, block_rows: int | None = None) -> DataFrame:
    """Mean silhouette of ``points`` (doc_id, cluster, idx, val), Euclidean; each doc_id is one point.

    One row: silhouette, n_points.  Raises if the points hold fewer than two
    clusters or as many clusters as points.
    """
    sizes = points.groupBy("cluster").count().orderBy("cluster").collect()
    n, k = sum(r["count"] for r in sizes), len(sizes)
    if k < 2 or k >= n:
        raise ValueError(f"silhouette needs 2 <= clusters < points; got {k} clusters, {n} points")
    block_rows = block_rows or min(max(n // BLOCKS, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
    blocks = -(-n // block_rows)
    clusters = np.array([r["cluster"] for r in sizes])
    pairs = (points.select("doc_id", "cluster", "idx", "val", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
             .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("doc_id", "cluster", "idx", "val", "block", F.least("block", "partner").alias("low"),
                     F.greatest("block", "partner").alias("high")))
    partial = pairs.groupBy("low", "high").applyInArrow(lambda pair: _distance_sums(pair, clusters, dim),
                                                        "doc_id long, own int, sums array<double>")
    totals = (partial.groupBy("doc_id", "own").agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
              .withColumn("sums", vector_to_array("sums")))
    counts = F.array(*[F.lit(float(r["count"])) for r in sizes])
    means = F.zip_with("sums", counts, lambda total, count: total / count)
    others = F.filter(means, lambda _, i: i != F.col("own"))
    n_own = F.get(counts, F.col("own"))
    per_point = totals.select(F.when(n_own > 1, F.get("sums", F.col("own")) / (n_own - 1)).alias("a"),
                              F.array_min(others).alias("b"))
    s = (F.when(F.col("a").isNull() | (F.greatest("a", "b") == 0), F.lit(0.0))
         .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b")))
    return per_point.agg(F.avg(s).alias("silhouette"), F.count(F.lit(1)).alias("n_points"))
