"""Latent semantic analysis: truncated SVD of the uncentred TF-IDF matrix.

Two solvers, both returning (singular values, V) with V of shape
(n_features x r), components in decreasing singular value, each sign chosen
so that its largest-magnitude loading is positive:

* ``exact_svd``: block Lanczos on distributed Gram-matrix products, until the
  residuals vanish.
* ``randomized_svd``: subspace iteration (Halko, Martinsson and Tropp
  2011).  Each power step is one pass: every partition multiplies its rows
  by the broadcast basis and returns its part of X^T X Q, and the parts are
  summed with ``Summarizer``.  Only n_features x (r + oversampling) numbers
  reach the driver, where the basis is re-orthonormalized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicmill.functions.vectors import add_gram_product, flatten_rows


def fix_signs(v: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry (first on ties) is positive."""
    v = v.copy()
    lead = np.argmax(np.abs(v), axis=0)
    signs = np.sign(v[lead, np.arange(v.shape[1])])
    signs[signs == 0] = 1.0
    return v * signs


# Singular values below this share of the largest are rounding errors of a lower rank.
RANK_TOLERANCE = 1e-7


def complete_basis(s: np.ndarray, v: np.ndarray, r: int) -> tuple[np.ndarray, np.ndarray]:
    """Exactly ``r`` components: those beyond the matrix's rank are 0, with orthonormal vectors."""
    rank = int((s > RANK_TOLERANCE * s.max(initial=0)).sum())
    v = v[:, :rank]
    if rank < r:
        rest = np.random.default_rng(0).standard_normal((v.shape[0], r - rank))
        for _ in range(2):
            rest, _ = np.linalg.qr(rest - v @ (v.T @ rest))
        v = np.hstack([v, rest])
    return np.concatenate([s[:rank], np.zeros(r)])[:r], v[:, :r]


# Rows of X^T X Q per partial-sum chunk: bounds the size of every aggregated
# vector, and lets chunks be summed in parallel.
GRAM_CHUNK_ROWS = 512


def gram_times(features: DataFrame, q: np.ndarray) -> np.ndarray:
    """X^T (X Q) for the feature matrix X, summed over partitions."""
    dim, width = q.shape
    bc = features.sparkSession.sparkContext.broadcast(np.ascontiguousarray(q))
    schema = T.StructType([T.StructField("chunk", T.IntegerType(), False),
                           T.StructField("part", T.ArrayType(T.DoubleType(), False))])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = np.ascontiguousarray(bc.value.T)
        total = np.zeros((width, dim))
        for batch in batches:
            add_gram_product(total, batch, columns)
        acc = np.ascontiguousarray(total.T)
        starts = list(range(0, dim, GRAM_CHUNK_ROWS))
        ids = pa.array(np.arange(len(starts), dtype=np.int32), pa.int32())
        pieces = [acc[a:a + GRAM_CHUNK_ROWS].reshape(-1) for a in starts]
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
        parts = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()),
                                              pa.array(np.concatenate(pieces), pa.float64()))
        yield pa.RecordBatch.from_arrays([ids, parts.cast(pa.list_(pa.float64()))], names=["chunk", "part"])

    parts = features.select("idx", "val").mapInArrow(kernel, schema)
    summed = (parts.groupBy("chunk").agg(Summarizer.sum(array_to_vector("part")).alias("s"))
              .orderBy("chunk").collect())
    bc.unpersist()
    return np.concatenate([np.asarray(r["s"].toArray()) for r in summed]).reshape(dim, width)


# Largest residual of an exact component, relative to the largest eigenvalue of X^T X.
EXACT_RESIDUAL = 1e-10

# Size of the subspace searched, as a multiple of the directions kept when it is reduced.
# Fewer take less memory but many more passes over the rows.
SUBSPACE_BLOCKS = 12

# Passes from new random directions that must find no further component before a basis is final.
CONFIRMING_PASSES = 4


def apart_from(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """``block`` without its share in the orthonormal ``basis``; the second time removes rounding errors."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    return block


def exact_svd(features: DataFrame, dim: int, r: int, oversample: int = 20,
              seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Top ``r`` singular values and right singular vectors, to rounding.

    Block Lanczos with thick restarts (Wu and Simon 2000): each pass over the rows adds the image
    of the newest block to the subspace searched, until the residuals of all components vanish.
    Blocks have only ``oversample`` directions, as a subspace built from narrow blocks holds the components
    long before one of the same size built from wide blocks.  A singular value that occurs more often than
    that can't come from one start, so the search goes on from new directions until these bring nothing.
    Before the subspace outgrows ``SUBSPACE_BLOCKS`` times r + ``oversample`` directions, it is
    reduced to its best approximations; the driver holds n_features numbers per direction, twice.
    """
    if not 0 < r < dim:
        raise ValueError(f"need 0 < r < n_features; got r={r}, n_features={dim}")
    rng, width, kept = np.random.default_rng(seed), min(dim, oversample), min(dim, r + oversample)
    block, _ = np.linalg.qr(rng.standard_normal((dim, width)))
    basis = images = np.zeros((dim, 0))
    small, confirmed = np.zeros((0, 0)), -1
    while True:
        image = gram_times(features, block)
        side, corner = basis.T @ image, block.T @ image
        small = np.block([[small, side], [side.T, (corner + corner.T) / 2.0]])
        basis, images = np.hstack([basis, block]), np.hstack([images, image])
        evals, evecs = np.linalg.eigh(small)
        evals, best = evals[::-1][:kept], evecs[:, ::-1][:, :kept]
        v = basis @ best[:, :r]
        largest = max(evals[0], np.finfo(float).tiny)
        residuals = np.linalg.norm(images @ best[:, :r] - v * evals[:r], axis=0)
        found = len(residuals) == r and residuals.max() <= EXACT_RESIDUAL * largest
        confirmed = confirmed + 1 if found else -1
        if confirmed == CONFIRMING_PASSES or basis.shape[1] == dim:
            s, v = complete_basis(np.sqrt(np.maximum(evals[:r], 0.0)), v, r)
            return s, fix_signs(v)
        directions, lengths, _ = np.linalg.svd(apart_from(basis, image), full_matrices=False)
        # directions that hold only rounding errors lead nowhere
        block = directions[:, lengths > 1e-12 * largest]
        if confirmed == 0 or not block.shape[1]:
            block = rng.standard_normal((dim, width))
        block, _ = np.linalg.qr(apart_from(basis, block[:, :dim - basis.shape[1]]))
        block, _ = np.linalg.qr(apart_from(basis, block))
        if basis.shape[1] + block.shape[1] > SUBSPACE_BLOCKS * kept:
            basis, images, small = basis @ best, images @ best, np.diag(evals)


def randomized_svd(features: DataFrame, dim: int, r: int, n_iter: int = 7,
                   oversample: int = 20, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Approximate top-``r`` singular values and right singular vectors."""
    if not 0 < r < dim:
        raise ValueError(f"need 0 < r < n_features; got r={r}, n_features={dim}")
    width = min(dim, r + oversample)
    rng = np.random.default_rng(seed)
    q, _ = np.linalg.qr(rng.standard_normal((dim, width)))
    for _ in range(n_iter):
        q, _ = np.linalg.qr(gram_times(features, q))
    # Rayleigh-Ritz on the subspace: Q^T X^T X Q = W diag(s^2) W^T.
    small = q.T @ gram_times(features, q)
    small = (small + small.T) / 2.0
    evals, evecs = np.linalg.eigh(small)
    order = np.argsort(-evals)[:r]
    s = np.sqrt(np.maximum(evals[order], 0.0))
    return s, fix_signs(q @ evecs[:, order])


def basis_table(spark, s: np.ndarray, v: np.ndarray, vocab: DataFrame) -> DataFrame:
    """(component, singular_value, term_idx, term, loading) rows of a basis."""
    dim, r = v.shape
    comp = np.repeat(np.arange(r), dim)
    term = np.tile(np.arange(dim), r)
    pdf = {"component": comp.astype(np.int32), "singular_value": s[comp],
           "term_idx": term.astype(np.int32), "loading": v.T.reshape(-1)}
    import pandas as pd
    rows = spark.createDataFrame(pd.DataFrame(pdf),
                                 "component int, singular_value double, term_idx int, loading double")
    return rows.join(vocab.select("term_idx", "term"), "term_idx").select(
        "component", "singular_value", "term_idx", "term", "loading")


def sums_and_squares(rows: DataFrame, dim: int = 0) -> tuple[np.ndarray, float, int]:
    """Sum per column, sum of all squares and number of packed rows (idx, val), reduced partition by partition.

    Rows that fill all their columns need no ``dim``.
    """
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, squares, n = np.zeros(dim), 0.0, 0
        for batch in batches:
            if batch.num_rows:
                _, flat_idx, flat_val = flatten_rows(batch, "idx", "val")
                sums = np.bincount(flat_idx, flat_val, dim) + (sums if n else 0.0)
                squares += float(flat_val @ flat_val)
                n += batch.num_rows
        if n:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(sums) + 2), "part": np.concatenate(([n, squares], sums))})

    parts = rows.select("idx", "val").mapInArrow(kernel, "at long, part double")
    total = parts.groupBy("at").agg(F.sum("part").alias("part")).orderBy("at").toArrow()["part"].to_numpy()
    return (total[2:], float(total[1]), int(total[0])) if len(total) else (np.zeros(dim), 0.0, 0)


def column_sums(features: DataFrame, dim: int) -> tuple[np.ndarray, float, int]:
    """Column sums of X, the sum of squared entries, and the row count."""
    return sums_and_squares(features, dim)


def latent_column_stats(latent: DataFrame, col: str = "latent") -> tuple[np.ndarray, float]:
    """Column sums of a dense latent table and its sum of squared entries."""
    return sums_and_squares(latent.select(F.sequence(F.lit(0), F.size(col) - 1).alias("idx"), F.col(col).alias("val")))[:2]


def explained_variance(x_stats, z_stats) -> float:
    """Sum of column variances of Z over that of X (same divisor on both sides)."""
    x_sums, x_ss, n = x_stats
    z_sums, z_ss = z_stats
    if n == 0:
        return 0.0
    total = x_ss / n - float(np.sum((x_sums / n) ** 2))
    kept = z_ss / n - float(np.sum((z_sums / n) ** 2))
    return kept / total if total > 0 else 0.0


def percent(ratio: float) -> int:
    """Whole percent, truncated toward zero."""
    return int(np.trunc(ratio * 100.0))
