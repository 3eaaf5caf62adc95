"""Vectorized nearest-centre kernels run on executors over Arrow batches.

Feature rows are packed sparse vectors: ``idx array<int>`` and
``val array<double>``.  Each Arrow batch is flattened once into NumPy arrays
(no per-row Python), and the dot products with every centre are bin counts
over the flattened entries.  Centres are model-sized (k x dim) and travel as
a broadcast variable; callers check their size first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Centres above this size are not broadcast; see operators.kmeans for the
# join-based alternative.
MAX_BROADCAST_BYTES = 1 << 30


def centres_fit_broadcast(centres: np.ndarray) -> bool:
    return centres.size * 8 <= MAX_BROADCAST_BYTES


def flatten_rows(batch: pa.RecordBatch, idx_name: str, val_name: str):
    idx_arr = batch.column(idx_name)
    val_arr = batch.column(val_name)
    lengths = idx_arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat_idx = idx_arr.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    flat_val = val_arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.repeat(np.arange(batch.num_rows), lengths)
    return rows, flat_idx, flat_val


# Rows whose products with one centre are held at once; they stay in the processor's cache.
_DISTANCE_ROWS = 1000


def squared_distances(rows: np.ndarray, flat_idx: np.ndarray, flat_val: np.ndarray,
                      n_rows: int, centres: np.ndarray, centre_norms: np.ndarray) -> np.ndarray:
    """(n_rows x k) squared Euclidean distances from sparse rows to dense centres."""
    ends = np.cumsum(np.bincount(rows, minlength=n_rows))
    out = np.empty((n_rows, centres.shape[0]), dtype=np.float64)
    for row in range(0, n_rows, _DISTANCE_ROWS):
        stop = min(row + _DISTANCE_ROWS, n_rows)
        lo = ends[row - 1] if row else 0
        idx, val = flat_idx[lo:ends[stop - 1]], flat_val[lo:ends[stop - 1]]
        starts = np.concatenate(([lo], ends[row:stop - 1])) - lo
        some = np.flatnonzero(ends[row:stop] - lo > starts)
        part = out[row:stop]
        part[:] = centre_norms
        if not len(some):
            continue
        xx = np.add.reduceat(val * val, starts[some])
        products = np.empty(len(idx))
        for c, centre in enumerate(centres):
            np.take(centre, idx, out=products, mode="clip")
            np.multiply(products, val, out=products)
            part[some, c] = xx - 2.0 * np.add.reduceat(products, starts[some]) + centre_norms[c]
    np.maximum(out, 0.0, out=out)
    return out


def assign_nearest(df: DataFrame, centres: np.ndarray, idx_col: str = "idx", val_col: str = "val") -> DataFrame:
    """Append ``cluster int`` and ``sq_distance double`` (nearest centre, ties low)."""
    sc = df.sparkSession.sparkContext
    bc = sc.broadcast(np.ascontiguousarray(centres, dtype=np.float64))
    fields = list(df.schema.fields) + [T.StructField("cluster", T.IntegerType()),
                                        T.StructField("sq_distance", T.DoubleType())]
    schema = T.StructType(fields)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur = bc.value
        cur_norms = np.einsum("ij,ij->i", cur, cur)
        for batch in batches:
            n = batch.num_rows
            rows, flat_idx, flat_val = flatten_rows(batch, idx_col, val_col)
            d = squared_distances(rows, flat_idx, flat_val, n, cur, cur_norms)
            best = np.argmin(d, axis=1) if n else np.zeros(0, dtype=np.int64)
            cols = list(batch.columns) + [
                pa.array(best.astype(np.int32), pa.int32()),
                pa.array(d[np.arange(n), best] if n else np.zeros(0), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=[f.name for f in schema.fields])

    return df.mapInArrow(kernel, schema)


# Rows multiplied with one column of a basis at once; their entries stay in the processor's cache.
_GRAM_ROWS = 500


def add_gram_product(total: np.ndarray, batch: pa.RecordBatch, columns: np.ndarray) -> None:
    """Add X^T X q for every row q of ``columns`` to the same row of ``total``, X the packed rows of ``batch``."""
    dim = columns.shape[1]
    for start in range(0, batch.num_rows, _GRAM_ROWS):
        rows, idx, val = flatten_rows(batch.slice(start, _GRAM_ROWS), "idx", "val")
        if not len(rows):
            continue
        firsts = np.flatnonzero(np.diff(rows, prepend=-1))
        filled = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(rows)))
        products = np.empty(len(idx))
        for column, out in zip(columns, total):
            np.take(column, idx, out=products, mode="clip")
            np.multiply(products, val, out=products)
            np.take(np.add.reduceat(products, firsts), filled, out=products, mode="clip")
            np.multiply(products, val, out=products)
            out += np.bincount(idx, products, dim)


# Numbers held at once when sparse rows are spread out to full width.
_SPREAD_NUMBERS = 1 << 22


def spread_rows(batch: pa.RecordBatch, dim: int, idx_name: str = "idx", val_name: str = "val") -> Iterator[np.ndarray]:
    """The rows of ``batch`` as full-width matrices of a bounded size, in order.

    Products of such a matrix with a basis of many columns are far cheaper than sparse ones.
    All matrices share one buffer, so each is valid only until the next.
    """
    step = max(1, _SPREAD_NUMBERS // dim)
    buffer = np.zeros((min(step, batch.num_rows), dim))
    for start in range(0, batch.num_rows, step):
        part = batch.slice(start, step)
        rows, flat_idx, flat_val = flatten_rows(part, idx_name, val_name)
        buffer[rows, flat_idx] = flat_val
        yield buffer[:part.num_rows]
        buffer[rows, flat_idx] = 0.0


# Largest number of (entry x component) products held at once when projecting.
_PROJECT_CHUNK = 1 << 22


def sparse_times_dense(lengths: np.ndarray, flat_idx: np.ndarray, flat_val: np.ndarray,
                       v: np.ndarray) -> np.ndarray:
    """Dense (n x r) product of n packed sparse rows with a dense (dim x r) matrix.

    Rows are processed in chunks so that at most ``_PROJECT_CHUNK`` products
    are held at once.
    """
    n = len(lengths)
    r = v.shape[1]
    ends = np.cumsum(lengths)
    starts = ends - lengths
    z = np.zeros((n, r), dtype=np.float64)
    per_chunk = max(1, _PROJECT_CHUNK // max(r, 1))
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(ends, starts[row] + per_chunk, side="right")))
        lo, hi = starts[row], ends[stop - 1]
        if hi > lo:
            contrib = v[flat_idx[lo:hi]] * flat_val[lo:hi, None]
            sel = np.nonzero(lengths[row:stop])[0]
            z[row + sel] = np.add.reduceat(contrib, starts[row:stop][sel] - lo, axis=0)
        row = stop
    return z


# Largest number of products of single entries held at once.
_PRODUCT_CHUNK = 1 << 22
# How much more such a product costs than one within a product of dense matrices.
_SPARSE_COST = 400


class PackedRows(NamedTuple):
    """Sparse rows as flat arrays: the row of each entry (ascending), its column and its value."""

    n: int
    row: np.ndarray
    idx: np.ndarray
    val: np.ndarray


def row_products(left: PackedRows, right: PackedRows, dim: int) -> np.ndarray:
    """(left.n x right.n) dot products of all left with all right rows.

    Columns that many rows of both sides fill are multiplied as dense matrices.  For the others only
    the pairs of entries that meet in a column are multiplied.
    """
    n, m = left.n, right.n
    meetings = np.bincount(left.idx, minlength=dim) * np.bincount(right.idx, minlength=dim)
    dense = meetings * _SPARSE_COST > n * m
    place = np.cumsum(dense) - 1

    def split(rows: PackedRows):
        full = dense[rows.idx]
        matrix = np.zeros((rows.n, np.count_nonzero(dense)))
        matrix[rows.row[full], place[rows.idx[full]]] = rows.val[full]
        rest = ~full & (meetings[rows.idx] > 0)
        return matrix, rows.row[rest], rows.idx[rest], rows.val[rest]

    a, row, idx, val = split(left)
    b, other_row, other_idx, other_val = split(right)
    out = a @ b.T
    by_column = np.argsort(other_idx, kind="stable")
    other_row, other_val = other_row[by_column], other_val[by_column]
    in_column = np.bincount(other_idx, minlength=dim)
    first = np.cumsum(in_column) - in_column
    partners = in_column[idx]
    ends = np.cumsum(partners)
    start = 0
    while start < len(idx):
        done = ends[start] - partners[start]
        stop = max(start + 1, int(np.searchsorted(ends, done + _PRODUCT_CHUNK, side="right")))
        count = partners[start:stop]
        entry = np.repeat(np.arange(start, stop), count)
        other = np.arange(len(entry)) + np.repeat(first[idx[start:stop]] - (ends[start:stop] - count - done), count)
        top, bottom = row[start], row[stop - 1] + 1
        cell = (row[entry] - top) * m + other_row[other]
        out[top:bottom] += np.bincount(cell, weights=val[entry] * other_val[other], minlength=(bottom - top) * m).reshape(-1, m)
        start = stop
    return out


def project_rows(df: DataFrame, basis: np.ndarray, idx_col: str = "idx", val_col: str = "val",
                 out_col: str = "latent") -> DataFrame:
    """Append ``latent array<double>`` = x V for a (dim x r) basis V."""
    sc = df.sparkSession.sparkContext
    bc = sc.broadcast(np.ascontiguousarray(basis, dtype=np.float64))
    schema = T.StructType(list(df.schema.fields)
                          + [T.StructField(out_col, T.ArrayType(T.DoubleType(), False))])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = bc.value
        r = v.shape[1]
        for batch in batches:
            n = batch.num_rows
            z = np.concatenate([rows @ v for rows in spread_rows(batch, len(v), idx_col, val_col)] or [np.zeros((0, r))])
            flat = pa.array(z.reshape(-1), pa.float64())
            offsets = pa.array(np.arange(0, n * r + 1, r, dtype=np.int32), pa.int32())
            latent = pa.ListArray.from_arrays(offsets, flat)
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [latent],
                                             names=[f.name for f in schema.fields])

    return df.mapInArrow(kernel, schema)
