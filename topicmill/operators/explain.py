"""Why a text landed in its cluster, and how served texts drift from the training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.vectors import assign_nearest, flatten_rows, sparse_times_dense, squared_distances
from topicmill.operators.model import ZERO_ROW, TopicModel

DECISIVE_TERMS = 5
# Pulls within this of each other, or of zero, are rounding differences.
SAME_PULL_DECIMALS = 9
# Rows explained at a time; every term of a row takes a latent vector.
ROWS_AT_ONCE = 512


def nearest_two(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the least and second-least value of each row, ties to the lower column."""
    rows = np.arange(len(distances))
    first = distances.argmin(axis=1)
    others = distances.copy()
    others[rows, first] = np.inf
    return first, others.argmin(axis=1)


def term_pulls(rows: np.ndarray, idx: np.ndarray, val: np.ndarray, n: int, towards: np.ndarray, away: np.ndarray,
               basis: np.ndarray | None, latent: np.ndarray | None) -> np.ndarray:
    """How much the margin between two centres per row shrinks when a term is taken out, for every entry.

    The margin is a constant plus twice the product of the unit row with the difference of the
    centres.  What is left without a term is scaled to unit length again, so only the changes of
    that product and of the row's length count.
    """
    if basis is None:
        along, with_row, own = towards[rows, idx] - away[rows, idx], val, np.ones(len(val))
        product, squares = (np.bincount(rows, weights=val * w, minlength=n) for w in (along, val))
    else:
        terms, apart = basis[idx], towards - away
        along, with_row, own = (np.einsum("ij,ij->i", terms, x) for x in (apart[rows], latent[rows], terms))
        product, squares = (np.einsum("ij,ij->i", latent, x) for x in (apart, latent))
    left = squares[rows] - 2 * val * with_row + val * val * own
    empty = (np.bincount(rows, minlength=n)[rows] == 1) | (left <= ZERO_ROW)
    before = np.where(squares > ZERO_ROW, product / np.sqrt(np.maximum(squares, ZERO_ROW)), 0.0)[rows]
    after = np.where(empty, 0.0, (product[rows] - val * along) / np.sqrt(np.maximum(left, ZERO_ROW)))
    return 2 * (before - after)


def explained(texts: DataFrame, model: TopicModel, keys: tuple[str, ...], n_terms: int = DECISIVE_TERMS) -> DataFrame:
    """(keys..., cluster, runner_up, margin, terms): what decided for each text's cluster.

    ``margin`` is how much farther, in squared distance, the second-nearest centre is.  ``terms`` are those whose
    removal would shrink it most.  A text without known terms has none; with a single cluster there
    is no runner-up either.  Works row by row, with the model as broadcast.
    """
    vectors = model.featurizer.transform(texts, keys=keys)
    names = np.array(model.featurizer.weighted_terms[0], dtype=object)
    sent = texts.sparkSession.sparkContext.broadcast((model.centres, model.projection, names))
    schema = vectors.select(*keys, F.lit(0).alias("cluster"), F.expr("int(null)").alias("runner_up"), F.expr("double(null)").alias("margin"),
                            F.expr("array('')").alias("terms")).schema

    def explain(batch: pa.RecordBatch) -> pa.RecordBatch:
        centres, basis, names = sent.value
        n, k = batch.num_rows, len(centres)
        rows, idx, val = flatten_rows(batch, "idx", "val")
        norms, latent = np.einsum("ij,ij->i", centres, centres), None
        if basis is None:
            distances = squared_distances(rows, idx, val, n, centres, norms)
        else:
            latent = sparse_times_dense(np.bincount(rows, minlength=n), idx, val, basis)
            length = np.sqrt(np.einsum("ij,ij->i", latent, latent))
            unit = latent / np.where(length ** 2 > ZERO_ROW, length, 1.0)[:, None]
            width = unit.shape[1]
            distances = squared_distances(np.repeat(np.arange(n), width), np.tile(np.arange(width), n), unit.ravel(), n, centres, norms)
        first, second = nearest_two(distances)
        terms = [[] for _ in range(n)]
        if k > 1:
            pulls = term_pulls(rows, idx, val, n, centres[first], centres[second], basis, latent).round(SAME_PULL_DECIMALS)
            # vocabulary indexes follow the terms' code points
            for e in np.lexsort((idx, -pulls)):
                if pulls[e] > 0 and len(terms[rows[e]]) < n_terms:
                    terms[rows[e]].append(names[idx[e]])
        margin = distances[np.arange(n), second] - distances[np.arange(n), first]
        single = np.full(n, k == 1)
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keys), pa.array(first.astype(np.int32)), pa.array(second.astype(np.int32), mask=single),
             pa.array(margin, mask=single), pa.array(terms, pa.list_(pa.string()))], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield explain(batch.slice(start, ROWS_AT_ONCE))

    return vectors.mapInArrow(run, schema)


def daily_drift(texts: DataFrame, model: TopicModel, trained: DataFrame, keys: tuple[str, ...], day: str = "day") -> DataFrame:
    """(day, n_instances, n_unknown, mean_sq_distance, mix_shift) of scored texts, per day.

    ``trained`` has the cluster of each training document.  ``mix_shift`` is half the summed difference
    between the clusters' shares of the day and of those documents; as both add up to 1, it is what
    their common part lacks to 1.
    """
    scored = assign_nearest(model.features(texts, keys=(*keys, day)), model.centres)
    unknown = ~F.exists("val", lambda x: x != 0)
    counts = scored.groupBy(day, "cluster").agg(
        F.count("*").alias("n"), F.count_if(unknown).alias("n_unknown"), F.sum("sq_distance").alias("distance"))
    sizes = trained.groupBy("cluster").agg(F.count("*").alias("n_trained"))
    shares = sizes.select("cluster", (F.col("n_trained") / F.sum("n_trained").over(Window.partitionBy(F.lit(0)))).alias("usual"))
    totals = counts.groupBy(day).agg(F.sum("n").alias("n_instances"), F.sum("n_unknown").alias("n_unknown"),
                                     (F.sum("distance") / F.sum("n")).alias("mean_sq_distance"))
    common = F.sum(F.least(F.col("n") / F.col("n_instances"), F.coalesce("usual", F.lit(0.0))))
    shift = (counts.drop("n_unknown").join(totals.select(day, "n_instances"), day).join(shares, "cluster", "left")
             .groupBy(day).agg(F.greatest(1 - common, F.lit(0.0)).alias("mix_shift")))
    return totals.join(shift, day)
