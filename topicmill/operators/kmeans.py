"""k-means on packed feature rows: starts, Lloyd iterations and mini-batches.

Each pass over the data is one Spark job: the Arrow kernel assigns every row
to its nearest centre and returns only its partition's per-cluster sums,
counts, inertia and moved rows, which one aggregation adds up.  Only k x dim numbers come back to the
driver, where the centres are updated.  Callers should cut the lineage of
the feature table (``session.cut_lineage``) before iterating.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.hashing import unit_hash
from topicmill.functions.vectors import flatten_rows, assign_nearest, centres_fit_broadcast, squared_distances
from topicmill.operators.corpus import first_in_hash_order, hash_positions, with_hash_key
from topicmill.session import scratch_path

@dataclass
class KMeansResult:
    centres: np.ndarray
    trace: list[tuple] = field(default_factory=list)
    n_iter: int = 0
    converged: bool = False


def dense_rows(rows, dim: int) -> np.ndarray:
    """Stack collected packed rows (with idx/val) into a dense matrix."""
    out = np.zeros((len(rows), dim), dtype=np.float64)
    for i, r in enumerate(rows):
        if r["idx"]:
            out[i, np.asarray(r["idx"], dtype=np.int64)] = np.asarray(r["val"], dtype=np.float64)
    return out


def check_centres(centres: np.ndarray) -> None:
    if not centres_fit_broadcast(centres):
        raise ValueError(
            f"{centres.shape[0]} x {centres.shape[1]} centres exceed the broadcast limit; "
            "use assign_by_join for very wide models")


def assign(features: DataFrame, centres: np.ndarray) -> DataFrame:
    """Nearest centre for every row: features + (cluster, sq_distance)."""
    if centres_fit_broadcast(centres):
        return assign_nearest(features, centres)
    return assign_by_join(features, centres)


def assign_by_join(features: DataFrame, centres: np.ndarray) -> DataFrame:
    """Nearest centre without broadcasting the centres.

    Centre entries become a table joined to the document entries on the term
    index, and dot products are summed per (document, cluster).  A centre
    sharing no term with a document is at distance |x|^2 + |c|^2, so among
    those only the centre of least norm can win; it is added as a candidate
    with dot product 0 for every document.  Slower than the broadcast kernel,
    but its memory does not depend on the model width.
    """
    spark = features.sparkSession
    k, _ = centres.shape
    norms = np.einsum("ij,ij->i", centres, centres)
    smallest = int(np.argmin(norms))
    nz = np.nonzero(centres)
    centre_rows = spark.createDataFrame(
        [(int(c), int(t), float(centres[c, t])) for c, t in zip(*nz)],
        "cluster int, term_idx int, cw double")
    norm_rows = F.broadcast(spark.createDataFrame(
        [(c, float(norms[c])) for c in range(k)], "cluster int, cc double"))
    entries = features.select(
        "doc_id", F.explode(F.zip_with("idx", "val", lambda i, v: F.struct(
            i.alias("term_idx"), v.alias("xv")))).alias("e")).select("doc_id", "e.term_idx", "e.xv")
    dots = (entries.join(centre_rows, "term_idx")
            .select("doc_id", "cluster", (F.col("xv") * F.col("cw")).alias("dot")))
    fallback = features.select("doc_id", F.lit(smallest).alias("cluster"), F.lit(0.0).alias("dot"))
    per_cluster = (dots.unionByName(fallback).groupBy("doc_id", "cluster")
                   .agg(F.sum("dot").alias("dot")).join(norm_rows, "cluster"))
    xx = features.select("doc_id", F.aggregate("val", F.lit(0.0), lambda a, v: a + v * v).alias("xx"))
    sq = (per_cluster.join(xx, "doc_id")
          .withColumn("sq", F.greatest(F.lit(0.0), F.col("xx") - 2 * F.col("dot") + F.col("cc"))))
    best = sq.groupBy("doc_id").agg(F.min(F.struct("sq", "cluster")).alias("b"))
    return features.join(best.select("doc_id", F.col("b.cluster").alias("cluster"),
                                     F.col("b.sq").alias("sq_distance")), "doc_id")


# Distances are trusted to this much when rows are cleared of having changed cluster.
DISTANCE_ERROR = 1e-6


def moved_rows(rows: np.ndarray, flat_idx: np.ndarray, flat_val: np.ndarray, away: np.ndarray, best: np.ndarray,
               prev: np.ndarray, prev_norms: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """1 for rows that were nearest to another of the previous centres than ``best``, else 0.

    Centre c lay ``shifts[c]`` from where it is now, so no distance can differ by more.  Only rows
    for which that leaves a doubt are compared with the previous centres.
    """
    at, near = np.arange(len(best)), np.sqrt(away)
    farthest = near[at, best] + shifts[best]
    near -= shifts
    near[at, best] = np.inf
    doubt = near.min(axis=1) <= farthest + DISTANCE_ERROR
    moved, entries = np.zeros(len(best)), doubt[rows]
    before = squared_distances((np.cumsum(doubt) - 1)[rows[entries]], flat_idx[entries], flat_val[entries],
                               int(doubt.sum()), prev, prev_norms)
    moved[doubt] = best[doubt] != np.argmin(before, axis=1)
    return moved


def add_statistics(total: np.ndarray, batch: pa.RecordBatch, cur: np.ndarray, norms: np.ndarray,
                   previous: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> None:
    """Add what the rows of ``batch`` contribute to a pass; see ``_partial_statistics`` for the layout of ``total``.

    ``previous`` holds the previous centres, their squared norms and how far each has moved since.
    """
    n, (k, dim) = batch.num_rows, cur.shape
    if n == 0:
        return
    rows, flat_idx, flat_val = flatten_rows(batch, "idx", "val")
    away = squared_distances(rows, flat_idx, flat_val, n, cur, norms)
    best = np.argmin(away, axis=1)
    moved = np.ones(n) if previous is None else moved_rows(rows, flat_idx, flat_val, away, best, *previous)
    first = best * (dim + 3)
    total += np.bincount(
        np.concatenate((first, first + 1, first + 2, first[rows] + 3 + flat_idx)),
        np.concatenate((away[np.arange(n), best], np.ones(n), moved, flat_val)), k * (dim + 3))


def _partial_statistics(features: DataFrame, sent: Broadcast, k: int, width: int) -> DataFrame:
    """``(key, s)``: what each partition's rows add to the statistics of a pass.

    ``sent`` holds the centres and the previous ones or None.  A cluster has ``width``
    keys in a row: squared distances, rows, rows that were nearest to another
    of the previous centres, and its sum per term.
    """
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur, prev = sent.value
        norms = np.einsum("ij,ij->i", cur, cur)
        previous = None if prev is None else (prev, np.einsum("ij,ij->i", prev, prev), np.linalg.norm(cur - prev, axis=1))
        total = np.zeros(k * width)
        for batch in batches:
            add_statistics(total, batch, cur, norms, previous)
        keys = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(total[keys])], ["key", "s"])

    return features.select("idx", "val").mapInArrow(kernel, "key long, s double")


def pass_statistics(features: DataFrame, centres: np.ndarray,
                    previous: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Per-cluster term sums and counts, inertia and moved rows of one pass.

    Rows are reduced where they are assigned; partitions are then summed by key.
    """
    k, width = centres.shape[0], centres.shape[1] + 3
    sent = features.sparkSession.sparkContext.broadcast((np.ascontiguousarray(centres), previous))
    partial = _partial_statistics(features, sent, k, width)
    table = partial.groupBy("key").agg(F.sum("s").alias("s")).toArrow()
    sent.unpersist()
    total = np.bincount(table["key"].to_numpy(), table["s"].to_numpy(), k * width).reshape(k, width)
    return total[:, 3:], total[:, 1], float(total[:, 0].sum()), int(round(total[:, 2].sum()))


def lloyd(features: DataFrame, init: np.ndarray, max_iter: int = 100,
          fixed_iterations: int | None = None) -> KMeansResult:
    """Lloyd's algorithm from explicit centres.

    With ``fixed_iterations`` exactly that many iterations run; otherwise the
    loop stops once no row changes cluster, or after ``max_iter``.  An empty
    cluster keeps its centre.  ``trace`` holds (iteration, inertia, n_moved),
    inertia measured against the centres before that iteration's update.
    """
    centres = np.array(init, dtype=np.float64)
    check_centres(centres)
    prev = None
    result = KMeansResult(centres=centres)
    limit = fixed_iterations if fixed_iterations is not None else max_iter
    for it in range(1, limit + 1):
        sums, counts, inertia, n_moved = pass_statistics(features, centres, prev)
        result.trace.append((it, inertia, n_moved))
        new = centres.copy()
        filled = counts > 0
        new[filled] = sums[filled] / counts[filled, None]
        prev, centres = centres, new
        result.n_iter = it
        if fixed_iterations is None and it > 1 and n_moved == 0:
            result.converged = True
            break
    result.centres = centres
    return result


def walk_apart(rows: list, k: int, dim: int) -> list:
    """The first ``k`` rows that lie on none chosen before them."""
    points, chosen, at = np.zeros((k, dim)), [], 0
    while at < len(rows) and len(chosen) < k:
        point = dense_rows(rows[at:at + 1], dim)[0]
        if (((points[:len(chosen)] - point) ** 2).sum(axis=1) > SAME_POINT).all():
            points[len(chosen)] = point
            chosen.append(rows[at])
        at += 1
    return chosen


def hash_walk_start(features: DataFrame, k: int, seed: int, dim: int) -> tuple[np.ndarray, list[int]]:
    """Centres taken in hash order, skipping vectors that lie on one already taken.

    The head of the hash order mostly holds enough different vectors.  If repeated
    texts fill it, the first document of every distinct vector is found on the
    cluster instead; the driver receives a few rows per centre either way.
    """
    rows = features.select("doc_id", "idx", "val")
    limit = max(8 * k, 64)
    head = first_in_hash_order(rows, seed, limit).collect()
    chosen = walk_apart(head, k, dim)
    if len(chosen) < k:
        first = (with_hash_key(rows, seed).groupBy("idx", "val")
                 .agg(F.min(F.struct("hash_key", "doc_id")).alias("first")))
        # vectors may differ in rounding only, so k of them need not be enough
        while len(chosen) < k and len(head) == limit:
            limit *= 2
            head = first.orderBy("first").limit(limit).select("first.doc_id", "idx", "val").collect()
            chosen = walk_apart(head, k, dim)
    if len(chosen) < k:
        raise ValueError(f"fewer than {k} distinct vectors to start from")
    return dense_rows(chosen, dim), [int(r["doc_id"]) for r in chosen]


def race_winners(entrants: DataFrame, centres: np.ndarray) -> DataFrame:
    """The row of every partition with the least ``draw`` / D2, D2 its squared distance to the nearest centre.

    ``entrants`` has columns (doc_id, idx, val, draw).  Rows on a centre take no part.
    """
    sent = entrants.sparkSession.sparkContext.broadcast(centres)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur, winner = sent.value, None
        norms = np.einsum("ij,ij->i", cur, cur)
        for batch in batches:
            rows, flat_idx, flat_val = flatten_rows(batch, "idx", "val")
            d2 = squared_distances(rows, flat_idx, flat_val, batch.num_rows, cur, norms).min(axis=1)
            key = np.full(batch.num_rows, np.inf)
            np.divide(batch.column("draw").to_numpy(), d2, out=key, where=d2 > SAME_POINT)
            ids = batch.column("doc_id").to_numpy()
            for i in np.lexsort((ids, key))[:1]:
                if np.isfinite(key[i]) and (winner is None or (key[i], ids[i]) < winner[0]):
                    winner = (key[i], ids[i]), batch.slice(i, 1)
        if winner:
            yield pa.RecordBatch.from_arrays([*winner[1].select(["doc_id", "idx", "val"]).columns, pa.array([winner[0][0]])],
                                             ["doc_id", "idx", "val", "key"])

    return entrants.mapInArrow(kernel, "doc_id long, idx array<int>, val array<double>, key double")


def kmeanspp_start(features: DataFrame, k: int, seed: int, dim: int) -> tuple[np.ndarray, list[int]]:
    """k-means++ seeding: each new centre drawn with probability D2 / sum D2.

    One job per round.  The draw is an exponential race: the row with the
    least -ln(u) / D2, u a seeded hash of (seed, round, doc_id), wins; rows
    on a chosen centre never do.  Every partition sends its best row only.
    """
    cols = ["doc_id", "idx", "val"]
    base = features.select(*cols)
    first = (base.withColumn("u", unit_hash(F.lit(seed), F.lit(0), F.col("doc_id")))
             .orderBy("u", "doc_id").limit(1).collect())
    if not first:
        raise ValueError("no rows to seed from")
    picked = [first[0]]
    centres = dense_rows(picked, dim)
    for rnd in range(1, k):
        draw = -F.log(unit_hash(F.lit(seed), F.lit(rnd), F.col("doc_id")))
        row = race_winners(base.withColumn("draw", draw), centres).orderBy("key", "doc_id").limit(1).collect()
        if not row:
            raise ValueError(f"fewer than {k} distinct vectors to seed from")
        picked.append(row[0])
        centres = np.vstack([centres, dense_rows(row, dim)])
    return centres, [int(r["doc_id"]) for r in picked]


# Mini-batches that one task runs one after the other, at least; a pass is never cut into more than
# ``MAX_GROUPS`` tasks, as each hands all centres on through the driver.
GROUPED_BATCHES = 16
MAX_GROUPS = 32


def batches_per_group(n_batches: int) -> int:
    return max(GROUPED_BATCHES, -(-n_batches // MAX_GROUPS))


def batch_table(features: DataFrame, batch: F.Column, n_batches: int, path: str) -> DataFrame:
    """Write the rows clustered by mini-batch and return the table.

    Filtering the feature table by batch would scan every row for every step.
    Written once, a directory per group of ``batches_per_group`` batches, partition pruning
    leaves a step only its own rows to read.
    """
    rows = features.select("doc_id", "idx", "val", batch.cast("long").alias("batch"))
    grouped = rows.withColumn("batch_group", F.floor(F.col("batch") / F.lit(batches_per_group(n_batches))))
    # a task writes up to ``GROUPED_BATCHES`` batches, whatever the size of a group
    n_tasks = max(1, -(-n_batches // GROUPED_BATCHES))
    (grouped.repartition(n_tasks, "batch_group", F.floor(F.col("batch") / F.lit(GROUPED_BATCHES))).sortWithinPartitions("batch_group", "batch")
     .write.partitionBy("batch_group").parquet(path))
    return features.sparkSession.read.parquet(path)


STEPS_SCHEMA = ("centres array<double>, weights array<double>, batches array<long>, sizes array<long>, "
                "inertias array<double>")


def run_steps(table: DataFrame, group: int, centres: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, float]]:
    """Run the mini-batches of one group in order, moving ``centres`` and adding to ``weights``.

    Each step needs the centres of the one before, so a single task takes them all and hands the
    centres on; it holds the rows of one Arrow batch at a time.  Returns (batch, rows, inertia) per step.
    """
    k, dim = centres.shape
    sent = table.sparkSession.sparkContext.broadcast((centres, weights))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur, won = (a.copy() for a in sent.value)
        norms = np.einsum("ij,ij->i", cur, cur)
        steps, total = [], np.zeros(k * (dim + 3))

        def move() -> None:
            """End a step: every centre goes to the mean of all rows it has won so far."""
            nonlocal norms
            sums = total.reshape(k, dim + 3)
            counts = sums[:, 1]
            some = counts > 0
            cur[some] = (won[some, None] * cur[some] + sums[some, 3:]) / (won[some] + counts[some])[:, None]
            won[:] += counts
            steps[-1][1:] = int(counts.sum()), float(sums[:, 0].sum())
            norms = np.einsum("ij,ij->i", cur, cur)
            total[:] = 0

        for batch in batches:
            numbers = batch.column("batch").to_numpy()
            starts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for lo, hi in zip(starts, starts[1:]):
                if hi > lo and (not steps or steps[-1][0] != numbers[lo]):
                    if steps:
                        move()
                    steps.append([int(numbers[lo]), 0, 0.0])
                add_statistics(total, batch.slice(lo, hi - lo), cur, norms)
        if steps:
            move()
        yield pa.RecordBatch.from_pydict({"centres": [cur.reshape(-1)], "weights": [won]} | {
            name: [list(values)] for name, values in zip(("batches", "sizes", "inertias"), list(zip(*steps)) or [()] * 3)})

    rows = table.where(F.col("batch_group") == group).select("idx", "val", "batch").coalesce(1).sortWithinPartitions("batch")
    done = rows.mapInArrow(kernel, STEPS_SCHEMA).toArrow()
    sent.unpersist()
    centres[:] = done["centres"][0].values.to_numpy().reshape(k, dim)
    weights[:] = done["weights"][0].values.to_numpy()
    return list(zip(*(done[name][0].as_py() for name in ("batches", "sizes", "inertias"))))


# Rows nearer to a centre than this (squared) lie on it and can't be drawn beside it.
SAME_POINT = 1e-12
# Centres that won less than this share of the rows of the largest one are drawn anew.
STARVED_SHARE = 0.01
# Training goes on while a pass lowers the sum of squared distances below this share.
PROGRESS = 0.999


def squared_distances_dense(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ y.T + (y * y).sum(axis=1), 0)


def draw_centre(doc_ids: list[int], away: np.ndarray, seed: int, drawn_in: int, centre: int) -> int | None:
    """Row of the sample drawn as ``centre``, in proportion to its distance to the nearest other centre.

    ``away`` holds squared distances (rows x centres), infinite for centres not set yet.
    The least -ln(u) / distance wins, u a hash of seed, pass, centre and document, so that
    a draw can be repeated.  None if all rows lie on other centres.
    """
    near = np.delete(away, centre, axis=1).min(axis=1, initial=np.inf)
    near[np.isinf(near)] = 1.0
    digits = [hashlib.md5(f"{seed}:{drawn_in}:{centre}:{i}".encode()).hexdigest()[:13] for i in doc_ids]
    u = (np.array([int(d, 16) for d in digits]) + 0.5) / 2 ** 52
    race = np.where(near < SAME_POINT, np.inf, -np.log(u) / np.maximum(near, SAME_POINT))
    best = int(np.argmin(race))
    return best if np.isfinite(race[best]) else None


def minibatch(features: DataFrame, k: int, seed: int, dim: int, batch_size: int = 1000,
              max_passes: int = 100) -> KMeansResult:
    """Mini-batch k-means (Sculley 2010) over the corpus in its seeded hash order.

    Centres are drawn as in k-means++ from the head of that order, at least three rows
    per centre.  Each step assigns the rows of one batch and moves every centre by
    c = (v c + sum x) / (v + m), v += m, m the rows it won.  After a pass, centres
    that won next to nothing are drawn anew.  Training stops when a whole pass hardly
    lowers the summed squared distances, which means the same at every corpus size.
    ``trace`` holds (pass, batch, rows, mean squared distance, centres redrawn after it).
    """
    sample = first_in_hash_order(features.select("doc_id", "idx", "val"), seed, max(1000, 3 * k)).collect()
    points, doc_ids = dense_rows(sample, dim), [int(r["doc_id"]) for r in sample]
    centres, away = np.zeros((k, dim)), np.full((len(points), k), np.inf)
    check_centres(centres)

    def draw(drawn_in: int, j: int) -> bool:
        at = draw_centre(doc_ids, away, seed, drawn_in, j) if doc_ids else None
        if at is not None:
            centres[j] = points[at]
            away[:, j] = squared_distances_dense(points, points[at:at + 1])[:, 0]
        return at is not None

    if not all(draw(0, j) for j in range(k)):
        raise ValueError(f"fewer than {k} distinct vectors in the start sample")
    positions = hash_positions(features, seed)
    n_batches = -(-positions.count() // batch_size)
    table = batch_table(features.join(positions, "doc_id"), F.floor(F.col("position") / batch_size), n_batches,
                        scratch_path(features.sparkSession, "minibatches"))
    weights, before = np.zeros(k), np.inf
    result = KMeansResult(centres=centres)
    for pass_ in range(1, max_passes + 1):
        total = 0.0
        for group in range(-(-n_batches // batches_per_group(n_batches))):
            for b, n, inertia in run_steps(table, group, centres, weights):
                total += inertia
                result.trace.append((pass_, b, n, inertia / n, 0))
        result.n_iter, result.converged = pass_, total > PROGRESS * before
        if result.converged or pass_ == max_passes:
            break
        before = total
        starved = weights < STARVED_SHARE * weights.max()
        if starved.any():
            away[:] = squared_distances_dense(points, centres)
            redrawn = sum(draw(pass_, int(j)) for j in np.flatnonzero(starved))
            weights[starved] = weights[~starved].min()
            result.trace[-1] = (*result.trace[-1][:4], redrawn)
    return result
