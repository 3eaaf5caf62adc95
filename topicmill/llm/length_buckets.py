"""Batches of documents of similar length, with as little padding as possible."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.common import saved, with_slots


def best_splits(cost: np.ndarray, before: np.ndarray, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least cost of the first 1, 2, ... lengths with one more bucket, and where that bucket starts.

    The best start never moves back as lengths are added.  Every other length is thus
    searched only between the starts of its neighbours, all of one distance at once.
    """
    n = len(longest)
    least, start = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    step = 1 << n.bit_length()
    while step := step >> 1:
        i = np.arange(step, n + 1, 2 * step)
        low, high = start[i - step], i - 1
        inner = i + step <= n
        high[inner] = np.minimum(high[inner], start[i[inner] + step])
        sizes = high - low + 1
        first = np.cumsum(sizes) - sizes
        tried = np.arange(sizes.sum()) + np.repeat(low - first, sizes)
        total = cost[tried] + (np.repeat(before[i], sizes) - before[tried]) * np.repeat(longest[i - 1], sizes)
        least[i] = np.minimum.reduceat(total, first)
        hits = np.flatnonzero(total == np.repeat(least[i], sizes))
        start[i] = tried[hits[np.searchsorted(hits, first)]]
    return least[1:], start[1:]


def best_boundaries(counts: np.ndarray, longest: np.ndarray, buckets: int) -> list[int]:
    """Padded lengths of at most ``buckets`` buckets with the least padding in total.

    ``counts[i]`` documents have lengths up to ``longest[i]``, ascending.  The cost of a
    bucket is its number of documents times its longest length; the documents'
    own lengths are the same whatever the buckets.
    """
    if not len(counts):
        return []
    before = np.concatenate(([0], np.cumsum(counts))).astype(np.float64)
    cost = np.concatenate(([0.0], np.full(len(counts), np.inf)))
    choices = []
    for _ in range(min(buckets, len(counts))):
        least, start = best_splits(cost, before, longest)
        choices.append(start)
        cost = np.concatenate(([0.0], least))
    ends, end = [], len(counts)
    for choice in reversed(choices):
        if end == 0:
            break
        ends.append(int(longest[end - 1]))
        end = int(choice[end - 1])
    return ends[::-1]


def packed(docs: DataFrame, length: Column, buckets: int, batch_tokens: int) -> DataFrame:
    """``docs`` with ``length``, ``bucket``, ``padded_length``, ``batch`` and ``slot``.

    Dynamic programming over the histogram of all lengths chooses the bucket
    boundaries; a batch takes documents of one bucket while documents times padded
    length stay within ``batch_tokens``.  A longer document is a batch of its own,
    never cut.  ``batch`` counts from 0 within its bucket and ``slot`` within the bucket
    too, in a shuffled order.  Null lengths count as 0; columns of these names are
    replaced; an empty table stays empty.
    """
    rows = saved(docs.withColumn("length", F.coalesce(length.cast("long"), F.lit(0)))
                 .withColumn("__order", F.monotonically_increasing_id()), "lengths")
    lengths = rows.groupBy("length").agg(F.count("*").alias("n")).toArrow().sort_by("length")
    ends = best_boundaries(lengths["n"].to_numpy(), lengths["length"].to_numpy(), buckets)
    bucket = sum((F.when(F.col("length") > end, 1).otherwise(0) for end in ends[:-1]), F.lit(0))
    padded = F.element_at(F.array(*[F.lit(e) for e in ends or [0]]), F.col("bucket") + 1).cast("long")
    numbered = with_slots(rows.withColumn("bucket", bucket.cast("int")), "bucket", "__order", "slot")
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return (numbered.withColumn("padded_length", padded)
            .withColumn("batch", F.floor(F.col("slot") / per_batch)).drop("__order"))
