"""Shards of near-equal size that never separate equal texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.common import saved, with_slots

# The key space is first summed in 2**START_BITS blocks, and blocks that a cut
# may fall into are split by REFINE_BITS more bits at a time.
START_BITS = 14
REFINE_BITS = 8


@dataclass
class Blocks:
    """Consecutive runs of groups: first key, total size, number of groups, key bits below the block."""

    key: np.ndarray
    size: np.ndarray
    groups: np.ndarray
    low_bits: np.ndarray

    @property
    def edges(self) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(self.size)))


def _sum_blocks(groups: DataFrame, low_bits: int) -> Blocks:
    """Sum ``groups`` (key, size) over runs of keys that share their upper bits."""
    rows = (groups.groupBy(F.shiftright("key", low_bits).alias("block"))
            .agg(F.min("key").alias("key"), F.sum("size").alias("size"), F.count("*").alias("n"))
            .orderBy("key").collect())
    return Blocks(np.array([r["key"] for r in rows], np.int64), np.array([r["size"] for r in rows], np.int64),
                  np.array([r["n"] for r in rows], np.int64), np.full(len(rows), low_bits))


def greedy_cuts(edges: np.ndarray, capacity: int, shards: int, open_block: np.ndarray | None = None) -> np.ndarray:
    """End of each shard when every shard takes as much as ``capacity`` allows.

    Shards end at ``edges``.  Where ``open_block`` is true a shard may also end anywhere
    inside the block, as the block's own groups are not known: an upper bound.
    """
    ends, at = [], 0
    for _ in range(shards):
        limit = at + capacity
        i = int(np.searchsorted(edges, limit, "right")) - 1
        at = limit if open_block is not None and i < len(open_block) and open_block[i] else max(at, int(edges[i]))
        ends.append(min(at, int(edges[-1])))
    return np.array(ends)


def smallest_capacity(edges: np.ndarray, shards: int, open_block: np.ndarray | None = None) -> int:
    """Binary search for the smallest capacity with which ``shards`` shards hold everything."""
    low, high = -(-int(edges[-1]) // shards), int(edges[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(edges, middle, shards, open_block)[-1] == edges[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First keys of shards 1, 2, ... of a contiguous partition with the smallest largest shard.

    ``groups`` holds one row per atomic group: a unique 64-bit ``key``, which orders the
    groups, and a ``size`` above 0.  The driver sees sums over blocks of keys only.
    Blocks that a cut may fall into are split until the capacity is exact; how many
    there are depends on the number of shards, not on the data.
    """
    blocks = _sum_blocks(groups, 64 - START_BITS)
    if not len(blocks.key):
        return []
    while True:
        edges, divisible = blocks.edges, blocks.groups > 1
        capacity = smallest_capacity(edges, shards)
        bound = smallest_capacity(edges, shards, divisible)
        earliest = greedy_cuts(edges, bound, shards)
        latest = greedy_cuts(edges, capacity, shards, divisible)
        cut_inside = np.zeros(len(divisible), bool)
        for lo, hi in zip(earliest, latest):
            cut_inside |= (edges[1:] > lo) & (edges[:-1] < hi + 1)
        split = cut_inside & divisible
        if bound == capacity or not split.any():
            return _balanced(blocks, capacity, shards)
        parts = [Blocks(*[getattr(blocks, f)[~split] for f in ("key", "size", "groups", "low_bits")])]
        for low_bits in np.unique(blocks.low_bits[split]):
            at = blocks.key[split & (blocks.low_bits == low_bits)] >> int(low_bits)
            inside = groups.where(F.shiftright("key", int(low_bits)).isin(at.tolist()))
            parts.append(_sum_blocks(inside, max(0, int(low_bits) - REFINE_BITS)))
        order = np.argsort(np.concatenate([p.key for p in parts]), kind="stable")
        blocks = Blocks(*[np.concatenate([getattr(p, f) for p in parts])[order]
                          for f in ("key", "size", "groups", "low_bits")])


def _balanced(blocks: Blocks, capacity: int, shards: int) -> list[int]:
    """Cut at known edges within ``capacity``, as near to equal shares as it allows."""
    edges, total = blocks.edges, int(blocks.size.sum())
    from_end = total - greedy_cuts((total - edges)[::-1], capacity, shards)
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        lowest, highest = max(at, int(from_end[left - 1])), at + capacity
        allowed = np.flatnonzero((edges >= lowest) & (edges <= highest))
        i = int(allowed[np.argmin(np.abs(edges[allowed] - (at + (total - at) / (left + 1))))])
        at = int(edges[i])
        if i < len(blocks.key):
            cuts.append(int(blocks.key[i]))
    return cuts


def size_balanced_shards(docs: DataFrame, shards: int, size: Column, group: Column) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: shards near-equal in total ``size``, equal ``group`` values together.

    Groups are ordered by a 64-bit hash and cut by ``minimax_cuts``; a document finds its
    shard by comparing its hash with the cuts, without a join.  A group as large as
    an equal share of what the other groups leave gets a shard of its own, since no
    cut could balance it.  ``slot`` numbers the documents of a shard from 0.  Columns
    of these names are replaced; an empty table stays empty.
    """
    rows = saved(docs.drop("shard", "slot").withColumn("__size", size.cast("long"))
                 .withColumn("__group", F.xxhash64(group)), "sharded-rows")
    groups = saved(rows.groupBy(F.col("__group").alias("key")).agg(F.sum("__size").alias("size")), "groups")
    total, alone = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0], []
    for row in groups.orderBy(F.desc("size"), "key").limit(shards - 1).collect():
        if row["size"] * (shards - len(alone)) < total:
            break
        alone.append(row["key"])
        total -= row["size"]
    cuts = minimax_cuts(groups.where(~F.col("key").isin(alone)), shards - len(alone))
    shard = F.lit(len(alone))
    for cut in cuts:
        shard = shard + (F.col("__group") >= cut).cast("int")
    for i, key in enumerate(alone):
        shard = F.when(F.col("__group") == key, i).otherwise(shard)
    dealt = rows.withColumn("shard", shard.cast("int")).withColumn("__order", F.monotonically_increasing_id())
    return with_slots(saved(dealt, "shards"), "shard", "__order", "slot").drop("__size", "__group", "__order")
