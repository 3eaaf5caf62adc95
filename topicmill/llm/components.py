"""Connected components of a link table, and merging of links inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.common import saved


def merge_links(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the classes of ``a[i]`` and ``b[i]`` in ``roots`` (in place).

    ``roots[x]`` is the lowest index of the class of x.  Higher roots are hooked
    to lower ones and paths shortened until no link joins two classes.
    """
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while (shorter := roots[roots]).tobytes() != roots.tobytes():
            roots[:] = shorter


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a long, b long)``; linked nodes share a root.

    Randomised contraction: each round orders the nodes by a fresh hash, merges
    every node into the first of its neighbourhood and keeps the links between
    merged nodes.  A constant share of the nodes disappears per round, also along
    chains, and the only grouping is a minimum, which is combined before the shuffle.
    No links give an empty table.
    """
    links = saved(links.where(F.col("a") != F.col("b")).distinct(), "links")
    labels, seed = None, 0
    while not links.isEmpty():
        seed += 1
        both = links.select("a", "b").union(links.select("b", "a"))
        rank = lambda name: F.struct(F.xxhash64(F.lit(seed), F.col(name)).alias("h"), F.col(name).alias("n"))
        merged = saved(both.groupBy("a").agg(F.min(rank("b")).alias("best"))
                       .select(F.col("a").alias("node"), F.least(rank("a"), F.col("best"))["n"].alias("into")),
                       "merged")
        if labels is None:
            labels = merged.select("node", F.col("into").alias("root"))
        else:
            step = merged.select(F.col("node").alias("root"), "into")
            labels = labels.join(step, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
        labels = saved(labels, "labels")
        ends = links.join(merged.select(F.col("node").alias("a"), F.col("into").alias("ra")), "a") \
                    .join(merged.select(F.col("node").alias("b"), F.col("into").alias("rb")), "b")
        links = saved(ends.where(F.col("ra") != F.col("rb"))
                      .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
