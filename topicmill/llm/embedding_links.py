"""Near-duplicate vectors: all pairs above a cosine, found with cover trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.common import saved
from topicmill.llm.components import components, merge_links

# Vectors of a label that share a tree; every pair of trees is traversed in a task of its own.
TREE_VECTORS = 2048
# Distances computed at a time.
DISTANCES_AT_ONCE = 1 << 20
# Added to every bound, as distances are rounded.
ROUNDING = 1e-6


@dataclass
class CoverTree:
    """Nodes of a cover tree over unit vectors: centre, distance to the farthest point below, children.

    What lies below a child is within half its parent's radius of its centre, and a
    parent's centre is also a child's.  A node without children is a single vector.
    """

    vectors: np.ndarray
    centre: np.ndarray
    reach: np.ndarray
    children: list[np.ndarray]


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (x @ y.T), 0))


def cover_tree(vectors: np.ndarray) -> CoverTree:
    """Cover tree of unit vectors with a root radius of 2, the largest distance there is."""
    tree = CoverTree(vectors, None, None, [])
    centre, reach = [], []

    def add(point: int, far: float) -> int:
        centre.append(point)
        reach.append(far)
        tree.children.append(np.zeros(0, np.int64))
        return len(centre) - 1

    open_ = [(add(0, 2.0), np.arange(len(vectors)), 1.0)] if len(vectors) > 1 else []
    if len(vectors) == 1:
        add(0, 0.0)
    while open_:
        node, members, radius = open_.pop()
        nodes, rest = [], members
        lead = centre[node]
        while len(rest):
            away = distances(vectors[lead:lead + 1], vectors[rest])[0]
            away[rest == lead] = 0
            near = away <= radius
            own = rest[near]
            # only a single vector has reach 0, also among equal vectors
            nodes.append(add(lead, max(float(away[near].max()), ROUNDING) if len(own) > 1 else 0.0))
            # far below any threshold of interest a node's vectors become its children at once
            if len(own) > 1 and radius > 2 ** -6:
                open_.append((nodes[-1], own, radius / 2))
            elif len(own) > 1:
                tree.children[nodes[-1]] = np.array([add(int(p), 0.0) for p in own])
            rest = rest[~near]
            lead = int(rest[0]) if len(rest) else -1
        tree.children[node] = np.array(nodes)
    tree.centre, tree.reach = np.array(centre), np.array(reach)
    return tree


def close_pairs(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of vectors of ``a`` and ``b`` with at least this cosine.

    Both trees are descended together.  A pair of nodes is dropped when its centres are
    farther apart than the threshold and what lies below both can bridge.
    """
    radius = np.sqrt(2 - 2 * cosine) + ROUNDING
    below = lambda tree, node: tree.children[node] if len(tree.children[node]) else np.array([node])
    open_ = [(0, 0)]
    while open_:
        x, y = open_.pop()
        left, right = below(a, x), below(b, y)
        step = max(1, DISTANCES_AT_ONCE // len(right))
        for lo in range(0, len(left), step):
            part = left[lo:lo + step]
            dots = a.vectors[a.centre[part]] @ b.vectors[b.centre[right]].T
            single = (a.reach[part] == 0)[:, None] & (b.reach[right] == 0)[None, :]
            i, j = np.nonzero(single & (dots >= cosine))
            if len(i):
                yield a.centre[part[i]], b.centre[right[j]]
            apart = np.sqrt(np.maximum(2 - 2 * dots, 0)) - a.reach[part][:, None] - b.reach[right][None, :]
            i, j = np.nonzero(~single & (apart <= radius))
            open_.extend(zip(part[i].tolist(), right[j].tolist()))


def _linked(nodes: DataFrame, cosine: float) -> DataFrame:
    """``(node, root, linked)``: per task, a node's links counted with copies, and its class."""
    parts = nodes.groupBy("label", "width").agg(F.ceil(F.count("*") / TREE_VECTORS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                       lambda o: F.struct(F.least(part, o).alias("low"), F.greatest(part, o).alias("high"), part.alias("part")))
    key = ["label", "width", "low", "high"]
    dealt = (nodes.join(parts, ["label", "width"]).withColumn("pair", F.explode(pair))
             .select("label", "width", "pair.low", "pair.high", "pair.part", "node", "copies", "vector"))

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, part = (table[c].to_numpy() for c in ("node", "copies", "part"))
        flat = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(node), -1)
        # scaled first, so that squares neither overflow nor vanish
        flat /= np.abs(flat).max(axis=1, keepdims=True)
        flat /= np.sqrt(np.einsum("ij,ij->i", flat, flat))[:, None]
        sides = [np.flatnonzero(part == p) for p in np.unique(part)]
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        roots, linked = np.arange(len(node)), np.zeros(len(node), np.int64)
        if low == high or len(sides) == 2:
            trees = [cover_tree(flat[s]) for s in sides]
            for i, j in close_pairs(trees[0], trees[-1], cosine):
                i, j = sides[0][i], sides[-1][j]
                if low == high:
                    i, j = i[i != j], j[i != j]
                else:
                    np.add.at(linked, j, copies[i])
                np.add.at(linked, i, copies[j])
                merge_links(roots, i, j)
        found = np.flatnonzero(linked)
        return pa.table({"node": node[found], "root": node[roots[found]], "linked": linked[found]})

    return dealt.groupBy(*key).applyInArrow(run, "node long, root long, linked long")


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.98, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``(id, n_links, component_id)`` of every row.

    Vectors with equal labels and at least this cosine are linked; ``component_id`` is the
    smallest id reachable.  Equal vectors are compared once and counted as often as they
    occur.  Null labels, and vectors that are null, empty, zero or not finite throughout,
    link with nothing, and neither do vectors of different widths.
    """
    vector = F.col(vector_column).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = saved(embeddings.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        F.when(F.col(label_column).isNotNull() & sound, vector).alias("vector"))
        .withColumn("row", F.monotonically_increasing_id()), "vectors")
    same = rows.where(F.col("vector").isNotNull()).groupBy("label", "vector").agg(
        F.count("*").alias("copies"), F.min("id").alias("lowest"))
    nodes = saved(same.withColumns({"node": F.monotonically_increasing_id(), "width": F.size("vector")}), "nodes")
    linked = saved(_linked(nodes, cosine), "vector-links")
    roots = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = (nodes.select("node", "copies", "lowest")
               .join(linked.groupBy("node").agg(F.sum("linked").alias("linked")), "node", "left")
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    counted = saved(counted, "linked-vectors")
    lowest = counted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    result = (counted.join(lowest, "root").join(nodes.select("node", "label", "vector"), "node")
              .select("label", "vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id"))
    return rows.join(result, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
