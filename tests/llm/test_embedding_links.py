import numpy as np
import pytest
from pyspark.sql import functions as F

from topicmill.llm import embedding_links as el
from topicmill.llm.embedding_links import close_pairs, cover_tree, near_duplicate_vectors


def clustered(n, width, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 12 + 1, width))
    x = centres[rng.integers(0, len(centres), n)] + rng.normal(size=(n, width)) * rng.choice([0, 0.05, 0.12, 0.5], (n, 1))
    return x / np.linalg.norm(x, axis=1)[:, None]


@pytest.mark.parametrize("cosine", [0.5, 0.98, 0.9999])
def test_traversal_finds_exactly_the_close_pairs(cosine):
    for n, m, width in ((300, 200, 6), (1, 40, 3), (500, 500, 32)):
        x, y = clustered(n, width, 1), clustered(m, width, 1)
        found = [p for i, j in close_pairs(cover_tree(x), cover_tree(y), cosine) for p in zip(i.tolist(), j.tolist())]
        assert len(found) == len(set(found))
        assert set(found) == set(zip(*(k.tolist() for k in np.nonzero(x @ y.T >= cosine))))


def test_nodes_cover_what_lies_below_them():
    tree = cover_tree(clustered(400, 5, 2))

    def below(node):
        kids = tree.children[node]
        return [tree.centre[node]] if not len(kids) else [p for k in kids for p in below(k)]

    assert sorted(below(0)) == list(range(400))
    for node in range(len(tree.centre)):
        away = el.distances(tree.vectors[tree.centre[node]][None], tree.vectors[below(node)])
        assert away.max() <= tree.reach[node] + 1e-7


def brute_force(rows, cosine=0.98):
    sound = lambda v, label: (label is not None and v is not None and len(v) and None not in v and np.isfinite(v).all()
                              and any(v))
    good = [(i, np.array(v, float), label) for i, v, label in rows if sound(v, label)]
    links, root = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, v, label) in enumerate(good):
        for j, w, other in good[k + 1:]:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                links[i] += 1
                links[j] += 1
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (links[i], find(i)) for i, _, _ in rows}


def test_links_equal_brute_force(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(el, "TREE_VECTORS", 40)
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").dropDuplicates(["vec_id"])
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] + [1.0] * 63, [float("inf")] * 64, [1.0] * 64, [3.0] * 64,
           [1e-30] * 64, [1e30] * 64, [2.0] * 5]
    rows += [(10 ** 6 + 10 * k + c, v, label) for k, v in enumerate(odd) for c, label in enumerate((3, 3, None))]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("row", F.lit(1))
    got = near_duplicate_vectors(docs).collect()
    assert len(got) == len(rows)
    assert {r.id: (r.n_links, r.component_id) for r in got} == brute_force(rows)
    assert near_duplicate_vectors(docs.limit(0)).collect() == []
