import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from topicmill.functions import vectors
from topicmill.operators.metrics import _distance_sums, cluster_purity, label_scores, silhouette

F3 = [
    ([0, 0, 1, 1], [1, 1, 0, 0], (1, 1, 1, 1)),
    ([0, 0, 1, 1], [0, 0, 1, 2], (1, 0.666667, 0.8, 0.571429)),
    ([0, 0, 1, 1], [0, 1, 0, 1], (0, 0, 0, -0.5)),
    ([0, 0, 1, 1], [0, 0, 0, 0], (0, 1, 0, 0)),
    ([0, 0, 0, 0], [0, 0, 0, 0], (1, 1, 1, 1)),
    ([0, 0, 0, 1, 1, 1], [0, 0, 1, 1, 2, 2], (0.666667, 0.420620, 0.515804, 0.242424)),
]


def _part(spark, labels, clusters):
    rows = [(i, str(a), int(b)) for i, (a, b) in enumerate(zip(labels, clusters))]
    return spark.createDataFrame(rows, "doc_id long, label string, cluster int")


@pytest.mark.parametrize("labels,clusters,expected", F3)
def test_label_metrics(spark, labels, clusters, expected):
    s = label_scores(_part(spark, labels, clusters)).first()
    got = (s.homogeneity, s.completeness, s.v_measure, s.adjusted_rand)
    assert got == pytest.approx(expected, abs=1e-6)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=2, max_size=30))
def test_metric_laws(spark, pairs):
    labels = [a for a, _ in pairs]
    clusters = [b for _, b in pairs]
    s = label_scores(_part(spark, labels, clusters)).first()
    swapped = label_scores(_part(spark, clusters, labels)).first()
    renamed = label_scores(_part(spark, [9 - a for a in labels], [(b + 1) % 4 for b in clusters])).first()
    assert s.homogeneity == pytest.approx(swapped.completeness, abs=1e-9)
    assert s.adjusted_rand == pytest.approx(swapped.adjusted_rand, abs=1e-9)
    assert s.v_measure == pytest.approx(renamed.v_measure, abs=1e-9)
    assert -1 - 1e-9 <= s.adjusted_rand <= 1 + 1e-9
    assert 0 <= s.homogeneity <= 1 + 1e-9


def _points(spark, xs, clusters):
    rows = [(i, [0], [float(x)], int(c)) for i, (x, c) in enumerate(zip(xs, clusters))]
    return spark.createDataFrame(rows, "doc_id long, idx array<int>, val array<double>, cluster int")


def test_silhouette_values(spark):
    assert silhouette(_points(spark, [0, 1, 4, 6], [0, 0, 1, 1]), 1).first().silhouette == pytest.approx(0.653734, abs=1e-6)
    assert silhouette(_points(spark, [0, 1, 4, 6], [0, 0, 1, 2]), 1).first().silhouette == pytest.approx(0.354167, abs=1e-6)
    with pytest.raises(ValueError):
        silhouette(_points(spark, [0, 1, 4, 6], [0, 0, 0, 0]), 1)


def test_silhouette_blocks_match_brute_force(spark):
    rng = np.random.default_rng(2)
    pts = rng.normal(size=(60, 3))
    lab = rng.integers(0, 3, size=60)
    rows = [(i, [0, 1, 2], p.tolist(), int(c)) for i, (p, c) in enumerate(zip(pts, lab))]
    df = spark.createDataFrame(rows, "doc_id long, idx array<int>, val array<double>, cluster int")
    got = silhouette(df, 3, block_rows=7).first().silhouette
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    s = []
    for i in range(60):
        own = (lab == lab[i]) & (np.arange(60) != i)
        if not own.any():
            s.append(0.0)
            continue
        a = d[i, own].mean()
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert got == pytest.approx(np.mean(s), abs=1e-9)


def test_one_visit_to_two_blocks_serves_the_points_of_both():
    points = pa.table({"doc_id": [1, 2, 3], "cluster": [5, 7, 7], "idx": [[0], [0], []], "val": [[3.0], [1.0], []],
                       "block": [0, 1, 1], "low": [0, 0, 0], "high": [1, 1, 1]})
    assert _distance_sums(points, np.array([5, 7]), 1).to_pydict() == {
        "doc_id": [1, 2, 3], "own": [0, 1, 1], "sums": [[0.0, 5.0], [2.0, 0.0], [3.0, 0.0]]}


def test_row_products_equal_full_matrices(monkeypatch):
    monkeypatch.setattr(vectors, "_PRODUCT_CHUNK", 50)
    rng = np.random.default_rng(4)
    # from columns that every row fills to columns that hardly any does
    a, b = (rng.normal(size=(n, 40)) * (rng.random((n, 40)) < np.geomspace(1, 0.01, 40)) for n in (90, 70))
    a[3] = 0
    packed = [vectors.PackedRows(len(x), *np.nonzero(x), x[np.nonzero(x)]) for x in (a, b)]
    assert vectors.row_products(*packed, 40) == pytest.approx(a @ b.T, abs=1e-12)
    assert not vectors.row_products(vectors.PackedRows(2, *np.zeros((2, 0), int), np.zeros(0)), packed[1], 40).any()


def test_purity_ties_to_first_label(spark):
    p = _part(spark, ["b", "a", "a", "b", "c"], [0, 0, 1, 1, 1])
    got = {r.cluster: (r.majority_label, r.majority_share) for r in cluster_purity(p).collect()}
    assert got[0] == ("a", 0.5)
    assert got[1][0] == "a"
