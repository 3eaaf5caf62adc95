import numpy as np
import pytest

from tests.fixtures import STOP, six_docs
from topicmill.functions.vectors import project_rows
from topicmill.operators import lsa as L
from topicmill.operators import tfidf as TF
from topicmill.operators.kmeans import dense_rows
from topicmill.operators.model import latent_rows


@pytest.fixture(scope="module")
def six(spark):
    fit = TF.fit_tfidf(six_docs(spark), STOP)
    return fit.features, fit.model.n_features


def test_exact_basis_of_six_documents(six):
    feats, dim = six
    s, v = L.exact_svd(feats, dim, 2)
    assert s == pytest.approx([1.550780, 1.406088], abs=1e-6)
    # terms: disk drive nasa orbit scsi shuttle
    assert v[:, 0] == pytest.approx([0.743794, 0.518767, 0, 0, 0.421487, 0], abs=1e-6)
    assert v[:, 1] == pytest.approx([0, 0, 0.441225, 0.687013, 0, 0.577350], abs=1e-6)


def test_projection_and_explained_variance(six):
    feats, dim = six
    s, v = L.exact_svd(feats, dim, 2)
    lat = {r.doc_id: r.latent for r in project_rows(feats, v).collect()}
    assert [lat[i][0] for i in range(3)] == pytest.approx([0.854759, 0.952134, 0.876211], abs=1e-6)
    assert [lat[i][1] for i in range(3, 6)] == pytest.approx([0.811805, 0.720241, 0.894040], abs=1e-6)
    ratio = L.explained_variance(L.column_sums(feats, dim), L.latent_column_stats(project_rows(feats, v)))
    assert ratio == pytest.approx(0.576666, abs=1e-6)
    assert L.percent(ratio) == 57


def test_randomized_matches_exact_on_random_matrix(spark):
    # a matrix with a clearly decaying spectrum, where subspace iteration converges
    rng = np.random.default_rng(1)
    dim, n = 30, 200
    basis = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
    scales = 2.0 ** -np.arange(dim)
    x_full = rng.normal(size=(n, dim)) * scales @ basis.T
    rows = [(i, list(range(dim)), x_full[i].tolist()) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, idx array<int>, val array<double>").repartition(3)
    exact, basis = L.exact_svd(df, dim, 5, oversample=2)
    s, v = L.randomized_svd(df, dim, 5, n_iter=10, oversample=10)
    x = dense_rows(df.orderBy("doc_id").collect(), dim)
    u, sv, vt = np.linalg.svd(x, full_matrices=False)
    assert s == pytest.approx(sv[:5], rel=1e-6)
    assert np.abs(v.T @ v - np.eye(5)).max() < 1e-9
    cos = np.abs(np.sum(v * vt[:5].T, axis=0))
    assert cos.min() > np.cos(np.radians(1))
    assert exact == pytest.approx(sv[:5], rel=1e-9)
    assert np.abs(basis - L.fix_signs(vt[:5].T)).max() < 1e-7


def test_normalized_latent_rows_have_unit_or_zero_length(spark):
    df = spark.createDataFrame([(0, [3.0, 4.0]), (1, [0.0, 0.0])], "doc_id long, latent array<double>")
    rows = {r.doc_id: r.val for r in latent_rows(df).collect()}
    assert rows[0] == pytest.approx([0.6, 0.8])
    assert rows[1] == [0.0, 0.0]


def test_components_beyond_the_rank_are_zero_and_orthonormal(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 20))
    df = spark.createDataFrame([(i, list(range(20)), row.tolist()) for i, row in enumerate(x)],
                               "doc_id long, idx array<int>, val array<double>")
    s, v = L.exact_svd(df, 20, 9)
    assert s == pytest.approx([*np.linalg.svd(x)[1][:5], 0, 0, 0, 0], rel=1e-6, abs=1e-9)
    assert np.abs(v.T @ v - np.eye(9)).max() < 1e-9
    assert np.abs(x @ v[:, 5:]).max() < 1e-6


def test_restarts_lead_to_the_same_basis(spark, monkeypatch):
    x = np.random.default_rng(5).normal(size=(80, 40)) * 0.9 ** np.arange(40)
    df = spark.createDataFrame([(i, list(range(40)), row.tolist()) for i, row in enumerate(x)],
                               "doc_id long, idx array<int>, val array<double>")
    monkeypatch.setattr(L, "SUBSPACE_BLOCKS", 2)
    s, v = L.exact_svd(df, 40, 4, oversample=3)
    _, expected, rows = np.linalg.svd(x)
    assert s == pytest.approx(expected[:4], rel=1e-9)
    assert np.abs(v - L.fix_signs(rows[:4].T)).max() < 1e-6


def test_column_statistics_come_back_as_one_row_per_partition(spark):
    x = np.random.default_rng(6).normal(size=(50, 7)) * (np.arange(50) % 5 > 0)[:, None]
    df = spark.createDataFrame([(np.flatnonzero(r).tolist(), r[r != 0].tolist()) for r in x], "idx array<int>, val array<double>").repartition(60)
    sums, squares, n = L.column_sums(df, 9)
    assert n == 50 and squares == pytest.approx((x ** 2).sum()) and sums == pytest.approx([*x.sum(axis=0), 0, 0])
    assert L.column_sums(df.limit(0), 9)[2] == 0


def test_wide_rows_are_spread_in_parts(spark, monkeypatch):
    from topicmill.functions import vectors
    monkeypatch.setattr(vectors, "_SPREAD_NUMBERS", 30)
    x = np.random.default_rng(7).normal(size=(25, 10)) * (np.random.default_rng(8).random((25, 10)) < 0.3)
    batch = vectors.pa.RecordBatch.from_pydict({"idx": [np.flatnonzero(r) for r in x], "val": [r[r != 0] for r in x]})
    parts = [p.copy() for p in vectors.spread_rows(batch, 10)]
    assert max(map(len, parts)) == 3 and np.array_equal(np.vstack(parts), x)


@pytest.fixture()
def multiplied(monkeypatch):
    """Products with plain matrices in place of feature tables, and the number of directions of each."""
    widths = []

    def product(x, q):
        widths.append(q.shape[1])
        return x.T @ (x @ q)

    monkeypatch.setattr(L, "gram_times", product)
    return widths


def test_few_directions_are_multiplied_for_an_exact_basis(multiplied):
    x = np.random.default_rng(9).normal(size=(900, 600)) * (np.arange(600) + 1.0) ** -0.3
    s, v = L.exact_svd(x, 600, 60)
    _, expected, rows = np.linalg.svd(x, full_matrices=False)
    assert s == pytest.approx(expected[:60], rel=1e-9)
    assert np.abs(v - L.fix_signs(rows[:60].T)).max() < 1e-6
    assert sum(multiplied) < 600


def test_singular_values_that_occur_many_times_are_all_found(multiplied):
    x = np.diag(np.repeat([3.0, 2.0, 1.0], [30, 30, 340]))
    s, v = L.exact_svd(x, 400, 50, oversample=8)
    assert s == pytest.approx([3.0] * 30 + [2.0] * 20)
    assert np.abs(v.T @ v - np.eye(50)).max() < 1e-9


def test_products_with_a_basis_skip_empty_rows(spark):
    x = np.random.default_rng(10).normal(size=(1203, 9)) * (np.arange(1203) % 4 > 0)[:, None]
    df = spark.createDataFrame([(np.flatnonzero(r).tolist(), r[r != 0].tolist()) for r in x], "idx array<int>, val array<double>")
    q = np.random.default_rng(11).normal(size=(9, 3))
    assert np.abs(L.gram_times(df, q) - x.T @ x @ q).max() < 1e-9
