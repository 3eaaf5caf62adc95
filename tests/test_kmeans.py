import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fixtures import STOP, six_docs
from topicmill.functions.vectors import assign_nearest
from topicmill.operators import kmeans as km
from topicmill.operators import tfidf as TF
from topicmill.operators.describe import top_terms, vocabulary_terms
from topicmill.operators.kmeans import dense_rows


@pytest.fixture(scope="module")
def six(spark):
    fit = TF.fit_tfidf(six_docs(spark), STOP)
    return fit, fit.features, fit.model.n_features


def _dense(features, dim):
    rows = features.orderBy("doc_id").collect()
    return [r.doc_id for r in rows], dense_rows(rows, dim)


def test_lloyd_from_two_documents(six):
    fit, feats, dim = six
    ids, x = _dense(feats, dim)
    res = km.lloyd(feats, x[[0, 3]], fixed_iterations=3)
    out = {r.doc_id: r.cluster for r in km.assign(feats, res.centres).collect()}
    assert [out[i] for i in range(6)] == [0, 0, 0, 1, 1, 1]
    assert res.trace[-1][1] == pytest.approx(1.634152, abs=1e-6)
    terms = top_terms(res.centres, vocabulary_terms(fit.model.vocab), 3)
    assert terms == ["disk drive scsi", "orbit shuttle nasa"]


def test_smoke_document_and_zero_vector(spark, six):
    fit, feats, dim = six
    _, x = _dense(feats, dim)
    res = km.lloyd(feats, x[[0, 3]], fixed_iterations=3)
    new = spark.createDataFrame([(0, "mac apple rom scsi disk windows pc"), (1, "zzz")], "doc_id long, text string")
    got = {r.doc_id: r for r in km.assign(fit.model.transform(new), res.centres).collect()}
    assert got[0].cluster == 0 and got[0].sq_distance == pytest.approx(0.363237, abs=1e-6)
    assert got[1].cluster == 1 and got[1].sq_distance == pytest.approx(0.655263, abs=1e-6)


def test_nearest_centre_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    dim, k = 40, 5
    centres = rng.normal(size=(k, dim))
    rows = []
    for i in range(300):
        nnz = int(rng.integers(0, 8))
        idx = sorted(rng.choice(dim, nnz, replace=False).tolist())
        rows.append((i, idx, rng.normal(size=nnz).tolist()))
    df = spark.createDataFrame(rows, "doc_id long, idx array<int>, val array<double>").repartition(7)
    got = {r.doc_id: (r.cluster, r.sq_distance) for r in assign_nearest(df, centres).collect()}
    for i, idx, val in rows:
        x = np.zeros(dim)
        x[idx] = val
        d = ((centres - x) ** 2).sum(axis=1)
        assert got[i][0] == int(np.argmin(d))
        assert got[i][1] == pytest.approx(d.min(), abs=1e-9)
    by_join = {r.doc_id: r.cluster for r in km.assign_by_join(df, centres).collect()}
    assert by_join == {i: c for i, (c, _) in got.items()}


def test_lloyd_matches_numpy_and_never_rises(spark):
    rng = np.random.default_rng(5)
    dim = 12
    pts = np.vstack([rng.normal(loc=m, size=(40, dim)) for m in (0.0, 3.0, -3.0)])
    rows = [(i, list(range(dim)), p.tolist()) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "doc_id long, idx array<int>, val array<double>")
    init = pts[[0, 1, 2]].copy()
    res = km.lloyd(df, init, fixed_iterations=6)
    c = init.copy()
    for _ in range(6):
        lab = np.argmin(((pts[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
        for j in range(3):
            if (lab == j).any():
                c[j] = pts[lab == j].mean(axis=0)
    assert np.allclose(res.centres, c, atol=1e-9)
    inertia = [t[1] for t in res.trace]
    assert all(b <= a + 1e-9 for a, b in zip(inertia, inertia[1:]))
    assert res.trace[0][2] == len(rows)


def test_hash_walk_skips_repeated_vectors(spark):
    rows = [(i, [0], [1.0]) for i in range(20)] + [(100 + i, [1], [float(i + 1)]) for i in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, idx array<int>, val array<double>")
    centres, ids = km.hash_walk_start(df, 4, 42, 2)
    assert len(set(ids)) == 4
    assert len({tuple(c) for c in centres}) == 4


def test_kmeanspp_laws(six):
    _, feats, dim = six
    centres, ids = km.kmeanspp_start(feats, 3, 7, dim)
    again, ids2 = km.kmeanspp_start(feats, 3, 7, dim)
    assert ids == ids2 and len(set(ids)) == 3
    for a in range(3):
        for b in range(a + 1, 3):
            assert ((centres[a] - centres[b]) ** 2).sum() > 0


def plain_minibatch(points, k, seed, batch_size):
    """The same training on lists of (doc_id, vector) in hash order."""
    x = np.array([v for _, v in points])
    nearest = lambda v, others: min((((v - c) ** 2).sum() for c in others), default=1.0)

    def draw(drawn_in, j, centres):
        others = [c for i, c in enumerate(centres) if i != j]
        race = {}
        for i, v in points[:max(1000, 3 * k)]:
            u = (int(hashlib.md5(f"{seed}:{drawn_in}:{j}:{i}".encode()).hexdigest()[:13], 16) + 0.5) / 2 ** 52
            if nearest(v, others) >= 1e-12:
                race[i] = -np.log(u) / nearest(v, others)
        return dict(points)[min(race, key=race.get)]

    centres, weight, trace, before = [], np.zeros(k), [], np.inf
    for j in range(k):
        centres.append(draw(0, j, centres))
    for p in range(1, 101):
        total = 0
        for b, lo in enumerate(range(0, len(x), batch_size)):
            part = x[lo:lo + batch_size]
            away = ((part[:, None] - np.array(centres)[None]) ** 2).sum(-1)
            total += away.min(axis=1).sum()
            trace.append([p, b, len(part), away.min(axis=1).mean(), 0])
            for j in range(k):
                mine = part[away.argmin(axis=1) == j]
                if len(mine):
                    centres[j] = (weight[j] * centres[j] + mine.sum(axis=0)) / (weight[j] + len(mine))
                    weight[j] += len(mine)
        if total > 0.999 * before:
            return np.array(centres), trace
        before, starved = total, weight < 0.01 * weight.max()
        for j in np.flatnonzero(starved):
            centres[j] = draw(p, j, centres)
        weight[starved], trace[-1][4] = weight[~starved].min(), int(starved.sum())


def test_minibatch_equals_plain_training(spark):
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(size=(700, 3)), np.full((1, 3), 60.0), np.zeros((3, 3))])
    points = sorted(((i, v) for i, v in enumerate(x)), key=lambda p: hashlib.md5(f"42:{p[0]}".encode()).hexdigest())
    df = spark.createDataFrame([(i, [0, 1, 2], v.tolist()) for i, v in enumerate(x)], "doc_id long, idx array<int>, val array<double>")
    got = km.minibatch(df, 3, 42, 3, batch_size=300)
    centres, trace = plain_minibatch(points, 3, 42, 300)
    assert np.allclose(got.centres, centres, atol=1e-9)
    assert np.allclose(np.array(got.trace, float), np.array(trace, float), atol=1e-9)
    assert sum(row[4] for row in trace) > 0


def test_minibatch_trains_more_centres_than_a_batch_has_rows(spark):
    df = spark.range(1500).selectExpr("id as doc_id", "array(0) as idx", "array(double(id)) as val")
    res = km.minibatch(df, 1200, 42, 1, max_passes=1)
    assert len(np.unique(res.centres)) == 1200


def test_equal_vectors_are_never_chosen_twice(spark):
    rows = [(i, [0, 1], [[0.1, 0.7], [0.3, 0.3], [0.9, 0.2]][i % 3]) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, idx array<int>, val array<double>")
    for start in (km.kmeanspp_start, km.hash_walk_start):
        assert len({tuple(c) for c in start(df, 3, 1, 2)[0]}) == 3
        with pytest.raises(ValueError):
            start(df, 5, 1, 2)


def test_batch_table_holds_each_batch_and_prunes_to_it(spark, scratch):
    import os
    n_batches = 40
    rows = spark.range(0, 2000).select(
        F.col("id").alias("doc_id"), F.array(F.lit(0)).alias("idx"), F.array(F.lit(1.0)).alias("val"))
    bucket = F.pmod(F.xxhash64(F.lit(7), F.lit(0), F.col("doc_id")), F.lit(n_batches))
    table = km.batch_table(rows, bucket, n_batches, os.path.join(scratch, "batches"))
    for group, batches in ((0, range(16)), (2, range(32, 40))):
        part = table.where(F.col("batch_group") == group)
        assert sorted(r.doc_id for r in part.collect()) == sorted(r.doc_id for r in rows.where(bucket.isin(*batches)).collect())
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_group" in plan


def test_one_job_runs_many_minibatches(spark, monkeypatch):
    rows = spark.range(3300).selectExpr("id doc_id", "array(0, 1) idx", "array(cast(id % 7 as double), cast(id % 5 as double)) val")
    groups, run = [], km.run_steps
    monkeypatch.setattr(km, "run_steps", lambda table, group, *rest: groups.append(group) or run(table, group, *rest))
    trace = km.minibatch(rows, 3, 1, 2, batch_size=100).trace
    passes = trace[-1][0]
    assert groups == [0, 1, 2] * passes and [t[:3] for t in trace] == [(p + 1, b, 100) for p in range(passes) for b in range(33)]


def test_hash_walk_skips_vectors_that_differ_in_rounding_only(spark):
    near = [(i, [0, 1], [0.6 + i % 3 * 1e-16, 0.8]) for i in range(200)]
    rows = spark.createDataFrame([*near, (500, [0], [1.0])], "doc_id long, idx array<int>, val array<double>")
    centres, ids = km.hash_walk_start(rows, 2, 42, 2)
    assert 500 in ids and np.abs(centres[0] - centres[1]).max() > 0.1
    with pytest.raises(ValueError, match="fewer than 3"):
        km.hash_walk_start(rows, 3, 42, 2)


def test_moved_rows_are_counted_exactly(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 12)) * (rng.random((400, 12)) < 0.5)
    df = spark.createDataFrame([(i, np.flatnonzero(r).tolist(), r[r != 0].tolist()) for i, r in enumerate(x)],
                               "doc_id long, idx array<int>, val array<double>").repartition(3)
    nearest = lambda c: np.argmin(((x[:, None] - c) ** 2).sum(axis=2), axis=1)
    centres = x[:6]
    for spread in (1e-3, 0.05, 2.0):
        now = centres + rng.normal(size=centres.shape) * spread
        *_, moved = km.pass_statistics(df, now, centres)
        assert moved == (nearest(now) != nearest(centres)).sum()


def test_seeding_sends_one_row_per_partition(spark):
    x = np.random.default_rng(9).normal(size=(200, 4))
    df = spark.createDataFrame([(i, [0, 1, 2, 3], r.tolist()) for i, r in enumerate(x)],
                               "doc_id long, idx array<int>, val array<double>").repartition(3)
    entrants = df.withColumn("draw", F.lit(1.0) + F.col("doc_id") % 7)
    winners = km.race_winners(entrants, x[:2]).collect()
    keys = (1.0 + np.arange(200) % 7) / np.maximum(((x[:, None] - x[:2]) ** 2).sum(axis=2).min(axis=1), 1e-300)
    assert len(winners) == 3
    assert min((r.key, r.doc_id) for r in winners)[1] == np.argmin(keys)


def test_a_pass_of_mini_batches_never_takes_more_tasks_than_allowed():
    assert [km.batches_per_group(n) for n in (1, 16, 512, 513, 5600)] == [16, 16, 16, 17, 175]
    assert all(-(-n // km.batches_per_group(n)) <= km.MAX_GROUPS for n in range(1, 20_000))
