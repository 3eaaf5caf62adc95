import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fixtures import STOP, six_docs
from topicmill.functions.text import own_words
from topicmill.operators.explain import daily_drift, explained
from topicmill.operators.model import TopicModel
from topicmill.operators.tfidf import fit_tfidf
from topicmill.plans import cluster_jobs
from topicmill.sources.tables import read_table

TEXTS = ["disk disk scsi drive nasa", "NASA shuttle disk", "orbit", "nothing known", "", None, "scsi scsi orbit drive the", "drive shuttle"]


@pytest.fixture(scope="module", params=["terms", "latent", "one cluster"])
def model(request, spark):
    featurizer = fit_tfidf(six_docs(spark), STOP, min_df=2, max_df=0.5).model
    rng = np.random.default_rng(5)
    basis = np.linalg.qr(rng.normal(size=(featurizer.n_features, 3)))[0] if request.param == "latent" else None
    width = 3 if request.param == "latent" else featurizer.n_features
    return TopicModel(featurizer, rng.random((1 if request.param == "one cluster" else 4, width)), basis)


def distances(spark, model, texts):
    """Squared distance of every text to every centre, measured on its dense row."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {}
    for r in model.features(rows).collect():
        dense = np.zeros(model.width)
        dense[r.idx] = r.val
        out[r.doc_id] = ((model.centres - dense) ** 2).sum(axis=1)
    return [out[i] for i in range(len(texts))]


def test_terms_are_those_whose_removal_shrinks_the_margin(spark, model):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r for r in explained(rows, model, ("doc_id",), n_terms=2).collect()}
    terms = model.featurizer.weighted_terms[0]
    for i, (text, far) in enumerate(zip(TEXTS, distances(spark, model, TEXTS))):
        near = np.argsort(far, kind="stable")
        assert got[i].cluster == near[0]
        if model.k == 1:
            assert (got[i].runner_up, got[i].margin, got[i].terms) == (None, None, [])
            continue
        margin = far[near[1]] - far[near[0]]
        assert got[i].runner_up == near[1] and got[i].margin == pytest.approx(margin, abs=1e-9)
        known = sorted(set((text or "").lower().split()) & set(terms))
        without = distances(spark, model, [" ".join(w for w in text.lower().split() if w != t) for t in known]) if known else []
        pulls = {t: margin - (d[near[1]] - d[near[0]]) for t, d in zip(known, without)}
        assert got[i].terms == sorted((t for t in known if pulls[t] > 1e-9), key=lambda t: (-round(pulls[t], 9), t))[:2]


def test_drift_of_a_day(spark, model):
    first, second = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    rows = [(i, t, first if i < 5 else second) for i, t in enumerate(TEXTS)]
    trained = [0, 0, 0, model.k - 1]
    got = {r.day: r for r in daily_drift(
        spark.createDataFrame(rows, "doc_id long, text string, day date"), model,
        spark.createDataFrame([(c,) for c in trained], "cluster int"), ("doc_id",)).collect()}
    far = distances(spark, model, TEXTS)
    for day, part, unknown in ((first, far[:5], 2), (second, far[5:], 1)):
        clusters = [int(d.argmin()) for d in part]
        shift = sum(abs(clusters.count(c) / len(part) - trained.count(c) / 4) for c in range(model.k)) / 2
        assert (got[day].n_instances, got[day].n_unknown) == (len(part), unknown)
        assert got[day].mean_sq_distance == pytest.approx(np.mean([d.min() for d in part]))
        assert got[day].mix_shift == pytest.approx(shift)


def test_own_words(spark):
    # made-up messages
    messages = {
        "From: a\nSubject: b\n\nHello\n> quoted\nBob writes:\nbye\n-- \nBob\n": "Hello\nbye",
        "no header\n": "no header", "\nbody\n\nmore": "body\n\nmore", "a\n\none\n-- \ntwo\n-- \nthree": "one\n-- \ntwo",
        "-- \nall signature": "", "": "", None: None, "x\n--\ny": "x\n--\ny", "head\n\n": ""}
    rows = spark.createDataFrame(list(enumerate(messages)), "i int, text string").select("i", own_words(F.col("text")).alias("own"))
    assert [r.own for r in rows.orderBy("i").collect()] == list(messages.values())


def test_posts_without_a_group_get_the_nearest_one(spark, small_dir, scratch):
    for name in ("newsgroups", "stop_terms"):
        read_table(spark, small_dir, name).write.parquet(f"{scratch}/{name}.parquet")
    posts = read_table(spark, small_dir, "posts")
    labels = [r.newsgroup for r in read_table(spark, small_dir, "newsgroups").orderBy("newsgroup").limit(2).collect()]
    made = [(1, labels[0], "disk drive scsi"), (2, labels[0], "disk drive floppy"), (3, labels[1], "orbit shuttle nasa"),
            (4, labels[1], "orbit shuttle moon"), (5, None, "the floppy drive"), (5, None, "the floppy drive"), (6, "no.such.group", "moon orbit"),
            (7, None, "unheard"), (8, None, " "), (9, labels[0], None), (10, "no.such.group", None)]
    rows = spark.createDataFrame(made, "doc_id long, newsgroup string, text string")
    others = [F.lit("train" if c == "split" else None).cast(posts.schema[c].dataType).alias(c) for c in posts.columns if c not in rows.columns]
    rows.select("*", *others).select(posts.columns).write.parquet(f"{scratch}/posts.parquet")
    got = sorted((r.doc_id, r.reason, r.proposed_label, r.sq_distance is None) for r in cluster_jobs.label_quarantined_posts(spark, scratch).collect())
    assert got == [(5, "null_group", labels[0], False), (6, "unknown_group", labels[1], False), (7, "null_group", None, True)]


def test_boilerplate_variants(spark, small_dir):
    got = {r.variant: r for r in cluster_jobs.clustering_without_boilerplate(spark, small_dir).collect()}
    whole = cluster_jobs.corpus_features(spark, small_dir)
    assert got["full"].n_features == whole.dim and got["full"].n_docs == whole.features.where(F.size("idx") > 0).count()
    assert got["full"].n_docs == whole.features.count()  # no wordless text, so the usual clustering is the same
    assert got["full"].v_measure == pytest.approx(cluster_jobs.v_measure_score(spark, small_dir).first()[0])
    assert got["body"].n_features < got["full"].n_features and got["body"].n_docs <= got["full"].n_docs
