"""Approximate summaries against exact counts computed the slow way."""

import pytest
from pyspark.sql import functions as F

from topicmill.operators.approx import heavy_hitters
from topicmill.plans import feature_jobs
from topicmill.plans.common import corpus, english_stop_words
from topicmill.operators.tfidf import document_tokens


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_terms_per_group_within_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.newsgroup: r for r in feature_jobs.distinct_terms_per_group_approx(spark, data_dir).collect()}
    docs = corpus(spark, data_dir)
    tokens = document_tokens(docs, english_stop_words(spark, data_dir), keys=("doc_id", "label"))
    posts = {r.label: r.n for r in docs.groupBy("label").agg(F.count_distinct("doc_id").alias("n")).collect()}
    terms = {r.label: r.n for r in tokens.select("label", F.explode("tokens").alias("t"))
             .groupBy("label").agg(F.count_distinct("t").alias("n")).collect()}
    assert set(got) == set(posts)
    for group, n_posts in posts.items():
        assert got[group].n_posts == n_posts
        exact = terms.get(group, 0)
        assert abs(got[group].n_terms - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("tracked", [150, 10_000])
def test_heavy_hitters_within_bound(spark, request, which, tracked):
    data_dir = request.getfixturevalue(which)
    tokens = document_tokens(corpus(spark, data_dir), english_stop_words(spark, data_dir)).repartition(4)
    got = heavy_hitters(tokens, k=20, tracked=tracked).collect()
    exact = {r.term: r.n for r in tokens.select(F.explode("tokens").alias("term"))
             .groupBy("term").agg(F.count("*").alias("n")).collect()}
    bound = 2.7 / tracked * sum(exact.values())
    assert 0 < len(got) <= 20
    assert all(abs(exact[r.term] - r.est_cf) <= bound for r in got)
    # every term clearly above the 20th is reported
    floor = sorted(exact.values(), reverse=True)[min(len(exact), 20) - 1]
    assert {term for term, n in exact.items() if n > floor + 2 * bound} <= {r.term for r in got}
