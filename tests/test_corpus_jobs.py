import os
import re

import pytest

from topicmill.plans import corpus_jobs, serving_jobs, training
from topicmill.plans.common import corpus
from topicmill.sources import model_store


@pytest.mark.parametrize("job", [corpus_jobs.union_splits, corpus_jobs.hash_shuffle, corpus_jobs.encode_labels])
def test_jobs_about_ids_and_labels_shuffle_no_text(spark, small_dir, job):
    plan = spark._jvm.PythonSQLUtils.explainString(job(spark, small_dir)._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert any("doc_id" in columns for columns in shuffled)
    assert not any("text#" in columns for columns in shuffled)


def test_requests_of_a_deployment_without_its_run_get_an_error(spark, small_dir, scratch):
    for table in ("requests", "deployments", "runs"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        (rows.limit(0) if table == "runs" else rows).write.parquet(f"{scratch}/{table}.parquet")
    rows = serving_jobs.answer_requests_routed(spark, scratch).collect()
    asked = spark.read.parquet(f"{small_dir}/requests.parquet").select("request_id").distinct()
    assert sorted(r.request_id for r in rows) == sorted(r.request_id for r in asked.collect())
    assert all(r.predictions is None and r.error for r in rows)
    assert any(r.deployment_id is not None for r in rows)


def test_merging_a_delivery_again_adds_nothing(spark, scratch):
    table = os.path.join(scratch, "table")
    for number, rows in enumerate([[(1, "old"), (2, "old")], [(2, "new"), (3, "new")], [(3, "late"), (1, "late")]]):
        corpus_jobs.merge_delivery(spark.createDataFrame(rows, "doc_id long, text string"), table, number, "doc_id")
    got = spark.read.parquet(table)
    assert sorted(map(tuple, got.collect())) == [(1, "old", 0), (2, "old", 0), (3, "new", 1)]


def test_scoring_without_scaling_flags_changed_clusters(spark, small_dir, scratch):
    training.reproducible_model(spark, small_dir, location=scratch, n_components=10)
    model = model_store.load_model(spark, scratch)
    docs = corpus(spark, small_dir).select("doc_id", "text")
    plain, unit = ({r.doc_id: r.cluster for r in model.score(docs, normalize=n).collect()} for n in (False, True))
    got = serving_jobs.predict_text_lsa_unnormalized(spark, small_dir, scratch).collect()
    assert {r.doc_id: r.cluster for r in got} == plain
    assert all(r.changed == (plain[r.doc_id] != unit[r.doc_id]) for r in got)
