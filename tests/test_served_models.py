import pytest
from pyspark.sql import functions as F

from topicmill.operators import kmeans as km
from topicmill.plans import serving_jobs, training
from topicmill.plans.common import corpus_features, fixed_start_kmeans
from topicmill.sources import model_store
from topicmill.sources.tables import read_table

LIVE_RUN = 4100031


@pytest.fixture(scope="module")
def models(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    assert training.save_runs(spark, small_dir, [LIVE_RUN, None, 5], folder).keys() == {LIVE_RUN}
    return folder


@pytest.fixture(autouse=True)
def no_training(monkeypatch):
    def fail(*args, **kwargs):
        raise AssertionError("answering must not train")
    monkeypatch.setattr(training, "train", fail)


def test_requests_are_answered_by_the_deployed_run(spark, small_dir, models):
    answers = serving_jobs.answer_requests_default_model(spark, small_dir, models=models).collect()
    assert {r.run_id for r in answers} == {LIVE_RUN} and all((r.predictions is None) != (r.error is None) for r in answers)
    # the run's parameters: seed 7, full k-means until no row moves
    features = corpus_features(spark, small_dir, checkpoint=True)
    centres = fixed_start_kmeans(features, iterations=None, seed=7).centres
    topics = serving_jobs.request_topics(spark, small_dir, models=models)
    bodies = read_table(spark, small_dir, "requests").dropDuplicates(["request_id"]).select("request_id", "body")
    texts = (topics.join(bodies, "request_id").select(
        "request_id", "position", F.get(F.from_json("body", "instances array<array<string>>")["instances"], F.col("position"))[0].alias("text")))
    vectors = features.fitted.model.transform(texts, keys=("request_id", "position"))
    expected = {(r.request_id, r.position): r.cluster for r in km.assign(vectors, centres).collect()}
    assert expected == {(r.request_id, i): c for r in answers for i, c in enumerate(r.predictions or [])}


def test_a_run_is_trained_once(spark, small_dir, models):
    before = model_store.saved_runs(spark, models)
    assert training.save_runs(spark, small_dir, [LIVE_RUN], models) == before
