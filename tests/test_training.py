import pytest

from topicmill.operators.metrics import label_scores
from topicmill.plans import training
from topicmill.plans.common import corpus
from topicmill.sources import model_store


@pytest.mark.parametrize("n_components", [None, 10])
def test_written_run_agrees_with_its_saved_model(spark, small_dir, scratch, n_components):
    if n_components:
        written = training.train_topic_model_lsa(spark, small_dir, scratch, n_components)
    else:
        written = training.train_topic_model(spark, small_dir, scratch)
    model = model_store.load_model(spark, scratch)
    docs = corpus(spark, small_dir).select("doc_id", "text")
    assert {r.doc_id: r.cluster for r in written.collect()} == {r.doc_id: r.cluster for r in model.score(docs).collect()}
    card, scores = spark.read.parquet(f"{scratch}/scorecard").first(), label_scores(written).first()
    assert card.n_docs == docs.count()
    for name in ("homogeneity", "completeness", "v_measure", "adjusted_rand"):
        assert card[name] == pytest.approx(scores[name])


def test_existing_models_are_not_replaced(spark, small_dir, scratch):
    training.reproducible_model(spark, small_dir, scratch)
    before = model_store.load_model(spark, scratch)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        training.reproducible_model(spark, small_dir, scratch, n_components=5)
    assert (model_store.load_model(spark, scratch).centres == before.centres).all()


def test_runs_on_the_same_features_share_their_latent_basis(spark, small_dir, monkeypatch):
    from topicmill.plans import common, training

    found, solve = [], common.exact_svd
    monkeypatch.setattr(common, "exact_svd", lambda features, dim, r: found.append(r) or solve(features, dim, r))
    cf = common.corpus_features(spark, small_dir, checkpoint=True)
    first, second, other = (training.train(cf, k=3, n_components=r, fixed_start=True, iterations=1) for r in (4, 4, 3))
    assert found == [4, 3]
    assert (first.model.projection == second.model.projection).all() and other.model.projection.shape[1] == 3
