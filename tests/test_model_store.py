import numpy as np

from tests.fixtures import STOP, six_docs
from topicmill.operators import kmeans as km
from topicmill.operators import tfidf as TF
from topicmill.operators.kmeans import dense_rows
from topicmill.operators.model import TopicModel
from topicmill.sources import model_store


def test_parts_round_trip_exactly(spark, scratch):
    fit = TF.fit_tfidf(six_docs(spark), STOP)
    x = dense_rows(fit.features.orderBy("doc_id").collect(), fit.model.n_features)
    centres = km.lloyd(fit.features, x[[0, 3]], fixed_iterations=3).centres
    v = np.linalg.qr(np.random.default_rng(0).normal(size=(6, 2)))[0]
    model = TopicModel(featurizer=fit.model, centres=centres @ v, projection=v, singular_values=np.ones(2),
                       top_terms=["a", "b"])
    model_store.save_predictor(spark, model.centres, scratch, model.top_terms)
    model_store.save_featurizer(spark, fit.model, scratch, v, np.ones(2))
    loaded_centres, terms = model_store.load_predictor(spark, scratch)
    featurizer, projection, _ = model_store.load_featurizer(spark, scratch)
    assert np.array_equal(loaded_centres, model.centres) and terms == ["a", "b"]
    assert np.array_equal(projection, v)
    assert model_store.vocabulary_equal(featurizer.vocab, fit.model.vocab)
    loaded = TopicModel(featurizer=featurizer, centres=loaded_centres, projection=projection)
    docs = six_docs(spark).select("doc_id", "text")
    a = sorted((r.doc_id, r.cluster) for r in model.score(docs).collect())
    b = sorted((r.doc_id, r.cluster) for r in loaded.score(docs).collect())
    assert a == b
