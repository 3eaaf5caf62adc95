import numpy as np
import pytest

from tests.fixtures import STOP, six_docs
from topicmill.operators import kmeans as km
from topicmill.operators import serving as S
from topicmill.operators import tfidf as TF
from topicmill.operators.kmeans import dense_rows
from topicmill.operators.model import TopicModel


@pytest.fixture(scope="module")
def model(spark):
    fit = TF.fit_tfidf(six_docs(spark), STOP)
    x = dense_rows(fit.features.orderBy("doc_id").collect(), fit.model.n_features)
    res = km.lloyd(fit.features, x[[0, 3]], fixed_iterations=3)
    return TopicModel(featurizer=fit.model, centres=res.centres)


def test_feature_requests_validate_width_and_types(spark):
    centres = np.array([[0.0, 0.0], [10.0, 10.0]])
    # made-up feature rows, some deliberately malformed
    rows = [(1, '{"instances": [[1, 2], [9.5, 8e0]]}'), (2, '{"instances": [[1, 2, 3]]}'),
            (3, '{"instances": [["1", 2]]}'), (4, '{"instances": [[NaN, 1]]}'), (5, None),
            (6, '{"instances": [[1, 2]'), (7, '{"instances": []}')]
    df = spark.createDataFrame(rows, "request_id long, body string")
    got = {r.request_id: r for r in S.answer_feature_requests(df, centres).collect()}
    assert got[1].predictions == [0, 1]
    assert got[7].predictions == []
    for rid in (2, 3, 4, 5, 6):
        assert got[rid].predictions is None and got[rid].error


def test_request_features_are_regrouped_without_their_zeros(spark):
    model = TopicModel(TF.fit_tfidf(six_docs(spark), STOP).model, np.zeros((1, 6)))
    docs = spark.createDataFrame([(1, "scsi disk"), (2, "zzz")], "doc_id long, text string")
    vectors = {r.doc_id: r.vec for r in S.feature_vectors(model, docs, ("doc_id",)).collect()}
    assert [len(vectors[i].indices) for i in (1, 2)] == [2, 0] and vectors[1].size == 6
    # made-up request bodies
    bodies = [(1, '{"instances":[["scsi disk","zzz"],[],["zzz"],["scsi disk"]]}'), (2, '{"instances":[]}'), (3, "{oops")]
    answers = {r.request_id: r for r in S.featurize_text_requests(spark.createDataFrame(bodies, "request_id long, body string"), model).collect()}
    known, unknown = vectors[1].toArray().tolist(), [0.0] * 6
    assert answers[1].instances == [known + unknown, [], unknown, known]
    assert answers[2].instances == [] and answers[3].instances is None and answers[3].error
