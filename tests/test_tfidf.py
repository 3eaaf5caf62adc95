import pytest

from tests.fixtures import SIX_DOC_WEIGHTS, STOP, six_docs
from topicmill.operators import tfidf as TF
from topicmill.sources.tables import read_table


def test_six_document_weights(spark):
    fit = TF.fit_tfidf(six_docs(spark), STOP)
    vocab = {r.term: r for r in fit.model.vocab.collect()}
    assert sorted(vocab, key=lambda t: vocab[t].term_idx) == ["disk", "drive", "nasa", "orbit", "scsi", "shuttle"]
    assert vocab["disk"].idf == pytest.approx(1.559616, abs=1e-6)
    assert vocab["orbit"].idf == pytest.approx(1.847298, abs=1e-6)
    got = {}
    for r in TF.long_view(fit.features, fit.model.vocab).collect():
        got.setdefault(r.doc_id, {})[r.term] = r.weight
    assert set(got) == set(SIX_DOC_WEIGHTS)
    for doc, weights in SIX_DOC_WEIGHTS.items():
        assert got[doc] == pytest.approx(weights, abs=1e-6)


def test_vocabulary_cap_breaks_ties_by_term(spark):
    fit = TF.fit_tfidf(six_docs(spark), STOP, max_features=3)
    terms = [r.term for r in fit.model.vocab.orderBy("term_idx").collect()]
    assert terms == ["disk", "drive", "orbit"]


def test_vocabulary_does_not_depend_on_partitioning(spark):
    docs = six_docs(spark)
    one = TF.fit_tfidf(docs.coalesce(1), STOP, checkpoint=False).model.vocab
    many = TF.fit_tfidf(docs.repartition(5), STOP, checkpoint=False).model.vocab
    cols = ["term", "term_idx", "df", "cf"]
    assert sorted(one.select(*cols).collect()) == sorted(many.select(*cols).collect())


def test_empty_vocabulary_fails(spark):
    docs = spark.createDataFrame([(0, "alpha"), (1, "beta")], "doc_id long, text string")
    with pytest.raises(ValueError):
        TF.fit_tfidf(docs, [])


def test_unknown_terms_give_zero_vector_but_keep_row(spark):
    fit = TF.fit_tfidf(six_docs(spark), STOP)
    new = spark.createDataFrame([(10, "mac apple rom scsi disk windows pc"), (11, "zzz"), (12, None)],
                                "doc_id long, text string")
    rows = {r.doc_id: r for r in fit.model.transform(new).collect()}
    assert set(rows) == {10, 11, 12}
    assert rows[11].idx == [] and rows[12].idx == []
    assert dict(zip(rows[10].idx, rows[10].val)) == pytest.approx({0: 0.645102, 4: 0.764096}, abs=1e-6)


def test_shape_counts_empty_documents(spark):
    docs = six_docs(spark).unionByName(spark.createDataFrame([(6, "zzz", "space")], "doc_id long, text string, label string"))
    fit = TF.fit_tfidf(docs, STOP)
    shape = TF.feature_matrix_shape(fit.features, fit.model.n_features).first()
    assert (shape.n_samples, shape.n_features, shape.n_empty) == (7, 6, 1)


def test_new_texts_are_weighted_row_by_row_without_a_shuffle(spark, small_dir):
    docs = read_table(spark, small_dir, "posts").dropDuplicates(["doc_id"]).select("doc_id", "text")
    for word_pairs in (False, True):
        fit = TF.fit_tfidf(docs, STOP, word_pairs=word_pairs)
        scored = fit.model.transform(read_table(spark, small_dir, "posts").select("doc_id", "text"))
        assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
        expected = {r.doc_id: (r.idx, r.val) for r in fit.features.collect()}
        for r in scored.collect():
            assert r.idx == expected[r.doc_id][0] and r.val == pytest.approx(expected[r.doc_id][1], abs=1e-12)


def test_word_pairs_follow_the_removal_of_stop_words(spark):
    docs = spark.createDataFrame([(1, "The disk of the drive"), (2, "disk"), (3, None)], "doc_id long, text string")
    tokens = {r.doc_id: r.tokens for r in TF.document_tokens(docs, ["the", "of"], word_pairs=True).collect()}
    assert tokens == {1: ["disk", "drive", "disk drive"], 2: ["disk"], 3: []}


def test_fitting_groups_nothing_by_document(spark):
    fit = TF.fit_tfidf(six_docs(spark), STOP, checkpoint=False)
    assert "Exchange" not in fit.features._jdf.queryExecution().executedPlan().toString()
    by_document = TF.term_statistics(TF.term_counts(fit.tokens))
    assert sorted(fit.stats.collect()) == sorted(by_document.collect())
    repeated = spark.createDataFrame([(1, ["b", "a", "b"]), (2, ["b"]), (3, []), (4, None)], "doc_id long, tokens array<string>")
    assert sorted(tuple(r) for r in TF.token_statistics(repeated).collect()) == [("a", 1, 1), ("b", 2, 3)]
