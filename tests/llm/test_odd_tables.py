"""Every operator and pipeline stage on odd rows, on no rows, and among columns named like its own."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from topicmill.llm.byte_bpe import encoded, token_count
from topicmill.llm.credentials import found_credentials, without_credentials
from topicmill.llm.embedding_links import near_duplicate_vectors
from topicmill.llm.jobs import RANK_FILE, rank_file
from topicmill.llm.length_buckets import packed
from topicmill.llm.license_lines import licence_statements
from topicmill.llm.line_quality import judged, kept_documents
from topicmill.llm.repeated_passages import with_repeated_spans, without_repeated_passages
from topicmill.llm.sharding import size_balanced_shards
from topicmill.llm.simhash import near_duplicate_groups, without_near_duplicates
from topicmill.llm.url_filter import admitted, unwanted_hosts

PROSE = " ".join(f"word{i} and" for i in range(60))
DOCUMENTS = [
    (None, None, None, None, None), (1, "", "en", "s", 0), (1, PROSE, "en", "s", 5), (1, PROSE, "en", "s", 5),
    (2, PROSE + " more", "en", None, 5), (3, None, None, "s", None), (None, PROSE, "en", "s", 5),
    (4, "x" * 1_000_000 + "\n" + PROSE * 1000, "en", "s", 1), (5, "\n".join([PROSE] * 3), "en", "s", 1)]
VECTORS = [(None, None, None), (1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [float("nan"), 1.0], 1), (3, [0.0, 0.0], 1),
           (4, [1.0, None], 1), (5, [2.0, 0.01], 1), (6, [1.0], 1), (7, [], 1), (8, [1.0, 0.0], None)]
PAGES = [(None, None, None), (1, "http://A.example.net/x?y", "one"), (1, "http://A.example.net/x?y", "two"), (2, "", None), (3, "://", ""), (4, "http://casino.example.net/", "")]
# names that the operators use for columns of their own
TAKEN = ("id tag host slot shard length bucket batch padded_length row kept boilerplate fingerprint component_id first key size n "
         "seed place shape n_words sentence licence statement grams best repeated_spans strong linked node root vector width copies "
         "lowest n_links path rule verdict address page").split()


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumns({name: F.lit("taken") for name in TAKEN})


def documents(spark, rows):
    return table(spark, rows, "doc_id long, text string, lang string, source string, n_chars int")


@pytest.fixture(params=["odd", "empty"])
def odd(request):
    return request.param == "odd"


def test_operators_on_documents(spark, odd):
    docs = documents(spark, DOCUMENTS if odd else [])
    for annotate in (lambda d: size_balanced_shards(d, 3, F.coalesce(F.octet_length("text"), F.lit(0)) + 8, F.col("text")),
                     near_duplicate_groups, judged, lambda d: packed(d, token_count(F.col("text"), rank_file()), 4, 1000),
                     with_repeated_spans, found_credentials):
        assert annotate(docs).count() == docs.count()
    for clean, left in ((without_near_duplicates, 2), (kept_documents, 4), (without_repeated_passages, 9), (without_credentials, 9)):
        rows = clean(docs).collect()
        assert len(rows) == (left if odd else 0), clean.__name__
        assert all(r[name] == "taken" for r in rows for name in TAKEN)
    assert licence_statements(docs).collect() == []


def test_tokens(spark, odd):
    docs = documents(spark, DOCUMENTS if odd else [])
    rows = encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)).collect()
    assert len(rows) == docs.count() and sum(not r.tokens for r in rows) == (3 if odd else 0)


def test_operators_on_vectors_and_pages(spark, odd):
    vectors = near_duplicate_vectors(table(spark, VECTORS if odd else [], "vec_id long, embedding array<float>, label int"))
    assert {r.id: r.n_links for r in vectors.collect() if r.n_links} == ({1: 2, 5: 2} if odd else {})
    assert vectors.count() == (len(VECTORS) if odd else 0)
    pages = table(spark, PAGES if odd else [], "page_id long, url string, html string")
    verdicts = admitted(pages, unwanted_hosts(pages)).collect()
    assert sorted(r.verdict for r in verdicts) == (["allow"] * 5 + ["block"] if odd else [])


def test_pipeline_stages(spark, odd):
    docs = documents(spark, DOCUMENTS if odd else [])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.saved(stage(spark, docs, ""), "stage")
        assert docs.columns == before.columns and docs.count() <= before.count()
    assert docs.count() == (1 if odd else 0)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == docs.count()
