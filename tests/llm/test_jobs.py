import hashlib
import zlib

import pytest

import corpus_pipeline
from topicmill.llm import jobs


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_every_job_returns_every_row(spark, folder):
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    shards = jobs.document_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in shards} == \
        {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert {r.shard for r in shards} <= set(range(24))
    for job in (jobs.near_duplicate_documents, jobs.document_quality, jobs.length_bucketed_batches, jobs.passage_removal,
                jobs.credential_report, jobs.token_digests):
        rows = job(spark, folder).collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts), job.__name__
    for table, job in (("embeddings", jobs.near_duplicate_embeddings), ("pages", jobs.page_admission)):
        assert job(spark, folder).count() == spark.read.parquet(f"{folder}/{table}.parquet").count()


def test_digests_describe_spans_and_tokens(spark, small_dir, data_root):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    for r in jobs.token_digests(spark, small_dir).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    found = [r for r in jobs.credential_report(spark, f"{data_root}/sf0.01").collect() if r.spans]
    assert found
    for r in found:
        kinds = [s.split(":")[0] for s in r.spans.split(",")]
        assert [kinds.count(k) for k in ("assign", "access", "hex")] == [r.n_assign, r.n_access, r.n_hex]
        if len(kinds) == r.n_assign + r.n_access + r.n_hex:
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


def test_pipeline_stages_keep_the_columns_and_end_in_batches(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.simpleString() == docs.schema.simpleString()
        docs = corpus_pipeline.saved(after, "stage")
        counts.append(docs.count())
        assert docs.where("n_chars <> char_length(text)").count() == 0
    assert counts == sorted(counts, reverse=True) and counts[2] == counts[4] > counts[0] / 2
    assert corpus_pipeline.run(spark, folder).count() == counts[-1]


def test_batches_keep_the_budget_in_tokens_also_without_spaces(spark, scratch):
    texts = ["漢字かな" * 5000, "ab1" * 9000, "a few words", None] * 6
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    tokens = {r.doc_id: r.n_tokens for r in jobs.token_digests(spark, scratch).collect()}
    assert tokens[0] > 10_000
    for got in (jobs.length_bucketed_batches(spark, scratch), corpus_pipeline.batches(spark, docs, scratch)):
        batches = {}
        for r in got.collect():
            batches.setdefault((r.bucket, r.batch), []).append(r.padded_length)
            assert tokens[r.doc_id] <= r.padded_length
        assert all(len(b) == 1 or sum(b) <= jobs.BATCH_TOKENS for b in batches.values())
