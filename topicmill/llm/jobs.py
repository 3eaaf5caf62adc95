"""Jobs over the tables of a data folder, with production parameters."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm import repeated_passages
from topicmill.llm.byte_bpe import map_tokens, token_count
from topicmill.llm.common import map_rows, read, real_id, saved
from topicmill.llm.credentials import KINDS, found_credentials
from topicmill.llm.embedding_links import near_duplicate_vectors
from topicmill.llm.length_buckets import packed
from topicmill.llm.license_lines import licence_statements
from topicmill.llm.line_quality import judged
from topicmill.llm.quality_classifier import document_statistics, fit_quality_model, scored
from topicmill.llm.sharding import size_balanced_shards
from topicmill.llm.simhash import near_duplicate_groups
from topicmill.llm.url_filter import admitted, unwanted_hosts

SHARDS = 24
ROW_OVERHEAD_BYTES = 8
LENGTH_BUCKETS = 16
BATCH_TOKENS = 65_536
PASSAGE_BYTES = 100
RANK_FILE = "byte_bpe_50k.tiktoken"
FOLDS = 5
LEAST_QUALITY = 0.3


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The vocabulary that documents are encoded with."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into shards of near-equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return (size_balanced_shards(docs, SHARDS, F.col("size"), F.col("text_hash"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates it belongs to."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), shingle_words=3, max_bits=3).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition statistics of each document and whether it is worth keeping."""
    return judged(read(spark, data_dir, "documents")).select(
        real_id(F.col("id")).alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", F.coalesce(F.size("boilerplate"), F.lit(0)).alias("n_boilerplate_lines"))


def length_bucketed_batches(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in batches of similar length in tokens, for training with little padding."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", token_count(F.col("text"), rank_file(tokenizer_dir)).alias("n_tokens"))
    return packed(docs, F.col("n_tokens"), LENGTH_BUCKETS, BATCH_TOKENS).drop("length")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links and group of near-duplicates, and whether it represents the group."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), 0.98).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages takes from each document, and a digest of the rest."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")

    def rows(batch: pa.RecordBatch) -> list[tuple]:
        out = []
        for i, text, starts in zip(batch[0].to_pylist(), batch[1], batch[2]):
            text = text.as_py() or b""
            spans = repeated_passages.removed_spans(starts.as_py(), PASSAGE_BYTES)
            kept = repeated_passages.without_spans(text, spans)
            out.append((i, len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
        return out

    marked = repeated_passages.with_repeated_spans(docs, PASSAGE_BYTES)
    return map_rows(marked.select("doc_id", "text", "repeated_spans"),
                    "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", rows)


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, by kind."""
    found = found_credentials(read(spark, data_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    # spans are compared by start, then by the order of their kinds
    place = lambda s: s["start"] * len(KINDS) + F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    merged = F.array_sort(F.concat("strong", "linked"), lambda a, b: (place(a) - place(b)).cast("int"))
    return found.select(F.col("id").alias("doc_id"), *(of_kind(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(text(F.col("strong")), 256).alias("base_sha256"), text(merged).alias("spans"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of BPE tokens per document, with digests of the tokens and of the text decoded from them."""
    def summary(bpe, tokens: list[int]) -> tuple:
        return (len(tokens), hashlib.sha256(" ".join(map(str, tokens)).encode()).hexdigest(),
                hashlib.sha256(bpe.decode(tokens)).hexdigest())

    return map_tokens(read(spark, data_dir, "documents"), rank_file(tokenizer_dir),
                      "n_tokens long, ids_sha256 string, decoded_sha256 string", summary).withColumnRenamed("id", "doc_id")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in the documents, one row each."""
    return licence_statements(read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def page_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to crawl: by rule, else unless their host is named for unwanted content."""
    pages = read(spark, data_dir, "pages")
    return admitted(pages, unwanted_hosts(pages)).withColumnRenamed("id", "page_id")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is a good one, learnt from the labelled documents outside the first of five folds."""
    statistics = saved(document_statistics(read(spark, data_dir, "documents")), "document-statistics")
    fold = F.crc32(F.col("id").cast("string").cast("binary")) % FOLDS
    labels = read(spark, data_dir, "labels").where("quality IN (0, 1)").select(
        F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label")).where(fold != 0)
    model = fit_quality_model(saved(statistics.join(labels, "id"), "labelled-statistics"), calibrate=fold == FOLDS - 1)
    return scored(statistics, model).select(F.col("id").alias("doc_id"), F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score",
                                            (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))
