"""From raw documents to training batches, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm.byte_bpe import token_count
from topicmill.llm.common import read, saved
from topicmill.llm.credentials import without_credentials
from topicmill.llm.jobs import BATCH_TOKENS, LENGTH_BUCKETS, PASSAGE_BYTES, rank_file
from topicmill.llm.length_buckets import packed
from topicmill.llm.line_quality import kept_documents
from topicmill.llm.repeated_passages import without_repeated_passages
from topicmill.llm.simhash import without_near_duplicates


def recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after its texts changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor documents, and boilerplate lines from the others.

    Null and empty texts go; repeated rows stay or go together.
    """
    return recounted(kept_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Texts without words, null ones too, are one group; of repeated rows one stays.
    """
    return without_near_duplicates(docs, shingle_words=3, max_bits=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document, or the same one, already holds.

    Every row stays, if only with an empty text; null texts stay null.
    """
    return recounted(without_repeated_passages(docs, PASSAGE_BYTES))


def credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; every row stays, null and empty texts as they are."""
    return recounted(without_credentials(docs))


def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a batch of documents of similar length in tokens.

    Null and empty texts have length 0; repeated rows each get a place.
    """
    return packed(docs, token_count(F.col("text"), rank_file()), LENGTH_BUCKETS, BATCH_TOKENS)


STAGES = [("quality rules", quality), ("near-duplicates", near_duplicates), ("repeated passages", repeated_passages),
          ("credentials", credentials), ("batches", batches)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each reads what the one before wrote."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
