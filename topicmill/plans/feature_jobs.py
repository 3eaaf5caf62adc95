"""Feature jobs: tokens, counts, statistics, vocabulary, idf and TF-IDF tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import tokenize
from topicmill.operators import approx
from topicmill.operators import tfidf as TF
from topicmill.operators.stopwords import drop_stop_words as drop_words
from topicmill.plans.common import corpus, corpus_features, english_stop_words


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir).select("doc_id", tokenize(F.col("text")).alias("tokens"))


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    words = english_stop_words(spark, data_dir)
    return corpus(spark, data_dir).select(
        "doc_id", drop_words(tokenize(F.col("text")), words).alias("tokens"))


def _tokens(spark, data_dir):
    return TF.document_tokens(corpus(spark, data_dir), english_stop_words(spark, data_dir))


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TF.term_counts(_tokens(spark, data_dir))


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return TF.term_statistics(TF.term_counts(_tokens(spark, data_dir)))


def prune_terms(spark: SparkSession, data_dir: str, min_df: float = TF.DEFAULT_MIN_DF,
                max_df: float = TF.DEFAULT_MAX_DF) -> DataFrame:
    docs = corpus(spark, data_dir)
    stats = TF.term_statistics(TF.term_counts(TF.document_tokens(docs, english_stop_words(spark, data_dir))))
    return TF.prune_terms(stats, docs.count(), min_df, max_df)


def build_vocabulary(spark: SparkSession, data_dir: str,
                     max_features: int = TF.DEFAULT_MAX_FEATURES) -> DataFrame:
    cf = corpus_features(spark, data_dir, max_features=max_features)
    return cf.vocab.select("term", "term_idx", "df", "cf")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    cf = corpus_features(spark, data_dir)
    return cf.vocab.select("term_idx", "term", "idf")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    cf = corpus_features(spark, data_dir)
    return TF.long_view(cf.features, cf.vocab)


def feature_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    cf = corpus_features(spark, data_dir)
    return TF.feature_matrix_shape(cf.features, cf.dim)


def _train_test(spark, data_dir):
    docs = corpus(spark, data_dir)
    train = docs.where(F.col("split") == "train")
    test = docs.where(F.col("split") == "test")
    cf = corpus_features(spark, data_dir, docs=train)
    return cf, test


def tfidf_apply_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split posts featurized with the vocabulary and idf of the train split."""
    cf, test = _train_test(spark, data_dir)
    return TF.long_view(cf.fitted.model.transform(test), cf.vocab)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    cf, test = _train_test(spark, data_dir)
    return TF.vocabulary_coverage(cf.fitted.model.tokens(test), cf.vocab)


def distinct_terms_per_group_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = corpus(spark, data_dir)
    return approx.distinct_terms_per_group(
        TF.document_tokens(docs, english_stop_words(spark, data_dir), keys=("doc_id", "label")))


def frequent_terms_approx(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return approx.heavy_hitters(_tokens(spark, data_dir), k)
