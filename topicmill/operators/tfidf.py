"""TF-IDF features: term counts, statistics, pruning, vocabulary and weights.

Feature vectors are packed per document as two aligned arrays sorted by term
index: ``idx array<int>`` and ``val array<double>`` (unit Euclidean length;
both empty for a document without a vocabulary term).  The long view
``(doc_id, term_idx, term, weight)`` is derived from them.

Data movement: documents are expected to be hash-partitioned by ``doc_id``
(the cleaned corpus is).  Counting terms per document then runs without a
shuffle, and vectors are packed inside each row; only term statistics (a word
count with map-side combine) shuffle.  The vocabulary is bounded by
``max_features`` and is broadcast behind a size check.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.text import tokenize
from topicmill.operators.stopwords import drop_stop_words
from topicmill.session import small_side

DEFAULT_MIN_DF = 2
DEFAULT_MAX_DF = 0.5
DEFAULT_MAX_FEATURES = 10_000


DOC_KEY = ("doc_id",)


def document_tokens(docs: DataFrame, words: list[str], text_col: str = "text",
                    keys=DOC_KEY, word_pairs: bool = False) -> DataFrame:
    """(keys..., tokens): tokenized text with the stop words removed.

    With ``word_pairs`` every two neighbouring tokens, joined by a space, are terms as well.
    """
    tokens = docs.select(*keys, drop_stop_words(tokenize(F.col(text_col)), words).alias("tokens"))
    if not word_pairs:
        return tokens
    rest = F.greatest(F.size("tokens") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("tokens", 1, rest), F.slice("tokens", 2, rest), lambda a, b: F.concat_ws(" ", a, b))
    return tokens.withColumn("tokens", F.concat("tokens", pairs))


def _counts_with_empty(tokens: DataFrame, keys=DOC_KEY) -> DataFrame:
    """(keys..., term, tf); a document without tokens keeps one row with a null term."""
    exploded = tokens.select(*keys, F.explode_outer("tokens").alias("term"))
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """Raw term frequency of every term in every document."""
    return _counts_with_empty(tokens).where(F.col("term").isNotNull())


def term_statistics(counts: DataFrame) -> DataFrame:
    """Document frequency ``df`` and collection frequency ``cf`` per term."""
    return (counts.where(F.col("term").isNotNull()).groupBy("term")
            .agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf")))


def token_statistics(tokens: DataFrame) -> DataFrame:
    """``term_statistics`` straight from the tokens of documents.

    Each document gives all its tokens and, once more, its different ones.  Sums are kept per term
    only, so that nothing of the size of the corpus is grouped or shuffled.
    """
    lists = tokens.select(F.posexplode(F.array("tokens", F.array_distinct("tokens"))).alias("once", "terms"))
    return (lists.select("once", F.explode("terms").alias("term")).groupBy("term")
            .agg(F.sum("once").alias("df"), (F.count(F.lit(1)) - F.sum("once")).alias("cf")))


def df_bounds(n_docs: int, min_df: float = DEFAULT_MIN_DF,
              max_df: float = DEFAULT_MAX_DF) -> tuple[float, float]:
    """Inclusive document-frequency bounds; an int is a count, a float a share of n."""
    lo = float(min_df) if isinstance(min_df, int) else float(min_df) * n_docs
    hi = float(max_df) if isinstance(max_df, int) else float(max_df) * n_docs
    return lo, hi


def prune_terms(stats: DataFrame, n_docs: int, min_df: float = DEFAULT_MIN_DF,
                max_df: float = DEFAULT_MAX_DF) -> DataFrame:
    """Terms with ``min_df <= df <= max_df`` (bounds resolved against n)."""
    lo, hi = df_bounds(n_docs, min_df, max_df)
    return stats.where((F.col("df") >= F.lit(lo)) & (F.col("df") <= F.lit(hi)))


def build_vocabulary(pruned: DataFrame, max_features: int = DEFAULT_MAX_FEATURES) -> DataFrame:
    """The ``max_features`` terms of highest cf, ties to the code-point-first term.

    Rather than sorting every surviving term, the cut is located on the
    histogram of cf values (one row per distinct cf), then only the terms
    tied at the cut are ordered by term.  ``term_idx`` numbers the kept
    terms alphabetically; that window spans at most ``max_features`` rows.
    """
    pruned = pruned.select("term", "df", "cf")
    hist = pruned.groupBy("cf").agg(F.count(F.lit(1)).alias("n_terms"))
    above_w = Window.orderBy(F.desc("cf")).rowsBetween(Window.unboundedPreceding, -1)
    cut = (hist.withColumn("n_above", F.coalesce(F.sum("n_terms").over(above_w), F.lit(0)))
           .where((F.col("n_above") < max_features)
                  & (F.col("n_above") + F.col("n_terms") >= max_features))
           .select("cf", "n_above").collect())
    if cut:
        cf_cut, n_above = int(cut[0]["cf"]), int(cut[0]["n_above"])
        clear = pruned.where(F.col("cf") > cf_cut)
        tied = (pruned.where(F.col("cf") == cf_cut)
                .orderBy(F.col("term")).limit(max_features - n_above))
        kept = clear.unionByName(tied)
    else:
        kept = pruned
    by_term = Window.orderBy(F.col("term"))
    vocab = kept.withColumn("term_idx", (F.row_number().over(by_term) - 1).cast("int"))
    vocab = vocab.select("term", "term_idx", "df", "cf").cache()
    if vocab.limit(1).count() == 0:
        raise ValueError("empty vocabulary: no term passes the document-frequency bounds")
    return vocab


def idf_weights(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed idf: ln((1 + n) / (1 + df)) + 1."""
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return vocab.withColumn("idf", idf)


def long_view(features: DataFrame, vocab: DataFrame) -> DataFrame:
    """(doc_id, term_idx, term, weight), one row per non-zero entry."""
    names = small_side(vocab.select("term_idx", "term"))
    entries = features.select(
        "doc_id", F.explode(F.arrays_zip(F.col("idx").alias("term_idx"),
                                         F.col("val").alias("weight"))).alias("e"))
    flat = entries.select("doc_id", "e.term_idx", "e.weight")
    return flat.join(names, "term_idx").select("doc_id", "term_idx", "term", "weight")


def packed_vectors(vectors: DataFrame, keys=DOC_KEY) -> DataFrame:
    """(keys..., idx, val) of sparse Spark ML vectors in ``unit``."""
    unit = vectors.withColumn("unit", F.unwrap_udt("unit"))
    return unit.select(*keys, F.col("unit.indices").alias("idx"), F.col("unit.values").alias("val"))


@dataclass
class TfidfModel:
    """A fitted featurizer: stop words, vocabulary with idf, and sizes.

    ``vocab`` has columns (term, term_idx, df, cf, idf) and at most ``max_features`` rows.
    """

    vocab: DataFrame
    stop_words: list[str]
    n_docs: int
    n_features: int
    word_pairs: bool = False

    def tokens(self, docs: DataFrame, text_col: str = "text", keys=DOC_KEY) -> DataFrame:
        return document_tokens(docs, self.stop_words, text_col, keys, self.word_pairs)

    def transform(self, docs: DataFrame, text_col: str = "text", keys=DOC_KEY) -> DataFrame:
        """Packed vectors for any documents (keys..., text) with this vocabulary."""
        return packed_vectors(self.unit_vectors(docs, text_col, keys), keys)

    def unit_vectors(self, docs: DataFrame, text_col: str = "text", keys=DOC_KEY) -> DataFrame:
        """(keys..., unit): the same as Spark ML vectors.

        Terms are looked up and counted inside each row, so nothing is shuffled.
        """
        return self.weigh(self.tokens(docs, text_col, keys), keys)

    def weigh(self, tokens: DataFrame, keys=DOC_KEY) -> DataFrame:
        """``unit_vectors`` of documents that are already split into ``tokens``."""
        terms, idf = self.weighted_terms
        counts = CountVectorizerModel.from_vocabulary(terms, "tokens", "counts").transform(tokens)
        weights = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="counts", outputCol="weights").transform(counts)
        return Normalizer(inputCol="weights", outputCol="unit").transform(weights).select(*keys, "unit")

    @cached_property
    def weighted_terms(self) -> tuple[list[str], list[float]]:
        """Terms in index order, and their idf."""
        rows = self.vocab.select("term_idx", "term", "idf").orderBy("term_idx").collect()
        return [r["term"] for r in rows], [r["idf"] for r in rows]


@dataclass
class FittedFeatures:
    """Everything a fit produces: the model plus the intermediate tables."""

    model: TfidfModel
    tokens: DataFrame
    stats: DataFrame
    pruned: DataFrame
    features: DataFrame


def fit_tfidf(docs: DataFrame, words: list[str], min_df: float = DEFAULT_MIN_DF,
              max_df: float = DEFAULT_MAX_DF, max_features: int = DEFAULT_MAX_FEATURES,
              checkpoint: bool = True, word_pairs: bool = False) -> FittedFeatures:
    """Fit vocabulary and idf on ``docs`` (doc_id, text), one row per document, and featurize them.

    Tokens and statistics are persisted while the vocabulary is chosen,
    so the text is tokenized once.  With ``checkpoint`` the features are
    written to the checkpoint folder and the intermediate caches released.
    """
    from topicmill.session import cut_lineage

    tokens = document_tokens(docs, words, word_pairs=word_pairs).persist()
    n_docs = tokens.count()
    stats = token_statistics(tokens).persist()
    pruned = prune_terms(stats, n_docs, min_df, max_df)
    vocab = idf_weights(build_vocabulary(pruned, max_features), n_docs).cache()
    n_features = vocab.count()
    model = TfidfModel(vocab=vocab, stop_words=list(words), n_docs=n_docs, n_features=n_features,
                       word_pairs=word_pairs)
    features = packed_vectors(model.weigh(tokens))
    if checkpoint:
        features = cut_lineage(features)
        tokens.unpersist()
    return FittedFeatures(model=model, tokens=tokens, stats=stats, pruned=pruned, features=features)


def feature_matrix_shape(features: DataFrame, n_features: int) -> DataFrame:
    """(n_samples, n_features, n_nonzero, n_empty) of a packed feature table."""
    return features.agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.lit(n_features).cast("int").alias("n_features"),
        F.coalesce(F.sum(F.size("idx")), F.lit(0)).cast("long").alias("n_nonzero"),
        F.count(F.when(F.size("idx") == 0, 1)).alias("n_empty"),
    )


def vocabulary_coverage(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per document: tokens, tokens in the vocabulary, and their share."""
    known = small_side(vocab.select("term", F.lit(1).alias("known")))
    counts = _counts_with_empty(tokens).join(known, "term", "left")
    agg = counts.groupBy("doc_id").agg(
        F.coalesce(F.sum(F.when(F.col("term").isNotNull(), F.col("tf"))), F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce(F.sum(F.when(F.col("known").isNotNull(), F.col("tf"))), F.lit(0)).cast("long").alias("n_known"),
    )
    return agg.withColumn(
        "coverage",
        F.when(F.col("n_tokens") > 0, F.col("n_known") / F.col("n_tokens")))
