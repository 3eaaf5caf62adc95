"""Corpus preparation: validation, de-duplication, splits, labels, orders.

The cleaned corpus has one row per ``doc_id`` and the columns
``doc_id, message_id, split, label, posted_at, ingested_at, text``.  Its
de-duplication shuffles by ``doc_id``, and the feature pipeline keeps that
partitioning, so tokenizing and counting terms add no further shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.hashing import hash_key
from topicmill.functions.text import is_blank, normalize_name
from topicmill.functions.timeparts import seconds_between, utc_date
from topicmill.session import small_side

CORPUS_COLUMNS = ["doc_id", "message_id", "split", "label", "posted_at", "ingested_at", "text"]

# Quarantine reasons, in the order they are checked.
NULL_GROUP = "null_group"
UNKNOWN_GROUP = "unknown_group"
EMPTY_TEXT = "empty_text"
# Records of text files that can't be parsed never get that far.
MALFORMED = "malformed"


def validate_posts(posts: DataFrame, newsgroups: DataFrame) -> DataFrame:
    """Attach ``label`` (canonical group name) and ``reason`` (null when valid)."""
    groups = small_side(newsgroups.select(F.col("newsgroup").alias("_known")).distinct())
    labelled = posts.withColumn("label", normalize_name(F.col("newsgroup")))
    joined = labelled.join(groups, labelled["label"] == groups["_known"], "left")
    reason = (F.when(F.col("newsgroup").isNull(), F.lit(NULL_GROUP))
              .when(F.col("_known").isNull(), F.lit(UNKNOWN_GROUP))
              .when(is_blank(F.col("text")), F.lit(EMPTY_TEXT)))
    return joined.withColumn("reason", reason).drop("_known")


# Values of ``status``: the two parts of one checked-posts table.
CORPUS = "corpus"
QUARANTINE = "quarantine"


def with_status(checked: DataFrame) -> DataFrame:
    """Tag each checked row ``corpus`` or ``quarantine``.

    Writing the tagged rows partitioned by ``status`` stores the corpus and
    the quarantine in one pass over the feed (one scan, one de-duplication
    shuffle) instead of one pass per table.
    """
    return checked.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(CORPUS)).otherwise(F.lit(QUARANTINE)))


def corpus_part(checked_table: DataFrame) -> DataFrame:
    """The corpus rows of a checked-posts table (partition pruning reads only them)."""
    return checked_table.where(F.col("status") == CORPUS).select(*CORPUS_COLUMNS)


def quarantine_part(checked_table: DataFrame) -> DataFrame:
    """(doc_id, reason) of the quarantined rows of a checked-posts table."""
    return checked_table.where(F.col("status") == QUARANTINE).select("doc_id", "reason")


def clean_corpus(posts: DataFrame, newsgroups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into the corpus and the quarantine.

    Re-delivered copies repeat a row exactly, so keeping one row per doc_id
    is order independent.  Rows are validated first: the shuffle that removes
    copies then carries the verdict, and texts only for jobs that use them.
    Returns ``(corpus, quarantine(doc_id, reason))``.
    """
    checked = validate_posts(posts, newsgroups).dropDuplicates(["doc_id"])
    corpus = checked.where(F.col("reason").isNull()).select(*CORPUS_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select("doc_id", "reason")
    return corpus, quarantine


def without_group(posts: DataFrame, newsgroups: DataFrame) -> DataFrame:
    """(doc_id, reason, text) of quarantined posts that have a text but no usable group."""
    checked = validate_posts(posts, newsgroups).where(F.col("reason").isin(NULL_GROUP, UNKNOWN_GROUP) & ~is_blank(F.col("text")))
    return checked.dropDuplicates(["doc_id"]).select("doc_id", "reason", "text")


def union_splits(corpus: DataFrame) -> DataFrame:
    """The rows of both splits in one pass, cross-posted duplicates kept."""
    return corpus.where(F.col("split").isin("train", "test")).select("doc_id", "split", "label")


def filter_categories(corpus: DataFrame, categories: Iterable[str] | None) -> DataFrame:
    """Keep documents of the named groups; ``None`` keeps every document."""
    if categories is None:
        return corpus
    names = sorted({n.strip().lower() for n in categories if n is not None})
    if not names:
        return corpus.where(F.lit(False))
    return corpus.where(F.col("label").isin(names))


def label_index(docs: DataFrame) -> DataFrame:
    """Distinct labels numbered 0..k-1 in code-point order: (label, label_id).

    The distinct label set is small (one row per group), so numbering it with
    an unpartitioned window touches only k rows.
    """
    labels = docs.select("label").where(F.col("label").isNotNull()).distinct()
    w = Window.orderBy(F.col("label"))
    return labels.withColumn("label_id", (F.row_number().over(w) - 1).cast("int"))


def encode_labels(docs: DataFrame) -> DataFrame:
    """Each document with its contiguous integer ``label_id``."""
    index = F.broadcast(label_index(docs))
    return docs.join(index, "label").select("doc_id", "label", "label_id")


def corpus_profile(corpus: DataFrame) -> DataFrame:
    """One row of corpus sizes, the sorted label list and k.

    The distinct-text count is the count of non-null texts less the surplus
    copies of every repeated text, so no text is shuffled for it either.
    Document rows and surplus rows are unioned into one global aggregate.
    """
    docs = corpus.select("split", "label", F.col("text").isNotNull().alias("has_text"),
                         F.lit(0).cast("long").alias("surplus"), F.lit(True).alias("is_doc"))
    surplus = duplicate_text_groups(corpus).select(
        F.lit(None).cast("string").alias("split"), F.lit(None).cast("string").alias("label"),
        F.lit(False).alias("has_text"), (F.col("n_docs") - 1).alias("surplus"),
        F.lit(False).alias("is_doc"))
    return docs.unionByName(surplus).agg(
        F.count(F.when(F.col("is_doc"), 1)).alias("n_docs"),
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
        F.count_distinct("label").cast("int").alias("n_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        (F.count(F.when(F.col("has_text"), 1)) - F.sum("surplus")).cast("long").alias("n_distinct_texts"),
    )


def with_hash_key(df: DataFrame, seed: int, id_col: str = "doc_id") -> DataFrame:
    return df.withColumn("hash_key", hash_key(seed, id_col))


def first_in_hash_order(df: DataFrame, seed: int, n: int, id_col: str = "doc_id") -> DataFrame:
    """The first ``n`` rows of the seeded hash order (a distributed top-n)."""
    return (with_hash_key(df, seed, id_col)
            .orderBy("hash_key", id_col).limit(n))


# Number of leading hex digits of the md5 key used to split the global
# ranking into independent buckets.  md5 is uniform, so buckets are balanced
# whatever the data; 3 digits give 4,096 buckets.
_RANK_BUCKET_DIGITS = 3


def hash_positions(docs: DataFrame, seed: int = 42, id_col: str = "doc_id") -> DataFrame:
    """0-based position of every document in the seeded hash order.

    A global rank without a single-task window: rows are bucketed by the
    leading digits of their key, ranked within their bucket, and offset by
    the sizes of all earlier buckets (a table of at most 4,096 rows).
    """
    keyed = (with_hash_key(docs.select(id_col), seed, id_col)
             .withColumn("bucket", F.substring("hash_key", 1, _RANK_BUCKET_DIGITS)))
    sizes = keyed.groupBy("bucket").count()
    offsets = sizes.withColumn(
        "offset",
        F.coalesce(F.sum("count").over(Window.orderBy("bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("bucket", "offset")
    in_bucket = Window.partitionBy("bucket").orderBy("hash_key", id_col)
    ranked = keyed.withColumn("rank_in_bucket", F.row_number().over(in_bucket) - 1)
    return (ranked.join(F.broadcast(offsets), "bucket")
            .select(id_col, (F.col("offset") + F.col("rank_in_bucket")).cast("long").alias("position")))


def text_digests(corpus: DataFrame) -> DataFrame:
    """(doc_id, label, digest): the SHA-256 digest of each post's text."""
    return corpus.select("doc_id", "label", F.sha2(F.col("text"), 256).alias("digest"))


def duplicate_text_groups(corpus: DataFrame) -> DataFrame:
    """Texts held by two or more documents, compared exactly.

    Grouping by the text itself would shuffle every text of the corpus.
    Instead the 32-byte digests are counted (with map-side combine), only
    documents whose digest repeats fetch their text back by doc_id, and those
    are grouped by (digest, text) - equal texts are still compared exactly,
    but only texts that can repeat ever cross the network.
    """
    digests = text_digests(corpus)
    repeated = digests.groupBy("digest").count().where(F.col("count") >= 2).select("digest")
    candidates = digests.join(repeated, "digest", "left_semi")
    texts = candidates.join(corpus.select("doc_id", "text"), "doc_id")
    return (texts.groupBy("digest", "text")
            .agg(F.min("doc_id").alias("first_doc_id"),
                 F.count(F.lit(1)).alias("n_docs"),
                 F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
                 F.count_distinct("label").cast("int").alias("n_labels"))
            .where(F.col("n_docs") >= 2)
            .select("first_doc_id", "n_docs", "doc_ids", "n_labels"))


def cross_posted_messages(corpus: DataFrame) -> DataFrame:
    """Messages carried by two or more documents, with their groups."""
    return (corpus.groupBy("message_id")
            .agg(F.count_distinct("doc_id").alias("n_docs"),
                 F.array_sort(F.collect_set("label")).alias("groups"),
                 F.min("doc_id").alias("first_doc_id"))
            .where(F.col("n_docs") >= 2))


def late_post_report(posts: DataFrame) -> DataFrame:
    """Per posting day: posts, how many arrived late by 1 h / 1 d / 7 d, worst lag."""
    dated = (posts.dropDuplicates(["doc_id"])
             .where(F.col("posted_at").isNotNull())
             .withColumn("lag_s", seconds_between(F.col("ingested_at"), F.col("posted_at"))))
    return (dated.groupBy(utc_date(F.col("posted_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.count(F.when(F.col("lag_s") > 3600, 1)).alias("n_late_1h"),
                 F.count(F.when(F.col("lag_s") > 86400, 1)).alias("n_late_1d"),
                 F.count(F.when(F.col("lag_s") > 7 * 86400, 1)).alias("n_late_7d"),
                 F.floor(F.max("lag_s")).cast("long").alias("max_lag_s")))
