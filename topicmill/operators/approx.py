"""Approximate summaries: distinct counts, heavy hitters, quantiles.

All three are mergeable, so each partition summarizes its own rows and only
summaries are shuffled; a group holding a large share of the rows costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_terms_per_group(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(newsgroup, n_posts exact, n_terms approximate) via HyperLogLog++.

    ``tokens`` holds one row per document: (doc_id, label, tokens).  A
    document is counted at its first token (or its single null-token row),
    so one aggregation by newsgroup gives both figures and each partition
    keeps one sketch per newsgroup - an exact distinct count of doc_id next
    to the sketch would make Spark group by (newsgroup, doc_id) first and
    hold a sketch per document.
    """
    exploded = tokens.select(F.col("label").alias("newsgroup"),
                             F.posexplode_outer("tokens").alias("pos", "term"))
    return exploded.groupBy("newsgroup").agg(
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, 1)).alias("n_posts"),
        F.approx_count_distinct("term", rsd).alias("n_terms"))


def heavy_hitters(tokens: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """The ``k`` terms with the highest estimated counts: (term, est_cf).

    Each partition keeps a frequent-items sketch that tracks at least ``tracked`` terms.  An
    estimate is off by at most 2.7 / ``tracked`` of all tokens.
    """
    terms = tokens.select(F.explode("tokens").alias("term"))
    top = F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})")
    return terms.agg(top.alias("top")).select(F.inline("top").alias("term", "est_cf"))


def delay_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile delivery delay per model name and day; one row per request."""
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return (requests.groupBy("model_name", "day")
            .agg(F.count("*").alias("n_requests"), q.alias("q"))
            .select("model_name", "day", "n_requests",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")))
