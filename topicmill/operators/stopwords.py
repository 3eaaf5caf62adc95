"""Stop lists: cleaning and removal from token arrays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.text import strip_ws

ENGLISH = "english"

# A stop list is applied as an in-line set inside the token filter; it is a
# short word list, and this bound keeps it so.
MAX_STOP_WORDS = 100_000


def clean_stop_lists(stop_terms: DataFrame) -> DataFrame:
    """One row per list and cleaned term, with the number of raw entries."""
    cleaned = stop_terms.select("list_name", strip_ws(F.lower("term")).alias("term"))
    return (cleaned.where(F.col("term") != "")
            .groupBy("list_name", "term").agg(F.count(F.lit(1)).alias("n_entries")))


def stop_words(stop_terms: DataFrame, lists: Iterable[str] = (ENGLISH,)) -> list[str]:
    """The cleaned words of the chosen lists, sorted, as a driver-side list."""
    chosen = list(lists)
    words = (clean_stop_lists(stop_terms).where(F.col("list_name").isin(chosen))
             .select("term").distinct())
    rows = words.limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list larger than {MAX_STOP_WORDS} words")
    return sorted(r.term for r in rows)


def drop_stop_words(tokens: F.Column, words: list[str]) -> F.Column:
    """Tokens not in ``words``, order and repeats kept."""
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))
