"""Licence statements in documents, found by word bigrams they share with known wordings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.license_texts import wordings

SIMILARITY = 0.8
# Lowers the number of bigrams asked for, so that rounding excludes no exact match.
ROUNDING = 1e-9

WORD = r"[\p{L}\p{N}]++"
GAP = r"[^\p{L}\p{N}]++"

WORDINGS = "array<struct<licence:string,n_words:int,needed:int,grams:array<string>>>"
WINDOWS = "array<struct<less_shared:int,distance:double,start:int,licence:string,n_words:int>>"


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def bigrams(text: Column) -> Column:
    """Pairs of neighbouring words in lower case, in order; all but letters and digits, line breaks too, separates words."""
    def pairs(words: Column) -> Column:
        n_pairs = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(F.slice(words, F.lit(1), n_pairs), F.slice(words, F.lit(2), n_pairs), lambda a, b: F.lower(F.concat_ws(" ", a, b)))
    return _with(split_words(text), pairs)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def licence_statements(docs: DataFrame, templates: list[tuple[str, str]] | None = None, similarity: float = SIMILARITY,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, nth, licence, dice, statement)``: each statement of a licence, with the wording most like it.

    ``templates`` are (licence, wording) pairs, by default ``wordings()``.  Each wording is compared with
    every stretch of a text that has as many words, over line breaks and comment signs, however the
    stretch begins.  The Dice coefficient is twice the shared bigrams over the bigrams of both.  Of
    overlapping stretches the one that shares most bigrams is the statement, then the most similar, the
    first, and the first licence by name.

    Similarity s to a wording of n bigrams takes at least n s / (2 - s) shared ones.  Texts, wordings and
    stretches with fewer are left out before anything is compared.  ``nth`` counts the statements of a
    text from 0.  Null and empty texts have no statements; repeated rows stay.
    """
    rows = docs.sparkSession.createDataFrame(templates or wordings(), "licence string, template string")
    n_grams = F.size("grams")
    known = (rows.select("licence", F.array_distinct(bigrams(F.col("template"))).alias("grams"),
                         F.size(split_words(F.col("template"))).alias("n_words")).where(n_grams > 0)
             .withColumn("needed", F.greatest(F.lit(1), F.ceil(n_grams * (similarity / (2 - similarity)) - ROUNDING)).cast("int")))
    # A text without any of these pairs of a wording has too few of the others; long pairs are rare in prose.
    by_length = F.transform(F.array_sort(F.transform("grams", lambda g: F.struct(-F.length(g), g.alias("gram")))), lambda g: g["gram"])
    telling = F.slice(by_length, F.lit(1), n_grams - F.col("needed") + 1)
    # the wordings are part of the query, as constants
    all_wordings, all_telling, all_grams = (F.from_json(F.lit(constant), schema) for constant, schema in zip(known.agg(
        F.to_json(F.collect_list(F.struct("licence", "n_words", "needed", "grams"))),
        F.to_json(F.array_distinct(F.flatten(F.collect_list(telling)))),
        F.to_json(F.array_distinct(F.flatten(F.collect_list("grams"))))).first(),
        (WORDINGS, "array<string>", "array<string>")))

    def windows(wording: Column, grams: Column, hits: Column) -> Column:
        """All stretches that are similar enough to a wording."""
        reach = wording["n_words"] - 2

        def starts(places: Column) -> Column:
            def around(first: Column, i: Column) -> Column:
                last = F.get(places, i + wording["needed"] - 1)
                return F.when(last - first <= reach, F.sequence(F.greatest(F.lit(0), last - reach), first)).otherwise(F.array().cast("array<int>"))
            return F.array_distinct(F.flatten(F.transform(places, around)))

        def compared(start: Column) -> Column:
            def measured(stretch: Column) -> Column:
                shared = F.size(F.array_intersect(stretch, wording["grams"]))
                return F.struct((-shared).alias("less_shared"), (-2 * shared / (F.size(stretch) + F.size(wording["grams"]))).alias("distance"),
                                start.alias("start"), wording["licence"].alias("licence"), wording["n_words"].alias("n_words"))
            return _with(F.array_distinct(F.slice(grams, start + 1, wording["n_words"] - 1)), measured)

        places = F.transform(F.filter(hits, lambda hit: F.array_contains(wording["grams"], hit["gram"])), lambda hit: hit["place"])
        return F.filter(F.transform(_with(places, starts), compared), lambda w: w["distance"] <= -similarity)

    def without_overlap(kept: Column, window: Column) -> Column:
        overlaps = F.exists(kept, lambda k: (k["start"] < window["start"] + window["n_words"]) & (window["start"] < k["start"] + k["n_words"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(window)))

    def statements(grams: Column, shared: Column) -> Column:
        fitting = F.filter(all_wordings, lambda w: F.size(F.array_intersect(w["grams"], shared)) >= w["needed"])
        hits = F.filter(F.transform(grams, lambda g, i: F.struct(i.alias("place"), g.alias("gram"))), lambda hit: F.array_contains(shared, hit["gram"]))
        similar = _with(hits, lambda hits: F.flatten(F.transform(fitting, lambda w: windows(w, grams, hits))))
        kept = F.reduce(F.array_sort(similar).cast(WINDOWS), F.array().cast(WINDOWS), without_overlap)
        return F.array_sort(F.transform(kept, lambda w: F.struct(
            w["start"].alias("start"), w["licence"].alias("licence"), (-w["distance"]).alias("dice"), w["n_words"].alias("n_words"))))

    text = F.col(text_column).cast("string")
    # bound inside one expression, as the optimizer may repeat a column's expression for every wording
    found = _with(bigrams(text), lambda grams: _with(F.array_intersect(grams, all_grams), lambda shared: statements(grams, shared)))
    stated = (docs.where(F.arrays_overlap(bigrams(text), all_telling))
              .select(F.col(id_column).alias("id"), text.alias("text"), F.posexplode(found).alias("nth", "found")))
    quoted = F.concat(F.lit(f"^(?:{GAP})?(?:{WORD}{GAP}){{"), F.col("found.start"), F.lit(f"}}+((?:{WORD}(?:{GAP}(?={WORD}))?){{1,"),
                      F.col("found.n_words"), F.lit("}+)"))
    return stated.select("id", "nth", "found.licence", "found.dice", F.element_at(
        F.regexp_extract_all("text", quoted, F.lit(1)), 1).alias("statement"))
