"""Periodic runs of words: stretches in which a text repeats itself over and over.

A run is a stretch of consecutive words whose smallest period fits into it several
times and that no neighbouring word extends.  Every run holds a Lyndon root, a
period that is smaller than all its rotations, in one of the two orders of the
words: the longest Lyndon word that starts at the root's first word.  The first
phase of Baier's suffix sorter (2016) groups the suffixes of a text by just these
longest Lyndon words.  It is run once for each order; roots that repeat are then
extended to both sides as far as the words agree.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.common import map_rows

# Texts are split into words in blocks of about this many bytes.
BLOCK_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")

# How often words too rare for a run are looked for again in what the last search left.
RARE_WORD_PASSES = 4


class Run(NamedTuple):
    start: int
    length: int
    period: int


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, in blocks that bound the memory for long texts."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + BLOCK_BYTES)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end


def word_numbers(text: bytes) -> np.ndarray:
    """The words of a text as numbers, equal for equal words."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    blocks = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in word_blocks(text)]
    return np.concatenate(blocks) if blocks else np.zeros(0, np.int64)


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Suffixes are grouped by the Lyndon word known to start them, and groups are
    taken from the greatest down.  The words of a group taken are final.  Each is
    appended to the word of the nearest earlier suffix of a lower group, which thereby
    moves to a new group just above its old one; the more words are appended, the higher.
    """
    group = np.unique(symbols, return_inverse=True)[1].tolist()
    n, top = len(group), max(group, default=-1)
    members = [[] for _ in range(top + 1)]
    for place, g in enumerate(group):
        members[g].append(place)
    length = [1] * (top + 1)
    below, above = list(range(-1, top)), list(range(1, top + 2))
    lower = [None] * n  # the nearest earlier suffix of a lower group, once known
    found = [0] * n
    while top >= 0:
        appended = {}
        for place in sorted(p for p in members[top] if group[p] == top):
            before = place - 1
            while before >= 0 and lower[before] is not None:
                before = lower[before]
            lower[place] = before
            found[place] = length[top]
            if before >= 0:
                appended[before] = appended.get(before, 0) + 1
        members[top] = None
        moves = {}
        for place, times in appended.items():
            moves.setdefault((-times, group[place]), []).append(place)
        for (times, old), places in sorted(moves.items()):
            new = len(members)
            members.append(places)
            length.append(length[old] - times * length[top])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for place in places:
                group[place] = new
        top = below[top]
    return np.array(found, np.int64)


def agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences have in common from their beginning."""
    agreed, step, n = 0, 16, min(len(left), len(right))
    while agreed < n:
        differ = left[agreed:min(agreed + step, n)] != right[agreed:min(agreed + step, n)]
        if differ.any():
            return agreed + int(differ.argmax())
        agreed, step = agreed + len(differ), step * 4
    return n


def stretches(words: np.ndarray, times: int, least: int) -> Iterator[tuple[int, int]]:
    """Stretches of at least ``least`` words outside of which no run lies.

    A word in a run occurs in it at least ``times`` times, so rarer words separate runs.
    """
    left = np.ones(len(words), bool)
    for _ in range(RARE_WORD_PASSES):
        places = np.flatnonzero(left)
        if not len(places):
            return
        stretch = np.cumsum(np.diff(places, prepend=-1) > 1)
        _, same, counts = np.unique(stretch * (words.max() + 1) + words[places], return_inverse=True, return_counts=True)
        rare = (counts[same] < times) | (np.bincount(stretch)[stretch] < least)
        if not rare.any():
            break
        left[places[rare]] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[False], left, [False]]).astype(np.int8)))
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start >= least:
            yield start, end


def runs(words: np.ndarray, times: int = 4, least: int = 6) -> list[Run]:
    """All runs of at least ``times`` (2 or more) periods and ``least`` words, by start and period."""
    found = set()
    for first, last in stretches(words, times, least):
        part = words[first:last]
        for symbols in (part, -part):
            roots = lyndon_lengths(symbols)
            places = np.arange(len(part))
            # such a run holds its root at least times - 1 times in a row
            for again in range(1, times - 1):
                following = places + again * roots[places]
                inside = following < len(part)
                places, following = places[inside], following[inside]
                places = places[roots[following] == roots[places]]
            covered = {}  # by period, where the last run with it ends
            for place, period in zip(places.tolist(), roots[places].tolist()):
                if place + period <= covered.get(period, 0):
                    continue
                end = place + period + agreement(part[place:], part[place + period:])
                start = place - agreement(part[:place][::-1], part[:place + period][::-1])
                if end - start >= 2 * period:
                    covered[period] = end
                if end - start >= max(least, times * period):
                    found.add(Run(first + start, end - start, period))
    return sorted(found, key=lambda r: (r.start, r.period))


def repeated_words(n: int, found: list[Run]) -> np.ndarray:
    """Which of ``n`` words only repeat the first period of a run."""
    repeated = np.zeros(n, bool)
    for run in found:
        repeated[run.start + run.period:run.start + run.length] = True
    return repeated


def collapsed(text: bytes, repeated: np.ndarray) -> Iterator[bytes]:
    """The words of ``text`` that are not ``repeated``, joined by one space, in blocks."""
    done, joint = 0, b""
    for words in word_blocks(text):
        drop = repeated[done:done + len(words)]
        done += len(words)
        kept = [w for w, d in zip(words, drop.tolist()) if not d] if drop.any() else words
        if kept:
            yield joint + b" ".join(kept)
            joint = b" "


def with_collapsed_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        times: int = 4, least: int = 6) -> DataFrame:
    """Each text's periodic runs, and the text with every run cut down to its first period.

    Returns (id, runs, collapsed), one row per row of ``docs``; runs hold start and length in
    words and the period.  Words are what white space separates; in ``collapsed`` one space
    joins them.  Null and empty texts have no runs and collapse to an empty text.  Rows with a
    null or repeated id are treated each on their own; other columns are neither read nor kept.
    """
    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for i, text in zip(batch[0].to_pylist(), batch[1]):
            text = text.as_py() or b""
            words = word_numbers(text)
            found = runs(words, times, least)
            yield i, [r._asdict() for r in found], b"".join(collapsed(text, repeated_words(len(words), found))).decode()

    return map_rows(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")),
                    "id long, runs array<struct<start: long, length: long, period: long>>, collapsed string", rows)


def run_digests(docs: DataFrame) -> DataFrame:
    """How many runs each document holds, the one repeated most often, and digests of all runs and of the rest."""
    found = with_collapsed_runs(docs)
    # lengths and periods are compared as fractions, by cross-multiplication
    most = F.array_sort("runs", lambda a, b: F.when(a.length * b.period > b.length * a.period, -1)
                        .when(a.length * b.period < b.length * a.period, 1)
                        .when(a.start < b.start, -1).when(a.start > b.start, 1)
                        .when(a.period < b.period, -1).when(a.period > b.period, 1).otherwise(0))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return (found.withColumn("most", F.get(most, F.lit(0)))
            .select(F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
