"""Near-duplicate documents by SimHash fingerprints compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.common import map_rows, saved
from topicmill.llm.components import components, merge_links

HASH_SEED = 42
BITS = 64
# Stands for a null id, so that documents with an id come first.
LAST_ID = (1 << 63) - 1

# Fingerprints that one task compares with each other; larger buckets are split
# into parts, and every pair of parts is compared in a task of its own.
BUCKET_PART = 8192
# Fingerprint-times-word comparisons held in memory at a time.
COMPARED_AT_ONCE = 1 << 19
# Bit planes added between two checks of whether a block can be abandoned.
PLANES_PER_CHECK = 8


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text.

    Words are runs without ASCII white space, A-Z lower-cased; every shingle counts
    as often as it occurs.  A text with fewer words is one shingle; null and
    blank texts have fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.fromiter(map(len, words), np.int64, len(words)).cumsum() + np.arange(len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle_words:
        starts, ends = starts[:1 - shingle_words or None], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 1 << 14):
        part = b"".join([digest(joined[s:e], HASH_SEED) for s, e in
                         zip(starts[at:at + (1 << 14)].tolist(), ends[at:at + (1 << 14)].tolist())])
        ones += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``(id, tag, fingerprint)`` of every row; the tag is a hash of the text."""
    def rows(batch: pa.RecordBatch) -> list[tuple]:
        return [(i, tag, fingerprint(t.as_py(), shingle_words))
                for i, tag, t in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2])]

    text = F.col(text_column).cast("string")
    return map_rows(docs.select(F.col(id_column).cast("long"), F.xxhash64(text), text),
                    "id long, tag long, fingerprint long", rows)


def place(id_column: str, tag: Column) -> Column:
    """Orders documents: by id, null last, then by the hash of the text."""
    return F.struct(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("id"), tag.alias("tag"))


def block_masks(max_bits: int) -> list[int]:
    """Bit masks of which at least one is free of differences if ``max_bits`` bits differ.

    The 64 bits are cut into ``max_bits + 2`` blocks; two of them always agree.
    """
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def within_radius(prints: np.ndarray, bucket: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``prints`` (uint64) in the same bucket that differ in at most ``max_bits`` bits.

    ``bucket`` is sorted.  Each bucket fills 64-lane words: bit i of plane p is bit p of
    its i-th fingerprint.  One fingerprint is compared with 64 others at once: the
    differing bits of each plane go through a carry-save adder of bit-sliced
    counters, and a word is abandoned when all its lanes have passed the radius.
    """
    first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    sizes = np.diff(np.append(first, len(bucket)))
    words = (sizes + 63) // 64
    word_start = np.cumsum(words) - words
    group = np.repeat(np.arange(len(first)), sizes)
    place = np.arange(len(prints)) - first[group]
    lane_word = word_start[group] + place // 64
    planes = np.zeros((BITS, int(words.sum())), np.uint64)
    used = np.zeros(planes.shape[1], np.uint64)
    lane = np.uint64(1) << (place % 64).astype(np.uint64)
    np.bitwise_or.at(used, lane_word, lane)
    for p in range(BITS):
        has = (prints >> np.uint64(p)) & np.uint64(1) == 1
        np.bitwise_or.at(planes[p], lane_word[has], lane[has])

    own = np.flatnonzero(sizes[group] > 1)
    per_row = words[group[own]]
    done = np.cumsum(per_row)
    digits = max(1, int(max_bits).bit_length())
    for lo in range(0, int(done[-1]) if len(done) else 0, COMPARED_AT_ONCE):
        flat = np.arange(lo, min(lo + COMPARED_AT_ONCE, int(done[-1])))
        which = np.searchsorted(done, flat, "right")
        row = own[which]
        word = word_start[group[row]] + flat - (done - per_row)[which]
        ahead = word >= lane_word[row]
        row, word = row[ahead], word[ahead]
        counters = [np.zeros(len(row), np.uint64) for _ in range(digits)]
        over = ~used[word]
        for p in range(BITS):
            bit = (prints[row] >> np.uint64(p)) & np.uint64(1)
            carry = planes[p][word] ^ (np.uint64(0) - bit)
            for d in range(digits):
                counters[d], carry = counters[d] ^ carry, counters[d] & carry
            over |= carry
            if p % PLANES_PER_CHECK == PLANES_PER_CHECK - 1:
                past = over | _greater(counters, max_bits)
                near = past != np.uint64(0xFFFFFFFFFFFFFFFF)
                row, word, over = row[near], word[near], over[near]
                counters = [c[near] for c in counters]
        inside = ~(over | _greater(counters, max_bits))
        lanes = np.unpackbits(inside.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(lanes)
        g = group[row[at]]
        other = first[g] + (word[at] - word_start[g]) * 64 + bit
        later = other > row[at]
        yield row[at][later], other[later]


def _greater(counters: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose bit-sliced counter is above ``limit``."""
    above, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for d in reversed(range(len(counters))):
        if limit >> d & 1:
            equal = equal & counters[d]
        else:
            above, equal = above | equal & counters[d], equal & ~counters[d]
    return above


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all ``fingerprint`` values within ``max_bits`` bits into their classes.

    Fingerprints meet in buckets of equal masked bits.  Of the pairs found in a
    bucket only a spanning forest leaves the task.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(max_bits)]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)])
    rows = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.mask", "k.bits")
    large = (rows.groupBy("mask", "bits").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_PART)
             .select("mask", "bits", F.ceil(F.col("n") / BUCKET_PART).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.sequence(F.lit(0), F.col("parts") - 1)
    pair = F.transform(other, lambda o: F.struct(F.least(part, o).alias("low"), F.greatest(part, o).alias("high")))
    dealt = (rows.join(large, ["mask", "bits"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("mask", "bits", "fingerprint", F.explode(pair).alias("pair")))
    key = ["mask", "bits", "low", "high"]
    dealt = dealt.select("mask", "bits", "pair.low", "pair.high", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = [np.asarray(c) for c in batch.columns]
            if rest is not None:
                columns = [np.concatenate(x) for x in zip(rest, columns)]
            same = np.logical_and.reduce([c == c[-1] for c in columns[:4]]) if len(columns[0]) else np.zeros(0, bool)
            rest = [c[same] for c in columns]
            yield _bucket_links([c[~same] for c in columns], max_bits)
        if rest is not None:
            yield _bucket_links(rest, max_bits)

    return (dealt.repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(run, "a long, b long"))


def _bucket_links(columns: list[np.ndarray], max_bits: int) -> pa.RecordBatch:
    prints = columns[4].astype(np.int64)
    roots = np.arange(len(prints))
    if len(prints) > 1:
        changed = np.logical_or.reduce([c[1:] != c[:-1] for c in columns[:4]])
        bucket = np.concatenate(([0], np.cumsum(changed)))
        for a, b in within_radius(prints.view(np.uint64), bucket, max_bits):
            merge_links(roots, a, b)
    child = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.RecordBatch.from_arrays([pa.array(prints[roots[child]]), pa.array(prints[child])], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id, first)`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links and ``first`` the place (id
    and hash of the text) of that document.  Equal fingerprints are compared once, so
    large groups of copies cost no more than one document.  Null ids are never a
    component id unless all ids of the component are null; null and blank texts
    share fingerprint 0; repeated rows stay repeated.
    """
    prints = saved(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min(place("id", F.col("tag"))).alias("first")), "distinct-fingerprints")
    roots = components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = saved(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                   .withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint-roots")
    first = rooted.groupBy("root").agg(F.min("first").alias("first"))
    of_print = rooted.select("fingerprint", "root").join(first, "root").select("fingerprint", "first")
    return prints.join(of_print, "fingerprint").select(
        "id", "fingerprint", F.nullif(F.col("first.id"), F.lit(LAST_ID)).alias("component_id"), "first")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates.

    It is the one with the smallest id, without an id only if all lack one; among equal
    ids a hash of the text decides.  Of rows equal in id and text one stays.
    """
    chosen = (near_duplicate_groups(docs, shingle_words, max_bits, id_column, text_column)
              .select(F.col("first").alias("__place")).distinct())
    once = Window.partitionBy("__place").orderBy("__place")
    keyed = docs.withColumn("__place", place(id_column, F.xxhash64(F.col(text_column).cast("string"))))
    return (keyed.join(chosen, "__place").withColumn("__copy", F.row_number().over(once)).where("__copy = 1")
            .select(docs.columns))
