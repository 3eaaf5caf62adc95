"""Removal of passages that already occur earlier in the corpus, byte by byte.

A string of ``length`` bytes is compared with every other such string of all texts:

1. Each string is assigned to its seed, the ``SEED`` bytes in it with the smallest hash.
   Equal strings have equal seeds at equal places.  Neighbouring strings mostly share
   a seed, so a text falls into *pieces*: runs of strings with one seed.
2. Equal pieces meet by hash.  All but the earliest are repeats as a whole.
3. Pieces with equal seeds but different surroundings are compared string by string.
   They are lined up at the seed, and their Burrows-Wheeler order and common prefixes
   are built column by column, one symbol of every piece per round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.common import id_or_lowest, saved

SEED = 24
# Bytes hashed at a time; neighbouring blocks overlap by one string less a byte.
BLOCK_BYTES = 1 << 20
# Pieces a scan task gathers before it settles the repeats among them.
BUFFERED_PIECES = 1 << 19
# Pieces lined up at a time.  Seeds with more different pieces are compared
# string by string instead, which spreads them over all tasks.
ALIGNED_PIECES = 1 << 16

# A position in the corpus is an id, a tag that tells texts with equal ids apart, and a
# place, the byte offset.
# A shape is a number of strings and the seed's place in the piece; this place marks repeats.
REPEATED = 127

SPANS = "seed long, piece long, id long, tag long, place long, shape long"
_ARROW = pa.schema([(c.split()[0], pa.int64()) for c in SPANS.split(", ")])
_RANDOM = np.random.default_rng(20260105).integers(1 << 63, size=256 + 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE, _FACTOR = _RANDOM[:256], _RANDOM[256:]


def text_tag(text: Column) -> Column:
    return F.xxhash64(text)


def pieces(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings, seed place and seed hash of each piece of ``text``."""
    found = []
    for lo in range(0, len(text) - length + 1, BLOCK_BYTES):
        h = {1: _BYTE[np.frombuffer(text, np.uint8, min(BLOCK_BYTES + length - 1, len(text) - lo), lo)]}
        for k, factor in zip((1, 2, 4, 8), _FACTOR):
            h[2 * k] = h[k][:-k] * factor + h[k][k:]
        seeds = h[16][:-8] * _FACTOR[4] + h[8][16:]
        seeds ^= seeds >> np.uint64(32)
        seeds *= _FACTOR[5]
        low = np.uint64(2 * BLOCK_BYTES - 1)
        best = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64)
        width, covered = length - SEED + 1, 1
        while covered < width:
            step = min(covered, width - covered)
            best, covered = np.minimum(best[:-step], best[step:]), covered + step
        at = (best & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        found.append((first + lo, np.diff(np.append(first, len(at))), at[first] - first, seeds[at[first]].view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _split_repeats(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Mark all but the earliest of equal pieces as repeats and join neighbouring repeats."""
    seed, piece, ids, tags, place, shape = columns
    if not len(seed):
        return columns
    order = np.lexsort((place, tags, ids))
    by_key = order[np.argsort((seed * np.int64(3) + piece)[order], kind="stable")]
    later = np.zeros(len(seed), bool)
    later[by_key[1:]] = (seed[by_key[1:]] == seed[by_key[:-1]]) & (piece[by_key[1:]] == piece[by_key[:-1]])
    same = np.zeros(len(seed), bool)  # rows of one document that came twice
    same[by_key[1:]] = np.logical_and.reduce([later[by_key[1:]], *(c[by_key[1:]] == c[by_key[:-1]] for c in (ids, tags, place))])
    order = order[~same[order]]
    later = later[order]
    keep, repeats = np.sort(order[~later]), order[later]
    if not len(repeats):
        return [c[keep] for c in columns]
    ids_r, tags_r, place_r, n = ids[repeats], tags[repeats], place[repeats], shape[repeats] >> 7
    start = np.flatnonzero(np.concatenate(([True], (ids_r[1:] != ids_r[:-1]) | (tags_r[1:] != tags_r[:-1])
                                           | (place_r[1:] != place_r[:-1] + n[:-1]))))
    joined = np.add.reduceat(n, start)
    # the seed of a repeat only spreads the rows
    repeated = [(place_r[start] + ids_r[start] * np.int64(0x5851F42D4C957F2D)) * np.int64(0x9E3779B97F4A7C1), np.zeros(len(start), np.int64), ids_r[start],
                tags_r[start], place_r[start], joined << 7 | REPEATED]
    return [np.concatenate((c[keep], r)) for c, r in zip(columns, repeated)]


def _scan(docs: DataFrame, length: int) -> DataFrame:
    """Pieces of every text; repeats within a task's buffer are settled on the spot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, count = [], 0
        for batch in batches:
            for i, tag, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]):
                text = text.as_py()
                first, n, at, seed = pieces(text, length)
                if not len(first):
                    continue
                view, digest = memoryview(text), xxhash.xxh3_64_intdigest
                hashed = np.array([digest(view[s:e]) for s, e in zip(first.tolist(), (first + n + length - 1).tolist())],
                                  np.uint64).view(np.int64)
                buffered.append((seed, hashed, np.full(len(first), i), np.full(len(first), tag), first, n << 7 | at))
                count += len(first)
                if count >= BUFFERED_PIECES:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in _split_repeats(
                        [np.concatenate(c) for c in zip(*buffered)])], schema=_ARROW)
                    buffered, count = [], 0
        if buffered:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _split_repeats(
                [np.concatenate(c) for c in zip(*buffered)])], schema=_ARROW)

    return docs.select("id", "tag", "text").mapInArrow(run, SPANS)


def _meet(scanned: DataFrame) -> DataFrame:
    """Repeats, and the earliest of each piece whose seed has several different pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last new piece of a batch waits until the next piece shows whether its seed has another one.
        waiting, alone = [np.zeros(0, np.int64)] * 6, True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.concatenate((w, np.asarray(c))) for w, c in zip(waiting, batch.columns)]
            seed, piece, shape = rows[0], rows[1], rows[5]
            known = shape & 127 == REPEATED
            new_seed = np.concatenate(([alone], seed[1:] != seed[:-1]))
            new = np.concatenate(([True], (seed[1:] != seed[:-1]) | (piece[1:] != piece[:-1])))
            twice = np.concatenate(([False], np.logical_and.reduce([c[1:] == c[:-1] for c in rows[:5]])))
            repeated = known | ~new & ~twice
            starts = np.flatnonzero(new)
            several = ~new_seed[starts]
            several[:-1] |= ~new_seed[starts[1:]]
            last = starts[-1]
            compared = starts[:-1][several[:-1] & ~known[starts[:-1]]]
            repeated[last] = False
            shape = np.where(repeated, shape | REPEATED, shape)
            out = np.concatenate((np.flatnonzero(repeated), compared))
            yield pa.RecordBatch.from_arrays([pa.array(c[out]) for c in (*rows[:5], shape)], schema=_ARROW)
            waiting, alone = [c[last:last + 1] for c in rows], bool(new_seed[last])
        if len(waiting[0]) and (not alone or waiting[5][0] & 127 == REPEATED):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in waiting], schema=_ARROW)

    return (scanned.repartition("seed").sortWithinPartitions("seed", "piece", "id", "tag", "place")
            .mapInArrow(run, SPANS))


def column_order(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort all suffixes of equally long rows, one column per round from right to left.

    Yields the column, the rows ordered by what follows from that column on, and the
    length of the prefix that each has in common with the row before it.  Inserting a
    symbol in front of every row keeps the order among rows with equal symbols, and
    a common prefix is one longer than the shortest one between the two rows before.
    """
    order, common = np.arange(len(symbols)), np.zeros(len(symbols) + 1, np.int64)
    for column in range(symbols.shape[1] - 1, -1, -1):
        symbol = symbols[order, column]
        moved = np.argsort(symbol, kind="stable")
        pairs = np.stack((moved[:-1] + 1, moved[1:] + 1), axis=1).ravel()
        between = np.minimum.reduceat(common, pairs)[::2] if len(pairs) else np.zeros(0, np.int64)
        order = order[moved]
        common = np.concatenate(([0], np.where(symbol[moved[1:]] == symbol[moved[:-1]], between + 1, 0), [0]))
        yield column, order, common[:-1]


def aligned_repeats(texts: list[bytes], seed_at: np.ndarray, ids: np.ndarray, tags: np.ndarray, place: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, string)`` pairs: strings of the pieces that also start earlier in another piece."""
    left, width = length - SEED, 2 * length - SEED
    symbols = np.full((len(texts), width), 256, np.int16)
    for row, text, at in zip(symbols, texts, seed_at.tolist()):
        row[left - at:left - at + len(text)] = np.frombuffer(text, np.uint8)
    strings = np.fromiter(map(len, texts), np.int64, len(texts)) - length + 1
    rank = np.empty(len(texts), np.int64)
    rank[np.lexsort((place + seed_at, tags, ids))] = np.arange(len(texts))
    found = []
    for column, order, common in column_order(symbols):
        if column > left:
            continue
        group = np.flatnonzero(common < length)
        if len(group) == len(order):
            continue
        sizes = np.diff(np.append(group, len(order)))
        earliest = np.repeat(np.minimum.reduceat(rank[order], group), sizes)
        string = column - left + seed_at[order]
        later = (sizes.repeat(sizes) > 1) & (rank[order] > earliest) & (string >= 0) & (string < strings[order])
        found.append((order[later], string[later]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _with_texts(docs: DataFrame, compared: DataFrame) -> DataFrame:
    """``(id, tag, text, wanted)``: each text with its pieces to compare."""
    wanted = compared.groupBy("id", "tag").agg(
        F.collect_list(F.struct("seed", "place", "shape")).alias("wanted"))
    return docs.join(wanted, ["id", "tag"]).select("id", "tag", "text", "wanted")


def _wanted(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, int, int, bytes]]:
    """Id, tag, seed, place, number of strings, seed place and text of each piece."""
    for i, tag, text, spans in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2], batch[3].to_pylist()):
        text = text.as_py()
        for s in spans:
            yield i, tag, s["seed"], s["place"], s["shape"] >> 7, s["shape"] & 127, text


def _compare_aligned(docs: DataFrame, compared: DataFrame, length: int) -> DataFrame:
    """Repeated strings among pieces with equal seeds, found in their column order."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(seed, i, tag, place, at, text[place:place + n + length - 1])
                    for i, tag, seed, place, n, at, text in _wanted(batch)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["seed", "id", "tag", "place", "at", "text"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            seed = table["seed"].to_numpy()
            whole = int(np.searchsorted(seed, seed[-1])) if len(seed) else 0
            if whole and len(seed) >= ALIGNED_PIECES:
                yield settle(table.slice(0, whole))
                table = table.slice(whole)
            rest = table.combine_chunks().to_batches()[0] if len(table) else None
        if rest is not None:
            yield settle(pa.Table.from_batches([rest]))

    def settle(table: pa.Table) -> pa.RecordBatch:
        ids, tags, place = (table[c].to_numpy() for c in ("id", "tag", "place"))
        row, string = aligned_repeats(table["text"].to_pylist(), table["at"].to_numpy(), ids, tags, place, length)
        zero = np.zeros(len(row), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (
            zero, zero, ids[row], tags[row], place[row] + string, zero + (1 << 7 | REPEATED))], schema=_ARROW)

    return (_with_texts(docs, compared).mapInArrow(cut, "seed long, id long, tag long, place long, at long, text binary")
            .repartition("seed").sortWithinPartitions("seed").mapInArrow(align, SPANS))


def _compare_strings(docs: DataFrame, compared: DataFrame, length: int) -> DataFrame:
    """Repeated strings of seeds with too many different pieces for one task, found by 128-bit hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(xxhash.xxh3_128_digest(text[place + k:place + k + length]), i, tag, place + k)
                    for i, tag, _, place, n, _, text in _wanted(batch) for k in range(n)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["string", "id", "tag", "place"])

    strings = saved(_with_texts(docs, compared).mapInArrow(cut, "string binary, id long, tag long, place long"), "strings")
    position = F.struct("id", "tag", "place")
    first = strings.groupBy("string").agg(F.min(position).alias("first"), F.count("*").alias("n")).where(F.col("n") > 1)
    zero = F.lit(0).cast("long")
    return strings.join(first, "string").where(position != F.col("first")).select(
        zero.alias("seed"), zero.alias("piece"), "id", "tag", "place", F.lit(1 << 7 | REPEATED).cast("long").alias("shape"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``(id, tag, starts)`` of the texts with strings that also start earlier.

    ``docs`` holds ``id``, ``tag`` (``text_tag``) and ``text`` as binary.  ``starts`` lists
    runs ``(place, shape)`` of repeated strings.
    """
    met = saved(_meet(_scan(docs, length)), "passage-pieces")
    known = F.col("shape").bitwiseAND(127) == REPEATED
    compared = met.where(~known)
    crowded = saved(compared.groupBy("seed").agg(F.count("*").alias("n")).where(F.col("n") > ALIGNED_PIECES)
                    .select("seed"), "crowded-seeds")
    repeats = met.where(known)
    if crowded.isEmpty():
        repeats = repeats.union(_compare_aligned(docs, compared, length))
    else:
        repeats = repeats.union(_compare_aligned(docs, compared.join(crowded, "seed", "left_anti"), length))
        repeats = repeats.union(_compare_strings(docs, compared.join(crowded, "seed", "left_semi"), length))
    return repeats.groupBy("id", "tag").agg(
        F.collect_list(F.struct("place", "shape")).alias("starts"))


def removed_spans(starts: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by the repeated strings."""
    if not starts:
        return []
    runs = np.array(sorted((s["place"], s["shape"] >> 7) for s in starts))
    begin, end = runs[:, 0], np.maximum.accumulate(runs.sum(axis=1) + length - 1)
    first = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1])))
    return list(zip(begin[first].tolist(), end[np.append(first[1:], len(end)) - 1].tolist()))


def with_repeated_spans(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text",
                        spans_column: str = "repeated_spans") -> DataFrame:
    """``docs`` with its text as bytes and ``spans_column``, the strings to remove from it.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a
    document with a smaller id, or further ahead in the same one.  Texts are compared as
    they came, not as they are left.  Null ids come first and null texts have no
    strings.  Rows equal in id and text are one document and get the same spans;
    texts that share an id are ordered by a hash.  ``length`` may be 40 to 120.
    """
    if not 40 <= length <= 120:
        raise ValueError("length must be between 40 and 120 bytes")
    text = F.col(text_column).cast("string").cast("binary")
    keyed = docs.withColumns({text_column: text, "__id": id_or_lowest(id_column), "__tag": text_tag(text)})
    plain = keyed.where(F.col(text_column).isNotNull()).select(
        F.col("__id").alias("id"), F.col("__tag").alias("tag"), F.col(text_column).alias("text"))
    spans = repeated_spans(plain, length).select(F.col("id").alias("__id"), F.col("tag").alias("__tag"),
                                                 F.col("starts").alias(spans_column))
    return keyed.drop(spans_column).join(spans, ["__id", "__tag"], "left").drop("__id", "__tag")


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes of ``text`` outside ``spans``, which are sorted and apart."""
    kept = [0, *(x for span in spans for x in span), len(text)]
    return b"".join([text[s:e] for s, e in zip(kept[::2], kept[1::2])])


def without_repeated_passages(docs: DataFrame, length: int = 100, id_column: str = "doc_id",
                              text_column: str = "text") -> DataFrame:
    """``docs`` with its texts cut as ``with_repeated_spans`` says; nulls stay null.

    Spans may end inside a character; what is left of it goes too.
    """
    names = docs.columns
    at = names.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[at].to_pylist()
            for i, starts in enumerate(batch[-1].to_pylist()):
                if texts[i] is not None:
                    texts[i] = without_spans(texts[i], removed_spans(starts, length)).decode("utf-8", "ignore")
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    marked = with_repeated_spans(docs, length, id_column, text_column, "__spans")
    return marked.select(*names, "__spans").mapInArrow(run, docs.schema)
