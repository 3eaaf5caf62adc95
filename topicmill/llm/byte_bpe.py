"""Byte-level BPE: encoding by padded matrices of word pieces, and decoding."""

from __future__ import annotations

import base64
import heapq
import re
import sys
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm.common import ROWS_AT_ONCE, map_rows

# How the vocabulary's texts are split before merging; pieces are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# The same for the standard library's matcher, which takes half the time but has no Unicode properties.  Endings with
# an apostrophe are tried later, as no piece of letters or numbers begins with one.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
QUICK_SPLIT = (rf" ?[^\W\d_]+| ?\d+|'(?:s|t|re|ve|m|ll|d)| ?(?:[^{SPACES}\w]|_)+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


@cache
def told_apart_differently() -> frozenset[str]:
    """Characters, such as fractions, that the two patterns take for different kinds; none is ASCII."""
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1))))
    kinds = ((r"[^\W\d_]", r"\p{L}"), (r"\d", r"\p{N}"), (f"[{SPACES}]", r"\s"))
    return frozenset().union(*(set(re.findall(quick, characters)) ^ set(regex.findall(known, characters)) for quick, known in kinds))


def splitter() -> Callable[[str], list[str]]:
    """A function that splits a text into the matches of ``SPLIT``."""
    known, quick, unsure = regex.compile(SPLIT).findall, re.compile(QUICK_SPLIT).findall, told_apart_differently()
    return lambda text: quick(text) if text.isascii() or unsure.isdisjoint(text) else known(text)


# Longer pieces are rare and would make wide matrices; a heap merges them.
MATRIX_BYTES = 128
# Encoded pieces a task remembers before it starts afresh.
REMEMBERED_PIECES = 1 << 19


class PairTable:
    """Merged token of a pair of tokens, by open addressing in arrays; -1 if they don't merge."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[t[:i]] << 32 | ranks[t[i:]]): r for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks}
        bits = (4 * len(pairs) + 1).bit_length()
        self.shift, self.mask = np.uint64(64 - bits), np.int64((1 << bits) - 1)
        self.keys, self.merged = np.full(1 << bits, -1, np.int64), np.full(1 << bits, -1, np.int32)
        keys, merged = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        slot, self.probes = self._slot(keys), 0
        while len(keys):
            self.probes += 1
            free = self.keys[slot] == -1
            self.keys[slot[free]], self.merged[slot[free]] = keys[free], merged[free]
            left = self.keys[slot] != keys
            # a slot taken by two keys at once holds the last one, so its token is written again
            self.merged[slot[~left]] = merged[~left]
            keys, merged, slot = keys[left], merged[left], (slot[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.merged[slot], -1)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & self.mask
            now = self.keys[slot[open_]]
            hit = now == keys[open_]
            found[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (now != -1)]
        return found


class ByteBpe:
    """Encoder and decoder of a vocabulary of byte strings with merge ranks as ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.pairs, self.split = ranks, PairTable(ranks), splitter()
        self.tokens = {r: t for t, r in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.seen: dict[str, tuple[int, ...]] = {}

    def merge_rows(self, ids: np.ndarray, lengths: np.ndarray) -> list[tuple[int, ...]]:
        """Merge each row's leftmost pair of lowest rank, one per round, until none is left.

        ``ids`` is padded behind ``lengths`` with -1.  A merge shortens every row by one, so
        that the matrix is compacted as a whole; finished rows leave it.
        """
        done: list[tuple[int, ...]] = [()] * len(ids)
        rows, none = np.arange(len(ids)), np.int32(np.iinfo(np.int32).max)

        def merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            found = self.pairs.find(left, right)
            return np.where((found < 0) | (right < 0), none, found)

        # what each token and the next one merge to; a last column for none keeps rows of one token simple
        pairs = np.full(ids.shape, none)
        pairs[:, :-1] = merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            width, at = ids.shape[1], pairs.argmin(axis=1)
            token = pairs[np.arange(len(ids)), at]
            ended = token == none
            if ended.any():
                for row, tokens, n in zip(rows[ended].tolist(), ids[ended].tolist(), lengths[ended].tolist()):
                    done[row] = tuple(tokens[:n])
                left = ~ended
                rows, ids, pairs, at, token, lengths = rows[left], ids[left], pairs[left], at[left], token[left], lengths[left]
            if len(rows):
                lengths = lengths - 1
                each, rest = np.arange(len(ids)), np.arange(width) != at[:, None] + 1
                ids[each, at] = token
                ids, pairs = ids[rest].reshape(len(ids), width - 1), pairs[rest].reshape(len(ids), width - 1)
                # only the pairs with the new token have changed
                pairs[each, at] = none
                inner = np.flatnonzero(at + 1 < width - 1)
                pairs[inner, at[inner]] = merged(token[inner], ids[inner, at[inner] + 1])
                inner = np.flatnonzero(at > 0)
                pairs[inner, at[inner] - 1] = merged(ids[inner, at[inner] - 1], token[inner])
        return done

    def merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same merges for one long piece, with a heap of pairs and a linked list."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]

        def pair(i: int) -> int:
            j = after[i] if i >= 0 and ids[i] >= 0 else -1
            return self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[j]], -1) if j >= 0 else -1

        heap = [(r, i) for i in range(len(ids) - 1) if (r := pair(i)) >= 0]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if pair(i) != rank:
                continue
            j = after[i]
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if (r := pair(k)) >= 0:
                    heapq.heappush(heap, (r, k))
        return tuple(t for t in ids if t >= 0)

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not seen yet, in matrices of similar length."""
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            if raw in self.ranks:
                self.seen[piece] = (self.ranks[raw],)
            elif len(raw) > MATRIX_BYTES:
                self.seen[piece] = self.merge_long(raw)
            else:
                buckets.setdefault((len(raw) + 3) // 4 * 4, []).append((piece, raw))
        for width, members in buckets.items():
            for lo in range(0, len(members), part := max(1, (1 << 20) // width)):
                some = members[lo:lo + part]
                lengths = np.fromiter((len(raw) for _, raw in some), np.int64, len(some))
                flat = np.frombuffer(b"".join(raw.ljust(width, b"\0") for _, raw in some), np.uint8).reshape(-1, width)
                ids = np.where(np.arange(width) < lengths[:, None], self.byte_ids[flat], np.int32(-1))
                self.seen.update(zip((piece for piece, _ in some), self.merge_rows(ids, lengths)))

    def pieces(self, texts: list[str]) -> list[list[str]]:
        """The pieces of each text, all of them encoded in ``seen``."""
        split = [self.split(text) for text in texts]
        if len(self.seen) > REMEMBERED_PIECES:
            self.seen = {}
        self.learn(set(chain.from_iterable(split)).difference(self.seen))
        return split

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        return [list(chain.from_iterable(map(self.seen.__getitem__, pieces))) for pieces in self.pieces(texts)]

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        return [sum(map(len, map(self.seen.__getitem__, pieces))) for pieces in self.pieces(texts)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load_bpe(rank_lines: bytes) -> ByteBpe:
    """The encoder of a rank file: a line per token, its bytes in base64 and its rank."""
    return ByteBpe({base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_lines.splitlines())})


def encoded(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, tokens)`` of every row; null and empty texts have no tokens, repeated rows stay.

    The rank file, under a megabyte for 50,000 tokens, is read here and sent to every task.
    """
    return map_tokens(docs, rank_file, "tokens array<int>", lambda bpe, tokens: (tokens,), id_column, text_column)


def map_tokens(docs: DataFrame, rank_file: str, schema: str, summary: Callable[[ByteBpe, list[int]], tuple],
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and the columns that ``summary`` makes of each text's tokens, without passing the tokens on."""
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        bpe = load_bpe(ranks.value)
        for i, tokens in zip(batch[0].to_pylist(), bpe.encode([t or "" for t in batch[1].to_pylist()])):
            yield (i, *summary(bpe, tokens))

    return map_rows(docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")), f"id long, {schema}", rows)


def token_count(text: Column, rank_file: str) -> Column:
    """Number of tokens of each text; null and empty texts have none."""
    with open(rank_file, "rb") as f:
        ranks = SparkSession.active().sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        bpe = load_bpe(ranks.value)
        parts = (texts.slice(lo, ROWS_AT_ONCE).to_pylist() for lo in range(0, len(texts), ROWS_AT_ONCE))
        return pa.array([n for part in parts for n in bpe.count([t or "" for t in part])], pa.int64())

    return count(text.cast("string"))
