"""Admission of web addresses: rules by host and path, then a list of blocked addresses."""

from __future__ import annotations

import os
import string
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules by host and path prefix; the host stands for its subdomains too.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

# Terms in host names.
UNWANTED_PARTS = ("casino", "porn", "viagra", "hentai")
UNWANTED_WORDS = ("adserver", "bet", "bets", "betting", "cialis", "escorts", "gambling", "malware", "phishing", "poker", "sex", "spam",
                  "warez", "xxx")
DOUBTFUL_WORDS = ("ad", "ads", "adult", "bonus", "cam", "cams", "cheap", "click", "dating", "farm", "free", "hot", "loans", "pills",
                  "slots", "track", "tracker", "tracking", "win", "x")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty for null and without ``://``."""
    rest = F.coalesce(F.when(url.contains("://"), F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, ties by name, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def addresses(host: Column, path: Column) -> Column:
    """What a list may name to block a page: its host, a parent domain, or host and path."""
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.when(host != "", F.array_distinct(F.concat(parents, F.array(F.concat(host, path))))).otherwise(F.array().cast("array<string>"))


class DigestFile:
    """Strings on disk behind a sorted array of their 64-bit hashes, all memory-mapped."""

    def __init__(self, folder: str):
        self.paths = [os.path.join(folder, name) for name in ("keys", "ends", "strings")]
        self.files, self.size = [open(p, "wb") for p in self.paths], 0

    def append(self, keys: np.ndarray, strings: list[bytes]) -> None:
        """Add strings with ascending keys, not below the earlier ones."""
        ends = np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings))) + self.size
        for file, part in zip(self.files, (keys.astype(np.int64).tobytes(), ends.tobytes(), b"".join(strings))):
            file.write(part)
        self.size = int(ends[-1]) if len(ends) else self.size

    def open(self) -> None:
        for file in self.files:
            file.close()
        mapped = [np.memmap(p, t, "r") if os.path.getsize(p) else np.zeros(0, t)
                  for p, t in zip(self.paths, (np.int64, np.int64, np.uint8))]
        self.keys, self.ends, self.strings = mapped

    def holds(self, keys: np.ndarray, strings: list[bytes]) -> np.ndarray:
        """Which strings are in the file: binary search of all keys, then a look at the strings themselves."""
        at, found = np.searchsorted(self.keys, keys), np.zeros(len(keys), bool)
        open_ = np.flatnonzero(at < len(self.keys))
        open_ = open_[self.keys[at[open_]] == keys[open_]]
        while len(open_):
            for i in open_.tolist():
                start = int(self.ends[at[i] - 1]) if at[i] else 0
                found[i] = self.strings[start:int(self.ends[at[i]])].tobytes() == strings[i]
            # another string may share the hash
            at[open_] += 1
            open_ = open_[~found[open_] & (at[open_] < len(self.keys))]
            open_ = open_[self.keys[at[open_]] == keys[open_]]
        return found


def listed(candidates: DataFrame, blocked: DataFrame) -> DataFrame:
    """The distinct ``address`` values of ``candidates`` that ``blocked`` holds.

    Both are dealt by hash.  Each task writes its part of the list to a digest file of its
    own and answers from the mapped file, so neither side has to fit into memory.
    """
    rows = lambda df, asked: df.where(F.col("address").isNotNull()).select("address").distinct().select(
        F.lit(asked).alias("asked"), F.xxhash64("address").alias("key"), F.col("address").cast("binary").alias("address"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryDirectory() as folder:
            digests, complete = DigestFile(folder), False
            for batch in batches:
                asked, keys = (np.asarray(c) for c in batch.columns[:2])
                strings, n = batch[2].to_pylist(), int((asked == 0).sum())
                if n:
                    digests.append(keys[:n], strings[:n])
                if n == len(keys):
                    continue
                if not complete:
                    digests.open()
                    complete = True
                found = np.flatnonzero(digests.holds(keys[n:], strings[n:])) + n
                yield pa.RecordBatch.from_arrays([pa.array([strings[i].decode() for i in found], pa.string())], ["address"])

    return (rows(blocked, 0).union(rows(candidates, 1)).repartition("key").sortWithinPartitions("asked", "key")
            .mapInArrow(run, "address string"))


def admitted(pages: DataFrame, blocked: DataFrame, rules: dict[str, str] = RULES, id_column: str = "page_id",
             url_column: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every page.

    The longest fitting rule decides.  Without one, a page is blocked if ``blocked``, a table
    of ``address`` values, holds its host, a parent domain, or its host and path.  A
    page without a host is allowed.  Repeated rows get the same verdict each.
    """
    host, path = host_and_path(F.col(url_column).cast("string"))
    parsed = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    open_ = parsed.where(F.col("rule").isNull()).select("host", "path").distinct()
    asked = open_.select("host", "path", F.explode(addresses(F.col("host"), F.col("path"))).alias("address"))
    hits = asked.join(listed(asked, blocked), "address").select("host", "path", F.lit("block").alias("listed")).distinct()
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    return parsed.join(hits, ["host", "path"], "left").select(
        "id", "host", "path", "rule", F.coalesce(by_rule, "listed", F.lit("allow")).alias("verdict"))


def unwanted_hosts(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """``address`` of every host of ``pages`` whose name speaks of gambling, adult content, advertising or spam.

    A name does so with one of ``UNWANTED_PARTS`` anywhere, with one of ``UNWANTED_WORDS`` as
    a whole word, or with two of ``DOUBTFUL_WORDS``, which are common in other names when alone.
    """
    host, _ = host_and_path(F.col(url_column).cast("string"))
    words = F.split("address", r"[^\p{L}]+")
    strings = lambda values: F.array(*map(F.lit, values))
    return pages.select(host.alias("address")).distinct().where(
        F.col("address").rlike("|".join(UNWANTED_PARTS)) | F.arrays_overlap(words, strings(UNWANTED_WORDS))
        | (F.size(F.array_intersect(words, strings(DOUBTFUL_WORDS))) > 1))
