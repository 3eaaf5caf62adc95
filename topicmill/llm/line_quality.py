"""Quality rules: word and repetition limits per document, and lines that a host repeats everywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.common import id_or_lowest, map_rows, saved

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_WORD_CHARS = WHITE_SPACE + bytes(range(0x80, 0xC0))  # the latter only continue a code point
WINDOW_WORDS = 8

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A line is boilerplate of its host from this share of the host's documents, and this many.
LINE_SHARE = 0.05
LINE_DOCUMENTS = 20
# A document must keep this share of its words without boilerplate.
WORDS_LEFT = 0.3

_FACTORS = np.random.default_rng(8).integers(1 << 63, size=3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
LINES = "lines array<struct<line: long, words: long>>"


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside 8-word windows that the text holds more than once."""
    if len(words) <= WINDOW_WORDS:
        return 0
    window = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for step, factor in zip((1, 2, 4), _FACTORS):
        window = window[:-step] * factor + window[step:]
    order = np.argsort(window)
    same = np.concatenate(([False], window[order[1:]] == window[order[:-1]], [False]))
    repeated = order[same[1:] | same[:-1]]
    change = np.bincount(repeated, minlength=len(words) + 1) - np.bincount(repeated + WINDOW_WORDS, minlength=len(words) + 1)
    return int((np.cumsum(change) > 0).sum())


def normalised(line: bytes) -> bytes:
    """A line with A-Z lower-cased, digits as 0 and single spaces."""
    return b" ".join(line.lower().translate(_DIGITS).split())


_DIGITS = bytes.maketrans(b"123456789", b"000000000")


def inspect(text: bytes) -> tuple:
    """Statistics and distinct normalised lines of a text."""
    words = text.split()
    seen, repeats, lines = set(), 0, {}
    for line in text.split(b"\n"):
        plain = normalised(line)
        if plain:
            repeats += line in seen
            seen.add(line)
            lines[plain] = lines.get(plain, 0) + plain.count(b" ") + 1
    return (len(words), len(text.translate(None, NOT_WORD_CHARS)), len(text) - len(text.translate(None, SYMBOLS)), repeats,
            repeated_words(words),
            [{"line": xxhash.xxh3_64_intdigest(x) - (1 << 63), "words": n} for x, n in lines.items()])


def judged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
           line_share: float = LINE_SHARE, line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Verdict on every row: ``id``, ``tag``, ``host``, statistics, ``base_failed``, ``kept`` and ``boilerplate``.

    A document fails with fewer than ``MIN_WORDS`` words or too many repeated windows.
    Lines found in ``line_share`` of a host's documents, ``line_documents`` at least, are
    boilerplate; a document is depleted if too few of its words stand in other lines.
    Documents with equal texts count as one there.
    ``boilerplate`` lists the hashes of such lines and ``tag`` is a hash of the text.
    Null texts count as empty and rows without a host as one host; repeated rows get
    the same verdict each.
    """
    text = F.col(text_column).cast("string").cast("binary")
    rows = docs.select(id_or_lowest(id_column).alias("id"), F.xxhash64(text).alias("tag"),
                       F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"), text.alias("text"))

    def run(batch: pa.RecordBatch) -> list[tuple]:
        keys = zip(*(c.to_pylist() for c in batch.columns[:3]))
        return [(*key, *inspect(text.as_py() or b"")) for key, text in zip(keys, batch[3])]

    seen = saved(map_rows(rows, f"id long, tag long, host string, {STATISTICS}, {LINES}", run)
                 .withColumn("row", F.monotonically_increasing_id()), "document-lines")
    lines = seen.select("row", "host", "tag", F.inline("lines"))
    hosts = seen.select("host", "tag").distinct().groupBy("host").agg(F.count("*").alias("n_docs"))
    frequent = (lines.select("host", "line", "tag").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
                .where(F.col("n") >= line_documents).join(hosts, "host")
                .where(F.col("n") >= line_share * F.col("n_docs")).select("host", "line"))
    removed = (lines.join(saved(frequent, "boilerplate"), ["host", "line"]).groupBy("row")
               .agg(F.sum("words").alias("n_boilerplate"), F.collect_list("line").alias("boilerplate")))
    left = F.col("n_words") - F.coalesce("n_boilerplate", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (seen.drop("lines").join(removed, "row", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= WORDS_LEFT * F.col("n_words"))).drop("row", "n_boilerplate"))


def without_lines(text: str, hashes: list[int]) -> str:
    """``text`` without the lines whose normalised form has one of ``hashes``."""
    gone = set(hashes)
    return "\n".join(line for line in text.split("\n")
                     if xxhash.xxh3_64_intdigest(normalised(line.encode())) - (1 << 63) not in gone)


def kept_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   host_column: str = "source") -> DataFrame:
    """The documents that pass, without their host's boilerplate lines, in the columns of ``docs``.

    Null and empty texts never pass; repeated rows stay or go together.
    """
    @F.pandas_udf("string")
    def cleaned(texts, hashes):
        return texts.combine(hashes, lambda t, h: t if h is None else without_lines(t, h))

    passed = (judged(docs, id_column, text_column, host_column).where("kept")
              .groupBy(F.col("id").alias("__id"), F.col("tag").alias("__tag"), F.col("host").alias("__host"))
              .agg(F.first("boilerplate").alias("__lines")))
    keyed = docs.withColumns({"__id": id_or_lowest(id_column),
                              "__tag": F.xxhash64(F.col(text_column).cast("string").cast("binary")),
                              "__host": F.coalesce(F.col(host_column).cast("string"), F.lit(""))})
    return (keyed.join(passed, ["__id", "__tag", "__host"]).withColumn(text_column, cleaned(F.col(text_column), F.col("__lines")))
            .select(docs.columns))
