"""Secrets in texts: single patterns, and weak candidates that only count together."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.common import map_rows

# Strong patterns, each reported wherever it stands, in the order of their kinds.
STRONG = {
    "assign": re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
ASSIGNED_CHARS = 6

# Weak parts of a credential: common in clean text when alone.
WEAK_IDENTIFIER = re.compile(
    r"""(?ai:\b(?:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.-]{3,})""")
WEAK_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{32,}+={0,2}")
WEAK_ENDPOINT = re.compile(r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""")
KINDS = [*STRONG, "identifier", "key", "endpoint"]

# Parts belong together within this many code points of one block of text without a blank line.
REACH = 200
BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of the strong patterns, leftmost first and apart within a kind."""
    return [(m.start(), m.end(), kind) for kind, pattern in STRONG.items() for m in pattern.finditer(text)
            if kind != "assign" or m.end(1) - m.start(1) >= ASSIGNED_CHARS]


def near(parts: list[Span], others: list[Span], scopes: list[int]) -> list[Span]:
    """The ``parts`` that have one of ``others`` in their scope within ``REACH``: an interval join.

    ``scopes`` lists where scopes end.  Both sides are sorted once and looked up by
    bisection, so that texts with many candidates cost little more than their length.
    """
    others = sorted(others)
    starts = [start for start, _, _ in others]
    scope = [bisect_right(scopes, start) for start in starts]
    # the farthest end among the others of a scope, up to each of them
    reached = [end for _, end, _ in others]
    for i in range(1, len(others)):
        if scope[i] == scope[i - 1]:
            reached[i] = max(reached[i], reached[i - 1])
    kept = []
    for part in parts:
        own = bisect_right(scopes, part[0])
        last = min([part[1] + REACH + 1, *scopes[own:own + 1]])
        i = bisect_left(starts, last) - 1
        if i >= 0 and scope[i] == own and reached[i] >= part[0] - REACH:
            kept.append(part)
    return kept


def outside(spans: list[Span], covered: list[Span]) -> list[Span]:
    """The ``spans`` that overlap none of ``covered``."""
    covered = sorted(covered)
    starts, ends = [s for s, _, _ in covered], list(accumulate((e for _, e, _ in covered), max))
    return [s for s in spans if not (i := bisect_left(starts, s[1])) or ends[i - 1] <= s[0]]


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak candidates next to their complements.

    A key counts beside an identifier, an identifier beside a key, and an endpoint
    beside both.  What a strong pattern covers is not reported again.
    """
    keys = [(m.start(), m.end(), "key") for m in WEAK_SECRET.finditer(text)]
    secrets = [s for s in strong if s[2] != "access"]
    if not keys and not strong:
        return []
    identifiers = [(m.start(), m.end(), "identifier") for m in WEAK_IDENTIFIER.finditer(text)]
    accesses = [s for s in strong if s[2] == "access"]
    if not identifiers and not accesses:
        return []
    keys, identifiers = outside(keys, strong), outside(identifiers, strong)
    scopes = [m.end() for m in BLANK_LINE.finditer(text)]
    linked_keys = near(keys, identifiers + accesses, scopes)
    linked_identifiers = near(identifiers, linked_keys + secrets, scopes)
    endpoints = outside([(m.start(), m.end(), "endpoint") for m in WEAK_ENDPOINT.finditer(text)], strong)
    both = near(near(endpoints, linked_keys + secrets, scopes), linked_identifiers + accesses, scopes)
    return linked_keys + linked_identifiers + both


def credential_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Strong and linked weak spans of a text, each by start and kind."""
    order = lambda s: (s[0], KINDS.index(s[2]))
    strong = sorted(strong_spans(text), key=order)
    return strong, sorted(linked_spans(text, strong), key=order)


def redacted(text: str, spans: list[Span], mark: str) -> str:
    """``text`` with ``mark`` in place of every run of overlapping spans."""
    parts, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def found_credentials(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, strong, linked)`` of every row, the latter two lists of ``(start, end, kind)`` in code points.

    One pass without a shuffle.  Null and empty texts have no spans; repeated rows stay.
    """
    spans = "array<struct<start: int, end: int, kind: string>>"

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for i, text in zip(batch[0].to_pylist(), batch[1]):
            yield (i, *([dict(zip(("start", "end", "kind"), s)) for s in found]
                        for found in credential_spans(text.as_py() or "")))

    return map_rows(docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")),
                    f"id long, strong {spans}, linked {spans}", rows)


def without_credentials(docs: DataFrame, text_column: str = "text", mark: str = "[credential]") -> DataFrame:
    """``docs`` with every credential in the text replaced by ``mark``.

    Null and empty texts stay as they are, and so do repeated rows and all other columns.
    """
    def clean(text: str | None) -> str | None:
        spans = sum(credential_spans(text or ""), [])
        return redacted(text, spans, mark) if spans else text

    @F.pandas_udf("string")
    def cleaned(texts):
        return texts.map(clean)

    return docs.withColumn(text_column, cleaned(F.col(text_column).cast("string")))
