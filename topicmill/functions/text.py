"""Text expressions: white space handling and the word tokenizer.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, numbers or
# underscores.  Everything else (apostrophes, hyphens, combining marks, dots,
# '@') separates tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_blank(col: Column) -> Column:
    """True for null text or text made only of white space."""
    return col.isNull() | F.regexp_like(col, F.lit(r"^\s*$"))


def normalize_name(col: Column) -> Column:
    """Canonical form of a group or model name: trimmed, lower case."""
    return strip_ws(F.lower(col))


def tokenize(col: Column) -> Column:
    """Lower-case (full Unicode case mapping) and split into word tokens.

    Null text gives an empty array, so every document keeps its row.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def cluster_name(col: Column) -> Column:
    """'Cluster ' followed by the two-digit cluster number."""
    return F.format_string("Cluster %02d", col)


def own_words(col: Column) -> Column:
    """What the author of a message wrote: no header, quoted lines or signature.

    The header ends at the first empty line; the signature starts at the last line of two hyphens
    and a space.  Quotes start with ``>``, and the line before them ends with ``writes:``.
    """
    lines = F.split(F.regexp_replace(col, r"\n\z", ""), "\n", -1)
    body = F.slice(lines, F.array_position(lines, "") + 1, F.size(lines))
    from_end = F.array_position(F.reverse(body), "-- ")
    unsigned = F.when(from_end > 0, F.slice(body, F.lit(1), (F.size(body) - from_end).cast("int"))).otherwise(body)
    return F.array_join(F.filter(unsigned, lambda x: ~(x.startswith(">") | x.endswith("writes:"))), "\n")
