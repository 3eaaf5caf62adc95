"""Seeded hash orders: reproducible permutations that ignore partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(seed: int, id_col: str = "doc_id") -> Column:
    """md5 (lower-case hex) of '<seed>:<id>' - the sort key of the hash order."""
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col(id_col).cast("string")))


def unit_hash(*parts: Column) -> Column:
    """A uniform number in (0, 1) derived from the given columns.

    Uses 53 bits of a 64-bit hash, shifted off zero so that ``ln`` is safe.
    """
    h = F.xxhash64(*parts)
    bits = F.shiftrightunsigned(h, 11).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))
