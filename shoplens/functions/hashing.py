"""Repeatable pseudo-random numbers keyed by row content.

``rand(seed)`` depends on how rows are split into partitions, so a sample drawn
with it changes when the cluster or the input layout changes.  Here a row's
number is a hash of ``'<seed>:<purpose>:<key>'``: the same row always gets the
same number, on any partitioning, and the value can be recomputed anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(seed: int, purpose: str, key: Column) -> Column:
    """A number in (0, 1): ``(h + 0.5) / 2^32`` where ``h`` is the integer of the
    first eight hex digits of the MD5 of ``'<seed>:<purpose>:<key>'``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)
