"""Place documents on shards through a lookup table that shards fill by turns.

Every shard has an order of preference over the slots of a table of prime size
and claims its next free one when its turn comes.  Shares are even to within a
slot, and adding or removing a shard moves few documents of the others.
Placing a row is one hash and one lookup in the broadcast table, whose size is
fixed by ``slots``.

A null key is a key like any other, repeated keys share a shard, and an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little")


def lookup_table(shards: list[str], slots: int = 65_537) -> list[int]:
    """For each slot, the position of its shard in ``shards``; ``slots`` must be prime."""
    start = [_number(f"start {s}") % slots for s in shards]
    step = [_number(f"step {s}") % (slots - 1) + 1 for s in shards]
    table, wished, left = [-1] * slots, list(start), slots
    while left:
        for i in range(len(shards)):
            while table[wished[i]] >= 0:
                wished[i] = (wished[i] + step[i]) % slots
            table[wished[i]] = i
            left -= 1
            if not left:
                break
    return table


def place(docs: DataFrame, key: str, shards: list[str], slots: int = 65_537) -> DataFrame:
    """``docs`` with ``shard``, the name of the shard that ``key`` belongs to, in place of any such column."""
    spark: SparkSession = docs.sparkSession
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards, slots))], "_slot long, shard string")
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "shard"]).alias("_row"), F.pmod(F.xxhash64(key), F.lit(slots)).alias("_slot"))
    return rows.join(F.broadcast(table), "_slot").select("_row.*", "shard")
