"""Pack documents into sequences of a fixed number of tokens with little padding.

Shortest-pack-first over the histogram of lengths: lengths are placed longest
first, each into the fullest packs that still have room, and only counts of
packing patterns are kept.  The histogram has as many bins as a sequence has
tokens, so this step is small whatever the corpus holds.  Spark then numbers
the pieces of each length and joins them to the places of the patterns by rank.

Null and empty texts are their end id alone.  Repeated ids and rows are packed
like any others.  An empty table gives no pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import staged
from shoplens.llm.tokens import pack_ids, word_ids

#: Where a piece lies among those of its length: the task that cut it, and how many that task cut before.
NUMBERS = ("_part", "_nth")


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, numbered: bool = False) -> DataFrame:
    """Texts as token ids with ``end_id`` behind, cut every ``size`` ids.

    One row for each piece: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (packed 32-bit).
    With ``numbered``, pieces are also numbered for ``pack``, which then needs no Python process of its own
    beside the one that encodes.  Such pieces must reach it as they are, none left out or repeated.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer), pack_ids([end_id])
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = encoder.encode(text) + end
                    total = len(ids) // 4
                    rows += [(doc_id, i, min(size, total - i), total, ids[4 * i : 4 * (i + size)]) for i in range(0, total, size)]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "start", "length", "doc_tokens", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    fields = "doc_id long, start long, length long, doc_tokens long, ids binary"
    if numbered:
        return docs.mapInArrow(lambda batches: _number(cut(batches), size), f"{fields}, _part long, _nth long")
    return docs.mapInArrow(cut, fields)


def _number(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A task's pieces with ``NUMBERS``."""
    part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, "int64")
    for batch in batches:
        length = pd.Series(batch.column("length").to_numpy())
        nth = length.groupby(length).cumcount().to_numpy() + seen[length]
        seen += np.bincount(length, minlength=size + 1)
        more = [pa.array(np.full(len(length), part, "int64")), pa.array(nth)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, *NUMBERS])


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """``(count, lengths)`` of each pattern, from the number of pieces of each length."""
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by free room
    done = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for room in range(size, length - 1, -1):  # most room first: the shortest packs
            while left and open_packs.get(room):
                count, pack = open_packs[room].pop()
                used = min(count, left)
                if used < count:
                    open_packs[room].append((count - used, pack))
                left -= used
                if room == length:
                    done.append((used, (*pack, length)))
                else:
                    open_packs[room - length].append((used, (*pack, length)))
            if not left:
                break
        if left:
            (done if length == size else open_packs[size - length]).append((left, (length,)))
    return done + [p for packs in open_packs.values() for p in packs]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> tuple[np.ndarray, ...]:
    """Runs of places for pieces of one length: length, first rank, first sequence and offset, by length and rank."""
    taken: dict[int, int] = defaultdict(int)
    sequence, runs = 0, []
    for count, pack in patterns:
        offset = 0
        for length in pack:
            runs.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return tuple(np.array(sorted(runs), "int64").reshape(-1, 4).T)


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` (1 to ``size``) says how many tokens a row has.

    All other columns are kept, so token ids can travel with their pieces or stay behind.
    """
    columns = [c for c in pieces.columns if c not in NUMBERS]
    if len(columns) == len(pieces.columns):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
        pieces = pieces.mapInArrow(lambda batches: _number(batches, size), f"{fields}, _part long, _nth long")
    numbered = staged(pieces, "packing")
    counts = numbered.groupBy("_part", "length").count()
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = staged(counts.select("_part", "length", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")), "packing")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    lengths, ranks, sequences, offsets = _places(packing_patterns(histogram, size))
    keys = lengths << 48 | ranks

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + rank.to_numpy() - ranks[run], "offset": offsets[run]})

    ranked = numbered.join(counts.drop("count"), ["_part", "length"]).withColumn("_rank", F.col("_nth") + F.col("_before"))
    return ranked.withColumn("_place", place("length", "_rank")).select(*columns, "_place.sequence_id", "_place.offset")
