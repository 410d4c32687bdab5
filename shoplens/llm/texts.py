"""Add columns that Python computes from whole texts, a few hundred texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Measure = Callable[[list[str | None]], list[pa.Array]]


def add_from_texts(docs: DataFrame, prepare: Callable[[], Measure], fields: dict[str, str], keep_text: bool = False, rows: int = 200) -> DataFrame:
    """``docs`` with new columns ``fields`` (name to type), in place of any of those names.

    ``prepare`` runs once in each task and returns the function from texts to the columns' arrays.
    The text itself is left out unless ``keep_text`` is set.
    """
    kept = [c for c in docs.columns if c not in fields and (c != "text" or keep_text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = prepare()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                new = measure(part.column("_text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("_row"), *new], ["_row", *fields])

    packed = docs.select(F.struct(*kept).alias("_row"), F.col("text").cast("string").alias("_text"))
    types = [f"_row {packed.schema['_row'].dataType.simpleString()}", *(f"{n} {t}" for n, t in fields.items())]
    added = packed.mapInArrow(run, ", ".join(types))
    return added.select(*[F.col("_row")[c].alias(c) for c in kept], *fields)
