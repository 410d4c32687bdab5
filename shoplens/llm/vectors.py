"""What both vector searches share: valid vectors, and blocks of them as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    infinite = F.lit(float("inf"))
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce((x > -infinite) & (x < infinite), F.lit(False)))


def blocks(vectors: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row for each value of ``keys``, with its ids and vectors (``id``, ``v``) in the column ``name``.

    The caller sees to it that no key has more rows than a task should hold.
    """
    return vectors.groupBy(*keys).agg(F.collect_list(F.struct("id", "v")).alias(name))


def block_arrays(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and the matrix of vectors of a block, in ascending order of ids."""
    rows = block.values
    ids, column = rows.field("id").to_numpy(), rows.field("v")
    matrix = column.flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], matrix[order]


def best(ids: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest ``keys``, ties to the smaller id."""
    if len(keys) > k:
        near = np.flatnonzero(keys <= np.partition(keys, k - 1)[k - 1])
    else:
        near = np.arange(len(keys))
    return near[np.lexsort((ids[near], keys[near]))[:k]]


def result(rows: list[tuple], names: list[str], score: pa.DataType) -> pa.RecordBatch:
    parts = [np.concatenate([r[i] for r in rows]) for i in range(3)]
    return pa.RecordBatch.from_arrays([pa.array(parts[0], pa.int64()), pa.array(parts[1], pa.int64()), pa.array(parts[2], score)], names)
