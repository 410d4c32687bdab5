"""Partitions that stay small however many rows there are."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, with equal ``keys`` together and about ``ROWS_PER_TASK`` in a partition.

    What sorts or groups by the keys next needs no further shuffle, and its tasks
    need no more memory when the table grows.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // ROWS_PER_TASK)), *keys)
