"""Repeatable sampling and weighted labelling of table rows.

Every draw uses ``uniform(seed, purpose, key)``, a hash of the row's key, so
results do not depend on partitioning, task retries or the order of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.hashing import uniform
from shoplens.operators.spreading import spread

__all__ = ["assign_weighted", "sample_exact", "sample_fraction", "sample_per_group", "share", "uniform"]


def assign_weighted(df: DataFrame, key: Column, labels: list[tuple[str, float]], seed: int = 42, purpose: str = "label") -> DataFrame:
    """Add ``label``: the first label whose cumulative normalised weight exceeds ``u``.

    The weights are a short parameter list, so the cumulative bounds become a
    chain of literal comparisons: no join and no Python per row.
    """
    total = float(sum(w for _, w in labels))
    if total <= 0:
        raise ValueError("weights must sum to a positive number")
    u = uniform(seed, purpose, key)
    cumulative = 0.0
    choice = None
    for name, weight in labels[:-1]:
        cumulative += weight / total
        cond = u < F.lit(cumulative)
        choice = F.when(cond, F.lit(name)) if choice is None else choice.when(cond, F.lit(name))
    last = F.lit(labels[-1][0])
    return df.withColumn("label", last if choice is None else choice.otherwise(last))


def sample_fraction(df: DataFrame, key: Column, p: float, seed: int = 42, purpose: str = "fraction") -> DataFrame:
    """Keep each row with probability ``p``; adds ``u``."""
    return df.withColumn("u", uniform(seed, purpose, key)).where(F.col("u") < F.lit(float(p)))


def sample_exact(
    df: DataFrame, key: Column, tiebreak: str, n: int, seed: int = 42, purpose: str = "sample", buckets: int = 65536
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: those with the smallest ``(u, tiebreak)``.

    ``orderBy(u).limit(n)`` would funnel ``n`` rows through one task.  Instead
    ``u`` is cut into equal-width buckets; the bucket counts (a small table)
    locate the bucket holding the ``n``-th row, every row below it is taken
    outright, and only that one boundary bucket is ranked.
    """
    with_u = df.withColumn("u", uniform(seed, purpose, key)).withColumn(
        "_bucket", F.floor(F.col("u") * F.lit(buckets)).cast("int")
    )
    if n <= 0:
        return with_u.where(F.lit(False)).drop("_bucket")
    counts = with_u.groupBy("_bucket").agg(F.count("*").alias("_n"))
    upto = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = counts.select("_bucket", "_n", F.sum("_n").over(upto).alias("_upto"))
    row = cumulative.where(F.col("_upto") >= F.lit(n)).agg(F.min("_bucket").alias("b")).first()
    boundary = row["b"]
    if boundary is None:
        return with_u.drop("_bucket")
    before = cumulative.where(F.col("_bucket") < boundary).agg(F.sum("_n")).first()[0] or 0
    need = n - int(before)
    inside = with_u.where(F.col("_bucket") == boundary)
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy("u", tiebreak))
    edge = inside.withColumn("_rank", rank).where(F.col("_rank") <= need).drop("_rank")
    return with_u.where(F.col("_bucket") < boundary).unionByName(edge).drop("_bucket")


def sample_per_group(
    df: DataFrame, group: list[str], key: Column, tiebreak: str, k: int, seed: int = 42,
    purpose: str = "per_group", salts: int = 16, rows: int = 0,
) -> DataFrame:
    """At most ``k`` rows per group, those with the smallest ``(u, tiebreak)``; adds ``pick``.

    A group may hold a large share of all rows (one very active customer), so
    the top ``k`` are first taken within ``salts`` hash slices of each group,
    spreading a hot group over many tasks, and only those ``salts * k``
    candidates per group are ranked again.  ``rows`` says how many rows ``df`` has
    at most, so that tasks sort no more of them when there are more.
    """
    with_u = df.withColumn("u", uniform(seed, purpose, key))
    salt = F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(salts))
    first = Window.partitionBy(*group, "_salt").orderBy("u", tiebreak)
    candidates = (
        spread(with_u.withColumn("_salt", salt), rows, *group, "_salt")
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*group).orderBy("u", tiebreak)
    return spread(candidates, rows, *group).withColumn("pick", F.row_number().over(final)).where(F.col("pick") <= k)


def share(total: int, fraction: float) -> int:
    """``fraction`` of ``total``, rounded down."""
    return int(math.floor(total * fraction))
