"""Intermediate tables of the corpus operators.

They are written as Parquet below the shared folder in ``spark.checkpoint.dir``,
so a lost executor never takes the only copy of a finished step with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.sinks import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_share(*columns: Column | str) -> Column:
    """A repeatable pseudorandom number in [0, 1) for a row's key."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` picked by a hash of ``key``; all of them if there are fewer.

    Only for fitting models.  The pick does not depend on partitioning.
    """
    total = df.select(key).count()
    return df if total <= rows else df.filter(hash_share(F.lit("sample"), F.col(key)) < rows / total)
