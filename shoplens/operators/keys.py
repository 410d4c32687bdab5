"""Gap-free id assignment that continues an existing numbering.

A table of new rows gets ids ``base + 1, base + 2, ...`` in a given sort
order.  A plain ``row_number()`` over an unpartitioned window would move every
row into one task, and ``monotonically_increasing_id`` leaves gaps that depend
on the partitioning.  Instead the rows are range-partitioned by the whole sort
order, counted within their partition as they are written, and shifted by the
size of the partitions before.  The result does not depend on where the ranges
are cut, and rows with equal or missing first sort columns still spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.sinks import run_folder

#: ``monotonically_increasing_id`` has the partition above this many bits and the row's place below.
ROW_BITS = 33


def assign_keys(df: DataFrame, order: list[Column], base: int, name: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``base`` + the 1-based position of each row in ``order``.

    ``order`` must order rows totally (end it with a unique column).  The
    sorted rows are written to the shared folder once, so that their partitions
    and the partitions' sizes can't come apart.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, "numbering")
    ranges = df.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
    ranges.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_row", ROW_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    # One number for each shuffle partition.
    numbered = rows.join(F.broadcast(offsets), "_part").withColumn(name, F.lit(base) + F.col("_offset") + place + 1)
    return numbered.withColumn(name, F.col(name).cast("bigint")).drop("_part", "_row", "_offset")


def number_log_rows(df: DataFrame, order: list[Column], base: int) -> DataFrame:
    """Add ``id`` like ``assign_keys``, in one task: for log rows, of which a day or a week has a few."""
    return df.withColumn("id", (F.lit(base) + F.row_number().over(Window.orderBy(*order))).cast("bigint"))


def max_id(df: DataFrame, column: str = "id") -> int:
    """The largest value of ``column`` (0 for an empty table), as a driver-side scalar."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
