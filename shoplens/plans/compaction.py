"""Merge the many small files that daily loads leave, without a moment in which readers see anything else.

Each batch adds a file to every day it holds rows of.  ``compact`` writes the rows
of all batches loaded since the last time into few files for each day, sorted by
customer or order so that a filter on it skips most of a file.  Readers go on with
the small files until the merged ones are complete and listed, so a run that stops
changes nothing.  Versions of a batch that were replaced are left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.loading import COMPACTIONS, load_daily_activity, new_run, stored_parts
from shoplens.sources.sinks import run_folder
from shoplens.sources.store import FACT_TABLES, SCHEMAS

#: What filters on a table's rows name beside the day.
SORTED_BY = {"product_views": "customer_id", "shop_orders": "customer_id", "order_items": "order_id"}


def _files(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``(event_date, rows, files)`` of the rows that ``runs`` wrote."""
    held = rows.select("event_date", *runs.columns, F.input_file_name().alias("file")).join(F.broadcast(runs), runs.columns, "left_semi")
    files = held.groupBy("event_date", "file").agg(F.count("*").alias("rows"))
    return files.groupBy("event_date").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"))


def stored_files(spark: SparkSession, target: str) -> DataFrame:
    """``(table_name, event_date, rows, files)``: what the store holds of each day, and in how many files."""
    found = None
    for table in FACT_TABLES:
        for part in stored_parts(spark, target, table):
            files = _files(*part).select(F.lit(table).alias("table_name"), "event_date", "rows", "files")
            found = files if found is None else found.union(files)
    return found.groupBy("table_name", "event_date").agg(F.sum("rows").alias("rows"), F.sum("files").alias("files"))


def compact(spark: SparkSession, target: str, rows_per_file: int = 5_000_000) -> None:
    """Merge the files of all batches loaded below ``target`` since the last call."""
    # One row for each load date. All tables must take the same ones, also if a load ends meanwhile.
    batches = stored_parts(spark, target, FACT_TABLES[0])[0][1].collect()
    if not batches:
        return
    runs = spark.createDataFrame(batches, "load_date DATE, run_id STRING")
    generation = new_run()
    for table in FACT_TABLES:
        loaded = stored_parts(spark, target, table)[0][0]
        pieces = F.least(F.ceil(F.col("rows") / rows_per_file), F.col("files"))
        days = _files(loaded, runs).select(F.col("event_date").alias("day"), pieces.alias("pieces"))
        # Both have a row for each day at most, so they go to the rows.
        rows = loaded.join(F.broadcast(runs), runs.columns, "left_semi").join(F.broadcast(days), F.col("event_date").eqNullSafe(F.col("day")))
        # All rows of a piece meet in one task, so a day gets no more files than pieces.
        rows = rows.withColumn("piece", F.pmod(F.xxhash64("id"), "pieces")).repartition("event_date", "piece")
        columns = [column.split()[0] for column in SCHEMAS[table].split(", ")]
        rows = rows.select(*columns, "run_id", "event_date", F.lit(generation).alias("generation"))
        rows = rows.sortWithinPartitions("event_date", "generation", SORTED_BY[table])
        rows.write.mode("append").partitionBy("event_date", "generation").parquet(f"{target}/compacted/{table}")
    listed = spark.createDataFrame([(generation, *batch) for batch in batches], COMPACTIONS)
    listed.coalesce(1).write.mode("append").parquet(f"{target}/compactions")


def compact_store(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Load the batches, merge their files, and tell for each table and day how many files there were and are."""
    target = target or run_folder(spark, "store")
    load_daily_activity(spark, source, target)
    counted = f"{run_folder(spark, 'compaction')}/before"
    stored_files(spark, target).write.parquet(counted)
    compact(spark, target)
    before = spark.read.parquet(counted).select(F.col("table_name").alias("t"), F.col("event_date").alias("d"), F.col("files").alias("files_before"))
    after = stored_files(spark, target).withColumnRenamed("files", "files_after")
    same = (F.col("t") == F.col("table_name")) & F.col("d").eqNullSafe(F.col("event_date"))
    return after.join(before, same).select("table_name", "event_date", "rows", "files_before", "files_after")
