"""Load rejected batches after all, without the rows that break a rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans.changes import load_and_refresh, refresh_kpis
from shoplens.plans.loading import LOADS, load_violations, store_batches, validate_batches
from shoplens.sources.sinks import read_parquet_or_empty, run_folder
from shoplens.sources.store import Store

FIGURES = ("dau", "views", "orders", "revenue")


def repair_batches(spark: SparkSession, source: str, target: str) -> None:
    """Store the sound rows of every batch whose latest load was rejected.

    Rows that break a rule, and lines whose order was left out, are kept apart:
    ``loading.load_violations`` lists them with their rules.  A repaired batch counts
    as accepted, so a second repair finds nothing to do.
    """
    loads = read_parquet_or_empty(spark, f"{target}/loads", LOADS)
    latest = loads.groupBy("load_date").agg(F.max_by("accepted", "run_id").alias("accepted"))
    load_dates = [r["load_date"] for r in latest.where("not accepted").collect()]
    if not load_dates:
        return
    left_out = load_violations(spark, target).where("table_name = 'shop_orders'")
    left_out = left_out.select(F.col("row_id").alias("order_id"), F.lit(True).alias("left_out")).distinct()
    store = Store.read(spark, source)
    flagged, batches = validate_batches(spark, store, run_folder(spark, "repair-work"), load_dates)
    lines = flagged["order_items"]
    rules = F.when(F.col("left_out"), F.array_append("rules", F.lit("order_left_out"))).otherwise(F.col("rules"))
    flagged["order_items"] = lines.join(left_out, "order_id", "left").withColumn("rules", rules).select(*lines.columns)
    store_batches(spark, store, flagged, batches.withColumn("accepted", F.lit(True)), target)


def repair_rejected_batches(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Load all batches, repair the rejected ones, and return the days whose stored KPIs that changed."""
    target = target or run_folder(spark, "store")
    kept = f"{run_folder(spark, 'repair')}/before"
    load_and_refresh(spark, source, target).write.parquet(kept)
    repair_batches(spark, source, target)
    before = spark.read.parquet(kept).select("date", *[F.col(c).alias(f"{c}_before") for c in FIGURES])
    after = refresh_kpis(spark, source, target).select("date", *[F.col(c).alias(f"{c}_after") for c in FIGURES])
    columns = [f"{c}_{when}" for c in FIGURES for when in ("before", "after")]
    both = before.join(after, "date", "full").select("date", *[F.coalesce(c, F.lit(0)).cast("decimal(38,2)" if c.startswith("rev") else "bigint").alias(c) for c in columns])
    return both.where(" or ".join(f"{c}_before != {c}_after" for c in FIGURES))
