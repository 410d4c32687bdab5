"""Daily KPIs kept current from what each load changes.

A load that brings a batch, or replaces one, gives plus rows for its new version
and minus rows for the one before.  Summed by day and customer, and by order,
they are appended to a small state below ``<target>/changes``.  Only the days and
orders in them are then worked out anew, from that state: batches that stay as
they are aren't read again.

Every refresh writes under a version of its own.  It counts once it is listed in
``applied``, so a stopped refresh changes nothing and is simply run again.
Amounts are those of the catalogue when a batch was applied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import metrics as m
from shoplens.plans.loading import LOADS, latest_loads, load_daily_activity, new_run
from shoplens.sources.sinks import read_parquet_or_empty, run_folder, write_partitioned
from shoplens.sources.store import SCHEMAS, Store

APPLIED = "load_date DATE, run_id STRING, version STRING"
#: What is kept: signed counts and sums, by the folders that a refresh looks into.
STATE = {
    "activity": "customer_id BIGINT, views BIGINT, orders BIGINT, event_date DATE, version STRING",
    "orders": "order_id BIGINT, event_date DATE, found BIGINT, folder BIGINT, version STRING",
    "amounts": "order_id BIGINT, amount DECIMAL(38,2), folder BIGINT, version STRING",
    "kpis": "date DATE, dau BIGINT, views BIGINT, orders BIGINT, revenue DECIMAL(38,2), version STRING",
}
ORDERS_PER_FOLDER = 1 << 20


def load_and_refresh(spark: SparkSession, source: str, target: str | None = None, load_dates=None) -> DataFrame:
    """Load batches (default all) into the store below ``target`` and bring its daily KPIs up to date."""
    target = target or run_folder(spark, "store")
    load_daily_activity(spark, source, target, load_dates)
    return refresh_kpis(spark, source, target)


def current_kpis(spark: SparkSession, target: str) -> DataFrame:
    """The daily KPIs of the store below ``target`` as of the last refresh, days without data included."""
    facts = _latest_kpis(_state(spark, target, "kpis", _applied(spark, target)))
    return m.kpi_rows(m.with_gaps(facts.where("views + orders > 0")))


def refresh_kpis(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Apply the batches loaded or replaced since the last refresh; return the daily KPIs."""
    applied = _applied(spark, target)
    batches = _changed_batches(spark, target, applied)
    if batches:
        version = new_run()
        signed = {t: _signed_rows(spark, target, t, batches) for t in ("product_views", "shop_orders", "order_items")}
        _append(_activity_changes(signed), target, "activity", version, "event_date")
        _append(_order_changes(signed["shop_orders"]), target, "orders", version, "folder")
        _append(_amount_changes(signed["order_items"], Store.read(spark, source)["products"]), target, "amounts", version, "folder")
        _append(_refreshed_days(spark, target, applied, version), target, "kpis", version)
        rows = [(load_date, run, version) for load_date, run, sign in batches if sign > 0]
        spark.createDataFrame(rows, APPLIED).coalesce(1).write.mode("append").parquet(f"{target}/changes/applied")
    return current_kpis(spark, target)


def _applied(spark: SparkSession, target: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{target}/changes/applied", APPLIED)


def _changed_batches(spark: SparkSession, target: str, applied: DataFrame) -> list[tuple]:
    """``(load_date, run_id, sign)`` of every version that came (1) or went (-1); a batch is a day, so they are few."""
    loads = latest_loads(read_parquet_or_empty(spark, f"{target}/loads", LOADS).where("accepted"))
    before = applied.groupBy("load_date").agg(F.max_by("run_id", "version").alias("old"))
    changed = loads.join(before, "load_date", "left").where(~F.col("run_id").eqNullSafe(F.col("old"))).collect()
    return [(r["load_date"], r["run_id"], 1) for r in changed] + [(r["load_date"], r["old"], -1) for r in changed if r["old"]]


def _signed_rows(spark: SparkSession, target: str, table: str, batches: list[tuple]) -> DataFrame:
    rows = read_parquet_or_empty(spark, f"{target}/{table}", f"{SCHEMAS[table]}, event_date DATE, run_id STRING")
    # Constants, so that only the folders of these versions are read.
    rows = rows.where(F.col("load_date").isin([b[0] for b in batches]) & F.col("run_id").isin([b[1] for b in batches]))
    signs = spark.createDataFrame(batches, "load_date DATE, run_id STRING, sign INT")
    return rows.join(F.broadcast(signs), ["load_date", "run_id"])


def _folder(order_id: str) -> Column:
    return F.floor(F.col(order_id) / ORDERS_PER_FOLDER)


def _activity_changes(signed: dict[str, DataFrame]) -> DataFrame:
    """Views and orders more or fewer, by day and customer; customers without a change are left out."""
    nothing = F.lit(0)
    views = signed["product_views"].select("event_date", "customer_id", F.col("sign").alias("views"), nothing.alias("orders"))
    orders = signed["shop_orders"].select("event_date", "customer_id", nothing.alias("views"), F.col("sign").alias("orders"))
    sums = views.union(orders).where("event_date is not null").groupBy("event_date", "customer_id")
    return sums.agg(F.sum("views").alias("views"), F.sum("orders").alias("orders")).where("views != 0 or orders != 0")


def _order_changes(orders: DataFrame) -> DataFrame:
    dated = orders.where("event_date is not null").groupBy(F.col("id").alias("order_id"), "event_date")
    return dated.agg(F.sum("sign").alias("found")).where("found != 0").withColumn("folder", _folder("order_id"))


def _amount_changes(items: DataFrame, products: DataFrame) -> DataFrame:
    prices = products.select(F.col("id").alias("product_id"), "price")
    amount = F.col("price") * F.col("quantity") * F.col("sign")
    sums = items.where("order_id is not null").join(prices, "product_id").groupBy("order_id").agg(F.sum(amount).alias("amount"))
    return sums.where("amount != 0").withColumn("folder", _folder("order_id"))


def _append(rows: DataFrame, target: str, name: str, version: str, *folders: str) -> None:
    """Write ``rows`` of one version; only complete versions are ever read."""
    write_partitioned(rows.withColumn("version", F.lit(version)), f"{target}/changes/{name}", (*folders, "version"))


def _state(spark: SparkSession, target: str, name: str, applied: DataFrame, *more: str) -> DataFrame:
    """The rows of all applied versions, and of those named in ``more``."""
    versions = [r["version"] for r in applied.select("version").distinct().collect()]
    rows = read_parquet_or_empty(spark, f"{target}/changes/{name}", STATE[name])
    return rows.where(F.col("version").isin([*versions, *more]))


def _latest_kpis(rows: DataFrame) -> DataFrame:
    figures = ("dau", "views", "orders", "revenue")
    return rows.groupBy("date").agg(F.max_by(F.struct(*figures), "version").alias("_last")).select("date", "_last.*")


def _revenue_changes(spark: SparkSession, target: str, applied: DataFrame, version: str) -> DataFrame:
    """``(date, change)``: what the orders that ``version`` touches add to each day now, less what they did before."""
    states = {name: _state(spark, target, name, applied, version) for name in ("orders", "amounts")}
    new = F.col("version") == version
    touched = reduce(DataFrame.union, [s.where(new).select("order_id", "folder") for s in states.values()]).distinct()
    folders = [r["folder"] for r in touched.select("folder").distinct().collect()]
    known = {name: s.where(F.col("folder").isin(folders)).join(touched.select("order_id"), "order_id", "left_semi") for name, s in states.items()}

    def before_and_now(value: str) -> list[Column]:
        return [F.coalesce(F.sum(F.when(~new, F.col(value))), F.lit(0)).alias(f"{value}_before"), F.sum(value).alias(f"{value}_now")]

    dates = known["orders"].groupBy("order_id", F.col("event_date").alias("date")).agg(*before_and_now("found"))
    amounts = known["amounts"].groupBy("order_id").agg(*before_and_now("amount"))
    part = lambda when: F.when(F.col(f"found_{when}") > 0, F.col(f"amount_{when}")).otherwise(F.lit(0))
    return dates.join(amounts, "order_id").groupBy("date").agg(F.sum(part("now") - part("before")).alias("change"))


def _refreshed_days(spark: SparkSession, target: str, applied: DataFrame, version: str) -> DataFrame:
    """The KPI rows of every day that ``version`` touches."""
    activity = _state(spark, target, "activity", applied, version)
    days = [r["event_date"] for r in activity.where(F.col("version") == version).select("event_date").distinct().collect()]
    customers = activity.where(F.col("event_date").isin(days)).groupBy("event_date", "customer_id")
    customers = customers.agg(F.sum("views").alias("views"), F.sum("orders").alias("orders"))
    active = F.when(F.col("views") + F.col("orders") > 0, F.col("customer_id"))
    counts = customers.groupBy(F.col("event_date").alias("date")).agg(F.count(active).alias("dau"), F.sum("views").alias("views"), F.sum("orders").alias("orders"))

    old = _latest_kpis(_state(spark, target, "kpis", applied)).select("date", *[F.col(c).alias(f"_{c}") for c in ("dau", "views", "orders", "revenue")])
    touched = counts.join(_revenue_changes(spark, target, applied, version), "date", "full").join(old, "date", "left")
    figure = lambda c: F.coalesce(c, f"_{c}", F.lit(0)).alias(c)
    revenue = F.coalesce("_revenue", F.lit(0)) + F.coalesce("change", F.lit(0))
    return touched.select("date", figure("dau"), figure("views"), figure("orders"), revenue.cast(m.MONEY).alias("revenue"))
