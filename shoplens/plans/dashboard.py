"""Dashboard jobs: active users, sales, conversion, popularity and city revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import dashboard as d
from shoplens.operators import sketches as k
from shoplens.operators.metrics import within
from shoplens.sources.sinks import read_parquet_or_empty, run_folder, write_partitioned
from shoplens.sources.store import Store


def active_users_by_period(spark: SparkSession, source: str) -> DataFrame:
    """Exact DAU, WAU (Monday weeks) and MAU for every period of the history."""
    return d.active_users_by_period(Store.read(spark, source))


def approx_active_users(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Estimated DAU, WAU and MAU (HyperLogLog++) for very long histories; not for alerting."""
    return d.active_users_by_period(Store.read(spark, source), approximate=True, rsd=rsd)


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Per day: DAU and distinct customers active over the trailing 7 and 30 days."""
    return d.rolling_active_users(Store.read(spark, source)).orderBy("date")


def sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Orders and revenue per day, week and month."""
    return d.sales_trend(Store.read(spark, source))


def conversion_trend(spark: SparkSession, source: str) -> DataFrame:
    """Views, orders and conversion rate per day, week and month."""
    return d.conversion_trend(Store.read(spark, source))


def category_popularity(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Views, units, orders, revenue and rank by units per product category."""
    return d.popularity(Store.read(spark, source), "category", start, end)


def brand_popularity(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Views, units, orders, revenue and rank by units per brand."""
    return d.popularity(Store.read(spark, source), "brand", start, end)


def product_popularity(spark: SparkSession, source: str, start=None, end=None) -> DataFrame:
    """Views, units, orders, revenue and rank by units per product."""
    return d.popularity(Store.read(spark, source), "product", start, end)


def revenue_by_city(spark: SparkSession, source: str) -> DataFrame:
    """Distinct buyers and revenue per customer city for each day, week and month."""
    return d.revenue_by_city(Store.read(spark, source))


def weekly_retention(spark: SparkSession, source: str) -> DataFrame:
    """Per Monday week: active customers and the share active again the next week."""
    return d.weekly_retention(Store.read(spark, source))


def revenue_cube(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, orders and buyers by month, city, category and brand, with all subtotals."""
    return d.revenue_cube(Store.read(spark, source))


def store_activity_sketches(spark: SparkSession, source: str, target: str, days=None) -> None:
    """Write a sketch of each day's active customers below ``target``, of all days or of ``days`` only, as after late rows."""
    store = Store.read(spark, source)
    if days:
        wanted = spark.createDataFrame([(day,) for day in days], "date DATE")
        store = within(store, wanted.agg(F.min("date").alias("first"), F.max("date").alias("last")))
    sketches = k.activity_sketches(store)
    write_partitioned(sketches.where(F.col("date").isin(list(days))) if days else sketches, f"{target}/activity_sketches", ("date",))


def _activity_sketches(spark: SparkSession, target: str) -> DataFrame:
    return read_parquet_or_empty(spark, f"{target}/activity_sketches", "customers BINARY, date DATE")


def active_users_of_ranges(spark: SparkSession, target: str, ranges: list[tuple] | None = None) -> DataFrame:
    """Estimated active customers of any ranges of days, from the sketches below ``target`` alone.

    By default, the ranges are the last 1, 3 and 12 months up to the end of each month.
    """
    sketches = _activity_sketches(spark, target)
    if ranges is None:
        first, last = sketches.agg(F.min("date"), F.max("date")).first()
        ranges = k.trailing_months(first, last, (1, 3, 12)) if first else []
    return k.active_users(sketches, spark.createDataFrame(ranges, "start_date DATE, end_date DATE"))


def active_users_of_months(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store the sketches of all days, and give the active customers of the last 1, 3 and 12 months at each month's end."""
    target = target or run_folder(spark, "sketches")
    store_activity_sketches(spark, source, target)
    return active_users_of_ranges(spark, target)


def active_users_any_range(spark: SparkSession, source: str, ranges: list[tuple] | None = None, target: str | None = None) -> DataFrame:
    """Store the sketches of all days, and estimate the active customers of ``ranges``, (first day, last day) each.

    By default, the ranges are all runs of successive calendar months of the history.
    """
    target = target or run_folder(spark, "sketches")
    store_activity_sketches(spark, source, target)
    if ranges is None:
        first, last = _activity_sketches(spark, target).agg(F.min("date"), F.max("date")).first()
        ranges = k.runs_of_months(first, last) if first else []
    return active_users_of_ranges(spark, target, ranges)
