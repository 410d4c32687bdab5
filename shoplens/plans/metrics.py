"""Metric jobs over a store folder: activity, order lines, daily and weekly figures.

Each job takes a SparkSession and the folder holding the shop's Parquet
tables, and returns a lazy DataFrame.  Optional arguments narrow the days or
periods; the defaults cover the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import metrics as m
from shoplens.sources.store import Store


def _periods(spark: SparkSession, periods) -> DataFrame | None:
    """Periods as a DataFrame, from a DataFrame or a list of ``(start, end)`` dates."""
    if periods is None or isinstance(periods, DataFrame):
        return periods
    return spark.createDataFrame(list(periods), "start_date DATE, end_date DATE")


def _days(spark: SparkSession, days) -> DataFrame | None:
    if days is None or isinstance(days, DataFrame):
        return days
    return spark.createDataFrame([(d,) for d in days], "date DATE")


def all_activity(spark: SparkSession, source: str) -> DataFrame:
    """Distinct (customer, day) pairs with any view or order; the base of DAU/WAU/MAU."""
    return m.all_activity(Store.read(spark, source))


def latest_activity_date(spark: SparkSession, source: str) -> DataFrame:
    """The newest day with any view or order: the anchor of the default weekly report."""
    return m.latest_activity_date(Store.read(spark, source))


def order_lines(spark: SparkSession, source: str, price: str = "catalog") -> DataFrame:
    """Order lines with order, customer, product, category, brand and amount."""
    return m.order_lines(Store.read(spark, source), price)


def daily_kpis(spark: SparkSession, source: str, days=None) -> DataFrame:
    """DAU, views, orders, conversion rate and revenue for every day of the range."""
    return m.daily_kpis(Store.read(spark, source), _days(spark, days)).orderBy("date")


def weekly_summary(spark: SparkSession, source: str, periods=None) -> DataFrame:
    """WAU, previous WAU, week-over-week change and revenue per seven-day period."""
    return m.weekly_summary(Store.read(spark, source), _periods(spark, periods))


def weekly_series(spark: SparkSession, source: str, periods=None) -> DataFrame:
    """Zero-filled daily orders, revenue and DAU behind the weekly report charts."""
    series = m.weekly_series(Store.read(spark, source), _periods(spark, periods))
    return series.orderBy("start_date", "end_date", "date")


def city_stats(spark: SparkSession, source: str, periods=None) -> DataFrame:
    """Distinct buyers and revenue per period and customer city."""
    cities = m.city_stats(Store.read(spark, source), _periods(spark, periods))
    # Cities by revenue, largest first; the city name settles ties.
    return cities.orderBy("start_date", "end_date", F.desc_nulls_last("revenue"), "city")


def late_row_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Days whose KPIs changed after late rows arrived: first-known against final values."""
    # A day without any row is the same in both, so only days with rows are compared.
    facts = m.first_and_final_facts(Store.read(spark, source))
    cols = ("dau", "views", "orders", "revenue")
    changed = " or ".join(f"{c}_first != {c}_final" for c in cols)
    return facts.where(changed).select("date", *[f"{c}_{k}" for c in cols for k in ("first", "final")])
