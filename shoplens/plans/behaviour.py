"""Jobs on how customers shop, over a store folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import behaviour as b
from shoplens.operators import forecast as f
from shoplens.operators import metrics as m
from shoplens.operators import recommend as r
from shoplens.sources.sinks import run_folder
from shoplens.sources.store import Store


def basket_size(spark: SparkSession, source: str) -> DataFrame:
    """Distribution of lines and units per order, for each week."""
    return b.basket_size(Store.read(spark, source))


def bought_together(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """The ``k`` products most often bought in the same order as each product, for cross-selling."""
    return b.bought_together(Store.read(spark, source), k)


def customer_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every buyer's recency, frequency and revenue with their scores, to pick customers for campaigns."""
    path = f"{run_folder(spark, 'buyers')}/rows"
    b.buyers(Store.read(spark, source)).write.parquet(path)
    return b.customer_scores(spark.read.parquet(path))


def product_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Products that are looked at, and how often the same customer buys them that day."""
    return b.product_funnel(Store.read(spark, source))


def visit_conversion(spark: SparkSession, source: str, gap_minutes: int = 30) -> DataFrame:
    """Visits per day and the share that led to an order."""
    return b.visit_conversion(Store.read(spark, source), gap_minutes)


def kpi_anomalies(spark: SparkSession, source: str, window: int = 28, factor: float = 3.0) -> DataFrame:
    """Days on which a KPI left its own recent range, for shops that the fixed alert floors don't fit."""
    return b.kpi_anomalies(m.daily_kpis(Store.read(spark, source)), window, factor)


def kpi_shifts(spark: SparkSession, source: str, weeks: int = 4, factor: float = 1.0) -> DataFrame:
    """Days since which a KPI has stayed at a new level, unlike single odd days and the usual weekly pattern."""
    return b.kpi_shifts(m.daily_kpis(Store.read(spark, source)), weeks, factor)


def conversion_by_channel(spark: SparkSession, source: str, hours: int = 24) -> DataFrame:
    """Daily views, orders, conversion and revenue of each traffic source, to judge what brings buyers."""
    return b.conversion_by_channel(Store.read(spark, source), hours)


def view_to_purchase(spark: SparkSession, source: str) -> DataFrame:
    """How long before ordering a product customers last looked at it, for each order line."""
    return b.view_to_purchase(Store.read(spark, source))


def cohort_revenue(spark: SparkSession, source: str) -> DataFrame:
    """What the customers won in each month have spent since, to judge what a new customer is worth."""
    return b.cohort_revenue(Store.read(spark, source))


def revenue_change_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Why each category's revenue changed from one week to the next: prices, volume or mix."""
    path = f"{run_folder(spark, 'weekly-products')}/rows"
    b.weekly_products(Store.read(spark, source)).write.parquet(path)
    return b.revenue_change_drivers(spark.read.parquet(path))


def forecast_demand(spark: SparkSession, source: str, first_week: dt.date | None = None, weeks: int = 4) -> DataFrame:
    """Units of each product expected in each of ``weeks`` weeks from the Monday ``first_week`` on, for restocking.

    By default, these are the last ``weeks`` whole weeks of the history, so that
    forecasts can be compared with what followed.
    """
    store = Store.read(spark, source)
    if first_week is None:
        latest = m.latest_activity_date(store).first()["latest_date"] or dt.date.today()
        following = latest + dt.timedelta(days=1)
        first_week = following - dt.timedelta(days=following.weekday() + 7 * weeks)
    path = f"{run_folder(spark, 'past-sales')}/rows"
    f.past_sales(store, first_week).write.parquet(path)
    return f.forecast_demand(store["products"], spark.read.parquet(path), first_week, weeks)


def recommend_products(spark: SparkSession, source: str, k: int = 10, as_of: dt.date | None = None) -> DataFrame:
    """The ``k`` products that each customer is most likely to look at next, for personal pages and mails.

    Only what happened before ``as_of`` counts.  By default, this leaves out the
    last four weeks, so that the lists can be compared with what followed.
    """
    store = Store.read(spark, source)
    if as_of is None:
        as_of = (m.latest_activity_date(store).first()["latest_date"] or dt.date.today()) - dt.timedelta(days=27)
    path = run_folder(spark, "interests")
    r.viewed_products(store, as_of).write.parquet(f"{path}/viewed")
    r.ordered_products(store, as_of).write.parquet(f"{path}/ordered")
    return r.recommend_products(r.products_by_list(store), spark.read.parquet(f"{path}/viewed"), spark.read.parquet(f"{path}/ordered"), k)
