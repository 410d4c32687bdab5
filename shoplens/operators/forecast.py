"""How much of each product will sell in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.metrics import order_line_facts
from shoplens.sources.store import Store

#: Weeks after which a past week counts half.
HALF_LIFE = 26
#: Weeks of average sales that every product starts with, so that a few lucky sales don't promise many more.
PRIOR_WEEKS = 4
#: Weeks that set the level of all sales together.
RECENT_WEEKS = 8


def past_sales(store: Store, first_week: dt.date) -> DataFrame:
    """Per product sold before the Monday ``first_week``: ``weighted`` and ``recent`` units, and how many ``weeks`` ago it first sold."""
    lines = order_line_facts(store).where(F.col("order_date") < F.lit(first_week)).where("quantity > 0")
    age = F.ceil(F.date_diff(F.lit(first_week), "order_date") / 7)  # 1 for the week before
    units = F.col("quantity").cast("double")
    return lines.groupBy("product_id").agg(
        F.sum(units * F.pow(F.lit(0.5), age / HALF_LIFE)).alias("weighted"),
        F.sum(F.when(age <= RECENT_WEEKS, F.col("quantity")).otherwise(0)).alias("recent"),
        F.max(age).alias("weeks"),
    )


def forecast_demand(products: DataFrame, sales: DataFrame, first_week: dt.date, weeks: int = 4) -> DataFrame:
    """``(product_id, week_start, units)`` for every product and each of ``weeks`` weeks from ``first_week`` on.

    A product's share comes from all its past weeks, late ones counting more, and is
    drawn towards the average product.  The recent weeks of all products together
    set the level.  ``sales`` is what ``past_sales`` returns.
    """
    products = products.select(F.col("id").alias("product_id")).dropna().distinct()
    weighted, recent, history = sales.agg(F.sum("weighted"), F.sum("recent"), F.max("weeks")).first()
    if weighted:
        weights = sum(0.5 ** (age / HALF_LIFE) for age in range(1, history + 1))
        average = weighted / weights / products.count()
        level = recent / min(RECENT_WEEKS, history) / (weighted / weights)
        own = F.coalesce("weighted", F.lit(0.0))
        units = (own + PRIOR_WEEKS * average) / (weights + PRIOR_WEEKS) * level
    else:
        units = F.lit(0.0)
    starts = F.array(*[F.lit(first_week + dt.timedelta(days=7 * i)) for i in range(weeks)])
    return products.join(sales, "product_id", "left").select("product_id", F.explode(starts).alias("week_start"), units.alias("units"))
