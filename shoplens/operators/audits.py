"""Audits of the raw load batches: replayed rows, late rows, city spellings,
orders without lines and lines without a paid price."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators import metrics as m
from shoplens.sources.store import Store

REPLAYABLE = ("product_views", "shop_orders", "order_items", "catalog_feed", "report_logs")
MONEY = m.MONEY


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once."""
    return df.dropDuplicates()


def late_arrivals(store: Store) -> DataFrame:
    """Per table and event day: rows, on-time, late and early rows, and the largest delay."""
    parts = []
    for table, ts in (("product_views", "view_timestamp"), ("shop_orders", "order_timestamp")):
        rows = distinct_rows(store[table]).where(F.col(ts).isNotNull())
        event = F.to_date(ts)
        parts.append(
            rows.groupBy(event.alias("event_date")).agg(
                F.count("*").alias("rows"),
                F.count(F.when(F.col("load_date") == event, 1)).alias("on_time"),
                F.count(F.when(F.col("load_date") > event, 1)).alias("late"),
                F.count(F.when(F.col("load_date") < event, 1)).alias("early"),
                F.greatest(F.max(F.datediff("load_date", event)), F.lit(0)).cast("int").alias("max_delay_days"),
            ).select(F.lit(table).alias("table_name"), "*")
        )
    return parts[0].unionByName(parts[1])


def city_normal_form(city: Column) -> Column:
    """The normal form of a city name: NFC, stripped of surrounding white space,
    lower case.  Spark has no built-in Unicode normalisation, so this is a small
    vectorised Python step; it is defined here so that it travels to the
    workers with the task instead of being imported there."""

    def normal_forms(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())

    return F.pandas_udf(normal_forms, "string")(city)


def city_name_variants(store: Store) -> DataFrame:
    """Stored city values that share a normal form with another stored value.

    Only the distinct stored values (a handful per real city) go through the
    Python normaliser; customers are counted per value with built-ins first.
    """
    per_value = (
        store["customers"]
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count_distinct("id").alias("customers"))
    )
    normal = per_value.withColumn("normal_form", city_normal_form(F.col("city")))
    shared = normal.groupBy("normal_form").agg(F.count("*").alias("_values")).where(F.col("_values") > 1)
    return normal.join(shared.select("normal_form"), "normal_form").select(
        "city", "normal_form", F.col("customers").cast("bigint")
    )


def orders_without_items(store: Store) -> DataFrame:
    """Distinct orders that no order line refers to."""
    orders = store["shop_orders"].dropDuplicates(["id"])
    referenced = store["order_items"].where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("id")).distinct()
    return orders.join(referenced, "id", "left_anti").select(
        F.col("id").alias("order_id"), "customer_id", "order_timestamp", "load_date"
    )


def fill_purchase_prices(store: Store) -> DataFrame:
    """The paid price of every distinct line, taking the catalogue price where it is missing."""
    items = store["order_items"].select("id", "product_id", "price_at_purchase").dropDuplicates(["id"])
    products = store["products"].select(F.col("id").alias("product_id"), F.col("price").alias("catalog_price"))
    joined = items.join(products, "product_id", "left")
    filled = F.col("price_at_purchase").isNull() & F.col("catalog_price").isNotNull()
    return joined.select(
        F.col("id").alias("item_id"),
        F.coalesce("price_at_purchase", "catalog_price").cast("decimal(10,2)").alias("price_at_purchase"),
        filled.alias("filled"),
    )


def price_gap_by_day(store: Store) -> DataFrame:
    """Per order day: lines, unpriced lines, and revenue at catalogue and at paid prices."""
    lines = m.order_line_facts(store).where(F.col("order_date").isNotNull())
    catalog = F.col("catalog_price") * F.col("quantity")
    paid = F.col("price_at_purchase") * F.col("quantity")
    priced = F.col("price_at_purchase").isNotNull()

    def total(x):
        return F.coalesce(F.sum(x), F.lit(0)).cast(MONEY)

    return lines.groupBy("order_date").agg(
        F.count("*").cast("bigint").alias("lines"),
        F.count(F.when(~priced, 1)).cast("bigint").alias("unpriced_lines"),
        total(catalog).alias("catalog_revenue"),
        total(F.when(priced, catalog)).alias("catalog_revenue_priced"),
        total(paid).alias("paid_revenue"),
    )
