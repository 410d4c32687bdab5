"""Sampling jobs: weighted labels and repeatable samples of customers and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import metrics as m
from shoplens.operators import sampling as s
from shoplens.operators.spreading import spread
from shoplens.sources.store import Store

# Default labels and weights: the shares of the shop's five customer cities.
DEFAULT_LABELS = (("A", 0.35), ("B", 0.25), ("C", 0.16), ("D", 0.14), ("E", 0.10))


def assign_weighted_labels(spark: SparkSession, source: str, labels=DEFAULT_LABELS, seed: int = 42) -> DataFrame:
    """A label per customer, drawn in proportion to the weights and repeatable."""
    customers = Store.read(spark, source)["customers"].select("id").distinct()
    return s.assign_weighted(customers, F.col("id"), list(labels), seed).select("id", "label")


def sample_customers_exact(spark: SparkSession, source: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Exactly ``n`` customers without replacement (default 2% of them, rounded down)."""
    customers = Store.read(spark, source)["customers"].select("id").distinct()
    if n is None:
        n = s.share(customers.count(), 0.02)
    return s.sample_exact(customers, F.col("id"), "id", n, seed).select("id", "u")


def sample_views_per_customer(spark: SparkSession, source: str, k: int = 3, seed: int = 42) -> DataFrame:
    """At most ``k`` views per customer and day, chosen repeatably at random."""
    store = Store.read(spark, source)
    rows = store["product_views"].count()
    views = m.view_events(store).select(F.col("id").alias("view_id"), "customer_id", F.col("date").alias("view_date"))
    views = spread(views, rows, "view_id").dropDuplicates(["view_id"])
    picked = s.sample_per_group(views, ["customer_id", "view_date"], F.col("view_id"), "view_id", k, seed, rows=rows)
    return picked.select("view_id", "customer_id", "view_date", F.col("pick").cast("int"))


def sample_fraction(spark: SparkSession, source: str, p: float = 0.05, seed: int = 42) -> DataFrame:
    """Each known customer's active day kept with probability ``p``, repeatably."""
    pairs = m.all_activity(Store.read(spark, source)).where(F.col("customer_id").isNotNull())
    key = F.concat_ws(":", F.col("customer_id").cast("string"), F.date_format("activity_date", "yyyy-MM-dd"))
    return s.sample_fraction(pairs, key, p, seed).select("customer_id", "activity_date", "u")
