"""Which products each customer is most likely to look at next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.keys import assign_keys
from shoplens.operators.metrics import order_events, view_events
from shoplens.sources.store import Store

#: The list of products of all categories, beside one list for each category.
ALL = "all"


def products_by_list(store: Store) -> DataFrame:
    """Known products with the ``list`` of their category; those without a category share one."""
    category = F.coalesce(F.col("category_id").cast("string"), F.lit("none"))
    return store["products"].where("id is not null").select(F.col("id").alias("product_id"), category.alias("list"))


def viewed_products(store: Store, as_of: dt.date) -> DataFrame:
    """``(customer_id, product_id, list)``: known products that each known customer viewed before ``as_of``, once each."""
    views = view_events(store).where(F.col("date") < F.lit(as_of)).select("customer_id", "product_id").distinct()
    customers = store["customers"].select(F.col("id").alias("customer_id"))
    return views.join(customers, "customer_id", "left_semi").join(products_by_list(store), "product_id")


def ordered_products(store: Store, as_of: dt.date) -> DataFrame:
    """``(customer_id, product_id, list)``: known products that each customer ordered before ``as_of``, once each."""
    orders = order_events(store).where(F.col("date") < F.lit(as_of)).where("customer_id is not null")
    orders = orders.select(F.col("id").alias("order_id"), "customer_id")
    ordered = store["order_items"].select("order_id", "product_id").join(orders, "order_id").select("customer_id", "product_id").distinct()
    return ordered.join(products_by_list(store), "product_id")


def category_loyalty(by_list: DataFrame, shares: DataFrame) -> float:
    """How much customers keep to their categories: 0 if all choose like the average customer, 1 if each has only one.

    Compares how often two products of one customer share a category with how
    often two products of different customers do.
    """
    customers = by_list.groupBy("customer_id").agg(F.sum("viewed").alias("n"), F.sum(F.col("viewed") * (F.col("viewed") - 1)).alias("same"))
    own = customers.where("n > 1").agg(F.avg(F.col("same") / (F.col("n") * (F.col("n") - 1)))).first()[0]
    average = shares.agg(F.sum(F.col("share") * F.col("share"))).first()[0]
    if own is None or average >= 1:
        return 0.0
    # Rounded, as sums in another order differ in their last digits.
    return round(min(max((own - average) / (1 - average), 0.0), 1.0), 4)


def recommend_products(products: DataFrame, viewed: DataFrame, ordered: DataFrame, k: int = 10) -> DataFrame:
    """``(customer_id, rank, product_id, score)``: for each customer in ``viewed`` the ``k`` likeliest products not in ``ordered``.

    A product's score is its share of all views, raised in categories that the
    customer prefers and lowered in others.  The more the customer has viewed, and
    the more customers in general keep to categories, the more their own choice
    counts.  Ties go to the lower id.

    No customer meets all products.  Within a category the order is the same for
    everybody, so the first ``k`` of each category viewed suffice, plus as many as
    the customer ordered there.  For all other categories, the first ones overall do.
    """
    by_list = viewed.groupBy("customer_id", "list").agg(F.count("*").alias("viewed"))
    views = viewed.count()
    shares = by_list.groupBy("list").agg((F.sum("viewed") / views).alias("share"))
    loyalty = category_loyalty(by_list, shares)

    popular = viewed.groupBy("product_id").agg(F.count("*").alias("viewers"))
    popular = products.join(popular, "product_id", "left").na.fill(0, ["viewers"])
    best = Window.partitionBy("list").orderBy(F.desc("viewers"), "product_id")
    of_category = popular.withColumn("place", F.row_number().over(best).cast("long"))
    of_all = assign_keys(popular.withColumn("list", F.lit(ALL)), [F.desc("viewers"), F.col("product_id")], 0, "place")
    places = of_category.unionByName(of_all.select(of_category.columns))

    # Each list that a customer needs, how far down, and what its products' shares are multiplied by.
    skipped = ordered.union(ordered.withColumn("list", F.lit(ALL))).groupBy("customer_id", "list").agg(F.count("*").alias("skipped"))
    total = by_list.groupBy("customer_id").agg(F.sum("viewed").alias("total"))
    own_weight = F.col("total") * loyalty / (F.col("total") * loyalty + 1 - loyalty)
    liked = by_list.join(total, "customer_id").join(shares, "list")
    liked = liked.select("customer_id", "list", (1 - own_weight + own_weight * F.col("viewed") / F.col("total") / F.col("share")).alias("factor"))
    needed = liked.union(total.select("customer_id", F.lit(ALL), 1 - own_weight)).join(skipped, ["customer_id", "list"], "left")
    depth = F.coalesce("skipped", F.lit(0)) + k
    needed = needed.select("customer_id", "list", "factor", F.explode(F.sequence(F.lit(1).cast("long"), depth)).alias("place"))

    found = needed.join(places, ["list", "place"]).select("customer_id", "product_id", (F.col("viewers") / views * F.col("factor")).alias("score"))
    # A product of a category viewed may also be on the list of all, with a lower score.
    found = found.groupBy("customer_id", "product_id").agg(F.max("score").alias("score"))
    found = found.join(ordered, ["customer_id", "product_id"], "left_anti")
    first = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("customer_id", "rank", "product_id", "score")
