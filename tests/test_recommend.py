"""Recommendations on small rows, and beside what customers viewed afterwards."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import recommend as r
from shoplens.plans import behaviour
from shoplens.sources.store import Store

PAIRS = "customer_id long, product_id long, list string"


def test_customers_who_keep_to_a_category_get_more_of_it(spark):
    products = spark.createDataFrame([(i, str(i % 2)) for i in range(40)], "product_id long, list string")
    # Even customers view even products only, and odd ones odd products; the first few are the most popular.
    rows = [(c, i, str(i % 2)) for c in range(20) for i in range(c % 2, 40, 2) if i <= 2 * (c + 2)]
    viewed = spark.createDataFrame(rows, PAIRS)
    ordered = spark.createDataFrame([(4, i, "0") for i in range(0, 12, 2)], PAIRS)
    found = r.recommend_products(products, viewed, ordered, k=5).collect()
    assert all(row.product_id % 2 == row.customer_id % 2 for row in found) and len(found) == 100
    assert [row.product_id for row in sorted(found) if row.customer_id == 4] == [12, 14, 16, 18, 20]


def test_everything_but_what_was_ordered_is_recommended_if_products_are_few(spark):
    products = spark.createDataFrame([(i, "none") for i in range(4)], "product_id long, list string")
    viewed = spark.createDataFrame([(1, 0, "none"), (2, 3, "none")], PAIRS)
    ordered = spark.createDataFrame([(1, 3, "none"), (9, 1, "none")], PAIRS)
    found = sorted(tuple(row)[:3] for row in r.recommend_products(products, viewed, ordered).collect())
    assert found == [(1, 1, 0), (1, 2, 1), (1, 3, 2), (2, 1, 0), (2, 2, 3), (2, 3, 1), (2, 4, 2)]
    assert r.recommend_products(products, viewed.limit(0), ordered).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_lists_hit_as_many_customers_as_the_most_viewed_products(spark, data_dir, sf):
    source = os.path.join(data_dir, sf)
    store = Store.read(spark, source)
    found = behaviour.recommend_products(spark, source).cache()
    views = store["product_views"].where("view_timestamp is not null")
    as_of = F.date_sub(F.lit(views.agg(F.max("view_timestamp")).first()[0]), 27)
    later = views.where(F.col("view_timestamp") >= as_of).select("customer_id", "product_id")
    before = views.where(F.col("view_timestamp") < as_of).join(store["products"].select(F.col("id").alias("product_id")), "product_id")
    top = before.groupBy("product_id").agg(F.count_distinct("id").alias("n")).orderBy(F.desc("n"), "product_id").limit(10)
    hit = lambda lists: lists.join(later, ["customer_id", "product_id"]).select("customer_id").distinct().count()
    plain = found.select("customer_id").distinct().crossJoin(top.select("product_id"))
    assert hit(found) >= 0.9 * hit(plain) > 0
