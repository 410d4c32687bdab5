"""Forecasts beside what was sold afterwards."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import metrics as m
from shoplens.plans import behaviour
from shoplens.sources.store import Store


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_forecasts_are_no_worse_than_each_products_mean(spark, data_dir, sf):
    source = os.path.join(data_dir, sf)
    found = behaviour.forecast_demand(spark, source).toPandas()
    store = Store.read(spark, source)
    first = found.week_start.min()
    assert first.weekday() == 0 and len(found) == 4 * store["products"].select("id").distinct().count()
    assert found.units.between(0, float("inf"), inclusive="left").all()

    lines = m.order_lines(store).where("quantity > 0 and order_date is not null")
    sold = lines.groupBy("product_id", F.trunc("order_date", "week").alias("week_start")).agg(F.sum("quantity").alias("sold")).toPandas()
    past = sold[sold.week_start < first]
    weeks = (first - past.week_start.min()).days / 7
    both = found.merge(sold, "left", ["product_id", "week_start"]).fillna({"sold": 0})
    mean = both.product_id.map(past.groupby("product_id").sold.sum() / weeks).fillna(0)
    assert ((both.units - both.sold) ** 2).sum() <= 1.05 * ((mean - both.sold) ** 2).sum()
    before = past[past.week_start >= first - dt.timedelta(days=28)].sold.sum()
    assert before < 100 or before / 2 <= found.units.sum() <= 2 * before
    print(sf, "squared errors", ((both.units - both.sold) ** 2).sum(), "of the mean", ((mean - both.sold) ** 2).sum(), before, found.units.sum())


def test_a_shop_without_orders_expects_none(spark, data_dir, scratch):
    store = Store.read(spark, os.path.join(data_dir, "sf0.001"))
    for table in ("shop_orders", "order_items"):
        store.empty(table).write.parquet(f"{scratch}/{table}.parquet")
    for table in ("products", "product_views"):
        store[table].write.parquet(f"{scratch}/{table}.parquet")
    assert {r.units for r in behaviour.forecast_demand(spark, scratch).collect()} == {0.0}
