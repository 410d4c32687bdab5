"""Active users of any range, from stored sketches, beside exact counts."""

import collections
import datetime as dt
import os
import random

from pyspark.sql import functions as F

from shoplens.operators import metrics as m
from shoplens.operators import sketches
from shoplens.plans import dashboard
from shoplens.sources.store import Store

DAY = dt.date(2025, 9, 1)
RANGES = [(DAY, DAY), (DAY, DAY + dt.timedelta(days=16)), (dt.date(2025, 6, 1), dt.date(2026, 6, 30)), (dt.date(2020, 1, 1), dt.date(2020, 2, 1))]


def test_ranges_are_within_five_percent(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.01")
    dashboard.store_activity_sketches(spark, source, scratch)
    dashboard.store_activity_sketches(spark, source, scratch, [DAY])  # again, as after late rows
    activity = m.all_activity(Store.read(spark, source)).where("customer_id is not null").cache()
    found = {(r.start_date, r.end_date): r.active_users for r in dashboard.active_users_of_ranges(spark, scratch, RANGES).collect()}
    assert set(found) == set(RANGES)
    for first, last in RANGES:
        exact = activity.where(F.col("activity_date").between(first, last)).select("customer_id").distinct().count()
        assert abs(found[first, last] - exact) <= 0.05 * exact
    months = dashboard.active_users_of_ranges(spark, scratch).collect()
    assert len(months) == 13 + 11 + 2
    activity.unpersist()


def test_no_activity_gives_no_ranges(spark, data_dir, scratch):
    empty = Store.read(spark, os.path.join(data_dir, "sf0.001"))
    for table in ("product_views", "shop_orders"):
        empty.empty(table).write.parquet(f"{scratch}/shop/{table}.parquet")
    assert dashboard.active_users_of_months(spark, f"{scratch}/shop", f"{scratch}/out").count() == 0


def test_every_run_of_months_is_answered(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    activity = m.all_activity(Store.read(spark, source)).where("customer_id is not null").toPandas()
    found = dashboard.active_users_any_range(spark, source).collect()
    months = {(day.year, day.month) for day in activity.activity_date}
    assert len(found) == len(months) * (len(months) + 1) // 2
    for r in found:
        exact = activity[(activity.activity_date >= r.start_date) & (activity.activity_date <= r.end_date)].customer_id.nunique()
        assert abs(r.active_users - exact) <= 0.05 * exact


def test_most_viewed_products_keep_to_their_error(spark, monkeypatch):
    monkeypatch.setattr(sketches, "PRODUCTS_KEPT", 9)
    chance = random.Random(5)
    views = [(DAY + dt.timedelta(days=chance.randrange(12)), int(chance.paretovariate(0.7)) % 60) for _ in range(4000)]
    views += [(None, 1), (DAY, None)]
    df = spark.createDataFrame(views, "date DATE, product_id BIGINT")
    # Two summaries of a day, as from two batches.
    summaries = sketches.viewed_products(df.where("product_id % 2 = 0")).union(sketches.viewed_products(df.where("product_id % 2 = 1")))
    ranges = [(DAY, DAY), (DAY, DAY + dt.timedelta(days=11)), (DAY + dt.timedelta(days=3), DAY + dt.timedelta(days=7))]
    found = sketches.top_products(summaries, spark.createDataFrame(ranges, "start_date DATE, end_date DATE"), 8).collect()
    for first, last in ranges:
        exact = collections.Counter(product for day, product in views if day and product is not None and first <= day <= last)
        error = exact.total() / 10
        top = sorted((r for r in found if (r.start_date, r.end_date) == (first, last)), key=lambda r: r["rank"])
        assert [r["rank"] for r in top] == list(range(1, 9))
        assert all(exact[r.product_id] - error <= r.views <= exact[r.product_id] for r in top)
        assert [r.views for r in top] == sorted((r.views for r in top), reverse=True)
        others = set(exact) - {r.product_id for r in top}
        assert max(exact[p] for p in others) <= min(exact[r.product_id] for r in top) + 2 * error
