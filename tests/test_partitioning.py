"""Ids and samples must not depend on how rows are partitioned."""

import os

from pyspark.sql import functions as F

from shoplens.operators import sampling
from shoplens.operators.keys import assign_keys
from shoplens.sources.store import Store


def _ids(df):
    return sorted(tuple(r) for r in df.collect())


def test_assign_keys_ignores_partitioning(spark, data_dir):
    orders = Store.read(spark, os.path.join(data_dir, "odd"))["shop_orders"].dropDuplicates(["id"])
    order = [F.col("order_timestamp").asc_nulls_last(), F.col("id")]
    results = []
    for parts, buckets in ((1, 1), (7, 5), (3, 16)):
        numbered = assign_keys(orders.repartition(parts), order, 1000, "new_id", buckets)
        results.append(_ids(numbered.select("id", "new_id")))
    assert results[0] == results[1] == results[2]
    ids = [r[1] for r in results[0]]
    assert sorted(ids) == list(range(1001, 1001 + len(ids)))
    by_time = orders.orderBy(*order).select("id").collect()
    mapping = dict(results[0])
    assert [mapping[r["id"]] for r in by_time] == list(range(1001, 1001 + len(ids)))


def test_samples_ignore_partitioning(spark, data_dir):
    views = Store.read(spark, os.path.join(data_dir, "odd"))["product_views"].where("view_timestamp IS NOT NULL")
    views = views.dropDuplicates(["id"]).select("id", "customer_id", F.to_date("view_timestamp").alias("d"))
    a = sampling.sample_per_group(views.repartition(1), ["customer_id", "d"], F.col("id"), "id", 3)
    b = sampling.sample_per_group(views.repartition(9), ["customer_id", "d"], F.col("id"), "id", 3, salts=4)
    assert _ids(a.select("id", "pick")) == _ids(b.select("id", "pick"))
    c = sampling.sample_exact(views.repartition(1), F.col("id"), "id", 500)
    e = sampling.sample_exact(views.repartition(5), F.col("id"), "id", 500, buckets=64)
    assert _ids(c.select("id")) == _ids(e.select("id")) and c.count() == 500


def test_per_group_sample_equals_brute_force(spark, data_dir):
    views = Store.read(spark, os.path.join(data_dir, "odd"))["product_views"].where("view_timestamp IS NOT NULL")
    views = views.dropDuplicates(["id"]).select("id", "customer_id", F.to_date("view_timestamp").alias("d"))
    picked = sampling.sample_per_group(views, ["customer_id", "d"], F.col("id"), "id", 2)
    rows = [(r["id"], r["customer_id"], r["d"], r["u"]) for r in views.withColumn("u", sampling.uniform(42, "per_group", F.col("id"))).collect()]
    groups = {}
    for rid, cust, day, u in rows:
        groups.setdefault((cust, day), []).append((u, rid))
    expected = sorted(rid for g in groups.values() for _, rid in sorted(g)[:2])
    assert sorted(r["id"] for r in picked.collect()) == expected
