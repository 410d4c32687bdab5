"""Physical plans keep the properties that matter at scale."""

import contextlib
import datetime as dt
import io
import os
import re

from shoplens.operators import spreading
from shoplens.plans import metrics, sampling
from shoplens.sources.store import Store


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_daily_kpis_reads_only_needed_columns(spark, data_dir):
    plan = _plan(metrics.daily_kpis(spark, os.path.join(data_dir, "sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert schemas
    views = [s for s in schemas if "view_timestamp" in s]
    assert views and all("product_id" not in s and "load_date" not in s for s in views)
    assert all("full_name" not in s and "email" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(view_timestamp)]" in plan


def test_requested_days_are_filters_of_the_scans(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    day = dt.date(2025, 9, 1)
    for df in (metrics.daily_kpis(spark, folder, [day]), metrics.weekly_summary(spark, folder, [(day, day)])):
        pushed = re.findall(r"PushedFilters: \[(.*?)\]\n", _plan(df))
        for column in ("view_timestamp", "order_timestamp"):
            own = [p for p in pushed if column in p]
            assert own and all(f"GreaterThanOrEqual({column}" in p and f"LessThan({column}" in p for p in own)


def test_order_lines_shuffle_each_side_once_without_broadcast(spark, data_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(metrics.order_lines(spark, os.path.join(data_dir, "sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    physical = plan.split("\n\n(1)")[0]
    # items by order id, orders by id, then lines and products by product id
    assert len(re.findall(r"Exchange \(", physical)) == 4
    assert "SortMergeJoin Inner" in physical


def test_tasks_get_no_more_views_when_there_are_more(spark, data_dir, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    folder = os.path.join(data_dir, "sf0.01")
    least = Store.read(spark, folder)["product_views"].count() // 1000
    for job, key in ((metrics.late_row_restatements, "customer_id"), (sampling.sample_views_per_customer, "")):
        shuffles = re.findall(r"hashpartitioning\((.*), (\d+)\)", _plan(job(spark, folder)))
        sizes = [int(count) for keys, count in shuffles if key in keys]
        assert sizes and min(sizes) >= least > 8
