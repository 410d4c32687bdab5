"""Jobs that write must change nothing when run again."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.operators import catalog
from shoplens.plans import  reporting
from shoplens.plans.reporting import read_reports, store_reports
from shoplens.sources.store import  Store
from tests.fixture import store as fixture_store
from tests.fixture import d, ts, week

NOW = dt.datetime(2026, 7, 1, 12, 0, 0)


def test_report_log_second_run_appends_nothing(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    log = os.path.join(scratch, "report_logs")
    ends = [dt.date(2025, 6, 15), dt.date(2025, 6, 22)]
    first = reporting.write_report_log(spark, folder, ends, log, "/reports", NOW).collect()
    second = reporting.write_report_log(spark, folder, ends, log, "/reports", NOW).collect()
    assert second == []
    largest = Store.read(spark, folder)["report_logs"].agg(F.max("id")).first()[0]
    assert all(r["id"] > largest for r in first)
    assert all(r["file_path"] == f"/reports/{r['start_date']}_to_{r['end_date']}" for r in first)


def test_new_names_applied_then_none_left(spark, data_dir):
    store = Store.read(spark, os.path.join(data_dir, "sf0.01"))
    added = catalog.insert_missing_names(store["catalog_feed"], store["brands"], store["categories"])
    brands = store["brands"].unionByName(added.where("dimension = 'brand'").select("id", "name"))
    categories = store["categories"].unionByName(added.where("dimension = 'category'").select("id", "name"))
    assert added.count() > 0
    assert catalog.insert_missing_names(store["catalog_feed"], brands, categories).count() == 0


def test_late_rows_count_in_no_part_of_the_weeks_report(spark, scratch):
    late = [(1, 1, 1, 2, None, d(9)), (2, 1, 2, 1, None, d(9)), (3, 2, 3, 3, None, d(11)), (4, 4, 2, 1, None, d(15)), (5, 2, 1, 1, None, d(17))]
    s = fixture_store(spark, items=late)
    store_reports(spark, s, week(spark), f"{scratch}/then", as_of_end=True)
    summary, series, cities = read_reports(spark, f"{scratch}/then")
    revenue = summary.first()["total_revenue"]
    assert revenue == series.agg(F.sum("revenue")).first()[0] == Decimal("281.00")
    assert cities.agg(F.sum("revenue")).first()[0] == Decimal("255.50")  # without the guest's order
    assert series.agg(F.sum("orders"), F.sum("dau")).first() == (4, 5)
    store_reports(spark, s, week(spark), f"{scratch}/now")
    assert read_reports(spark, f"{scratch}/now")[1].agg(F.sum("revenue")).first()[0] == Decimal("381.00")


def test_report_rerun_replaces_cities_even_when_none(spark, scratch):
    target = os.path.join(scratch, "reports")
    s = fixture_store(spark)
    store_reports(spark, s, week(spark), target)
    _, _, cities = read_reports(spark, target)
    assert cities.count() == 2
    no_customers = s.replace(customers=s["customers"].where("id < 0"))
    store_reports(spark, no_customers, week(spark), target)
    summary, series, cities = read_reports(spark, target)
    assert (summary.count(), series.count(), cities.count()) == (1, 7, 0)


def test_gate_passes_a_clean_store_and_stops_a_broken_one(spark, data_dir, scratch):
    from shoplens.plans.quality import StoreRuleViolation, gate

    gate(spark, fixture_store(spark), os.path.join(scratch, "clean"))
    broken = Store.read(spark, os.path.join(data_dir, "sf0.001"))
    path = os.path.join(scratch, "broken")
    try:
        gate(spark, broken, path)
    except StoreRuleViolation as err:
        assert err.path == path
        assert spark.read.parquet(path).count() > 0
    else:
        raise AssertionError("a store with broken rules passed the gate")
