"""Streamed events are stored once, so the KPIs count them without comparing ids."""

import datetime as dt
import re

from shoplens.operators import metrics as m
from shoplens.sources.store import SCHEMAS
from shoplens.streaming import pipeline


def test_copies_count_once_and_only_sums_are_shuffled(spark, scratch, monkeypatch):
    monkeypatch.setattr(pipeline, "ROWS_PER_TASK", 2)  # several tasks write the day
    empty = [spark.createDataFrame([], SCHEMAS[t]) for t in ("products", "customers")]
    stream = pipeline.StreamStore(spark, scratch, *empty, outputs=("kpis",))
    at = dt.datetime(2026, 1, 1, 12)
    view = lambda i: ("product_views", i, i % 3, 1, None, None, None, at, at.date())
    order = ("shop_orders", 1, 7, None, None, None, None, at, at.date())
    stream.process(spark.createDataFrame([view(i) for i in (*range(6), *range(6))] + [order, order], pipeline.ENVELOPE), 0)
    stream.process(spark.createDataFrame([view(5), view(6), order], pipeline.ENVELOPE), 1)

    assert sorted(r.id for r in stream.stored("product_views").select("id").collect()) == list(range(7))
    assert [r[:4] for r in pipeline.daily_kpis_table(spark, scratch).collect()] == [(at.date(), 4, 7, 1)]
    facts = m.daily_facts(stream.store_for([at.date()]), stored_once=True)
    exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", facts._jdf.queryExecution().executedPlan().toString())
    assert exchanges and not any(re.search(r"\b(id|view|order)#", keys) for keys in exchanges)
