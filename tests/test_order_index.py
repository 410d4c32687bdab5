"""Lines find their orders' dates without a look at the history."""

import datetime as dt

from shoplens.sources.store import SCHEMAS
from shoplens.streaming import pipeline


def test_files_read_for_lines_do_not_grow_with_history(spark, scratch, monkeypatch):
    monkeypatch.setattr(pipeline, "ORDERS_PER_FOLDER", 10)
    empty = [spark.createDataFrame([], SCHEMAS[t]) for t in ("products", "customers")]
    stream = pipeline.StreamStore(spark, scratch, *empty, outputs=())
    day, read = dt.datetime(2026, 1, 1), []
    for batch in range(4):
        loaded = (day + dt.timedelta(days=batch)).date()
        ids = range(batch * 10, batch * 10 + 10)
        orders = [("shop_orders", i, 1, None, None, None, None, day + dt.timedelta(days=batch), loaded) for i in ids]
        # Each order's line comes with it; the last line's order comes a batch later, and one order never does.
        lines = [("order_items", i, None, 1, i + 1, 1, None, None, loaded) for i in ids] + [("order_items", 1000 + batch, None, 1, 10**12, 1, None, None, loaded)]
        rows = spark.createDataFrame(orders + lines, pipeline.ENVELOPE)
        stream.process(rows, batch)
        if batch == 2:
            stream.process(rows, batch)  # replayed after a stop
        new = spark.createDataFrame([(i + 1,) for i in ids[:-1]], "order_id BIGINT")
        read.append(len(stream.order_dates(new).inputFiles()))
    assert read == [1] * 4
    stored = stream.stored("order_items").select("order_id", "event_date").collect()
    assert {(r.order_id, r.event_date) for r in stored} == {(i, (day + dt.timedelta(days=i // 10)).date()) for i in range(1, 40)}
    assert len(stored) == 39
    assert stream.undated_items().count() == 5
