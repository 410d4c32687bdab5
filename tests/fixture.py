"""A hand-checked store: one week of June 2025 with boundary cases.

The names, e-mails and phone numbers are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.sources.store import SCHEMAS, Store


def ts(day: int, h: int = 0, m: int = 0, s: int = 0) -> dt.datetime:
    return dt.datetime(2025, 6, day, h, m, s)


def d(day: int) -> dt.date:
    return dt.date(2025, 6, day)


def store(spark, customers=None, views=None, items=None) -> Store:
    customers = customers or [
        (1, "Ann Example", "ann@example.test", "+1000001", "North"),
        (2, "Bob Example", "bob@example.test", "+1000002", "North"),
        (3, "Cid Example", "cid@example.test", "+1000003", "South"),
        (4, "Dee Example", "dee@example.test", "+1000004", "West"),
    ]
    views = views or [
        (1, 1, 1, ts(8, 23, 59, 59), d(8)),
        (2, 1, 1, ts(9), d(9)),
        (3, 1, 2, ts(9, 10), d(9)),
        (4, 2, 1, ts(9, 11), d(9)),
        (5, None, 3, ts(9, 12), d(9)),
        (6, 3, 3, ts(15, 23, 59, 59), d(15)),
    ]
    orders = [
        (1, 1, ts(9, 9), d(9)),
        (2, 3, ts(11, 12), d(11)),
        (3, 2, ts(15, 8), d(15)),
        (4, None, ts(15, 9), d(15)),
    ]
    items = items or [
        (1, 1, 1, 2, Decimal("90.00"), d(9)),
        (2, 1, 2, 1, Decimal("25.50"), d(9)),
        (3, 2, 3, 3, Decimal("10.00"), d(11)),
        (4, 4, 2, 1, Decimal("21.00"), d(15)),
    ]
    frames = {
        "customers": spark.createDataFrame(customers, SCHEMAS["customers"]),
        "brands": spark.createDataFrame([(1, "Acme"), (2, "Bolt")], SCHEMAS["brands"]),
        "categories": spark.createDataFrame([(1, "Mics"), (2, "Cables")], SCHEMAS["categories"]),
        "products": spark.createDataFrame(
            [
                (1, "Acme Mics one", 1, 1, Decimal("100.00")),
                (2, "Bolt Cables two", 2, 2, Decimal("25.50")),
                (3, "Acme thing three", None, 1, Decimal("10.00")),
            ],
            SCHEMAS["products"],
        ),
        "product_views": spark.createDataFrame(views, SCHEMAS["product_views"]),
        "shop_orders": spark.createDataFrame(orders, SCHEMAS["shop_orders"]),
        "order_items": spark.createDataFrame(items, SCHEMAS["order_items"]),
        "catalog_feed": spark.createDataFrame([], SCHEMAS["catalog_feed"]),
        "report_logs": spark.createDataFrame([], SCHEMAS["report_logs"]),
    }
    return Store.of(spark, **frames)


def week(spark):
    return spark.createDataFrame([(d(9), d(15))], "start_date DATE, end_date DATE")


def days(spark, first: int = 9, last: int = 15):
    return spark.createDataFrame([(d(k),) for k in range(first, last + 1)], "date DATE")


FLOORS = {"DAU": 2, "Conversion Rate": 25, "Orders": 1, "Revenue": 30}
