"""Metrics, alerts, reports and rules on the hand-checked week."""

from decimal import Decimal

from shoplens.operators import dashboard, metrics, quality
from tests.fixture import d, days, store, week


def _key(row):
    return tuple((v is not None, v) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)


def test_activity_and_latest_date(spark):
    s = store(spark)
    assert metrics.all_activity(s).count() == 8
    assert metrics.latest_activity_date(s).first()["latest_date"] == d(15)


def test_weekly_summary_and_cities(spark):
    s = store(spark)
    summary = metrics.weekly_summary(s, week(spark)).first()
    assert (summary["wau"], summary["previous_wau"]) == (3, 1)
    assert summary["change_label"] == "↑ 200.0%"
    assert summary["total_revenue"] == Decimal("281.00")
    paid = metrics.order_lines(s, "purchase").agg({"amount": "sum"}).first()[0]
    assert paid == Decimal("256.50")
    cities = rows(metrics.city_stats(s, week(spark)), "city", "active_users", "revenue")
    assert cities == [("North", 1, Decimal("225.50")), ("South", 1, Decimal("30.00"))]


def test_series_is_zero_filled(spark):
    series = metrics.weekly_series(store(spark), week(spark))
    assert series.count() == 7
    assert rows(series.where("date = DATE'2025-06-12'"), "orders", "revenue", "dau") == [(0, Decimal("0.00"), 0)]


def test_rolling_seven_days(spark):
    rolled = dashboard.rolling_active_users(store(spark)).where("date >= DATE'2025-06-09'")
    assert [r["wau_7d"] for r in rolled.orderBy("date").collect()] == [2, 2, 3, 3, 3, 3, 3]


def test_popularity_over_the_week(spark):
    s = store(spark)
    cats = rows(dashboard.popularity(s, "category", d(9), d(15)), "category_name", "views", "units", "orders", "revenue")
    assert cats == sorted([
        ("Mics", 2, 2, 1, Decimal("200.00")),
        ("Cables", 1, 2, 2, Decimal("51.00")),
        (None, 2, 3, 1, Decimal("30.00")),
    ], key=_key)
    brands = rows(dashboard.popularity(s, "brand", d(9), d(15)), "brand_name", "views", "units", "orders", "revenue", "rank")
    assert brands == [("Acme", 4, 5, 2, Decimal("230.00"), 1), ("Bolt", 1, 2, 2, Decimal("51.00"), 2)]


def _violations(s):
    return rows(quality.all_violations(s), "table_name", "rule", "column_name")


def test_clean_fixture_breaks_no_rule(spark):
    assert _violations(store(spark)) == []


def test_each_seeded_violation_hits_its_own_rule(spark):
    base = store(spark)
    customers = [tuple(r) for r in base["customers"].collect()]
    views = [tuple(r) for r in base["product_views"].collect()]
    items = [tuple(r) for r in base["order_items"].collect()]

    null_city = [customers[0][:4] + (None,)] + customers[1:]
    assert _violations(store(spark, customers=null_city)) == [("customers", "not_null", "city")]

    repeated_email = customers + [(5, "Eve Example", "ann@example.test", "+1000005", "West")]
    assert set(_violations(store(spark, customers=repeated_email))) == {("customers", "unique", "email")}

    unknown_product = views + [(7, 1, 99, views[1][3], views[1][4])]
    assert _violations(store(spark, views=unknown_product)) == [("product_views", "references", "product_id")]

    zero_quantity = items + [(5, 1, 1, 0, Decimal("100.00"), items[0][5])]
    assert _violations(store(spark, items=zero_quantity)) == [("order_items", "positive_quantity", "quantity")]

    long_phone = [customers[0][:3] + ("+" + "1" * 20, customers[0][4])] + customers[1:]
    assert _violations(store(spark, customers=long_phone)) == [("customers", "bounds", "phone")]
