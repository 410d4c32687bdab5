"""Unusual days, lasting changes and traffic sources, on small rows."""

import datetime as dt

from shoplens.operators.behaviour import conversion_by_channel, kpi_anomalies, kpi_shifts
from shoplens.sources.store import SCHEMAS
from tests import fixture

KPIS = "date date, dau long, conversion_rate double, orders long, revenue double"


def test_only_days_outside_their_recent_range_are_anomalous(spark):
    dau = [10, 12, 11, 13, 30, 12, 0]
    rows = [(dt.date(2025, 6, 1 + i), n, 0.0, 5 if i < 6 else 6, 1.0) for i, n in enumerate(dau)]
    kpis = spark.createDataFrame(rows, KPIS)
    found = sorted(map(tuple, kpi_anomalies(kpis, window=4, factor=3.0).collect()))
    assert found == [
        (dt.date(2025, 6, 5), "DAU", 30.0, 11.5, 1.0, "high"),
        (dt.date(2025, 6, 7), "DAU", 0.0, 12.5, 1.0, "low"),
        (dt.date(2025, 6, 7), "Orders", 6.0, 5.0, 0.0, "high"),
    ]


def test_planted_shifts_are_dated_and_weekly_patterns_are_none(spark):
    first, rows = dt.date(2025, 1, 6), []
    for i in range(200):
        weekday = (i % 7) * 10
        # The active users rise from day 60 on and fall from day 130 on; one odd day lies between.
        dau = 100 + weekday + i % 3 + (50 if 60 <= i < 130 else 0) + (90 if i == 95 else 0)
        rows.append((first + dt.timedelta(days=i), dau, weekday / 7, 5, 1e6 * weekday + 0.1))
    found = sorted(kpi_shifts(spark.createDataFrame(rows, KPIS)).collect())
    assert [(r.metric, r.direction) for r in found] == [("DAU", "up"), ("DAU", "down")]
    assert [abs((r.date - first).days - day) <= 2 for r, day in zip(found, (60, 130))] == [True, True]


def test_events_belong_to_the_latest_entry_within_a_day(spark):
    ts, d = fixture.ts, fixture.d
    views = [
        (1, 1, 1, ts(9, 10), d(9)),  # at the very time of two entries: the higher id counts
        (1, 1, 1, ts(9, 10), d(9)),  # a copy
        (2, 1, 1, ts(10, 10), d(10)),  # exactly 24 hours later
        (3, 1, 1, ts(10, 10, 0, 1), d(10)),  # too late
        (4, None, 1, ts(9, 10), d(9)),
        (5, 2, 1, ts(9, 9), d(9)),  # before the first entry
        (6, 2, 1, ts(9, 23), d(9)),  # after an entry without a name
        (7, 1, 1, None, d(9)),
    ]
    entries = [
        (1, 1, ts(9, 8), "mail", d(9)),
        (2, 1, ts(9, 10), "search", d(9)),
        (3, 1, ts(9, 10), " Ads\t", d(9)),
        (4, 2, ts(9, 22), "  ", d(9)),
        (5, 2, ts(9, 21), "mail", d(9)),
        (6, 2, None, "mail", d(9)),
    ]
    store = fixture.store(spark, views=views)
    store = store.replace(site_entries=spark.createDataFrame(entries, SCHEMAS["site_entries"]))
    found = {(r.date.day, r.channel): (r.views, r.orders, r.conversion_rate, float(r.revenue)) for r in conversion_by_channel(store).collect()}
    assert found == {
        (9, "ads"): (1, 0, 0.0, 0.0),
        (9, "mail"): (0, 1, 0.0, 225.5),
        (9, None): (3, 0, 0.0, 0.0),
        (10, "ads"): (1, 0, 0.0, 0.0),
        (10, None): (1, 0, 0.0, 0.0),
        (11, None): (0, 1, 0.0, 30.0),
        (15, None): (0, 2, 0.0, 25.5),
    }
