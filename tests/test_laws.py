"""Laws the dashboard and report figures must obey on the test tables."""

import datetime as dt
import os

from shoplens.plans import dashboard, metrics


def _folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_rolling_counts_are_ordered_and_match_weekly_summary(spark, data_dir):
    folder = _folder(data_dir)
    rolled = {r["date"]: r for r in dashboard.rolling_active_users(spark, folder).collect()}
    assert all(r["dau"] <= r["wau_7d"] <= r["mau_30d"] for r in rolled.values())
    ends = sorted(rolled)[10::53]
    summary = metrics.weekly_summary(spark, folder, [(e - dt.timedelta(days=6), e) for e in ends]).collect()
    assert {r["end_date"]: r["wau"] for r in summary} == {e: rolled[e]["wau_7d"] for e in ends}


def test_weeks_and_months_bound_their_days(spark, data_dir):
    rows = dashboard.active_users_by_period(spark, _folder(data_dir)).collect()
    days = {r["period_start"]: r["active_users"] for r in rows if r["grain"] == "day"}
    for grain, span in (("week", 7), ("month", 31)):
        for r in rows:
            if r["grain"] != grain:
                continue
            inside = [
                n for d, n in days.items()
                if d >= r["period_start"] and (d - r["period_start"]).days < span
                and (grain == "week" or d.month == r["period_start"].month)
            ]
            assert max(inside, default=0) <= r["active_users"] <= sum(inside)


def test_estimates_within_five_percent(spark, data_dir):
    exact = {(r[0], r[1]): r[2] for r in dashboard.active_users_by_period(spark, _folder(data_dir)).collect()}
    approx = {(r[0], r[1]): r[2] for r in dashboard.approx_active_users(spark, _folder(data_dir)).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_sales_sum_equally_over_every_grain(spark, data_dir):
    rows = dashboard.sales_trend(spark, _folder(data_dir)).collect()
    totals = {}
    for r in rows:
        o, rev = totals.get(r["grain"], (0, 0))
        totals[r["grain"]] = (o + r["orders"], rev + r["revenue"])
    assert totals["day"] == totals["week"] == totals["month"]


def test_daily_revenue_adds_up_to_the_week(spark, data_dir):
    folder = _folder(data_dir)
    kpis = {r["date"]: r["revenue"] for r in metrics.daily_kpis(spark, folder).collect()}
    end = max(kpis)
    week = metrics.weekly_summary(spark, folder).first()
    assert week["end_date"] == end
    assert week["total_revenue"] == sum(kpis[end - dt.timedelta(days=k)] for k in range(7))
