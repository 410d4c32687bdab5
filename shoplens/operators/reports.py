"""Report periods, the report catalogue and the days still to process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import EPOCH, as_date, closes_week, day_sequence, period_label
from shoplens.functions.text import money, whole
from shoplens.operators import metrics as m
from shoplens.sources.store import Store


def with_label(periods: DataFrame) -> DataFrame:
    """Add ``label``, ``'<start>_to_<end>'`` in ISO dates, after ``end_date``."""
    cols = [c for c in periods.columns if c not in ("start_date", "end_date", "label")]
    return periods.select(
        "start_date", "end_date", period_label(F.col("start_date"), F.col("end_date")).alias("label"), *cols
    )


def periods_ending(ends: DataFrame) -> DataFrame:
    """Seven-day periods ending on each ``end_date``."""
    return ends.select(F.date_sub("end_date", 6).alias("start_date"), "end_date").distinct()


def _through(store: Store, through) -> DataFrame:
    """One row with ``through``: the given date or the latest activity date."""
    if through is None:
        return m.latest_activity_date(store).select(F.col("latest_date").alias("through"))
    return store.spark.range(1).select(as_date(through).alias("through"))


def days_between(store: Store, epoch=EPOCH, through=None) -> DataFrame:
    """Every date from ``epoch`` to ``through`` (default: the latest activity date)."""
    bounds = _through(store, through)
    return bounds.select(F.explode(day_sequence(as_date(epoch), F.col("through"))).alias("date"))


def closed_weeks(store: Store, epoch=EPOCH, through=None) -> DataFrame:
    """Seven-day weeks counted from ``epoch`` whose last day is at most ``through``."""
    days = days_between(store, epoch, through)
    return days.where(closes_week(F.col("date"), epoch)).select(
        F.date_sub("date", 6).alias("start_date"), F.col("date").alias("end_date")
    )


def due_report_periods(store: Store, report_log: DataFrame, epoch=EPOCH, through=None) -> DataFrame:
    """Closed weeks with their label and whether the report log already has them."""
    logged = report_log.select("start_date", "end_date").distinct().withColumn("reported", F.lit(True))
    weeks = closed_weeks(store, epoch, through)
    return with_label(
        weeks.join(logged, ["start_date", "end_date"], "left").select(
            "start_date", "end_date", F.coalesce("reported", F.lit(False)).alias("reported")
        )
    )


def pending_days(store: Store, done: DataFrame | None = None, epoch=EPOCH, through=None) -> DataFrame:
    """Days from ``epoch`` to ``through`` not listed in ``done`` (a ``date`` column)."""
    days = days_between(store, epoch, through)
    if done is None:
        return days
    return days.join(done.select("date").distinct(), "date", "left_anti")


def weekly_digest(store: Store, periods: DataFrame) -> DataFrame:
    """One message for each period: active users with their change, total revenue, and revenue by city."""
    line = F.concat(F.coalesce("city", F.lit("-")), F.lit(": "), money(F.col("revenue")))
    # Highest revenue first; among equals by name, and a missing name last.
    place = F.struct((-F.col("revenue")).alias("revenue"), F.col("city").isNull().alias("unnamed"), "city", line.alias("line"))
    cities = m.city_stats(store, periods).groupBy("start_date", "end_date").agg(F.sort_array(F.collect_list(place)).alias("cities"))
    head = F.array(
        F.lit("Weekly Business Report"),
        F.concat_ws(" - ", F.concat(F.lit("Period: "), F.col("start_date").cast("string")), F.col("end_date").cast("string")),
        F.concat(F.lit("WAU: "), whole(F.col("wau")), F.lit(" "), F.col("change_label")),
        F.concat(F.lit("Total Revenue: "), money(F.col("total_revenue"))),
        F.lit("Revenue by City (7d)"),
    )
    both = m.weekly_summary(store, periods).join(cities, ["start_date", "end_date"], "left")
    lines = F.concat(head, F.coalesce(F.col("cities.line"), F.array().cast("array<string>")))
    return both.select("start_date", "end_date", F.array_join(lines, "\n").alias("text"))


def report_catalog(report_log: DataFrame) -> DataFrame:
    """Every logged period with its sorted distinct files, report count and last time."""
    rows = report_log.dropDuplicates(["id"])
    return rows.groupBy("start_date", "end_date").agg(
        F.sort_array(F.collect_set("file_path")).alias("files"),
        F.count_distinct("id").alias("reports"),
        F.max("generated_at").alias("last_generated_at"),
    )

