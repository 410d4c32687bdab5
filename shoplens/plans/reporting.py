"""Weekly report jobs: build, store and log reports; list and schedule them.

A stored report has three parts, each a Parquet table partitioned by the
period label: ``summary`` (one row), ``series`` (seven rows) and ``cities``
(one row per city, possibly none).  Summary and series are replaced with a
dynamic partition overwrite.  Cities are appended under a fresh ``run_id``
and the summary row names the run that is current, so a rerun that finds no
cities still replaces the old ones without deleting anything.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import EPOCH
from shoplens.operators import metrics as m
from shoplens.operators import reports as r
from shoplens.operators.logs import REPORT_LOG_COLUMNS, new_report_rows
from shoplens.plans.metrics import _days
from shoplens.sources.sinks import read_parquet_or_empty, run_folder, write_partitioned
from shoplens.sources.store import SCHEMAS, Store

SUMMARY_COLUMNS = (
    "start_date", "end_date", "label", "wau", "previous_wau", "wau_change_pct", "change_label", "total_revenue",
)


def _ends(spark: SparkSession, end_dates) -> DataFrame | None:
    if end_dates is None or isinstance(end_dates, DataFrame):
        return end_dates
    return spark.createDataFrame([(d,) for d in end_dates], "end_date DATE")


def report_periods(store: Store, end_dates: DataFrame | None) -> DataFrame:
    """Seven-day periods ending on the given dates, or on the latest activity date."""
    return m.default_periods(store) if end_dates is None else r.periods_ending(end_dates)


def store_reports(
    spark: SparkSession, store: Store, periods: DataFrame, target: str, as_of_end: bool = False,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Compute and store the three parts for every period; return the stored summaries.

    With ``as_of_end``, all three leave out rows loaded after the period's last day.
    ``facts`` are daily figures over all rows, if they are at hand already.
    """
    run_id = "r" + uuid.uuid4().hex
    write_partitioned(r.with_label(m.weekly_series(store, periods, facts, as_of_end)), f"{target}/series", ("label",))
    cities = r.with_label(m.city_stats(store, periods, as_of_end=as_of_end)).withColumn("run_id", F.lit(run_id))
    write_partitioned(cities, f"{target}/cities", ("label", "run_id"), mode="append")
    # Last, as its row names the run whose cities are current.
    summary = r.with_label(m.weekly_summary(store, periods, as_of_end=as_of_end)).withColumn(
        "run_id", F.lit(run_id)
    )
    write_partitioned(summary, f"{target}/summary", ("label",))
    written = spark.read.parquet(f"{target}/summary").join(
        periods.select("start_date", "end_date").distinct(), ["start_date", "end_date"], "left_semi"
    )
    return written.select(*SUMMARY_COLUMNS)


def read_reports(spark: SparkSession, target: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The current summary, series and cities tables of a report folder."""
    summary = spark.read.parquet(f"{target}/summary")
    series = spark.read.parquet(f"{target}/series")
    cities = read_parquet_or_empty(
        spark, f"{target}/cities",
        "start_date DATE, end_date DATE, city STRING, active_users BIGINT, revenue DECIMAL(38,2), "
        "label STRING, run_id STRING",
    ).join(summary.select("label", "run_id"), ["label", "run_id"], "left_semi")
    return summary, series, cities


def append_report_log(
    spark: SparkSession, store: Store, periods: DataFrame, log_path: str, root: str, now: dt.datetime
) -> DataFrame:
    """Log the periods not yet logged; return the appended rows.

    The existing log is the store's ``report_logs`` together with the rows
    already at ``log_path`` (which may be the same table: rows are keyed by id).
    """
    existing = store["report_logs"].unionByName(
        read_parquet_or_empty(spark, log_path, SCHEMAS["report_logs"])
    ).dropDuplicates(["id"])
    rows = new_report_rows(periods, existing, root, now).select(*REPORT_LOG_COLUMNS)
    staged = f"{run_folder(spark, 'report-log-staging')}/rows"
    rows.write.mode("overwrite").parquet(staged)
    added = spark.read.schema(SCHEMAS["report_logs"]).parquet(staged)
    added.write.mode("append").parquet(log_path)
    return added


def weekly_report(
    spark: SparkSession,
    source: str,
    end_dates=None,
    target: str | None = None,
    log_path: str | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Build, store and log the weekly report of each period; return the summaries.

    Periods end on ``end_dates`` (default: the latest activity date; no data
    gives no report).  Summary, series and cities are stored under the period
    label in ``target``, and each new period is logged once in the report log.
    """
    now = now or dt.datetime.now()
    target = target or run_folder(spark, "reports")
    log_path = log_path or f"{target}/report_logs"
    store = Store.read(spark, source)
    periods = report_periods(store, _ends(spark, end_dates))
    summary = store_reports(spark, store, periods, target)
    append_report_log(spark, store, summary, log_path, target, now)
    return summary


def write_report_tables(spark: SparkSession, source: str, end_dates=None, target: str | None = None) -> DataFrame:
    """Store the report parts of each period; return the stored row counts per part."""
    target = target or run_folder(spark, "reports")
    store = Store.read(spark, source)
    periods = report_periods(store, _ends(spark, end_dates))
    written = store_reports(spark, store, periods, target)
    summary, series, cities = read_reports(spark, target)
    labels = written.select("label")
    counts = [
        labels.join(part.groupBy("label").agg(F.count("*").alias("rows")), "label", "left").select(
            "label", F.lit(name).alias("part"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
        )
        for name, part in (("summary", summary), ("series", series), ("cities", cities))
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def write_report_log(
    spark: SparkSession,
    source: str,
    end_dates=None,
    log_path: str | None = None,
    root: str = "reports",
    now: dt.datetime | None = None,
) -> DataFrame:
    """Record each period not yet in the report log once; return the appended rows."""
    now = now or dt.datetime.now()
    log_path = log_path or f"{run_folder(spark, 'report-log')}/report_logs"
    store = Store.read(spark, source)
    periods = report_periods(store, _ends(spark, end_dates))
    return append_report_log(spark, store, periods, log_path, root, now)


def weekly_digest(spark: SparkSession, source: str, epoch=EPOCH, through=None) -> DataFrame:
    """A message for each closed week, ready to send."""
    store = Store.read(spark, source)
    return r.weekly_digest(store, r.closed_weeks(store, epoch, through))


def report_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Every reported period with its files and last generation time, from the report log."""
    return r.report_catalog(Store.read(spark, source)["report_logs"]).orderBy("start_date", "end_date")


def due_report_periods(spark: SparkSession, source: str, epoch=EPOCH, through=None) -> DataFrame:
    """Weeks closed since the epoch, and whether each already has a report."""
    store = Store.read(spark, source)
    return r.due_report_periods(store, store["report_logs"], epoch, through)


def pending_days(spark: SparkSession, source: str, epoch=EPOCH, through=None, done=None) -> DataFrame:
    """Days from the epoch to the latest data day that are not processed yet."""
    return r.pending_days(Store.read(spark, source), _days(spark, done), epoch, through)
