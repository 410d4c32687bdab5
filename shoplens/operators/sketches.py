"""Small mergeable summaries of single days, from which any range of days is answered.

A day's active customers are kept as a HyperLogLog sketch.  The union of the days'
sketches estimates the distinct customers of a range, within about 1 % however
long the range is, and however many events its days had.

A day's views are kept as the counts of its most viewed products.  A product that
is left out has at most 1 / ``PRODUCTS_KEPT`` of the summary's views, so the sum over
any range lacks at most that share of the range's views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import day_sequence
from shoplens.operators import metrics as m
from shoplens.sources.store import Store

#: Sketches of 2 ** 14 registers: a standard error of 0.8 %, in at most 16 KB a day.
REGISTERS = 14
#: Products in a summary of views: no sum over a range misses more than 0.1 % of the range's views.
PRODUCTS_KEPT = 1000
#: Blocks of up to 2 ** 22 days cover every date.
LEVELS = 22


def activity_sketches(store: Store) -> DataFrame:
    """``(date, customers)``: a sketch of the known customers with a view or an order on each day."""
    return m.activity_events(store).groupBy(F.col("activity_date").alias("date")).agg(F.hll_sketch_agg("customer_id", F.lit(REGISTERS)).alias("customers"))


def active_users(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct active customers of each range (``start_date``, ``end_date``), 0 without activity.

    Days are first merged into blocks of 1, 2, 4, ... days, as far as the ranges need
    them.  A range then takes at most two blocks of each size, so many long ranges
    don't merge the same days again and again.
    """
    ranges = ranges.select("start_date", "end_date").distinct()
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    size = F.pow(F.lit(2), F.col("level"))
    # Whole blocks in the range: those from ``first`` up to ``past``.  A larger block takes in all but odd ones at its ends.
    whole = ranges.select("*", level).select(
        "*", F.ceil(F.unix_date("start_date") / size).alias("first"), F.floor((F.unix_date("end_date") + 1) / size).alias("past")
    )
    ends = F.array(F.when(F.col("first") % 2 != 0, F.col("first")), F.when(F.col("past") % 2 != 0, F.col("past") - 1))
    parts = whole.where("first < past").select("start_date", "end_date", "level", F.explode(ends).alias("block")).where("block is not null")

    days = sketches.select("date", "customers", level).select("level", F.floor(F.unix_date("date") / size).alias("block"), "customers")
    days = days.join(parts.select("level", "block").distinct(), ["level", "block"], "left_semi")
    blocks = days.groupBy("level", "block").agg(F.hll_union_agg("customers").alias("customers"))
    merged = parts.join(blocks, ["level", "block"]).groupBy("start_date", "end_date")
    merged = merged.agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("_users"))
    found = ranges.join(merged, ["start_date", "end_date"], "left")
    return found.select("start_date", "end_date", F.coalesce("_users", F.lit(0)).cast("bigint").alias("active_users"))


def calendar_months(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """The first and last day of each month from that of ``first`` to that of ``last``."""
    months, day = [], first.replace(day=1)
    while day <= last:
        following = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        months.append((day, following - dt.timedelta(days=1)))
        day = following
    return months


def runs_of_months(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """``(start_date, end_date)`` of every run of successive whole months of the history."""
    months = calendar_months(first, last)
    return [(start, end) for i, (start, _) in enumerate(months) for _, end in months[i:]]


def trailing_months(first: dt.date, last: dt.date, lengths: tuple[int, ...]) -> list[tuple[dt.date, dt.date]]:
    """``(start_date, end_date)`` of the last 1, 3, ... months up to each month's end, within the history."""
    months = calendar_months(first, last)
    return [(months[i - n + 1][0], min(end, last)) for i, (_, end) in enumerate(months) for n in lengths if i >= n - 1]


def viewed_products(views: DataFrame) -> DataFrame:
    """``(date, product_id, views)``: the most viewed products of each day of ``views`` (``date``, ``product_id``)."""
    counts = views.where("date is not null and product_id is not null").groupBy("date", "product_id").agg(F.count("*").alias("views"))
    order = Window.partitionBy("date").orderBy(F.desc("views"), "product_id")
    return counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= PRODUCTS_KEPT).drop("_rank")


def top_products(summaries: DataFrame, ranges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed products of each range (``start_date``, ``end_date``), from what ``viewed_products`` gave.

    Ties go to the lower id.  ``k`` is at most ``PRODUCTS_KEPT``.
    """
    if not 1 <= k <= PRODUCTS_KEPT:
        raise ValueError(f"k must be from 1 to {PRODUCTS_KEPT}")
    ranges = ranges.select("start_date", "end_date").distinct()
    days = ranges.withColumn("date", F.explode(day_sequence(F.col("start_date"), F.col("end_date"))))
    sums = summaries.select("date", "product_id", "views").join(days, "date").groupBy("start_date", "end_date", "product_id")
    order = Window.partitionBy("start_date", "end_date").orderBy(F.desc("views"), "product_id")
    ranked = sums.agg(F.sum("views").alias("views")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("start_date", "end_date", "rank", "product_id", "views")
