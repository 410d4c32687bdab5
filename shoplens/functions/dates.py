"""Calendar helpers: day spines, calendar periods and report weeks.

All helpers are built-in column expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first Monday of the shop's history: report weeks are counted from it.
EPOCH = dt.date(2025, 6, 9)

GRAINS = ("day", "week", "month")


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal or column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def period_start(date: Column, grain: str) -> Column:
    """First day of the calendar period holding ``date``: itself, its Monday or the 1st."""
    if grain == "day":
        return date
    if grain == "week":
        return F.trunc(date, "week")
    if grain == "month":
        return F.trunc(date, "month")
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def grain_step(grain: str) -> Column:
    """The interval separating consecutive period starts of ``grain``."""
    return {
        "day": F.expr("INTERVAL 1 DAY"),
        "week": F.expr("INTERVAL 7 DAYS"),
        "month": F.expr("INTERVAL 1 MONTH"),
    }[grain]


def day_sequence(start: Column, end: Column) -> Column:
    """Every date from ``start`` to ``end`` inclusive; empty when ``end < start``.

    ``sequence`` counts down when start is after end, so that case is guarded.
    """
    return F.when(
        start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))


def spine(bounds: DataFrame, start: str = "start", end: str = "end", name: str = "date") -> DataFrame:
    """Explode one row of ``(start, end)`` bounds into one row per date."""
    return bounds.select(F.explode(day_sequence(F.col(start), F.col(end))).alias(name))


def period_spine(bounds: DataFrame, grains=GRAINS, start: str = "start", end: str = "end") -> DataFrame:
    """``(grain, period_start)`` for every period from the one holding ``start``
    to the one holding ``end``, for each grain."""
    parts = []
    for grain in grains:
        first = period_start(F.col(start), grain)
        last = period_start(F.col(end), grain)
        parts.append(
            bounds.select(
                F.lit(grain).alias("grain"),
                F.explode(
                    F.when(first <= last, F.sequence(first, last, grain_step(grain)))
                    .otherwise(F.array().cast("array<date>"))
                ).alias("period_start"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def closes_week(day: Column, epoch: dt.date | Column = EPOCH) -> Column:
    """True when ``day`` is the last day of a seven-day week counted from ``epoch``."""
    return F.pmod(F.datediff(F.date_add(day, 1), as_date(epoch)), F.lit(7)) == 0


def iso(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def period_label(start: Column, end: Column) -> Column:
    """``'<start>_to_<end>'`` with ISO dates: the name of a report period."""
    return F.concat(iso(start), F.lit("_to_"), iso(end))
