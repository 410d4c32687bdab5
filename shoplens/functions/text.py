"""Text formatting for alert messages and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(value: Column, decimals: int) -> Column:
    """``value`` with exactly ``decimals`` decimals and no grouping.

    ``format_number`` with a pattern rounds half to even on the double's exact
    value, like Python's ``f"{x:.2f}"``; ``format_string("%.2f")`` does not.
    """
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", value.cast("double"), F.lit(pattern))


def money(value: Column) -> Column:
    """An amount with two decimals and a comma between thousands."""
    return F.format_number(value.cast("decimal(38,2)"), 2)


def whole(value: Column) -> Column:
    """An integer count as plain digits."""
    return value.cast("bigint").cast("string")


def change_label(pct: Column) -> Column:
    """Arrow by sign and the absolute change to one decimal, e.g. ``'↑ 200.0%'``."""
    arrow = F.when(pct > 0, F.lit("↑")).when(pct < 0, F.lit("↓")).otherwise(F.lit("→"))
    return F.concat(arrow, F.lit(" "), fixed(F.abs(pct), 1), F.lit("%"))
