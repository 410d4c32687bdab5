"""Split a store's tables into rows that keep every schema rule and rows to quarantine.

Tables are taken in the order in which they refer to each other, so a row that
points at a quarantined one is quarantined too: an order falls with its
customer, and its lines fall with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.orders import with_catalog_price
from shoplens.operators.quality import REFERENCES, REQUIRED, TEXT_LIMITS
from shoplens.sources.store import Store

#: Every table after those it refers to.
TABLES = ("brands", "categories", "customers", "products", "product_views", "shop_orders", "order_items")
#: Of valid rows that share one of these values, the one of lowest id stays.
ONLY_ONE = {"customers": "email", "brands": "name", "categories": "name"}


def with_broken_rules(store: Store, table: str, kept: dict[str, DataFrame]) -> DataFrame:
    """The rows of ``table``, copies left out, with ``rules``: the names of the rules that each breaks.

    ``kept`` has the valid rows of every table that this one refers to.  Only
    distinct keys are looked up there, so a key with many rows costs one lookup.
    """
    rows = store[table].dropDuplicates(["id"])
    columns = rows.columns
    if table == "order_items":
        rows = with_catalog_price(rows, store["products"])
    broken = {"not_null": [F.col(c).isNull() for c in REQUIRED[table]]}
    broken["bounds"] = [F.char_length(c) > limit for t, c, limit in TEXT_LIMITS if t == table]
    if table == "order_items":
        broken["positive_quantity"] = [F.col("quantity") <= 0]
    broken["references"] = []
    for child, column, parent in REFERENCES:
        if child == table:
            keys = store[table].select(column).where(F.col(column).isNotNull()).distinct()
            lost = keys.join(kept[parent].select(F.col("id").alias(column)), column, "left_anti")
            rows = rows.join(lost.withColumn(f"_lost_{column}", F.lit(True)), column, "left")
            broken["references"].append(F.col(f"_lost_{column}").isNotNull())
    flags = [F.when(F.greatest(F.lit(False), *map(_known, tests)), rule) for rule, tests in sorted(broken.items()) if tests]
    rows = rows.select(*columns, F.array_compact(F.array(*flags)).alias("rules"))
    if table not in ONLY_ONE:
        return rows
    value = ONLY_ONE[table]
    valid = rows.where(F.size("rules") == 0).groupBy(value)
    repeated = valid.agg(F.min("id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    again = (F.size("rules") == 0) & (F.col("id") > F.col("_first"))
    rules = F.when(again, F.array(F.lit("unique"))).otherwise(F.col("rules"))
    return rows.join(repeated, value, "left").select(*columns, rules.alias("rules"))


def _known(test):
    """A comparison with NULL breaks no rule."""
    return F.coalesce(test, F.lit(False))
