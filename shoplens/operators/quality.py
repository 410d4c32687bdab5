"""Store rules as queries that list violations.

Parquet tables enforce no constraints, so each rule of the store's schema is
a query returning ``(table_name, rule, column_name, row_id)`` rows (some add
``value``).  Loaders run them first and write nothing when any rule fails.
NULL foreign keys and NULL values pass every rule except ``not_null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.store import Store

# Columns the store requires to be filled, per table.
REQUIRED = {
    "customers": ("full_name", "email", "phone", "city"),
    "brands": ("name",),
    "categories": ("name",),
    "products": ("name", "price"),
    "product_views": ("view_timestamp",),
    "shop_orders": ("order_timestamp",),
    "order_items": ("quantity", "price_at_purchase"),
}

# Values that must be unique, per table: every id, plus e-mails and names.
UNIQUE = (
    ("customers", "id"),
    ("brands", "id"),
    ("categories", "id"),
    ("products", "id"),
    ("product_views", "id"),
    ("shop_orders", "id"),
    ("order_items", "id"),
    ("customers", "email"),
    ("brands", "name"),
    ("categories", "name"),
)

# Foreign keys: (table, column, referenced table).  The referenced column is id.
REFERENCES = (
    ("products", "category_id", "categories"),
    ("products", "brand_id", "brands"),
    ("product_views", "customer_id", "customers"),
    ("shop_orders", "customer_id", "customers"),
    ("product_views", "product_id", "products"),
    ("order_items", "product_id", "products"),
    ("order_items", "order_id", "shop_orders"),
)

# Longest text allowed, in Unicode code points: (table, column, limit).
TEXT_LIMITS = (
    ("customers", "full_name", 100),
    ("customers", "email", 100),
    ("customers", "phone", 20),
    ("customers", "city", 100),
    ("brands", "name", 100),
    ("categories", "name", 100),
    ("products", "name", 150),
    ("catalog_feed", "product_name", 150),
)

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_id")


def _tag(df: DataFrame, table: str, rule: str, column: str | None = None) -> DataFrame:
    """Prefix ``table_name`` and ``rule`` (and ``column_name`` when given) to ``df``."""
    fixed = [F.lit(table).alias("table_name"), F.lit(rule).alias("rule")]
    if column is not None:
        fixed.append(F.lit(column).alias("column_name"))
    return df.select(*fixed, "*")


def check_not_null(store: Store, required=REQUIRED) -> DataFrame:
    """Rows missing a required value: one row per table, column and distinct id.

    Each table is scanned once; its NULL flags are unpivoted with ``explode``.
    """
    parts = []
    for table, columns in required.items():
        df = store[table]
        flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
        missing = df.select(F.col("id").alias("row_id"), F.explode(flags).alias("column_name")).where(
            F.col("column_name").isNotNull()
        )
        parts.append(_tag(missing.distinct(), table, "not_null").select(*VIOLATION_COLUMNS))
    return _union(parts)


def _shared_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one distinct row.

    A plain count finds the repeated values; only their rows are compared in full.
    """
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1").select(column)
    rows = df.join(repeated, column, "left_semi").distinct()
    return rows.groupBy(column).count().where("count > 1").select(column)


def check_unique(store: Store, rules=UNIQUE) -> DataFrame:
    """Rows whose unique value is shared with a different row (every such row)."""
    parts = []
    for table, column in rules:
        df = store[table]
        shared = _shared_values(df, column)
        if column == "id":
            ids = shared.select(F.col("id").alias("row_id"))
        else:
            ids = df.join(shared, column, "left_semi").select(F.col("id").alias("row_id")).distinct()
        parts.append(_tag(ids, table, "unique", column).select(*VIOLATION_COLUMNS))
    return _union(parts)


def check_references(store: Store, references=REFERENCES) -> DataFrame:
    """Rows whose non-NULL foreign key matches no row of the referenced table.

    The distinct keys are checked first (a customer with millions of views is
    one key), and only the rows holding an unknown key are then picked out.
    """
    parts = []
    for table, column, parent in references:
        child = store[table].where(F.col(column).isNotNull())
        known = store[parent].select(F.col("id").alias(column))
        unknown = child.select(column).distinct().join(known, column, "left_anti")
        rows = child.join(unknown, column, "left_semi").select(
            F.col("id").alias("row_id"), F.col(column).cast("bigint").alias("value")
        )
        parts.append(_tag(rows.distinct(), table, "references", column))
    return _union(parts)


def check_positive_quantity(store: Store) -> DataFrame:
    """Order lines whose quantity is zero or negative (NULL passes here)."""
    items = store["order_items"]
    bad = items.where(F.col("quantity") <= 0).select(F.col("id").alias("row_id"), F.col("quantity").alias("value"))
    return _tag(bad.distinct(), "order_items", "positive_quantity", "quantity")


def price_fits(price: Column) -> Column:
    """A double price fits ``decimal(10,2)`` after rounding half up to cents."""
    return F.round(price, 2).try_cast(T.DecimalType(10, 2)).isNotNull()


def check_bounds(store: Store, limits=TEXT_LIMITS) -> DataFrame:
    """Text longer than its column allows and feed prices that overflow ``decimal(10,2)``."""
    by_table: dict[str, list] = {}
    for table, column, limit in limits:
        by_table.setdefault(table, []).append(
            F.when(F.char_length(F.col(column)) > limit, F.lit(column))
        )
    by_table.setdefault("catalog_feed", []).append(
        F.when(F.col("price").isNotNull() & ~price_fits(F.col("price")), F.lit("price"))
    )
    parts = []
    for table, flags in by_table.items():
        key = "feed_id" if table == "catalog_feed" else "id"
        bad = store[table].select(F.col(key).alias("row_id"), F.explode(F.array(*flags)).alias("column_name"))
        bad = bad.where(F.col("column_name").isNotNull()).distinct()
        parts.append(_tag(bad, table, "bounds").select(*VIOLATION_COLUMNS))
    return _union(parts)


def all_violations(store: Store) -> DataFrame:
    """Every rule's violations as ``(table_name, rule, column_name, row_id)``."""
    return _union(
        [
            check_not_null(store),
            check_unique(store),
            check_references(store).select(*VIOLATION_COLUMNS),
            check_positive_quantity(store).select(*VIOLATION_COLUMNS),
            check_bounds(store),
        ]
    )


def violation_summary(violations: DataFrame) -> DataFrame:
    """Distinct violating row ids per table, rule and column."""
    return violations.groupBy("table_name", "rule", "column_name").agg(
        F.count_distinct("row_id").alias("violations")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
