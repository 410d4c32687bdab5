"""Data-quality jobs: store rules, the load gate and audits of raw batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import audits
from shoplens.operators import quality as q
from shoplens.sources.sinks import run_folder
from shoplens.sources.store import SCHEMAS, Store


class StoreRuleViolation(RuntimeError):
    """Raised by the load gate; ``path`` holds the full list of violating rows."""

    def __init__(self, message: str, path: str):
        super().__init__(message)
        self.path = path


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Rows missing a value the store requires."""
    return q.check_not_null(Store.read(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Ids, e-mails and names shared by different rows."""
    return q.check_unique(Store.read(spark, source))


def check_references(spark: SparkSession, source: str) -> DataFrame:
    """Foreign keys pointing at no row."""
    return q.check_references(Store.read(spark, source))


def check_positive_quantity(spark: SparkSession, source: str) -> DataFrame:
    """Order lines with a zero or negative quantity."""
    return q.check_positive_quantity(Store.read(spark, source))


def check_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Over-long text and feed prices that do not fit ten digits with two decimals."""
    return q.check_bounds(Store.read(spark, source))


def validate_store(spark: SparkSession, source: str, violations_path: str | None = None) -> DataFrame:
    """Every rule over every table, summarised per table, rule and column.

    The full list of violating rows is written once to ``violations_path``
    (a new run folder by default) and the summary is computed from that table.
    """
    path = violations_path or f"{run_folder(spark, 'validation')}/violations"
    q.all_violations(Store.read(spark, source)).write.mode("overwrite").parquet(path)
    return q.violation_summary(spark.read.parquet(path))


def gate(spark: SparkSession, store: Store, violations_path: str | None = None) -> None:
    """Fail before any load when a store rule is broken, keeping the violations."""
    path = violations_path or f"{run_folder(spark, 'validation')}/violations"
    q.all_violations(store).write.mode("overwrite").parquet(path)
    found = spark.read.parquet(path).limit(1).count()
    if found:
        raise StoreRuleViolation(f"store rules broken; violating rows are listed in {path}", path)


def drop_replayed_rows(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write each raw fact, feed and log table without repeated rows; count what was removed."""
    target = target or run_folder(spark, "deduplicated")
    store = Store.read(spark, source)
    rows = []
    for table in audits.REPLAYABLE:
        raw = store[table]
        audits.distinct_rows(raw).write.mode("overwrite").parquet(f"{target}/{table}.parquet")
        kept = spark.read.schema(SCHEMAS[table]).parquet(f"{target}/{table}.parquet")
        rows.append(
            raw.agg(F.count("*").alias("rows_in")).select(
                F.lit(table).alias("table_name"),
                "rows_in",
                F.lit(kept.count()).cast("bigint").alias("rows_out"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("table_name", "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("removed"))


def late_arrivals_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Per event day: how many views and orders came in a later batch, and how late."""
    return audits.late_arrivals(Store.read(spark, source))


def orders_without_items(spark: SparkSession, source: str) -> DataFrame:
    """Orders with no order lines: counted as orders, adding no revenue."""
    return audits.orders_without_items(Store.read(spark, source))


def city_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """City values naming the same city with different spacing, case or Unicode form."""
    return audits.city_name_variants(Store.read(spark, source))


def fill_purchase_prices(spark: SparkSession, source: str) -> DataFrame:
    """The paid price of every order line, from the catalogue where it is missing."""
    return audits.fill_purchase_prices(Store.read(spark, source))


def price_gap_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Revenue at catalogue prices against revenue at paid prices, per order day."""
    return audits.price_gap_by_day(Store.read(spark, source))
