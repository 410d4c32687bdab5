"""The shop's tables: declared schemas and a lazy, typed reader.

Every table is read with its declared schema, so a scan never depends on
schema inference and a projection only reads the columns it names (Parquet
column pruning).  Fact tables carry ``load_date``, the day of the load batch
that delivered the row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the store, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "customers": "id BIGINT, full_name STRING, email STRING, phone STRING, city STRING",
    "brands": "id BIGINT, name STRING",
    "categories": "id BIGINT, name STRING",
    "products": "id BIGINT, name STRING, category_id BIGINT, brand_id BIGINT, price DECIMAL(10,2)",
    "product_views": (
        "id BIGINT, customer_id BIGINT, product_id BIGINT, "
        "view_timestamp TIMESTAMP_NTZ, load_date DATE"
    ),
    "shop_orders": "id BIGINT, customer_id BIGINT, order_timestamp TIMESTAMP_NTZ, load_date DATE",
    "order_items": (
        "id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
        "price_at_purchase DECIMAL(10,2), load_date DATE"
    ),
    "site_entries": "id BIGINT, customer_id BIGINT, entry_timestamp TIMESTAMP_NTZ, channel STRING, load_date DATE",
    "catalog_feed": (
        "feed_id BIGINT, received_at TIMESTAMP_NTZ, product_name STRING, "
        "brand_name STRING, category_name STRING, price DOUBLE"
    ),
    "report_logs": (
        "id BIGINT, start_date DATE, end_date DATE, file_path STRING, generated_at TIMESTAMP_NTZ"
    ),
    "alert_logs": (
        "id BIGINT, alert_date DATE, alert_type STRING, alert_message STRING, "
        "value DECIMAL(38,6), threshold DECIMAL(38,6), created_at TIMESTAMP_NTZ"
    ),
}

FACT_TABLES = ("product_views", "shop_orders", "order_items")
DIMENSION_TABLES = ("customers", "brands", "categories", "products")


def read_table(
    spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema, keeping ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns is not None else df


class Store:
    """A bundle of the shop's tables, by name.

    A store is either read from a folder holding one Parquet dataset per table
    (``Store.read``) or assembled from DataFrames (``Store.of``), which is how
    loaders hand freshly validated batches to the metric operators.  Tables are
    read on first use and the DataFrames stay lazy.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame], root: str | None = None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> Store:
        return cls(spark, {}, root)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> Store:
        return cls(spark, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} is not part of this store")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> Store:
        """A store sharing this one's tables except those given."""
        out = Store(self.spark, self._frames, self.root)
        out._frames.update(frames)
        return out

    def empty(self, name: str) -> DataFrame:
        """An empty DataFrame with the declared schema of ``name``."""
        return self.spark.createDataFrame([], SCHEMAS[name])
