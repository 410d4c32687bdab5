"""Catalogue jobs: new names, name resolution, product ids and the feed load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import catalog as c
from shoplens.plans.loading import new_run
from shoplens.plans.quality import gate
from shoplens.sources.sinks import read_parquet_or_empty, run_folder
from shoplens.sources.store import SCHEMAS, Store

#: What a load of the feed writes.
CATALOG = {
    "names": "dimension STRING, id BIGINT, name STRING",
    "products": "feed_id BIGINT, id BIGINT, name STRING, brand_id BIGINT, category_id BIGINT, price DECIMAL(10,2)",
    "quarantine": f"{SCHEMAS['catalog_feed']}, rules ARRAY<STRING>",
}


def insert_missing_names(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Append brand and category names named in the feed but not stored; return them.

    The additions are appended to ``<target>/brands.parquet`` and
    ``<target>/categories.parquet`` (a new run folder by default; pass the
    store folder to extend the store itself).
    """
    store = Store.read(spark, source)
    target = target or run_folder(spark, "names")
    staged = f"{run_folder(spark, 'names-staging')}/added"
    c.insert_missing_names(store["catalog_feed"], store["brands"], store["categories"]).write.mode(
        "overwrite"
    ).parquet(staged)
    added = spark.read.parquet(staged)
    for dimension, _, table in c.DIMENSIONS:
        added.where(F.col("dimension") == dimension).select("id", "name").write.mode("append").parquet(
            f"{target}/{table}.parquet"
        )
    return added


def resolve_product_keys(spark: SparkSession, source: str) -> DataFrame:
    """Brand and category ids of each feed row, flagging names that match nothing."""
    store = Store.read(spark, source)
    feed = c.distinct_feed(store["catalog_feed"])
    resolved = c.resolve_names(feed, store["brands"], store["categories"])
    return resolved.select("feed_id", "brand_id", "category_id", c.unknown_name().alias("unknown"))


def assign_product_ids(spark: SparkSession, source: str) -> DataFrame:
    """New product ids for the distinct feed rows, continuing the catalogue's numbering."""
    store = Store.read(spark, source)
    feed = c.distinct_feed(store["catalog_feed"]).select("feed_id")
    return c.number_products(feed, store["products"]).select("feed_id", "product_id")


def load_catalog_feed(spark: SparkSession, source: str, target: str | None = None, strict: bool = False) -> DataFrame:
    """Load the feed into the catalogue: quarantine bad rows, add new names and products.

    Each load writes a folder of its own below ``target`` (a new run folder by
    default) and is listed there once all of it is written.  ``loaded_catalog``
    reads the listed ones only, so a load that fails adds nothing and is simply
    run again.  Feed rows of earlier loads are skipped.  With ``strict``, nothing
    is written if any store rule is broken.  Returns the new product rows.
    """
    target, run = target or run_folder(spark, "catalog"), new_run()
    store = loaded_catalog(spark, source, target)
    if strict:
        gate(spark, store)
    feed = c.distinct_feed(store["catalog_feed"])
    for table in ("products", "quarantine"):
        feed = feed.join(_loaded(spark, target, table).select("feed_id"), "feed_id", "left_anti")

    failures = c.feed_failures(feed)
    rules = failures.groupBy("feed_id").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    rules.join(feed, "feed_id").write.parquet(f"{target}/{run}/quarantine")
    passing = feed.join(failures.select("feed_id").distinct(), "feed_id", "left_anti")

    c.insert_missing_names(passing, store["brands"], store["categories"]).write.parquet(f"{target}/{run}/names")
    names = spark.read.schema(CATALOG["names"]).parquet(f"{target}/{run}/names")
    known = {table: _with_names(store[table], names, dimension) for dimension, _, table in c.DIMENSIONS}
    resolved = c.resolve_names(passing, known["brands"], known["categories"])
    products = c.number_products(resolved, store["products"]).select(
        "feed_id",
        F.col("product_id").alias("id"),
        F.col("product_name").alias("name"),
        "brand_id",
        "category_id",
        F.round("price", 2).cast("decimal(10,2)").alias("price"),
    )
    products.write.parquet(f"{target}/{run}/products")
    spark.createDataFrame([(run,)], "run_id STRING").coalesce(1).write.mode("append").parquet(f"{target}/catalog_loads")
    return spark.read.schema(CATALOG["products"]).parquet(f"{target}/{run}/products")


def loaded_catalog(spark: SparkSession, source: str, target: str) -> Store:
    """The store of ``source`` with the brands, categories and products that complete loads added below ``target``."""
    store, names = Store.read(spark, source), _loaded(spark, target, "names")
    added = {table: _with_names(store[table], names, dimension) for dimension, _, table in c.DIMENSIONS}
    products = store["products"].unionByName(_loaded(spark, target, "products").drop("feed_id"))
    return store.replace(**added, products=products)


def _loaded(spark: SparkSession, target: str, table: str) -> DataFrame:
    """What all complete loads wrote to ``table``."""
    runs = [r["run_id"] for r in read_parquet_or_empty(spark, f"{target}/catalog_loads", "run_id STRING").collect()]
    if not runs:
        return spark.createDataFrame([], CATALOG[table])
    return spark.read.schema(CATALOG[table]).parquet(*[f"{target}/{run}/{table}" for run in runs])


def _with_names(dimension: DataFrame, names: DataFrame, kind: str) -> DataFrame:
    return dimension.select("id", "name").unionByName(names.where(F.col("dimension") == kind).select("id", "name"))


def match_feed_names(spark: SparkSession, source: str, max_distance: int = 2) -> DataFrame:
    """For each brand or category name of the feed that isn't stored, the stored one that was probably meant."""
    store, found = Store.read(spark, source), []
    for dimension, column, table in c.DIMENSIONS:
        names = c.unknown_names(store["catalog_feed"], store[table], column)
        found.append(c.closest_names(names, store[table], max_distance).select(F.lit(dimension).alias("dimension"), "*"))
    return found[0].union(found[1])
