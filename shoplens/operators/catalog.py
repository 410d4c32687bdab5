"""Bringing supplier feed rows into the catalogue.

Feed rows name their brand and category; the catalogue stores ids.  Names
compare exactly (case, spaces and Unicode form matter), new names get ids
after the dimension's largest id in code-point order of name, and new
products get ids after the largest product id in feed order.  The brand and
category dimensions are small, so the planner broadcasts them to the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.audits import city_normal_form
from shoplens.operators.keys import assign_keys, max_id
from shoplens.operators.quality import price_fits

MAX_NAME = 150
DIMENSIONS = (("brand", "brand_name", "brands"), ("category", "category_name", "categories"))


def distinct_feed(feed: DataFrame) -> DataFrame:
    """Feed rows sharing a ``feed_id`` are copies: keep one."""
    return feed.dropDuplicates(["feed_id"])


def missing_names(names: DataFrame, dim: DataFrame, dimension: str) -> DataFrame:
    """``(dimension, id, name)`` for the names not yet in ``dim``, numbered after its largest id."""
    fresh = (
        names.where(F.col("name").isNotNull())
        .distinct()
        .join(dim.select("name"), "name", "left_anti")
    )
    numbered = assign_keys(fresh, [F.col("name")], max_id(dim))
    return numbered.select(F.lit(dimension).alias("dimension"), "id", "name")


def insert_missing_names(feed: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """New brand and category names carried by the feed, with their new ids."""
    dims = {"brands": brands, "categories": categories}
    parts = [
        missing_names(feed.select(F.col(col).alias("name")), dims[table], dimension)
        for dimension, col, table in DIMENSIONS
    ]
    return parts[0].unionByName(parts[1])


def resolve_names(feed: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Feed rows with ``brand_id`` and ``category_id`` looked up by exact name."""
    b = brands.select(F.col("name").alias("brand_name"), F.col("id").alias("brand_id"))
    c = categories.select(F.col("name").alias("category_name"), F.col("id").alias("category_id"))
    return feed.join(b, "brand_name", "left").join(c, "category_name", "left")


def unknown_name() -> Column:
    return (F.col("brand_name").isNotNull() & F.col("brand_id").isNull()) | (
        F.col("category_name").isNotNull() & F.col("category_id").isNull()
    )


def feed_failures(feed: DataFrame) -> DataFrame:
    """``(feed_id, rule)`` for every rule a feed row breaks."""
    rules = F.array(
        F.when(F.col("product_name").isNull(), F.lit("product_name_missing")),
        F.when(F.col("price").isNull(), F.lit("price_missing")),
        F.when(F.char_length("product_name") > MAX_NAME, F.lit("product_name_too_long")),
        F.when(F.col("price") <= 0, F.lit("price_not_positive")),
        F.when(F.col("price").isNotNull() & ~price_fits(F.col("price")), F.lit("price_too_large")),
    )
    return feed.select("feed_id", F.explode(rules).alias("rule")).where(F.col("rule").isNotNull())


def number_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_id`` after the largest product id, in ``feed_id`` order."""
    return assign_keys(rows, [F.col("feed_id")], max_id(products), "product_id")


def unknown_names(feed: DataFrame, dimension: DataFrame, column: str) -> DataFrame:
    """``(name, feed_rows)``: names in the feed that equal no stored one, and how many feed rows carry each."""
    names = feed.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name")).agg(F.count_distinct("feed_id").alias("feed_rows"))
    return names.join(dimension.select("name"), "name", "left_anti")


def closest_names(names: DataFrame, stored: DataFrame, max_distance: int = 2) -> DataFrame:
    """``names`` with the stored name of least edit distance between normal forms, or nulls beyond ``max_distance``.

    A stored name is cut into one part more than there may be edits, so that an
    edit-free part is left in any name near enough.  It lies at most
    ``max_distance`` places from its own.  Only pairs that share such a part are
    compared, and none that is near enough is missed.
    """
    parts = max_distance + 1
    edge = lambda length, part: F.floor(length * part / parts)
    length = F.length("form")
    keys = [F.struct(length.alias("length"), F.lit(i).alias("part"), F.col("form").substr(edge(length, i) + 1, edge(length, i + 1) - edge(length, i)).alias("piece")) for i in range(parts)]
    stored = stored.where(F.col("name").isNotNull()).select("id", "name", city_normal_form(F.col("name")).alias("form"))
    stored = stored.select(F.col("id").alias("suggested_id"), F.col("name").alias("suggested_name"), F.col("form").alias("_form"), F.explode(F.array(*keys)).alias("key"))

    def piece(change: int, part: int, shift: int) -> Column:
        """The key of a part, if a stored name is ``change`` longer and the part lies ``shift`` places further here."""
        other = length + change
        start, size = edge(other, part) + shift, edge(other, part + 1) - edge(other, part)
        key = F.struct(other.alias("length"), F.lit(part).alias("part"), F.col("form").substr(start + 1, size).alias("piece"))
        return F.when((other >= 0) & (start >= 0) & (start + size <= length), key)

    around = range(-max_distance, parts)
    names = names.withColumn("form", city_normal_form(F.col("name")))
    tried = names.select("name", "form", F.explode(F.array_distinct(F.array(*[piece(c, p, s) for c in around for p in range(parts) for s in around]))).alias("key"))
    pairs = tried.join(stored, "key").select("name", "form", "_form", "suggested_id", "suggested_name").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("form", "_form")).where(F.col("distance") <= max_distance)
    best = pairs.groupBy("name").agg(F.min(F.struct("distance", "suggested_id", "suggested_name")).alias("_best"))
    return names.drop("form").join(best, "name", "left").select(*[c for c in names.columns if c != "form"], "_best.suggested_id", "_best.suggested_name", "_best.distance")
