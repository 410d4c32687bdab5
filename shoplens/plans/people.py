"""Which customer accounts belong to one person, by the e-mails and phone numbers they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.sinks import run_folder
from shoplens.sources.store import Store


def contacts(customers: DataFrame) -> DataFrame:
    """``(customer_id, contact)``: each customer's e-mail and phone number in a form that is equal for equal ones.

    A phone number is its first eleven digits, with a leading 8 for 7.  Shorter
    numbers and empty e-mails are left out.
    """
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    digits = F.substring(F.regexp_replace("phone", "[^0-9]", ""), 1, 11)
    phone = F.when(F.length(digits) == 11, F.regexp_replace(digits, "^8", "7"))
    found = F.array(F.when(email != "", F.concat(F.lit("e-mail "), email)), F.concat(F.lit("phone "), phone))
    return customers.select(F.col("id").alias("customer_id"), F.explode(found).alias("contact")).dropna().distinct()


def linked_persons(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(customer_id, person_id)`` of customers who share a contact: the lowest id reached from each.

    In every pass a customer takes the lowest id known to any of its contacts, and
    then the id which that one has taken.  So the distance covered doubles, and long
    chains of accounts need few passes.
    """
    work = run_folder(spark, "people")
    shared = links.groupBy("contact").agg(F.min("customer_id").alias("a"), F.max("customer_id").alias("b")).where("a != b")
    links.join(shared.select("contact"), "contact", "left_semi").write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    persons = links.select("customer_id", F.col("customer_id").alias("person_id")).distinct()
    before, after, step = None, persons.agg(F.sum(F.col("person_id").cast("decimal(38,0)"))).first()[0], 0
    while after != before:  # ids only ever fall, so an equal sum means that none has changed
        least = links.join(persons, "customer_id").groupBy("contact").agg(F.min("person_id").alias("least"))
        reached = links.join(least, "contact").groupBy("customer_id").agg(F.min("least").alias("person_id"))
        further = reached.select(F.col("customer_id").alias("person_id"), F.col("person_id").alias("further"))
        reached.join(further, "person_id").select("customer_id", F.col("further").alias("person_id")).write.parquet(f"{work}/persons-{step}")
        persons = spark.read.parquet(f"{work}/persons-{step}")
        before, after, step = after, persons.agg(F.sum(F.col("person_id").cast("decimal(38,0)"))).first()[0], step + 1
    return persons


def merge_duplicate_customers(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store the person of every customer in ``<target>/people``; return the customers whose person has several accounts."""
    target = target or run_folder(spark, "customers")
    customers = Store.read(spark, source)["customers"]
    known = customers.select(F.col("id").alias("customer_id")).dropna().distinct()
    persons = known.join(linked_persons(spark, contacts(customers)), "customer_id", "left")
    persons = persons.select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))
    persons.write.mode("overwrite").parquet(f"{target}/people")
    people = spark.read.parquet(f"{target}/people")
    sizes = people.groupBy("person_id").agg(F.count("*").alias("customers")).where("customers > 1")
    return people.join(sizes, "person_id").select("customer_id", "person_id", "customers")
