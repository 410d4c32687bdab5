"""Accounts of one person, on contacts made up for the test."""

from shoplens.plans.people import contacts, linked_persons
from shoplens.sources.store import SCHEMAS


def persons(spark, rows):
    customers = spark.createDataFrame([(i, "name", email, phone, None) for i, email, phone in rows], SCHEMAS["customers"])
    return {r.customer_id: r.person_id for r in linked_persons(spark, contacts(customers)).collect()}


def test_contacts_are_compared_in_one_form(spark):
    rows = [
        (1, " Ann@Example.test", "8 (900) 000-00-01"),
        (2, "ann@example.test\t", None),
        (3, "other@example.test", "+7 900 000 00 01 ext. 5"),
        (4, " ", "900 000"),
        (5, "", "900 000"),
    ]
    assert persons(spark, rows) == {1: 1, 2: 1, 3: 1}


def test_long_chains_and_a_contact_of_many_accounts(spark):
    # Each account shares its e-mail with one neighbour and its phone number with the other.
    chain = [(i, f"e{i // 2}@example.test", f"{70000000000 + (i + 1) // 2}") for i in range(100, 140)]
    crowd = [(i, "all@example.test", None) for i in range(200, 260)]
    found = persons(spark, chain + crowd)
    assert found == {i: 100 for i in range(100, 140)} | {i: 200 for i in range(200, 260)}


def test_no_links(spark):
    assert persons(spark, [(1, "a@example.test", None)]) == {}
