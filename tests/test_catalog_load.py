"""Catalogue loads add everything or nothing."""

import os
import random

import pytest
from pyspark.sql import DataFrameWriter

from shoplens.operators.catalog import closest_names
from shoplens.plans import catalog
from shoplens.plans.quality import StoreRuleViolation


def sizes(store):
    return [(store[t].count(), store[t].select("id").distinct().count()) for t in ("brands", "categories", "products")]


def test_a_failed_write_adds_nothing_and_a_retry_each_row_once(spark, data_dir, scratch, monkeypatch):
    source = os.path.join(data_dir, "sf0.001")
    before = sizes(catalog.loaded_catalog(spark, source, scratch))
    write, failing = DataFrameWriter.parquet, 0
    while True:
        failing, written = failing + 1, 0

        def parquet(self, path, *args, **kwargs):
            nonlocal written
            written += 1
            if written == failing:
                raise OSError("disk full")
            return write(self, path, *args, **kwargs)

        with monkeypatch.context() as patched:
            patched.setattr(DataFrameWriter, "parquet", parquet)
            try:
                added = catalog.load_catalog_feed(spark, source, scratch).count()
                break
            except OSError:
                assert sizes(catalog.loaded_catalog(spark, source, scratch)) == before
    assert failing > 4 and added > 0
    after = sizes(catalog.loaded_catalog(spark, source, scratch))
    assert after[2] == (before[2][0] + added, before[2][1] + added)
    assert all(rows == ids for rows, ids in after)
    # All feed rows are dealt with, so another load finds none.
    assert catalog.load_catalog_feed(spark, source, scratch).count() == 0


@pytest.mark.parametrize("load", [catalog.load_catalog_feed])
def test_strict_loads_write_nothing_when_a_rule_is_broken(spark, data_dir, scratch, load):
    with pytest.raises(StoreRuleViolation):
        load(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/target", strict=True)
    assert not os.path.exists(f"{scratch}/target")


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_closest_names_equal_brute_force(spark, most):
    chance = random.Random(5)
    stored = [(i, "".join(chance.choices("abé", k=chance.randrange(9)))) for i in range(60)] + [(90, "Yamaha"), (91, "yamaha "), (92, None)]
    names = ["", "a", " YAMAHA", "yamahas", "yama", "Yaahma", *("".join(chance.choices("abcé", k=chance.randrange(11))) for _ in range(60))]
    names = sorted(set(names))
    found = closest_names(spark.createDataFrame([(n,) for n in names], "name STRING"), spark.createDataFrame(stored, "id BIGINT, name STRING"), most)
    expected = []
    for name in names:
        form = name.strip().lower()
        near = min((edits(form, s.strip().lower()), i, s) for i, s in stored if s is not None)
        expected.append((name, near[1], near[2], near[0]) if near[0] <= most else (name, None, None, None))
    assert sorted(map(tuple, found.collect())) == expected


def test_feed_names_are_matched(spark, data_dir):
    rows = catalog.match_feed_names(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len({(r.dimension, r.name) for r in rows}) == len(rows) > 0
    assert all(r.distance == 0 for r in rows if r.suggested_name and r.name.strip().lower() == r.suggested_name.lower())
