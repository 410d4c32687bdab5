"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

STORE_TABLES = (
    "customers", "brands", "categories", "products", "product_views",
    "shop_orders", "order_items", "catalog_feed", "report_logs", "site_entries",
)


def sf_dir(data_dir: str, sf: str) -> str:
    return os.path.join(data_dir, sf)


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in STORE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(left: list[tuple], right: list[tuple], tol: float = 1e-9) -> None:
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, rb)
                assert math.isclose(x, y, rel_tol=tol, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
