"""The test tables: their folders, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

FEEDS = (
    "raw_customers",
    "raw_products",
    "raw_orders",
    "raw_order_items",
    "raw_events",
    "order_export",
    "payment_export",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


def data_folder(name: str) -> str:
    """A folder of test tables: ``sf0.01``, ``odd`` (next to the scale folders), ..."""
    return f"{data_root()}/{name}"


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per feed of ``folder``."""
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
