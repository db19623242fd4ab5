"""Feeds in, tables out: Parquet and CSV readers and writers and the warehouse."""

from shopmarts.sources.csv import read_csv_feed, read_csv_text, write_csv
from shopmarts.sources.feeds import (
    EXPORT_SCHEMAS,
    FEED_NAMES,
    RAW_SCHEMAS,
    load_feeds,
    read_parquet_feed,
)
from shopmarts.sources.file_order import read_csv_in_file_order
from shopmarts.sources.warehouse import Warehouse

__all__ = [
    "EXPORT_SCHEMAS",
    "FEED_NAMES",
    "RAW_SCHEMAS",
    "Warehouse",
    "load_feeds",
    "read_csv_feed",
    "read_csv_in_file_order",
    "read_csv_text",
    "read_parquet_feed",
    "write_csv",
]
