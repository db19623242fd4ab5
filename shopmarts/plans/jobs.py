"""The warehouse jobs: land, refresh, check, and the whole ELT run.

Each model is published with :meth:`Warehouse.materialize` and the next model
reads the published table, not the lazy plan of its input. That cuts the
lineage at every table (a lost executor recomputes from the last published
table, not from the raw feeds) and keeps each job's plan small. Staging tables
are all written before any mart, so a value that a strict cast cannot read
fails the run before a mart is replaced. Tables that do not read each other
(the feeds, the staging tables, the first marts) are written side by side.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopmarts.operators.quality import REPORT_SCHEMA, run_checks, standard_contract
from shopmarts.operators.star import MODEL_ORDER, build_model, build_tiers, upstream
from shopmarts.sources.csv import read_csv_feed
from shopmarts.sources.feeds import FEED_NAMES, RAW_SCHEMAS, load_feeds
from shopmarts.sources.warehouse import Warehouse

COUNTS_SCHEMA = "table_name string, row_count bigint"


# Tables of one tier published at the same time. Each write is still a
# distributed Spark job; running a few side by side keeps the executors busy
# while one job waits on its slowest tasks.
MAX_CONCURRENT_WRITES = 5


def publish_tier(
    warehouse: Warehouse,
    tables: Sequence[tuple[str, str, DataFrame]],
    on_published: Callable[[str, int], None] | None = None,
    max_concurrent: int = MAX_CONCURRENT_WRITES,
) -> dict[str, int]:
    """Publish ``(layer, name, df)`` tables that do not read each other, concurrently.

    Returns the rows written per table name. ``on_published`` runs on the
    calling thread as each table is published. If a write or the callback
    fails, the writes already started finish and the error is raised; no
    further table of the caller's plan is written.
    """
    for layer in dict.fromkeys(layer for layer, _, _ in tables):
        warehouse.ensure_layer(layer)
    counts: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=max(1, min(max_concurrent, len(tables)))) as pool:
        futures = {
            pool.submit(warehouse.materialize, df, layer, name): name for layer, name, df in tables
        }
        for future in as_completed(futures):
            name = futures[future]
            counts[name] = future.result()
            if on_published is not None:
                on_published(name, counts[name])
    return counts


def land_raw_feeds(
    feeds: Mapping[str, DataFrame], warehouse: Warehouse, layer: str = "raw"
) -> DataFrame:
    """Write every feed unchanged as a table of the raw layer; rows written per table."""
    counts = publish_tier(warehouse, [(layer, name, df) for name, df in feeds.items()])
    return warehouse.spark.createDataFrame([(n, counts[n]) for n in feeds], COUNTS_SCHEMA)


def land_csv_feeds(
    spark: SparkSession,
    paths: Mapping[str, str | list[str]],
    warehouse: Warehouse,
    layer: str = "raw",
    multi_line: bool = True,
) -> DataFrame:
    """Land feeds delivered as CSV files with a header as raw-layer tables.

    ``paths`` maps a feed name (such as ``raw_customers``) to its files or
    folder. Columns are read by header name and cast strictly to the feed's
    raw schema; text is kept exactly, padding included, and an empty field
    becomes NULL. A header that lacks a column of the schema raises
    ``ValueError`` before anything is written. Each file is read by one task, since values may hold line
    breaks; where none do, ``multi_line=False`` lets many tasks share a large file.
    """
    frames = {name: read_csv_feed(spark, p, RAW_SCHEMAS[name], multi_line=multi_line) for name, p in paths.items()}
    return land_raw_feeds(frames, warehouse, layer)


def refresh_models(
    warehouse: Warehouse,
    raw_layer: str = "raw",
    on_published: Callable[[str, int], None] | None = None,
    models: Sequence[tuple[str, str]] = MODEL_ORDER,
) -> DataFrame:
    """Rebuild the five staging and five mart tables from the raw layer.

    Returns the rows written per table, in build order. ``on_published`` is
    called after each table is published, for progress reporting. ``models``
    narrows the refresh to some tables, as ``(layer, name)`` in build order
    (see :func:`shopmarts.operators.star.upstream`); each must come after the
    models it reads.

    Models are written tier by tier (:func:`build_tiers`): all staging
    tables first, then the marts that read only staging, then the rest. The
    tables of one tier are written concurrently, and every model reads the
    published tables of earlier tiers, never their plans.
    """
    inputs: dict[str, DataFrame] = {
        name: warehouse.table(raw_layer, name)
        for name in FEED_NAMES
        if warehouse.exists(raw_layer, name)
    }
    counts: dict[str, int] = {}
    for tier in build_tiers(models):
        tier_tables = [(layer, name, build_model(name, inputs)) for layer, name in tier]
        counts.update(publish_tier(warehouse, tier_tables, on_published))
        for layer, name in tier:
            inputs[name] = warehouse.table(layer, name)
    return warehouse.spark.createDataFrame(
        [(name, counts[name]) for _, name in models], COUNTS_SCHEMA
    )


def published_tables(warehouse: Warehouse) -> Callable[[str], DataFrame]:
    """Resolve logical names such as ``marts.fct_orders`` to the warehouse's tables."""

    def resolve(qualified: str) -> DataFrame:
        layer, name = qualified.split(".", 1)
        return warehouse.table(layer, name)

    return resolve


def run_quality(warehouse: Warehouse, instant: str, max_age_days: int = 2) -> DataFrame:
    """The standard contract over the published tables, one row per check."""
    return run_checks(standard_contract(instant, max_age_days), published_tables(warehouse))


def contract_tables(instant: str = "1970-01-01 00:00:00") -> list[str]:
    """Names of the models the standard contract reads (the instant does not change them)."""
    contract = standard_contract(instant)
    names = {c.table for c in contract} | {getattr(c, "parent", "") for c in contract}
    return sorted(n.split(".", 1)[1] for n in names if n)


def publish_for_quality(feeds: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Land and refresh only what the standard contract reads; rows written per table.

    The clickstream feed and its staging table are left out, since no
    standard check reads them; on a real shop they are the largest tables.
    """
    models, needed_feeds = upstream(contract_tables())
    missing = [f for f in needed_feeds if f not in feeds]
    if missing:
        raise ValueError(f"the quality contract needs the feeds {missing}")
    landed = land_raw_feeds({f: feeds[f] for f in needed_feeds}, warehouse)
    return landed.unionByName(refresh_models(warehouse, models=models))


@dataclass
class EltResult:
    landed: DataFrame
    refreshed: DataFrame
    report: DataFrame
    passed: bool


def run_elt(
    feeds: Mapping[str, DataFrame],
    warehouse: Warehouse,
    instant: str,
    max_age_days: int = 2,
) -> EltResult:
    """Land the feeds, refresh the models, run the standard contract on the tables written.

    A failing check neither stops the run nor undoes a table; it makes
    ``passed`` false (and :func:`main` exit with status 1). The report carries
    ``run_passed``, the verdict, on every row.
    """
    spark = warehouse.spark
    landed = land_raw_feeds(feeds, warehouse)
    refreshed = refresh_models(warehouse)
    rows = run_quality(warehouse, instant, max_age_days).collect()
    passed = all(r["passed"] for r in rows)
    report = spark.createDataFrame(
        [(*tuple(r), passed) for r in rows], f"{REPORT_SCHEMA}, run_passed boolean"
    )
    return EltResult(landed, refreshed, report, passed)


def main(argv: list[str] | None = None) -> int:
    """``python -m shopmarts.plans.jobs FEED_FOLDER INSTANT [WAREHOUSE_ROOT]``.

    Exits with status 0 when every check passes and 1 otherwise.
    """
    args = sys.argv[1:] if argv is None else argv
    if len(args) not in (2, 3):
        print(main.__doc__, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("shopmarts-elt").getOrCreate()
    warehouse = Warehouse(spark, args[2] if len(args) == 3 else None)
    result = run_elt(load_feeds(spark, args[0]), warehouse, args[1])
    result.report.show(truncate=False)
    return 0 if result.passed else 1


if __name__ == "__main__":
    raise SystemExit(main())
