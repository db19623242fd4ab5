"""Declarative data-quality checks over published tables.

A check names a table and a rule and yields a failing-row count; 0 passes.
``run_checks`` turns a list of checks into one lazy report DataFrame with one
row per check, in list order, and every check runs even when others fail.

To keep the number of scans down, every check whose count is a plain
aggregate over its table (not-null, accepted values, minimum row count,
freshness, user rules) is fused with the others on the same table into a
single ``agg``; the per-check counts are then unpivoted with ``inline``.
Uniqueness needs a group-by on the key and relationships an anti-join of
the child's per-key counts, so those run as their own small aggregates. Only one row per check ever reaches
the driver.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TableSource = Mapping[str, DataFrame] | Callable[[str], DataFrame]

REPORT_SCHEMA = (
    "position int, name string, kind string, passed boolean, failing_rows bigint, detail string"
)


def _resolve(tables: TableSource, name: str) -> DataFrame:
    return tables[name] if isinstance(tables, Mapping) else tables(name)


@dataclass(frozen=True)
class Check:
    """Base class: a named rule over one table."""

    table: str

    kind = "custom"

    @property
    def name(self) -> str:  # pragma: no cover - overridden
        raise NotImplementedError

    def aggregate(self) -> Column | None:
        """The failing-row count as an aggregate over the table, if it is one."""
        return None

    def failing_rows(self, tables: TableSource) -> DataFrame:
        """A one-row DataFrame with column ``failing_rows``."""
        expr = self.aggregate()
        assert expr is not None
        return _resolve(tables, self.table).agg(expr.cast("bigint").alias("failing_rows"))


@dataclass(frozen=True)
class NotNull(Check):
    """Rows whose column is NULL, repeated rows counting each time."""

    column: str = ""
    kind = "not_null"

    @property
    def name(self) -> str:
        return f"not_null: {self.table}.{self.column}"

    def aggregate(self) -> Column:
        return F.count_if(F.col(self.column).isNull())


@dataclass(frozen=True)
class Unique(Check):
    """Surplus rows on a key: a value seen n > 1 times adds n - 1; NULLs form one value."""

    column: str = ""
    kind = "unique"

    @property
    def name(self) -> str:
        return f"unique: {self.table}.{self.column}"

    def failing_rows(self, tables: TableSource) -> DataFrame:
        counts = _resolve(tables, self.table).groupBy(self.column).agg(F.count(F.lit(1)).alias("n"))
        return counts.where(F.col("n") > 1).agg(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("failing_rows")
        )


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Rows whose non-NULL value is outside an exact, case-sensitive allow-list."""

    column: str = ""
    allowed: tuple[str, ...] = ()
    kind = "accepted_values"

    def __post_init__(self) -> None:
        if not self.allowed:
            raise ValueError(f"{self.name}: the allow-list is empty")

    @property
    def name(self) -> str:
        return f"accepted_values: {self.table}.{self.column}"

    def aggregate(self) -> Column:
        return F.count_if(~F.col(self.column).isin(*self.allowed))


@dataclass(frozen=True)
class Relationships(Check):
    """Child rows whose non-NULL key matches no parent key."""

    column: str = ""
    parent: str = ""
    parent_column: str = ""
    kind = "relationships"

    @property
    def name(self) -> str:
        return f"relationships: {self.table}.{self.column} -> {self.parent}.{self.parent_column}"

    def failing_rows(self, tables: TableSource) -> DataFrame:
        # Child rows are counted per key before the anti-join, so the join
        # shuffles one row per key and map partition rather than every child
        # row; a key held by a third of the table costs one row per partition.
        child = (
            _resolve(tables, self.table)
            .select(F.col(self.column).alias("_k"))
            .where(F.col("_k").isNotNull())
            .groupBy("_k")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        parent = _resolve(tables, self.parent).select(F.col(self.parent_column).alias("_k"))
        return child.join(parent, "_k", "left_anti").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failing_rows")
        )


@dataclass(frozen=True)
class RowCountMin(Check):
    """1 when the table holds fewer than ``minimum`` rows, else 0."""

    minimum: int = 1
    kind = "row_count_min"

    @property
    def name(self) -> str:
        return f"row_count_min({self.minimum}): {self.table}"

    def aggregate(self) -> Column:
        return F.when(F.count(F.lit(1)) < self.minimum, 1).otherwise(0)


@dataclass(frozen=True)
class Freshness(Check):
    """1 when the newest time is more than ``max_age_days`` calendar days before ``instant``.

    Days are counted between calendar dates, so 23:00 on the 1st to 00:00 on
    the 4th is 3 days. Empty tables, all-NULL times and times after the
    instant pass. ``instant`` is text such as ``2026-07-23 00:00:00`` without a
    zone; the wall clock is never read.
    """

    column: str = ""
    max_age_days: int = 2
    instant: str = ""
    kind = "freshness"

    def __post_init__(self) -> None:
        if not self.instant:
            raise ValueError("freshness needs an explicit instant")

    @property
    def name(self) -> str:
        return f"freshness({self.max_age_days}d): {self.table}.{self.column}"

    def aggregate(self) -> Column:
        instant_date = F.lit(self.instant).cast("timestamp_ntz").cast("date")
        newest = F.max(F.col(self.column)).cast("date")
        return F.when(F.datediff(instant_date, newest) > self.max_age_days, 1).otherwise(0)


@dataclass(frozen=True)
class RowRule(Check):
    """A user's rule: rows for which ``violation`` is true fail; NULL does not fail."""

    rule: str = ""
    violation: Column | None = None
    kind = "custom"

    @property
    def name(self) -> str:
        return f"{self.rule}: {self.table}"

    def aggregate(self) -> Column:
        assert self.violation is not None
        return F.count_if(self.violation)


def run_checks(checks: Sequence[Check], tables: TableSource) -> DataFrame:
    """One report row per check, ordered by position (1-based list order)."""
    fused: dict[str, list[tuple[int, Check, Column]]] = {}
    frames: list[DataFrame] = []
    for position, check in enumerate(checks, start=1):
        expr = check.aggregate()
        if expr is not None:
            fused.setdefault(check.table, []).append((position, check, expr))
        else:
            frames.append(
                check.failing_rows(tables).select(
                    F.lit(position).alias("position"),
                    F.lit(check.name).alias("name"),
                    F.lit(check.kind).alias("kind"),
                    "failing_rows",
                )
            )
    for table, items in fused.items():
        counts = _resolve(tables, table).agg(
            *[expr.cast("bigint").alias(f"_c{position}") for position, _, expr in items]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(position).alias("position"),
                    F.lit(check.name).alias("name"),
                    F.lit(check.kind).alias("kind"),
                    F.col(f"_c{position}").alias("failing_rows"),
                )
                for position, check, _ in items
            ]
        )
        frames.append(counts.select(F.inline(rows)))
    if not frames:
        raise ValueError("run_checks needs at least one check")
    report = functools.reduce(DataFrame.unionByName, frames)
    return report.select(
        F.col("position").cast("int").alias("position"),
        "name",
        "kind",
        (F.col("failing_rows") == 0).alias("passed"),
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        F.lit(None).cast("string").alias("detail"),
    ).orderBy("position")


def quality_verdict(report: DataFrame) -> DataFrame:
    """Passed and failed counts and the verdict; an empty report passes."""
    counts = report.agg(
        F.count_if(F.col("passed")).cast("bigint").alias("n_passed"),
        F.count_if(~F.col("passed")).cast("bigint").alias("n_failed"),
    )
    return counts.select("n_passed", "n_failed", (F.col("n_failed") == 0).alias("passed"))


# Allowed values of the standard contract.
ORDER_STATUSES = ("completed", "shipped", "cancelled", "returned")
CUSTOMER_SEGMENTS = ("consumer", "smb", "enterprise")


def standard_contract(
    instant: str,
    max_age_days: int = 2,
    min_rows: int = 1,
    marts: str = "marts",
    stg: str = "stg",
) -> list[Check]:
    """The 18 standard checks on the star schema, in report order.

    ``marts`` and ``stg`` are the layer names used in the table names.
    """
    dim_c, dim_p = f"{marts}.dim_customers", f"{marts}.dim_products"
    fct, clv, daily = f"{marts}.fct_orders", f"{marts}.customer_lifetime_value", f"{marts}.daily_revenue"
    items = f"{stg}.stg_order_items"
    return [
        Unique(dim_c, "customer_id"),
        Unique(dim_p, "product_id"),
        Unique(fct, "order_id"),
        Unique(clv, "customer_id"),
        Unique(daily, "order_date"),
        NotNull(dim_c, "customer_id"),
        NotNull(dim_c, "email"),
        NotNull(fct, "order_id"),
        NotNull(fct, "customer_id"),
        NotNull(fct, "net_revenue"),
        AcceptedValues(fct, "status", ORDER_STATUSES),
        AcceptedValues(dim_c, "segment", CUSTOMER_SEGMENTS),
        Relationships(fct, "customer_id", dim_c, "customer_id"),
        Relationships(items, "order_id", fct, "order_id"),
        Relationships(items, "product_id", dim_p, "product_id"),
        RowCountMin(fct, min_rows),
        RowCountMin(dim_c, min_rows),
        Freshness(fct, "order_ts", max_age_days, instant),
    ]


def checks_of_kind(checks: Sequence[Check], kind: str) -> list[Check]:
    return [c for c in checks if c.kind == kind]


# The key that names a row of each table with row-level checks, by table name without layer.
ROW_KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "fct_orders": "order_id",
    "stg_order_items": "order_item_id",
}


def failing_rows(checks: Sequence[Check], tables: TableSource, row_keys: Mapping[str, str] = ROW_KEYS) -> DataFrame:
    """The rows behind failed checks: ``name``, ``row_id``, ``value`` and how many ``failing_rows`` share them.

    Covers unique, not-null, accepted-values and relationships checks on the
    tables of ``row_keys``; a unique check must be on that key. Per check,
    ``failing_rows`` adds up to its count in the report of ``run_checks``.
    """
    frames = []
    for check in checks:
        key = row_keys.get(check.table.split(".")[-1])
        if key is None or check.kind not in ("unique", "not_null", "accepted_values", "relationships"):
            continue
        value = F.col(check.column)
        rows = _resolve(tables, check.table).select(F.col(key).cast("bigint").alias("row_id"), value.alias("value"))
        if isinstance(check, NotNull):
            rows = rows.where(F.col("value").isNull())
        elif isinstance(check, AcceptedValues):
            rows = rows.where(~F.col("value").isin(*check.allowed))
        counts = rows.groupBy("row_id", "value").agg(F.count(F.lit(1)).alias("failing_rows"))
        if isinstance(check, Unique):
            counts = counts.withColumn("failing_rows", F.col("failing_rows") - 1).where("failing_rows > 0")
        elif isinstance(check, Relationships):
            parent = _resolve(tables, check.parent).select(F.col(check.parent_column).alias("value"))
            counts = counts.where(F.col("value").isNotNull()).join(parent, "value", "left_anti")
        frames.append(
            counts.select(F.lit(check.name).alias("name"), "row_id", F.col("value").cast("string"), "failing_rows")
        )
    if not frames:
        raise ValueError("failing_rows needs at least one row-level check")
    return functools.reduce(DataFrame.unionByName, frames)
