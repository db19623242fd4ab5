"""Layers and tables of the warehouse, published atomically.

A layer (``raw``, ``stg``, ``marts``) is a catalog database; a table is a
Parquet folder registered in it. Publishing writes the new rows to a fresh
version folder first and only then points the catalog table at it, so a job
that stops half way through a write leaves the previous version in place and
never exposes a partial table; rerunning the job simply publishes again.

A large table can be divided by a date column. Each date is then a partition
with a folder of its own, so a question about some dates reads only those, and
some dates can be replaced without touching the files of the others.

Earlier version folders stay for readers that still use them.
:meth:`Warehouse.remove_replaced` removes those that the same object wrote;
folders of earlier runs are left for the operator's retention policy.
"""

from __future__ import annotations

import datetime
import threading
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmarts.sources.files import remove_own

# Name that Spark gives the folder of rows whose partition column is NULL.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Tables are written once and read often; this makes the shop's about a third smaller than Spark's default does.
COMPRESSION = "zstd"


def _columns(schema: StructType) -> list[tuple[str, str]]:
    """Column names and types; nullability is left out, as Parquet reads every column nullable."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class Warehouse:
    """A root folder with one catalog database per layer.

    ``root`` defaults to the session's ``spark.sql.warehouse.dir``; ``prefix``
    is prepended to database names so that several warehouses can share a
    catalog (for instance one per test run).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.prefix = prefix
        # Per table the version folder of every date (or of None, for a whole table) that this object published.
        self._in_use: dict[str, dict[object, str]] = {}
        self._replaced: dict[str, float] = {}
        self._switch = threading.Lock()

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def ensure_layer(self, layer: str) -> None:
        db = self.database(layer)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'"
        )

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def new_version_path(self, layer: str, name: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/{self.database(layer)}.db/{name}/v-{stamp}-{uuid.uuid4().hex[:12]}"

    def materialize(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace table ``layer.name`` with the rows of ``df``; return the rows written.

        The layer is created when missing. The rows are counted by an
        observation on the write itself, so no second job reads the new
        version back; Spark merges the count of each output partition once,
        so retried or speculative tasks do not inflate it. Of jobs that publish
        the same table at the same time, the last one to finish stays.
        """
        self.ensure_layer(layer)
        path = self.new_version_path(layer, name)
        observed = Observation(f"rows_written_{name}_{uuid.uuid4().hex[:8]}")
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            path, compression=COMPRESSION
        )
        rows = int(observed.get["rows"])
        target = self.qualified(layer, name)
        with self._switch:
            if not self.exists(layer, name):
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {target} USING parquet LOCATION '{path}'")
            if _columns(self.table(layer, name).schema) == _columns(df.schema) and not self._division(layer, name):
                self.spark.sql(f"ALTER TABLE {target} SET LOCATION '{path}'")
                self.spark.sql(f"REFRESH TABLE {target}")
            else:
                self._replace_definition(layer, name, f"USING parquet LOCATION '{path}'")
            self._note(target, {None: path}, whole=True)
        return rows

    def materialize_by_date(
        self, df: DataFrame, layer: str, name: str, by: str, only: Iterable[datetime.date | None] | None = None
    ) -> DataFrame:
        """Publish ``df`` as a table divided by the date column ``by``; ``data_date`` and ``row_count`` per date written.

        Rows without a date have a partition of their own. ``by`` becomes the last
        column. With ``only``, the rows replace those dates of the table and no
        others: a date of ``only`` without rows disappears, and ``df`` must not have
        rows of other dates. Each date changes over in one step.
        """
        self.ensure_layer(layer)
        path = self.new_version_path(layer, name)
        ordered = df.select(*[c for c in df.columns if c != by], by)
        # Few files per date, and several for a date that is large.
        ordered.hint("rebalance", by).write.partitionBy(by).mode("errorifexists").parquet(
            path, compression=COMPRESSION
        )
        written = self.spark.read.schema(ordered.schema).parquet(path)
        counts = written.groupBy(F.col(by).alias("data_date")).agg(F.count(F.lit(1)).alias("row_count"))
        rows = counts.orderBy(F.asc_nulls_last("data_date")).collect()
        folders = {r["data_date"]: f"{path}/{by}={r['data_date'] or _NO_VALUE}" for r in rows}
        target = self.qualified(layer, name)
        with self._switch:
            fits = (
                self.exists(layer, name)
                and self._division(layer, name) == [by]
                and _columns(self.table(layer, name).schema) == _columns(ordered.schema)
            )
            if only is not None and not fits:
                raise ValueError(f"{layer}.{name} has no dates to replace: it lacks the columns or is not divided by {by}")
            if not fits:
                columns = ", ".join(f"`{n}` {t}" for n, t in _columns(ordered.schema))
                # The location itself stays empty; every date has its own.
                definition = f"({columns}) USING parquet PARTITIONED BY (`{by}`) LOCATION '{path}-dates'"
                self._replace_definition(layer, name, definition, self._adding(by, folders) if folders else "")
            else:
                stored = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {target}").collect()}
                held = {None if d == _NO_VALUE else datetime.date.fromisoformat(d) for d in stored}
                for date in held & folders.keys():
                    self.spark.sql(f"ALTER TABLE {target} {self._partition(by, date)} SET LOCATION '{folders[date]}'")
                new = {d: f for d, f in folders.items() if d not in held}
                if new:
                    self.spark.sql(f"ALTER TABLE {target} {self._adding(by, new)}")
                gone = (held if only is None else held & set(only)) - folders.keys()
                if gone:
                    self.spark.sql(
                        f"ALTER TABLE {target} DROP IF EXISTS {', '.join(self._partition(by, d) for d in gone)}"
                    )
                self.spark.sql(f"REFRESH TABLE {target}")
            self._note(target, dict.fromkeys(only or (), "") | dict.fromkeys(folders, path), whole=only is None)
        return self.spark.createDataFrame(rows, "data_date date, row_count bigint")

    def remove_replaced(self, unused_for: float = 3600.0) -> list[str]:
        """Remove version folders that this object wrote and replaced over ``unused_for`` seconds ago.

        A job that began to read before that may still need them, so choose a
        time longer than any job takes. Returns the folders removed.
        """
        with self._switch:
            old = [path for path, since in self._replaced.items() if time.monotonic() - since >= unused_for]
            for path in old:
                remove_own(self.spark, path)
                del self._replaced[path]
        return old

    def _division(self, layer: str, name: str) -> list[str]:
        columns = self.spark.catalog.listColumns(f"{self.database(layer)}.{name}")
        return [c.name for c in columns if c.isPartition]

    @staticmethod
    def _partition(by: str, date: datetime.date | None) -> str:
        return f"PARTITION (`{by}` = {'NULL' if date is None else f'''DATE'{date}\''''})"

    def _adding(self, by: str, folders: dict) -> str:
        return "ADD IF NOT EXISTS " + " ".join(f"{self._partition(by, d)} LOCATION '{f}'" for d, f in folders.items())

    def _replace_definition(self, layer: str, name: str, definition: str, partitions: str = "") -> None:
        """Give a table other columns or another division: complete under a passing name, then renamed."""
        passing = self.qualified(layer, f"{name}_{uuid.uuid4().hex[:8]}")
        self.spark.sql(f"CREATE TABLE {passing} {definition}")
        if partitions:
            self.spark.sql(f"ALTER TABLE {passing} {partitions}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, name)}")
        self.spark.sql(f"ALTER TABLE {passing} RENAME TO {self.qualified(layer, name)}")

    def _note(self, target: str, folders: dict, whole: bool) -> None:
        """Remember which folders the table uses, and since when it no longer uses others."""
        before = self._in_use.get(target, {})
        now = {**({} if whole else before), **folders}
        self._in_use[target] = {date: path for date, path in now.items() if path}
        for path in set(before.values()) - set(now.values()):
            self._replaced[path] = time.monotonic()
