"""Keep every version of the customer dimension with the dates it was valid for."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.marts import CUSTOMER_COLUMNS
from shopmarts.sources.warehouse import Warehouse


def apply_customer_delivery(
    warehouse: Warehouse, customers: DataFrame, date: datetime.date, layer: str = "marts", name: str = "customer_history"
) -> None:
    """Bring the stored history up to date with a full delivery of the customer dimension.

    A customer whose columns are unchanged keeps the open row. Any other open row ends on ``date``, and what the
    delivery has instead begins then; a customer who vanished can so come back later. Deliveries must come in
    the order of their dates. The same delivery again changes nothing, and a corrected one of the same date replaces the first.
    """
    delivered = customers.select(*CUSTOMER_COLUMNS)
    none = F.lit(None).cast("date")
    new = delivered.withColumns({"valid_from": none, "valid_to": none})
    history = warehouse.table(layer, name) if warehouse.exists(layer, name) else new.where(F.lit(False))
    if not history.where((F.col("valid_from") > F.lit(date)) | (F.col("valid_to") > F.lit(date))).isEmpty():
        raise ValueError(f"{layer}.{name} already has a delivery later than {date}")
    # What ended on this very date is open again until the delivery is compared.
    ended = history.where(F.col("valid_to") < F.lit(date))
    current = history.where(F.col("valid_to").isNull() | (F.col("valid_to") == F.lit(date)))
    both = current.where(F.col("valid_from") < F.lit(date)).drop("valid_to").withColumn("delivered", F.lit(False))
    both = both.unionByName(new.drop("valid_to").withColumn("delivered", F.lit(True)))
    versions = both.groupBy(*CUSTOMER_COLUMNS).agg(
        F.coalesce(F.max("valid_from"), F.lit(date)).alias("valid_from"),
        F.when(~F.max("delivered"), F.lit(date)).alias("valid_to"),
    )
    warehouse.materialize(ended.unionByName(versions), layer, name)


def customers_on(history: DataFrame, date: datetime.date) -> DataFrame:
    """The customer dimension as it was delivered on, or last before, ``date``."""
    still = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date))
    return history.where((F.col("valid_from") <= F.lit(date)) & still).select(*CUSTOMER_COLUMNS)
