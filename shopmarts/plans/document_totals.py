"""Token totals of the shop's texts, brought up to date without counting unchanged texts again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.staging import first_per_key
from shopmarts.sources.warehouse import Warehouse

LAYER, COUNTS, TOTALS = "marts", "document_tokens", "token_totals"


def count_tokens(documents: DataFrame) -> DataFrame:
    """Per document its number of tokens: runs of characters without white space, in the Unicode sense."""
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\p{IsWhite_Space}]+")), F.lit(0))
    return documents.select("doc_id", "source", "lang", tokens.cast("bigint").alias("tokens"))


def _publish(warehouse: Warehouse, counts: DataFrame) -> None:
    """Store the counts, and then the totals that follow from them; run again, a job that stopped between mends both."""
    warehouse.materialize(counts, LAYER, COUNTS)
    totals = warehouse.table(LAYER, COUNTS).groupBy("source", "lang")
    totals = totals.agg(F.count(F.lit(1)).alias("documents"), F.sum("tokens").alias("tokens"))
    warehouse.materialize(totals, LAYER, TOTALS)


def publish_token_totals(warehouse: Warehouse, documents: DataFrame) -> None:
    """Count a first delivery of documents and publish the totals per source and language."""
    _publish(warehouse, count_tokens(documents))


def restate_token_totals(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply new, revised and deleted documents to the published totals; the totals before and after.

    Of several changes of a document the one with the largest ``change_id`` decides. Only texts in the delivery are
    counted; the tokens of all others are taken from the stored counts. The same delivery again changes nothing.
    """
    before = warehouse.table(LAYER, TOTALS).checkpoint()
    order = [F.desc("change_id"), *[F.asc_nulls_last(c) for c in ("change", "text", "source", "lang")]]
    newest = first_per_key(changes, ["doc_id"], order)
    others = warehouse.table(LAYER, COUNTS).join(changes.select("doc_id"), "doc_id", "left_anti")
    counted = count_tokens(newest.where("NOT change <=> 'deleted'"))
    _publish(warehouse, others.unionByName(counted))

    def named(totals: DataFrame, when: str) -> DataFrame:
        return totals.select("source", "lang", *[F.col(c).alias(f"{c}_{when}") for c in ("documents", "tokens")])

    both = named(before, "before").unionByName(named(warehouse.table(LAYER, TOTALS), "after"), allowMissingColumns=True)
    sums = [f"{c}_{when}" for when in ("before", "after") for c in ("documents", "tokens")]
    return both.groupBy("source", "lang").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
