"""Token totals by source, language and tokenizer, kept up to date from signed changes.

Totals are sums, so a change is enough to bring them up to date: a new document
counts +1, a deleted one -1, a revised one both, with its old and new count.
Every delivery of changes is one batch. It is folded to one row per group and
written under its name; sending a batch again replaces it by itself, and a
batch that failed halfway was never visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_partition, slices, texts
from shopmarts.llm.packing import DOCUMENTS, word_tokenizer

GROUP = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint, batch string"


def count_tokens(docs: DataFrame, vocabulary: str, tokenizer: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (its version) and ``n_tokens`` of every document.

    The tokenizer must drop white space. NULL and empty texts have no tokens.
    """

    def count(batches):
        for batch in slices(batches, DOCUMENTS):
            coded = word_tokenizer(vocabulary).encode(texts(batch))
            kept = {c: batch.column(c) for c in ("doc_id", "source", "lang")}
            yield kept | {"n_tokens": [len(ids) // 4 for ids in coded]}

    rows = docs.select("doc_id", "source", "lang", "text")
    counted = map_partition(rows, count, "doc_id bigint, source string, lang string, n_tokens bigint")
    return counted.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens")


def signed(counted: DataFrame, sign: int) -> DataFrame:
    """Counted documents as changes: 1 for documents that came, -1 for those that went."""
    return counted.withColumn("sign", F.lit(sign))


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the totals of ``before`` into those of ``after``: only rows that differ remain."""
    both = signed(before, -1).unionByName(signed(after, 1))
    net = both.groupBy("doc_id", *GROUP, "n_tokens").agg(F.sum("sign").alias("sign"))
    return net.where("sign <> 0")


def commit_batch(changes: DataFrame, store: str, batch: str) -> None:
    """Add a batch of changes to the totals in the folder ``store``; again changes nothing.

    A batch without changes still replaces what was committed under its name.
    """
    deltas = changes.groupBy(*GROUP).agg(
        F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")
    )
    _write_batch(deltas, store, batch)


def _write_batch(deltas: DataFrame, store: str, batch: str) -> None:
    present = deltas.sparkSession.createDataFrame([(None, None, None, 0, 0)], DELTAS.rsplit(",", 1)[0])
    rows = deltas.unionByName(present).withColumn("batch", F.lit(batch))
    rows.write.partitionBy("batch").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(store)


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per group over all committed batches; groups without documents are gone."""
    rows = spark.read.schema(DELTAS).parquet(store)
    sums = rows.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return sums.where("n_docs <> 0 OR n_tokens <> 0")


def compact(spark: SparkSession, store: str, target: str, batch: str) -> None:
    """Write the totals of ``store`` as the first batch of a new store, to go on from there."""
    _write_batch(totals(spark, store), target, batch)
