"""The corpus operators with production parameters, as functions of ``(spark, folder)``.

``folder`` holds the tables as ``<name>.parquet``. Each function returns the
whole result for the whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    passages,
    quality,
    secret_scan,
    source_mix,
    token_counts,
    vector_search,
    warc,
)
from shopmarts.llm.frames import shared_folder, stored

# The date given to responses whose own date is unknown.
CRAWL_DATE = "2026-07-23T00:00:00Z"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: F.Column) -> F.Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before, lines dropped as repeated, and a digest of the text kept."""
    kept = line_dedup.dedup_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: quality score and decision, and whether its label was held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, table(spark, folder, "labels"))
    scored = quality.score_quality(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id",
        quality.held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: credentials of each kind, where they are, and a digest of the basic kinds."""
    found = secret_scan.scan_secrets(table(spark, folder, "documents"))

    def written(spans: F.Column) -> F.Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def of(*kinds: str) -> F.Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    base = of(*secret_scan.BASE_KINDS)
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in secret_scan.BASE_KINDS]
    return found.select(
        "doc_id", *counts, sha256(written(base)).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its ids' digest and its place in a training sequence."""
    docs = table(spark, folder, "documents")
    pieces = packing.tokenize_pieces(docs, vocabulary(packing.VOCABULARY), with_ids=False)
    return packing.pack(stored(pieces, "pieces"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside benchmark passages and the items they come from."""
    found = decontamination.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.array_join("near_items", ",").alias("near_items"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the class of near duplicates that it belongs to."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that two documents share, exactly or nearly."""
    return passages.shared_passages(table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer, from a first delivery of all documents."""
    docs = table(spark, folder, "documents")
    counted = token_counts.count_tokens(docs, vocabulary(packing.VOCABULARY), "word_bpe_49k")
    store = f"{shared_folder(docs)}/token-totals-{uuid.uuid4().hex}"
    token_counts.commit_batch(token_counts.signed(counted, 1), store, "documents")
    return token_counts.totals(spark, store)


def warc_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """The metadata and conversion records of all pages."""
    return warc.derive_records(warc.responses_of_pages(table(spark, folder, "pages"), CRAWL_DATE))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector its five best others by inner product of whole-number components."""
    vectors = vector_search.scaled_vectors(table(spark, folder, "embeddings"))
    return vector_search.top_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those of its source, the source's target, and the words that the mix takes of it."""
    mix = source_mix.mix_sources(table(spark, folder, "documents"))
    per_row = mix.groupBy("row_id", "doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
    return per_row.drop("row_id")
