"""Remove lines that many documents share, reversibly, from exact reference counts.

The reference table has one row per document and distinct line key: what a
document contributes is known exactly, so a deleted document takes back just
that. Keys found in enough documents are *repeated*; sharded cuckoo filters
over the repeated keys let most references pass without touching the exact
table, and take insertions and deletions as keys become repeated or cease to.

A line's key is the line without ASCII white space at both ends and with ASCII
letters in lower case. Keys below the minimum length never count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.cuckoo import CuckooFilter
from shopmarts.llm.frames import map_batches, stored, texts, with_columns

WHITE = " \t\n\x0b\x0c\r"
MIN_DOCS = 3
MIN_LENGTH = 20
KEYS_PER_SHARD = 1_000_000
# Filters up to this size in all go to every task; beyond it the exact join does without them.
FILTER_BYTES = 64 << 20
_MARKS = "_line_keys_to_drop"


def line_keys(text: str, min_length: int = MIN_LENGTH) -> list[bytes | None]:
    """The 16-byte key of every line of ``text``; None where the line is too short to count."""
    stripped = (line.strip(WHITE) for line in text.split("\n"))
    return [xxhash.xxh3_128_digest(s.encode().lower()) if len(s) >= min_length else None for s in stripped]


def line_references(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The exact reference table: ``doc_id`` and ``key``, once per document and distinct key.

    NULL texts and documents without an id refer to nothing.
    """

    def refer(batch):
        ids, keys = [], []
        for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
            own = {k for k in line_keys(text, min_length) if k}
            keys.extend(own)
            ids.extend([doc] * len(own))
        return {"doc_id": ids, "key": keys}

    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    return map_batches(rows, refer, "doc_id bigint, key binary")


def update_references(references: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """The reference table after documents came (``added``) and went (``removed``, by ``doc_id``)."""
    kept = references.join(removed.select("doc_id").distinct(), "doc_id", "left_anti")
    return kept.unionByName(line_references(added))


def repeated_lines(references: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Keys in at least ``min_docs`` documents: ``key``, ``n_docs`` and ``keeper``, the largest id."""
    counts = references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
    return counts.where(F.col("n_docs") >= min_docs)


def shard_of(key: str, shards: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def _hashes(keys) -> np.ndarray:
    """The first eight bytes of each key."""
    joined = b"".join(keys)
    return np.frombuffer(joined, np.uint64).reshape(-1, 2)[:, 0].copy()


def build_filters(repeated: DataFrame, shards: int) -> DataFrame:
    """One cuckoo filter per shard of the repeated keys: ``shard``, ``filter``."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.of(_hashes(rows["key"]).tolist())
        return pd.DataFrame({"shard": rows["shard"][:1], "filter": [made.to_bytes()]})

    rows = repeated.select(shard_of("key", shards).alias("shard"), "key")
    return rows.groupBy("shard").applyInPandas(build, "shard int, filter binary")


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, shards: int) -> DataFrame:
    """Filters after the repeated keys changed from ``before`` to ``after``.

    Only keys that became repeated are inserted and only those that ceased to
    be are deleted. A shard whose filter is full is built anew from ``after``.
    """
    change = (
        before.select("key", F.lit(-1).alias("sign"))
        .unionByName(after.select("key", F.lit(1).alias("sign")))
        .groupBy("key")
        .agg(F.sum("sign").alias("sign"), F.max("sign").alias("live"))
        .select(shard_of("key", shards).alias("shard"), "key", "sign", "live")
    )

    def apply(held: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        shard = (held if len(held) else rows)["shard"].iloc[0]
        live = _hashes(rows["key"][rows["live"] > 0]).tolist()
        if len(held):
            made = CuckooFilter.from_bytes(held["filter"].iloc[0])
            for value in _hashes(rows["key"][rows["sign"] < 0]).tolist():
                made.delete(value)
            if not all([made.insert(v) for v in _hashes(rows["key"][rows["sign"] > 0]).tolist()]):
                made = CuckooFilter.of(live)
        else:
            made = CuckooFilter.of(live)
        return pd.DataFrame({"shard": [shard], "filter": [made.to_bytes()]})

    return (
        filters.groupBy("shard").cogroup(change.groupBy("shard")).applyInPandas(apply, "shard int, filter binary")
    )


def maybe_repeated(references: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """References whose key may be repeated; all of them if the filters are too large to send."""
    size = filters.agg(F.sum(F.length("filter"))).first()[0] or 0
    if size > FILTER_BYTES:
        return references
    held = references.sparkSession.sparkContext.broadcast(
        {r["shard"]: bytes(r["filter"]) for r in filters.collect()}
    )
    opened: dict[int, CuckooFilter] = {}

    def probe(batch):
        shard, hashes = batch.column("shard").to_numpy(), _hashes(batch.column("key").to_pylist())
        hit = np.zeros(len(shard), bool)
        for s in np.unique(shard).tolist():
            if s in held.value:
                opened[s] = opened.get(s) or CuckooFilter.from_bytes(held.value[s])
                rows = shard == s
                hit[rows] = opened[s].contains(hashes[rows])
        hits = pa.array(hit)
        return {c: batch.column(c).filter(hits) for c in ("doc_id", "key")}

    rows = references.select("doc_id", "key", shard_of("key", shards).alias("shard"))
    return map_batches(rows, probe, "doc_id bigint, key binary")


def drop_lines(docs: DataFrame, references: DataFrame, repeated: DataFrame, filters: DataFrame, shards: int):
    """``docs`` without the repeated lines, except in the document that keeps them."""
    marked = (
        maybe_repeated(references, filters, shards)
        .join(repeated, "key")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.collect_set("key").alias(_MARKS))
    )

    def rewrite(batch):
        kept_texts, n_lines, n_dropped = [], [], []
        for text, marks in zip(texts(batch), batch.column(_MARKS).to_pylist()):
            lines = text.split("\n")
            kept = lines
            if marks:
                drop = set(marks)
                kept = [line for line, key in zip(lines, line_keys(text, 0)) if key not in drop]
            kept_texts.append("\n".join(kept))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(kept))
        return {"text": kept_texts, "n_lines": n_lines, "n_dropped": n_dropped}

    names = [c for c in docs.columns if c != _MARKS]
    return with_columns(
        docs.join(marked, "doc_id", "left"), rewrite, "text string, n_lines bigint, n_dropped bigint", names
    )


def dedup_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` without lines found in ``min_docs`` documents, except in the one with the largest id.

    Adds ``n_lines`` (before) and ``n_dropped``. A NULL text becomes the empty
    text, which is one line. Rows of equal ``doc_id`` count as so many
    documents and are treated alike; rows without an id stay as they are.
    """
    references = stored(line_references(docs, min_length), "line-references")
    repeated = stored(repeated_lines(references, min_docs), "repeated-lines")
    shards = repeated.count() // KEYS_PER_SHARD + 1
    filters = stored(build_filters(repeated, shards), "line-filters")
    return drop_lines(docs, references, repeated, filters, shards)
