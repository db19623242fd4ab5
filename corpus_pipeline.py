"""Turn raw documents into packed training sequences, one stored stage after another.

Every stage reads what its predecessor kept and drops or rewrites documents;
all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm import decontamination, line_dedup, near_duplicates, packing, quality
from shopmarts.llm.frames import stored
from shopmarts.llm.over_folder import table, vocabulary


# A passage of a benchmark item drops a document from this many words on. Shorter items alone are no evidence.
LEAKED_WORDS = 10


def _aside(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with its own columns of these names, which a stage uses for its results, under others."""
    return docs.withColumnsRenamed({name: f"own {name}" for name in names if name in docs.columns})


def _restored(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, those put aside under their names again."""
    aside = {f"own {name}": name for name in docs.columns}
    return result.select(*[F.col(f"`{own}`").alias(name) if own in result.columns else name for own, name in aside.items()])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is too low."""
    model = quality.train_quality(docs, table(spark, sf_dir, "labels"))
    scored = quality.score_quality(_aside(docs, "score"), model)
    return _restored(scored.where(F.col("score") >= quality.KEEP_SCORE), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share; documents of which nothing is left go too."""
    kept = line_dedup.dedup_lines(_aside(docs, "n_lines", "n_dropped"))
    kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return _restored(kept.where((F.col("n_dropped") == 0) | (F.trim("text") != "")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_contamination(docs, table(spark, sf_dir, "benchmark"), slack=0)
    leaked = found.where(F.exists("spans", lambda s: s["end"] - s["start"] >= LEAKED_WORDS)).select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    pieces = packing.tokenize_pieces(docs, vocabulary(packing.VOCABULARY), with_ids=False)
    return packing.pack(stored(pieces, "pieces"))


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``; each result is stored before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
