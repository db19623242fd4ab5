"""Mix the sources of a corpus to target weights by fair queueing.

Every source sends its documents in shuffled order, again from the start when
they run out. A document's virtual finish time is the number of words that its
source has sent by its end, divided by the source's target. So at any virtual
time all sources have sent the same share of their targets. Sorted by finish
time, the documents form the mix, which ends at the total budget.

Only built-in functions are used. Running totals are taken in buckets of about
4,096 documents, so that the largest source is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.llm.frames import stored
from shopmarts.llm.places import light, numbered

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 4096


def _buckets(rows: Column) -> Column:
    return F.floor(rows / BUCKET_ROWS) + 1


def _running(df: DataFrame, group: list[str], order: list[Column], value: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over the earlier rows, bucket after bucket.

    ``group`` ends with the column that numbers the buckets.
    """
    sums = df.groupBy(*group).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group[:-1]).orderBy(group[-1]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = df.withColumn("_own", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return own.join(offsets, group).withColumn("before", F.col("_offset") + F.col("_own")).drop("_offset", "_own")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: int) -> DataFrame:
    """``name``, ``documents``, ``source_size`` and ``target`` of every source.

    Sources in order of their names take the ``weights`` in turn and share
    ``budget`` times the size of all. No target exceeds ``repeats`` times its
    source's size; what is left over is shared again by weight among the others.
    """
    totals = sizes.groupBy("name").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    ranked = numbered(totals, [], ["name"], "sources")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = ranked.select("name", "documents", "source_size", weight.alias("weight"))
    limit = F.col("source_size") * repeats
    share, full, total = 0.0, -1, (ranked.agg(F.sum("source_size")).first()[0] or 0) * budget
    while True:
        above = limit <= F.col("weight") * share
        now = ranked.agg(F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        if now[0] == full or not now[2]:
            break
        full, share = now[0], (total - (now[1] or 0)) / now[2]
    target = F.least(limit.cast("double"), F.col("weight") * share)
    return ranked.select("name", "documents", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), budget: float = 1.0, repeats: int = 3, seed: int = 0
) -> DataFrame:
    """The documents that the mix takes, and those that it leaves out.

    Returns one row per document and turn of its source: ``row_id`` (of the
    document's row), ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``turn`` from 0, ``finish``, ``taken`` and ``place``. ``size`` counts words: runs
    without white space. ``taken`` words of the document, from its start, follow
    the first ``place`` words of the mix; sort by ``place`` to read it. The last document
    of a source is cut at its target. Documents that the mix doesn't reach have one row
    with 0 in ``taken`` and NULL in ``place``. ``finish`` is NULL in a source without words.

    Sources come by code point, a NULL one last. NULL and empty texts have no
    words. Repeated rows are documents of their own, and other columns are not
    looked at. The same rows, in any order, give the same mix; ``seed`` changes it.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~"))
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "source", name.alias("name"), words.alias("size"))
    sizes = stored(sizes, "sizes")
    targets = light(stored(source_targets(sizes, weights, budget, repeats), "targets"))

    chance = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = sizes.join(targets, "name").withColumn("chance", chance)
    dealt = dealt.withColumn("bucket", F.pmod("chance", _buckets(F.col("documents"))))
    sent = _running(dealt, ["name", "bucket"], [F.col("chance"), F.col("doc_id"), F.col("row_id")], "size")

    start = F.col("before") + F.col("turn") * F.col("source_size")
    turns = F.filter(
        F.sequence(F.lit(0), F.lit(repeats - 1)),
        lambda t: (t == 0) | (F.col("before") + t * F.col("source_size") < F.col("target")),
    )
    sent = sent.withColumn("turn", F.explode(turns)).withColumn("start", start)
    reached = F.least(F.col("size").cast("double"), F.greatest(F.floor("target") - F.col("start"), F.lit(0)))
    sent = sent.withColumn("taken", reached.cast("long"))
    end = F.col("start") + F.when(F.col("taken") > 0, F.col("taken")).otherwise(F.col("size"))
    finish = F.try_divide(end, F.col("target"))
    queue = sent.select(
        "row_id", "doc_id", "source", "size", "source_size", "target", "turn", finish.alias("finish"), "taken"
    )

    # Sources send evenly in virtual time, so equal spans of it hold about equally many documents.
    total, rows = targets.agg(F.sum(F.floor("target")), F.sum("documents")).first()
    spans = (rows or 0) // BUCKET_ROWS + 1
    in_mix = F.col("taken") > 0
    span = F.when(in_mix, F.floor(F.col("finish") * spans)).otherwise(spans + 1 + F.pmod("row_id", F.lit(spans)))
    order = [F.col("finish"), F.col("source"), F.col("doc_id"), F.col("turn"), F.col("row_id")]
    placed = _running(queue.withColumn("span", span), ["span"], order, "taken")
    left = F.greatest(F.lit(total or 0) - F.col("before"), F.lit(0))
    return placed.select(
        *[c for c in queue.columns if c != "taken"],
        F.least("taken", left).alias("taken"),
        F.when(in_mix & (left > 0), F.col("before")).alias("place"),
    )
