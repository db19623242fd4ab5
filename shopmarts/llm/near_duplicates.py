"""Group documents whose texts are nearly the same.

Texts are compared by their runs of five words, weighted by how often a run
occurs in the text and, mildly, by how rare it is in the corpus. Improved
consistent weighted sampling draws samples that two texts share with a
probability equal to their weighted Jaccard similarity; texts that share all
samples of a band meet in a bucket. There each is compared exactly with one
leader, not with every other, so a group of very many copies costs about as
many comparisons as it has members. Texts that stay apart get more leaders,
twice as many each time.

Texts that merely have a long passage in common still fill large buckets. These
are dealt anew by their rarest runs: two texts that are alike must share one of
them, and texts that differ in more than a fifth rarely do. There the texts whose
runs most others hold lead first: they are closest to what a group was copied from,
so one of them links nearly all of it. The rounds go on until every two texts of a
bucket are linked or compared.
"""

from __future__ import annotations

import zlib
from itertools import count

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_partition, slices, stored, texts
from shopmarts.llm.words import hash_words, mix, shingles
from shopmarts.operators.components import connected_components

WORDS = 5
SIMILARITY = 0.8
# 9 bands of 3 samples: at similarity 0.8 a pair meets in some band with probability 0.998.
BANDS, ROWS = 9, 3
# Rounds over the buckets of bands, with 1 and 2 leaders each; what they leave goes to buckets of rare runs.
BAND_ROUNDS = 2
# In buckets of rare runs one text leads first, then so many times more in each round.
MORE_LEADERS = 16
# Runs are counted by their hash in this many places. So the frequency of a run is known if about one document in
# 900 has it, whatever the size of the corpus; rarer runs count as equally rare.
PLACE_BITS, BLOCK = 18, 1 << 12
# A run found in few documents weighs up to about a sixth more than one found in
# all. More weight would part copies that differ in a few words: what a large
# group of copies shares is frequent, what sets each apart is rare.
RARITY = 0.02
# Texts whose words a task holds at a time.
AT_ONCE = 512
# Leaders of a bucket whose texts are held together, so that another text comes once for all of them.
TOGETHER = 16
# Comparisons with leaders held together that are made in one place, about.
IN_ONE_PLACE = 256

_SAMPLES = BANDS * ROWS
_DRAWS = 1 << 16
_SALTS = mix(np.arange(1, -(-_SAMPLES // 4) + 1, dtype=np.uint64))
_RNG = np.random.default_rng(17)
_R = _RNG.gamma(2, 1, _DRAWS).astype(np.float32)
_LOG_C = np.log(_RNG.gamma(2, 1, _DRAWS)).astype(np.float32)
_BETA = _RNG.random(_DRAWS, dtype=np.float32)


def runs_of_texts(batch: list[str], size: int = WORDS):
    """For each text its words, and its distinct word runs in order with their counts."""
    words, bounds = hash_words(batch)
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        yield words[a:b], *np.unique(shingles(words[a:b], size), return_counts=True)


def _place_of(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def rarity_weights(docs: DataFrame) -> np.ndarray:
    """The weight of the word runs at each place, from their document frequency over all of ``docs``."""

    def count(batches):
        total, n = np.zeros(1 << PLACE_BITS, np.int32), 0
        for batch in slices(batches, AT_ONCE):
            for _, runs, _ in runs_of_texts(texts(batch)):
                total[_place_of(runs)] += 1  # once per text, also where two of its runs share a place
                n += 1
        # Most counts are 0 or small, so they travel compressed.
        blocks = [zlib.compress(b.tobytes(), 1) for b in (np.array([n], np.int32), *total.reshape(-1, BLOCK))]
        yield {"block": range(-1, len(blocks) - 1), "counts": blocks}

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(zlib.decompress(counts), np.int32).astype(np.int64)
        yield {"block": list(sums), "counts": [s.tobytes() for s in sums.values()]}

    ddl = "block int, counts binary"
    rows = map_partition(map_partition(docs.select("text"), count, ddl).repartition("block"), add, ddl)
    found = {r["block"]: np.frombuffer(r["counts"], np.int64) for r in rows.collect()}
    if not found:
        return np.ones(1 << PLACE_BITS, np.float32)
    n_docs = found.pop(-1)[0]
    frequency = np.concatenate([found[b] for b in sorted(found)])
    return (1 + RARITY * np.log((n_docs + 1) / (frequency + 1))).astype(np.float32)


def sample(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Consistent weighted samples of a set of runs: one hash per sample."""
    best = np.full(_SAMPLES, np.inf, np.float32)
    chosen = np.zeros(_SAMPLES, np.uint64)
    for at in range(0, len(runs), 16384):
        part, log_w = runs[at : at + 16384], np.log(weights[at : at + 16384])[:, None]
        mixed = mix(part[:, None] ^ _SALTS)
        k = mixed.view(np.uint16).reshape(len(part), -1)[:, :_SAMPLES]
        r, beta = _R[k], _BETA[k]
        step = np.floor(log_w / r + beta)
        cost = _LOG_C[k] - r * (step - beta + 1)
        low = cost.argmin(0)
        each = np.arange(_SAMPLES)
        better = cost[low, each] < best
        best[better] = cost[low, each][better]
        picked = mix(part[low] + step[low, each].astype(np.int64).astype(np.uint64))
        chosen[better] = picked[better]
    return chosen


def signatures(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document: ``text_key``, equal for equal word sequences, and ``bands``.

    A text without words is known by its characters. Texts shorter than one
    run have no bands: they are near duplicates only of equal ones.
    """

    def sign(batch):
        found, keys, bands = texts(batch), [], []
        for text, (words, runs, counts) in zip(found, runs_of_texts(found)):
            raw = words.tobytes() if len(words) else b"text" + text.encode("utf-8", "surrogatepass")
            keys.append(xxhash.xxh3_128_digest(raw))
            if len(words) < WORDS:
                bands.append([])
                continue
            drawn = sample(runs, counts * weights[_place_of(runs)]).reshape(BANDS, ROWS)
            joined = np.arange(1, BANDS + 1, dtype=np.uint64)
            for row in drawn.T:
                joined = mix(joined) + row
            bands.append(mix(joined).view(np.int64))
        return {"doc_id": batch.column("doc_id"), "text_key": keys, "bands": bands}

    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    ddl = "doc_id bigint, text_key binary, bands array<bigint>"
    return map_partition(rows, lambda batches: map(sign, slices(batches, AT_ONCE)), ddl)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two weighted sets, each given as ascending elements and their weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64)
    return float(shared / max(a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64) - shared, 1e-9))


def linked(pairs: DataFrame, docs: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of documents that are at least so similar, with their ``similarity``.

    One of each pair is its ``leader``; up to TOGETHER leaders have the same ``block``. Their texts
    go to each group of the block's comparisons once and the other texts stream past
    them, each once for all leaders of the block. So nothing but these few texts is held in memory.
    """
    sizes = pairs.groupBy("block").agg((F.floor(F.count(F.lit(1)) / IN_ONE_PLACE) + 1).alias("groups"))
    member = F.when(F.col("leader") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    dealt = pairs.select("block", "leader", member.alias("doc_id")).join(sizes, "block")
    dealt = dealt.select("block", F.pmod(F.xxhash64("doc_id"), "groups").alias("group"), "doc_id", "leader")
    members = dealt.groupBy("block", "group", "doc_id").agg(F.collect_list("leader").alias("leaders"))
    leaders = dealt.select("block", "group", F.col("leader").alias("doc_id")).distinct()
    wanted = members.withColumn("role", F.lit(1)).unionByName(leaders.withColumn("role", F.lit(0)), allowMissingColumns=True)
    rows = stored(wanted, "comparisons").hint("merge").join(docs.select("doc_id", "text"), "doc_id")

    def compare(batches):
        now, held = None, {}
        for batch in slices(batches, AT_ONCE):
            out = {"a": [], "b": [], "similarity": []}
            marks = zip(*(batch.column(c).to_pylist() for c in ("block", "group", "doc_id", "leaders", "role")))
            for (block, group, doc, others, role), (_, runs, counts) in zip(marks, runs_of_texts(texts(batch))):
                if now != (block, group):
                    now, held = (block, group), {}
                weighted = runs, counts * weights[_place_of(runs)]
                if role == 0:
                    held[doc] = weighted
                    continue
                for other in others:
                    if other in held and (alike := weighted_jaccard(weighted, held[other])) >= similarity:
                        for column, value in zip(out.values(), (max(doc, other), min(doc, other), alike)):
                            column.append(value)
            yield out

    spread = rows.repartition("block", "group").sortWithinPartitions("block", "group", "role")
    return map_partition(spread, compare, "a bigint, b bigint, similarity double")


def rare_run_buckets(docs: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """``bucket``, ``doc_id``, ``rest``, ``whole``, ``common``: documents at least ``similarity`` alike share a bucket, always.

    Take the runs of a document from the rarest to the commonest. If the first
    that it shares with another comes so late that the rest weighs less than
    ``similarity`` of the whole, the two cannot be alike. So only the runs
    before that point make buckets, and of these only those that others hold.
    ``rest`` is what the run and all after it weigh, ``whole`` the document.
    ``common`` is how many documents hold a run of this one, on average by weight.
    """

    def weigh(batches):
        for batch in slices(batches, 64):
            ids, runs, sizes = [], [], []
            for doc, (_, found, counts) in zip(batch.column("doc_id").to_pylist(), runs_of_texts(texts(batch))):
                ids.append(np.full(len(found), doc, np.int64))
                runs.append(found.view(np.int64))
                sizes.append((counts * weights[_place_of(found)]).astype(np.float64))
            yield {"doc_id": np.concatenate(ids), "run": np.concatenate(runs), "weight": np.concatenate(sizes)}

    runs = map_partition(docs.select("doc_id", "text"), weigh, "doc_id bigint, run bigint, weight double")
    held = stored(runs, "runs")
    holders = held.groupBy("run").agg(F.count("*").alias("holders"))
    whole = Window.partitionBy("doc_id")
    onwards = whole.orderBy(F.desc("holders"), "run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = held.join(holders, "run").select(
        F.col("run").alias("bucket"),
        "doc_id",
        "holders",
        F.sum("weight").over(onwards).alias("rest"),
        F.sum("weight").over(whole).alias("whole"),
        (F.sum(F.col("weight") * F.col("holders")).over(whole) / F.sum("weight").over(whole)).alias("common"),
    )
    # A millionth less, for sums that were rounded on the way.
    enough = F.col("rest") >= F.col("whole") * (similarity * (1 - 1e-6))
    return placed.where(enough & (F.col("holders") > 1)).drop("holders")


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after new ``links`` (``a``, ``b``, ``similarity``, and ``x`` and ``y``, their classes so far).

    ``classes`` has ``node``, ``component`` and ``closeness``, the sum of its similarities, for every linked
    document. Only links between different classes matter, so the search for components
    runs over few nodes however often two classes are linked.
    """
    joined = connected_components(links.select(F.col("x").alias("a"), F.col("y").alias("b")))
    ends = [F.struct(F.col(n).alias("node"), F.col(c).alias("component")) for n, c in (("a", "x"), ("b", "y"))]
    new = links.select(F.explode(F.array(*ends)).alias("end"), F.col("similarity").alias("closeness"))
    new = new.select("end.*", "closeness")
    nodes = classes.unionByName(new).groupBy("node", "component").agg(F.sum("closeness").alias("closeness"))
    moved = nodes.join(joined.select(F.col("node").alias("component"), F.col("component").alias("joined")), "component", "left")
    return moved.select("node", F.coalesce("joined", "component").alias("component"), "closeness")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id in its class, for every document with an id.

    Documents are in one class if a chain of pairs at least ``similarity``
    alike joins them. Texts of equal words are in one class whatever their
    length, texts without words if their characters are equal (NULL counts as
    empty).
    """
    spark, weights = docs.sparkSession, rarity_weights(docs)
    signed = stored(signatures(docs, weights), "signatures")
    first = signed.groupBy("text_key").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    first = stored(first.select("text_key", "first.*"), "distinct-texts")
    unknown = [F.lit(1.0).alias(c) for c in ("rest", "whole", "common")]
    buckets = first.select(F.explode("bands").alias("bucket"), "doc_id", *unknown)
    buckets = stored(buckets, "buckets")
    tried = None
    classes = spark.createDataFrame([], "node bigint, component bigint, closeness double")
    for turn in count():
        named = buckets.join(classes, F.col("doc_id") == F.col("node"), "left").select(
            *buckets.columns, F.coalesce("component", "doc_id").alias("component"), "closeness"
        )
        named = stored(named, "members")
        parts = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        mixed = stored(parts.where("low < high").select("bucket"), "mixed-buckets")
        if mixed.isEmpty():
            break
        named = named.join(mixed, "bucket", "left_semi")
        if turn == BAND_ROUNDS:
            left = docs.select("doc_id", "text").join(named.select("doc_id").distinct(), "doc_id", "left_semi")
            buckets = stored(rare_run_buckets(left, weights, similarity), "rare-run-buckets")
            continue
        # First the texts most like others, often what those are copies of. If a text without links led
        # instead, it would be compared with every copy of a large group although one link is enough.
        by_turn = Window.partitionBy("bucket").orderBy(
            F.desc("common"), F.desc_nulls_last("closeness"), F.xxhash64("doc_id", F.lit(turn)), "doc_id"
        )
        leaders = 2**turn if turn < BAND_ROUNDS else MORE_LEADERS ** (turn - BAND_ROUNDS - 1)
        lead = named.withColumn("place", F.row_number().over(by_turn)).where(F.col("place") <= leaders)
        renamed = {"doc_id": "b", "component": "other", "rest": "b_rest", "whole": "b_whole"}
        block = F.xxhash64("bucket", F.floor((F.col("place") - 1) / TOGETHER)).alias("block")
        lead = stored(lead.select("bucket", block, *(F.col(c).alias(n) for c, n in renamed.items())), "leaders")
        # What two texts share from this run on must be able to reach the similarity.
        needed = (F.col("whole") + F.col("b_whole")) * (similarity / (1 + similarity) * (1 - 1e-6))
        apart = F.col("component") != F.col("other")
        met = named.join(lead, "bucket").where(apart & (F.least("rest", "b_rest") >= needed))
        first_is_a = F.col("doc_id") > F.col("b")
        pairs = met.select(
            F.greatest("doc_id", "b").alias("a"),
            F.least("doc_id", "b").alias("b"),
            F.when(first_is_a, F.col("component")).otherwise(F.col("other")).alias("x"),
            F.when(first_is_a, F.col("other")).otherwise(F.col("component")).alias("y"),
            F.struct("block", F.col("b").alias("leader")).alias("held"),
        )
        # A pair that meets in several buckets is compared in one of them.
        pairs = pairs.groupBy("a", "b", "x", "y").agg(F.min("held").alias("held")).select("a", "b", "x", "y", "held.*")
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        done = lead.select("bucket", F.col("b").alias("doc_id"))
        buckets = named.select(buckets.columns).join(done, ["bucket", "doc_id"], "left_anti")
        if pairs.isEmpty():
            continue
        new = stored(linked(pairs, docs, weights, similarity).join(pairs, ["a", "b"]), "links")
        tried = pairs if tried is None else tried.unionByName(pairs)
        if not new.isEmpty():
            classes = stored(_merged(classes, new), "classes")
    named = first.join(classes, F.col("doc_id") == F.col("node"), "left").select(
        "text_key", F.coalesce("component", "doc_id").alias("class_id")
    )
    return signed.select("doc_id", "text_key").join(stored(named, "classes"), "text_key").select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without those that have a near duplicate of smaller ``doc_id``; rows without id stay."""
    extra = near_duplicates(docs, similarity).where("doc_id <> class_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti")
