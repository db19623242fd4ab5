"""Hard negatives: vectors of another label that an anchor takes for nearly its own.

Scores are exact integer inner products. Every vector is held as its remainders
modulo a few small primes, one float32 matrix each. Products of remainders stay
below 2**22, so float32 matrix products lose nothing, and the Chinese remainder
theorem gives back the signed score.

An anchor first finds its positives, the best-scored vectors of its own label.
Its negatives for one positive are the best-scored vectors of other labels whose
score lies in a window below that of the positive: near enough to teach
something, and not so near that they are likely to be mislabelled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_partition, slices, stored

# Sums of products of remainders stay exact, and their rounded quotients right, up to here.
EXACT = 1 << 22
# Components multiplied in one matrix product.
STRIP = 1024
# Components of the candidates that one task holds, at most.
HELD = 1 << 22
# Anchors and candidates compared at once.
ANCHORS, CANDIDATES = 256, 8192
# Squared length from which a vector takes no part: scores and their multiples fit in 64 bits below.
LONGEST = 1 << 56
LEAST = np.iinfo(np.int64).min


def whole_vectors(embeddings: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id``, ``label``, ``size`` and ``vector``: each component times ``factor``, rounded down.

    Rows without an id, a label or a vector, with a component that is NULL or
    not finite, or so long that a score may not fit in 64 bits take no part. Of rows that
    share an id the one with the smallest label, then the smallest vector, counts.
    """
    values = F.col("embedding").cast("array<double>")
    limit = math.sqrt(LONGEST)
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * factor) < limit))
    rows = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(usable)
    scaled = F.transform(values, lambda x: F.floor(x * factor))
    rows = rows.select("vec_id", F.struct(F.col("label").cast("bigint").alias("label"), scaled.alias("vector")).alias("r"))
    one = rows.groupBy("vec_id").agg(F.min("r").alias("r"))
    one = one.select("vec_id", "r.label", F.size("r.vector").alias("size"), "r.vector")
    return one.where(_square("vector") < LONGEST)


def _square(vector: str) -> F.Column:
    return F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x)


def primes_for(size: int, longest: float) -> list[int]:
    """The largest usable primes whose product tells all scores up to ``longest`` apart, sign included."""
    half = min(1024, math.isqrt(EXACT // min(max(size, 1), STRIP)))
    found, product = [], 1
    for p in range(2 * half + 1, 2, -2):
        if product > 2 * longest + 2:
            break
        if all(p % d for d in range(3, math.isqrt(p) + 1, 2)):
            found.append(p)
            product *= p
    return found


def nearest_zero(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders modulo ``p`` between ``-p / 2`` and ``p / 2``."""
    return x - np.float32(p) * np.rint(x / np.float32(p))


def remainders(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All inner products of the rows of two matrices given by their remainders."""
    digits: list[np.ndarray] = []
    for p, x, y in zip(primes, a, b):
        rest = np.zeros((len(x), len(y)), np.float32)
        for at in range(0, x.shape[1], STRIP):
            rest = nearest_zero(rest + nearest_zero(x[:, at : at + STRIP] @ y[:, at : at + STRIP].T, p), p)
        # The score in mixed radix: each digit is what the ones before it leave, divided by their primes.
        for q, digit in zip(primes, digits):
            inverse = pow(q, -1, p)
            rest = nearest_zero(nearest_zero(rest - digit, p) * np.float32(inverse - p * (2 * inverse > p)), p)
        digits.append(rest)
    scores = np.zeros((len(a[0]), len(b[0])), np.int64)
    for p, digit in zip(reversed(primes), reversed(digits)):
        scores *= p
        scores += digit.astype(np.int64)
    return scores


def best_places(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest allowed scores of every row; ties go to the earlier column."""
    if scores.shape[1] > k:
        held = np.where(allowed, scores, LEAST)
        edge = np.partition(held, -k, axis=1)[:, -k, None]
        over, level = held > edge, allowed & (held == edge)
        allowed = over | (level & (level.cumsum(1, dtype=np.int32) <= k - over.sum(1, keepdims=True)))
    return np.nonzero(allowed)


class Block:
    """Candidates of one size, in order of their ids, cut into pieces."""

    def __init__(self, parts: list[pa.RecordBatch], size: int, primes: list[int]) -> None:
        self.ids = np.concatenate([p.column("vec_id").to_numpy() for p in parts])
        self.labels = np.concatenate([p.column("label").to_numpy() for p in parts])
        self.primes = primes
        self.rest = remainders(np.concatenate([_matrix(p, size) for p in parts]), primes)

    def scores(self, anchors: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, labels and scores of one piece after another."""
        for at in range(0, len(self.ids), CANDIDATES):
            cut = slice(at, at + CANDIDATES)
            yield self.ids[cut], self.labels[cut], exact_products(anchors, [r[cut] for r in self.rest], self.primes)


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, size)


# Columns of an anchor as a task sees them: batch, ids, labels and scores of some candidates to chosen rows.
Choose = Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], Iterator[dict]]


def meet_all(vectors: DataFrame, anchors: DataFrame, choose: Choose, ddl: str) -> DataFrame:
    """Score every anchor against all vectors of its size; ``choose`` picks what to keep.

    Every vector is in one block, and anchors, of which there are few, visit all
    blocks. A block grows with the square root of the table up to a fixed size,
    so that neither the blocks nor what they keep per anchor become too many.
    """
    n, longest, size = vectors.agg(
        F.count(F.lit(1)), F.coalesce(F.max(_square("vector")), F.lit(0.0)), F.coalesce(F.max("size"), F.lit(1))
    ).first()
    rows = max(1, min(int(16 * math.sqrt(n)), HELD // max(size, 1)))
    blocks = n // rows + 1
    extra = [c for c in anchors.columns if c not in vectors.columns]
    offered = vectors.select(
        "*",
        *[F.lit(None).cast(anchors.schema[c].dataType).alias(c) for c in extra],
        F.lit(0).alias("role"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
    )
    visits = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = anchors.select(*vectors.columns, *extra, F.lit(1).alias("role"), visits.alias("block"))
    dealt = offered.unionByName(asked).repartitionById(blocks, F.col("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        parts: dict[int, list] = {}
        held: dict[int, Block] = {}
        for batch in batches:
            roles, sizes = batch.column("role").to_numpy(), batch.column("size").to_numpy()
            for s in np.unique(sizes).tolist():
                own = batch.filter(pa.array((roles == 0) & (sizes == s)))
                if own.num_rows:
                    parts.setdefault(s, []).append(own)
                for few in slices(iter([batch.filter(pa.array((roles == 1) & (sizes == s)))]), ANCHORS):
                    if s in parts:
                        held[s] = Block(parts.pop(s), s, primes_for(s, longest))
                    if s in held:
                        rest = remainders(_matrix(few, s), held[s].primes)
                        for piece in held[s].scores(rest):
                            yield from choose(few, *piece)

    return map_partition(dealt.sortWithinPartitions("role", "vec_id"), run, ddl)


def _best(found: DataFrame, key: list[str], by: str, k: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), by)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_of_same_label(vectors: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """``anchor_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best others with the anchor's label."""

    def choose(batch, ids, labels, scores):
        own, label = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        at, place = best_places(scores, (labels == label[:, None]) & (ids != own[:, None]), k)
        yield {"anchor_id": own[at], "vec_id": ids[place], "score": scores[at, place]}

    found = meet_all(vectors, anchors, choose, "anchor_id bigint, vec_id bigint, score bigint")
    return _best(found, ["anchor_id"], "vec_id", k)


def hard_negatives(
    vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 10, lower: int = 30, upper: int = 90
) -> DataFrame:
    """For every anchor and each of its positives, the best vectors of other labels in the window.

    ``vectors`` is what :func:`whole_vectors` returns; only vectors of equal size
    meet. A negative scores at least ``lower`` and at most ``upper`` percent of
    the positive. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``; ties go to the
    smaller id. A positive with a score below 0 has an empty window, and an
    anchor without others of its label has no rows.
    """
    vectors = stored(vectors.select("vec_id", "label", "size", "vector"), "vectors")
    anchors = vectors.where(is_anchor)
    near = best_of_same_label(vectors, anchors, positives)
    own = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("positives")
    )
    asked = stored(anchors.join(own, "vec_id"), "anchors")

    def choose(batch, ids, labels, scores):
        own, label = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        other = labels != label[:, None]
        lists = batch.column("positives").to_pylist()
        for turn in range(positives):
            rows = np.array([i for i, p in enumerate(lists) if len(p) > turn], np.int64)
            if len(rows):
                ids_of = np.array([lists[i][turn]["id"] for i in rows])
                limit = np.array([lists[i][turn]["score"] for i in rows])[:, None]
                some = scores[rows]
                inside = other[rows] & (some >= -(-lower * limit // 100)) & (some <= upper * limit // 100)
                at, place = best_places(some, inside, negatives)
                yield {
                    "anchor_id": own[rows][at],
                    "positive_id": ids_of[at],
                    "positive_score": limit[at, 0],
                    "negative_id": ids[place],
                    "score": some[at, place],
                }

    ddl = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, score bigint"
    found = meet_all(vectors, asked, choose, ddl)
    return _best(found, ["anchor_id", "positive_id"], "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")
    )
