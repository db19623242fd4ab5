"""Exact nearest vectors by inner product, with a pivot table to rule candidates out.

One more component makes all candidates equally long, so that the largest
inner product with a query is the smallest distance to it. Distances from every
vector to a set of pivots are computed once. By the triangle inequality, the
largest difference between a query's and a candidate's distances to a pivot is
a lower bound of their own distance, and so bounds the product from above.
Candidates are evaluated in the order of that bound until no further one can
reach the best found. The bounds are exact; only how much they rule out
depends on the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_batches, map_partition, stored

PIVOTS = 32
# Vectors of each size that every query meets first.
KNOWN = 1024
# Components of all queries, and of all candidates, that a task holds at a time, about.
COMPONENTS = 1 << 19
CHUNK = 1024


def scaled_vectors(embeddings: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id``, ``size`` and ``vector``: each component times ``factor``, rounded down.

    Rows without an id, a vector or with a component that is NULL or not
    finite are left out.
    """
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = embeddings.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(usable)
    return rows.select(
        "vec_id", F.size(values).alias("size"), F.transform(values, lambda x: F.floor(x * factor)).alias("vector")
    )


def _rows(column, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def _table(batch: pa.RecordBatch) -> np.ndarray:
    """The distances to the pivots, one row per vector."""
    return np.frombuffer(b"".join(batch.column("distances").to_pylist())).reshape(batch.num_rows, -1)


class Pivots:
    """Some known vectors of one size, the first ``n`` of them pivots, and the length that all vectors are brought to."""

    def __init__(self, ids: np.ndarray, known: np.ndarray, n: int, longest: float) -> None:
        self.ids, self.known, self.vectors, self.longest = ids, known, known[:n], longest
        self.extra = self.added(self.vectors)

    def added(self, vectors: np.ndarray) -> np.ndarray:
        """The component that brings each vector to the common length."""
        return np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0))

    def distances(self, vectors: np.ndarray, extra: np.ndarray | float) -> np.ndarray:
        square = (vectors**2).sum(1)[:, None] + (self.vectors**2).sum(1) - 2 * vectors @ self.vectors.T
        return np.sqrt(np.maximum(square + (np.reshape(extra, (-1, 1)) - self.extra) ** 2, 0))

    def reached(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """The ``k``-th best score of each query among the known vectors, which its results can't fall below."""
        if len(self.ids) < k:
            return np.full(len(ids), -np.inf)
        scores = np.where(self.ids == ids[:, None], -np.inf, queries @ self.known.T)
        return np.partition(scores, -k, axis=1)[:, -k]


def choose_pivots(vectors: DataFrame, n: int) -> dict[int, Pivots]:
    """For each vector size, up to KNOWN vectors taken by a hash of the id, ``n`` of them as pivots."""
    by_hash = Window.partitionBy("size").orderBy(F.xxhash64("vec_id"), "vec_id")
    chosen = vectors.withColumn("turn", F.row_number().over(by_hash)).where(F.col("turn") <= max(n, KNOWN))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    longest = {r["size"]: r["longest"] for r in vectors.groupBy("size").agg(F.max(square).alias("longest")).collect()}
    held: dict[int, list] = {}
    for r in chosen.select("size", "turn", "vec_id", "vector").collect():
        held.setdefault(r["size"], []).append((r["turn"], r["vec_id"], r["vector"]))
    made = {}
    for size, rows in held.items():
        _, ids, known = zip(*sorted(rows))
        made[size] = Pivots(np.array(ids), np.array(known, np.float64).reshape(len(ids), size), n, longest[size])
    return made


def _runs(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Neighbouring rows of equal ``key`` as one batch each."""
    now, parts = None, []
    for batch in batches:
        marks = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in key])
        cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(marks)]):
            if b > a:
                mark = tuple(marks[a].tolist())
                if parts and mark != now:
                    yield now, pa.concat_batches(parts)
                    parts = []
                now = mark
                parts.append(batch.slice(a, b - a))
    if parts:
        yield now, pa.concat_batches(parts)


def search_group(queries: pa.RecordBatch, candidates: pa.RecordBatch, pivots: Pivots, k: int) -> dict:
    """For each query up to ``k`` best candidates of the group that can be among its best of all."""
    size = pivots.known.shape[1]
    (ids, asked, own), (names, vectors, table) = (
        (b.column("vec_id").to_numpy(), _rows(b.column("vector"), size), _table(b)) for b in (queries, candidates)
    )
    reach = (asked**2).sum(1) + pivots.longest
    table = np.ascontiguousarray(table.T)
    found = []
    for q, least in enumerate(queries.column("least").to_numpy().tolist()):
        apart = np.abs(table - own[q][:, None]).max(0)
        limit = (reach[q] - apart**2) / 2 + 1e-9 * reach[q] + 1e-6
        rows = np.flatnonzero((limit >= least) & (names != ids[q]))
        rows = rows[np.argsort(-limit[rows], kind="stable")]
        best, scores = rows[:0], np.zeros(0)
        for at in range(0, len(rows), CHUNK):
            some = rows[at : at + CHUNK]
            if limit[some[0]] < least:
                break
            best, scores = np.concatenate([best, some]), np.concatenate([scores, vectors[some] @ asked[q]])
            top = np.lexsort((names[best], -scores))[:k]
            best, scores = best[top], scores[top]
            if len(best) == k:
                least = max(least, scores[-1])
        good = scores >= least
        found.append((np.full(good.sum(), ids[q]), names[best[good]], scores[good].astype(np.int64)))
    return dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found))))


def top_products(vectors: DataFrame, is_query: F.Column, k: int, n_pivots: int = PIVOTS) -> DataFrame:
    """For every query its ``k`` other vectors with the largest inner product.

    ``vectors`` has ``vec_id``, ``size`` and whole-number ``vector``; only
    vectors of equal size meet. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id. Scores are exact while
    they stay below 2**53. All rows meet all queries in a grid of groups, whose
    number follows from the data alone; a task holds one group of queries and
    one of candidates. Every query starts from the score that it reaches with
    vectors known to all tasks, so a group only returns what may be a result.
    """
    pivots = vectors.sparkSession.sparkContext.broadcast(choose_pivots(vectors, n_pivots))

    def measure(batch):
        ids, size = batch.column("vec_id").to_numpy(), batch.column("size").to_numpy()
        asked = batch.column("asked").to_numpy(zero_copy_only=False)
        distances, least = [b""] * len(size), np.full(len(size), -np.inf)
        for s in np.unique(size).tolist():
            rows, near = np.flatnonzero(size == s), pivots.value[s]
            own, ask = _rows(batch.column("vector").take(pa.array(rows)), s), asked[rows]
            extra = np.where(ask, 0.0, near.added(own))
            for i, d in zip(rows.tolist(), near.distances(own, extra)):
                distances[i] = d.tobytes()
            least[rows[ask]] = near.reached(ids[rows[ask]], own[ask], k)
        return {c: batch.column(c) for c in ("vec_id", "size", "vector", "asked")} | {"distances": distances, "least": least}

    ddl = "vec_id bigint, size int, vector array<bigint>, asked boolean, distances binary, least double"
    asked = F.coalesce(is_query, F.lit(False))
    roles = F.when(asked, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    both = vectors.select("vec_id", "size", "vector", F.explode(roles).alias("asked"))
    table = stored(map_batches(both, measure, ddl), "pivot-table")
    held = {r["asked"]: r["held"] for r in table.groupBy("asked").agg(F.sum("size").alias("held")).collect()}
    asking, offering = (held.get(role, 0) // COMPONENTS + 1 for role in (True, False))

    def dealt(n: int) -> F.Column:
        return F.array(F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n)).cast("int"))

    def every(n: int) -> F.Column:
        return F.sequence(F.lit(0), F.lit(n - 1))

    key = ["size", "g", "h"]
    rows = table.withColumn("g", F.explode(F.when(F.col("asked"), every(offering)).otherwise(dealt(offering))))
    rows = rows.withColumn("h", F.explode(F.when(F.col("asked"), dealt(asking)).otherwise(every(asking))))
    rows = rows.repartition(*key).sortWithinPartitions(*key, F.desc("asked"))

    def search(batches):
        group, queries = None, None
        for (*now, asked), part in _runs(batches, [*key, "asked"]):
            if asked:
                group, queries = now, part
            elif now == group:
                yield search_group(queries, part, pivots.value[now[0]], k)

    found = map_partition(rows, search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
