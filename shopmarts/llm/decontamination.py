"""Find benchmark passages in training documents with a positional inverted index.

The index is divided by documents: each row covers a block of documents and
lists, for every word in it, the ascending positions of that word. A benchmark
item becomes windows of consecutive words. In each block a window starts from
the positions of its rarest word there, and keeps those that the lists of its
other words, shifted by their distance, also hold, rarer words first. So a
search needs no shuffle, and a frequent word or a passage copied into very many
documents costs each block only its own share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_partition, stored, texts
from shopmarts.llm.words import hash_words

WINDOW = 10
# Characters of text in one block of the index, about.
BLOCK_SIZE = 8 << 20
# Characters of benchmark text sent to the tasks at a time; larger benchmarks take several passes.
PASS_CHARACTERS = 4_000_000

INDEX = (
    "doc_ids array<bigint>, bounds array<bigint>, terms binary, counts binary, positions binary"
)


def _blocks(batches):
    """Documents of a partition in blocks of about BLOCK_SIZE characters."""
    ids, held, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
            ids.append(doc)
            held.append(text)
            size += len(text)
            if size >= BLOCK_SIZE:
                yield ids, held
                ids, held, size = [], [], 0
    if ids:
        yield ids, held


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs``: one row per block of documents.

    ``bounds`` tells where each document begins among the block's words;
    ``terms`` has the hashes of the distinct words in ascending order,
    ``counts`` how often each occurs, ``positions`` their positions in turn.
    ``block`` tells the blocks apart once the index is stored.
    """

    def build(batches):
        for ids, held in _blocks(batches):
            words, bounds = hash_words(held)
            order = np.argsort(words, kind="stable").astype(np.uint32)
            ordered = words[order]
            first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(words) else order
            yield {
                "doc_ids": [ids],
                "bounds": [bounds],
                "terms": [ordered[first].tobytes()],
                "counts": [np.diff(np.append(first, len(words))).astype(np.uint32).tobytes()],
                "positions": [order.tobytes()],
            }

    blocks = map_partition(docs.select("doc_id", "text"), build, INDEX)
    return blocks.withColumn("block", F.monotonically_increasing_id())


def item_windows(items: list[tuple[str, str]], size: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: distinct windows of words with the item (its position in ``items``) of each.

    An item of fewer than ``size`` words, but not none, is one window.
    """
    words, bounds = hash_words([text or "" for _, text in items])
    found: dict[int, tuple[list, list]] = {}
    for k in range(len(items)):
        own = words[bounds[k] : bounds[k + 1]]
        if n := min(size, len(own)):
            rows, owners = found.setdefault(n, ([], []))
            own_rows = np.unique(np.lib.stride_tricks.sliding_window_view(own, n), axis=0)
            rows.append(own_rows)
            owners.append(np.full(len(own_rows), k))
    return {n: (np.concatenate(rows), np.concatenate(owners)) for n, (rows, owners) in found.items()}


def _near(values: np.ndarray, among: np.ndarray, slack: int) -> np.ndarray:
    """Whether ``among`` (ascending) has a number within ``slack`` of each value."""
    at = np.searchsorted(among, values - slack)
    return (at < len(among)) & (among[np.minimum(at, len(among) - 1)] <= values + slack)


class Block:
    """One row of the index, ready for searches."""

    def __init__(self, row: dict) -> None:
        self.doc_ids, self.bounds = row["doc_ids"], np.array(row["bounds"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        counts = np.frombuffer(row["counts"], np.uint32).astype(np.int64)
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        self.positions = np.frombuffer(row["positions"], np.uint32)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word among the terms, and how often it occurs."""
        at = np.minimum(np.searchsorted(self.terms, words), max(0, len(self.terms) - 1))
        if not len(self.terms):
            return at, np.zeros(words.shape, np.int64)
        return at, np.where(self.terms[at] == words, self.ends[at] - self.starts[at], 0)

    def find(self, terms: np.ndarray, counts: np.ndarray, slack: int) -> np.ndarray:
        """Where a window begins; with ``slack``, each word may be that far from its place."""
        order = np.argsort(counts, kind="stable")
        found = None
        for k in order.tolist():
            places = self.positions[self.starts[terms[k]] : self.ends[terms[k]]].astype(np.int64) - k
            found = places if found is None else found[_near(found, places, slack)]
            if not len(found):
                return found
        found = found[found >= 0]
        doc = np.searchsorted(self.bounds, found, "right")
        return found[found + len(terms) <= self.bounds[np.minimum(doc, len(self.bounds) - 1)]]


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Union of intervals as disjoint ones in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return list(zip(starts[new].tolist(), reach[np.append(new[1:] - 1, len(reach) - 1)].tolist()))


def _search_block(block: Block, windows: dict, slack: int) -> tuple[dict, dict, dict]:
    """By document (its place in the block): hit intervals, items found exactly, items found nearby."""
    spans: dict[int, list] = {}
    exact: dict[int, set] = {}
    near: dict[int, set] = {}
    for size, (rows, owners) in windows.items():
        terms, counts = block.look_up(rows)
        for k in np.flatnonzero(counts.min(1) > 0).tolist():
            for allowed, into in ((0, exact), (slack, near)):
                if allowed == 0 or slack:
                    for start in (found := block.find(terms[k], counts[k], allowed)).tolist():
                        doc = int(np.searchsorted(block.bounds, start, "right")) - 1
                        into.setdefault(doc, set()).add(int(owners[k]))
                        if not allowed:
                            spans.setdefault(doc, []).append((start, start + size))
                    if len(found) == counts[k].min():
                        break  # every place of the rarest word is a whole match, so none is left to be near
    return spans, exact, near


MATCHES = (
    "block bigint, place int, doc_id bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, "
    "items array<string>, near_items array<string>"
)


def search_index(index: DataFrame, items: list[tuple[str, str]], size: int = WINDOW, slack: int = 2) -> DataFrame:
    """Per document: its number of words, the word intervals that windows cover, and the items found.

    ``items`` has those with a whole window in the document, ``near_items``
    those that only have all words of a window within ``slack`` words of their
    places. 0 leaves proximity matches out. ``block`` and ``place`` in it tell
    rows of equal ``doc_id`` apart.
    """
    names = [str(name) for name, _ in items]
    held = index.sparkSession.sparkContext.broadcast(item_windows(items, size))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                spans, exact, near = _search_block(block, held.value, slack)
                n = len(block.doc_ids)
                out = {"block": [row["block"]] * n, "place": range(n), "doc_id": block.doc_ids}
                out |= {"n_words": np.diff(block.bounds), "spans": [], "items": [], "near_items": []}
                for doc, begin in enumerate(block.bounds[:-1].tolist()):
                    own = np.array(spans.get(doc, []), np.int64).reshape(-1, 2) - begin
                    out["spans"].append(
                        [{"start": a, "end": b} for a, b in _merged(own[:, 0], own[:, 1])] if len(own) else []
                    )
                    whole = exact.get(doc, set())
                    out["items"].append(sorted({names[i] for i in whole}))
                    out["near_items"].append(sorted({names[i] for i in near.get(doc, set()) - whole}))
                yield out

    return map_partition(index, search, MATCHES)


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, slack: int = 2) -> DataFrame:
    """What each document shares with the items of ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``spans`` (disjoint, ascending),
    ``items`` and ``near_items``. NULL texts have no words and match nothing;
    items without words are never found; rows of equal id stay separate.
    The benchmark is searched in passes of about PASS_CHARACTERS each, so its
    size is not limited.
    """
    index = stored(build_index(docs), "word-positions")
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = total // PASS_CHARACTERS + 1
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL")
    found = []
    for k in range(passes):
        part = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        found.append(search_index(index, [(r["item_id"], r["text"]) for r in part.collect()], size, slack))
    every = found[0]
    for one in found[1:]:
        every = every.unionByName(one)
    return (merge_passes(every) if passes > 1 else every).drop("block", "place")


def merge_passes(found: DataFrame) -> DataFrame:
    """One row per row of the documents from those of several passes over the benchmark."""
    together = found.groupBy("block", "place").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")),
    )

    def merge(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                own = np.array([(s["start"], s["end"]) for s in row["spans"]], np.int64).reshape(-1, 2)
                merged = _merged(own[:, 0], own[:, 1]) if len(own) else []
                row["spans"] = [{"start": a, "end": b} for a, b in merged]
                row["items"] = sorted(set(row["items"]))
                row["near_items"] = sorted(set(row["near_items"]) - set(row["items"]))
            yield {c: [r[c] for r in rows] for c in batch.schema.names}

    return map_partition(together, merge, MATCHES)
