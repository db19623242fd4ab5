"""Tokenize documents and pack them into fixed-length training sequences.

Documents are cut into full sequences and one shorter rest. The rests are
packed over the histogram of their lengths: longest lengths first, each into
the pack that is shortest so far and still has room. That makes a small table
of packing patterns with counts, which is joined back to the pieces by their
rank among the pieces of equal length. Only the histogram reaches the driver,
and it has at most one entry per possible length.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import zlib
from collections import Counter
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.llm.frames import map_partition, slices, stored, texts

SEQUENCE = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 800_000
# Punctuation that is a token of its own after a word; an apostrophe may belong to the word.
END_MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
# Documents tokenized at a time, to keep their words and ids few in memory.
DOCUMENTS = 500
# White space to str.split(), but not to tokenizers.
SEPARATORS = re.compile("[\x1c-\x1f]")


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordTokenizer(dict):
    """Token ids by a lower-casing byte-level tokenizer that drops white space.

    Such a tokenizer never joins characters across white space, so the ids of
    a text are those of its words, and this is a dictionary of words that fills
    itself: words of letters, with or without punctuation at their end, go
    straight to the merge model, all others through the whole tokenizer. A full
    dictionary is set aside, and words still met are taken over from it.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.bytes = _byte_characters()
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            stem = word.rstrip(END_MARKS)
            if stem == word:
                ids = self._piece(word) if is_lower_letters(word) else self._whole(word)
            elif not stem or is_lower_letters(stem):
                ids = (self[stem] if stem else b"") + self._piece(word[len(stem) :])
            else:
                ids = self._whole(word)
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        shown = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.bytes)
        tokens = [t.id for t in self.model.tokenize(shown)]
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, batch: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        return [
            self._whole(text)
            if SEPARATORS.search(text) or any(s in text for s in self.special)
            else b"".join(map(self.__getitem__, lowered(text).split()))
            for text in batch
        ]


def is_lower_letters(word: str) -> bool:
    return word.isalpha() and (word.isascii() or is_normalized("NFC", word)) and word == word.lower()


def lowered(text: str) -> str:
    """Lower case where that leaves the ids of a lower-casing tokenizer as they are."""
    if text.isascii():
        return text.lower()
    if "Σ" in text or not is_normalized("NFC", text):
        return text
    lower = text.lower()
    return lower if is_normalized("NFC", lower) else text


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker and file, so its dictionary lives on between tasks."""
    return WordTokenizer(path)


def tokenize_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """Cut every document's ids, its end id included, into pieces of ``length`` and a rest.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens`` and, unless left out, ``ids``
    (little-endian unsigned 32-bit numbers, which the CRC-32 is taken of). A
    NULL or empty text is one piece that holds the end id alone.
    """
    end, width = np.array([END_ID], "<u4").tobytes(), 4 * length
    ddl = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + ", ids binary" * with_ids
    names = [field.split()[0] for field in ddl.split(", ")]

    def cut(batches):
        for batch in slices(batches, DOCUMENTS):
            rows = []
            coded = word_tokenizer(vocabulary).encode(texts(batch))
            for doc, ids in zip(batch.column("doc_id").to_pylist(), coded):
                ids += end
                for at in range(0, len(ids), width):
                    piece = ids[at : at + width]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
            yield dict(zip(names, zip(*rows)))

    return map_partition(docs.select("doc_id", "text"), cut, ddl)


def shortest_pack_first(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns with their counts: lengths in each pattern add up to ``size`` at most.

    Lengths are placed longest first. Each goes to the packs that are shortest
    so far, if it fits there, else to new packs, as many as the pieces of that
    length need when packed among themselves.
    """
    open_packs: list[tuple[int, int, int, tuple[int, ...]]] = []
    done, made = [], 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_packs and -open_packs[0][0] >= length:
                free, _, count, pattern = heapq.heappop(open_packs)
                free, used = -free, min(left, count)
                if used < count:
                    heapq.heappush(open_packs, (-free, made := made + 1, count - used, pattern))
                left -= used
            else:
                free, pattern = size, ()
                used = -(-left // (size // length))
                left -= used
            free, pattern = free - length, (*pattern, length)
            if free:
                heapq.heappush(open_packs, (-free, made := made + 1, used, pattern))
            else:
                done.append((used, pattern))
    return done + [(count, pattern) for _, _, count, pattern in open_packs]


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """Where the pieces of each length go: from rank ``rank`` on, to ``sequence``, the next, and so on."""
    rows, ranks, sequence = [], Counter(), 0
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def ranked(pieces: DataFrame, parts: int) -> tuple[DataFrame, dict[int, int]]:
    """``pieces`` with ``rank``, counted from 0 among those of equal length, and the histogram.

    Pieces of one length are dealt to ``parts`` groups and ranked within each;
    the counts of the groups before are added. No length meets in one task.
    """
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int")
    dealt = pieces.withColumn("part", part)
    counts = stored(dealt.groupBy("length", "part").agg(F.count("*").alias("n")), "length-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "start")
    rows = dealt.withColumn("own", F.row_number().over(own) - 1).join(offsets, ["length", "part"])
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    return rows.withColumn("rank", F.col("own") + F.col("before")).drop("part", "own", "before"), histogram


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` (``doc_id``, ``start``, ``length`` up to ``size``) with ``sequence_id`` and ``offset``.

    Pieces of a sequence follow each other without a gap from offset 0. Equal
    rows are packed one by one. ``pieces`` is read three times: store it first
    if it is expensive to compute.
    """
    parts = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, histogram = ranked(pieces, parts)
    table = slots(shortest_pack_first(histogram, size))
    keys = (table["length"].to_numpy(np.int64) << 44) + table["rank"].to_numpy(np.int64)
    first, sequence, offset = (table[c].to_numpy(np.int64) for c in ("rank", "sequence", "offset"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 44) + rank.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank.to_numpy() - first[at], "offset": offset[at]})

    placed = rows.withColumn("placed", place("length", "rank"))
    return placed.select(*pieces.columns, "placed.sequence_id", "placed.offset")
