"""Words of texts as 64-bit hashes, computed for whole batches at once.

A word is a longest run of ASCII letters, ASCII digits and non-ASCII
characters; ASCII letters count in lower case. Equal words have equal hashes,
and different words practically never do.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Maps a UTF-8 byte to itself, in lower case, or to 0 where no word goes on.
WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0
    for b in range(256)
)
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text begins among them.

    The second array has one entry more than there are texts: text ``i`` has
    the words from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    parts = [t.encode("utf-8", "surrogatepass").translate(WORD_BYTES) for t in texts]
    begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
    joined = b"\0".join([*parts, b""])
    hashes, starts, at = [], [], 0
    while at < len(joined):
        end = joined.find(b"\0", min(at + CHUNK, len(joined) - 1)) + 1
        data = np.frombuffer(joined, np.uint8, end - at, at)
        edge = np.diff((data != 0).astype(np.int8), prepend=np.int8(0))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        size = CHUNK + 65536
        up, down = _powers(size if len(data) <= size else 1 << len(data).bit_length())
        total = np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)
        before = np.where(first > 0, total[first - 1], np.uint64(0))
        hashes.append(mix((total[last - 1] - before) * down[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one run, an empty one has none."""
    n = len(words)
    if n == 0:
        return words
    size = min(size, n)
    out = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        out = (out + words[k : n - size + 1 + k]) * np.uint64(_BASE)
    return mix(out)
