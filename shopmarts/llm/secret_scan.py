"""Find credentials in whole texts: keyword automaton, anchored patterns, checksums.

One pass of an Aho-Corasick automaton finds the keywords that a credential
can begin with; only there is the pattern of that kind tried, anchored at the
hit. Hexadecimal runs have no keyword: their own character class is the anchor.
Token formats that carry a checksum are reported only if it is right.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from shopmarts.llm.frames import map_batches, texts

# Letters of either case mean ASCII letters in every pattern.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

# What a text must hold, in lower case, for the pattern of a kind to be tried there.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}
BASE_KINDS = ("assign", "access", "hex")
ORDER = {"assign": 0, "access": 1, "hex": 2, "checked": 3}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = "array<struct<kind: string, start: int, end: int>>"


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_ok(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` written in six base-62 digits."""
    value = 0
    for c in check:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return checksum_ok(match[1], match[2])


def _lower(text: str) -> str:
    """Lower case with every character at its place."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower()[0] for c in text)
    return lower


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of each credential, by start and kind.

    Matches of one kind don't overlap: the leftmost wins, and a match that is
    too short is dropped together with the characters it covers.
    """
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    free = dict.fromkeys(PATTERNS, 0)
    hits = sorted({(last - size + 1, kind) for last, (kind, size) in _automaton().iter(_lower(text))})
    for start, kind in hits:
        if start >= free[kind] and (match := PATTERNS[kind].match(text, start)):
            free[kind] = match.end()
            if _accepted(kind, match):
                spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda s: (s[1], ORDER[s[0]]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id`` and ``secrets``, an array of kind, start and end.

    A NULL or empty text has no secrets; repeated rows are each scanned; other
    columns are not read. Texts of any length are scanned to the end.
    """

    def scan(batch):
        found = [[dict(kind=k, start=s, end=e) for k, s, e in find_secrets(t)] for t in texts(batch)]
        return {"doc_id": batch.column("doc_id"), "secrets": found}

    return map_batches(docs.select("doc_id", "text"), scan, f"doc_id bigint, secrets {SPANS}")
