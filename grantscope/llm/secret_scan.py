"""Finding credentials in texts: keywords first, exact patterns only where a keyword stands."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The kinds of secret, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm", "private_key")
# Keyword that each kind's pattern begins with.  Letters count in either case here;
# the patterns decide.
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
    "private_key": ("-----begin ",),
}
PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "github": re.compile(r"gh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
    "npm": re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])"),
    "private_key": re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----"),
}
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE, LEAST_ACCESS_KEY = 6, 20
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# One keyword automaton for each worker process.
_AUTOMATA: dict[str, object] = {}


def keyword_automaton():
    """An Aho-Corasick automaton of all keywords; a hit gives the kind and the keyword's length."""
    if "keywords" not in _AUTOMATA:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for kind, words in KEYWORDS.items():
            for word in words:
                automaton.add_word(word, (kind, len(word)))
        automaton.make_automaton()
        _AUTOMATA["keywords"] = automaton
    return _AUTOMATA["keywords"]


def base62_checksum(value: str) -> str:
    """The CRC-32 of ``value`` as six base-62 digits, as such tokens end with."""
    rest, digits = zlib.crc32(value.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return digits


def holds(kind: str, match: re.Match) -> bool:
    """Whether a match is long enough and its embedded checksum, if it has one, is right."""
    if kind == "assign":
        return len(match[1]) >= LEAST_VALUE
    if kind == "access":
        return len(match[0]) >= LEAST_ACCESS_KEY
    if kind in ("github", "npm"):
        return base62_checksum(match[1]) == match[2]
    return True


def lowered(text: str) -> str:
    """``text`` in lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of secrets in ``text``, by start and then kind.

    Positions count characters, the end is exclusive.  Matches of one kind do
    not overlap: the leftmost counts, and one that fails a check still uses up
    its text.
    """
    if not text:
        return []
    spans = [(m.start(), m.end(), "hex") for m in HEX_RUN.finditer(text)]
    ends = dict.fromkeys(PATTERNS, 0)
    hits = sorted({(last - size + 1, kind) for last, (kind, size) in keyword_automaton().iter(lowered(text))})
    for start, kind in hits:
        if start >= ends[kind] and (match := PATTERNS[kind].match(text, start)):
            ends[kind] = match.end()
            if holds(kind, match):
                spans.append((start, match.end(), kind))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def secret_spans(text: Column | str) -> Column:
    """The secrets in a text column as an array of (kind, start, end).

    A missing or empty text has none, so the array is empty and never null.
    """
    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda value: [{"kind": kind, "start": start, "end": end}
                                           for start, end, kind in find_secrets(value)])

    return spans(text)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) as doc_id and ``secrets``, one row for each input row."""
    return docs.select("doc_id", secret_spans("text").alias("secrets"))
