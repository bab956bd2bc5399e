"""Replacing personal data by keyed surrogates of the same type and format.

A surrogate comes from a keyed permutation of all values with the original's
format: digits stay digits, vowels vowels, and separators, script and case stay
as they are.  The same entity so gets the same surrogate everywhere, and two
entities never share one, without any table of them.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import ip_address

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that may replace one another; other letters are replaced by neighbours of their script.
ALPHABETS = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "àáâäãåèéêëìíîïòóôöõùúûü",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
# Last letters of most women's names, kept so that a name goes on telling the gender.
FEMALE_ENDINGS = "aаяα"
# Given names, by gender and script; a name is replaced by another of its row.
GIVEN_NAMES = (
    ("james", "john", "robert", "michael", "david", "thomas", "peter", "paul", "hans", "jürgen", "pierre", "jean",
     "carlos", "juan", "luis", "miguel"),
    ("mary", "anna", "linda", "susan", "sarah", "laura", "emma", "julia", "ursula", "sabine", "marie", "claire",
     "carmen", "lucia", "elena", "sofia"),
    ("иван", "алексей", "сергей", "дмитрий", "николай", "михаил"),
    ("анна", "мария", "ольга", "елена", "наталья", "татьяна"),
)
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа")

# Words that a person's name follows.
INTRODUCTIONS = ("[Mm]y name is", "I am called", "Dear", "Sincerely,", "[Rr]egards,", "[Ii]ch heiße", "[Mm]ein Name ist", "Lieber?",
                 "[Jj]e m'appelle", "[Mm]e llamo", "[Mm]i nombre es", "[Mm]eu nome é", "[Мм]еня зовут")
# Words after a number that make it a plain count.
COUNTED = "units|items|rows|people|users|times|bytes|tokens|words|views|votes|euros|dollars|Stück|Euro|unidades|unités|штук"

CAPITALISED = r"[^\W\d_a-zß-öø-ÿа-я][^\W\d_]+"
GIVEN = "|".join(name.capitalize() for row in GIVEN_NAMES for name in row)
# Phone numbers as written with a country code, and in each language's countries.
# An IP address, card or further phone number after a space is not part of the number before it.
OTHER = r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)|\d{4}[ -]\d{4}[ -]\d{4}|0\d{2,4}[ /-]\d{3}"
INTERNATIONAL = (r"(?<![\w+])\+(?:[17](?:\)?[ \u00a0\u202f./-]?\(?\d){10}"
                 rf"|\d(?:\)?(?:[ \u00a0\u202f](?!{OTHER})|[./-])?\(?\d){{6,14}})(?!\d)")
NATIONAL = "|".join((
    r"1?[2-9]\d\d[2-9]\d{6}",  # 2125550100
    r"0[1-9]([ .-]?)\d\d(?:\1\d\d){3}",  # 01 42 68 53 00
    r"(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/-] ?| ))"
    r"(?:\d{5,8}(?:-\d{1,5})?|\d{3,4}[ -]\d{3,4}|\d{3} \d\d \d\d|\d\d(?: \d\d){1,2} \d{2,3})",  # 030 12345678, 020 7946 0958
    r"0[1-9]\d{8,10}",  # 01701234567
    r"[6-9]\d\d([ -]?)\d{3}\2\d{3}|[89]\d \d{3} \d\d \d\d|[89]\d\d \d\d \d\d \d\d",  # 612 345 678, 91 234 56 78
))
COUNTRY_CODE = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    "ip": re.compile(r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)|(?<![\w:])[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]*:[0-9A-Fa-f]{1,4}(?![\w:])"),
    "phone": re.compile(rf"(?<![\w+])(?<!\d[.,/-])(?:{NATIONAL})(?![.,]?\w| (?:{COUNTED})\b)|{INTERNATIONAL}"
                        r"|(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"),
    "security": re.compile(r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"),
    # Passes over international phone numbers, so that no account number begins inside one.
    "account": re.compile(rf"{INTERNATIONAL}|((?<![\d.])\d(?:[ -]?\d){{12,18}}(?!\d))"),
    "person": re.compile(rf"(?:\b(?:{'|'.join(TITLES)})\.? |\b(?=(?:{GIVEN})\b))({CAPITALISED}(?: {CAPITALISED})?)"
                         rf"|\b(?:{'|'.join(INTRODUCTIONS)})\s+({CAPITALISED} {CAPITALISED})"
                         # A full name just before an address or number to reach the person.
                         rf"|\b({CAPITALISED} {CAPITALISED})(?=,? [<(]?(?:[\w.+-]+@\w|\+\d))"),
}
NAME_WORD = re.compile(rf"\b{CAPITALISED}")
ROUNDS = 6


def _moved(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of the numbers below ``size`` (two or more) that moves each of them.

    A Feistel network, walked until back in range, puts the numbers in a secret
    order; each becomes the next one of that order.
    """
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << half) - 1

    def mixed(turn: int, part: int) -> int:
        digest = blake2b(f"{tweak}|{turn}|{part}".encode(), key=key, digest_size=-(-half // 8) if half <= 512 else 64)
        return int.from_bytes(digest.digest(), "big") & mask

    place = size
    while place >= size:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ mixed(turn, right)
        place = value = left << half | right
    place, value = (place + 1) % size, size
    while value >= size:
        left, right = place >> half, place & mask
        for turn in reversed(range(ROUNDS)):
            left, right = right ^ mixed(turn, left), left
        place = value = left << half | right
    return value


@lru_cache(4096)
def _alphabet(c: str) -> str:
    """The characters that may replace ``c``: itself alone if it is no letter or digit."""
    listed = next((a for a in ALPHABETS if c in a), None)
    if listed or not c.isalpha():
        return listed or c
    script = lambda x: (unicodedata.category(x), unicodedata.name(x, "").split(" ")[0])
    block = map(chr, range(ord(c) & ~255, (ord(c) | 255) + 1))
    like = "".join(x for x in block if script(x) == script(c) and len(x.upper()) == 1 and x.upper().lower() == x
                   and unicodedata.is_normalized("NFKC", x) and not any(x in a for a in ALPHABETS))
    return like if c in like else c


def _letters(value: str, key: bytes, kind: str) -> str:
    """``value``, in lower case, with each character replaced by one of its alphabet."""
    places = [_alphabet(c) for c in value]
    if kind == "name" and len(value) > 2:
        female = value[-1] in FEMALE_ENDINGS
        places[-1] = value[-1] if female else "".join(c for c in places[-1] if c not in FEMALE_ENDINGS)
    if kind == "ip":
        places = ["0123456789abcdef" if c != ":" else c for c in value]
    number, size = 0, 1
    for alphabet, c in zip(places, value):
        number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
    number = _moved(number, size, key, f"{kind}|{'|'.join(places)}") if size > 1 else number
    out = []
    for alphabet in reversed(places):
        number, digit = divmod(number, len(alphabet))
        out.append(alphabet[digit])
    return "".join(reversed(out))


def _luhn_digit(digits: str) -> int:
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _name(word: str, key: bytes) -> str:
    for row in GIVEN_NAMES:
        if word in row:
            return row[_moved(row.index(word), len(row), key, row[0])]
    # Other names never turn into a listed one, so the two kinds cannot meet.
    while True:
        word = _letters(word, key, "name")
        if not any(word in row for row in GIVEN_NAMES):
            return word


def _like(surrogate: str, original: str) -> str:
    """``surrogate`` with the upper and lower case of ``original``, whose last letter also speaks for any beyond it."""
    return "".join(s.upper() if original[min(i, len(original) - 1)].isupper() else s for i, s in enumerate(surrogate))


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement for an entity, in the same format; case does not matter to which one it is."""
    low = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    if kind == "person":
        return " ".join(_like(_name(word, key), original) for word, original in zip(low.split(" "), value.split(" ")))
    if kind == "email":
        name, _, ending = low.rpartition(".")
        return _like(f"{_letters(name, key, kind)}.{ending}", value)
    digits = re.sub(r"\D", "", value)
    if kind == "ip" and ":" in value:
        return _like(_letters(low, key, kind), value)
    if kind == "ip":
        number = _moved(int.from_bytes(bytes(map(int, value.split("."))), "big"), 1 << 32, key, kind)
        return ".".join(map(str, number.to_bytes(4, "big")))
    kept = COUNTRY_CODE.match(digits).end() if value.startswith("+") else 0
    if kind == "account":
        # The check digit stays as right, or as wrong by as much, as it was.
        off = int(digits[-1]) - _luhn_digit(digits[:-1])
        body = _letters(digits[:-1], key, kind)
        new = iter(body + str((_luhn_digit(body) + off) % 10))
    else:
        new = iter(digits[:kept] + _letters(digits[kept:], key, kind))
    return re.sub(r"\d", lambda _: next(new), value)


def _apart(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """``spans`` in order; where two overlap, the first and longest counts."""
    kept, end = [], 0
    for span in sorted(spans, key=lambda span: (span[0], -span[1])):
        if span[0] >= end:
            kept.append(span)
            end = span[1]
    return kept


def _mentions(text: str, names: set[str]) -> Iterator[tuple[int, int, str]]:
    """Capitalised words of ``text`` that are one of ``names``, in the genitive too."""
    for match in NAME_WORD.finditer(text):
        word = match[0].lower()
        if word in names:
            yield *match.span(), "person"
        elif word.endswith("s") and word[:-1] in names:
            yield match.start(), match.end() - 1, "person"


def _is_address(value: str) -> bool:
    if ":" not in value:
        return all(int(part) < 256 for part in value.split("."))
    try:
        # Short forms with letters alone are names in program code.
        return bool(ip_address(value)) and any(c.isdigit() for c in value)
    except ValueError:
        return False


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of personal data, which do not overlap.

    Each word of a name found anywhere in the text is found again wherever it
    stands alone.
    """
    spans = []
    for kind, pattern in PATTERNS.items():
        if kind == "email" and "@" not in text:
            continue
        for match in pattern.finditer(text):
            start, end = match.span(match.lastindex or 1) if kind in ("person", "account") else match.span()
            if start >= 0 and (kind != "ip" or _is_address(match[0])):
                spans.append((start, end, kind))
    spans = _apart(spans)
    names = {word.lower() for start, end, kind in spans if kind == "person" for word in text[start:end].split(" ")}
    return _apart([*spans, *_mentions(text, names)]) if names else spans


def replace_entities(text: str | None, key: bytes) -> tuple[str | None, list[dict]]:
    """``text`` with surrogates, and for each its kind, new place, and digest of the original."""
    if not text:
        return text, []
    parts, found, end, at = [], [], 0, 0
    for start, stop, kind in find_entities(text):
        new = surrogate(kind, text[start:stop], key)
        if new == text[start:stop]:
            # No character of it has another one like it.
            continue
        parts += [text[end:start], new]
        at += start - end
        digest = blake2b(text[start:stop].lower().encode(), key=key, digest_size=16).hexdigest()
        found.append({"kind": kind, "start": at, "end": at + len(new), "surrogate": new, "original": digest})
        end, at = stop, at + len(new)
    return "".join([*parts, text[end:]]), found


def pseudonymised(text: Column | str, key: bytes) -> Column:
    """A text column as a struct of ``text`` with surrogates and ``entities``.

    Entities are e-mail and IP addresses, phone, account and social security
    numbers, and names that follow a title or an introduction, stand before a
    way to reach the person or begin with a known given name, with all
    capitalised mentions of their words in the same text.  Positions are those
    in the new text; originals appear only as keyed digests.  A missing text
    stays missing and an empty one empty, both without entities.
    """
    entity = "struct<kind:string,start:long,end:long,surrogate:string,original:string>"

    @F.pandas_udf(f"text string, entities array<{entity}>")
    def replace(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([replace_entities(value, key) for value in batch], columns=["text", "entities"])

    return replace(text)


def clashes(entities: DataFrame) -> DataFrame:
    """Surrogates that stand for several originals, and originals with several surrogates.

    ``entities`` has the columns kind, surrogate and original.  The result is
    empty unless distinctness or coreference is broken.
    """
    pairs = entities.select("kind", F.lower("surrogate").alias("surrogate"), "original").distinct()
    several = lambda column: pairs.groupBy("kind", F.col(column).alias("value")).count().where("count > 1")
    return several("surrogate").union(several("original"))
