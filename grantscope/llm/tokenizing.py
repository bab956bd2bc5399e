"""Token ids of whole texts, encoding each distinct word once.

Byte-level BPE first splits a text into pieces and then merges bytes inside a
piece only.  A space followed by a visible character always starts a piece, so
a text may be cut there and the ids of its words looked up and joined.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

TOKENIZER_FILE = "byte_bpe_50k.json"
# Characters handled at once: bounds the words held in memory for a long text.
SEGMENT_CHARS = 1 << 20
CACHED_WORDS = 1_600_000
LONGEST_CACHED = 64

WORD_START = re.compile(r" (?=\S)")

# Worker processes are reused, so each builds an encoder, and learns words, once.
_ENCODERS: dict[str, "WordEncoder"] = {}


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Path of a tokenizer file; the folder defaults to the ``TOKENIZER_DIR`` variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> "WordEncoder":
    """This process's encoder for the tokenizer at ``path``."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def vocabulary_size(path: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True)


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only where a word starts."""
    at = 0
    while len(text) - at > size:
        cut = WORD_START.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class WordEncoder:
    """Encodes texts to ids, written as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)
        splitter = steps.get("pre_tokenizer") or {}
        self.by_word = (steps.get("normalizer") is None and splitter.get("type") == "ByteLevel"
                        and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
                        and not any(token[flag] for token in steps["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")))
        # Added tokens stand for themselves, and the text on either side of one is encoded alone.
        self.added = sorted((token["content"] for token in steps["added_tokens"]), key=len, reverse=True)
        self.at_added = re.compile(f"({'|'.join(map(re.escape, self.added))})")
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for a missing or empty one."""
        if not text:
            return b""
        if not self.by_word:
            return self._ids([text])[0]
        # Few texts hold an added token, and a plain search rules the others out fastest.
        parts = self.at_added.split(text) if any(token in text for token in self.added) else [text]
        return b"".join(self._ids([part])[0] if place % 2 else b"".join(map(self._segment, segments(part)))
                        for place, part in enumerate(parts) if part)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _segment(self, text: str) -> bytes:
        # Words follow a space that the split removed; the first part does not, and
        # is marked with a line feed, which no word starts with.
        words = WORD_START.split(text)
        words[0] = "\n" + words[0]
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        new = [word for word in set(words) if word not in known]
        if new:
            known.update(zip(new, self._ids([word[1:] if word[0] == "\n" else " " + word for word in new])))
        ids = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_CACHED:
                del known[word]
        return ids
