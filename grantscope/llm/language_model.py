"""A hidden Markov language model: trained by Baum-Welch over all documents, scored exactly.

States follow one another, each state draws a class of words, and a class draws
a word.  Word classes are a fixed number of hash buckets, so the model's tables
have one size however many words the corpus holds; the words' own counts stay
distributed and meet the documents in a join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.storage import saved

# The last class holds nothing but the end of a text.
WORD_CLASSES = 1 << 15
END = WORD_CLASSES
STATES, ROUNDS, SEED = 8, 4, 7
# States last for many words at first; this is what lets them find topics and languages.
STAY = 0.98
# Strength, in words, with which a state's classes lean towards those of the whole corpus.
PRIOR = 20_000.0
# Tokens that one vocabulary covers, and tokens whose states are found at once.
CHUNK_TOKENS, BATCH_TOKENS = 4_000_000, 2_000_000


@dataclass(frozen=True)
class Chain:
    """Probabilities of a first state, of a state (column) after another (row), and of a class (column) in a state."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class Sequences:
    """Many sequences of symbols laid out by position, longest first, to step through side by side."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        alive = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.starts = np.concatenate(([0], np.cumsum(alive)))
        self.rank = np.repeat(np.arange(len(lengths)), lengths)
        position = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = self.starts[position] + self.rank
        self.symbols = np.empty(len(place), np.int64)
        self.symbols[place] = np.concatenate([sequences[i] for i in self.order])
        self.rank[place] = self.rank.copy()

    def forward(self, chain: Chain) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol, its probability after those before it, and that of each state after it."""
        states = np.empty((len(chain.initial), len(self.symbols)), chain.emission.dtype)
        scale = np.empty(len(self.symbols), chain.emission.dtype)
        step, before = chain.transition.T.copy(), None
        for low, high in zip(self.starts.tolist(), self.starts[1:].tolist()):
            now = chain.emission.take(self.symbols[low:high], axis=1)
            now *= chain.initial[:, None] if before is None else step @ before[:, :high - low]
            total = now.sum(axis=0, out=scale[low:high])
            now /= total
            states[:, low:high] = before = now
        return scale, states

    def log10_likelihoods(self, chain: Chain) -> np.ndarray:
        """The exact probability of each sequence, in the order they were given."""
        scale, _ = self.forward(chain)
        totals = np.empty(len(self.order))
        totals[self.order] = np.bincount(self.rank, np.log10(scale), len(self.order))
        return totals

    def expected_counts(self, chain: Chain) -> Chain:
        """How often each event of the chain is expected to have happened (the E step of Baum-Welch)."""
        scale, states = self.forward(chain)
        moves = np.zeros(chain.transition.shape)
        later = None
        for low, high in zip(self.starts[-2::-1].tolist(), self.starts[:0:-1].tolist()):
            here = states[:, low:high]
            now = chain.emission.take(self.symbols[low:high], axis=1)
            now /= scale[low:high]
            if later is not None:
                size = later.shape[1]
                moves += here[:, :size] @ later.T
                after = chain.transition @ later
                here[:, :size] *= after
                now[:, :size] *= after
            later = now
        classes = np.stack([np.bincount(self.symbols, state, chain.emission.shape[1]) for state in states])
        return Chain(states[:, :self.starts[1]].sum(axis=1, dtype=np.float64), moves * chain.transition, classes)


def _to_planes(places: np.ndarray) -> bytes:
    """Unsigned 32-bit integers byte by byte: all lowest bytes first, so that the many zeros compress."""
    return places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(planes: memoryview | pa.Buffer) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _batches(rows: Iterable[np.ndarray], tokens: int) -> Iterator[list[np.ndarray]]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row)
        if size >= tokens:
            yield held
            held, size = [], 0
    if held:
        yield held


def encoded(docs: DataFrame, learns: Column) -> DataFrame:
    """Documents and vocabularies in one table, from a single pass over the texts.

    A chunk is a run of documents of some four million tokens.  Its documents
    hold the places of their words in the chunk's vocabulary (``places``) and
    their word classes (``classes``); its words hold their ``place`` and their
    ``count`` in the documents that the model learns from.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        ids, learning, rows = [], [], []
        known = defaultdict()
        known.default_factory = known.__len__

        def flush() -> Iterator[pa.RecordBatch]:
            class_of = np.fromiter((crc32(word) % WORD_CLASSES for word in known), np.uint16, len(known))
            learned = [row for row, learns in zip(rows, learning) if learns] or [np.zeros(0, np.int64)]
            counts = np.bincount(np.concatenate(learned), minlength=len(known))
            size = len(rows)
            yield pa.record_batch({
                "chunk": pa.array(np.full(size, chunk)), "doc_id": pa.array(ids, pa.int64()), "learns": pa.array(learning, pa.bool_()),
                "places": pa.array(map(_to_planes, rows), pa.binary()),
                "classes": pa.array([class_of[row].tobytes() for row in rows], pa.binary()),
                "word": pa.nulls(size, pa.string()), "place": pa.nulls(size, pa.int32()), "count": pa.nulls(size, pa.int64())})
            size = len(known)
            yield pa.record_batch({
                "chunk": pa.array(np.full(size, chunk)), "doc_id": pa.nulls(size, pa.int64()), "learns": pa.nulls(size, pa.bool_()),
                "places": pa.nulls(size, pa.binary()), "classes": pa.nulls(size, pa.binary()),
                "word": pa.array(list(known), pa.binary()).cast(pa.string()), "place": np.arange(size, dtype=np.int32), "count": counts})

        size = 0
        for batch in batches:
            for doc_id, text, learned in zip(*(batch.column(name) for name in ("doc_id", "text", "learns"))):
                # Bytes change and split on ASCII letters and white space only.
                words = (text.as_py() or "").encode().lower().split()
                rows.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
                ids.append(doc_id.as_py())
                learning.append(learned.as_py())
                size += len(words)
                if size >= CHUNK_TOKENS:
                    yield from flush()
                    ids, learning, rows, size, chunk = [], [], [], 0, chunk + 1
                    known.clear()
        if rows:
            yield from flush()

    schema = ("chunk long, doc_id long, learns boolean, places binary, classes binary, "
              "word string, place int, count long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(learns, F.lit(True)).alias("learns")).mapInArrow(encode, schema)


def baum_welch_round(docs: DataFrame, chain: Chain) -> Chain:
    """Expected counts over all documents that the model learns from, added up across partitions."""
    states, classes = chain.emission.shape
    names = [f"state_{state}" for state in range(states)]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = (np.append(np.frombuffer(row.as_buffer(), np.uint16), np.uint16(END))
                   for batch in batches for row in batch.column("classes"))
        total = np.zeros((states, classes + 1 + states))
        for some in _batches(symbols, BATCH_TOKENS):
            found = Sequences(some).expected_counts(chain)
            total += np.hstack((found.emission, found.initial[:, None], found.transition.T))
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch([pa.array(seen), *map(pa.array, total[:, seen].astype(np.float32))], names=["event", *names])

    sums = (docs.where("learns").select("classes")
            .mapInArrow(count, ", ".join(["event long", *(f"{name} float" for name in names)]))
            .groupBy("event").agg(*(F.sum(name).alias(name) for name in names)).toPandas())
    total = np.zeros((states, classes + 1 + states))
    total[:, sums["event"]] = sums[names].T
    return Chain(total[:, classes], total[:, classes + 1:].T, total[:, :classes])


def _normalised(counts: Chain, leaning: np.ndarray) -> Chain:
    """The chain that ``counts`` and what is assumed before any count make most likely."""
    states = len(counts.initial)
    stay = np.where(np.eye(states, dtype=bool), STAY, (1 - STAY) / max(1, states - 1)) * 100
    parts = counts.initial + 1, counts.transition + stay, counts.emission + leaning
    return Chain(*(part / part.sum(axis=-1, keepdims=True) for part in parts))


def fit_chain(docs: DataFrame, shares: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Chain:
    """A chain fitted in ``rounds`` passes; ``shares`` is how much of the corpus each class makes up.

    The states start as random leanings of the corpus' own classes.  Only sums
    of a fixed size reach the driver.
    """
    nothing = Chain(np.zeros(states), np.zeros((states, states)), np.zeros((states, len(shares))))
    chain = _normalised(nothing, shares * np.exp(np.random.default_rng(SEED).normal(0, 0.5, (states, len(shares)))))
    for _ in range(rounds):
        # Half the precision is enough to count, and twice as fast.
        counts = baum_welch_round(docs, Chain(*(part.astype(np.float32) for part in (chain.initial, chain.transition, chain.emission))))
        chain = _normalised(counts, PRIOR * shares)
    return chain


def scored(docs: DataFrame, learns: Column, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Every document's log10 probability under a model of those that ``learns`` marks.

    A text's tokens are its words in lower case and one end.  Returns doc_id,
    ``n_tokens``, ``n_known`` of them seen in training, ``train_tokens`` in all,
    ``base_score`` by word counts alone (one added to each) and ``score`` by the
    hidden Markov model.  In both, all unseen words count as one event, here one
    for each word class.  Missing texts are empty; repeated rows count, and are
    returned, as often as they occur.
    """
    table = saved(encoded(docs, learns), "encoded", compression="zstd")
    texts, words = table.where("word IS NULL"), table.where("word IS NOT NULL")
    word_class = F.crc32(F.col("word").cast("binary")) % WORD_CLASSES
    counts = saved(words.where("count > 0").groupBy("word").agg(F.sum("count").alias("total")), "word-counts", compression="zstd")
    by_class = (counts.groupBy(word_class.alias("class"))
                .agg(F.sum("total").alias("tokens"), F.count("*").alias("words"), F.count_if(F.col("total") == 1).alias("once"),
                     F.count_if(F.col("total") == 2).alias("twice")).toPandas())
    ends = texts.where("learns").count()
    tokens, distinct = np.zeros(END + 1), np.zeros(END + 1)
    tokens[by_class["class"]], distinct[by_class["class"]] = by_class["tokens"], by_class["words"]
    tokens[END], distinct[END] = ends, ends > 0
    once, twice = int(by_class["once"].sum()), int(by_class["twice"].sum())
    # Taking this much from every word's count makes room for unseen ones (absolute discounting).
    discount = (once + 0.5) / (once + 2 * twice + 1)
    total, vocabulary = int(tokens.sum()), int(distinct.sum())
    chain = fit_chain(texts, (tokens + 1) / (tokens + 1).sum(), states, rounds)

    def score(key: tuple, docs: pa.Table, words: pa.Table) -> pa.Table:
        class_of, count = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        place = words.column("place").to_numpy()
        class_of[place], count[place] = words.column("class").to_numpy(), words.column("total").to_numpy()
        base = np.log10((count + 1) / (total + vocabulary + 1))
        # An unseen word is all that a class without words can draw.
        left = np.where(tokens > 0, discount * distinct / np.maximum(tokens, 1), 1)[class_of]
        drawn = np.log10(np.where(count > 0, (count - discount) / np.maximum(tokens[class_of], 1), left))
        rows = [_from_planes(row.as_buffer()) for row in docs.column("places")]
        likely = [value for some in _batches(rows, BATCH_TOKENS) for value in
                  Sequences([np.append(class_of[row], END) for row in some]).log10_likelihoods(chain)]
        end = np.log10((ends + 1) / (total + vocabulary + 1))
        return pa.table({
            "doc_id": docs.column("doc_id"),
            "n_tokens": pa.array([len(row) + 1 for row in rows], pa.int64()),
            "n_known": pa.array([int((count[row] > 0).sum()) + (ends > 0) for row in rows], pa.int64()),
            "train_tokens": pa.array([total] * len(rows), pa.int64()),
            "base_score": pa.array([float(base[row].sum() + end) for row in rows], pa.float64()),
            "score": pa.array([float(value + drawn[row].sum()) for row, value in zip(rows, likely)], pa.float64())})

    looked_up = (words.select("chunk", "place", "word").join(counts, "word", "left")
                 .select(F.col("chunk").alias("part"), "place", word_class.alias("class"), F.coalesce("total", F.lit(0)).alias("total")))
    return (texts.select("chunk", "doc_id", "places").groupBy("chunk").cogroup(looked_up.groupBy("part"))
            .applyInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))
