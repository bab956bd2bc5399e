"""The language model against plain recursions and counts, and its gain on unseen text."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantscope.llm.language_model import Chain, Sequences, scored


@pytest.fixture(scope="module")
def chain():
    rng = np.random.default_rng(3)
    part = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.random(shape))
    return Chain(part(3), part(3, 3), part(3, 5))


def paths(chain, symbols):
    """Every path of states with its probability together with the symbols."""
    for states in product(range(3), repeat=len(symbols)):
        likely = chain.initial[states[0]] * chain.emission[states[0], symbols[0]]
        for before, state, symbol in zip(states, states[1:], symbols[1:]):
            likely *= chain.transition[before, state] * chain.emission[state, symbol]
        yield states, likely


def test_recursions_equal_sums_over_all_paths(chain):
    texts = [np.array(t) for t in ([0, 1, 4], [2], [3, 3, 0, 1, 2, 4], [1, 4])]
    found = Sequences(texts)
    initial, transition, emission = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5))
    for text, score in zip(texts, found.log10_likelihoods(chain)):
        total = sum(p for _, p in paths(chain, text))
        assert math.isclose(10 ** score, total)
        for states, likely in paths(chain, text):
            initial[states[0]] += likely / total
            np.add.at(transition, (states[:-1], states[1:]), likely / total)
            np.add.at(emission, (states, text), likely / total)
    counts = found.expected_counts(chain)
    assert np.allclose(counts.initial, initial)
    assert np.allclose(counts.transition, transition)
    assert np.allclose(counts.emission, emission)


def test_scores_of_odd_rows(spark):
    rows = [(1, "A b\tA", True), (2, None, True), (3, "", False), (None, "a new word", False), (3, "é B " * 9_000, True),
            (1, "A b\tA", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, count boolean")
    got = scored(docs, F.col("count"), states=2, rounds=1).collect()
    words = lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a").replace("B", "b")) + [None]
    seen = Counter(word for _, text, learns in rows if learns for word in words(text))
    size = seen.total() + len(seen) + 1
    base = lambda text: sum(math.log10((seen[word] + 1) / size) for word in words(text))
    key = lambda row: (row[0] is None, row[0], row[1], row[2])
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got), key=key) == sorted(
        ((i, len(words(t)), sum(seen[w] > 0 for w in words(t)), round(base(t), 6)) for i, t, _ in rows), key=key)
    assert all(r.score < 0 and math.isfinite(r.score) and r.train_tokens == seen.total() for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert scored(docs.limit(0), F.lit(True), rounds=1).isEmpty()
    (row,) = scored(docs, F.lit(False), rounds=1).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score < 0


def test_unseen_texts_are_likelier_than_by_word_counts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    got = scored(docs, ~unseen).where(unseen).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (got[0] - got[1]) / got[2] > 0.15
