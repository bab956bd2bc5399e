"""Quality scores from a generalised additive model with pairwise interactions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.labelled import labelled_sample
from grantscope.llm.tokenizing import segments

SAMPLE_ROWS = 20_000
BINS = 32
PAIRS = 6

PUNCTUATION = np.frombuffer(b".,;:!?'\"()-", np.uint8)
SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)
FEATURES = ("bytes", "words", "bytes_per_word", "distinct_words", "longest_word", "repeated_next", "upper_case",
            "digits", "punctuation", "exclamations", "symbols", "top_symbol", "non_ascii", "lines")


def measure(text: str | None) -> np.ndarray:
    """The shape of a whole text, one number for each of ``FEATURES``."""
    counts, distinct = np.zeros(256, np.int64), set()
    words = longest = repeated = 0
    for part in segments(text or ""):
        counts += np.bincount(np.frombuffer(part.encode(), np.uint8), minlength=256)
        found = part.split()
        words += len(found)
        distinct.update(found)
        repeated += sum(map(eq, found, found[1:]))
    longest = max(map(len, distinct), default=0)
    size, letters = max(1, counts.sum()), max(1, counts[65:91].sum() + counts[97:123].sum())
    per_word = max(1, words)
    return np.array([
        np.log1p(counts.sum()), np.log1p(words), size / per_word, len(distinct) / per_word, np.log1p(longest),
        repeated / per_word, counts[65:91].sum() / letters, counts[48:58].sum() / size,
        counts[PUNCTUATION].sum() / size, counts[33] / size, counts[SYMBOLS].sum() / size,
        counts[SYMBOLS].max() / size, counts[128:].sum() / size, counts[10] / per_word,
    ])


@dataclass
class AdditiveModel:
    """A score that sums one looked-up number per feature and one per chosen pair of features."""

    edges: list[np.ndarray]
    bias: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, values[:, f], "right") for f, e in enumerate(self.edges)])

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = self.bins(values)
        total = self.bias + sum(table[bins[:, f]] for f, table in enumerate(self.tables))
        total = total + sum(table[bins[:, a], bins[:, b]] for (a, b), table in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + 1.0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree of ``depth`` over one feature's bins, as the step it gives each bin."""
    g, w = gradient.cumsum(), weight.cumsum()
    if depth and len(g) > 1:
        gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1])
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > _gain(g[-1], w[-1]) + 1e-9:
            return np.concatenate([shallow_tree(gradient[:cut], weight[:cut], depth - 1),
                                   shallow_tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(g), _step(g[-1], w[-1]))


def quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a pair of features into four parts: its gain, and the step for each cell."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def parts(x: np.ndarray) -> list[np.ndarray]:
        low = x[:-1, :-1]
        return [low, x[:-1, -1:] - low, x[-1:, :-1] - low, x[-1, -1] - x[:-1, -1:] - x[-1:, :-1] + low]

    sums = list(zip(parts(g), parts(w)))
    gains = sum(_gain(*s) for s in sums)
    a, b = np.unravel_index(gains.argmax(), gains.shape)
    steps = np.empty_like(g)
    for (x, y), rows, columns in zip(sums, (slice(a + 1), slice(a + 1), slice(a + 1, None), slice(a + 1, None)),
                                     (slice(b + 1), slice(b + 1, None)) * 2):
        steps[rows, columns] = _step(x[a, b], y[a, b])
    return float(gains[a, b] - _gain(g[-1, -1], w[-1, -1])), steps


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pair_rounds: int = 60,
        rate: float = 0.1) -> AdditiveModel:
    """Boost shallow trees feature by feature in turn, then quadrant cuts for the pairs that still tell most.

    Without rows of both labels every text scores the share of positive ones.
    """
    n, positives = len(labels), float(labels.sum())
    prior = (positives + 0.5) / (n + 1)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.zeros(0) for column in values.T]
    model = AdditiveModel(edges, float(np.log(prior / (1 - prior))), [np.zeros(len(e) + 1) for e in edges], {})
    if not 0 < positives < n:
        return model
    bins, total = model.bins(values), np.full(n, model.bias)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            step = rate * shallow_tree(*(np.bincount(bins[:, f], x, len(table)) for x in residual()))
            table += step
            total += step[bins[:, f]]

    def grid(a: int, b: int) -> list[np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        cells = bins[:, a] * shape[1] + bins[:, b]
        return [np.bincount(cells, x, shape[0] * shape[1]).reshape(shape) for x in residual()]

    able = [f for f, table in enumerate(model.tables) if len(table) > 1]
    ranked = sorted(combinations(able, 2), key=lambda pair: -quadrants(*grid(*pair))[0])
    model.pairs = {pair: np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]]))) for pair in ranked[:PAIRS]}
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            step = rate * quadrants(*grid(a, b))[1]
            table += step
            total += step[bins[:, a], bins[:, b]]
    return model


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit a model on at most ``sample_rows`` documents that ``labels`` (doc_id, quality) marks."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(measure)

    rows = labelled_sample(docs, labels, "quality", sample_rows).select("label", measured("text").alias("values")).collect()
    return fit(np.array([row["values"] for row in rows], float).reshape(len(rows), len(FEATURES)),
               np.array([row.label for row in rows], float))


def quality(text: Column | str, model: AdditiveModel) -> Column:
    """The probability that a text is of good quality, from its shape alone.

    Missing and empty texts are scored like any other, as texts of no length.
    """
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.array([measure(text) for text in batch]).reshape(len(batch), len(FEATURES))
            yield pd.Series(model.score(values), dtype=float)

    return score(text)
