"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.labelled import labelled_sample
from grantscope.llm.tokenizing import segments

WORD = re.compile(r"\w+")
# Terms are hashed to this many buckets.  Besides whole words, their first letters
# count, so that inflected and unseen forms of a known insult are recognised.
BUCKETS = 1 << 22
STEM_LETTERS = 4

SAMPLE_ROWS = 8_000
# Terms chosen because they tell much alone, and because they do beside others.
FEATURES = 1024
PAIRED_FEATURES = 128
LEAST_DOCUMENTS = 3
# Rarer terms meet in too few documents for an effect that only the pair has to show.
PAIRED_SHARE = 0.01
FACTORS = 4
BATCH = 256


def term_buckets(text: str | None) -> set[int]:
    """Hash buckets of the distinct words and word beginnings of a whole text."""
    words: set[str] = set()
    for part in segments((text or "").lower()):
        words.update(WORD.findall(part))
    stems = {word[:STEM_LETTERS] + "*" for word in words}
    return {crc32(term.encode()) % BUCKETS for term in words | stems}


@dataclass
class FactorizationMachine:
    """score(x) = bias + sum of weights + pairwise products of factors, through a logistic curve."""

    places: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, buckets: set[int]) -> float:
        known = [self.places[b] for b in buckets & self.places.keys()]
        drawn = self.factors[known]
        pairs = ((drawn.sum(axis=0) ** 2).sum() - (drawn ** 2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[known].sum() + pairs, -30, 30))))


def informative_buckets(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The buckets whose presence tells most about the label, by the likelihood-ratio statistic."""
    everywhere = np.concatenate(documents) if documents else np.zeros(0, np.int64)
    buckets, present = np.unique(everywhere, return_inverse=True)
    total = np.bincount(present, minlength=len(buckets))
    positive = np.bincount(present, np.repeat(labels, [len(d) for d in documents]), len(buckets))
    n, p = len(labels), labels.sum()

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)

    told = (part(positive, total * p / n) + part(total - positive, total * (n - p) / n)
            + part(p - positive, (n - total) * p / n)
            + part(n - total - p + positive, (n - total) * (n - p) / n))
    told[total < LEAST_DOCUMENTS] = 0
    best = np.argsort(-told, kind="stable")[:FEATURES]
    return np.sort(buckets[best[told[best] > 0]])


def _descend(terms: list[np.ndarray], labels: np.ndarray, size: int, bias: float, epochs: int,
             rate: float = 0.01, shrinkage: float = 1e-3) -> tuple[float, np.ndarray]:
    """The bias, and each term's weight and factors, after Adam on the logistic loss of small batches."""
    random = np.random.default_rng(0)
    parameters = np.zeros((size, 1 + FACTORS), np.float32)
    parameters[:, 1:] = random.normal(0, 0.02, (size, FACTORS))
    slope, spread, step = np.zeros_like(parameters), np.zeros_like(parameters), 0
    for _ in range(epochs):
        order = random.permutation(len(terms))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            step += 1
            present = np.zeros((len(rows), size), np.float32)
            for place, row in enumerate(rows):
                present[place, terms[row]] = 1
            sums = present @ parameters
            squares = present @ (parameters[:, 1:] ** 2).sum(axis=1)
            score = np.clip(bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, -30, 30)
            error = ((1 / (1 + np.exp(-score)) - labels[rows]) / len(rows)).astype(np.float32)
            gradient = present.T @ (np.column_stack([np.ones_like(error), sums[:, 1:]]) * error[:, None])
            gradient[:, 1:] -= parameters[:, 1:] * gradient[:, :1]
            gradient += shrinkage * parameters
            slope = 0.9 * slope + 0.1 * gradient
            spread = 0.999 * spread + 0.001 * gradient ** 2
            parameters -= rate * (slope / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
            bias -= rate * float(error.sum())
    return bias, parameters


def fit(documents: list[np.ndarray], labels: np.ndarray, epochs: int = 40) -> FactorizationMachine:
    """Fit a machine on the buckets of labelled documents.

    A first machine over all terms that are not rare shows which ones matter beside others,
    however little they tell alone: those with the largest factors.  The final
    one learns from them and from the terms that tell most by themselves.
    Without documents of both labels there is nothing to tell apart, and every
    text scores the share of positive ones.
    """
    positives, n = float(labels.sum()), len(labels)
    prior = (positives + 0.5) / (n + 1) if n else 0.0
    bias = float(np.log(prior / (1 - prior))) if prior else -30.0
    if not 0 < positives < n:
        return FactorizationMachine({}, bias if positives else -30.0, np.zeros(0), np.zeros((0, FACTORS)))

    def learnt(buckets: np.ndarray, epochs: int) -> tuple[float, np.ndarray]:
        terms = [np.searchsorted(buckets, d[np.isin(d, buckets)]) for d in documents]
        return _descend(terms, labels, len(buckets), bias, epochs)

    found, seen = np.unique(np.concatenate(documents), return_counts=True)
    everything = found[seen >= max(LEAST_DOCUMENTS, PAIRED_SHARE * n)]
    strength = (learnt(everything, epochs // 2)[1][:, 1:] ** 2).sum(axis=1)
    paired = everything[np.argsort(-strength, kind="stable")[:PAIRED_FEATURES]]
    buckets = np.union1d(informative_buckets(documents, labels), paired)
    bias, parameters = learnt(buckets, epochs)
    return FactorizationMachine({int(b): i for i, b in enumerate(buckets)}, bias, parameters[:, 0], parameters[:, 1:])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit a machine on at most ``sample_rows`` documents that ``labels`` (doc_id, toxic) marks."""
    @F.pandas_udf("binary")
    def buckets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.array(sorted(term_buckets(text)), "<i4").tobytes())

    rows = labelled_sample(docs, labels, "toxic", sample_rows).select("label", buckets("text").alias("terms")).collect()
    return fit([np.frombuffer(row.terms, "<i4") for row in rows], np.array([row.label for row in rows], np.float32))


def toxicity(text: Column | str, model: FactorizationMachine) -> Column:
    """The probability that a text is toxic, from its words alone.

    Missing and empty texts score as one that holds no known term.
    """
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda value: model.score(term_buckets(value))).astype(float)

    return score(text)
