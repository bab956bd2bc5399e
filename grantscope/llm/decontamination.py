"""Finding benchmark items, reworded ones too, in a training corpus by latent semantic retrieval."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from grantscope.llm.storage import saved
from grantscope.llm.tokenizing import segments

WORD = re.compile(r"\w+")
# Words of a passage.  Statistics use every passage once; the search moves by half a passage.
PASSAGE = 32
# Passages of benchmark items searched for at once; a larger benchmark is read for in several turns.
SOUGHT = 2048
DIMENSIONS = 192
# Words in more than this share of all passages tell little, unless an item has
# fewer than so many rarer ones: an item copied all over the corpus keeps those.
COMMON = 0.003
TELLING_WORDS = 4
LEAST_COSINE = 0.45
# Share of an item passage's weight that a passage must hold at least, to be compared at all.
LEAST_MASS = 0.3
LEAST_OVERLAP = 0.75
LEAST_ANSWER = 0.5
# Words looked at together in a task.
CHUNK_WORDS = 1 << 19
# Partial sums of so many tasks are added up at a time.
ADDED_TOGETHER = 64


def words(text: str | None) -> list[str]:
    return [word for part in segments((text or "").lower()) for word in WORD.findall(part)]


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    everything = (1 << len(a)) - 1
    free = everything
    for x in b.tolist():
        used = free & places.get(x, 0)
        free = (free + used | free - used) & everything
    return len(a) - free.bit_count()


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Coded documents (doc_id, codes), some half a million words at a time."""
    ids, codes, held = [], [], 0
    for batch in batches:
        for doc_id, coded in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            codes.append(np.frombuffer(coded.as_py(), "<i4"))
            held += len(codes[-1])
            if held >= CHUNK_WORDS:
                yield ids, codes
                ids, codes, held = [], [], 0
    if ids:
        yield ids, codes


def _blocks(codes: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words, the block of ``size`` words each lies in, and each document's number of blocks."""
    lengths = np.array([len(c) for c in codes])
    counts = -(-lengths // size)
    place = np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
    return np.concatenate(codes), np.repeat(counts.cumsum() - counts, lengths) + place // size, counts


def _sums(rows: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``rows`` by ``groups``, which ascend."""
    total = np.zeros((n, rows.shape[1]), rows.dtype)
    if len(groups):
        starts = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
        total[groups[starts]] = np.add.reduceat(rows, starts)
    return total


def _coded(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """Whole texts as numbers of the vocabulary's words, -1 for any other word."""
    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [np.array([vocabulary.get(word, -1) for word in words(text.as_py())], "<i4").tobytes()
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(coded, pa.binary())], names=["doc_id", "codes"])

    return docs.selectExpr("CAST(doc_id AS LONG) doc_id", "text").mapInArrow(code, "doc_id long, codes binary")


def _term_weights(coded: DataFrame, size: int, items: list[np.ndarray]) -> np.ndarray:
    """Inverse document frequency of each vocabulary word over all passages; 0 for those that tell little."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts passages.
        seen = np.zeros(size + 1, np.int64)
        for _, codes in _chunks(batches):
            terms, passages, counts = _blocks(codes, PASSAGE)
            known = terms >= 0
            pairs = np.unique(passages[known] * size + terms[known])
            seen[:size] += np.bincount(pairs % size, minlength=size)
            seen[size] += counts.sum()
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.int32()), pa.array(seen[terms])], names=["term", "n"])

    rows = coded.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    seen = np.zeros(size + 1)
    for row in rows:
        seen[row.term] = row.n
    passages = max(1.0, seen[size])
    weights = np.log((1 + passages) / (1 + seen[:size]))
    # Words of answers that no item's text holds do not take part in the search.
    telling = np.isin(np.arange(size), np.concatenate(items)) & (seen[:size] <= max(COMMON * passages, 10))
    for codes in items:
        distinct = np.unique(codes)
        telling[distinct[np.argsort(seen[distinct], kind="stable")[:TELLING_WORDS]]] = True
    return np.where(telling, weights, 0).astype(np.float32)


def _semantic_axes(coded: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of the corpus's TF-IDF passages, one row for each word.

    Every task multiplies its passages A with random vectors R and adds up
    A'(A R), whose size depends on the vocabulary only.  From that one pass the
    Nystroem formula recovers the singular vectors.
    """
    size = len(weights)
    rank = min(DIMENSIONS, size)
    random = np.random.default_rng(0).normal(size=(size, rank)).astype(np.float32)
    part_rows = 256

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, rank), np.float32)
        for _, codes in _chunks(batches):
            terms, passages, counts = _blocks(codes, PASSAGE)
            telling = (terms >= 0) & (weights[terms] > 0)
            terms, passages = terms[telling], passages[telling]
            projected = _sums(random[terms] * weights[terms, None], passages, counts.sum())
            order = np.argsort(terms, kind="stable")
            total += _sums(projected[passages[order]] * weights[terms[order], None], terms[order], size)
        parts = range(0, size, part_rows)
        yield pa.RecordBatch.from_arrays([
            pa.array(parts, pa.int32()), pa.array([total[p:p + part_rows].tobytes() for p in parts], pa.binary()),
        ], names=["first", "total"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), np.float32).astype(np.float64) for part in table.column("total"))
        return pa.table({"first": table.column("first")[:1], "task": pc.divide(table.column("task")[:1], ADDED_TOGETHER),
                         "total": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    # In steps, so that no group holds a part of every task.
    parts = coded.mapInArrow(multiply, "first int, total binary").select("first", F.spark_partition_id().cast("long").alias("task"), "total")
    for _ in range(2):
        together = F.floor(F.col("task") / ADDED_TOGETHER)
        parts = parts.groupBy("first", together).applyInArrow(add, "first int, task long, total binary")
    rows = parts.groupBy("first").applyInArrow(add, "first int, task long, total binary").collect()
    image = np.zeros((size, rank))
    for row in rows:
        part = np.frombuffer(row.total, np.float32).reshape(-1, rank)
        image[row["first"]:row["first"] + len(part)] = part
    # The benchmark's own words stay apart even where the corpus never holds them.
    shift = 1e-6 * max(1.0, np.linalg.norm(image))
    image += shift * random
    core = random.T.astype(np.float64) @ image
    root = np.linalg.cholesky((core + core.T) / 2 + 1e-9 * np.trace(core) / rank * np.eye(rank))
    return np.linalg.svd(np.linalg.solve(root, image.T).T, full_matrices=False)[0].astype(np.float32)


def _item_passages(codes: np.ndarray) -> list[np.ndarray]:
    """An item's words in passages; the last one of a long item reaches back to be as long as the others."""
    last = max(0, len(codes) - PASSAGE)
    return [codes[min(at, last):][:PASSAGE] for at in range(0, len(codes), PASSAGE)]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _leaks(docs: DataFrame, items: list[Row]) -> DataFrame:
    """Documents that hold one of a bounded number of items."""
    item_words = [words(item.text) for item in items]
    answer_words = [words(item.answer) for item in items]
    vocabulary = {word: i for i, word in enumerate(sorted({w for ws in item_words + answer_words for w in ws}))}
    item_codes = [np.array([vocabulary[w] for w in ws], "<i4") for ws in item_words]
    answers = [np.array([vocabulary[w] for w in ws], "<i4") for ws in answer_words]
    item_ids = [item.item_id for item in items]
    coded = saved(_coded(docs, vocabulary), "coded-documents")
    sought = [(i, passage) for i, codes in enumerate(item_codes) for passage in _item_passages(codes)]
    item_of = np.array([i for i, _ in sought])
    weights = _term_weights(coded, len(vocabulary), [passage for _, passage in sought])
    axes = _semantic_axes(coded, weights) * weights[:, None]
    meanings = np.array([axes[codes].sum(axis=0) for _, codes in sought])
    targets, mass = _unit(meanings), np.linalg.norm(meanings, axis=1)

    def confirmed(codes: np.ndarray, item: int, middle: int) -> float:
        """How much of the item the text around a place holds in order; 0 unless its answer, if any, is there too."""
        reach = len(item_codes[item]) + PASSAGE // 2
        around = codes[max(0, middle - reach):middle + reach]
        around = around[around >= 0]
        overlap = common_subsequence(item_codes[item], around) / len(item_codes[item])
        answer = answers[item]
        if overlap < LEAST_OVERLAP or common_subsequence(answer, around) < LEAST_ANSWER * len(answer):
            return 0.0
        return overlap

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = PASSAGE // 2
        for ids, codes in _chunks(batches):
            terms, blocks, counts = _blocks(codes, half)
            telling = (terms >= 0) & (weights[terms] > 0)
            halves = _sums(axes[terms[telling]], blocks[telling], counts.sum())
            owner = np.repeat(np.arange(len(codes)), counts)
            passages = halves.copy()
            together = np.flatnonzero(owner[1:] == owner[:-1])
            passages[together] += halves[together + 1]
            length = np.linalg.norm(passages, axis=1)
            filled = np.flatnonzero(length > LEAST_MASS * max(mass.min(), 1e-6))
            first = counts.cumsum() - counts
            best: dict[tuple[int, int], float] = {}
            step = min(4096, max(1, 4096 * SOUGHT // len(targets)))
            for at in range(0, len(filled), step):
                some = filled[at:at + step]
                shared = passages[some] @ targets.T
                near = shared >= np.maximum(LEAST_COSINE * length[some, None], LEAST_MASS * mass)
                rows, passage = np.nonzero(near)
                for row, item in sorted(set(zip(rows.tolist(), item_of[passage].tolist()))):
                    document = int(owner[some[row]])
                    middle = int(some[row] - first[document] + 1) * half
                    if best.get((document, item), 0.0) < 1:
                        overlap = confirmed(codes[document], item, middle)
                        if overlap > best.get((document, item), 0.0):
                            best[document, item] = overlap
            if best:
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[d] for d, _ in best], pa.int64()), pa.array([item_ids[i] for _, i in best], pa.int64()),
                    pa.array(best.values(), pa.float64()),
                ], names=["doc_id", "item_id", "overlap"])

    return coded.mapInArrow(search, "doc_id long, item_id long, overlap double")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it holds.

    Passages of documents and of items are compared by cosine in the space of
    the corpus's leading singular vectors, which also finds reworded items,
    however long they are.  A passage close to one of an item counts if the text
    around it holds, in order, at least three quarters of the item's words
    (``overlap``) and, where the benchmark has an ``answer`` for it, half of that.

    Items without any word are never found, nor are they in documents without
    one.  Repeated rows are reported once for each.  The benchmark is searched
    for in blocks of about the same number of passages, so its size is not limited.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = (benchmark.where(F.regexp_count("text", F.lit(r"[\p{L}\p{N}_]")) > 0)
             .select(F.col("item_id").cast("long").alias("item_id"), "text", answer.alias("answer")))
    passages = F.ceil(F.regexp_count("text", F.lit(r"[\p{L}\p{N}_]+")) / PASSAGE)
    blocks = -(-(items.agg(F.sum(passages)).first()[0] or 0) // SOUGHT)
    if not blocks:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, overlap double")
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.union, (_leaks(docs, items.where(block == b).collect()) for b in range(blocks)))
