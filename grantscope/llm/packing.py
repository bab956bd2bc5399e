"""Packing documents into training sequences of equal length and balanced attention cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from grantscope.llm.tokenizing import encoder

# Tokens packed together: enough sequences to balance, few enough to hold in memory.
GROUP_TOKENS = 1 << 21
# Lowest-cost sequences tried for a whole document before it is cut.
PROBES = 8

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])


def attention_cost(tokens: int, capacity: int) -> float:
    """Relative cost of a piece: linear layers plus attention within the piece."""
    return tokens + tokens * tokens / capacity


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths; returns (document, start, length, sequence, offset).

    Whole multiples of ``capacity`` fill sequences of their own.  What is left
    goes, costliest first, to the sequence of lowest cost that has room for it;
    where none of the cheapest has, the cheapest takes what fits and the rest
    moves on.  Only the last sequences can stay short, by under ``capacity``
    tokens in all.
    """
    pieces, left, sequence = [], [], 0
    for document, tokens in enumerate(lengths):
        whole = tokens - tokens % capacity
        for start in range(0, whole, capacity):
            pieces.append((document, start, capacity, sequence, 0))
            sequence += 1
        if tokens > whole:
            left.append((whole - tokens, document, whole))
    left.sort()
    tokens_left = -sum(size for size, _, _ in left)
    used = [0] * -(-tokens_left // capacity)
    open_sequences = [(0.0, k) for k in range(len(used))]
    for size, document, start in left:
        size = -size
        while size:
            tried = [heapq.heappop(open_sequences) for _ in range(min(PROBES, len(open_sequences)))]
            chosen = next((x for x in tried if capacity - used[x[1]] >= size), tried[0])
            cost, k = chosen
            length = min(size, capacity - used[k])
            pieces.append((document, start, length, sequence + k, used[k]))
            used[k] += length
            for other in tried:
                if other is not chosen:
                    heapq.heappush(open_sequences, other)
            if used[k] < capacity:
                heapq.heappush(open_sequences, (cost + attention_cost(length, capacity), k))
            start, size = start + length, size - length
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Documents (doc_id, text) as pieces of sequences of at most ``capacity`` tokens.

    Every document is encoded with the tokenizer file at ``tokenizer`` and ends
    with ``end_id``; a missing or empty text is that one id.  Each row is a
    piece: its document, ``start`` (the document's ids before it), ``length``,
    the document's ``doc_tokens``, the ``sequence_id`` and ``offset`` where it
    lies, and its ``ids`` as little-endian unsigned 32-bit integers.  Repeated
    rows are packed each; rows without a doc_id keep their null.

    Each task packs what it reads, about two million tokens at a time, so
    nothing is shuffled and at most one sequence of each such group is short.
    """
    end = end_id.to_bytes(4, "little")

    def flush(group: list[tuple[int, bytes]], first: int) -> tuple[pa.RecordBatch, int]:
        placed = pack_lengths([len(ids) // 4 for _, ids in group], capacity)
        columns = zip(*((group[d][0], start, length, len(group[d][1]) // 4, first + sequence, offset,
                         group[d][1][4 * start:4 * (start + length)])
                        for d, start, length, sequence, offset in placed))
        return (pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, PIECES)], schema=PIECES),
                first + max(sequence for _, _, _, sequence, _ in placed) + 1)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        # A task's sequences are numbered after its partition, so ids never clash.
        following = TaskContext.get().partitionId() << 32
        group, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                group.append((doc_id, ids))
                tokens += len(ids) // 4
                if tokens >= GROUP_TOKENS:
                    packed, following = flush(group, following)
                    yield packed
                    group, tokens = [], 0
        if group:
            yield flush(group, following)[0]

    schema = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")
    return docs.selectExpr("CAST(doc_id AS LONG) doc_id", "text").mapInArrow(pack, schema)
