"""Token files: ids of a corpus in document order, stored in the fewest bits the vocabulary needs.

A token folder holds two Parquet tables, so it lives in any store Spark can
write and is committed as Spark commits tables:

* ``blocks``: runs of whole documents.  ``packed`` holds the ids, each in
  ``bits`` bits, eight ids to ``bits`` bytes, lowest bits first; ``doc_ids``
  and ``doc_tokens`` say where documents lie in it.
* ``parts``: the number of ids before each part of the corpus (``base``).  An
  id's position in the corpus is its part's base plus its block's ``first``
  plus its place in the block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantscope.llm.tokenizing import encoder, vocabulary_size

# A block is closed once it holds this many ids; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 18

BLOCK_COLUMNS = ("part int, block int, first long, n_ids long, bits int, doc_ids array<long>, "
                 "doc_tokens array<long>, packed binary")
BLOCKS = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("packed", pa.binary()),
])


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each; a group of eight takes ``bits`` bytes."""
    lanes = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        for byte in range(lane * bits // 8, ((lane + 1) * bits - 1) // 8 + 1):
            shift = lane * bits - 8 * byte
            moved = lanes[:, lane] << np.uint64(shift) if shift >= 0 else lanes[:, lane] >> np.uint64(-shift)
            packed[:, byte] |= moved.astype(np.uint8)
    return packed.tobytes()


def unpack_ids(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from place ``first`` on, reading only the bytes that hold them."""
    row, end = first // 8, -(-(first + count) // 8)
    rows = np.frombuffer(packed, np.uint8, (end - row) * bits, row * bits).reshape(-1, bits).astype(np.uint64)
    ids = np.zeros((len(rows), 8), np.uint64)
    for lane in range(8):
        for byte in range(lane * bits // 8, ((lane + 1) * bits - 1) // 8 + 1):
            shift = lane * bits - 8 * byte
            ids[:, lane] |= rows[:, byte] >> np.uint64(shift) if shift >= 0 else rows[:, byte] << np.uint64(-shift)
    ids &= np.uint64((1 << bits) - 1)
    return ids.reshape(-1)[first - 8 * row:first - 8 * row + count].astype("<u4")


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode documents (doc_id, text) and write them to ``path`` in ascending doc_id order.

    Each document is followed by ``end_id``; a missing or empty text is that one
    id.  Documents without a doc_id come first; rows that repeat a doc_id follow
    each other, ordered by text.  ``path`` must not exist yet.
    """
    bits = max(1, (vocabulary_size(tokenizer) - 1).bit_length())
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts, tokens = [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = [part, block, first, len(ids), bits, doc_ids, [len(t) // 4 for t in texts], pack_ids(ids, bits)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCKS)], schema=BLOCKS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.append(encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                tokens += len(texts[-1]) // 4
                if tokens >= BLOCK_TOKENS:
                    yield closed()
                    block, first = block + 1, first + tokens
                    doc_ids, texts, tokens = [], [], 0
        if texts:
            yield closed()

    ordered = (docs.selectExpr("CAST(doc_id AS LONG) doc_id", "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, BLOCK_COLUMNS).write.parquet(f"{path}/blocks")
    # One row per part, however long the corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (_blocks(docs.sparkSession, path).groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
     .select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
     .write.parquet(f"{path}/parts"))


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BLOCK_COLUMNS).parquet(f"{path}/blocks")


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.schema("part int, base long").parquet(f"{path}/parts")
    return _blocks(spark, path).join(parts, "part").withColumn("first", F.col("base") + F.col("first"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids before it in the corpus), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers, end id included.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, bits, doc_ids, doc_tokens, packed = (c[row].as_py() for c in batch.columns)
                ids = unpack_ids(packed, bits, 0, sum(doc_tokens))
                ends = np.cumsum(doc_tokens)
                starts = ends - doc_tokens
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(first + starts, pa.int64()), pa.array(doc_tokens, pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return (_placed_blocks(spark, path).select("first", "bits", "doc_ids", "doc_tokens", "packed")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def read_tokens(spark: SparkSession, path: str, position: int, count: int) -> np.ndarray:
    """The ``count`` ids from ``position`` of the corpus on, reading only the blocks that hold them."""
    rows = (_placed_blocks(spark, path)
            .where((F.col("first") < position + count) & (F.col("first") + F.col("n_ids") > position))
            .select("first", "n_ids", "bits", "packed").orderBy("first").collect())
    found = [unpack_ids(bytes(r.packed), r.bits, max(0, position - r.first),
                        min(r.n_ids, position + count - r.first) - max(0, position - r.first)) for r in rows]
    return np.concatenate(found) if found else np.zeros(0, "<u4")
