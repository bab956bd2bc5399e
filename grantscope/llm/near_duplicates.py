"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm.components import connected_components
from grantscope.llm.storage import saved

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at once, which bounds the memory of a long text.
COUNTED_SHINGLES = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Every shingle counts as often as it occurs; a text with fewer words is one
    shingle, one with none has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    # A shingle is a slice of the words joined by single spaces.
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1], ends[size - 1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), COUNTED_SHINGLES):
        some = slice(at, at + COUNTED_SHINGLES)
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[some].tolist(), ends[some].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Documents (doc_id, text) with their ``fingerprint``, one row for each input row."""
    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: fingerprint(text, shingle_words)).astype("int64")

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def close_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_distance`` bits apart.

    Two fingerprints within an even distance meet halfway: some value lies
    within half of it from both.  Each fingerprint therefore emits every value
    in that ball, and those that emit the same value lie within the distance of
    one another, so linking each to the next in order leaves none out.  A value
    is emitted by at most as many fingerprints as the ball has values.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    ball = [sum(1 << bit for bit in bits)
            for flips in range(max_distance // 2 + 1) for bits in combinations(range(BITS), flips)]
    flips = F.array(*(F.lit(mask - (1 << 64) if mask >> 63 else mask) for mask in ball))
    emitted = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.transform(flips, lambda mask: mask.bitwiseXOR(F.col("fingerprint")))).alias("met"))
    order = Window.partitionBy("met").orderBy("fingerprint")
    return (emitted.select(F.lag("fingerprint").over(order).alias("a"), F.col("fingerprint").alias("b"))
            .where(F.col("a").isNotNull() & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Documents (doc_id, text) with ``fingerprint`` and ``component_id``, one row for each input row.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked, and ``component_id`` is the smallest doc_id reachable over links,
    the document's own included.  Missing and empty texts have fingerprint zero
    and are linked like any other.  Rows without a doc_id take part; only a
    group of nothing but such rows has no component_id.

    Copies are folded into one fingerprint before any link is sought, so a
    large group of them costs no more than one document.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    members = connected_components(close_fingerprints(prints, max_distance))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    rooted = (distinct.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("component", "fingerprint")))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
