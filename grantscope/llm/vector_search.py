"""Exact nearest vectors by integer inner product, with branch and bound over dimensions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A task compares one block of queries with one block of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 8192
# Dimensions added between two rounds of dropping candidates.
DIMENSION_BLOCK = 16


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Vectors (vec_id, embedding) with each component x as floor(scale * x).

    Rows whose vector is null, or holds a null or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the places and scores of its ``k`` best vectors, ties at the end included.

    ``vectors`` is laid out by dimension.  Scores grow one block of dimensions
    at a time; by Cauchy-Schwarz the rest can add no more than the product of
    the remaining norms, and a vector that even so stays under the k-th best
    guaranteed score is dropped.
    """
    dimensions = len(vectors)
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, dimensions)
    exact = np.float64 if largest < 2 ** 52 else np.int64
    vectors, queries = np.ascontiguousarray(vectors, exact), queries.astype(exact)
    starts = range(0, max(1, dimensions), DIMENSION_BLOCK)
    mass = [np.sqrt((vectors[at:].astype(np.float64) ** 2).sum(axis=0)) for at in [*starts[1:], dimensions]]
    query_mass = [np.sqrt((queries[:, at:].astype(np.float64) ** 2).sum(axis=1)) for at in [*starts[1:], dimensions]]
    first = queries[:, :DIMENSION_BLOCK] @ vectors[:DIMENSION_BLOCK]
    for row, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[row])
        scores = first[row, alive]
        for step, at in enumerate(starts):
            if step:
                scores = scores + query[at:at + DIMENSION_BLOCK] @ vectors[at:at + DIMENSION_BLOCK, alive]
            if len(alive) > k:
                # A little slack covers rounding of the norms; scores themselves are exact.
                rest = mass[step][alive] * query_mass[step][row] * (1 + 1e-9)
                floor = np.partition(scores - rest, len(alive) - k)[len(alive) - k]
                kept = scores + rest >= floor
                alive, scores = alive[kept], scores[kept]
        yield row, alive, scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly.

    Both tables hold vec_id and an integer ``vector`` (see :func:`quantised`).
    Returns query_id, rank from 1, vec_id and score; ties go to the smaller
    vec_id, a query never finds its own vec_id, and it has fewer rows where
    there are fewer others.  Only vectors of equal length are compared.  A
    repeated query id counts once; a repeated vector is found as often as it
    occurs.  Rows without a vec_id take no part.

    Queries and vectors are dealt into blocks, and each task compares one block
    of either, whatever the tables' sizes.
    """
    vectors = vectors.where("vec_id IS NOT NULL")
    queries = queries.where("vec_id IS NOT NULL").dropDuplicates(["vec_id"])
    query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    vector_blocks = -(-vectors.count() // CANDIDATE_BLOCK) or 1
    block = lambda blocks, *of: F.pmod(F.xxhash64("vec_id", *of), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = queries.select("vec_id", "vector", block(query_blocks).alias("q"), each(vector_blocks).alias("v"))
    # The row's place in the stored table spreads the rows of a repeated id.
    searched = vectors.select("vec_id", "vector", each(query_blocks).alias("q"),
                              block(vector_blocks, F.monotonically_increasing_id()).alias("v"))

    def search(asking: pa.Table, among: pa.Table) -> pa.Table:
        found = []
        tables = [(np.array(t.column("vec_id").to_pylist(), np.int64), t.column("vector").to_pylist()) for t in (asking, among)]
        (query_ids, query_rows), (ids, rows) = tables
        for size in {len(x) for x in query_rows} & {len(x) for x in rows}:
            asks = [i for i, x in enumerate(query_rows) if len(x) == size]
            has = [i for i, x in enumerate(rows) if len(x) == size]
            some = ids[has]
            for row, places, scores in best_matches(
                    query_ids[asks], np.array([query_rows[i] for i in asks], np.int64).reshape(len(asks), size),
                    some, np.array([rows[i] for i in has], np.int64).reshape(len(has), size).T, k):
                best = np.lexsort((some[places], -scores))[:k]
                found += [(int(query_ids[asks[row]]), int(some[places[i]]), int(scores[i])) for i in best]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    best = (asked.groupBy("q", "v").cogroup(searched.groupBy("q", "v"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
