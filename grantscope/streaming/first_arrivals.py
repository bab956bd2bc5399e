"""Keeping each key's first line as extract lines arrive in line order.

A streaming aggregation holds, per key, the smallest line seen so far
(``min(struct(line_no, ...))``) in Spark's state store and, in update mode,
emits every key a micro-batch touched.  Because lines arrive in ``line_no``
order, a key is new in a batch exactly when its first line lies above the
highest first line emitted by all earlier batches: older keys can never get a
smaller first line, and a new key's first line is larger than anything read
before.

:class:`BatchLog` stores what a ``foreachBatch`` sink derives, one folder per
micro-batch id written with overwrite, so a batch that is replayed after a
failure rewrites the same folder with the same rows instead of adding them
twice.  The high-water marks live in a small side log of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.sources.storage import exists


def first_line_per_key(lines: DataFrame, keys: Sequence[str], payload: Sequence[str],
                       order: str = "line_no") -> DataFrame:
    """Streaming-safe first line per key: keys, ``order`` and payload columns."""
    packed = F.struct(F.col(order), *[F.col(c) for c in payload])
    return lines.groupBy(*keys).agg(F.min(packed).alias("_first")).select(*keys, "_first.*")


class BatchLog:
    """Rows written per micro-batch under ``<path>/batch_id=<id>``, replay-safe."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        """``columns`` declares the stored rows, so that batches without any can be read too."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = f"{columns}, batch_id long"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace this batch's rows."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, before: int | None = None, through: int | None = None) -> DataFrame | None:
        """All rows, or those of batches ``< before`` / ``<= through``; None when nothing is stored."""
        if not exists(self.spark, self.path):
            return None
        df = self.spark.read.schema(self.columns).parquet(self.path)
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        if through is not None:
            df = df.where(F.col("batch_id") <= through)
        return df


class HighWaterMarks:
    """Per-stream highest first line emitted by earlier batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = BatchLog(spark, path, "stream string, mark long")

    def before(self, batch_id: int) -> DataFrame | None:
        """``(stream, mark)`` over batches before ``batch_id``."""
        past = self.log.read(before=batch_id)
        if past is None:
            return None
        return past.groupBy("stream").agg(F.max("mark").alias("mark"))

    def record(self, emitted: DataFrame, stream: Column | str, order: str, batch_id: int) -> None:
        stream_col = F.lit(stream) if isinstance(stream, str) else stream
        marks = emitted.groupBy(stream_col.alias("stream")).agg(F.max(order).alias("mark"))
        self.log.write(marks, batch_id)


def new_keys(emitted: DataFrame, marks: DataFrame | None, stream: Column | str, order: str = "line_no") -> DataFrame:
    """Rows of a batch whose first line lies above their stream's earlier high-water mark."""
    if marks is None:
        return emitted
    stream_col = F.lit(stream) if isinstance(stream, str) else stream
    tagged = emitted.withColumn("_stream", stream_col)
    joined = tagged.join(F.broadcast(marks.withColumnRenamed("stream", "_stream")), "_stream", "left")
    return joined.where(F.col("mark").isNull() | (F.col(order) > F.col("mark"))).drop("_stream", "mark")
