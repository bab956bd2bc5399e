"""A table that grows by small deltas, which are merged when it is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.session import input_bytes
from grantscope.sources.storage import child_names, write_finished


# Stored bytes whose rows one task merges.
MERGE_BYTES = 8 << 20


class MergedTable:
    """Rows by key, stored as one base and the deltas of later micro-batches.

    A delta holds partial rows: a key and the columns that a batch brought for
    it.  A column of a key is brought once, so the rows of a key merge by taking
    what each of them has.  Adding a batch writes that batch alone.  Once the
    deltas are larger than half the base, they become a new base together with
    it; as every base is half as large again as the last, a row is rewritten
    only a few times however many batches there are.

    Batches and bases are folders named by micro-batch id.  A replayed batch
    replaces its own delta, and a base counts once its write has finished.
    Older folders stay until their owner deletes them.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, columns: str):
        """``columns`` declares the stored columns, ``key`` among them."""
        self.spark, self.path, self.key, self.columns = spark, path.rstrip("/"), key, columns

    def _finished(self, kind: str) -> list[int]:
        """Batch ids of the finished folders of a kind, in order."""
        return sorted(int(name) for name in child_names(self.spark, f"{self.path}/{kind}")
                      if name.isdigit() and write_finished(self.spark, f"{self.path}/{kind}/{name}"))

    def _folders(self) -> tuple[list[str], list[str]]:
        """The current base, if there is one, and the deltas after it."""
        bases = self._finished("bases")[-1:]
        deltas = [batch for batch in self._finished("deltas") if not bases or batch > bases[0]]
        return [f"{self.path}/bases/{b}" for b in bases], [f"{self.path}/deltas/{b}" for b in deltas]

    def _bytes(self, folders: list[str]) -> int:
        return sum(input_bytes(self.spark, folder) for folder in folders)

    def read(self) -> DataFrame:
        """The whole table, one row per key."""
        base, deltas = self._folders()
        if not base + deltas:
            return self.spark.createDataFrame([], self.columns)
        rows = self.spark.read.schema(self.columns).parquet(*base, *deltas)
        if not deltas:
            return rows
        rows = rows.repartition(max(1, -(-self._bytes(base + deltas) // MERGE_BYTES)), self.key)
        return rows.groupBy(self.key).agg(*[F.first(c, ignorenulls=True).alias(c) for c in rows.columns if c != self.key])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the partial ``rows`` of a micro-batch, and merge the deltas when they have grown large."""
        rows.write.mode("overwrite").parquet(f"{self.path}/deltas/{batch_id}")
        base, deltas = self._folders()
        if 2 * self._bytes(deltas) > self._bytes(base) and deltas:
            self.read().write.mode("overwrite").parquet(f"{self.path}/bases/{batch_id}")
