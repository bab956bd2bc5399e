"""Copying warehouse tables to and from an external SQL database over JDBC.

Writes go out in parallel from every partition, in batched inserts; reads
split a numeric column's range across partitions so a large table is not
pulled through one connection.  The database and its driver jar are supplied
by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_ROWS = 50_000


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_rows: int = DEFAULT_BATCH_ROWS, writers: int | None = None, mode: str = "append") -> None:
    """Append ``df`` to ``table``, ``batch_rows`` rows per insert batch.

    ``writers`` caps concurrent connections by coalescing to that many
    partitions; by default every partition writes.
    """
    out = df.coalesce(writers) if writers else df
    options = {"url": url, "dbtable": table, "batchsize": str(batch_rows), **(properties or {})}
    out.write.mode(mode).format("jdbc").options(**options).save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              split_column: str | None = None, lower: int | None = None, upper: int | None = None,
              readers: int = 1) -> DataFrame:
    """Read ``table`` (or a ``(SELECT ...) alias`` subquery), split on ``split_column`` if given."""
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
    if split_column:
        if lower is None or upper is None:
            raise ValueError("a split column needs lower and upper bounds")
        reader = reader.options(partitionColumn=split_column, lowerBound=str(lower), upperBound=str(upper),
                                numPartitions=str(readers))
    return reader.load()


def copy_tables(tables, names: list[str], url: str, properties: dict[str, str] | None = None,
                batch_rows: int = DEFAULT_BATCH_ROWS) -> None:
    """Append the named warehouse tables, parents first, to the database at ``url``."""
    for name in names:
        write_jdbc(getattr(tables, name), url, name, properties, batch_rows)
