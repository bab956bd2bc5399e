"""Inventors and companies stored for lookups by where they are or what they are called.

Rows are cut into ranges of the columns that lookups name and sorted in them.
Parquet keeps the smallest and largest value of every row group, and a Bloom
filter of the values themselves, so Spark's pushed-down filters skip all row
groups that can't hold a match.  A common value spreads over as many files as
it fills, because the rows' own key takes part in the ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.plans.concurrent import run_all
from grantscope.plans.tables import Tables
from grantscope.plans.warehouse import StoredTables

# Columns that lookups name, the one that is always given first, and the table's key.
LOOKUP_COLUMNS = {"inventors": (["country", "city"], "inventor_id"), "companies": (["name"], "company_id")}
ROWS_PER_FILE = 2_000_000
ROW_GROUP_BYTES = 16 * 1024 * 1024


def store_for_lookups(table: DataFrame, path: str, columns: list[str], key: str,
                      rows_per_file: int = ROWS_PER_FILE, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write ``table`` to the new folder ``path``, laid out by ``columns``."""
    ranges = [*columns, key]
    writer = (table.repartitionByRange(*ranges).sortWithinPartitions(*ranges).write.mode("errorifexists")
              .option("maxRecordsPerFile", rows_per_file).option("parquet.block.size", row_group_bytes))
    for column in columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer = writer.option(f"parquet.bloom.filter.adaptive.enabled#{column}", "true")
    writer.parquet(path)


def store_entities(spark: SparkSession, tables: Tables, layout_dir: str, **sizes: int) -> StoredTables:
    """Inventors by country and city and companies by name, below the new folder ``layout_dir``."""
    stored = StoredTables(spark, layout_dir)
    run_all(spark, {name: (lambda n=name, c=columns, k=key: store_for_lookups(getattr(tables, n), stored.path(n), c, k, **sizes))
                    for name, (columns, key) in LOOKUP_COLUMNS.items()})
    return stored


def look_up(table: DataFrame, **values: str | None) -> DataFrame:
    """The rows of ``table`` with exactly these column values; ``None`` finds missing ones."""
    for column, value in values.items():
        table = table.where(F.col(column).isNull() if value is None else F.col(column) == value)
    return table


def entity_rows(stored: StoredTables) -> DataFrame:
    """Both stored tables as one: table_name, id, name, country and city."""
    people = stored.inventors.select(F.lit("inventors").alias("table_name"), F.col("inventor_id").alias("id"),
                                     F.col("full_name").alias("name"), "country", "city")
    return people.unionByName(stored.companies.select(
        F.lit("companies").alias("table_name"), F.col("company_id").alias("id"), "name", "country", "city"))
