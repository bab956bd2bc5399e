"""The warehouse tables in Spark's catalogue, with statistics for its cost-based planner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.plans.concurrent import run_all
from grantscope.plans.warehouse import load_warehouse, register_tables
from grantscope.schemas import WAREHOUSE

PRIMARY_KEYS = {
    "patents": ("patent_id",),
    "inventors": ("inventor_id",),
    "companies": ("company_id",),
    "patent_inventors": ("patent_id", "inventor_id"),
    "patent_companies": ("patent_id", "company_id"),
    "patent_classifications": ("patent_id", "cpc_group"),
}
# Relative standard error of distinct counts; Spark's default is 0.05.
DISTINCT_ERROR = 0.02


def analyse_tables(spark: SparkSession, database: str) -> None:
    """Store row counts and column statistics of all six tables in the catalogue, one scan a table."""
    setting = "spark.sql.statistics.ndv.maxError"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(DISTINCT_ERROR))
    try:
        run_all(spark, {name: (lambda n=name: spark.sql(
            f"ANALYZE TABLE `{database}`.`{n}` COMPUTE STATISTICS FOR ALL COLUMNS")) for name in WAREHOUSE})
    finally:
        spark.conf.set(setting, before)


def _rows(spark: SparkSession, table: str) -> int:
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    return int(described["Statistics"].split(", ")[-1].removesuffix(" rows"))


def column_statistics(spark: SparkSession, database: str) -> DataFrame:
    """Every column of the analysed tables with its place, type, part in the key and stored statistics."""
    found = []
    for name, schema in WAREHOUSE.items():
        table = f"`{database}`.`{name}`"
        rows = _rows(spark, table)
        for position, column in enumerate(schema, start=1):
            stored = dict(spark.sql(f"DESCRIBE EXTENDED {table} `{column.name}`").collect())
            found.append((name, column.name, position, column.dataType.simpleString(), column.name in PRIMARY_KEYS[name],
                          rows, int(stored["num_nulls"]), int(stored["distinct_count"])))
    return spark.createDataFrame(found, "table_name string, column_name string, position int, data_type string, "
                                        "in_key boolean, row_count bigint, null_count bigint, distinct_count bigint")


def build_catalogue(spark: SparkSession, source_dir: str, warehouse_dir: str, database: str) -> DataFrame:
    """Create the six tables if absent, load and analyse them, and list their columns with statistics.

    With ``spark.sql.cbo.enabled`` and ``spark.sql.cbo.joinReorder.enabled``,
    later queries on these tables join in the order that the statistics favour.
    """
    register_tables(spark, warehouse_dir, database)
    load_warehouse(spark, source_dir, warehouse_dir)
    for name in WAREHOUSE:
        spark.catalog.refreshTable(f"`{database}`.`{name}`")
    analyse_tables(spark, database)
    return column_statistics(spark, database)
