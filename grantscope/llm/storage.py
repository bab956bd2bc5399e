"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.session import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """``df`` written once to a fresh folder that every executor reaches, and read back.

    Later steps start from the written table, so a lost executor costs at most
    the tasks it was running.  ``compression`` defaults to the session's.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
