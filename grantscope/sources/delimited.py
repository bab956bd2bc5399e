"""Lenient reading of plain (unzipped) tab-separated extracts with Spark's CSV reader.

Columns are picked by name from the header.  Short lines are padded with
NULL and extra fields ignored (``PERMISSIVE``), doubled quotes are unescaped,
and missing-value tokens become NULL.  ``_ord`` records file order (file,
split offset, position) so "first line" stays well defined after a
parallel, split read.  Quoted line breaks need ``multiline=True``, which
reads each file in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantscope.functions import nullify_missing


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str], sep: str = "\t",
                   multiline: bool = False) -> DataFrame:
    """Named text columns of delimited files, missing tokens as NULL, plus ``_ord``."""
    header = spark.read.option("sep", sep).option("header", "true").csv(path).columns
    absent = [c for c in columns if c not in header]
    if absent:
        raise ValueError(f"{path} lacks column(s): {', '.join(absent)}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = (
        spark.read.schema(schema)
        .options(sep=sep, header="true", quote='"', escape='"', mode="PERMISSIVE", multiLine=str(multiline).lower(),
                 nullValue="\u0000", emptyValue="", ignoreLeadingWhiteSpace="false",
                 ignoreTrailingWhiteSpace="false")
        .csv(path)
    )
    ordinal = F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("position"),
    )
    return raw.select(*[nullify_missing(c).alias(c) for c in columns], ordinal.alias("_ord"))
