"""Reading delimited text without losing track of lines that have too few or too many fields.

Spark's reader mends such lines: it pads short ones with NULL and ignores
surplus fields.  It also hands over their text, so both the mended rows and the
lines as they came are stored by one pass over the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MALFORMED = "_malformed_line"


def field_count(line: Column, sep: str = "\t") -> Column:
    """Number of fields of a line; separators inside quotes separate nothing."""
    bare = F.regexp_replace(line, '"[^"]*"', "")
    return (F.length(bare) - F.length(F.replace(bare, F.lit(sep))) + 1).cast("int")


def read_lines(spark: SparkSession, path: str, columns: list[str], sep: str = "\t") -> DataFrame:
    """Headed files with these text columns, as rows with the text of malformed lines in ``_malformed_line``.

    Quoted fields may hold separators, line breaks and doubled quotes.  Because
    of the line breaks a file is read by one task, so large extracts should
    arrive as several files.
    """
    schema = ", ".join(f"`{column}` string" for column in [*columns, MALFORMED])
    return spark.read.schema(schema).csv(
        path, sep=sep, header=True, quote='"', escape='"', multiLine=True, lineSep="\n", mode="PERMISSIVE",
        columnNameOfCorruptRecord=MALFORMED, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        maxCharsPerColumn=-1)


def store_lines(spark: SparkSession, path: str, columns: list[str], out_dir: str, key: str = "line_no",
                sep: str = "\t") -> DataFrame:
    """Store the rows of ``path`` in ``<out_dir>/rows`` and its malformed lines in ``<out_dir>/malformed``.

    Returns the malformed lines: ``key`` as a number, ``reason`` (short or
    long), ``field_count`` and the whole ``line`` without its end.
    """
    read_lines(spark, path, columns, sep).write.mode("errorifexists").parquet(f"{out_dir}/rows")
    fields = field_count(F.col("line"), sep)
    malformed = (spark.read.parquet(f"{out_dir}/rows").where(F.col(MALFORMED).isNotNull())
                 .select(F.col(key).cast("long").alias(key), F.col(MALFORMED).alias("line"))
                 .select(key, F.when(fields < len(columns), "short").otherwise("long").alias("reason"),
                         fields.alias("field_count"), "line"))
    malformed.write.mode("errorifexists").parquet(f"{out_dir}/malformed")
    return spark.read.schema(malformed.schema).parquet(f"{out_dir}/malformed")
