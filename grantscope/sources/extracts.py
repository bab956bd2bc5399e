"""Reading the raw patent extracts as declared all-text tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.schemas import EXTRACT_COLUMNS, REQUIRED_COLUMNS, extract_schema


class MissingColumnError(ValueError):
    """An extract lacks a column the cleaning jobs depend on."""


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One extract as ``line_no`` plus its declared text columns.

    Fails when a required column is absent.  An optional column that is
    absent reads as NULL.  Values are cast to the declared types, so a
    staged extract written with other physical types still reads the same.
    """
    raw = spark.read.parquet(extract_path(source_dir, name))
    present = set(raw.columns)
    absent = [c for c in ("line_no", *REQUIRED_COLUMNS[name]) if c not in present]
    if absent:
        raise MissingColumnError(f"extract {name} lacks required column(s): {', '.join(absent)}")
    schema = extract_schema(name)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


class Extracts:
    """The eight raw extracts of one data drop, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        if name not in EXTRACT_COLUMNS:
            raise KeyError(name)
        return getattr(self, name)

    def require(self, name: str) -> None:
        """Fail with :class:`MissingColumnError` when the extract lacks a required column."""
        self[name]

    def as_stored(self, name: str) -> DataFrame:
        """Every column the extract file carries, as text, with ``line_no``."""
        raw = self.spark.read.parquet(extract_path(self.source_dir, name))
        return raw.select(
            *[(F.col(c).cast("long") if c == "line_no" else F.col(c).cast("string")).alias(c) for c in raw.columns]
        )

    def files(self, name: str) -> DataFrame:
        """The files that hold the extract: path, size and time of change."""
        return self.spark.read.parquet(extract_path(self.source_dir, name)).select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_modification_time").alias("changed")).distinct()

    @cached_property
    def patent_grants(self) -> DataFrame:
        return read_extract(self.spark, self.source_dir, "patent_grants")

    @cached_property
    def patent_abstracts(self) -> DataFrame:
        return read_extract(self.spark, self.source_dir, "patent_abstracts")

    @cached_property
    def patent_applications(self) -> DataFrame:
        return read_extract(self.spark, self.source_dir, "patent_applications")

    @cached_property
    def locations(self) -> DataFrame:
        return read_extract(self.spark, self.source_dir, "locations")

    @cached_property
    def inventor_mentions(self) -> DataFrame:
        return read_extract(self.spark, self.source_dir, "inventor_mentions")

    @cached_property
    def assignee_mentions(self) -> DataFrame:
        return read_extract(self.spark, self.source_dir, "assignee_mentions")

    @cached_property
    def cpc_entries(self) -> DataFrame:
        return read_extract(self.spark, self.source_dir, "cpc_entries")

    @cached_property
    def wipo_entries(self) -> DataFrame:
        return read_extract(self.spark, self.source_dir, "wipo_entries")


def read_side_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A small user-supplied side table (growth rates, milestones) as stored."""
    return spark.read.parquet(extract_path(source_dir, name))


def read_extract_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """An extract arriving as Parquet files in ``folder``, as a stream of lines.

    Files are taken oldest first; ``files_per_batch`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(extract_schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
