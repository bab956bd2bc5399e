"""Reading zipped tab-separated extracts, as bulk patent data is published.

Spark's text readers cannot open a zip archive, and a deflated member cannot
be split, so each archive is one partition: a task streams the archive's
first member, parses it as tab-separated text with a header and emits Arrow
batches.  Nothing is held whole in memory, and many archives read in
parallel.  Stage each archive once with :func:`stage_archive`; every later
job reads the columnar copy in parallel.

Parsing is lenient in the way bulk extracts need: columns are picked by name
from the header, a short line is padded with NULL, extra fields are ignored,
a quoted field may hold tabs, doubled quotes and line breaks, and missing-value
tokens become NULL.  ``line_no`` is the 1-based position of the data line.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from grantscope.functions.text import MISSING_TOKENS
from grantscope.session import ship_code_to_workers
from grantscope.sources.storage import write_finished

FORMAT_NAME = "zipped_tsv"
BATCH_ROWS = 8192
# Row groups of the staged copy.  Readers buffer a row group's column chunk per
# task, so smaller groups keep long text columns (abstracts) within task memory.
STAGED_ROW_GROUP_BYTES = 32 * 1024 * 1024


def _uri(path: str) -> str:
    """A URI pyarrow understands: plain paths and ``file:/...`` become ``file://...``."""
    if "://" in path:
        return path
    if path.startswith("file:"):
        return "file://" + path[len("file:"):]
    return f"file://{path}"


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(_uri(path))
    return filesystem.open_input_file(inner)


def _list_archives(path: str) -> list[str]:
    from pyarrow import fs

    uri = _uri(path)
    filesystem, inner = fs.FileSystem.from_uri(uri)
    info = filesystem.get_file_info(inner)
    if info.type == fs.FileType.Directory:
        found = filesystem.get_file_info(fs.FileSelector(inner, recursive=False))
        names = sorted(f.path for f in found if f.path.endswith(".zip"))
        prefix = uri[: len(uri) - len(inner)]
        return [prefix + n for n in names]
    return [path]


class _Archive(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class ZippedTsvReader(DataSourceReader):
    def __init__(self, paths: list[str], columns: list[str]):
        self.paths = paths
        self.columns = columns

    def partitions(self) -> list[InputPartition]:
        return [_Archive(p) for p in self.paths]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        missing = set(MISSING_TOKENS)
        names = ["line_no", *self.columns]
        with _open(partition.path) as raw, zipfile.ZipFile(raw) as archive:
            member = archive.infolist()[0]
            with archive.open(member) as stream:
                text = io.TextIOWrapper(stream, encoding="utf-8", newline="")
                rows = csv.reader(text, delimiter="\t", quotechar='"', doublequote=True, strict=False)
                header = next(rows, None)
                if header is None:
                    return
                absent = [c for c in self.columns if c not in header]
                if absent:
                    raise ValueError(f"{partition.path} lacks column(s): {', '.join(absent)}")
                positions = [header.index(c) for c in self.columns]
                line_nos: list[int] = []
                values: list[list[str | None]] = [[] for _ in positions]
                for n, rec in enumerate(rows, start=1):
                    line_nos.append(n)
                    width = len(rec)
                    for out, i in zip(values, positions):
                        v = rec[i] if i < width else None
                        out.append(None if v is None or v in missing else v)
                    if len(line_nos) >= BATCH_ROWS:
                        yield _batch(names, line_nos, values)
                        line_nos, values = [], [[] for _ in positions]
                if line_nos:
                    yield _batch(names, line_nos, values)


def _batch(names: list[str], line_nos: list[int], values: list[list[str | None]]) -> pa.RecordBatch:
    arrays = [pa.array(line_nos, pa.int64()), *[pa.array(v, pa.string()) for v in values]]
    return pa.RecordBatch.from_arrays(arrays, names=names)


class ZippedTsvSource(DataSource):
    """``spark.read.format("zipped_tsv").option("columns", "a,b").load(path)``.

    ``path`` is an archive, a folder of ``.zip`` archives, or a comma-separated
    list of archives.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def _columns(self) -> list[str]:
        return [c.strip() for c in self.options["columns"].split(",") if c.strip()]

    def schema(self) -> str:
        return ", ".join(["line_no bigint", *[f"`{c}` string" for c in self._columns()]])

    def reader(self, schema) -> DataSourceReader:
        paths: list[str] = []
        for p in self.options["path"].split(","):
            paths.extend(_list_archives(p.strip()))
        return ZippedTsvReader(paths, self._columns())


def register(spark: SparkSession) -> None:
    ship_code_to_workers()
    spark.dataSource.register(ZippedTsvSource)


def read_zipped_tsv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Lines of the archive(s) at ``path`` as text columns plus ``line_no``."""
    register(spark)
    return spark.read.format(FORMAT_NAME).option("columns", ",".join(columns)).load(path)


def stage_archive(spark: SparkSession, path: str, columns: Sequence[str], target: str) -> DataFrame:
    """Parse the archive(s) once into Parquet at ``target`` and read that copy.

    A finished staging (its success marker present) is reused, so a rerun
    does not parse the archive again.
    """
    if not write_finished(spark, target):
        (read_zipped_tsv(spark, path, columns).write.mode("overwrite")
         .option("parquet.block.size", STAGED_ROW_GROUP_BYTES).parquet(target))
    return spark.read.parquet(target)
