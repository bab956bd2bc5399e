"""Bringing a warehouse up to newer full releases of the extracts.

Publishers correct and withdraw lines between releases, so a new release
replaces the old one as a whole.  Each is loaded into six tables of its own
below one root folder, in a folder named by a digest of its source files.  It
becomes the current one when its entry under ``_releases`` is written, after
everything else.  Readers therefore always see one whole release.  A refresh
that was stopped goes on where it left off if the same release comes again; a
different one starts in a folder of its own, so releases never mix.  Earlier
and unfinished releases stay until their owner deletes them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from grantscope.plans.concurrent import run_all
from grantscope.plans.warehouse import StoredTables, load_warehouse, write_table
from grantscope.schemas import EXTRACT_NAMES, WAREHOUSE
from grantscope.sources.extracts import Extracts
from grantscope.sources.storage import write_finished

TABLE_KEYS = {
    "patents": ["patent_id"],
    "inventors": ["inventor_id"],
    "companies": ["company_id"],
    "patent_inventors": ["patent_id", "inventor_id"],
    "patent_companies": ["patent_id", "company_id"],
    "patent_classifications": ["patent_id"],
}
CHANGES = ("added", "removed", "changed", "unchanged")


@dataclass(frozen=True)
class Release:
    """A finished release: its number from 1, the digest of its source and the folder of its tables."""

    number: int
    source: str
    folder: str


def source_digest(spark: SparkSession, source_dir: str) -> str:
    """Names the files of all extracts in ``source_dir`` as they are now: paths, sizes and times of change."""
    files = [Extracts(spark, source_dir).files(name) for name in EXTRACT_NAMES]
    digest = F.xxhash64("path", "size", "changed")
    found = reduce(DataFrame.unionByName, files).agg(F.count("*"), F.sum(digest.cast("decimal(38,0)")), F.bit_xor(digest)).first()
    return sha256(repr(tuple(found)).encode()).hexdigest()[:16]


def _entry(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/_releases/{number:06d}"


def finished_releases(spark: SparkSession, root: str) -> list[Release]:
    """All finished releases below ``root``, oldest first; the last is the current one."""
    found = []
    while write_finished(spark, _entry(root, len(found) + 1)):
        entry = spark.read.schema("source string").parquet(_entry(root, len(found) + 1)).first()
        number = len(found) + 1
        found.append(Release(number, entry.source, _folder(root, number, entry.source)))
    return found


def _folder(root: str, number: int, source: str) -> str:
    return f"{root.rstrip('/')}/release-{number:06d}-{source}"


def current_tables(spark: SparkSession, root: str) -> StoredTables:
    """The six tables of the current release."""
    releases = finished_releases(spark, root)
    if not releases:
        raise ValueError(f"{root} holds no finished release")
    return StoredTables(spark, releases[-1].folder)


def row_changes(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Every key of either table with its ``change``: added, removed, changed or unchanged.

    Both tables have the same columns and hold each key once.  NULL equals
    NULL.  Only keys and the other columns' digests are shuffled, or their
    values where a single integer is all there is.
    """
    def digested(df: DataFrame, side: str) -> DataFrame:
        rest = [f for f in df.schema.fields if f.name not in key]
        if len(rest) == 1 and isinstance(rest[0].dataType, IntegerType):
            return df.select(*key, F.struct(rest[0].name).alias(side))
        text = F.to_json(F.struct(*[f.name for f in rest]), {"ignoreNullFields": "false"})
        return df.select(*key, F.unhex(F.md5(text)).alias(side))

    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") != F.col("new"), "changed").otherwise("unchanged"))
    return digested(old, "old").join(digested(new, "new"), key, "full_outer").select(*key, change.alias("change"))


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Load the release in ``source_dir`` below ``root`` and report how each table changed.

    Returns added_rows, removed_rows, changed_rows and unchanged_rows per
    table; against no earlier release every row is added.  The keys of added,
    removed and changed rows are stored in the release's ``_changes`` folder.
    Refreshing again with the current release writes nothing.
    """
    releases, source = finished_releases(spark, root), source_digest(spark, source_dir)
    columns = "table_name string, " + ", ".join(f"{change}_rows bigint" for change in CHANGES)
    if releases and releases[-1].source == source:
        stored = spark.read.schema(columns).parquet(f"{releases[-1].folder}/_changes/counts")
        rows = F.col("added_rows") + F.col("changed_rows") + F.col("unchanged_rows")
        none = [F.lit(0).cast("bigint").alias(f"{change}_rows") for change in CHANGES[:3]]
        return stored.select("table_name", *none, rows.alias("unchanged_rows"))
    number = len(releases) + 1
    folder = _folder(root, number, source)
    load_warehouse(spark, source_dir, folder)

    def record(name: str) -> dict[str, int]:
        before = (StoredTables(spark, releases[-1].folder).table(name) if releases
                  else spark.createDataFrame([], WAREHOUSE[name]))
        counts = Observation(f"changes-{name}")
        changes = row_changes(before, StoredTables(spark, folder).table(name), TABLE_KEYS[name])
        (changes.observe(counts, *[F.count_if(F.col("change") == c).alias(c) for c in CHANGES])
         .where("change != 'unchanged'").write.mode("overwrite").parquet(f"{folder}/_changes/{name}"))
        return counts.get

    found = run_all(spark, {name: (lambda n=name: record(n)) for name in WAREHOUSE})
    counts = spark.createDataFrame([(name, *(int(found[name][c]) for c in CHANGES)) for name in WAREHOUSE], columns)
    write_table(counts, f"{folder}/_changes/counts", "counts")
    write_table(spark.createDataFrame([(source,)], "source string"), _entry(root, number), "release")
    return spark.read.schema(columns).parquet(f"{folder}/_changes/counts")
